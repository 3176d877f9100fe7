"""Commit log that tracks a job's progress across runs."""

from bisect import bisect_left

from pyspark.sql import SparkSession

from landfall.runtime import storage


class CommitLog:
    """A log of small JSON entries, versioned from 1. Data is committed once an entry references it.

    Only one writer at a time is supported. A concurrent writer fails when it commits a version that already exists.
    """

    def __init__(self, spark: SparkSession, dataset_path: str):
        self._spark = spark
        self._folder = storage.join(dataset_path, "_journal")
        self.length = self._find_length()
        self.latest: dict | None = (
            storage.read_json(spark, self._entry(self.length)) if self.length else None
        )

    def append(self, entry: dict) -> None:
        storage.create_json(self._spark, self._entry(self.length + 1), entry)
        self.length += 1
        self.latest = entry

    def _entry(self, version: int) -> str:
        return storage.join(self._folder, f"{version:012}.json")

    def _is_free(self, version: int) -> bool:
        return not storage.exists(self._spark, self._entry(version))

    def _find_length(self) -> int:
        """Count entries by binary search instead of listing them, since a stream adds one per micro-batch."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )
