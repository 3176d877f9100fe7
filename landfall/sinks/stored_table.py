"""Versioned Parquet tables updated through atomic merges."""

import datetime as dt
import re
import time
from collections.abc import Collection
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from landfall.functions.conversions import MICROS_PER_HOUR, period_number
from landfall.runtime import storage
from landfall.runtime.frames import create_empty_dataframe
from landfall.sinks.journal import CommitLog

SUPERSEDED_RETENTION = dt.timedelta(hours=1)
_DEFAULT_PERIOD = "all"


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partitioning scheme. Partitions are named ``<period>_<bucket>`` and rewritten independently.

    :param key: the column hashed to assign each row to one of the `buckets`.
    :param time: the timestamp column used to partition into periods of `hours` hours. If unset, there is one period.
    """

    key: str
    buckets: int = 1
    time: str | None = None
    hours: int = 24

    def period(self, timestamp: Column) -> Column:
        return period_number(timestamp, self.hours * MICROS_PER_HOUR)

    def bucket(self) -> Column:
        return pmod(xxhash64(self.key), lit(self.buckets))

    def part(self) -> Column:
        return concat_ws(
            "_", self.period(col(self.time)) if self.time else lit(0), self.bucket()
        )


class StoredTable:
    """A table that writes each version to a new directory and then records it in a commit log.

    A failed merge leaves the previous version readable, and the high-water `mark` committed with each version tracks
    what has been merged. With a partition spec (`division`), which must never change, a merge rewrites only the
    affected partitions.

    A long-running job deletes the directories it wrote once they have been superseded for `keep_for`, so readers
    have that long to finish. Directories from earlier runs are not deleted; `superseded_folders` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        division: PartitionSpec | None = None,
        keep_for: dt.timedelta = SUPERSEDED_RETENTION,
    ):
        self.spark = spark
        self.path = str(path)
        self.division = division
        self._keep_for = keep_for
        self._journal = CommitLog(spark, self.path)
        self._last_used: dict[storage.ScratchFolder, float] = {}

    @property
    def mark(self) -> Any:
        """The high-water mark of the current version, or None for a new table."""
        return self._journal.latest and self._journal.latest["mark"]

    @property
    def parts(self) -> dict[str, str]:
        """The relative path of each non-empty partition."""
        return self._journal.latest["parts"] if self._journal.latest else {}

    @property
    def _folders_in_use(self) -> set[str]:
        return {path.split("/")[0] for path in self.parts.values()}

    def create(self, schema: StructType) -> "StoredTable":
        """Create an empty table if it does not exist."""
        if self._journal.latest is None:
            self._journal.append(
                {"mark": None, "schema": schema.jsonValue(), "parts": {}}
            )
        return self

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        if self._journal.latest is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        schema = StructType.fromJson(self._journal.latest["schema"])
        selected_partitions = (
            self.parts.keys() if parts is None else self.parts.keys() & parts
        )
        paths = [
            storage.join(self.path, self.parts[name])
            for name in sorted(selected_partitions)
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_dataframe(self.spark, schema)
        )

    def replace(
        self,
        rows: DataFrame,
        mark: Any = None,
        parts: Collection[str] | None = None,
        carried: DataFrame | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with `rows`.

        :param carried: additional unchanged rows that were read from those partitions and so need no shuffle.
        """
        spec = self.division and asdict(self.division)
        if (
            parts is not None
            and self.parts
            and self._journal.latest.get("division") != spec
        ):
            raise ValueError(
                f"{self.path} was divided otherwise: {self._journal.latest.get('division')}"
            )
        version_dir = storage.ScratchFolder(
            self.spark, self.path, f"state{self._journal.length + 1}"
        )
        new_partitions = self._write(rows, carried, version_dir)
        retained_partitions = {
            name: path
            for name, path in self.parts.items()
            if parts is not None and name not in parts
        }
        if overlap := retained_partitions.keys() & new_partitions.keys():
            raise ValueError(
                f"rows fall into parts that are not being replaced: {', '.join(sorted(overlap))}"
            )
        previously_active_dirs = self._folders_in_use
        schema = rows.schema.jsonValue()
        self._journal.append(
            {
                "mark": mark,
                "schema": schema,
                "division": spec,
                "parts": retained_partitions | new_partitions,
            }
        )
        self._discard_expired(previously_active_dirs)
        self._last_used[version_dir] = time.monotonic()

    def advance(self, mark: Any) -> None:
        """Commit a new high-water mark without changing the data."""
        self._journal.append(self._journal.latest | {"mark": mark})

    def superseded_folders(self) -> list[str]:
        """List directories from old versions and failed merges, which can be deleted once no reader is using them."""
        matches = (
            re.fullmatch(r"state(\d+)-\w+", name)
            for name in storage.list_names(self.spark, self.path)
        )
        version_dirs = {
            match[0]
            for match in matches
            if match and int(match[1]) <= self._journal.length
        }
        return [
            storage.join(self.path, name)
            for name in sorted(version_dirs - self._folders_in_use)
        ]

    def _write(
        self,
        rows: DataFrame,
        carried: DataFrame | None,
        version_dir: storage.ScratchFolder,
    ) -> dict[str, str]:
        if self.division is None:
            (rows if carried is None else rows.unionByName(carried)).write.parquet(
                version_dir.path
            )
            return {_DEFAULT_PERIOD: version_dir.name}
        partitioned_df = rows.withColumn("_part", self.division.part()).hint(
            "rebalance", "_part"
        )
        if carried is not None:
            partitioned_df = partitioned_df.unionByName(
                carried.withColumn("_part", self.division.part())
            )
        partitioned_df.write.partitionBy("_part").parquet(version_dir.path)
        names = [
            name
            for name in storage.list_names(self.spark, version_dir.path)
            if name.startswith("_part=")
        ]
        return {
            name.removeprefix("_part="): storage.join(version_dir.name, name)
            for name in names
        }

    def _discard_expired(self, previously_active_dirs: set[str]) -> None:
        now = time.monotonic()
        for version_dir, last_used in list(self._last_used.items()):
            if version_dir.name in previously_active_dirs:
                self._last_used[version_dir] = now
            elif now - last_used >= self._keep_for.total_seconds():
                version_dir.discard()
                del self._last_used[version_dir]
