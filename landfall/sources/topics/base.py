"""The interface shared by all topic implementations.

A position in a topic (`Place`) is either per-partition offsets or a timestamp. In each partition, a timestamp
resolves to the earliest offset at or after that time, or to the end offset if there is none.
"""

import datetime as dt
from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from landfall.runtime import storage
from landfall.sinks.streams import Trigger

Offsets = Mapping[int, int]
Place = Offsets | dt.datetime | None
StreamStart = Offsets | Literal["earliest", "latest"]


def offsets_from_json(json_offsets: Mapping[str, int] | None) -> dict[int, int]:
    return {
        int(partition): offset for partition, offset in (json_offsets or {}).items()
    }


class Topic(ABC):
    """A partitioned message log, read as rows with `MESSAGE_SCHEMA`."""

    @abstractmethod
    def offsets_at(
        self, spark: SparkSession, instant: dt.datetime | None = None
    ) -> dict[int, int]:
        """Return each partition's offset at `instant`, or its end offset by default. Does not read payloads."""

    @abstractmethod
    def read(
        self, spark: SparkSession, start: Place = None, end: Place = None
    ) -> DataFrame:
        """Read messages from `start` (inclusive) to `end` (exclusive). Defaults to all retained messages.

        If `end` is given as offsets, only its partitions are read. Any missing from `start` use the earliest offset.
        """

    @abstractmethod
    def stream(
        self, spark: SparkSession, checkpoint: str, start: StreamStart = "latest"
    ) -> DataFrame:
        """Stream messages, skipping any that are no longer available. `start` only applies to a new checkpoint."""

    @abstractmethod
    def publish(self, payloads: DataFrame) -> None:
        """Publish each row's `value` as a message with no key."""

    @abstractmethod
    def publish_stream(
        self, payloads: DataFrame, checkpoint: str, trigger: Trigger = None
    ) -> StreamingQuery:
        """Like `publish`, but for a streaming DataFrame."""

    def span(
        self, spark: SparkSession, start: Place, end: Place
    ) -> tuple[Offsets, Offsets]:
        """Resolve `start` and `end` to offsets, clamping each end offset so it does not precede its start."""
        start = (
            self.offsets_at(spark, start)
            if isinstance(start, dt.datetime)
            else dict(start or {})
        )
        end = end if isinstance(end, Mapping) else self.offsets_at(spark, end)
        return start, {
            partition: max(offset, start.get(partition, offset))
            for partition, offset in end.items()
        }

    def first_start(
        self, spark: SparkSession, checkpoint: str, start: StreamStart
    ) -> Offsets:
        """Return the starting offsets saved when the checkpoint was created. Unlisted partitions use the earliest."""

        def resolve_offsets() -> dict[int, int]:
            if isinstance(start, Mapping):
                return dict(start)
            if start not in ("earliest", "latest"):
                raise ValueError(
                    f"a stream starts at earliest, latest or offsets, not {start!r}"
                )
            return self.offsets_at(spark) if start == "latest" else {}

        return offsets_from_json(
            storage.read_or_create_json(
                spark, storage.join(checkpoint, "start_offsets.json"), resolve_offsets
            )
        )
