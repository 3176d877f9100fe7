"""Helpers for running streaming queries in tests."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql.streaming import StreamingQuery

from landfall.sinks.streams import AVAILABLE_NOW


def run_available_now(
    start_job: Callable[..., StreamingQuery], *args, **kwargs
) -> StreamingQuery:
    query = start_job(*args, trigger=AVAILABLE_NOW, **kwargs)
    query.awaitTermination()
    return query


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    last_commit = max(
        Path(checkpoint, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
