"""Intermediate storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from landfall.runtime import storage
from landfall.runtime.frames import observe_row_count
from landfall.runtime.reporting import MissingSetting

_temporary_folders: ContextVar[list[storage.ScratchFolder] | None] = ContextVar(
    "temporary workspaces", default=None
)


def get_workspace_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master != "local" and not context.master.startswith("local["):
        raise MissingSetting(
            "spark.checkpoint.dir must name a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
    return context.getCheckpointDir()


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    workspace = storage.ScratchFolder(spark, get_workspace_root(spark), prefix)
    if (temp_dirs := _temporary_folders.get()) is not None:
        temp_dirs.append(workspace)
    return workspace.path


@contextmanager
def temporary_workspaces() -> Iterator[None]:
    """On exit, delete the workspaces this thread created in the block. Results must be written before it exits."""
    temp_dirs: list[storage.ScratchFolder] = []
    token = _temporary_folders.set(temp_dirs)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.discard()


def materialize(df: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Write `df` to shared storage as Parquet, and return the reloaded DataFrame and its row count.

    This truncates the lineage like a checkpoint. Unlike a checkpoint, the result has size statistics and supports
    column pruning, so Spark can tell whether it is small enough to broadcast.
    """
    spark = df.sparkSession
    path = new_workspace_path(spark, prefix)
    df, get_row_count = observe_row_count(df)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), get_row_count()
