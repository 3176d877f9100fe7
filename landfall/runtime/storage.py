"""Directory and metadata file utilities for the data lake file system (local, HDFS or an object store)."""

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from landfall.runtime.reporting import MissingSetting, mask_secrets, require_settings

# Dataset subdirectories for in-progress reruns and backups of replaced data. Readers skip underscore-prefixed names.
STAGED, SUPERSEDED = "_staged", "_superseded"


def join(root: str, *parts: str) -> str:
    """Join path segments, preserving a URI scheme such as ``s3a://``."""
    return "/".join([str(root).rstrip("/"), *parts])


def folder_name(name: str) -> str:
    """Escape an external name as one path segment, preventing path traversal and names Spark treats as hidden."""
    return re.sub(r"^[._]", lambda match: f"%{ord(match[0]):02X}", quote(name, safe=""))


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, in the form Spark reports for the files under it."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return (
        _hadoop_path(spark, file_system.makeQualified(hadoop_path).toString())
        .toUri()
        .toString()
        .rstrip("/")
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def require_reachable(spark: SparkSession, **folders: str) -> None:
    """Raise unless each directory exists or could be created (store responds, bucket exists). Writes nothing."""
    require_settings(**folders)
    for name, folder in folders.items():
        try:
            file_system, ancestor = _resolve_filesystem(spark, folder)
            ancestor = file_system.makeQualified(ancestor)
            while not (ancestor.isRoot() or file_system.exists(ancestor)):
                ancestor = ancestor.getParent()
            if ancestor.isRoot():
                # Object stores report that the root exists even when the bucket does not.
                file_system.listStatusIterator(ancestor).hasNext()
            reason = (
                None
                if file_system.getFileStatus(ancestor).isDirectory()
                else f"{ancestor} is a file"
            )
        except (Py4JJavaError, PySparkException) as error:
            reason = getattr(error, "java_exception", error)
        if reason is not None:
            raise MissingSetting(
                mask_secrets(f"the {name} {folder} cannot be reached: {reason}")
            )


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON metadata file, or return None if it does not exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON metadata file atomically. An existing file is never overwritten."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = _hadoop_path(
        spark, join(hadoop_path.getParent().toString(), f".{uuid.uuid4().hex}.draft")
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_or_create_json(
    spark: SparkSession, path: str, default_factory: Callable[[], Any]
) -> Any:
    """Read a JSON metadata file, first creating it from `default_factory` if it does not exist."""
    if not exists(spark, path):
        create_json(spark, path, default_factory())
    return read_json(spark, path)


def _move(spark: SparkSession, source: str, destination: str) -> None:
    file_system, new_path = _resolve_filesystem(spark, destination)
    if not (
        file_system.mkdirs(new_path.getParent())
        and file_system.rename(_hadoop_path(spark, source), new_path)
    ):
        raise OSError(f"could not move {source} to {destination}")


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces `folder` on success, or `folder` itself if it does not exist yet.

    Existing data stays readable until the block exits. It is then moved under `SUPERSEDED`, not deleted.
    """
    if not exists(spark, folder):
        yield folder
        return
    hadoop_path = _hadoop_path(spark, folder)
    parent = hadoop_path.getParent().toString() or "."
    staging_dir = ScratchFolder(spark, join(parent, STAGED), hadoop_path.getName())
    try:
        yield staging_dir.path
    except BaseException:
        staging_dir.discard()
        raise
    backup_path = join(parent, SUPERSEDED, staging_dir.name)
    _move(spark, folder, backup_path)
    try:
        _move(spark, staging_dir.path, folder)
    except BaseException:
        _move(spark, backup_path, folder)
        raise


def list_replaced_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the backups that `replacing` left under a dataset. Readers ignore them, so they are safe to delete."""
    return [
        join(parent, SUPERSEDED, name)
        for name in list_names(spark, join(parent, SUPERSEDED))
    ]


class ScratchFolder:
    """A directory with a unique random name. Only the current run writes to it, so that run can safely delete it."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        self.path = join(parent, self.name)

    def discard(self) -> None:
        file_system, hadoop_path = _resolve_filesystem(self._spark, self.path)
        file_system.delete(hadoop_path, True)
