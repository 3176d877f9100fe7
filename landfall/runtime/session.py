"""Spark session setup and configuration for ingestion jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Streaming state can outgrow the heap. RocksDB keeps it on disk and checkpoints only each batch's changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Applied only when not set in the cluster configuration. These settings do not affect job results.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Parsing is the main cost for compressed input, so even fairly small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Concurrent writers let a task write to a few partition directories without sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    **ROCKSDB_STATE_SETTINGS,
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` override the cluster configuration, which overrides `DEFAULT_SETTINGS`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    cluster_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if not cluster_conf.contains(key) and key not in (settings or {}):
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session and apply `settings` to the copy, without affecting jobs on the original."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries started in the block keep the overrides."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
