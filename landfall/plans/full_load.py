"""Full load of all source types for a single run date."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from landfall.operators.payloads import is_empty
from landfall.plans.csv_files import land_csv
from landfall.plans.documents import merge_collections
from landfall.plans.tables import snapshot_table
from landfall.plans.topics import backfill_topic
from landfall.runtime import storage
from landfall.runtime.frames import create_control_table, run_concurrently
from landfall.runtime.reporting import MissingSetting, job, log, require_settings
from landfall.sinks.dated import DatedDataset, RunDate, run_date_path, run_date_text
from landfall.sinks.files import JSON_LINES, SINGLE_JSON_FILE
from landfall.sources.documents import DocumentStore
from landfall.sources.slices import Slices
from landfall.sources.tables import Database
from landfall.sources.topics import Topic

_COUNT_FIELDS = ("rows_read", "rows_landed", "empty_rows")
# Stored in the snapshot directory so that replacing the snapshot also removes this marker.
_VERIFICATION_FILE = "_verified.json"


@dataclass(frozen=True)
class Sources:
    """Source configuration for a full load. The table's output dataset is named after the table."""

    database: Database
    table: str
    store: DocumentStore
    collections: Sequence[str]
    topic: Topic
    csv_path: str
    slices: Slices | None = None


@job
def load_all_sources(
    spark: SparkSession, sources: Sources, lake: str, run_date: RunDate
) -> DataFrame:
    """Load the table, ``collections``, ``readings`` and ``sales`` into `lake`, and return their manifest.

    Loads run concurrently, and each is verified by counting the rows in its output files. The manifest is written
    only after all loads pass. A rerun for the same date reloads only the unverified datasets.
    """
    run_date = run_date_text(run_date)
    loads = _prepare_loads(spark, sources, lake)
    steps = {
        name: partial(
            _load_idempotently, spark, load, storage.join(lake, name), run_date
        )
        for name, load in loads.items()
    }
    results = run_concurrently(spark, steps)
    columns = {
        name: pa.array([counts[name] for counts in results.values()], pa.int64())
        for name in _COUNT_FIELDS
    }
    manifest = DatedDataset(spark, storage.join(lake, "manifest"))
    manifest.write(
        create_control_table(spark, dataset=list(results), **columns),
        run_date,
        SINGLE_JSON_FILE,
    )
    return manifest.read(run_date).select("dataset", "run_date", *_COUNT_FIELDS)


def _prepare_loads(
    spark: SparkSession, sources: Sources, lake: str
) -> dict[str, Callable]:
    require_settings(
        lake=lake,
        **{name: value for name, value in vars(sources).items() if name != "slices"},
    )
    storage.require_reachable(spark, lake=lake)
    if not storage.exists(spark, sources.csv_path):
        raise MissingSetting(f"there are no CSV files at {sources.csv_path}")
    other_loads = {
        "collections": partial(
            merge_collections,
            spark,
            sources.store,
            sources.collections,
            layout=JSON_LINES,
        ),
        "readings": partial(backfill_topic, spark, sources.topic),
        "sales": partial(land_csv, spark, sources.csv_path),
    }
    name = storage.folder_name(sources.table)
    if name in (*other_loads, "manifest"):
        raise ValueError(
            f"the table {name} would share its folder with another dataset"
        )
    return {
        name: partial(
            snapshot_table,
            spark,
            sources.database,
            sources.table,
            slices=sources.slices,
        ),
        **other_loads,
    }


def _load_idempotently(
    spark: SparkSession, load: Callable, target: str, run_date: str
) -> dict[str, int]:
    marker_path = storage.join(run_date_path(target, run_date), _VERIFICATION_FILE)
    if counts := storage.read_json(spark, marker_path):
        log.info("%s has already landed for %s", target, run_date)
        return counts
    landed_df = load(target, run_date).drop("run_date")
    rows_read = DatedDataset(spark, target).snapshot(run_date).rows
    rows_landed, empty_rows = landed_df.agg(
        count("*"), count_if(is_empty(landed_df.schema))
    ).first()
    if rows_landed != rows_read:
        raise RuntimeError(
            f"{target} holds {rows_landed} rows, but {rows_read} were read"
        )
    counts = dict(zip(_COUNT_FIELDS, (rows_read, rows_landed, empty_rows)))
    storage.create_json(spark, marker_path, counts)
    return counts
