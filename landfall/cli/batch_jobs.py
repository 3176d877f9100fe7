"""Commands that run a batch job once."""

from dataclasses import replace

from landfall.cli import options
from landfall.cli.options import (
    DATABASE_OPTIONS,
    DATED_TARGET_OPTIONS,
    DOCUMENT_STORE_OPTIONS,
    LAYOUT_OPTIONS,
    JDBC_PARTITION_OPTIONS,
    TOPIC_OPTIONS,
    CommandRegistry,
    run_date,
)
from landfall.functions.columns import column
from landfall.functions.conversions import compact_date
from landfall.operators.payloads import outbox_to_payloads
from landfall.plans import csv_files, documents, full_load, lake, tables, topics
from landfall.schemas import DECLARED_FIELDS
from landfall.sinks.dated import DatedDataset
from landfall.sinks.screened import ScreenedOutput
from landfall.sources.documents import ExportedCollections
from landfall.sources.files import read_lake_files, read_lines
from landfall.sources.slices import even_slices

COMMANDS = CommandRegistry()


@COMMANDS.add(
    *DATABASE_OPTIONS,
    "table",
    *JDBC_PARTITION_OPTIONS,
    *DATED_TARGET_OPTIONS,
    *LAYOUT_OPTIONS
)
def snapshot_table(spark, args):
    """Write a full table as a dated snapshot."""
    layout = options.layout_from_args(args)
    partitioning = options.slices(spark, args)
    tables.snapshot_table(
        spark,
        args.database,
        args.table,
        args.target,
        run_date(args),
        layout,
        partitioning,
    )


@COMMANDS.add(
    *DATABASE_OPTIONS,
    "tables",
    "split-columns",
    *DATED_TARGET_OPTIONS,
    *LAYOUT_OPTIONS,
    "rows",
    rows={"default": 1000}
)
def snapshot_database(spark, args):
    """Snapshot multiple tables and print the row and null counts for each column written."""
    partitioning_by_table = {
        table: even_slices(
            split_column,
            args.slices,
            *args.database.value_range(spark, table, split_column)
        )
        for table, split_column in args.split_columns
    }
    output_args = args.target, run_date(args), options.layout_from_args(args)
    tables.snapshot_database(
        spark, args.database, args.tables, *output_args, partitioning_by_table
    ).show(args.rows)


@COMMANDS.add(*DATABASE_OPTIONS, "table", "key", *DATED_TARGET_OPTIONS)
def load_new_rows(spark, args):
    """Append rows whose auto-increment key is above the saved high-water mark."""
    tables.load_table_increment(
        spark,
        args.database,
        args.table,
        args.key,
        args.target,
        run_date(args),
        args.slices,
    )


@COMMANDS.add("source", "key", "target")
def upsert_snapshots(spark, args):
    """Upsert a dataset's new dated snapshots into its current-state table."""
    tables.upsert_snapshots(
        spark, DatedDataset(spark, args.source).read_each(), args.key, args.target
    )


@COMMANDS.add("source", "key", "target")
def write_history(spark, args):
    """Build a history table of row versions from a dataset's dated snapshots."""
    dataset = DatedDataset(spark, args.source)
    snapshots_df = dataset.read_all().withColumn(
        "run_date", compact_date(column("run_date"))
    )
    snapshot_dates = [snapshot.day for snapshot in dataset.snapshots()]
    tables.write_history(
        spark, snapshots_df, args.key, "run_date", snapshot_dates, args.target
    )


@COMMANDS.add(
    *DOCUMENT_STORE_OPTIONS,
    "collections",
    *DATED_TARGET_OPTIONS,
    *LAYOUT_OPTIONS,
    "file-per-task",
    files={"help": "by default one for JSON"}
)
def merge_collections(spark, args):
    """Tag collections with their source, union them and write a dated snapshot."""
    layout = options.layout_from_args(args)
    if not (args.files or args.file_per_task or args.format == "parquet"):
        layout = replace(layout, num_files=1)
    documents.merge_collections(
        spark, args.documents, args.collections, args.target, run_date(args), layout
    )


@COMMANDS.add("exports", "collection", "declared", *DATED_TARGET_OPTIONS)
def validate_collection(spark, args):
    """Write documents that match the declared schema and quarantine the rest."""
    documents_df = ExportedCollections(args.exports).documents(spark, args.collection)
    declared_fields = args.declared or DECLARED_FIELDS.get(args.collection)
    documents.validate_collection(
        spark, documents_df, declared_fields, args.target, run_date(args)
    )


@COMMANDS.add("exports", "collection", "target")
def upsert_catalog(spark, args):
    """Upsert product documents into the catalog table."""
    documents.upsert_catalog(
        spark,
        ExportedCollections(args.exports).documents(spark, args.collection),
        args.target,
    )


@COMMANDS.add(
    *TOPIC_OPTIONS,
    "payload-schema",
    *DATED_TARGET_OPTIONS,
    *LAYOUT_OPTIONS,
    format={"default": "json_array"}
)
def backfill_topic(spark, args):
    """Parse an entire topic and write it as a dated snapshot."""
    layout = options.layout_from_args(args)
    schema = options.payload_schema(args)
    topics.backfill_topic(
        spark, args.topic, args.target, run_date(args), layout, schema
    )


@COMMANDS.add(*TOPIC_OPTIONS, "payload-schema", *DATED_TARGET_OPTIONS)
def archive_topic(spark, args):
    """Archive an entire topic as Parquet, with both raw and parsed messages."""
    topics.archive_topic(
        spark, args.topic, args.target, run_date(args), options.payload_schema(args)
    )


@COMMANDS.add(*TOPIC_OPTIONS, "payload-schema", "start", "end", "target")
def replay_range(spark, args):
    """Re-ingest an offset or timestamp range from a topic."""
    topics.replay_range(
        spark,
        args.topic,
        args.start,
        args.end,
        args.target,
        options.payload_schema(args),
    )


@COMMANDS.add(*TOPIC_OPTIONS, "payload-schema", "until", *DATED_TARGET_OPTIONS)
def load_new_messages(spark, args):
    """Append the messages that are new since the last run."""
    schema = options.payload_schema(args)
    topics.load_new_messages(
        spark, args.topic, args.target, run_date(args), args.until, schema=schema
    )


@COMMANDS.add(*TOPIC_OPTIONS, "payload-schema", *DATED_TARGET_OPTIONS)
def screen_messages(spark, args):
    """Write a topic's valid messages and quarantine the malformed ones."""
    topics.screen_messages(
        spark, args.topic, args.target, run_date(args), options.payload_schema(args)
    )


@COMMANDS.add("source", *DATED_TARGET_OPTIONS)
def repair_quarantine(spark, args):
    """Land the readings that can be recovered from what screen-messages set aside on the run date."""
    topics.repair_quarantine(
        spark,
        ScreenedOutput(spark, args.source, run_date(args)),
        args.target,
        run_date(args),
    )


@COMMANDS.add(*TOPIC_OPTIONS, "target")
def repair_landing(spark, args):
    """Repair a merged readings table from its topic: backfill missing rows, deduplicate and correct values."""
    topics.repair_landing(spark, args.topic, args.target).read().groupBy(
        "action"
    ).count().show()


@COMMANDS.add(*DATABASE_OPTIONS, "table", *JDBC_PARTITION_OPTIONS, *TOPIC_OPTIONS)
def publish_table(spark, args):
    """Publish each row of a table as a JSON message. A day_text column is sent as the timestamp field."""
    table_df = args.database.read(spark, args.table, options.slices(spark, args))
    topics.publish_rows(outbox_to_payloads(table_df), args.topic)


@COMMANDS.add("source", "rows")
def preview_csv(spark, args):
    """Print a preview of the rows in CSV files."""
    csv_files.preview_csv(spark, args.source, args.rows)


@COMMANDS.add("source", *DATED_TARGET_OPTIONS, *LAYOUT_OPTIONS)
def land_csv(spark, args):
    """Ingest CSV files as a dated snapshot, with all columns as strings."""
    csv_files.land_csv(
        spark, args.source, args.target, run_date(args), options.layout_from_args(args)
    )


@COMMANDS.add("source", *DATED_TARGET_OPTIONS)
def load_sales(spark, args):
    """Load sales CSV files into a typed table and quarantine invalid lines."""
    csv_files.load_sales(
        spark, read_lines(spark, args.source), args.target, run_date(args)
    )


@COMMANDS.add(
    *DATABASE_OPTIONS,
    "table",
    *JDBC_PARTITION_OPTIONS,
    *DOCUMENT_STORE_OPTIONS,
    "collections",
    *TOPIC_OPTIONS,
    "source",
    *DATED_TARGET_OPTIONS
)
def load_all(spark, args):
    """Ingest a table, collections, a topic and CSV files under one run date, resuming after a failure."""
    partitioning = options.slices(spark, args)
    sources = full_load.Sources(
        args.database,
        args.table,
        args.documents,
        args.collections,
        args.topic,
        args.source,
        partitioning,
    )
    full_load.load_all_sources(spark, sources, args.target, run_date(args)).show()


@COMMANDS.add("source", *DATED_TARGET_OPTIONS)
def compact_lake(spark, args):
    """Compact small JSON files of readings into Parquet partitioned by measurement date."""
    lake.compact_readings(
        spark, read_lake_files(spark, args.source), args.target, run_date(args)
    )


@COMMANDS.add("source", *DATED_TARGET_OPTIONS)
def merge_lake(spark, args):
    """Merge overlapping backfills and streaming output into deduplicated readings."""
    lake.merge_overlaps(
        spark, read_lake_files(spark, args.source), args.target, run_date(args)
    )


@COMMANDS.add("source", *TOPIC_OPTIONS)
def replay_lake(spark, args):
    """Republish JSON Lines files from the lake to a topic."""
    lake.replay_to_topic(read_lake_files(spark, args.source), args.topic)
