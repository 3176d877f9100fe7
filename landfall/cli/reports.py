"""Commands that compute a report and either print it or write it as a dated Parquet snapshot."""

from pyspark.sql import DataFrame

from landfall.cli.options import (
    DATABASE_OPTIONS,
    DATED_TARGET_OPTIONS,
    TOPIC_OPTIONS,
    CommandRegistry,
    run_date,
)
from landfall.operators import (
    contacts,
    device_models,
    devices,
    documents,
    regions,
    topic_health,
)
from landfall.operators.profiling import profile_columns
from landfall.operators.rows import tag_source
from landfall.operators.sales import file_report, roll_up_sales
from landfall.operators.snapshots import diff_snapshots
from landfall.plans import lake
from landfall.plans.tables import reconcile_snapshot
from landfall.queries.catalog import BUILTIN_QUERIES
from landfall.runtime import storage
from landfall.schemas import READING_SCHEMA
from landfall.sinks.dated import DatedDataset
from landfall.sinks.files import PARQUET
from landfall.sinks.screened import ScreenedOutput
from landfall.sinks.stored_table import StoredTable
from landfall.sources.documents import ExportedCollections
from landfall.sources.files import read_lines

COMMANDS = CommandRegistry()

_TOPIC_REPORTS = {
    "offset-gaps": topic_health.offset_gaps,
    "payload-fields": lambda messages: topic_health.profile_payload_fields(
        messages, READING_SCHEMA
    ),
    "lateness": devices.lateness,
    "daily-summary": devices.daily_summary,
    "active-devices": devices.active_devices,
    "usual-bands": devices.usual_bands,
    "anomalies": device_models.anomaly_scores,
    "filled-humidity": device_models.fill_humidity,
    "regions": lambda messages: regions.cluster_service_regions(
        regions.latest_positions(messages)
    ),
}
_COLLECTION_REPORTS = {
    "fields": documents.field_inventory,
    "sampled-fields": documents.sampled_fields,
    "leaves": documents.flatten_documents,
    "copies": documents.copied_documents,
}


def _report_command(*options: str, **overrides: dict):
    target_override = {
        "required": False,
        "help": "land the whole report below this folder instead of printing some rows",
    }
    return COMMANDS.add(
        *options, *DATED_TARGET_OPTIONS, "rows", target=target_override, **overrides
    )


def _output_report(report_df: DataFrame, args) -> None:
    if args.target:
        DatedDataset(report_df.sparkSession, args.target).write(
            report_df, run_date(args), PARQUET
        )
    else:
        report_df.show(args.rows, truncate=False)


def _read_snapshot(spark, args) -> DataFrame:
    return DatedDataset(spark, args.source).read_as_of(run_date(args)).drop("run_date")


@_report_command(
    "name", *TOPIC_OPTIONS, "start", "end", name={"choices": _TOPIC_REPORTS}
)
def report_topic(spark, args):
    """Report on a topic's messages or the devices that produced them."""
    _output_report(
        _TOPIC_REPORTS[args.name](args.topic.read(spark, args.start, args.end)), args
    )


@_report_command(
    *TOPIC_OPTIONS, "source", "format", format={"choices": ("json", "parquet")}
)
def audit_landing(spark, args):
    """Find topic offsets that are missing or duplicated in a directory of ingested messages."""
    offsets_df = (
        spark.read.schema("msg_partition int, msg_offset long")
        .format(args.format)
        .load(args.source)
    )
    if not offsets_df.filter("msg_partition IS NULL OR msg_offset IS NULL").isEmpty():
        raise ValueError(
            f"{args.source} has rows without a position; use archive-topic or --keep-positions"
        )
    _output_report(
        topic_health.find_landing_discrepancies(args.topic.read(spark), offsets_df),
        args,
    )


@_report_command("name", "exports", "collection", name={"choices": _COLLECTION_REPORTS})
def report_collection(spark, args):
    """Report on the documents of an exported collection."""
    documents_df = ExportedCollections(args.exports).documents(spark, args.collection)
    _output_report(
        _COLLECTION_REPORTS[args.name](
            tag_source(documents_df, args.collection, "collection")
        ),
        args,
    )


@_report_command("source")
def audit_lake(spark, args):
    """List JSON files with their sizes, record counts and any corruption."""
    _output_report(lake.audit_lake(spark, args.source), args)


@_report_command("source")
def read_as_of(spark, args):
    """Read a dataset of dated snapshots as of the run date."""
    _output_report(_read_snapshot(spark, args), args)


@_report_command("source")
def read_table(spark, args):
    """Read the current state of a merged table."""
    _output_report(StoredTable(spark, args.source).read(), args)


@COMMANDS.add("source")
def list_superseded(spark, args):
    """Print directories that a merged table no longer needs or that reruns of a dataset have replaced."""
    for folder in StoredTable(
        spark, args.source
    ).superseded_folders() + storage.list_replaced_folders(spark, args.source):
        print(folder)


@_report_command("source")
def profile_snapshots(spark, args):
    """Profile every column of every dated snapshot of a dataset."""
    profile_df = profile_columns(
        DatedDataset(spark, args.source).read_all(), by="run_date"
    )
    _output_report(profile_df.withColumnRenamed("run_date", "snapshot"), args)


@_report_command(*DATABASE_OPTIONS, "table", "key", "source")
def diff_table(spark, args):
    """List the inserts, updates and deletes in a table since its latest snapshot."""
    _output_report(
        diff_snapshots(
            _read_snapshot(spark, args), args.database.read(spark, args.table), args.key
        ),
        args,
    )


@_report_command(*DATABASE_OPTIONS, "table", "source")
def reconcile_table(spark, args):
    """Reconcile the run date's snapshot with its source table, column by column."""
    _output_report(
        reconcile_snapshot(
            spark, args.database, args.table, args.source, run_date(args)
        ),
        args,
    )


@_report_command(*DATABASE_OPTIONS, "table")
def group_duplicates(spark, args):
    """Group the contacts in a table that share a phone number or email address."""
    _output_report(
        contacts.find_duplicate_groups(args.database.read(spark, args.table)), args
    )


@_report_command(*DATABASE_OPTIONS, "table", "exports", "collection")
def country_coverage(spark, args):
    """Count a table's brokers and a collection's installations per country."""
    installations_df = ExportedCollections(args.exports).documents(
        spark, args.collection
    )
    _output_report(
        contacts.coverage_by_country(
            args.database.read(spark, args.table), installations_df
        ),
        args,
    )


@_report_command("source")
def check_sales_files(spark, args):
    """Report header validity, invalid lines, totals and duplicates for each sales CSV file."""
    _output_report(file_report(read_lines(spark, args.source)), args)


@_report_command("source")
def total_sales(spark, args):
    """Roll up the sales that load-sales accepted on the run date by month, region and category."""
    _output_report(
        roll_up_sales(ScreenedOutput(spark, args.source, run_date(args)).accepted()),
        args,
    )


@_report_command(
    "name",
    "exports",
    name={"choices": BUILTIN_QUERIES, "metavar": "RUN", "help": "one of: %(choices)s"},
)
def run_on_exports(spark, args):
    """Run a built-in query against a directory of sample exports."""
    _output_report(BUILTIN_QUERIES[args.name](spark, args.exports), args)
