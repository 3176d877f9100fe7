"""Shared CLI option definitions and helpers that convert parsed arguments into job settings."""

import datetime as dt
import json
import os
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from landfall.schemas import READING_SCHEMA
from landfall.sinks.dated import DatedDataset, run_date_text
from landfall.sinks.files import FORMATS, Layout
from landfall.sinks.streams import AVAILABLE_NOW, Trigger, every
from landfall.sources.documents import open_document_store
from landfall.sources.files import UNLIMITED_FILE_AGE
from landfall.sources.slices import Slices, balanced_slices, even_slices
from landfall.sources.tables import DEFAULT_CONNECTIONS, open_database
from landfall.sources.topics import offsets_from_json, open_topic

PASSWORD_ENV_VAR = "LANDFALL_DB_PASSWORD"


def setting(text: str) -> str:
    """Return `text`, resolving ``env:NAME`` from the environment to keep credentials off the command line."""
    return (
        os.environ.get(text.removeprefix("env:"), "")
        if text.startswith("env:")
        else text
    )


def key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, setting(value)


def instant(text: str) -> dt.datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no time zone."""
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def place(text: str) -> dt.datetime | dict[int, int]:
    return (
        offsets_from_json(json.loads(text)) if text.startswith("{") else instant(text)
    )


def stream_start(text: str) -> str | dict[int, int]:
    return (
        text if text in ("earliest", "latest") else offsets_from_json(json.loads(text))
    )


def slice_bound(text: str) -> int | dt.date | dt.datetime:
    if text.removeprefix("-").isdigit():
        return int(text)
    return instant(text) if ":" in text else dt.date.fromisoformat(text)


def _connector_options(connector: str) -> dict:
    return {
        "type": key_value,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": f"an option of the {connector} connector; the value may be env:NAME",
    }


OPTIONS: dict[str, dict] = {
    "database": {
        "type": setting,
        "required": True,
        "help": "a jdbc: URL, a folder of exports, or env:NAME",
    },
    "user": {
        "type": setting,
        "help": f"the database user, whose password is read from {PASSWORD_ENV_VAR}",
    },
    "jdbc-option": _connector_options("JDBC"),
    "table": {"required": True},
    "tables": {"nargs": "+", "required": True},
    "key": {"required": True, "help": "the column that identifies a row"},
    "slices": {
        "type": int,
        "default": DEFAULT_CONNECTIONS,
        "help": "connections per table (default: %(default)s)",
    },
    "split-column": {
        "help": "the integer, date or timestamp column to slice by; by default the primary key"
    },
    "split-columns": {
        "type": key_value,
        "nargs": "+",
        "default": [],
        "metavar": "TABLE=COLUMN",
    },
    "bounds": {
        "type": slice_bound,
        "nargs": 2,
        "default": (),
        "help": "the range to slice; by default looked up",
    },
    "balance-on": {
        "metavar": "DATASET",
        "help": "cut slices that this dataset's latest snapshot fills equally",
    },
    "documents": {
        "type": setting,
        "required": True,
        "help": "a mongodb:// URI, a folder of exports, or env:NAME",
    },
    "documents-database": {"help": "the name of the MongoDB database"},
    "mongo-option": _connector_options("MongoDB"),
    "collections": {"nargs": "+", "required": True},
    "collection": {"required": True},
    "exports": {"required": True, "help": "a folder of exported datasets"},
    "declared": {
        "type": json.loads,
        "help": 'the required fields, such as {"name": "string", "size.kw": "number"}',
    },
    "messages": {
        "type": setting,
        "required": True,
        "help": "kafka://host:port, a folder of topics, or env:NAME",
    },
    "topic": {"required": True},
    "kafka-option": _connector_options("Kafka"),
    "payload-schema": {
        "help": "the payload's fields in DDL; by default those of a sensor reading"
    },
    "start": {
        "type": place,
        "help": 'an instant, or offsets per partition such as {"0": 120}; by default earliest',
    },
    "end": {
        "type": place,
        "help": "like --start, but excluded; by default the topic's end",
    },
    "until": {
        "type": instant,
        "help": "stop at this instant instead of the topic's end",
    },
    "first-start": {
        "type": stream_start,
        "default": "earliest",
        "help": "earliest, latest or offsets per partition",
    },
    "source": {"required": True, "help": "a file or folder to read"},
    "rows": {
        "type": int,
        "default": 20,
        "help": "how many rows to print (default: %(default)s)",
    },
    "target": {"required": True, "help": "the folder to write below"},
    "run-date": {"type": run_date_text, "help": "yyyyMMdd; by default today in UTC"},
    "format": {"choices": FORMATS, "default": "json", "help": "default: %(default)s"},
    "files": {"type": int, "help": "write this many files instead of one per task"},
    "file-per-task": {
        "action": "store_true",
        "help": "let each task write a file, as large collections need",
    },
    "microseconds": {
        "action": "store_true",
        "help": "do not cut timestamps in JSON to milliseconds",
    },
    "checkpoint": {
        "required": True,
        "help": "a shared folder that belongs to this stream and target",
    },
    "every": {"type": int, "metavar": "SECONDS", "help": "the pause between batches"},
    "until-caught-up": {
        "action": "store_true",
        "help": "stop at the present end instead of running on",
    },
    "outputs": {
        "nargs": "+",
        "choices": ("json", "parquet"),
        "default": ("json", "parquet"),
    },
    "keep-positions": {
        "action": "store_true",
        "help": "land each message's partition and offset, for audits",
    },
    "remember-days": {
        "type": int,
        "default": UNLIMITED_FILE_AGE.days,
        "help": "forget files this much older than the newest",
    },
    "buckets": {
        "type": int,
        "help": "cut the table into this many parts by key; fixed by the first start",
    },
    "keep-minutes": {
        "type": float,
        "default": 60,
        "help": "how long readers may use a superseded state (default: 60)",
    },
    "hours": {"type": float},
    "name": {"required": True},
    "store-endpoint": {
        "help": "the URL of an S3-compatible store; keys: AWS_ACCESS_KEY_ID, AWS_SECRET_ACCESS_KEY"
    },
}

DATABASE_OPTIONS = ("database", "user", "jdbc-option", "slices")
JDBC_PARTITION_OPTIONS = ("split-column", "bounds", "balance-on")
DOCUMENT_STORE_OPTIONS = ("documents", "documents-database", "mongo-option")
TOPIC_OPTIONS = ("messages", "topic", "kafka-option")
DATED_TARGET_OPTIONS = ("target", "run-date")
LAYOUT_OPTIONS = ("format", "files", "microseconds")
STREAMING_OPTIONS = ("checkpoint", "every", "until-caught-up")


@dataclass(frozen=True)
class Command:
    """A subcommand that takes its name and help text from its handler's name and docstring."""

    run: Callable[[SparkSession, Namespace], None]
    options: Sequence[str]
    overrides: Mapping[str, dict]

    @property
    def name(self) -> str:
        return self.run.__name__.replace("_", "-")

    @property
    def summary(self) -> str:
        return self.run.__doc__


class CommandRegistry(list[Command]):
    def add(self, *options: str, **overrides: dict) -> Callable:
        """Return a decorator that registers a function as a command with the given options and overrides."""
        option_overrides = {
            name.replace("_", "-"): override for name, override in overrides.items()
        }

        def register(handler: Callable) -> Callable:
            self.append(Command(handler, options, option_overrides))
            return handler

        return register


def resolve_connectors(args: Namespace) -> None:
    """Replace the connection strings in `args` with connectors, validating their settings before Spark starts."""
    if "database" in args:
        password = os.environ.get(PASSWORD_ENV_VAR)
        args.database = open_database(
            args.database, args.user, password, dict(args.jdbc_option), args.slices
        )
    if "documents" in args:
        args.documents = open_document_store(
            args.documents, args.documents_database, dict(args.mongo_option)
        )
    if "messages" in args:
        args.topic = open_topic(args.messages, args.topic, dict(args.kafka_option))


def run_date(args: Namespace) -> str:
    return getattr(args, "run_date", None) or run_date_text(
        dt.datetime.now(dt.timezone.utc)
    )


def layout_from_args(args: Namespace) -> Layout:
    return Layout(args.format, args.files, args.microseconds)


def slices(spark: SparkSession, args: Namespace) -> Slices | None:
    if not args.split_column:
        return None
    if args.balance_on:
        snapshot_df = DatedDataset(spark, args.balance_on).read_as_of(run_date(args))
        if args.split_column in snapshot_df.columns:
            return balanced_slices(args.split_column, args.slices, snapshot_df)
    lower, upper = args.bounds or args.database.value_range(
        spark, args.table, args.split_column
    )
    return even_slices(args.split_column, args.slices, lower, upper)


def payload_schema(args: Namespace) -> StructType:
    return (
        StructType.fromDDL(args.payload_schema)
        if args.payload_schema
        else READING_SCHEMA
    )


def trigger(args: Namespace) -> Trigger:
    if args.until_caught_up:
        return AVAILABLE_NOW
    return every(args.every) if args.every else None
