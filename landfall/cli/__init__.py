"""Command-line interface with one subcommand per job. Exits with 1 on job failure and 2 on a usage error."""

import argparse
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

import landfall
from landfall.cli import batch_jobs, reports, stream_jobs
from landfall.cli.options import OPTIONS, resolve_connectors
from landfall.runtime.reporting import JobFailed, MissingSetting, log, reported
from landfall.runtime.session import build_session
from landfall.runtime.workspace import temporary_workspaces
from landfall.sinks.object_store import ObjectStore

COMMANDS = [*batch_jobs.COMMANDS, *stream_jobs.COMMANDS, *reports.COMMANDS]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="landfall", description=landfall.__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        for option in (*command.options, "store-endpoint"):
            subparser.add_argument(
                f"--{option}", **OPTIONS[option] | command.overrides.get(option, {})
            )
        subparser.set_defaults(command=command)
    return parser


@contextmanager
def _spark_session(name: str, store: ObjectStore | None) -> Iterator[SparkSession]:
    """Yield the active session and leave it running, or create one and stop it on exit."""
    if active_session := SparkSession.getActiveSession():
        if store:
            store.connect(active_session)
        yield active_session
    else:
        with build_session(
            f"landfall {name}", store.session_settings() if store else {}
        ) as spark:
            yield spark


def _object_store(endpoint: str | None) -> ObjectStore | None:
    if endpoint is None:
        return None
    store = ObjectStore.with_keys_from_environment(endpoint)
    log.info("object store settings: %s", store.loggable_settings())
    return store


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    name = args.command.name
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        store = _object_store(args.store_endpoint)
        resolve_connectors(args)
        with reported(name), _spark_session(
            name, store
        ) as spark, temporary_workspaces():
            args.command.run(spark, args)
    except (JobFailed, MissingSetting) as error:
        log.error("%s", error)
        return 1
    return 0
