"""Helpers for passing small, bounded control data (counts, offsets, dates) between DataFrames and the driver."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# Control data has one row per run date or topic partition. Exceeding this limit means the wrong column was passed.
MAX_CONTROL_ROWS = 1_000_000
MAX_CONCURRENT_JOBS = 4


def collect_control_rows(rows: DataFrame, description: str) -> list[Row]:
    """Collect control data, raising if it exceeds `MAX_CONTROL_ROWS` to avoid exhausting driver memory."""
    collected = rows.limit(MAX_CONTROL_ROWS + 1).collect()
    if len(collected) > MAX_CONTROL_ROWS:
        raise ValueError(f"more than {MAX_CONTROL_ROWS} {description}")
    return collected


def collect_distinct_values(rows: DataFrame, column: str) -> list:
    """Return the sorted, distinct non-null values of a low-cardinality column, such as a run date."""
    distinct_df = rows.select(column).filter(col(column).isNotNull()).distinct()
    return sorted(
        row[0] for row in collect_control_rows(distinct_df, f"values of {column}")
    )


def create_control_table(spark: SparkSession, **columns: Sequence) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def join_control_table(
    rows: DataFrame, key: str, how: str, **columns: Sequence
) -> DataFrame:
    """Join a control table to `rows`, broadcasting it when small because its few keys would skew a shuffle."""
    control_df = create_control_table(rows.sparkSession, **columns)
    return rows.join(
        broadcast(control_df) if len(columns[key]) <= MAX_CONTROL_ROWS else control_df,
        key,
        how,
    )


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Attach a row count observation. Call the returned function after the write completes to get the count."""
    observation = Observation()
    return (
        rows.observe(observation, count("*").alias("rows")),
        lambda: observation.get["rows"],
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the block. Lineage is kept, so partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent steps as concurrent Spark jobs, waiting for all to finish before raising any error."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}
