"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from landfall.functions.columns import column


def latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls sort lowest.

    Partial aggregation shuffles only one row per key and task, so hot keys add no extra cost.
    Applying this to the union of its own output and new rows is an idempotent upsert.
    """
    latest_row = max_by(
        struct(*map(column, df.columns)), struct(*map(column, order_by))
    )
    return (
        df.groupBy(*map(column, key_columns))
        .agg(latest_row.alias("_winner"))
        .select("_winner.*")
    )
