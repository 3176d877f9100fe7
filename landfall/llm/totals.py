"""Distributed prefix sums that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, xxhash64

from landfall.operators.skew import SkewAwareLookup
from landfall.runtime.workspace import materialize

ROWS_PER_BLOCK = 100_000
MIN_BLOCKS = 256


def assign_range_block(fraction: Column, rows: int) -> Column:
    """Bucket `fraction`, uniformly distributed over [0, 1], into task-sized blocks given the row count `rows`."""
    return floor(fraction * max(MIN_BLOCKS, rows // ROWS_PER_BLOCK))


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to [0, 1], preserving order."""
    return hash_value / float(2**64) + 0.5


def with_exclusive_prefix_sum(
    rows: DataFrame,
    name: str,
    value: Column,
    group_cols: Sequence[str],
    block_id: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add a column `name` containing the sum of `value` over the preceding rows in each group.

    A single window per group would process a large group in one task. Instead, rows are sorted and summed within
    blocks, and only the block totals are summed across the group. `rows` is read twice and should be materialized.

    :param group_cols: non-null grouping columns. If empty, all rows form one group.
    :param block_id: a range block index that is non-decreasing when rows are sorted by `order_cols`.
    """

    def exclusive_sum(column: Column, window) -> Column:
        return (
            F.sum(column).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - column
        )

    blocked_df = rows.withColumn("_block", block_id)
    block_keys = [*group_cols, "_block"]
    totals_df = blocked_df.groupBy(*block_keys).agg(F.sum(value).alias("_total"))
    offsets_df = totals_df.select(
        *block_keys,
        exclusive_sum(
            col("_total"), Window.partitionBy(*group_cols).orderBy("_block")
        ).alias("_base"),
    )
    prefix_sum = col("_base") + exclusive_sum(
        value, Window.partitionBy(*block_keys).orderBy(*order_cols)
    )
    return (
        blocked_df.join(offsets_df, block_keys)
        .withColumn(name, prefix_sum)
        .drop("_block", "_base")
    )


def rehash_frequent_ties(
    rows: DataFrame, hash_col: str, identity: Sequence[str] = (), tolerated: int = 1
) -> DataFrame:
    """Assign each row its own hash when more than `tolerated` rows share a value of `hash_col`.

    Duplicate rows would otherwise be adjacent in a shuffled ordering and all fall into one block, so they are
    numbered and rehashed. Duplicates are interchangeable, so the result is deterministic however they are numbered.

    :param rows: a materialized DataFrame with a unique row number in the `row` column.
    :param identity: non-null columns that distinguish hash collisions from true duplicates.
    """
    frequent_hashes = SkewAwareLookup(
        rows.groupBy(hash_col).count().filter(col("count") > tolerated),
        hash_col,
        "count",
    )
    if not frequent_hashes.size:
        return rows
    tied_df = frequent_hashes.attach(rows, col("row"), "left_semi")
    block_id = expr(f"row DIV {ROWS_PER_BLOCK}")
    numbered_df = with_exclusive_prefix_sum(
        tied_df, "_copy", lit(1), [hash_col, *identity], block_id, ["row"]
    )
    rehashed_df, _ = materialize(
        numbered_df.withColumn(hash_col, xxhash64(hash_col, *identity, "_copy")).drop(
            "_copy"
        ),
        "ties",
    )
    return frequent_hashes.attach(rows, col("row"), "left_anti").unionByName(
        rehashed_df
    )
