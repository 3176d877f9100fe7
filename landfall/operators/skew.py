"""Lookup joins for data with skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from landfall.runtime.workspace import materialize

# A narrow table with at most this many rows takes only a few megabytes, so it is safe to broadcast.
MAX_BROADCAST_KEYS = 100_000
ROWS_PER_SALT = 200_000


class SkewAwareLookup:
    """A narrow lookup table with one row per key, materialized once and joined without creating skewed tasks.

    A small table is broadcast. A larger one uses a shuffle join, with each hot key salted in proportion to its
    row count. In that case only the list of hot keys is broadcast, capped at `MAX_BROADCAST_KEYS`. Any key
    beyond the cap holds a tiny share of the rows and is joined unsalted.

    :param weight_column: the column holding the number of rows each key will match in the join.
    """

    def __init__(self, table: DataFrame, key: str, weight_column: str):
        self.table, self.size = materialize(table, "lookup")
        self._key = key
        self._weight = weight_column

    def attach(self, rows: DataFrame, spread: Column, how: str = "inner") -> DataFrame:
        """Join the lookup columns onto `rows`. The salt is hashed from `spread`, which must vary within each key."""
        key = self._key
        lookup = self.table.drop(self._weight)
        if self.size <= MAX_BROADCAST_KEYS:
            return rows.join(broadcast(lookup), key, how)
        skewed_keys = self.table.filter(col(self._weight) > ROWS_PER_SALT).orderBy(
            desc(self._weight), key
        )
        hot_key_salt_count = ceil(col(self._weight) / ROWS_PER_SALT).alias("_salts")
        hot_keys = broadcast(
            skewed_keys.limit(MAX_BROADCAST_KEYS).select(key, hot_key_salt_count)
        )
        salt_count = coalesce("_salts", lit(1))
        salted = rows.join(hot_keys, key, "left").withColumn(
            "_salt", pmod(xxhash64(spread), salt_count)
        )
        replicated_lookup = lookup.join(hot_keys, key, "left").withColumn(
            "_salt", explode(sequence(lit(0), salt_count - 1))
        )
        return (
            salted.drop("_salts")
            .join(replicated_lookup.drop("_salts"), [key, "_salt"], how)
            .drop("_salt")
        )
