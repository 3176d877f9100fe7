"""Prefix filtering (Chaudhuri, Ganti and Kaushik 2006) to split a large, sparse cluster into small candidate groups.

Each text's shingles are sorted by ascending frequency. Two texts can reach the similarity threshold only if their
first shared shingle occurs early enough in both to leave sufficient overlap. Those leading shingles are the text's
prefix. Only texts that share a prefix shingle need to be compared, which excludes pairs that share only boilerplate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    greatest,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from landfall.llm.corpus import materialize_and_clean_shuffle
from landfall.operators.skew import SkewAwareLookup

# Shingles that occur in more than this fraction of a cluster's prefixes share a single group instead of one each.
COMMON_SHINGLE_FRACTION = 1 / 16


def _cross_label_shingle_stats(
    occurrences: DataFrame, *extra_aggs: Column
) -> SkewAwareLookup:
    """Build a lookup of `frequency` and extra aggregates for shingles shared by texts with different labels."""
    is_cross_label = (F.min("label") != F.max("label")).alias("mixed")
    stats = (
        occurrences.groupBy("shingle")
        .agg(is_cross_label, count("*").alias("frequency"), *extra_aggs)
        .filter("mixed")
        .drop("mixed")
    )
    return SkewAwareLookup(
        stats.withColumn("rows", col("frequency")), "shingle", "rows"
    )


def build_prefix_groups(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Build candidate groups so that any two similar nodes in a cluster with different labels share a group.

    :param shingle_sets: one row per `node` with its hashed `shingles`, `label`, `bytes`, cluster id (`group`) and
        cluster `size`.
    :returns: a DataFrame with `group`, `node`, `label` and `bytes`.
    """
    shingle_sets, _ = materialize_and_clean_shuffle(
        shingle_sets.withColumn("n", size("shingles").cast("long")), "shingles"
    )
    occurrences = shingle_sets.select(
        "node", "label", "n", explode("shingles").alias("shingle")
    )
    shared_shingles = _cross_label_shingle_stats(
        occurrences, F.min("n").alias("smallest")
    ).attach(occurrences.select("node", "shingle"), col("node"))
    sorted_by_frequency = sort_array(
        collect_list(struct("frequency", "shingle", "smallest"))
    ).alias("shared")
    sorted_sets = shingle_sets.join(
        shared_shingles.groupBy("node").agg(sorted_by_frequency), "node"
    )

    def is_in_prefix(shingle: Column, index: Column) -> Column:
        remaining = (size("shared") - index).cast("long")
        return 100 * remaining >= percent * (
            col("n") + greatest(shingle["smallest"], remaining) - remaining
        )

    prefix = F.filter("shared", is_in_prefix)["shingle"]
    prefixes, _ = materialize_and_clean_shuffle(
        sorted_sets.withColumn("shingle", explode(prefix)).drop("shingles", "shared"),
        "prefixes",
    )
    # Key each group by a hash of its members, so shingles shared by exactly the same texts collapse into one group.
    shared_prefixes = _cross_label_shingle_stats(
        prefixes, bit_xor(xxhash64("node")).alias("members")
    ).attach(prefixes, col("node"))
    group = when(
        col("frequency") > COMMON_SHINGLE_FRACTION * col("size"), col("group")
    ).otherwise(col("members"))
    return materialize_and_clean_shuffle(
        shared_prefixes.select(
            group.alias("group"), "node", "label", "bytes"
        ).distinct(),
        "groups",
    )[0]
