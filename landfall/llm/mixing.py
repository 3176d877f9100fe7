"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of shuffled documents, repeated for further epochs until its target is reached. A sample's
virtual finish time is its queue's cumulative word count, including that sample, divided by the source's target
weight. The mix is all samples ordered by finish time and truncated at the budget. Source proportions therefore hold
in every prefix of the mix, to within one document per source.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    xxhash64,
)

from landfall.llm.corpus import (
    WORD_PATTERN,
    doc_id,
    doc_id_from_key,
    row_key,
    materialize_and_clean_shuffle,
    deterministic_salt,
    row_struct,
    sanitize_text,
)
from landfall.llm.totals import (
    assign_range_block,
    hash_to_unit_interval,
    rehash_frequent_ties,
    with_exclusive_prefix_sum,
)
from landfall.operators.skew import SkewAwareLookup
from landfall.runtime.frames import collect_control_rows, create_control_table

Source = str | None
Weights = Mapping[Source, float]

# Samples of a row with more duplicates than this are salted across several tasks.
COPIES_PER_LOT = 10_000


def repeating_weights(*pattern: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns weights to sources by cycling through `pattern`."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, budget: int, max_epochs: int
) -> dict[Source, Fraction]:
    """Allocate `budget` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("a weight is negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    budget_left = Fraction(budget)
    weight_left = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            budget_left * active_weights[source] / weight_left,
            Fraction(max_epochs * sizes[source]),
        )
        budget_left = budget_left - targets[source]
        weight_left = weight_left - active_weights[source]
    return targets


class WeightedSourceMix:
    """A weighted mix of a corpus by its `source` column. Sizes are word counts, and documents are sampled whole.

    Null is treated as a separate source. A null text or one without words has size 0 and is never sampled. Rows with
    null or duplicate ids are separate documents, and duplicate rows are shuffled independently. Ties in finish time
    are broken by source order, and the mix is deterministic for a given `seed`. Other columns pass through, and empty
    input returns no rows. Only one total per source is collected; more than `MAX_CONTROL_ROWS` sources is an error.

    :param weights: a mapping by source, or a function of the sources in code point order with null last. Missing
        sources have weight 0.
    :param budget: the maximum number of words in the mix; defaults to the word count of the corpus.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights | Callable[[Sequence[Source]], Weights],
        budget: int | None = None,
        max_epochs: int = 3,
        seed: int = 0,
    ):
        doc_sizes = docs.select(
            monotonically_increasing_id().alias("row"),
            row_key(docs).alias("key"),
            col("source").cast("string").alias("source"),
            regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long").alias("size"),
            xxhash64(lit(seed), doc_id(), "text").alias("shuffle"),
        )
        materialized, n_docs = materialize_and_clean_shuffle(doc_sizes, "sizes")
        sizes = dict(
            collect_control_rows(materialized.groupBy("source").sum("size"), "sources")
        )
        sources = sorted(sizes, key=lambda source: (source is None, source))
        self.budget = sum(sizes.values()) if budget is None else budget
        weights = weights(sources) if callable(weights) else weights
        self.targets = compute_capped_targets(sizes, weights, self.budget, max_epochs)
        queues = create_control_table(
            docs.sparkSession,
            name=pa.array(sources, pa.string()),
            queue=pa.array(range(len(sources)), pa.int32()),
            source_size=pa.array([sizes[source] for source in sources], pa.int64()),
            target=pa.array(
                [float(self.targets[source]) for source in sources], pa.float64()
            ),
            quota=pa.array(
                [math.ceil(self.targets[source]) for source in sources], pa.int64()
            ),
        )
        self._docs = docs
        shuffled = rehash_frequent_ties(materialized, "shuffle", identity=["key"])
        self._queued = shuffled.join(
            broadcast(queues), col("source").eqNullSafe(col("name"))
        )
        self._draws = self._schedule(n_docs, max_epochs)

    def _schedule(self, count: int, max_epochs: int) -> DataFrame:
        """Return the samples that fit the budget, each with its word offset in the mix as `position`."""
        size = col("size")
        block = assign_range_block(hash_to_unit_interval(col("shuffle")), count)
        with_offsets = with_exclusive_prefix_sum(
            self._queued.filter(size > 0),
            "ahead",
            size,
            ["queue"],
            block,
            ["shuffle", "key", "row"],
        )
        with_epochs = with_offsets.withColumn(
            "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
        )
        queue_offset = col("epoch") * col("source_size") + col("ahead")
        finish_time = ((queue_offset + size) / col("target")).alias("finish")
        within_quota = with_epochs.filter(queue_offset < col("quota")).select(
            "row", "key", "queue", "epoch", "size", finish_time
        )
        samples, count = materialize_and_clean_shuffle(within_quota, "draws")
        # Each queue's samples are spread over virtual time 0 to 1, so equal-width ranges keep the sort balanced.
        time_range = assign_range_block(least("finish", lit(1.0)), count)
        with_positions = with_exclusive_prefix_sum(
            samples, "position", size, [], time_range, ["finish", "queue"]
        )
        return with_positions.filter(col("position") + size <= self.budget)

    def report(self) -> DataFrame:
        """Return each document's `doc_id`, `size`, `source_size`, source `target`, words `taken` and `source`."""
        sampled_words = self._draws.groupBy("row").agg(F.sum("size").alias("taken"))
        joined = self._queued.join(sampled_words, "row", "left").fillna({"taken": 0})
        return joined.select(
            doc_id_from_key(col("key")).alias("doc_id"),
            "size",
            "source_size",
            "target",
            "taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the corpus rows in mix order, once for each time they are sampled."""
        keyed = self._docs.select(
            row_key(self._docs).alias("key"), row_struct(self._docs).alias("doc")
        )
        samples = self._draws.select("key", "position")
        position = col("position")
        n_salts = col("lots")
        key_counts = (
            self._queued.groupBy("key")
            .count()
            .withColumn("lots", ceil(col("count") / COPIES_PER_LOT))
        )
        hot_keys = SkewAwareLookup(key_counts.filter(n_salts > 1), "key", "count")
        result = keyed.dropDuplicates(["key"]).join(
            hot_keys.attach(samples, position, "left_anti"), "key"
        )
        if hot_keys.size:
            hot_docs = hot_keys.attach(keyed, deterministic_salt("key")).dropDuplicates(
                ["key"]
            )
            replicated = hot_docs.select(
                "key", "doc", explode(sequence(lit(0), n_salts - 1)).alias("lot")
            )
            salted = hot_keys.attach(samples, position).withColumn(
                "lot", pmod(xxhash64(position), n_salts)
            )
            result = result.unionByName(
                replicated.join(salted, ["key", "lot"]).select(result.columns)
            )
        return result.orderBy(position).select("doc.*")
