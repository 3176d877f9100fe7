"""Near-duplicate detection with b-bit MinHash (Li and König, "b-Bit minwise hashing", 2010).

1. A single scan sketches every text. All texts with the same shingle set collapse into one node.
2. Nodes that share an LSH band are candidates. Their similarity is estimated from their packed b-bit signatures,
   and candidates that could reach the threshold are clustered.
3. Only the clustered texts are shuffled, and every match is verified against the full sets of hashed shingles.

An oversized bucket that remains disconnected, typically because of boilerplate, passes to step 3 as one cluster. An
oversized cluster that remains disconnected is split by an exact prefix filter.

There are therefore no false positives. A pair exactly at the threshold is missed with a probability of about
`FALSE_NEGATIVE_RATE`, and more similar pairs far less often.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from landfall.llm import arrays
from landfall.llm.corpus import (
    doc_id_from_key,
    row_key,
    materialize_and_clean_shuffle,
    deterministic_salt,
    row_struct,
    sanitize_text,
)
from landfall.llm.linking import BLOCK_BYTES, Linker, PairPredicate, link_unseen
from landfall.llm.prefix_filter import build_prefix_groups
from landfall.operators.skew import SkewAwareLookup

NUM_PERMUTATIONS = 160
BITS_PER_HASH = 4
SIGNATURE_BYTES = NUM_PERMUTATIONS * BITS_PER_HASH // 8
# Probability that two different MinHash values have the same low bits.
COLLISION_PROBABILITY = 2.0**-BITS_PER_HASH
FALSE_NEGATIVE_RATE = 1e-5
# A candidate is pruned only if its estimated similarity is this many standard deviations below the threshold.
MARGIN = 6
SKETCH_SCHEMA = "n_shingles long, digest binary, bands array<long>, signature binary"


def pack_low_bits(minhashes: np.ndarray) -> np.ndarray:
    """Pack the low `BITS_PER_HASH` bits of each row's MinHash values into 64-bit words."""
    shifts = np.arange(0, 64, BITS_PER_HASH, dtype=np.uint64)
    fields = (
        (minhashes & (2**BITS_PER_HASH - 1))
        .astype(np.uint64)
        .reshape(len(minhashes), -1, len(shifts))
    )
    return np.bitwise_or.reduce(fields << shifts, axis=2)


def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate row-wise Jaccard similarity as the fraction of equal signature fields, corrected for collisions."""
    diff_bits = mismatch_bits = left ^ right
    for shift in range(1, BITS_PER_HASH):
        mismatch_bits = mismatch_bits | (diff_bits >> shift)
    low_bit_mask = np.uint64(sum(1 << shift for shift in range(0, 64, BITS_PER_HASH)))
    match_rate = (
        1
        - np.bitwise_count(mismatch_bits & low_bit_mask).sum(axis=1) / NUM_PERMUTATIONS
    )
    return (match_rate - COLLISION_PROBABILITY) / (1 - COLLISION_PROBABILITY)


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches texts whose sets of `words`-word shingles have a Jaccard similarity of at least `percent`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size yields a single
    shingle of all its words. A text without words has no shingles and never matches.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 10 <= self.percent <= 100:
            raise ValueError(
                "a shingle needs a word or more, and the similarity must be from 10 to 100 percent"
            )

    @property
    def band_width(self) -> int:
        """The largest number of hashes per band within `FALSE_NEGATIVE_RATE`. Wider bands yield fewer candidates."""
        threshold = self.percent / 100
        widths = range(1, NUM_PERMUTATIONS + 1)
        return max(
            width
            for width in widths
            if (1 - threshold**width) ** (NUM_PERMUTATIONS // width)
            <= FALSE_NEGATIVE_RATE
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, and their offsets."""
        hashes, offsets = arrays.hash_words(texts)
        # Zero padding stops shingles from crossing text boundaries and completes the shingle of a short text.
        padded = np.insert(hashes, np.repeat(offsets[1:], self.words), 0)
        rolling_hashes = np.zeros(len(padded) - self.words + 1, np.uint64)
        for step, multiplier in enumerate(arrays.odd_multipliers(self.words)):
            rolling_hashes += padded[step : step + len(rolling_hashes)] * multiplier
        n_words = np.diff(offsets)
        counts = np.maximum(n_words - self.words + 1, n_words > 0)
        shingles = rolling_hashes[
            arrays.concat_ranges(
                offsets[:-1] + self.words * np.arange(len(counts)), counts
            )
        ]
        return arrays.sorted_unique_per_segment(
            arrays.mix_bits(shingles), arrays.lengths_to_offsets(counts)
        )

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = self.shingle_sets(texts)
        return arrays.to_list_array(shingles.view(np.int64), offsets)

    def sketch(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = self.shingle_sets(texts)
        nonempty = np.flatnonzero(np.diff(offsets))
        minhashes = np.zeros((len(texts), NUM_PERMUTATIONS), np.uint32)
        values = shingles.astype(np.uint32)
        permuted = np.empty(len(shingles), np.uint32)
        for i, multiplier in enumerate(
            arrays.odd_multipliers(NUM_PERMUTATIONS).astype(np.uint32)
        ):
            minhashes[nonempty, i] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), offsets[nonempty]
            )

        width = self.band_width
        indexed_hashes = arrays.mix_bits(
            minhashes + (np.arange(NUM_PERMUTATIONS, dtype=np.uint64) << 32)
        )
        bands = (
            indexed_hashes[:, : NUM_PERMUTATIONS // width * width]
            .reshape(len(texts), -1, width)
            .sum(axis=2)
        )
        columns = {
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(shingles[a:b].data)
                for a, b in pairwise(offsets.tolist())
            ],
            "bands": arrays.matrix_to_list_array(bands.view(np.int64)),
            "signature": [packed.tobytes() for packed in pack_low_bits(minhashes)],
        }
        return pa.record_batch(columns).to_struct_array()

    def compare_signatures(
        self, signatures: pa.Array, _tile_offsets: np.ndarray
    ) -> PairPredicate:
        packed = np.frombuffer(
            arrays.flatten_bytes(signatures)[0].tobytes(), np.uint64
        ).reshape(len(signatures), -1)
        match_rate = (
            COLLISION_PROBABILITY + (1 - COLLISION_PROBABILITY) * self.percent / 100
        )
        cutoff = self.percent / 100 - MARGIN * math.sqrt(
            match_rate * (1 - match_rate) / NUM_PERMUTATIONS
        ) / (1 - COLLISION_PROBABILITY)
        return (
            lambda left, right: estimate_similarity(packed[left], packed[right])
            >= cutoff
        )

    def compare_texts(self, texts: pa.Array, tile_offsets: np.ndarray) -> PairPredicate:
        """Build an exact Jaccard predicate. Each text is a bitmask over the shingles repeated within its tile."""
        shingles, offsets = self.shingle_sets(texts)
        masks = []
        for tile_start, tile_end in pairwise(tile_offsets.tolist()):
            distinct, counts = np.unique(
                shingles[offsets[tile_start] : offsets[tile_end]], return_counts=True
            )
            bit_positions = np.cumsum(counts > 1) * (counts > 1)
            width = int(bit_positions.max()) + 1
            for start, stop in pairwise(offsets[tile_start : tile_end + 1].tolist()):
                bits = np.zeros(width, bool)
                bits[bit_positions[np.searchsorted(distinct, shingles[start:stop])]] = (
                    True
                )
                masks.append(int.from_bytes(np.packbits(bits[1:]).tobytes()))
        sizes = np.diff(offsets)
        shared_counts = np.array([mask.bit_count() for mask in masks])

        def meets_threshold(
            overlap: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> np.ndarray:
            return 100 * overlap >= self.percent * (
                sizes[left] + sizes[right] - overlap
            )

        def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            overlap = np.minimum(shared_counts[left], shared_counts[right])
            candidates = np.flatnonzero(meets_threshold(overlap, left, right))
            pairs = zip(left[candidates].tolist(), right[candidates].tolist())
            overlap[candidates] = [(masks[a] & masks[b]).bit_count() for a, b in pairs]
            return meets_threshold(overlap, left, right)

        return is_match


def _find_duplicate_components(
    docs: DataFrame, nodes: DataFrame, similarity: ShingleSimilarity, block_bytes: int
) -> DataFrame:
    """Return the `component` of each node that has a verified match."""
    buckets = nodes.select(
        explode("bands").alias("group"), "node", lit(SIGNATURE_BYTES).alias("bytes")
    )
    signatures = nodes.select("node", col("signature").alias("payload"))
    clusters = Linker(
        signatures, similarity.compare_signatures, block_bytes
    ).components(buckets, link_unseen)

    clustered = nodes.select("node", "key", "bytes", "copies").join(clusters, "node")
    candidate_lookup = SkewAwareLookup(
        clustered.withColumnRenamed("component", "group"), "key", "copies"
    )
    all_texts = docs.select(row_key(docs).alias("key"), "text")
    candidates = candidate_lookup.attach(all_texts, deterministic_salt("key")).select(
        "node", sanitize_text().alias("payload")
    )
    texts, _ = materialize_and_clean_shuffle(
        candidates.dropDuplicates(["node"]), "texts"
    )
    exact_linker = Linker(texts, similarity.compare_texts, block_bytes)

    def link_by_prefixes(members: DataFrame) -> DataFrame:
        shingles = arrays.map_texts(
            similarity.shingle_lists, "array<long>", col("payload")
        ).alias("shingles")
        shingle_sets = members.join(texts, "node").select(
            "group", "size", "node", "label", "bytes", shingles
        )
        return exact_linker.links_between_labels(
            build_prefix_groups(shingle_sets, similarity.percent)
        )

    return exact_linker.components(
        candidate_lookup.table.select("group", "node", "bytes"), link_by_prefixes
    )


def _assign_canonical_keys(
    docs: DataFrame, similarity: ShingleSimilarity, block_bytes: int
) -> DataFrame:
    """Return each row's `key`, `n_shingles` and `first`: its group's minimum key, or null if it has no duplicates."""
    sketch = arrays.map_texts(similarity.sketch, SKETCH_SCHEMA, sanitize_text()).alias(
        "sketch"
    )
    sketched = docs.select(
        row_key(docs).alias("key"), octet_length("text").alias("bytes"), sketch
    )
    sketches, _ = materialize_and_clean_shuffle(
        sketched.select("key", "bytes", "sketch.*"), "sketches"
    )

    first_aggs = [first(name).alias(name) for name in ("bytes", "bands", "signature")]
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    distinct = by_digest.agg(
        F.min("key").alias("key"), count("*").alias("copies"), *first_aggs
    )
    nodes, _ = materialize_and_clean_shuffle(
        distinct.withColumn("node", monotonically_increasing_id()), "sets"
    )

    with_components = nodes.join(
        _find_duplicate_components(docs, nodes, similarity, block_bytes), "node", "left"
    )
    duplicates = with_components.filter("component IS NOT NULL OR copies > 1")
    grouped, _ = materialize_and_clean_shuffle(
        duplicates.selectExpr(
            "digest", "key", "copies", "coalesce(component, node) AS group"
        ),
        "groups",
    )
    canonical_keys = grouped.groupBy("group").agg(
        F.min("key").alias("first"), count("*").alias("sets")
    )
    with_canonical = SkewAwareLookup(canonical_keys, "group", "sets").attach(
        grouped, spread=col("digest")
    )
    digest_lookup = SkewAwareLookup(
        with_canonical.select("digest", "first", "copies"), "digest", "copies"
    )
    return digest_lookup.attach(
        sketches.select("key", "digest", "n_shingles"),
        deterministic_salt("key"),
        "left",
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_shingles`, `component_id` and `kept` (true if the two ids are equal).

    `component_id` is the smallest id in the document's connected component, including its own. Null and empty texts
    are singletons. Rows with a null id are included, and their `component_id` is null only if every id in the group
    is null. Rows with duplicate ids are evaluated by their own texts. Other columns are ignored, and empty input
    returns no rows.
    """
    with_canonical = _assign_canonical_keys(docs, similarity, block_bytes)
    doc_id = doc_id_from_key(col("key"))
    component_id = doc_id_from_key(coalesce("first", "key"))
    is_canonical = doc_id.eqNullSafe(component_id).alias("kept")
    return with_canonical.select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical,
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate the corpus to one row per group of near duplicates, preserving all columns.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by row hash, and identical rows are
    reduced to one. All rows without words are kept.
    """
    duplicates = _assign_canonical_keys(docs, similarity, block_bytes).filter(
        "first IS NOT NULL"
    )
    key_counts = duplicates.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).count()
    duplicate_lookup = SkewAwareLookup(
        key_counts.filter("NOT stays OR count > 1"), "key", "count"
    )
    keyed = docs.select(row_key(docs).alias("key"), row_struct(docs).alias("doc"))
    result = duplicate_lookup.attach(keyed, deterministic_salt("key"), "left_anti")
    repeated_keys = duplicate_lookup.table.filter("stays")
    if not repeated_keys.isEmpty():
        deduped = (
            SkewAwareLookup(repeated_keys, "key", "count")
            .attach(keyed, deterministic_salt("key"), "left_semi")
            .dropDuplicates(["key"])
        )
        result = result.unionByName(deduped)
    return result.select("doc.*")
