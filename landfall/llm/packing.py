"""Pack documents into training sequences with little padding.

Uses shortest-pack-first histogram packing (Krell et al., "Efficient sequence packing without cross-contamination",
2021). The algorithm needs only a histogram of chunk lengths, so its cost is independent of corpus size. The
resulting patterns are joined back to the chunks by their rank within each length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    reduce,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from landfall.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from landfall.llm.corpus import (
    doc_id,
    materialize_and_clean_shuffle,
    row_struct,
    sanitize_text,
)
from landfall.llm.tokenizing import ByteTokenizer, token_ids_to_bytes
from landfall.llm.totals import (
    assign_range_block,
    hash_to_unit_interval,
    rehash_frequent_ties,
    with_exclusive_prefix_sum,
)
from landfall.runtime.frames import collect_control_rows, join_control_table

# Maximum number of identical chunks ranked consecutively. Larger groups are rehashed, which costs an extra shuffle.
MAX_ADJACENT_COPIES = 100
SLOT_COLUMNS = (
    "length",
    "first_rank",
    "places",
    "repeats",
    "first_sequence",
    "first_offset",
)


class Pattern(NamedTuple):
    """A layout shared by `sequences` sequences: `runs` of (chunk length, repeats) that total `used` tokens."""

    used: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, repeats: int, n_sequences: int) -> "Pattern":
        runs = Counter(dict(self.runs)) + Counter({length: repeats})
        return Pattern(self.used + length * repeats, tuple(runs.items()), n_sequences)


def shortest_pack_first(histogram: Mapping[int, int], max_length: int) -> list[Pattern]:
    """Pack chunks longest first into the shortest sequences, opening new sequences when they do not fit.

    A new sequence takes as many chunks of the current length as fit, so uniformly short texts are also packed.
    """
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].used + length <= max_length:
                pattern, repeats = heapq.heappop(patterns), 1
                if pattern.sequences > remaining:
                    heapq.heappush(
                        patterns,
                        pattern._replace(sequences=pattern.sequences - remaining),
                    )
            else:
                pattern = Pattern(0, (), remaining)
                repeats = min(max_length // length, remaining)
            n_sequences = min(pattern.sequences, remaining // repeats)
            heapq.heappush(patterns, pattern.extended(length, repeats, n_sequences))
            remaining -= n_sequences * repeats
    return sorted(patterns, reverse=True)


def _build_slots(patterns: list[Pattern]) -> dict[str, np.ndarray]:
    """Return the range of chunk ranks assigned to each run of each pattern."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            rows.append(
                (
                    length,
                    next_rank[length],
                    repeats * pattern.sequences,
                    repeats,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += repeats * pattern.sequences
            offset += repeats * length
        first_sequence += pattern.sequences
    return dict(
        zip(SLOT_COLUMNS, np.array(rows, np.int64).reshape(-1, len(SLOT_COLUMNS)).T)
    )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: ByteTokenizer, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into chunks of `max_length` tokens plus any remainder.

    Each chunk has `doc_id`, its `start` in the document, its `length`, the document's `doc_tokens`, and `ids` as
    little-endian unsigned 32-bit integers. A null or empty text yields one chunk containing only `end_id`. Rows are
    chunked independently, even with null or duplicate ids. Other columns are ignored.
    """

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in tokenizer.encode_documents(batches, end_id):
            counts = (np.diff(offsets) + max_length - 1) // max_length
            doc_indices = parent_indices(lengths_to_offsets(counts))
            starts = concat_ranges(np.zeros_like(counts), counts) * max_length
            bounds = np.append(offsets[doc_indices] + starts, len(token_ids))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "start": starts,
                    "length": np.diff(bounds),
                    "doc_tokens": np.diff(offsets)[doc_indices],
                    "ids": token_ids_to_bytes(token_ids, bounds),
                }
            )

    texts = docs.select(doc_id(), sanitize_text().alias("text"))
    return texts.mapInArrow(
        chunk_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(chunks: DataFrame, max_length: int) -> DataFrame:
    """Assign each chunk a `sequence_id`, contiguous from 0, and an `offset` within that sequence.

    Chunks of the same `length` are ranked by a hash of all their columns, which shuffles documents deterministically.
    Every duplicate chunk gets its own slot. All other columns go through the shuffle, so drop `ids` if only the
    layout is needed. Existing `sequence_id` and `offset` columns are replaced, and empty input returns no rows.

    :raises ValueError: if a length is null or not between 1 and `max_length`.
    """
    chunk = row_struct(chunks.drop("sequence_id", "offset"))
    hashed = chunks.select(
        chunk.alias("piece"), col("length").cast("long"), xxhash64(chunk).alias("draw")
    )
    materialized, n_chunks = materialize_and_clean_shuffle(
        hashed.withColumn("row", monotonically_increasing_id()), "pieces"
    )
    histogram = dict(
        collect_control_rows(materialized.groupBy("length").count(), "piece lengths")
    )
    if not all(length in range(1, max_length + 1) for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {max_length}")

    shuffled = rehash_frequent_ties(materialized, "draw", tolerated=MAX_ADJACENT_COPIES)
    block = assign_range_block(hash_to_unit_interval(col("draw")), n_chunks)
    ranked = with_exclusive_prefix_sum(
        shuffled, "rank", lit(1), ["length"], block, ["draw"]
    )
    with_slots = join_control_table(
        ranked,
        "length",
        "inner",
        **_build_slots(shortest_pack_first(histogram, max_length)),
    )
    assigned = with_slots.withColumn("place", expr("rank - first_rank")).filter(
        "place >= 0 AND place < places"
    )
    return assigned.selectExpr(
        "piece.*",
        "first_sequence + place DIV repeats AS sequence_id",
        "first_offset + place % repeats * length AS offset",
    )


def build_sequences(packed: DataFrame, max_length: int, pad_id: int) -> DataFrame:
    """Return one row per `sequence_id` with its chunks' `doc_ids` and `lengths`, and `ids` padded to `max_length`."""
    chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    concatenated = reduce("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(concatenated, 4 * max_length, lit(pad_id.to_bytes(4, "little")))
    columns = (
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        padded_ids.alias("ids"),
    )
    return packed.groupBy("sequence_id").agg(chunks).select("sequence_id", *columns)
