"""Exact token counts without materializing token ids.

A text's token count is the sum, over its distinct pre-tokens, of frequency times subword count. The subword count of
each distinct pre-token is computed once for the whole corpus and joined to the per-document frequencies.

Pre-tokens follow Zipf's law, so the join is split in two. A bounded table of common pre-tokens is broadcast and
joined map-side during the scan, which handles all the hot keys and about 95% of the rows. Only the remaining
frequencies are shuffled. Whether a pre-token is broadcast or shuffled affects performance only, never the counts.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
)

from landfall.functions.columns import sha256_digest
from landfall.llm.arrays import (
    to_list_array,
    to_python_list,
    parent_indices,
    map_texts,
    split_batches_by_size,
    segment_sums,
)
from landfall.llm.corpus import doc_id, materialize_and_clean_shuffle, sanitize_text
from landfall.llm.tokenizing import ByteTokenizer
from landfall.operators.skew import SkewAwareLookup

MAX_COMMON_PRE_TOKENS = 500_000
SAMPLED_DOCUMENTS = 20_000
# Longer pre-tokens are never broadcast, and use their 32-byte digest as the join key.
MAX_SHORT_PRE_TOKEN_BYTES = 31


def _subword_count(tokenizer: ByteTokenizer) -> Column:
    @arrow_udf("long")
    def count_subwords(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(
            [
                len(tokenizer.pieces(pre_token))
                for pre_token in to_python_list(pre_tokens)
            ],
            pa.int64(),
        )

    return count_subwords("pre_token").alias("pieces")


def _common_subword_counts(
    docs: DataFrame, tokenizer: ByteTokenizer, limit: int
) -> dict[bytes, int]:
    """Return subword counts for up to `limit` of the most frequent short pre-tokens in a sample of the documents."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            pre_tokens, _ = tokenizer.split(batch["text"])
            frequencies = np.bincount(pre_tokens.indices.to_numpy())
            yield pa.record_batch(
                {
                    "pre_token": pre_tokens.dictionary.cast(pa.binary()),
                    "uses": frequencies,
                }
            )

    fraction = SAMPLED_DOCUMENTS / max(docs.count(), SAMPLED_DOCUMENTS)
    sample = (
        docs.select("text")
        .sample(fraction, seed=0)
        .select(sanitize_text().alias("text"))
    )
    batch_counts = sample.mapInArrow(
        count_pre_tokens, "pre_token binary, uses long"
    ).filter(length("pre_token") <= MAX_SHORT_PRE_TOKEN_BYTES)
    totals = batch_counts.groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    most_common = (
        totals.orderBy(desc("uses"))
        .limit(limit)
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )
    table = most_common.select("pre_token", _subword_count(tokenizer)).toArrow()
    return dict(
        zip(to_python_list(table["pre_token"]), table["pieces"].to_numpy().tolist())
    )


def _count_common_tokens(
    docs: DataFrame, tokenizer: ByteTokenizer, max_common: int
) -> Column:
    """Return each text's token count from common pre-tokens (`tokens`) and the frequencies of the rest (`rare`)."""
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        _common_subword_counts(docs, tokenizer, max_common)
    )

    def map_side_join(texts: pa.Array) -> pa.Array:
        pre_tokens, offsets = tokenizer.split(texts)
        pairs, frequencies = np.unique(
            parent_indices(offsets) << 32 | pre_tokens.indices.to_numpy(),
            return_counts=True,
        )
        dict_indices = pairs & 0xFFFFFFFF
        offsets = np.searchsorted(pairs >> 32, np.arange(len(offsets)))
        subword_counts = np.fromiter(
            map(
                broadcast_counts.value.get,
                to_python_list(pre_tokens.dictionary),
                repeat(0),
            ),
            np.int64,
        )[dict_indices]
        rare_indices = np.flatnonzero(subword_counts == 0)
        columns = [
            pre_tokens.dictionary.take(dict_indices[rare_indices]).cast(pa.binary()),
            frequencies[rare_indices],
        ]
        rare_pre_tokens = to_list_array(
            pa.StructArray.from_arrays(columns, ["pre_token", "frequency"]),
            np.searchsorted(rare_indices, offsets),
        )
        return pa.StructArray.from_arrays(
            [segment_sums(subword_counts * frequencies, offsets), rare_pre_tokens],
            ["tokens", "rare"],
        )

    return map_texts(
        map_side_join,
        "tokens long, rare array<struct<pre_token: binary, frequency: long>>",
        sanitize_text(),
    )


def count_tokens(
    docs: DataFrame, tokenizer: ByteTokenizer, max_common: int = MAX_COMMON_PRE_TOKENS
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_bytes` (UTF-8) and `n_tokens`, excluding BOS and EOS tokens.

    Null or empty text has zero bytes and tokens. A special token such as ``<|endoftext|>`` counts as one token. Rows
    with null or duplicate ids are counted individually. Other columns are ignored. Empty input returns an empty
    DataFrame.

    :param max_common: the maximum number of pre-tokens to broadcast, each at most `MAX_SHORT_PRE_TOKEN_BYTES` bytes.
    """
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    scanned = docs.select(
        doc_id(),
        n_bytes,
        _count_common_tokens(docs, tokenizer, max_common).alias("joined"),
    )
    with_row_ids = scanned.select(
        monotonically_increasing_id().alias("row"), "doc_id", "n_bytes", "joined.*"
    )
    partial_counts, _ = materialize_and_clean_shuffle(with_row_ids, "frequencies")

    pre_token = col("pre_token")
    join_key = (
        when(length(pre_token) <= MAX_SHORT_PRE_TOKEN_BYTES, pre_token)
        .otherwise(sha256_digest(pre_token))
        .alias("key")
    )
    rare_pre_tokens = partial_counts.select("row", inline("rare"))
    subword_lookup = SkewAwareLookup(
        rare_pre_tokens.groupBy("pre_token")
        .count()
        .select(join_key, _subword_count(tokenizer), "count"),
        "key",
        "count",
    )
    joined = subword_lookup.attach(
        rare_pre_tokens.select("row", join_key, "frequency"), spread=col("row")
    )
    rare_counts = joined.groupBy("row").agg(
        F.sum(col("frequency") * col("pieces")).alias("rest")
    )
    n_tokens = col("tokens") + coalesce("rest", lit(0))
    return partial_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )
