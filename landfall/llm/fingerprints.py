"""I-Match fingerprints with lexicon randomisation (Chowdhury et al. 2002; Kołcz, Chowdhury and Alspector 2004).

The lexicon holds terms with mid-range inverse document frequency (IDF): common words are uninformative, and the
rarest are mostly typos and serial numbers. A signature is the hash of a text's sorted, distinct lexicon terms, so
edits outside the lexicon leave it unchanged. A fingerprint has one signature for the whole lexicon and one for each
of several random subsets of decreasing size. The more terms two texts share, the more of their signatures match.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    log,
    lower,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    zip_with,
)

from landfall.functions.columns import sha256_digest
from landfall.llm import arrays
from landfall.llm.corpus import (
    materialize_and_clean_shuffle,
    deterministic_salt,
    row_struct,
    sanitize_text,
)
from landfall.operators.skew import SkewAwareLookup

# The fraction of the lexicon used by each signature.
SUBSET_FRACTIONS = tuple(0.75**step for step in range(24))
# Fewer lexicon terms than this cannot distinguish texts, so such a text's signatures use all of its terms.
MIN_TERMS = 5
# 32 MB at eight bytes per term.
MAX_BROADCAST_TERMS = 4_000_000
# The number of (document, term) pairs a task buffers before emitting partial counts.
PAIRS_PER_BATCH = 3_000_000


def _is_term_byte(data: np.ndarray) -> np.ndarray:
    return (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct terms, and their offsets."""
    hashes, offsets = arrays.hash_words(texts, _is_term_byte)
    return arrays.sorted_unique_per_segment(hashes.view(np.int64), offsets)


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def count_terms(buffer: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(buffer), return_counts=True)),
            ["term", "documents"],
        )

    buffer = []
    for batch in arrays.split_batches_by_size(batches):
        buffer.append(_hash_terms(batch["text"])[0])
        if sum(map(len, buffer)) >= PAIRS_PER_BATCH:
            yield count_terms(buffer)
            buffer = []
    if buffer:
        yield count_terms(buffer)


def _compute_signatures(terms: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Hash each text's sorted terms within each subset. The signature is 0 if the text has no terms in the subset."""
    signatures = np.empty((len(offsets) - 1, len(SUBSET_FRACTIONS)), np.uint64)
    sampling_keys = terms.astype(np.uint32)
    multipliers = arrays.odd_multipliers(len(SUBSET_FRACTIONS)).astype(np.uint32)
    for subset, fraction in enumerate(SUBSET_FRACTIONS):
        members = np.flatnonzero(
            sampling_keys * multipliers[subset] <= int(fraction * (2**32 - 1))
        )
        subset_terms, bounds = terms[members].data, pairwise(
            np.searchsorted(members, offsets).tolist()
        )
        signatures[:, subset] = [
            xxhash.xxh3_64_intdigest(subset_terms[a:b]) if a < b else 0
            for a, b in bounds
        ]
    return arrays.matrix_to_list_array(signatures.view(np.int64))


class Lexicon:
    """The terms of a corpus whose IDF, ``ln(documents / documents with the term)``, is within a given range.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Frequencies are counted
    over all rows, including duplicates. By default a term must occur in at most 20% of documents, in at least
    1 in 100,000, and in two or more. The upper IDF bound keeps the lexicon from growing with the corpus.

    :param max_broadcast_terms: a lexicon up to this size is broadcast. A larger one is joined, with the same result.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        min_idf: float = math.log(5),
        max_idf: float = math.log(100_000),
        min_documents: int = 2,
        max_broadcast_terms: int = MAX_BROADCAST_TERMS,
    ):
        partial_counts_df = docs_df.select(sanitize_text().alias("text")).mapInArrow(
            _document_frequencies, "term long, documents long"
        )
        frequencies_df = partial_counts_df.groupBy("term").agg(
            F.sum("documents").alias("documents")
        )
        idf = log(docs_df.count() / col("documents"))
        lexicon_df = frequencies_df.where(
            idf.between(min_idf, max_idf) & (col("documents") >= min_documents)
        )
        self._table, self.size = materialize_and_clean_shuffle(lexicon_df, "lexicon")
        self._broadcast = None
        if self.size <= max_broadcast_terms:
            index = pd.Index(self._table.select("term").toArrow()["term"].to_numpy())
            self._broadcast = docs_df.sparkSession.sparkContext.broadcast(index)

    def with_fingerprint(
        self,
        docs_df: DataFrame,
        text_col: str = "text",
        output_col: str = "fingerprint",
    ) -> DataFrame:
        """Add the fingerprint of `text_col` as an array of signatures, replacing `output_col` if it exists.

        The fingerprint depends only on the text, so ids and duplicate rows do not affect it. Texts with no terms,
        including null and empty ones, get an all-zero fingerprint.
        """
        if self._broadcast is None:
            return self._by_join(docs_df, text_col, output_col)
        lexicon = self._broadcast

        def fingerprint(texts: pa.Array) -> pa.Array:
            terms, offsets = _hash_terms(texts)
            in_lexicon = lexicon.value.get_indexer(terms) >= 0
            below_min_terms = np.repeat(
                arrays.segment_sums(in_lexicon, offsets) < MIN_TERMS, np.diff(offsets)
            )
            selected = np.flatnonzero(in_lexicon | below_min_terms)
            return _compute_signatures(
                terms[selected], np.searchsorted(selected, offsets)
            )

        return docs_df.withColumn(
            output_col,
            arrays.map_texts(fingerprint, "array<long>", sanitize_text(text_col)),
        )

    def _by_join(self, docs_df: DataFrame, text_col: str, output_col: str) -> DataFrame:
        @arrow_udf("array<long>")
        def fingerprint_terms(terms: pa.Array) -> pa.Array:
            return _compute_signatures(
                terms.flatten().to_numpy(),
                arrays.lengths_to_offsets(terms.value_lengths().to_numpy()),
            )

        join_key = sha256_digest(sanitize_text(text_col)).alias("key")
        terms = arrays.map_texts(
            lambda texts: arrays.to_list_array(*_hash_terms(texts)),
            "array<long>",
            sanitize_text(text_col),
        )
        grouped = docs_df.select(join_key, terms.alias("terms")).groupBy("key")
        distinct_texts_df, _ = materialize_and_clean_shuffle(
            grouped.agg(first("terms").alias("terms"), count("*").alias("copies")),
            "terms",
        )
        exploded_df = distinct_texts_df.select("key", explode("terms").alias("term"))
        matched_df = SkewAwareLookup(self._table, "term", "documents").attach(
            exploded_df, spread=col("key")
        )
        lexicon_terms_df = matched_df.groupBy("key").agg(
            sort_array(collect_list("term")).alias("known")
        )
        selected_terms = when(size("known") >= MIN_TERMS, col("known")).otherwise(
            col("terms")
        )
        signatures_df = distinct_texts_df.join(lexicon_terms_df, "key", "left").select(
            "key", "copies", fingerprint_terms(selected_terms).alias("signatures")
        )
        keyed_df = docs_df.select(
            join_key, row_struct(docs_df.drop(output_col)).alias("doc")
        )
        joined_df = SkewAwareLookup(signatures_df, "key", "copies").attach(
            keyed_df, deterministic_salt("key")
        )
        return joined_df.select("doc.*", col("signatures").alias(output_col))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures among subsets where either text has terms, or 1 if there are none."""
    matches = array_compact(
        zip_with(left, right, lambda a, b: when((a != 0) | (b != 0), a == b))
    )
    return coalesce(
        try_divide(size(array_remove(matches, False)), size(matches)), lit(1.0)
    )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a string with 16 hexadecimal digits per signature."""
    return lower(
        array_join(
            transform(fingerprint, lambda signature: lpad(F.hex(signature), 16, "0")),
            "",
        )
    )
