"""Tests for histogram-based sequence packing."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.packing import (
    build_sequences,
    tokenize_and_chunk,
    pack_chunks,
    shortest_pack_first,
)
from tests.building import rows, table
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, random_text

DOCUMENTS = [*EDGE_CASE_ROWS, *((n, random_text(n, n)) for n in range(150))]


def pack_sequentially(lengths: list[int], max_length: int) -> list[int]:
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        if sequence_lengths and min(sequence_lengths) + length <= max_length:
            sequence_lengths[sequence_lengths.index(min(sequence_lengths))] += length
        else:
            sequence_lengths.append(length)
    return sequence_lengths


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_histogram_packing_matches_sequential_packing(histogram):
    patterns = shortest_pack_first(histogram, 32)
    packed_counts = Counter()
    for pattern in patterns:
        assert pattern.used == sum(length * repeats for length, repeats in pattern.runs)
        packed_counts += Counter(
            {length: repeats * pattern.sequences for length, repeats in pattern.runs}
        )
    assert packed_counts == histogram
    sequence_lengths = [
        pattern.used for pattern in patterns for _ in range(pattern.sequences)
    ]
    assert sorted(sequence_lengths) == sorted(
        pack_sequentially(list(packed_counts.elements()), 32)
    )


def test_pattern_count_stays_bounded_for_large_chunk_counts():
    patterns = shortest_pack_first(
        {length: 10**9 + length**3 for length in range(1, 1025)}, 1024
    )
    assert len(patterns) < 3 * 1024


def test_every_token_is_packed_exactly_once(spark, tokenizer, library_ids):
    packed_df = pack_chunks(
        tokenize_and_chunk(make_corpus(spark, DOCUMENTS), tokenizer, 64, end_id=0), 64
    )
    chunks = rows(
        packed_df,
        "sequence_id",
        "offset",
        "length",
        "doc_id",
        "start",
        "doc_tokens",
        "ids",
    )
    expected = Counter()
    for doc_id, text in DOCUMENTS:
        ids = np.array([*library_ids(text), 0], "<u4")
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 64].tobytes())
            for start in range(0, len(ids), 64)
        )
    assert Counter(chunk[3:] for chunk in chunks) == expected

    sequences = defaultdict(bytes)
    for sequence_id, offset, length, *_, ids in chunks:
        assert (4 * offset, 4 * length) == (len(sequences[sequence_id]), len(ids))
        sequences[sequence_id] += ids
    assert list(sequences) == list(range(len(sequences)))
    assert sum(map(len, sequences.values())) > 0.99 * 4 * 64 * len(sequences)
    padded = [
        (sequence_id, ids + b"\x07\0\0\0" * (64 - len(ids) // 4))
        for sequence_id, ids in sequences.items()
    ]
    assert (
        rows(build_sequences(packed_df, 64, pad_id=7), "sequence_id", "ids") == padded
    )


def test_equal_length_chunks_are_packed_together_deterministically(spark):
    records = [(n // 2, 3, "old", 0) for n in range(31)]
    chunks_df = table(
        spark, "doc_id long, length int, offset string, rank int", records
    )
    packed = rows(pack_chunks(chunks_df, 10), "sequence_id", "offset", "doc_id")
    assert [row[:2] for row in packed] == [(n // 3, n % 3 * 3) for n in range(31)]
    assert (
        rows(
            pack_chunks(chunks_df.repartition(4), 10), "sequence_id", "offset", "doc_id"
        )
        == packed
    )


def test_empty_corpus_has_no_chunks(spark, tokenizer):
    assert (
        rows(
            pack_chunks(
                tokenize_and_chunk(make_corpus(spark, []), tokenizer, 64, end_id=0), 64
            )
        )
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_chunks(table(spark, "length int", [(length,)]), 10)
