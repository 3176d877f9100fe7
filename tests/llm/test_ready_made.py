"""Tests for the built-in queries on the sample documents, checked against Python reference implementations."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from landfall.llm import queries
from landfall.llm.pii.patterns import BASE_KINDS, find_base_spans
from landfall.llm.quality_rules import TEXT_METRICS
from tests.building import rows
from tests.llm.corpora import split_words
from tests.llm.test_minhash import shingles, expected_components
from tests.llm.test_quality import expected_metrics


@pytest.fixture(scope="module")
def documents(data_dir) -> list[tuple[int, str]]:
    arrow_table = pq.read_table(f"{data_dir}/documents.parquet")
    return sorted(
        zip(arrow_table["doc_id"].to_pylist(), arrow_table["text"].to_pylist())
    )


@pytest.fixture(scope="module")
def encoded(documents, library_ids) -> dict[int, list[int]]:
    return {doc_id: library_ids(text) for doc_id, text in documents}


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_counts(spark, data_dir, documents, encoded):
    expected = [
        (doc_id, len(text.encode()), len(encoded[doc_id]), len(encoded[doc_id]) > 512)
        for doc_id, text in documents
    ]
    assert rows(queries.token_counts(spark, data_dir)) == expected


def test_token_shards(spark, data_dir, encoded):
    starts = np.cumsum([0, *(len(ids) + 1 for ids in encoded.values())]).tolist()
    expected = [
        (doc_id, start, len(ids) + 1, checksum([*ids, 2]))
        for (doc_id, ids), start in zip(encoded.items(), starts)
    ]
    assert rows(queries.grammar_token_shards(spark, data_dir)) == expected


def test_packing(spark, data_dir, encoded):
    chunks = rows(queries.histogram_packing(spark, data_dir))
    packed_tokens = Counter()
    for doc_id, start, length, crc, doc_tokens, _, offset in chunks:
        ids = [*encoded[doc_id], 0]
        assert (start, crc, doc_tokens) == (
            packed_tokens[doc_id],
            checksum(ids[start : start + length]),
            len(ids),
        )
        assert offset + length <= 1024
        packed_tokens[doc_id] += length
    assert packed_tokens == {doc_id: len(ids) + 1 for doc_id, ids in encoded.items()}
    assert packed_tokens.total() > 0.99 * 1024 * len({chunk[5] for chunk in chunks})


def test_minhash_duplicates(spark, data_dir, documents):
    canonical_ids = [
        documents[min(component)][0] for component in expected_components(documents, 4)
    ]
    expected = [
        (doc_id, len(shingles(text, 4)), canonical_id, doc_id == canonical_id)
        for (doc_id, text), canonical_id in zip(documents, canonical_ids)
    ]
    assert rows(queries.minhash_duplicates(spark, data_dir)) == expected


def test_fair_mix(spark, data_dir, documents):
    report = rows(queries.fair_mix(spark, data_dir))
    assert [row[:2] for row in report] == [
        (doc_id, len(split_words(text))) for doc_id, text in documents
    ]
    for source in {row[5] for row in report}:
        _, sizes, source_sizes, targets, sampled_words, _ = zip(
            *(row for row in report if row[5] == source)
        )
        assert set(source_sizes) == {sum(sizes)}
        assert abs(sum(sampled_words) - targets[0]) <= max(sizes)
        assert all(
            n_words in (0, size, 2 * size, 3 * size)
            for size, n_words in zip(sizes, sampled_words)
        )


def test_personal_data(spark, data_dir, documents):
    for (doc_id, text), row in zip(
        documents, rows(queries.personal_data(spark, data_dir)), strict=True
    ):
        spans = find_base_spans(text)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [sum(span.kind == kind for span in spans) for kind in BASE_KINDS]
        assert row[:-1] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(row[-1].split(","))


def test_likelihood_rules(spark, data_dir, documents):
    evaluated_df = queries.likelihood_rules(spark, data_dir)
    assert rows(evaluated_df, "doc_id", *TEXT_METRICS, "base_failed") == [
        (doc_id, *expected_metrics(text)) for doc_id, text in documents
    ]


def test_site_quality(spark, data_dir, documents):
    scored_rows = rows(queries.site_quality(spark, data_dir), "doc_id", "kept")
    assert [doc_id for doc_id, _ in scored_rows] == [doc_id for doc_id, _ in documents]
    assert 0.7 < np.mean([is_kept for _, is_kept in scored_rows]) < 0.95
