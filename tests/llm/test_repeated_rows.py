"""Data skew tests: exact duplicates of one row, including its ID, must all count and be spread across tasks."""

from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from landfall.llm import mixing, totals
from landfall.llm.minhash import drop_near_duplicates
from landfall.llm.mixing import WeightedSourceMix
from landfall.llm.packing import pack_chunks
from landfall.llm.token_shards import write_token_shards
from landfall.llm.totals import rehash_frequent_ties
from landfall.operators import skew
from landfall.runtime.session import overriding
from tests.building import rows, table
from tests.llm.corpora import make_corpus, random_text

SCHEMA = "doc_id long, text string, source string"
DUPLICATE_ROW = (50, random_text(50, 8), "a")
DOCUMENTS = [*((n, random_text(n, 8), "a") for n in range(200)), *[DUPLICATE_ROW] * 299]


def longest_run(values: list) -> int:
    return max(len(list(run)) for _, run in groupby(values))


def test_rehashes_only_frequent_ties_regardless_of_row_order(spark, monkeypatch):
    monkeypatch.setattr(totals, "ROWS_PER_BLOCK", 7)
    records = [
        (1, "alone"),
        *[(2, "pair")] * 2,
        *[(3, "many")] * 30,
        *[(3, "others")] * 20,
    ]

    def rehash_rows(input_rows: list) -> list:
        numbered_df = table(
            spark,
            "row long, draw long, key string",
            [(n, *row) for n, row in enumerate(input_rows)],
        )
        return rows(
            rehash_frequent_ties(numbered_df, "draw", ["key"], tolerated=2),
            "key",
            "draw",
        )

    actual = rehash_rows(records)
    assert Counter(key for key, _ in actual) == Counter(key for _, key in records)
    assert [row for row in actual if row[1] in (1, 2, 3)] == [
        ("alone", 1),
        ("pair", 2),
        ("pair", 2),
    ]
    assert len({hash_value for _, hash_value in actual}) == 52
    assert rehash_rows(records[::-1]) == actual


def test_mixing_samples_and_interleaves_all_duplicates(spark, monkeypatch):
    def collect_mixed_rows(docs) -> list:
        mix = WeightedSourceMix(docs, {"a": 1}, budget=2 * 8 * len(DOCUMENTS))
        return [
            tuple(row)
            for row in mix.documents().select("doc_id", "text", "source").collect()
        ]

    single_batch_rows = collect_mixed_rows(make_corpus(spark, DOCUMENTS, SCHEMA))
    assert Counter(single_batch_rows) == Counter(2 * DOCUMENTS)
    assert longest_run(single_batch_rows) < 40
    monkeypatch.setattr(mixing, "COPIES_PER_LOT", 20)
    assert (
        collect_mixed_rows(make_corpus(spark, DOCUMENTS[::-1], SCHEMA))
        == single_batch_rows
    )


def test_packing_interleaves_duplicates(spark):
    chunks = table(
        spark, "doc_id long, length int", [(doc_id, 4) for doc_id, *_ in DOCUMENTS]
    )
    packed = rows(pack_chunks(chunks, 8), "sequence_id", "offset", "doc_id")
    assert [row[:2] for row in packed] == [
        (n // 2, n % 2 * 4) for n in range(len(DOCUMENTS))
    ]
    assert Counter(row[2] for row in packed) == Counter(
        doc_id for doc_id, *_ in DOCUMENTS
    )
    assert longest_run([row[2] for row in packed]) < 40
    assert (
        rows(pack_chunks(chunks.repartition(5), 8), "sequence_id", "offset", "doc_id")
        == packed
    )


def test_duplicates_are_tokenized_across_multiple_tasks(
    spark, tokenizer, library_ids, target
):
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        shards = write_token_shards(
            make_corpus(spark, DOCUMENTS, SCHEMA).repartition(12),
            target,
            tokenizer,
            end_id=2,
        )
    expected, start = [], 0
    for doc_id, text, _ in sorted(DOCUMENTS):
        expected.append((start, doc_id, len(library_ids(text)) + 1))
        start += expected[-1][2]
    assert rows(shards.documents(), "start", "doc_id", "n_tokens") == expected
    docs_per_task = (
        spark.read.parquet(target).groupBy("part").agg(F.sum(size("doc_ids")))
    )
    assert max(count for _, count in rows(docs_per_task)) < len(DOCUMENTS) / 2


def test_deduplication_keeps_one_copy_with_salted_joins(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 1)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    records = [*DOCUMENTS, *DOCUMENTS[:3], (900, DUPLICATE_ROW[1], "b")]
    assert (
        rows(
            drop_near_duplicates(make_corpus(spark, records, SCHEMA)),
            "doc_id",
            "text",
            "source",
        )
        == DOCUMENTS[:200]
    )
