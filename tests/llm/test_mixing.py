"""Tests for source mixing with weighted fair queueing."""

from collections import Counter

import pytest

from landfall.llm.mixing import (
    WeightedSourceMix,
    compute_capped_targets,
    repeating_weights,
)
from tests.building import rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, random_text, split_words

SCHEMA = "doc_id long, text string, source string"


def test_capped_targets_redistribute_unused_budget():
    targets = compute_capped_targets(
        {"a": 10, "b": 70, "c": 920, "d": 0}, {"a": 5, "b": 2, "c": 1, "d": 5}, 1000, 3
    )
    assert targets == {"a": 30, "b": 210, "c": 760, "d": 0}
    assert compute_capped_targets({"a": 10, "b": 10}, {"a": 1}, 100, 3) == {
        "a": 30,
        "b": 0,
    }
    with pytest.raises(ValueError, match="negative"):
        compute_capped_targets({"a": 1}, {"a": -1}, 1, 3)


def test_every_prefix_of_mix_respects_source_weights(spark):
    records = [(n, random_text(n, 1 + n % 9), "abc"[min(n % 4, 2)]) for n in range(600)]
    docs = make_corpus(spark, records, SCHEMA)
    weights = {"a": 5, "b": 2, "c": 1}
    mix = WeightedSourceMix(docs, weights)
    assert mix.documents().columns == docs.columns
    sampled = [
        tuple(row.values())
        for row in mix.documents()
        .select("doc_id", "text", "source")
        .toArrow()
        .to_pylist()
    ]
    assert set(sampled) <= set(records)

    word_counts, finish_times = Counter(), []
    for _, text, source in sampled:
        word_counts[source] += len(split_words(text))
        finish_times.append(word_counts[source] / weights[source])
        assert all(
            abs(word_counts[name] - word_counts.total() * weight / 8) <= 2 * 9
            for name, weight in weights.items()
        )
    assert finish_times == sorted(finish_times)
    assert mix.budget - 9 < word_counts.total() <= mix.budget

    repeats = Counter(sampled)
    assert rows(mix.report(), "doc_id", "taken") == [
        (row[0], repeats[row] * len(split_words(row[1]))) for row in records
    ]
    assert {repeats[row] for row in records if row[2] == "a"} == {2, 3}
    assert rows(WeightedSourceMix(docs.repartition(5), weights).report()) == rows(
        mix.report()
    )
    assert rows(WeightedSourceMix(docs, weights, seed=1).report()) != rows(mix.report())


def test_edge_case_rows_are_sampled_as_regular_documents(spark):
    sources = ["Z", "a", "é", None]
    records = [(*row, sources[n // 2 % 4]) for n, row in enumerate(EDGE_CASE_ROWS)] + [
        (7, "", "only empty")
    ]
    mix = WeightedSourceMix(
        make_corpus(spark, records, SCHEMA), repeating_weights(5, 2, 1), budget=10**6
    )
    expected = [
        (doc_id, size := len(split_words(text)), 3 * size, source)
        for doc_id, text, source in records
    ]
    assert Counter(rows(mix.report(), "doc_id", "size", "taken", "source")) == Counter(
        expected
    )
    sampled = Counter(rows(mix.documents(), "doc_id", "text", "source"))
    assert sampled == Counter(3 * [row for row in records if split_words(row[1])])


def test_weights_are_assigned_in_source_code_point_order_with_nulls_last(spark):
    records = [
        (n, "a b c d e f g h i j k l m", source)
        for n, source in enumerate([None, "é", "a", "Z"])
    ]
    report = WeightedSourceMix(
        make_corpus(spark, records, SCHEMA), repeating_weights(5, 2, 1)
    ).report()
    assert dict(rows(report, "source", "target")) == {"Z": 20, "a": 8, "é": 4, None: 20}


@pytest.mark.parametrize("values", [[], [(1, None, None)]])
def test_mix_is_empty_when_corpus_has_no_words(spark, values):
    mix = WeightedSourceMix(make_corpus(spark, values, SCHEMA), repeating_weights(1))
    assert rows(mix.report()) == [(1, 0, 0, 0.0, 0, None)] * len(values)
    assert mix.documents().isEmpty()
