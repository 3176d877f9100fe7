"""Tests for vectorised text operations, prefix sums and gradient-boosted trees."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from landfall.llm import arrays
from landfall.llm.boosting import fit_trees, sigmoid
from landfall.llm.corpus import sample_labels, sanitize_text
from landfall.llm.totals import with_exclusive_prefix_sum
from tests.building import executed_plan, rows, table
from tests.llm.corpora import split_words


@settings(deadline=None)
@given(st.lists(st.text("aAbé\x00 \n\x0b\x1c\u00a0", max_size=40), min_size=2))
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes, offsets = arrays.hash_words(pa.array(texts)[1:])
    words = [word.encode().lower() for text in texts[1:] for word in split_words(text)]
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts[1:]]
    assert (
        len(set(zip(words, hashes.tolist())))
        == len(set(words))
        == len(set(hashes.tolist()))
    )


def test_long_word_hash_depends_on_chunk_order():
    hashes, _ = arrays.hash_words(
        pa.array(["a" * 8 + "b" * 8 + " " + "b" * 8 + "a" * 8])
    )
    assert hashes[0] != hashes[1]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 4)), min_size=1))
def test_sorts_and_deduplicates_each_segment(segments):
    flat = np.array([value for segment in segments for value in segment], np.int64)
    values, offsets = arrays.sorted_unique_per_segment(
        flat, arrays.lengths_to_offsets(list(map(len, segments)))
    )
    assert [values[a:b].tolist() for a, b in pairwise(offsets)] == [
        sorted(set(segment)) for segment in segments
    ]


def test_slices_cover_all_texts_without_splitting_any():
    slices = arrays.text_slices(pa.array(["abc", "", "de", "f" * 20, "g", ""]), size=4)
    assert [(text_slice.start, text_slice.stop) for text_slice in slices] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]


def test_sanitize_text_replaces_invalid_utf8_and_nulls(spark):
    invalid_df = table(spark, "text binary", [(b"a\xffb",), (None,)])
    assert rows(invalid_df.select(sanitize_text())) == [("",), ("a\ufffdb",)]


def test_prefix_sum_spans_blocks_without_single_partition_shuffle(spark):
    records = [("hot" if n % 5 else "cold", n, n % 7) for n in range(200)]
    input_df = table(spark, "group string, n long, amount long", records)
    result_df = with_exclusive_prefix_sum(
        input_df, "before", col("amount"), ["group"], expr("n DIV 16"), ["n"]
    )
    expected = [
        (n, sum(a for g, m, a in records if g == group and m < n))
        for group, n, _ in records
    ]
    assert rows(result_df, "n", "before") == expected
    assert "SinglePartition" not in executed_plan(result_df)


def test_sample_labels_respects_limit_and_resolves_conflicts(spark):
    labels = table(
        spark,
        "doc_id long, quality int",
        [(1, 1), (1, 0), (2, 1), (2, 1), (3, None), (None, 1), (4, 0)],
    )
    assert rows(sample_labels(labels, 10)) == [(1, False), (2, True), (4, False)]
    assert sample_labels(labels, 2).count() == 2


def test_boosted_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((9000, 3))
    true_probs = np.where((features[:, 0] > 0.3) & (features[:, 1] > 0.5), 0.9, 0.2)
    labels = rng.random(9000) < true_probs
    model = fit_trees(features[:4000], labels[:4000], trees=15, depth=2)
    predicted_probs = sigmoid(
        model.calibrated(features[4000:7000], labels[4000:7000]).log_odds(
            features[7000:]
        )
    )
    assert np.abs(predicted_probs - true_probs[7000:]).mean() < 0.05


def test_boosted_trees_predict_zero_log_odds_without_training_data():
    model = fit_trees(np.empty((0, 2)), np.empty(0, bool), trees=3, depth=2)
    assert model.log_odds(np.ones((2, 2))) == pytest.approx([0, 0])
