"""Tests for the count-based quality rules, the likelihood ratio and the hierarchical classifier."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from landfall.llm.quality_rules import (
    TEXT_METRICS,
    LikelihoodRatio,
    evaluate_quality,
    filter_by_quality,
    sample_trusted_documents,
)
from landfall.llm.site_quality import score_quality, parse_site
from landfall.queries.exports import read_table
from tests.building import executed_plan, rows, table
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, random_text, split_words

LABEL_SCHEMA = "doc_id long, quality int"
SITE_SCHEMA = "doc_id long, text string, source string, lang string"


def expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return *counts, len(repeated), len(words) < 50 or 2 * len(repeated) > len(words)


def test_metrics_match_reference_and_only_base_rules_apply_without_trusted_text(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "A ",
        "ab ",
        "\n",
        "\r\n",
        "\t",
        "#",
        "<é>",
        "😀 ",
        "\u00a0",
    ]
    distinct = [f"w{n}" for n in range(60)]
    boundary_cases = (
        distinct[:49],
        distinct[:50],
        distinct[:45] + distinct[:15],
        ["ab c d a bc d"],
    )
    records = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(fragments, k=n))) for n in range(120)),
        *enumerate(map(" ".join, boundary_cases), 200),
    ]
    docs = make_corpus(spark, records)
    ratio = LikelihoodRatio(docs.limit(0), docs)
    evaluated_df = evaluate_quality(docs, ratio)
    expected = [
        (doc_id, *expected_metrics(text), not expected_metrics(text)[-1], 0.0)
        for doc_id, text in records
    ]
    assert Counter(
        rows(evaluated_df, "doc_id", *TEXT_METRICS, "base_failed", "kept", "log_ratio")
    ) == Counter(expected)

    filtered_df = filter_by_quality(docs, ratio)
    assert filtered_df.columns == docs.columns
    assert Counter(rows(filtered_df, "doc_id", "text")) == Counter(
        row for row in records if not expected_metrics(row[1])[-1]
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    trusted_df = table(spark, "text string", [("good " * 200_000,)])
    raw_df = trusted_df.union(table(spark, "text string", [("$$$ " * 200_000,)]))
    texts = table(spark, "text string", [("good",), ("good good good",), ("$$$",)])
    scores = dict(
        rows(
            texts.select("text", LikelihoodRatio(trusted_df, raw_df).score(col("text")))
        )
    )
    assert (
        scores["good"]
        == pytest.approx(scores["good good good"], abs=1e-4)
        == pytest.approx(math.log(2), abs=0.03)
    )
    assert scores["$$$"] < -2


def test_likelihood_ratio_separates_held_out_labels_without_udf_or_shuffle(
    spark, data_dir
):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(
        docs,
        LikelihoodRatio(
            sample_trusted_documents(docs, labels.where("doc_id % 2 = 0")), docs
        ),
    )
    held_out_df = evaluated_df.where("NOT base_failed").join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    outcomes = Counter(rows(held_out_df, "quality", "kept"))
    assert outcomes[1, True] >= 50 * outcomes[1, False] and outcomes[0, False] >= max(
        10 * outcomes[0, True], 5
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", executed_plan(evaluated_df.where("kept"))
    )


def test_empty_corpus_has_no_quality_scores(spark):
    docs = make_corpus(spark, [], SITE_SCHEMA)
    labels = table(spark, LABEL_SCHEMA, [])
    assert evaluate_quality(
        docs, LikelihoodRatio(sample_trusted_documents(docs, labels), docs)
    ).isEmpty()
    assert rows(score_quality(docs, labels, col("source"), col("lang"))) == []


def test_classifier_is_accurate_on_held_out_labels(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs, labels.where("doc_id % 2 = 0"), col("source"), col("lang")
    )
    outcomes = Counter(
        rows(
            scored_df.drop("quality").join(labels.where("doc_id % 2 = 1"), "doc_id"),
            "quality",
            "kept",
        )
    )
    assert (
        outcomes[1, True] >= 50 * outcomes[1, False]
        and outcomes[0, False] >= 5 * outcomes[0, True]
    )


def test_site_priors_resolve_ambiguous_text_with_shrinkage_for_sparse_sites(spark):
    # Counts of good, bad and ambiguous documents per site. The ambiguous text is labelled good half of the time.
    sites = {
        ("library", "a"): (60, 0, 20),
        ("spam", "a"): (0, 60, 20),
        ("mixed", "articles"): (60, 0, 20),
        ("mixed", "adverts"): (0, 60, 20),
        ("tiny", "a"): (0, 1, 0),
    }
    records, labels = [], []
    for site, (n_good, n_bad, n_ambiguous) in sites.items():
        texts = [(random_text(n, 80), 1) for n in range(n_good)] + [
            ("BUY $$$ " * 40, 0)
        ] * n_bad
        for text, quality in texts + [("1234 5678", n % 2) for n in range(n_ambiguous)]:
            labels.append((len(records), quality))
            records.append((len(records), text, *site))
    scored_df = score_quality(
        make_corpus(spark, records, SITE_SCHEMA),
        table(spark, LABEL_SCHEMA, labels),
        col("source"),
        col("lang"),
    )
    actual = scored_df.toArrow().to_pylist()

    predictions = {
        (row["host"], row["path"], row["kept"])
        for row in actual
        if records[row["doc_id"]][1] == "1234 5678"
    }
    assert predictions == {
        (*site, n_good > 0)
        for site, (n_good, _, n_ambiguous) in sites.items()
        if n_ambiguous
    }
    host_quality = {row["host"]: row["host_quality"] for row in actual}
    path_quality = {
        row["path"]: row["path_quality"] for row in actual if row["host"] == "mixed"
    }
    assert (
        host_quality["spam"]
        < host_quality["tiny"]
        < host_quality["mixed"]
        < host_quality["library"]
    )
    assert path_quality["adverts"] < 0.25 and path_quality["articles"] > 0.75


@pytest.mark.parametrize(
    "labels", [[], [(9001, 1), (9001, 1), (None, 0), (9002, None)]]
)
def test_scores_edge_case_rows_with_few_or_no_labels(spark, labels):
    records = [
        (*row, [None, "", "a"][n % 3], [None, "en"][n % 2])
        for n, row in enumerate(EDGE_CASE_ROWS)
    ]
    scored_df = score_quality(
        make_corpus(spark, records, SITE_SCHEMA),
        table(spark, LABEL_SCHEMA, labels),
        col("source"),
        col("lang"),
    )
    actual = rows(scored_df, "doc_id", "host", "path", "quality")
    expected = [(doc_id, host or "", path or "") for doc_id, _, host, path in records]
    assert Counter(row[:3] for row in actual) == Counter(expected)
    assert all(
        0.5 < quality < 1 if labels else quality == 0.5 for *_, quality in actual
    )


def test_parse_site_extracts_host_and_first_directory(spark):
    urls = [
        "https://WWW.Example.com/en/1?a=/b/",
        "http://example.org/page.html",
        "not an address",
        None,
    ]
    sites = table(spark, "n int, url string", enumerate(urls)).select(
        "n", *parse_site(col("url"))
    )
    assert rows(sites) == [
        (0, "example.com", "en"),
        (1, "example.org", ""),
        (2, None, None),
        (3, None, None),
    ]
