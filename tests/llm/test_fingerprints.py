"""Tests for I-Match fingerprints."""

import math
import re
from collections import Counter

from pyspark.sql.functions import avg, col

from landfall.llm.fingerprints import (
    MIN_TERMS,
    SUBSET_FRACTIONS,
    Lexicon,
    fingerprint_to_hex,
    fingerprint_similarity,
)
from tests.building import rows, table
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, random_text

TEXT = random_text(0, 300)
DOCUMENTS = [
    *EDGE_CASE_ROWS,
    *((n, f"the {random_text(n, 300)}") for n in range(60)),
    (100, " ".join(reversed(TEXT.split())).replace("k", "K").replace(" ", ", ")),
    (101, f"{TEXT} {TEXT} unheardof"),
]


def extract_terms(text: str | None) -> frozenset[bytes]:
    return frozenset(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def test_signatures_match_iff_lexicon_terms_are_equal(spark):
    doc_freqs = Counter(term for _, text in DOCUMENTS for term in extract_terms(text))
    lexicon_terms = {
        term
        for term, n in doc_freqs.items()
        if n >= 2 and 1.5 <= math.log(len(DOCUMENTS) / n) <= 3
    }
    docs = make_corpus(spark, DOCUMENTS)
    lexicon = Lexicon(docs, min_idf=1.5, max_idf=3)
    assert lexicon.size == len(lexicon_terms)

    def get_signature_terms(text: str | None) -> frozenset[bytes]:
        matched_terms = extract_terms(text) & lexicon_terms
        return matched_terms if len(matched_terms) >= MIN_TERMS else extract_terms(text)

    actual = rows(lexicon.with_fingerprint(docs), "doc_id", "text", "fingerprint")
    assert Counter(row[:2] for row in actual) == Counter(DOCUMENTS)
    pairs = {
        (get_signature_terms(text), fingerprint[0]) for _, text, fingerprint in actual
    }
    assert (
        len(pairs)
        == len({terms for terms, _ in pairs})
        == len({signature for _, signature in pairs})
    )
    by_id = {doc_id: fingerprint for doc_id, _, fingerprint in actual}
    assert by_id[0] == by_id[100] == by_id[101]
    assert by_id[-3] == by_id[-2] == by_id[-1] == [0] * len(SUBSET_FRACTIONS)

    joined_df = Lexicon(
        docs, min_idf=1.5, max_idf=3, max_broadcast_terms=0
    ).with_fingerprint(docs)
    assert rows(joined_df, "doc_id", "text", "fingerprint") == actual
    assert sorted(joined_df.columns) == sorted(docs.columns)


def test_similarity_decreases_as_more_words_are_replaced(spark):
    lexicon = Lexicon(make_corpus(spark, DOCUMENTS))
    records = [
        (
            n_replaced,
            random_text(n, 300),
            " ".join(
                random_text(n, 300).split()[n_replaced:]
                + random_text(n + 1, n_replaced).split()
            ),
        )
        for n in range(50)
        for n_replaced in (0, 10, 150, 300)
    ]
    pairs_df = table(spark, "replaced int, text string, other string", records)
    fingerprints_df = lexicon.with_fingerprint(
        lexicon.with_fingerprint(pairs_df, "text", "a"), "other", "b"
    )
    means = dict(
        rows(
            fingerprints_df.groupBy("replaced").agg(
                avg(fingerprint_similarity(col("a"), col("b")))
            )
        )
    )
    assert means[0] == 1 and means[10] > 0.3 > means[150] > 0.03 > 0.01 > means[300]


def test_empty_fingerprints_match_and_hex_is_fixed_width(spark):
    pairs_df = table(
        spark, "a array<long>, b array<long>", [([0, 0], [0, 0]), ([-1, 0], [0, 0])]
    )
    actual = rows(
        pairs_df.select(
            fingerprint_to_hex(col("a")), fingerprint_similarity(col("a"), col("b"))
        )
    )
    assert actual == [("0" * 32, 1.0), ("f" * 16 + "0" * 16, 0.0)]


def test_empty_corpus_has_empty_lexicon(spark):
    lexicon = Lexicon(make_corpus(spark, []))
    assert (
        lexicon.size == 0 and lexicon.with_fingerprint(make_corpus(spark, [])).isEmpty()
    )
    assert (
        rows(lexicon.with_fingerprint(make_corpus(spark, [(1, "a b")])), "fingerprint")[
            0
        ][0][0]
        != 0
    )
