"""Tests for token encoding, counting and storage, checked against the tokenizers library."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm import tokenizing
from landfall.llm.grammar import SEEK_INDEX_INTERVAL, compress
from landfall.llm.token_counts import count_tokens
from landfall.llm.token_shards import TokenShards, write_token_shards
from landfall.llm.tokenizing import ByteTokenizer
from tests.building import data_files, rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, random_text

EDGE_CASE_FRAGMENTS = [
    *"'stdm aS1.\n\t\x1c\x85\u00a0\u180e\u2003\u3000é\u0301²😀",
    *("re", "ve", "ll", "<|endof", "text|>", "<|endoftext|>"),
]
DOCUMENTS = [*EDGE_CASE_ROWS, *((n, random_text(n, 3 * n)) for n in range(40))]


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_token_ids_match_reference_library(tokenizer, library_ids, texts):
    ids, offsets = tokenizer.encode(pa.array(["skipped ", *texts])[1:], end_id=2)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        [*library_ids(text), 2] for text in texts
    ]


def test_full_cache_does_not_change_token_ids(tokenizer, library_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED", 20)
    for text in (random_text(1, 200), random_text(2, 200), random_text(1, 200)):
        assert tokenizer.encode(pa.array([text]), end_id=0)[0].tolist() == [
            *library_ids(text),
            0,
        ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        ByteTokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@pytest.mark.parametrize("max_common", [0, 50, 100_000])
def test_counts_are_exact_for_any_pre_token_broadcast_limit(
    spark, tokenizer, library_ids, max_common
):
    counts_df = count_tokens(make_corpus(spark, DOCUMENTS), tokenizer, max_common)
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in DOCUMENTS
    ]
    assert Counter(rows(counts_df)) == Counter(expected)


def test_empty_corpus_has_no_counts_or_shards(spark, tokenizer, target):
    assert rows(count_tokens(make_corpus(spark, []), tokenizer)) == []
    shards = write_token_shards(make_corpus(spark, []), target, tokenizer, end_id=2)
    assert (shards.n_tokens, rows(shards.documents()), rows(shards.stretch(0, 5))) == (
        0,
        [],
        [],
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), min_size=1), st.integers(1, 60)),
        min_size=1,
    ),
    st.data(),
)
def test_grammar_round_trips_any_token_range(phrases, data):
    ids = np.array(
        [token_id for phrase, repeats in phrases for token_id in phrase * repeats]
    )
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start, len(ids)))
    grammar = compress(ids)
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_grammar_compresses_repeats_and_supports_indexed_seeks():
    rng = np.random.default_rng(0)
    phrases = rng.integers(0, 200_000, (50, 16))
    ids = phrases[rng.integers(0, 50, 10_000)].ravel()
    grammar = compress(ids)
    assert (
        2 * SEEK_INDEX_INTERVAL
        < len(grammar.symbols) + 3 * len(grammar.lefts)
        < len(ids) / 8
    )
    assert len(compress(np.full(4096, 7)).symbols) <= 8
    assert len(compress(np.tile(np.arange(500), 50)).symbols) <= 8
    for start in (*grammar.marks.tolist(), *(grammar.marks[1:] - 1).tolist()):
        assert (
            grammar.expand(start, start + 3).tolist() == ids[start : start + 3].tolist()
        )


def test_grammar_supports_symbols_beyond_16_bit_range():
    ids = np.tile(np.random.default_rng(0).permutation(70_000), 5)
    grammar = compress(ids)
    assert len(grammar.symbols) < len(ids)
    assert np.array_equal(grammar.expand(0, len(ids)), ids)


def test_shards_store_documents_in_id_order(spark, tokenizer, library_ids, target):
    write_token_shards(
        make_corpus(spark, DOCUMENTS), target, tokenizer, end_id=2, shard_tokens=900
    )
    shards = TokenShards(spark, target)
    actual = rows(shards.documents(), "start", "doc_id", "n_tokens", "ids")
    expected = Counter((doc_id, (*library_ids(text), 2)) for doc_id, text in DOCUMENTS)
    assert (
        Counter((doc_id, tuple(unpack_token_ids(ids))) for _, doc_id, _, ids in actual)
        == expected
    )
    assert [row[1] for row in actual] == sorted(
        (doc_id for doc_id, _ in DOCUMENTS), key=lambda n: (n is not None, n or 0)
    )
    assert [row[0] for row in actual] + [shards.n_tokens] == [
        0,
        *np.cumsum([row[2] for row in actual]),
    ]
    assert sum(path.stat().st_size for path in data_files(target)) < 2 * shards.n_tokens

    all_ids = unpack_token_ids(b"".join(row[3] for row in actual))
    for start, stop in (
        (0, 1),
        (850, 4000),
        (7, 7),
        (len(all_ids) - 5, len(all_ids) + 5),
    ):
        assert (
            unpack_token_ids(
                b"".join(ids for _, ids in rows(shards.stretch(start, stop)))
            )
            == all_ids[start:stop]
        )


def test_rejects_incomplete_shards(spark, target):
    with pytest.raises(FileNotFoundError):
        TokenShards(spark, target)
