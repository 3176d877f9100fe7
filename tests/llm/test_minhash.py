"""Tests for MinHash near-duplicate detection against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm.linking import MIN_MEMBER_BYTES, Linker
from landfall.llm.minhash import (
    ShingleSimilarity,
    drop_near_duplicates,
    estimate_similarity,
    find_near_duplicates,
)
from landfall.llm.prefix_filter import build_prefix_groups
from tests.building import rows, table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    replace_words,
    random_text,
    split_words,
)


def shingles(text: str | None, size: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        if words
        else set()
    )


def expected_components(records: list[tuple], size: int) -> list[set[int]]:
    """Return, for each row, the row indices in its connected component."""
    shingle_sets = [shingles(text, size) for _, text in records]
    components = [{n} for n in range(len(records))]
    for a, b in combinations(range(len(records)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return components


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


DOCUMENTS = [
    *EDGE_CASE_ROWS,
    # One large cluster, with many members just above or below the similarity threshold.
    *((100 + n, replace_words(random_text(1, 120), n % 6, n)) for n in range(90)),
    # A transitive chain whose first and last documents share no shingles.
    *((300 - n, numbered_words(8 * n, 8 * n + 100)) for n in range(25)),
    # One pair exactly at the threshold and one just below it.
    (400, numbered_words(1000, 1103)),
    (401, numbered_words(1000, 1083)),
    (402, numbered_words(2000, 2103)),
    (403, numbered_words(2000, 2082)),
    *enumerate(
        [
            "Two Words",
            "two\t\nWORDS ",
            "words two",
            "École",
            "école",
            "ONE",
            random_text(901, 70),
        ],
        500,
    ),
    *((600 + n, f"{random_text(2, 60)} {random_text(600 + n, 20)}") for n in range(20)),
]


@pytest.mark.parametrize(
    "block_bytes", [2**21, 20 * MIN_MEMBER_BYTES, 2 * MIN_MEMBER_BYTES]
)
def test_components_match_brute_force(spark, block_bytes):
    expected = Counter()
    for (doc_id, text), component in zip(DOCUMENTS, expected_components(DOCUMENTS, 4)):
        min_id = min(
            {DOCUMENTS[member][0] for member in component} - {None}, default=None
        )
        expected[doc_id, len(shingles(text, 4)), min_id, doc_id == min_id] += 1
    actual = rows(
        find_near_duplicates(
            make_corpus(spark, DOCUMENTS), ShingleSimilarity(words=4), block_bytes
        )
    )
    assert Counter(actual) == expected
    assert {(401, 80, 400, False), (403, 79, 403, True), (300, 97, 276, False)} <= set(
        actual
    )


def test_deduplication_keeps_one_row_per_component(spark):
    components = {frozenset(members) for members in expected_components(DOCUMENTS, 5)}
    expected = [
        min(
            (DOCUMENTS[n] for n in members),
            key=lambda row: (row[0] is None, row[0] or 0),
        )
        for members in components
    ]
    docs = make_corpus(spark, DOCUMENTS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(rows(deduplicated_df, "doc_id", "text")) == Counter(expected)


def test_empty_corpus_has_no_duplicates(spark):
    assert rows(find_near_duplicates(make_corpus(spark, []))) == []
    assert drop_near_duplicates(make_corpus(spark, [])).isEmpty()


@pytest.mark.parametrize("block_members", [10, 40])
def test_linker_finds_cross_block_links_in_large_group(spark, block_members):
    members = table(
        spark, "group long, node long, bytes int", [(0, n, 1) for n in range(120)]
    )
    payloads = table(
        spark, "node long, payload string", [(n, f"pair {n % 60}") for n in range(120)]
    )
    linker = Linker(
        payloads, ShingleSimilarity().compare_texts, block_members * MIN_MEMBER_BYTES
    )
    columns = [*members.columns, "label"]
    result_df = linker.components(
        members,
        lambda oversized_df: linker.links_between_labels(oversized_df.select(columns)),
    )
    components = defaultdict(list)
    for node, component in rows(result_df, "node", "component"):
        components[component].append(node)
    assert sorted(components.values()) == [[n, n + 60] for n in range(60)]


def test_prefix_filter_keeps_all_similar_pairs_and_drops_shared_boilerplate(spark):
    rng = random.Random(0)
    sets = [
        set(rng.sample(range(22), rng.randint(12, 20))) | {100 + n % 40}
        for n in range(150)
    ]
    sets += [
        {*range(1000, 1070), *range(2000 + 10 * n, 2010 + 10 * n)} for n in range(150)
    ]
    records = [
        (0, len(sets), n, n // 2, 1, sorted(shingle_set))
        for n, shingle_set in enumerate(sets)
    ]
    schema = (
        "group long, size long, node long, label long, bytes int, shingles array<long>"
    )
    groups_by_node = defaultdict(set)
    for node, group in rows(
        build_prefix_groups(table(spark, schema, records), 80), "node", "group"
    ):
        groups_by_node[node].add(group)
    assert max(groups_by_node) < 150
    pairs = [(a, b) for a, b in combinations(range(len(sets)), 2) if a // 2 != b // 2]
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 50 and all(
        groups_by_node[a] & groups_by_node[b] for a, b in similar_pairs
    )


@pytest.mark.parametrize("common", [0, 100, 200, 270, 300])
def test_jaccard_estimate_corrects_for_random_collisions(common):
    starts = [start for n in range(60) for start in (1000 * n, 1000 * n + 300 - common)]
    sketches = ShingleSimilarity(words=1).sketch(
        pa.array([numbered_words(start, start + 300) for start in starts])
    )
    packed = np.stack(
        [
            np.frombuffer(signature, np.uint64)
            for signature in sketches.field("signature").to_pylist()
        ]
    )
    estimates = estimate_similarity(packed[0::2], packed[1::2])
    assert estimates.mean() == pytest.approx(common / (600 - common), abs=0.02)
    assert estimates.std() < 0.055


def test_lsh_band_width_decreases_with_lower_threshold():
    assert [
        ShingleSimilarity(percent=percent).band_width for percent in (10, 50, 80, 100)
    ] == [1, 2, 5, 160]
    with pytest.raises(ValueError):
        ShingleSimilarity(words=0)
