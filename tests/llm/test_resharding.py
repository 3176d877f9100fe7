"""Tests for minimum-cost-flow resharding."""

from collections import Counter, defaultdict
from pathlib import Path

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit, pmod

from landfall.llm.flow import plan_min_cost_transfers
from landfall.llm.resharding import ShardedCorpus, write_shards
from tests.building import data_files, rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, random_text

AMOUNTS = st.dictionaries(st.integers(0, 7), st.integers(0, 50))


@settings(deadline=None)
@given(AMOUNTS, AMOUNTS, st.dictionaries(st.integers(0, 7), st.sampled_from("xyz")))
def test_plan_minimizes_cross_shard_and_cross_zone_transfers(sizes, capacities, zones):
    assume(sum(capacities.values()) >= sum(sizes.values()))
    transfers = plan_min_cost_transfers(sizes, capacities, zones)
    sent = Counter()
    received = Counter()
    zone_surplus = Counter()
    for source, destination, size in transfers:
        sent[source] += size
        received[destination] += size
    for shard in range(8):
        zone_surplus[zones.get(shard)] += sizes.get(shard, 0) - capacities.get(shard, 0)
    assert sent == Counter(sizes) and received <= Counter(capacities)
    assert (
        sum(size for src, dst, size in transfers if src != dst)
        == (Counter(sizes) - Counter(capacities)).total()
    )
    assert (
        sum(size for src, dst, size in transfers if zones.get(src) != zones.get(dst))
        == (+zone_surplus).total()
    )


def test_plan_scales_to_thousands_of_shards():
    transfers = plan_min_cost_transfers(
        {n: 900 + n % 200 for n in range(4000)}, dict.fromkeys(range(5000), 800)
    )
    assert len(transfers) <= 4000 + 5000


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="do not fit"):
        plan_min_cost_transfers({0: 5}, {0: 2, 1: 2})


def rows_by_shard(corpus: ShardedCorpus) -> dict[int, list[tuple]]:
    shards = defaultdict(list)
    for shard, slot, *document in rows(
        corpus.read(), "shard", "slot", "doc_id", "text", "size"
    ):
        assert slot == len(shards[shard])
        shards[shard].append(tuple(document))
    return shards


def test_adding_shards_moves_only_surplus_and_rewrites_only_affected_files(
    spark, tmp_path
):
    docs = make_corpus(
        spark, [(n, random_text(n, 5 + n % 7)) for n in range(900)]
    ).repartition(6)
    old = write_shards(
        docs, least(col("doc_id") % 8, lit(2)), str(tmp_path / "old shards")
    )
    original_files = {path: path.read_bytes() for path in data_files(tmp_path)}
    capacities = old.equal_capacities(5)
    new = old.reshard(capacities, str(tmp_path / "new"))

    old_rows = rows_by_shard(old)
    new_rows = rows_by_shard(ShardedCorpus(spark, str(tmp_path / "new")))
    assert sorted(sum(new_rows.values(), [])) == sorted(sum(old_rows.values(), []))
    max_doc_size = max(
        size for documents in old_rows.values() for *_, size in documents
    )
    assert all(
        abs(sum(row[2] for row in new_rows[shard]) - size) <= max_doc_size
        for shard, size in capacities.items()
    )
    moved_bytes = sum(
        row[2]
        for shard in new_rows
        for row in set(new_rows[shard]) - set(old_rows[shard])
    )
    assert (
        abs(moved_bytes - (Counter(old.sizes()) - Counter(capacities)).total())
        <= max_doc_size
    )
    assert all(
        new_rows[shard][: len(old_rows[shard])] == old_rows[shard] for shard in (0, 1)
    )
    assert len(set(old.blocks) & set(new.blocks)) == 6 + 6 + 1
    assert all(
        Path(path).read_bytes() == content for path, content in original_files.items()
    )


def test_reducing_shard_count_preserves_edge_case_rows_and_columns(spark, tmp_path):
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    old = write_shards(docs, pmod("doc_id", lit(7)), str(tmp_path / "old"))
    two_shards = old.reshard(old.equal_capacities(2), str(tmp_path / "two"))
    one_shard = two_shards.reshard(
        two_shards.equal_capacities(1), str(tmp_path / "one")
    )
    unchanged = one_shard.reshard(one_shard.equal_capacities(1), str(tmp_path / "same"))
    expected = Counter(
        (doc_id, text, len((text or "").encode()) + 1)
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert set(rows_by_shard(two_shards)) == {0, 1}
    assert Counter(rows_by_shard(unchanged)[0]) == expected
    assert unchanged.blocks == one_shard.blocks
    assert set(unchanged.read().columns) == set(docs.columns)
    assert set(rows(unchanged.read(), "file", "_metadata", "row_index")) == {
        ("extra",) * 3
    }


def test_resharding_empty_corpus_returns_no_rows(spark, tmp_path):
    old = write_shards(make_corpus(spark, []), lit(0), str(tmp_path / "old"))
    assert (
        rows_by_shard(old.reshard(old.equal_capacities(4), str(tmp_path / "new"))) == {}
    )
