"""Compute connected components within groups of any size, without materializing all pairs in a group.

Each task processes a tile of members, compares those not yet connected, and emits one edge per merge. A small group
is a single tile. A large group is split into blocks, and a few anchor members are replicated to every block to
connect the blocks. This connects a group of near duplicates in linear time. Unmatched members, those still outside
the group's largest component, are then compared with every block so that no edge is missed. When there are so many
unmatched members that this would take quadratic time, a caller-supplied fallback handles the group.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from landfall.llm.arrays import lengths_to_offsets, parent_indices, slices
from landfall.llm.corpus import materialize_and_clean_shuffle
from landfall.operators.components import connected_components, merge_roots
from landfall.operators.skew import SkewAwareLookup

# Takes two arrays of row indices and returns a boolean mask of the matching pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds a `PairPredicate` from a batch's payloads and tile offsets.
Comparison = Callable[[pa.Array, np.ndarray], PairPredicate]

BLOCK_BYTES = 2**21
# Minimum size assumed for a member, which also bounds the number of members per block.
MIN_MEMBER_BYTES = 2**12
ANCHORS = 8
# A group with more blocks of unmatched members than this is oversized and goes to the fallback.
UNMATCHED_BLOCKS_THRESHOLD = 4


def _run_starts(*keys: np.ndarray) -> np.ndarray:
    changes = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(np.append(True, changes))


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return np.append(
        _run_starts(batch["group"].to_numpy(), batch["tile"].to_numpy()), len(batch)
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into small batches aligned to tile boundaries."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        offsets = _tile_offsets(rows)[:-1]
        for tile_slice in slices(
            lengths_to_offsets(pc.binary_length(rows["payload"]).to_numpy())[offsets]
        ):
            yield rows[offsets[tile_slice.start] : offsets[tile_slice.stop]]
        pending = [rows[offsets[-1] :]]
    yield from pending


def _spanning_links(batch: pa.RecordBatch, comparison: Comparison) -> pa.RecordBatch:
    """Return spanning edges, comparing rows at increasing distances until each tile is connected or exhausted."""
    offsets = _tile_offsets(batch)
    labels = batch["label"].to_numpy()
    tile_ids = parent_indices(offsets)
    is_match = comparison(batch["payload"], offsets)
    label_starts = _run_starts(tile_ids, labels)
    roots = np.repeat(label_starts, np.diff(label_starts, append=len(batch)))
    active = np.arange(len(batch))
    for distance in count(1):
        active = active[active + distance < offsets[tile_ids[active] + 1]]
        if not len(active):
            break
        candidates = active[roots[active] != roots[active + distance]]
        matches = candidates[is_match(candidates, candidates + distance)]
        if len(matches):
            roots = merge_roots(roots, matches, matches + distance)
            is_disconnected = np.logical_or.reduceat(
                roots != offsets[tile_ids], offsets[:-1]
            )
            active = active[is_disconnected[tile_ids[active]]]
    merged = label_starts[roots[label_starts] != label_starts]
    return pa.record_batch({"a": labels[roots[merged]], "b": labels[merged]})


def _index_sequence(count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_col) - 1)


def _hash_bucket(count_col: str) -> Column:
    return pmod(xxhash64(lit(count_col), "group", "node"), col(count_col))


def _weight() -> Column:
    return F.sum(greatest("bytes", lit(MIN_MEMBER_BYTES))).alias("weight")


def link_unseen(crowded: DataFrame) -> DataFrame:
    """Return edges connecting each oversized group without comparisons, for callers that tolerate false positives."""
    return crowded.filter("label != largest").selectExpr("label AS a", "largest AS b")


@dataclass(frozen=True)
class Linker:
    """Links nodes by a `comparison` of `payloads`, a materialized table of `node` and a string or binary `payload`."""

    payloads: DataFrame
    comparison: Comparison
    block_bytes: int = BLOCK_BYTES

    def components(
        self, members: DataFrame, link_oversized: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return a `component` label for each `node` linked to another node in any of its groups.

        :param members: integer `group` and `node` columns, and the node's payload size in `bytes`. It is read twice.
        :param link_oversized: fallback that returns the edges (`a`, `b`) between member `label`s in oversized groups.
            Its input also includes each group's `size` and `largest` label.
        """
        totals = (
            members.groupBy("group")
            .agg(F.count("*").alias("size"), _weight())
            .filter("size > 1")
        )
        n_blocks = least(ceil(col("weight") / self.block_bytes), "size").alias("blocks")
        groups = SkewAwareLookup(
            totals.select("group", "size", n_blocks, col("size").alias("rows")),
            "group",
            "rows",
        )
        grouped, _ = materialize_and_clean_shuffle(
            groups.attach(members, spread=col("node")), "members"
        )

        is_anchor = _hash_bucket("size") < ANCHORS
        tiles = when(is_anchor, _index_sequence("blocks")).otherwise(
            array(_hash_bucket("blocks"))
        )
        components = connected_components(
            self._links(grouped.withColumn("label", col("node")), tiles)
        )
        is_split = (col("blocks") > 1) & (col("size") > ANCHORS)
        if groups.table.filter(is_split).isEmpty():
            return components

        joined = grouped.filter(is_split).join(components, "node", "left")
        label = coalesce("component", "node").alias("label")
        labelled, _ = materialize_and_clean_shuffle(
            joined.select("group", "size", "node", "bytes", label), "labels"
        )
        disconnected = self._groups_with_strays(labelled)
        if not disconnected.size:
            return components
        pending = disconnected.attach(labelled, col("node"))
        is_oversized = col("stray_blocks") > UNMATCHED_BLOCKS_THRESHOLD
        edges = self._stray_links(pending.filter(~is_oversized)).union(components)
        if not disconnected.table.filter(is_oversized).isEmpty():
            edges = edges.union(link_oversized(pending.filter(is_oversized)))
        return connected_components(edges)

    def links_between_labels(self, labelled: DataFrame) -> DataFrame:
        """Return the edges between `label`s in each group of a materialized table, including oversized groups."""
        return self._stray_links(
            self._groups_with_strays(labelled).attach(labelled, col("node"))
        )

    def _groups_with_strays(self, labelled: DataFrame) -> SkewAwareLookup:
        label_totals = labelled.groupBy("group", "label").agg(
            F.count("*").alias("rows"), _weight()
        )

        def count_blocks(weight: Column) -> Column:
            return least(ceil(weight / self.block_bytes), F.sum("rows"))

        groups = label_totals.groupBy("group").agg(
            max_by("label", struct("weight", "label")).alias("largest"),
            count_blocks(F.sum("weight")).alias("blocks"),
            count_blocks(F.sum("weight") - F.max("weight")).alias("stray_blocks"),
            F.sum("rows").alias("rows"),
        )
        return SkewAwareLookup(groups.filter("stray_blocks > 0"), "group", "rows")

    def _stray_links(self, members: DataFrame) -> DataFrame:
        """Return edges for unmatched members. Tile ``s * blocks + b`` pairs unmatched block s with all of block b."""
        n_blocks = col("blocks")
        member_tiles = transform(
            _index_sequence("stray_blocks"),
            lambda s: s * n_blocks + _hash_bucket("blocks"),
        )
        unmatched_tiles = transform(
            _index_sequence("blocks"),
            lambda b: _hash_bucket("stray_blocks") * n_blocks + b,
        )
        is_unmatched = col("label") != col("largest")
        return self._links(
            members,
            when(is_unmatched, array_union(member_tiles, unmatched_tiles)).otherwise(
                member_tiles
            ),
        )

    def _links(self, members: DataFrame, tiles: Column) -> DataFrame:
        """Replicate each member to its `tiles` and return edges connecting the `label`s of matching members."""
        comparison = self.comparison

        def link_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _spanning_links(batch, comparison)
                for batch in _rebatch_by_tile(batches)
            )

        with_payloads = members.join(self.payloads, "node")
        exploded = with_payloads.select(
            "group", explode(tiles).alias("tile"), "label", "node", "payload"
        )
        sorted_tiles = exploded.repartition("group", "tile").sortWithinPartitions(
            "group", "tile", "label", "node"
        )
        return sorted_tiles.mapInArrow(link_partition, "a long, b long").distinct()
