"""Reshard a stored corpus with minimal data movement.

A sharded corpus is a manifest of Parquet files (blocks), each of which belongs to one shard. Resharding solves a
minimum-cost flow from the old sizes to the new capacities, and rewrites only the blocks that lose rows. The new
manifest references unchanged blocks in place, so the old directory must be retained. It is never modified, and the
old layout stays readable whether or not the job succeeds.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    substring_index,
)
from pyspark.sql.types import StructType

from landfall.llm.corpus import row_struct
from landfall.llm.flow import Transfer, plan_min_cost_transfers
from landfall.runtime import storage
from landfall.runtime.frames import collect_control_rows, join_control_table

BLOCK_MANIFEST_FILE = "_blocks.json"
ROWS_PER_BLOCK = 100_000


class Block(NamedTuple):
    shard: int
    file: str
    rows: int
    size: int
    root: str


class _Segment(NamedTuple):
    """A byte range [`low`, `high`) within a block, and its destination shard."""

    low: int
    high: int
    destination: int


class ShardedCorpus:
    """A fully written sharded corpus. Like Spark's own file index, it holds one entry per file in memory."""

    def __init__(self, spark: SparkSession, path: str):
        manifest = storage.read_json(spark, storage.join(path, BLOCK_MANIFEST_FILE))
        if manifest is None:
            raise FileNotFoundError(f"{path} holds no finished sharded corpus")
        self._spark, self._path = spark, path
        self._schema = StructType.fromJson(manifest["schema"])
        self.blocks = [Block(*block) for block in manifest["blocks"]]

    def sizes(self) -> dict[int, int]:
        sizes = Counter()
        for block in self.blocks:
            sizes[block.shard] += block.size
        return dict(sizes)

    def equal_capacities(self, n_shards: int) -> dict[int, int]:
        """Split the corpus size evenly across shards numbered from 0. Capacities differ by at most one byte."""
        base_size, remainder = divmod(
            sum(block.size for block in self.blocks), n_shards
        )
        return {shard: base_size + (shard < remainder) for shard in range(n_shards)}

    def read(self) -> DataFrame:
        """Read the documents with their `size`, `shard` and `slot` (a contiguous, zero-based index per shard)."""
        row_counts, first_slots = Counter(), []
        for block in self.blocks:
            first_slots.append(row_counts[block.shard])
            row_counts[block.shard] += block.rows
        rows = self._scan(
            self.blocks,
            shard=[block.shard for block in self.blocks],
            first_slot=first_slots,
        )
        return rows.selectExpr(
            "doc.*", "CAST(shard AS INT) AS shard", "first_slot + row_index AS slot"
        )

    def reshard(
        self,
        capacities: Mapping[int, int],
        path: str,
        zones: Mapping[int, str] | None = None,
    ) -> "ShardedCorpus":
        """Write a new corpus at `path` that fits `capacities` (in bytes). Shards not listed are drained.

        Whole blocks move without a shuffle. When a transfer ends inside a block, each document is assigned by its
        midpoint, so a shard can deviate from its planned size by up to half a document per split.

        :param zones: the storage zone of each shard. Data moves across zones only when necessary.
        """
        segments = _plan_segments(
            self.blocks, plan_min_cost_transfers(self.sizes(), capacities, zones)
        )
        unchanged_blocks = [
            block
            for block, parts in segments.items()
            if parts[-1].destination == block.shard
        ]
        changed_blocks = {
            block: parts
            for block, parts in segments.items()
            if parts[-1].destination != block.shard
        }
        whole_block_moves = {
            block: parts[0].destination
            for block, parts in changed_blocks.items()
            if len(parts) == 1
        }
        moved_rows = self._scan(
            list(whole_block_moves), destination=list(whole_block_moves.values())
        )
        split_rows = self._divide(
            {block: parts for block, parts in changed_blocks.items() if len(parts) > 1}
        )
        columns = "doc.*", "CAST(destination AS INT) AS shard"
        return _write_blocks(
            moved_rows.selectExpr(*columns).union(split_rows.selectExpr(*columns)),
            path,
            unchanged_blocks,
        )

    def _divide(self, segments: Mapping[Block, list[_Segment]]) -> DataFrame:
        """Return the rows of split blocks with their `destination`. There is at most one split per transfer."""
        running_window = (
            Window.partitionBy("file")
            .orderBy("row_index")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        midpoint = F.sum("doc.size").over(running_window) - col("doc.size") / 2
        rows = self._scan(list(segments)).withColumn("middle", midpoint)
        parts = [(block, part) for block, parts in segments.items() for part in parts]
        metadata = {
            name: [getattr(part, name) for _, part in parts]
            for name in _Segment._fields
        }
        return _join_block_metadata(
            rows, [block for block, _ in parts], metadata
        ).filter("low <= middle AND middle < high")

    def _scan(self, blocks: Sequence[Block], **metadata: Sequence[int]) -> DataFrame:
        """Read the given blocks as `doc`, `file` and `row_index`, joined with any per-block `metadata` columns."""
        paths = [storage.join(block.root, block.file) for block in blocks]
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        df = (
            reader.parquet(*paths)
            if paths
            else reader.parquet(self._path).filter(lit(False))
        )
        row_index = df.metadataColumn("_metadata")["row_index"].alias("row_index")
        rows = df.select(
            row_struct(df).alias("doc"), _relative_file_path(df), row_index
        )
        return _join_block_metadata(rows, blocks, metadata) if metadata else rows


def _relative_file_path(df: DataFrame) -> Column:
    """Return each row's file as ``shard=N/part-...``. Spark generates new file names per write, so this is unique."""
    return substring_index(df.metadataColumn("_metadata")["file_path"], "/", -2).alias(
        "file"
    )


def _join_block_metadata(
    rows: DataFrame, blocks: Sequence[Block], metadata: Mapping[str, Sequence[int]]
) -> DataFrame:
    columns = {name: pa.array(values, pa.int64()) for name, values in metadata.items()}
    files = pa.array([block.file for block in blocks], pa.string())
    return join_control_table(rows, "file", "inner", file=files, **columns)


def _plan_segments(
    blocks: Sequence[Block], transfers: Sequence[Transfer]
) -> dict[Block, list[_Segment]]:
    """Map each shard's transfers to byte ranges in its blocks, starting with the bytes that stay in the shard."""
    pending = defaultdict(deque)
    for transfer in sorted(
        transfers, key=lambda transfer: transfer.destination != transfer.origin
    ):
        pending[transfer.origin].append(transfer)
    segments = defaultdict(list)
    for block in blocks:
        offset = 0
        while offset < block.size:
            transfer = pending[block.shard].popleft()
            segment_size = min(transfer.size, block.size - offset)
            if segment_size < transfer.size:
                pending[block.shard].appendleft(
                    transfer._replace(size=transfer.size - segment_size)
                )
            segments[block].append(
                _Segment(offset, offset + segment_size, transfer.destination)
            )
            offset += segment_size
    return segments


def _write_blocks(rows: DataFrame, path: str, kept: Sequence[Block]) -> ShardedCorpus:
    spark = rows.sparkSession
    schema = rows.drop("shard").schema
    rows.write.partitionBy("shard").option("maxRecordsPerFile", ROWS_PER_BLOCK).parquet(
        path
    )
    written_rows = spark.read.schema(rows.schema).parquet(path)
    file_stats = (
        written_rows.select("shard", _relative_file_path(written_rows), "size")
        .groupBy("shard", "file")
        .agg(count("*"), F.sum("size"))
    )
    root = unquote(storage.uri(spark, path))
    new_blocks = sorted(
        Block(*stats, root) for stats in collect_control_rows(file_stats, "blocks")
    )
    manifest = {"schema": schema.jsonValue(), "blocks": [*kept, *new_blocks]}
    storage.create_json(spark, storage.join(path, BLOCK_MANIFEST_FILE), manifest)
    return ShardedCorpus(spark, path)


def write_shards(docs: DataFrame, shard: Column, path: str) -> ShardedCorpus:
    """Write documents as a new sharded corpus at `path`, without a shuffle. A null `shard` defaults to shard 0.

    A document's `size` is its text length in UTF-8 bytes plus 1, so null and empty texts have size 1. Every row is
    written intact, regardless of its id or length; existing `size`, `shard` and `slot` columns are replaced.
    Empty input produces a corpus with no blocks.
    """
    size = coalesce(octet_length("text"), lit(0)).cast("long") + 1
    sharded_docs = docs.withColumns(
        {"size": size, "shard": coalesce(shard.cast("int"), lit(0))}
    )
    return _write_blocks(sharded_docs.drop("slot"), path, kept=[])
