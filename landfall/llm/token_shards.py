"""Store a corpus as a single token ID stream in grammar-compressed shards that support random access.

The dataset is a Parquet directory with one row per shard: the document IDs and lengths, and the shard's `Grammar`.
Each task writes one range partition of documents (`part`), with offsets relative to the start of that partition.
``_index.json`` records each partition's global offset. It is written last, so a dataset without it is incomplete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from landfall.llm.arrays import lengths_to_offsets
from landfall.llm.corpus import doc_id, sanitize_text
from landfall.llm.grammar import Grammar, compress
from landfall.llm.tokenizing import ByteTokenizer, token_ids_to_bytes
from landfall.runtime import storage
from landfall.runtime.frames import collect_control_rows, join_control_table

SHARD_TOKENS = 750_000
INDEX_FILE = "_index.json"
GRAMMAR_ARRAYS = ("lefts", "rights", "lengths", "symbols", "marks")
SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "first_rule": pa.int64(),
        **dict.fromkeys(GRAMMAR_ARRAYS, pa.binary()),
    }
)
# Each row is about 1 MB. Small row groups keep reader memory low and let readers skip to the shard they need.
WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Byte-shuffle 32-bit integers (all first bytes, then all second bytes, etc.) so the high bytes compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return (
        np.stack(np.frombuffer(planes, np.uint8).reshape(4, -1), axis=1)
        .view("<u4")
        .ravel()
    )


def _tokenize_into_shards(
    batches: Iterator[pa.RecordBatch],
    tokenizer: ByteTokenizer,
    end_id: int,
    shard_tokens: int,
) -> Iterator[tuple[list, list, np.ndarray]]:
    """Yield (document IDs, lengths, token IDs) per shard, adding whole documents until `shard_tokens` is reached."""
    shard_doc_ids = []
    encoded_docs = []
    token_count = 0
    for doc_ids, token_ids, offsets in tokenizer.encode_documents(batches, end_id):
        for document_id, doc_token_ids in zip(
            doc_ids.to_pylist(), np.split(token_ids, offsets[1:-1])
        ):
            shard_doc_ids.append(document_id)
            encoded_docs.append(doc_token_ids)
            token_count += len(doc_token_ids)
            if token_count >= shard_tokens:
                yield shard_doc_ids, list(map(len, encoded_docs)), np.concatenate(
                    encoded_docs
                )
                shard_doc_ids = []
                encoded_docs = []
                token_count = 0
    if shard_doc_ids:
        yield shard_doc_ids, list(map(len, encoded_docs)), np.concatenate(encoded_docs)


def _deserialize_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            yield shard, Grammar(
                shard["first_rule"],
                *(_from_byte_planes(shard[name]) for name in GRAMMAR_ARRAYS),
            )


class TokenShards:
    """Reader for a complete token shard dataset. Token IDs are returned as little-endian unsigned 32-bit integers."""

    def __init__(self, spark: SparkSession, path: str):
        index = storage.read_json(spark, storage.join(path, INDEX_FILE))
        if index is None:
            raise FileNotFoundError(f"{path} holds no finished token shards")
        self._parts = np.array(index["parts"], np.int32)
        self._starts = np.array(index["starts"], np.int64)
        self.n_tokens = index["starts"][-1]
        shards = spark.read.schema(from_arrow_schema(SHARD_SCHEMA)).parquet(path)
        with_offsets = join_control_table(
            shards, "part", "inner", part=self._parts, part_start=self._starts[:-1]
        )
        self._shards = with_offsets.withColumn(
            "start", col("part_start") + col("start_in_part")
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, global `start` offset, `n_tokens` and `ids`, including the end token."""

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _deserialize_shards(batches):
                offsets = lengths_to_offsets(shard["doc_tokens"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                        "start": shard["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": token_ids_to_bytes(
                            grammar.expand(0, shard["n_tokens"]), offsets
                        ),
                    }
                )

        return self._shards.mapInArrow(
            decode, "doc_id long, start long, n_tokens long, ids binary"
        )

    def stretch(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in the range [`start`, `stop`), as one (`start`, `ids`) row per overlapping shard."""

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _deserialize_shards(batches):
                slice_start = max(start, shard["start"])
                ids = grammar.expand(
                    slice_start - shard["start"],
                    min(stop - shard["start"], shard["n_tokens"]),
                )
                yield pa.record_batch(
                    {
                        "start": [slice_start],
                        "ids": token_ids_to_bytes(ids, np.array([0, len(ids)])),
                    }
                )

        parts = self._parts[
            (self._starts[:-1] < stop) & (self._starts[1:] > start) & (start < stop)
        ].tolist()
        overlaps = (
            col("part").isin(parts)
            & (col("start") < stop)
            & (col("start") + col("n_tokens") > start)
        )
        return self._shards.where(overlaps).mapInArrow(decode, "start long, ids binary")


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer: ByteTokenizer,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Encode all documents in ascending `doc_id` order, each followed by `end_id`, into a new dataset at `path`.

    Documents are range-partitioned by ID in a single shuffle. A null or empty text is encoded as just `end_id`.
    Null IDs sort first, ties are broken by a hash of the text, and duplicate rows are kept. Documents are never
    split, so a very long one produces an oversized shard. Other columns are ignored, and empty input produces an
    empty dataset.
    """
    spark = docs.sparkSession

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for doc_ids, doc_lengths, token_ids in _tokenize_into_shards(
            batches, tokenizer, end_id, shard_tokens
        ):
            grammar = compress(token_ids)
            planes = [
                _to_byte_planes(getattr(grammar, name)) for name in GRAMMAR_ARRAYS
            ]
            shard = (
                partition_id,
                offset,
                len(token_ids),
                doc_ids,
                doc_lengths,
                grammar.first_rule,
                *planes,
            )
            yield pa.record_batch([[value] for value in shard], SHARD_SCHEMA)
            offset += len(token_ids)

    texts = docs.select(
        doc_id(), sanitize_text().alias("text"), xxhash64("text").alias("tie")
    )
    # The order of duplicate rows does not matter. Salt with the source partition ID so they can span partitions.
    partitioned = texts.withColumn("origin", spark_partition_id()).repartitionByRange(
        "doc_id", "tie", "origin"
    )
    sorted_docs = partitioned.sortWithinPartitions("doc_id", "tie").select(
        "doc_id", "text"
    )
    shards = sorted_docs.mapInArrow(encode_partition, from_arrow_schema(SHARD_SCHEMA))
    shards.write.options(**WRITE_OPTIONS).parquet(path)

    written_shards = spark.read.schema(shards.schema).parquet(path)
    token_counts = dict(
        sorted(
            collect_control_rows(
                written_shards.groupBy("part").sum("n_tokens"), "parts"
            )
        )
    )
    index = {
        "parts": list(token_counts),
        "starts": lengths_to_offsets(list(token_counts.values())).tolist(),
    }
    storage.create_json(spark, storage.join(path, INDEX_FILE), index)
    return TokenShards(spark, path)
