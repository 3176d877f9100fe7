"""Predefined queries that run the corpus operators on the `documents` table in an export directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from landfall.llm.minhash import ShingleSimilarity, find_near_duplicates
from landfall.llm.mixing import WeightedSourceMix, repeating_weights
from landfall.llm.packing import tokenize_and_chunk, pack_chunks
from landfall.llm.pii.model import default_span_model
from landfall.llm.pii.patterns import BASE_KINDS
from landfall.llm.pii.redaction import find_personal_data
from landfall.llm.quality_rules import (
    LikelihoodRatio,
    evaluate_quality,
    sample_trusted_documents,
)
from landfall.llm.site_quality import score_quality
from landfall.llm.token_counts import count_tokens
from landfall.llm.token_shards import write_token_shards
from landfall.llm.tokenizing import ByteTokenizer
from landfall.queries.exports import read_table
from landfall.runtime.workspace import new_workspace_path


def grammar_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as grammar-compressed token shards, and read back each document's offset and checksum."""
    docs = read_table(spark, data_dir, "documents")
    shards = write_token_shards(
        docs, new_workspace_path(spark, "tokens"), ByteTokenizer(spark), end_id=2
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document. The documents have no URL, so `source` is used as the host and `lang` as the path."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels, host=col("source"), path=col("lang"))


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share at least 80 percent of their four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), ShingleSimilarity(words=4, percent=80)
    )


def histogram_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 1,024 tokens, and return each chunk's position and checksum."""
    chunks = tokenize_and_chunk(
        read_table(spark, data_dir, "documents"),
        ByteTokenizer(spark),
        max_length=1024,
        end_id=0,
    )
    checksummed = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(checksummed, max_length=1024)


def fair_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words a mix with source weights 5, 2, 1, 5, ... takes from each document."""
    return WeightedSourceMix(
        read_table(spark, data_dir, "documents"),
        repeating_weights(5, 2, 1),
        max_epochs=3,
    ).report()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's base spans by kind, and list all its spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["probability"].isNull())
    docs_with_spans = find_personal_data(
        read_table(spark, data_dir, "documents"), default_span_model()
    )
    summary_cols = sha2(format_spans(base_spans), 256).alias(
        "base_sha256"
    ), format_spans(col("spans")).alias("spans")
    return docs_with_spans.select(
        "doc_id", *map(count_base_spans, BASE_KINDS), *summary_cols
    )


def likelihood_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality of every document, using those labelled good as the trusted corpus."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    ratio = LikelihoodRatio(sample_trusted_documents(docs, labels), docs)
    return evaluate_quality(docs.select("doc_id", "text"), ratio).drop("text")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's tokens, and flag those with more than 512."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), ByteTokenizer(spark)
    )
    return counts.withColumn("over_limit", col("n_tokens") > 512)
