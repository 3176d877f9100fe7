"""Turn raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where `sf_dir` is the directory containing the ``documents`` and
``labels`` tables. Every stage except the last preserves its input columns. See each stage's underlying operator for
how it handles nulls, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit

from landfall.llm.minhash import ShingleSimilarity, drop_near_duplicates
from landfall.llm.mixing import WeightedSourceMix, repeating_weights
from landfall.llm.packing import build_sequences, tokenize_and_chunk, pack_chunks
from landfall.llm.pii.model import default_span_model
from landfall.llm.pii.redaction import redact_personal_data
from landfall.llm.quality_rules import (
    LikelihoodRatio,
    filter_by_quality,
    sample_trusted_documents,
)
from landfall.llm.tokenizing import ByteTokenizer
from landfall.queries.exports import read_table
from landfall.runtime.session import build_session
from landfall.runtime.storage import ScratchFolder
from landfall.runtime.workspace import get_workspace_root, temporary_workspaces

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEQUENCE_LENGTH = 1024
END_ID = 0


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or dissimilar to those labelled good."""
    trusted_docs = sample_trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    return filter_by_quality(docs, LikelihoodRatio(trusted_docs, docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, ShingleSimilarity(words=5, percent=80))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` (0 for null text). No rows are dropped."""
    redacted_docs = redact_personal_data(docs, default_span_model())
    return redacted_docs.withColumn(
        "n_chars", coalesce(length("text"), lit(0)).cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, using the input word count as the budget. Upsampled documents keep their ids."""
    return WeightedSourceMix(
        docs, repeating_weights(*SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    ).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk each document, and assign each chunk a position in a sequence; see `build_sequences`."""
    return pack_chunks(
        tokenize_and_chunk(docs, ByteTokenizer(spark), SEQUENCE_LENGTH, END_ID),
        SEQUENCE_LENGTH,
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared workspace.

    Once a stage's output is written, its temporary tables and the previous stage's output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        output = ScratchFolder(spark, get_workspace_root(spark), name)
        with temporary_workspaces():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(output.path)
        if previous_output:
            previous_output.discard()
        docs = spark.read.schema(result_df.schema).parquet(output.path)
        previous_output = output
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "exports", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the padded sequences")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        build_sequences(
            run(spark, args.exports), SEQUENCE_LENGTH, pad_id=END_ID
        ).write.parquet(args.target)


if __name__ == "__main__":
    main()
