"""Column expressions and DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from landfall.functions.columns import column
from landfall.llm.totals import hash_to_unit_interval
from landfall.runtime.session import overriding
from landfall.runtime.workspace import materialize

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_text(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into one struct so their names cannot collide with an operator's temporary columns."""
    return struct(*map(column, df.columns))


def row_key(docs_df: DataFrame) -> Column:
    """Build a join key shared only by identical rows. Keys sort by `doc_id`, with nulls last."""
    non_text_columns = [column(name) for name in docs_df.columns if name != "text"]
    return struct(
        doc_id().isNull().alias("anonymous"),
        coalesce(doc_id(), lit(0)).alias("id"),
        xxhash64("text", struct(*non_text_columns).cast("string")).alias("content"),
    )


def doc_id_from_key(key: Column) -> Column:
    """Extract the `doc_id` from a `row_key`."""
    return when(~key["anonymous"], key["id"])


def deterministic_salt(*column_names: str) -> Column:
    """Derive a salt from the given columns and the input partition id, so even identical rows spread across tasks.

    Unlike a random salt, it is stable across task retries.
    """
    return xxhash64(*column_names, spark_partition_id())


def sample_labels(labels_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` labelled ids by hash, as `doc_id` and `good`. The bounded result is broadcast.

    Rows with a null id or `quality` are ignored. An id with multiple labels is `good` only if all of them are 1.
    """
    valid_df = labels_df.select(doc_id(), (col("quality") == 1).alias("good")).dropna()
    # Pre-filter with a loose hash threshold so that only a small multiple of the sample size is sorted.
    candidates_df = valid_df.filter(
        hash_to_unit_interval(xxhash64("doc_id")) * valid_df.count()
        <= 4 * max_rows + 100
    )
    doc_labels_df = candidates_df.groupBy("doc_id").agg(bool_and("good").alias("good"))
    return broadcast(
        doc_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    )


def materialize_and_clean_shuffle(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Run `materialize`, then delete the upstream shuffle files, which will not be read again.

    Any other job that finishes on the session meanwhile also has its shuffle files deleted. Results are unaffected.
    """
    with overriding(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, label)
