"""Row-level transformations for the landing jobs. None of them shuffles, and all support streaming."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, to_json
from pyspark.sql.types import StructType

from landfall.functions import columns
from landfall.functions.json_text import (
    EXACT_WRITE_OPTIONS,
    parse_json_envelope,
    extract_payload,
)


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter on it. It does not inline generator
    output, so the value is passed through a single-element `explode`.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(name)))


def decode_value(
    messages: DataFrame, column: str = "msg_value", alias: str = "value"
) -> DataFrame:
    """Decode the binary `column` as UTF-8 and add it as `alias`."""
    return messages.withColumn(alias, col(column).cast("string"))


def with_parsed_payload(
    df: DataFrame, name: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse JSON text once and add it as a struct of the parsed `value` and a `mistyped` flag for type mismatches."""
    with_envelope = with_column_once(df, "_frame", parse_json_envelope(text, schema))
    return with_envelope.withColumn(
        name, extract_payload(col("_frame"), text, schema)
    ).drop("_frame")


def parse_json(
    df: DataFrame, schema: StructType, column: str = "value", alias: str = "data"
) -> DataFrame:
    """Parse the JSON in `column` into a struct column. Malformed input yields nulls; no rows are dropped."""
    return with_parsed_payload(df, alias, col(column), schema).withColumn(
        alias, col(alias)["value"]
    )


def expand_struct(df: DataFrame, column: str = "data") -> DataFrame:
    """Replace a struct column with its fields, one level deep."""
    return df.select(
        *[columns.column(name) for name in df.columns if name != column], f"{column}.*"
    )


def flatten_structs(df: DataFrame) -> DataFrame:
    """Recursively flatten all structs into top-level columns, preserving column order."""
    return df.select(*columns.leaves(df.schema))


def tag_source(df: DataFrame, source_name: str, column: str = "source") -> DataFrame:
    """Tag each row with its source, overwriting `column` if it already exists."""
    return df.withColumn(column, lit(source_name))


def to_json_rows(
    df: DataFrame,
    column: str = "value",
    options: Mapping[str, str] = EXACT_WRITE_OPTIONS,
) -> DataFrame:
    """Serialize each row to a JSON object, preserving nesting and omitting null fields."""
    return df.select(to_json(struct("*"), options).alias(column))


def preview(df: DataFrame, count: int = 20) -> DataFrame:
    """Return up to `count` arbitrary rows. Spark reads only as many files as needed."""
    return df.limit(count)
