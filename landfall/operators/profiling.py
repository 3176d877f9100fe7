"""Column profiling, and reconciliation of landed data against its source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    length,
    lit,
    posexplode,
    to_json,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from landfall.functions.columns import column
from landfall.functions.json_text import EXACT_WRITE_OPTIONS


def _to_comparable_string(field: StructField) -> Column:
    """Serialize a field to a string that preserves equality, so columns of any type can be unpivoted together."""
    value = column(field.name)
    if isinstance(field.dataType, TimestampType):
        return unix_micros(value).cast("string")
    if isinstance(field.dataType, BinaryType):
        return F.hex(value)
    if isinstance(field.dataType, (StructType, ArrayType, MapType)):
        return to_json(value, EXACT_WRITE_OPTIONS)
    return value.cast("string")


def _unpivot_columns(schema: StructType) -> Column:
    """Unpivot all columns into (`position`, `value`) rows, so they share a single scan and shuffle."""
    return posexplode(array(*map(_to_comparable_string, schema))).alias(
        "position", "value"
    )


def _lookup_by_position(values: list) -> Column:
    return lit(values)[col("position")]


def null_counts(df: DataFrame) -> DataFrame:
    """Return the `row_count` and `null_count` per `column_name`. Both are zero for an empty table."""
    non_null_counts = array(*[count(column(name)) for name in df.columns])
    totals = df.agg(count("*").alias("row_count"), non_null_counts.alias("filled"))
    return totals.select(
        "row_count", posexplode("filled").alias("position", "values")
    ).select(
        _lookup_by_position(df.columns).alias("column_name"),
        "row_count",
        (col("row_count") - col("values")).alias("null_count"),
    )


def profile_columns(df: DataFrame, by: str) -> DataFrame:
    """Group on `by` and compute exact row, null and distinct counts for each remaining column.

    String columns also get `blank_count` (empty or only spaces) and `max_length`.
    """
    schema = df.drop(by).schema
    frequencies = (
        df.select(column(by).alias("group"), _unpivot_columns(schema))
        .groupBy("group", "position", "value")
        .count()
    )
    value, frequency = col("value"), col("count")
    is_string = _lookup_by_position(
        [isinstance(field.dataType, StringType) for field in schema]
    )
    metrics = {
        "row_count": F.sum(frequency),
        "null_count": F.sum(when(value.isNull(), frequency).otherwise(0)),
        "distinct_count": count(value),
        "blank_count": when(
            is_string, F.sum(when(trim(value) == "", frequency).otherwise(0))
        ),
        "max_length": when(is_string, F.max(length(value))),
    }
    profile = frequencies.groupBy("group", "position").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return profile.select(
        col("group").alias(by),
        _lookup_by_position(schema.names).alias("column_name"),
        *metrics
    )


def compare_columns(source: DataFrame, landed: DataFrame) -> DataFrame:
    """For each source column, count the non-null values on each side and the source values missing from `landed`.

    Columns are compared as multisets, so no join key is needed.
    """
    schema = source.schema

    def unpivot_and_tag(df: DataFrame, in_source: int) -> DataFrame:
        side_flags = lit(in_source).alias("in_source"), lit(1 - in_source).alias(
            "in_landing"
        )
        return df.select(_unpivot_columns(schema), *side_flags).filter(
            col("value").isNotNull()
        )

    # Add a zero-count placeholder per column so that columns with no values still appear in the output.
    placeholders = source.sparkSession.range(len(schema), numPartitions=1).selectExpr(
        "int(id)", "null", "0", "0"
    )
    combined = (
        unpivot_and_tag(source, 1).union(unpivot_and_tag(landed, 0)).union(placeholders)
    )
    counts = combined.groupBy("position", "value").agg(
        F.sum("in_source").alias("had"), F.sum("in_landing").alias("got")
    )
    metrics = {
        "source_values": F.sum("had"),
        "landed_values": F.sum("got"),
        "unmatched_values": F.sum(greatest(col("had") - col("got"), lit(0))),
    }
    totals = counts.groupBy("position").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return totals.select(
        _lookup_by_position(schema.names).alias("column_name"), *metrics
    )


def compare_rows(source: DataFrame, landed: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in the source (`sent`) and in the landed data (`landed`)."""
    combined = source.withColumn("_sent", lit(True)).unionByName(
        landed.withColumn("_sent", lit(False))
    )
    return combined.groupBy(*map(column, source.columns)).agg(
        count_if("_sent").alias("sent"), count_if(~col("_sent")).alias("landed")
    )
