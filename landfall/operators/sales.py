"""Validation and aggregation of sales export lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_if,
    get,
    greatest,
    grouping_id,
    lit,
    size,
    struct,
    transform,
    trim,
    when,
)

from landfall.functions.conversions import amount, digits, folded, is_blank, iso_date
from landfall.functions.csv_text import split_cells
from landfall.operators.rows import with_column_once
from landfall.schemas import SALES_TYPES

STATUSES = ("ok", "cell_count", "bad_value", "wrong_total")
_CELL_PARSERS = {
    "date": iso_date,
    "int": digits,
    "decimal(12,2)": amount,
    "string": lambda text: text,
}


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((col("line_no") != 1) & ~is_blank(col("line_text")))


def _cell(index: int) -> Column:
    return get("cells", index)


def _trim_to_null(cell: Column) -> Column:
    return when(trim(cell) != "", trim(cell))


def validate_sales_lines(lines: DataFrame) -> DataFrame:
    """Parse the data lines in (`file_name`, `line_no`, `line_text`) into typed columns and add a validation `status`.

    The header (line 1 of each file) and blank lines are skipped. Cells are trimmed; empty, missing or
    unparseable cells become null. The status is the first of these that applies.

    * ``cell_count``: too few or too many cells
    * ``bad_value``: a cell cannot be parsed as its declared type
    * ``wrong_total``: quantity times unit price does not equal the total
    * ``ok``
    """
    cells = with_column_once(
        _filter_data_lines(lines),
        "cells",
        transform(split_cells(col("line_text")), _trim_to_null),
    )
    values = [
        _CELL_PARSERS[dtype](_cell(index)).alias(name)
        for index, (name, dtype) in enumerate(SALES_TYPES.items())
    ]
    parsed = with_column_once(cells, "sale", struct(*values))
    sale = col("sale")
    parse_failures = [
        _cell(index).isNotNull() & sale[name].isNull()
        for index, name in enumerate(SALES_TYPES)
    ]
    status = (
        when(size("cells") != len(SALES_TYPES), "cell_count")
        .when(greatest(*parse_failures), "bad_value")
        .when(
            sale["quantity"] * sale["unit_price"] != sale["total_sales"], "wrong_total"
        )
        .otherwise("ok")
    )
    return parsed.select(
        "file_name", "line_no", "line_text", "sale.*", status.alias("status")
    )


def file_report(lines: DataFrame) -> DataFrame:
    """Report each file's header validity, line counts by status, accepted sales total and duplicate count.

    `repeated_lines` counts lines that duplicate an earlier line in the same file or in a file whose name sorts earlier.
    It approaches `data_lines` when an export is delivered twice.
    """
    header_ok = (col("line_text") == ",".join(SALES_TYPES)).alias("header_ok")
    headers = lines.filter(col("line_no") == 1).select("file_name", header_ok)
    counts = {"data_lines": F.count("*")} | {
        status: count_if(col("status") == status) for status in STATUSES
    }
    by_file = validate_sales_lines(lines).groupBy("file_name")
    totals = by_file.agg(
        *[count.alias(name) for name, count in counts.items()],
        F.sum(when(col("status") == "ok", col("total_sales"))).alias("accepted_sales"),
    )
    distinct_lines = (
        _filter_data_lines(lines)
        .groupBy("line_text")
        .agg(F.min("file_name").alias("file_name"))
    )
    report = headers.join(totals, "file_name", "full").join(
        distinct_lines.groupBy("file_name").count(), "file_name", "left"
    )
    report = report.fillna(0, [*counts, "count"]).fillna(False, ["header_ok"])
    return report.withColumn("repeated_lines", col("data_lines") - col("count")).drop(
        "count"
    )


def roll_up_sales(sales: DataFrame) -> DataFrame:
    """Roll up sales with a non-null date by month, region and category, with subtotals at each `level` up to ``all``.

    Sales are pre-aggregated at the finest grain, so the rollup expands groups instead of individual lines.
    """
    groups = sales.filter(col("date").isNotNull()).groupBy(
        col("date").cast("string").substr(1, 7).alias("month"),
        folded(col("region")).alias("region"),
        folded(col("category")).alias("category"),
    )
    pre_aggregated = groups.agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("total_sales").alias("takings"),
    )
    totals = pre_aggregated.rollup("month", "region", "category").agg(
        lit(["category", "region", "month", "all"])[bit_count(grouping_id())].alias(
            "level"
        ),
        F.sum("lines").alias("line_count"),
        F.sum("units").alias("quantity"),
        F.sum("takings").cast("decimal(22,2)").alias("total_sales"),
    )
    return totals.select(
        "level", "month", "region", "category", "line_count", "quantity", "total_sales"
    )
