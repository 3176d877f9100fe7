"""Jobs that preview and ingest CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.operators.rows import preview
from landfall.operators.sales import validate_sales_lines
from landfall.runtime import storage
from landfall.runtime.reporting import job, require_settings
from landfall.schemas import SALES_TYPES
from landfall.sinks.dated import DatedDataset, RunDate
from landfall.sinks.files import JSON_LINES, Layout
from landfall.sinks.screened import ScreenedOutput
from landfall.sources.files import read_csv


@job
def preview_csv(spark: SparkSession, path: str, count: int = 20) -> DataFrame:
    """Print `count` CSV rows without truncation and return the same rows, with all columns as strings."""
    sample_df = preview(read_csv(spark, path), count)
    preview_df = spark.createDataFrame(sample_df.toArrow(), sample_df.schema)
    preview_df.show(count, truncate=False)
    return preview_df


@job
def land_csv(
    spark: SparkSession,
    path: str,
    target: str,
    run_date: RunDate,
    layout: Layout = JSON_LINES,
) -> DataFrame:
    """Write all CSV rows to the `run_date` snapshot without type conversion, and read it back."""
    require_settings(path=path, target=target)
    storage.require_reachable(spark, target=target)
    dataset = DatedDataset(spark, target)
    dataset.write(read_csv(spark, path), run_date, layout)
    return dataset.read(run_date)


@job
def load_sales(
    spark: SparkSession, lines: DataFrame, target: str, run_date: RunDate
) -> ScreenedOutput:
    """Load numbered sales lines into a typed table, quarantining invalid lines with their raw text and reason."""
    storage.require_reachable(spark, target=target)
    return ScreenedOutput(spark, target, run_date).write(
        validate_sales_lines(lines),
        passed=col("status") == "ok",
        accepted_columns=["file_name", "line_no", *SALES_TYPES],
        quarantined_columns=[
            "file_name",
            "line_no",
            *SALES_TYPES,
            "status",
            "line_text",
        ],
    )
