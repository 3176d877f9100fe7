"""Readers for CSV files and for JSON files written to the data lake by previous runs."""

import datetime as dt
import re
import secrets
from collections import Counter
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from landfall.functions.conversions import compact_date, utc_date
from landfall.functions.csv_text import split_cells
from landfall.operators.rows import with_column_once
from landfall.operators.skew import SkewAwareLookup
from landfall.runtime import storage
from landfall.runtime.reporting import require_settings
from landfall.runtime.workspace import materialize

# Use a delimiter and quote that never occur, so Spark's CSV reader drops headers and blank lines without splitting.
_WHOLE_LINE_OPTIONS = {
    "sep": f"\x01{secrets.token_hex(8)}",
    "quote": "\uffff",
    "recursiveFileLookup": "true",
}
_LINE_SCHEMA = StructType().add("line", "string")
_SCHEME_AND_HOST = r"^[^/:]+:(//[^/]*)?"

# Cap the micro-batch size so a lagging stream does not process its entire backlog at once.
MAX_BATCH_FILES = 10_000
UNLIMITED_FILE_AGE = dt.timedelta(days=36_500)


def file_stream_reader(
    spark: SparkSession,
    schema: StructType,
    max_file_age: dt.timedelta = UNLIMITED_FILE_AGE,
) -> DataStreamReader:
    """Return a recursive file stream reader. Files must appear atomically; a ``_`` or ``.`` prefix means in progress.

    :param max_file_age: files this much older than the newest file are no longer tracked, which bounds memory use.
        A new file with a modification time that old, such as a copy, is ignored.
    """
    options = {
        "maxFilesPerTrigger": MAX_BATCH_FILES,
        "maxFileAge": f"{max_file_age.total_seconds():.0f}s",
    }
    return spark.readStream.schema(schema).options(recursiveFileLookup=True, **options)


def _decode_uri(uri: Column) -> Column:
    """Decode a URI-encoded file name as reported by Spark, preserving literal plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def _relative_path(spark: SparkSession, root: str, full_path: Column) -> Column:
    """Return a file's path relative to `root`, or its name if `root` is the file itself."""
    path = regexp_replace(full_path, _SCHEME_AND_HOST, "")
    root_path = unquote(re.sub(_SCHEME_AND_HOST, "", storage.uri(spark, root)))
    relative_path = substr(path, lit(len(root_path) + 2))
    return when(relative_path != "", relative_path).otherwise(
        substring_index(path, "/", -1)
    )


def _split_line() -> Column:
    return split_cells(col("line"), padded_quotes=False)


def _parse_csv_lines(
    lines: DataFrame, schema: StructType, *passthrough_cols: str
) -> DataFrame:
    cells = (nullif(get("cells", index), lit("")) for index in range(len(schema)))
    values = [
        cell.try_cast(field.dataType).alias(field.name)
        for cell, field in zip(cells, schema)
    ]
    return with_column_once(lines, "cells", _split_line()).select(
        *passthrough_cols, *values
    )


def _schema_from_header(names: list[str]) -> StructType:
    """Build an all-string schema. As in Spark, empty names become ``_c<index>`` and duplicates get an index suffix."""
    counts = Counter(name.lower() for name in names)
    unique_names = (
        name if name and counts[name.lower()] == 1 else f"{name or '_c'}{i}"
        for i, name in enumerate(names)
    )
    return StructType([StructField(name, StringType()) for name in unique_names])


def read_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory recursively. Without a schema, all columns are strings named from the header.

    Whitespace is preserved. Empty cells become null, short rows are padded, and extra cells and blank lines are dropped.
    """
    require_settings(path=path)
    reader = spark.read.schema(_LINE_SCHEMA).options(**_WHOLE_LINE_OPTIONS)
    if schema is None:
        first_row = reader.csv(str(path), header=False).select(_split_line()).first()
        if first_row is None:
            raise ValueError(f"there is no line in {path} to take the columns from")
        schema = _schema_from_header([name if header else "" for name in first_row[0]])
    return _parse_csv_lines(reader.csv(str(path), header=header), schema)


def stream_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_file_age: dt.timedelta = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Stream rows from CSV files as they arrive under a directory, adding a `file_name` column.

    A file may also arrive as part files in a Spark-style ``file_name=NAME`` partition directory. It can then have
    any name, even one that `file_stream_reader` would skip as in progress.
    """
    require_settings(folder=folder)
    lines = (
        file_stream_reader(spark, _LINE_SCHEMA, max_file_age)
        .options(**_WHOLE_LINE_OPTIONS)
        .csv(str(folder), header=True)
    )
    partition_value = _decode_uri(
        regexp_extract("_metadata.file_path", r"/file_name=([^/]+)/[^/]+$", 1)
    )
    file_name = _decode_uri(
        when(partition_value != "", partition_value).otherwise(
            col("_metadata.file_name")
        )
    )
    return _parse_csv_lines(
        lines.withColumn("file_name", file_name), schema, "file_name"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under a directory as `file_name`, `line_no` (1-based) and `line_text`.

    Large files are read in parallel blocks. Lines are numbered within each block and offset by the line count
    of the preceding blocks, so no file has to pass through a single task.
    """
    require_settings(path=path)
    raw_df = spark.read.option("recursiveFileLookup", True).text(str(path))
    lines, _ = materialize(
        raw_df.select(
            _relative_path(spark, path, _decode_uri(col("_metadata.file_path"))).alias(
                "file_name"
            ),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        ),
        "lines",
    )
    block_stats = lines.groupBy("file_name", "block").agg(
        F.min("serial").alias("first"), count("*").alias("size")
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - col("size")
    block_offsets = block_stats.select(
        "file_name", "block", (lines_before - col("first") + 1).alias("shift")
    )
    line_no = (col("serial") + col("shift")).alias("line_no")
    return lines.join(block_offsets, ["file_name", "block"]).select(
        "file_name", line_no, "line_text"
    )


def _lake_file_columns(
    spark: SparkSession, root: str, full_path: Column, modified_at: Column
) -> list[Column]:
    """Return `file_path` and `landed_on` (the path's first yyyyMMdd directory or file name, else the modification date)."""
    path = _relative_path(spark, root, full_path)
    path_date = compact_date(regexp_extract(path, r"(?:^|[/=])(\d{8})(?:[./]|$)", 1))
    return [
        path.alias("file_path"),
        coalesce(path_date, utc_date(modified_at)).alias("landed_on"),
    ]


def read_lake_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the JSON files under `root` as `file_path`, `landed_on`, `layout`, `size_bytes` (per file) and `body`.

    A JSON Lines file yields one row per line and can be split across tasks. A file starting with ``[`` is a single
    array that is valid or corrupt as a whole, so it yields one row and must fit in a task's memory. Empty files
    yield no rows.
    """
    require_settings(root=root)
    raw_df = spark.read.option("recursiveFileLookup", True).text(
        str(root), lineSep="\n"
    )
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    lines = raw_df.select(
        "_metadata", col("_metadata.file_path").alias("uri"), col("value").alias("body")
    )
    first_blocks = lines.filter("_metadata.file_block_start = 0").select("*", position)
    file_stats = first_blocks.groupBy(
        "uri", "_metadata.file_modification_time", "_metadata.file_size"
    ).agg(
        min_by(col("body").startswith("["), "place").alias("is_array"),
        (col("file_size") / avg(octet_length("body") + 1)).alias("lines"),
    )
    metadata_df = file_stats.select(
        "uri",
        "lines",
        *_lake_file_columns(
            spark, root, _decode_uri(col("uri")), col("file_modification_time")
        ),
        when(col("is_array"), "array").otherwise("lines").alias("layout"),
        col("file_size").alias("size_bytes"),
    )
    enriched_df = SkewAwareLookup(metadata_df, "uri", "lines").attach(
        lines.select("uri", position, "body"), spread=col("place")
    )
    file_cols = ["file_path", "landed_on", "layout", "size_bytes"]
    file_body = array_join(
        sort_array(collect_list(struct("place", "body")))["body"], "\n"
    ).alias("body")
    array_files = (
        enriched_df.filter("layout = 'array'").groupBy(*file_cols).agg(file_body)
    )
    return (
        enriched_df.filter("layout = 'lines'")
        .select(*file_cols, "body")
        .unionByName(array_files)
    )


def list_lake_files(spark: SparkSession, root: str) -> DataFrame:
    """List every file under `root` as `file_path` and `landed_on`, which is null if the path contains no date.

    Uses a Hadoop input format because Spark's file scans skip zero-byte files. It also lets tasks emit the paths.
    """
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop_conf.set("mapreduce.input.fileinputformat.input.dir.recursive", "true")
    hadoop_conf.set("mapreduce.input.fileinputformat.split.maxsize", str(2**30))
    class_names = (
        "org.apache.spark.input.StreamInputFormat",
        "java.lang.String",
        "org.apache.spark.input.PortableDataStream",
    )
    files_rdd = spark._jsc.newAPIHadoopFile(
        str(root), *map(jvm.Class.forName, class_names), hadoop_conf
    )
    paths = spark._jsparkSession.createDataset(
        files_rdd.keys().rdd(), jvm.org.apache.spark.sql.Encoders.STRING()
    )
    null_timestamp = lit(None).cast("timestamp")
    return DataFrame(paths.toDF(), spark).select(
        *_lake_file_columns(spark, root, col("value"), null_timestamp)
    )
