"""Queries that load and aggregate the sales CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from landfall.operators.sales import validate_sales_lines, file_report, roll_up_sales
from landfall.plans.csv_files import load_sales
from landfall.queries.exports import RUN_DATE, read_table
from landfall.runtime.workspace import new_workspace_path

# CTE that splits each data line into cells and strips their enclosing quotes.
SALES_CELLS = """
cells AS (
    SELECT file_name, line_no,
           [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(',' || line_text, ',((?:[^,"]|"[^"]*"?)*)', 1)] AS cells
    FROM sales_csv_lines WHERE line_no <> 1 AND regexp_matches(line_text, '\\S')
)"""

_AMOUNT = "-?[0-9]+([.][0-9]{1,2})?"
_CHECKED = f"""{SALES_CELLS}, typed AS (
    SELECT file_name, line_no, c,
           CASE WHEN regexp_full_match(c[1], '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]')
                THEN TRY_CAST(c[1] AS DATE) END AS date,
           c[2] AS product, c[3] AS category,
           CASE WHEN regexp_full_match(c[4], '-?[0-9]+') THEN TRY_CAST(c[4] AS INTEGER) END AS quantity,
           CASE WHEN regexp_full_match(c[5], '{_AMOUNT}') THEN TRY_CAST(c[5] AS DECIMAL(12, 2)) END AS unit_price,
           CASE WHEN regexp_full_match(c[6], '{_AMOUNT}') THEN TRY_CAST(c[6] AS DECIMAL(12, 2)) END AS total_sales,
           c[7] AS customer_id, c[8] AS region
    FROM (SELECT *, [nullif(trim(cell, ' '), '') FOR cell IN cells] AS c FROM cells)
), checked AS (
    SELECT * EXCLUDE (c),
           CASE WHEN len(c) <> 8 THEN 'cell_count'
                WHEN c[1] IS NOT NULL AND date IS NULL OR c[4] IS NOT NULL AND quantity IS NULL
                  OR c[5] IS NOT NULL AND unit_price IS NULL OR c[6] IS NOT NULL AND total_sales IS NULL
                THEN 'bad_value'
                WHEN quantity * CAST(unit_price AS DECIMAL(24, 2)) <> total_sales THEN 'wrong_total'
                ELSE 'ok' END AS status
    FROM typed
)"""


def csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accepted and quarantined sales lines with typed columns and a validation status."""
    output = load_sales(
        spark,
        read_table(spark, data_dir, "sales_csv_lines"),
        new_workspace_path(spark, "sales"),
        RUN_DATE,
    )
    return (
        output.accepted()
        .withColumn("status", lit("ok"))
        .unionByName(output.quarantined().drop("line_text"))
    )


CSV_TYPED_LOAD_SQL = f"WITH {_CHECKED} SELECT * FROM checked"


def csv_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header errors, invalid lines and duplicates per file, as feedback for the data provider."""
    return file_report(read_table(spark, data_dir, "sales_csv_lines"))


CSV_FILE_REPORT_SQL = f"""
WITH {_CHECKED}, lines AS (
    SELECT *, count(status) OVER (PARTITION BY line_text ORDER BY file_name, line_no) AS occurrence
    FROM sales_csv_lines LEFT JOIN checked USING (file_name, line_no)
)
SELECT file_name,
       bool_or(line_no = 1 AND line_text = 'date,product,category,quantity,unit_price,total_sales,customer_id,region')
           AS header_ok,
       count(status) AS data_lines, count(*) FILTER (status = 'ok') AS ok,
       count(*) FILTER (status = 'cell_count') AS cell_count, count(*) FILTER (status = 'bad_value') AS bad_value,
       count(*) FILTER (status = 'wrong_total') AS wrong_total,
       CAST(sum(total_sales) FILTER (status = 'ok') AS DECIMAL(22, 2)) AS accepted_sales,
       count(status) FILTER (occurrence > 1) AS repeated_lines
FROM lines GROUP BY file_name
"""


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid sales lines by month, region and category, with subtotals."""
    validated_df = validate_sales_lines(read_table(spark, data_dir, "sales_csv_lines"))
    return roll_up_sales(validated_df.filter(col("status") == "ok"))


SALES_ROLLUP_SQL = f"""
WITH {_CHECKED}, sales AS (
    SELECT strftime(date, '%Y-%m') AS month, lower(region) AS region, lower(category) AS category, quantity, total_sales
    FROM checked WHERE status = 'ok' AND date IS NOT NULL
)
SELECT CASE grouping(month, region, category) WHEN 0 THEN 'category' WHEN 1 THEN 'region' WHEN 3 THEN 'month'
            ELSE 'all' END AS level,
       month, region, category, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(total_sales) AS DECIMAL(22, 2)) AS total_sales
FROM sales GROUP BY ROLLUP (month, region, category) HAVING count(*) > 0
"""
