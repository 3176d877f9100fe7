"""Queries for broker coverage of installations and duplicate broker detection."""

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.contacts import coverage_by_country, find_duplicate_groups
from landfall.queries.documents import DOCUMENTS
from landfall.queries.exports import read_table


def country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the broker count, installation count and installed capacity per country."""
    return coverage_by_country(
        read_table(spark, data_dir, "brokers"),
        read_table(spark, data_dir, "installations"),
    )


COUNTRY_COVERAGE_SQL = f"""
WITH {DOCUMENTS}, b AS (
    SELECT nullif(lower(trim(country, ' ')), '') AS country, count(*) AS brokers FROM brokers GROUP BY 1
), i AS (
    SELECT CASE WHEN json_type(doc, '$.location.country') = 'VARCHAR'
                THEN nullif(lower(trim(doc ->> '$.location.country', ' ')), '') END AS country,
           count(*) AS installations,
           sum(TRY_CAST(doc ->> 'capacity_kw' AS DOUBLE)) FILTER (json_type(doc, 'capacity_kw') <> 'VARCHAR')
               AS capacity_kw
    FROM docs WHERE collection = 'installations' GROUP BY 1
)
SELECT coalesce(b.country, i.country) AS country, coalesce(brokers, 0) AS brokers,
       coalesce(installations, 0) AS installations, capacity_kw
FROM b FULL JOIN i ON b.country IS NOT DISTINCT FROM i.country
"""


def broker_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each broker to a group of likely duplicate sign-ups, matched transitively by phone or email."""
    return find_duplicate_groups(read_table(spark, data_dir, "brokers"))


BROKER_DUPLICATE_GROUPS_SQL = """
WITH RECURSIVE keys AS (
    SELECT id, 'phone' AS kind, regexp_replace(phone, '[^0-9]', '', 'g') AS key FROM brokers
    UNION ALL
    SELECT id, 'mail', regexp_replace(lower(trim(email, ' ')), '^([^@+]*)[+][^@]*@', '\\1@') FROM brokers
), spokes AS (
    SELECT id, min(id) OVER (PARTITION BY kind, key) AS hub FROM keys WHERE key <> ''
), links AS (
    SELECT id AS a, hub AS b FROM spokes UNION SELECT hub, id FROM spokes
), reach AS (
    SELECT id, id AS origin FROM brokers
    UNION
    SELECT b, origin FROM reach JOIN links ON a = id WHERE b > origin
)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size FROM reach GROUP BY id
"""
