"""Batch ingestion, publishing and health check queries for the sensor topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length, try_validate_utf8
from pyspark.sql.types import StructType

from landfall.operators.payloads import is_empty, outbox_to_payloads, parse_messages
from landfall.operators.profiling import compare_rows
from landfall.operators.rows import flatten_structs
from landfall.operators.topic_health import offset_gaps, profile_payload_fields
from landfall.plans.topics import (
    archive_topic,
    backfill_topic,
    load_new_messages,
    publish_rows,
    repair_quarantine,
    replay_range,
    screen_messages,
)
from landfall.queries.exports import (
    RUN_DATE,
    SENSOR_TOPIC,
    read_table,
    open_sensor_topic,
    utc_midnight,
)
from landfall.queries.shared_sql import (
    IS_EMPTY_READING,
    READING_COLUMNS,
    READINGS_CTE,
    json_object_sql,
    offset_reached_sql,
)
from landfall.runtime.workspace import new_workspace_path
from landfall.schemas import POSITION_COLUMNS, READING_SCHEMA, READING_VALUE_COLUMNS
from landfall.sources.topics import FileTopic, Topic


def topic_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the topic to a dated JSON array export, with one reading per retained message."""
    return flatten_structs(
        backfill_topic(
            spark,
            open_sensor_topic(data_dir),
            new_workspace_path(spark, "readings"),
            RUN_DATE,
        )
    )


TOPIC_BACKFILL_SQL = f"WITH {READINGS_CTE} SELECT {READING_COLUMNS}, '20250308' AS run_date FROM readings"


def topic_backfill_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic as Parquet and return each message's partition, offset, payload and parsed reading."""
    archive_df = flatten_structs(
        archive_topic(
            spark,
            open_sensor_topic(data_dir),
            new_workspace_path(spark, "archive"),
            RUN_DATE,
        )
    )
    return archive_df.select(
        *POSITION_COLUMNS,
        "msg_ts",
        octet_length("msg_value").alias("value_bytes"),
        try_validate_utf8(col("msg_value").cast("string")).alias("value_text"),
        *READING_VALUE_COLUMNS,
        "run_date",
    )


TOPIC_BACKFILL_PARQUET_SQL = f"""
WITH {READINGS_CTE}
SELECT msg_partition, msg_offset, msg_ts, CAST(octet_length(msg_value) AS INTEGER) AS value_bytes, value_text,
       {READING_COLUMNS}, '20250308' AS run_date
FROM readings
"""


def topic_range_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the offset range corresponding to 25 February to 5 March 2025 (end exclusive)."""
    start = utc_midnight("2025-02-25")
    end = utc_midnight("2025-03-05")
    return flatten_structs(
        replay_range(
            spark,
            open_sensor_topic(data_dir),
            start,
            end,
            new_workspace_path(spark, "replays"),
        )
    )


TOPIC_RANGE_REPLAY_SQL = f"""
WITH {READINGS_CTE}
SELECT msg_partition, msg_offset, msg_ts, {READING_COLUMNS}
FROM readings QUALIFY {offset_reached_sql("2025-02-25")} AND NOT {offset_reached_sql("2025-03-05")}
"""


def topic_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental loads, each resuming from the saved offsets, and summarise by run and partition."""
    topic = open_sensor_topic(data_dir)
    target_path = new_workspace_path(spark, "new-readings")
    for cutoff in (utc_midnight("2025-02-26"), utc_midnight("2025-03-03")):
        load_new_messages(spark, topic, target_path, cutoff.date(), cutoff)
    landed_df = load_new_messages(spark, topic, target_path, RUN_DATE).read()
    return landed_df.groupBy("run_no", "msg_partition").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count("*").alias("messages"),
        count_if(is_empty()).alias("empty_readings"),
    )


TOPIC_INCREMENTAL_LOAD_SQL = f"""
WITH {READINGS_CTE}, runs AS (
    SELECT *, CASE WHEN {offset_reached_sql("2025-03-03")} THEN 3 WHEN {offset_reached_sql("2025-02-26")} THEN 2 ELSE 1 END AS run_no
    FROM readings
)
SELECT run_no, msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS messages, count(*) FILTER ({IS_EMPTY_READING}) AS empty_readings
FROM runs GROUP BY ALL
"""


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of every message, whether accepted or quarantined."""
    output = screen_messages(
        spark,
        open_sensor_topic(data_dir),
        new_workspace_path(spark, "screened"),
        RUN_DATE,
    )
    columns = [*POSITION_COLUMNS, "value_bytes", "status"]
    return output.accepted().select(columns).union(output.quarantined().select(columns))


MESSAGE_QUARANTINE_SQL = f"""
WITH {READINGS_CTE}
SELECT msg_partition, msg_offset, CAST(octet_length(msg_value) AS INTEGER) AS value_bytes,
       CASE WHEN coalesce(value_bytes, 0) = 0 THEN 'no_value'
            WHEN payload IS NULL THEN 'not_object'
            WHEN json_type(payload, '$.device_id') <> 'NULL' AND device_id IS NULL
              OR json_type(payload, '$.temperature') <> 'NULL' AND temperature IS NULL
              OR json_type(payload, '$.humidity') <> 'NULL' AND humidity IS NULL
              OR json_type(payload, '$.location.lat') <> 'NULL' AND lat IS NULL
              OR json_type(payload, '$.location.lon') <> 'NULL' AND lon IS NULL
              OR json_type(payload, '$.location') NOT IN ('NULL', 'OBJECT') THEN 'wrong_type'
            WHEN {IS_EMPTY_READING} THEN 'no_fields'
            ELSE 'ok' END AS status
FROM readings
"""


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover readings from quarantined messages with type mismatches, array-wrapped payloads or truncated JSON."""
    validation_output = screen_messages(
        spark,
        open_sensor_topic(data_dir),
        new_workspace_path(spark, "screened"),
        RUN_DATE,
    )
    return flatten_structs(
        repair_quarantine(
            spark, validation_output, new_workspace_path(spark, "repaired"), RUN_DATE
        )
    )


QUARANTINE_REPAIR_SQL = f"""
WITH damaged AS (
    SELECT *, try(decode(msg_value)) AS text, regexp_extract(text, '(?s)^(.*),', 1) AS intact,
           intact || '}}' AS closed_once, intact || '}}}}' AS closed_twice
    FROM iot_messages JOIN ({MESSAGE_QUARANTINE_SQL}) USING (msg_partition, msg_offset)
), records AS (
    SELECT *, 0 AS record_no, 'retyped' AS repair, text AS record FROM damaged WHERE status = 'wrong_type'
    UNION ALL
    SELECT *, generate_subscripts(text ->> '$[*]', 1) - 1, 'unwrapped', unnest(text ->> '$[*]')
    FROM damaged WHERE text LIKE '[%' AND json_valid(text)
    UNION ALL
    SELECT *, 0, 'completed', coalesce({json_object_sql("closed_once")}, {json_object_sql("closed_twice")})
    FROM damaged WHERE status = 'not_object'
)
SELECT msg_partition, msg_offset, CAST(record_no AS INTEGER) AS record_no, repair,
       CASE WHEN TRY_CAST(record ->> 'device_id' AS INTEGER) = TRY_CAST(record ->> 'device_id' AS DOUBLE)
            THEN TRY_CAST(record ->> 'device_id' AS INTEGER) END AS device_id,
       TRY_CAST(record ->> 'temperature' AS DOUBLE) AS temperature,
       TRY_CAST(record ->> 'humidity' AS DOUBLE) AS humidity, record ->> 'timestamp' AS "timestamp",
       TRY_CAST(coalesce(record ->> '$.location.lat', regexp_extract(record ->> 'location', '(.*);', 1)) AS DOUBLE)
           AS lat,
       TRY_CAST(coalesce(record ->> '$.location.lon', regexp_extract(record ->> 'location', ';(.*)', 1)) AS DOUBLE)
           AS lon,
       '20250308' AS run_date
FROM records WHERE NOT {IS_EMPTY_READING}
"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's missing offset ranges, which a stream that tolerates data loss skips silently."""
    return offset_gaps(open_sensor_topic(data_dir).read(spark))


TOPIC_OFFSET_GAPS_SQL = """
SELECT msg_partition, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - first_missing AS missing,
       make_timestamp(epoch_us(lag(msg_ts) OVER w)) AS ts_before, make_timestamp(epoch_us(msg_ts)) AS ts_after
FROM iot_messages WINDOW w AS (PARTITION BY msg_partition ORDER BY msg_offset) QUALIFY missing > 0
"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed payload fields and types to show what the declared schema drops."""
    return profile_payload_fields(
        open_sensor_topic(data_dir).read(spark), READING_SCHEMA
    )


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH RECURSIVE {READINGS_CTE}, nodes AS (
    SELECT msg_ts, CAST(NULL AS VARCHAR) AS path, CAST(payload AS JSON) AS node FROM readings
    UNION ALL
    SELECT msg_ts, concat_ws('.', path, unnest(json_keys(node))), unnest(json_extract(node, '$.*'))
    FROM nodes WHERE json_type(node) = 'OBJECT'
)
SELECT path,
       CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
            ELSE lower(json_type(node)) END AS json_type,
       count(*) AS messages, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen,
       path IN ('device_id', 'temperature', 'humidity', 'timestamp', 'location', 'location.lat', 'location.lon')
           AS declared
FROM nodes WHERE path IS NOT NULL GROUP BY ALL
"""


def published_readings(
    spark: SparkSession, topic: Topic, schema: StructType
) -> DataFrame:
    """Return a topic's message keys and values as strings, along with the reading fields parsed using `schema`."""
    messages_df = flatten_structs(
        parse_messages(
            topic.read(spark), schema, keep=["topic", "msg_key", "msg_value"]
        )
    )
    return messages_df.select(
        "topic",
        col("msg_key").cast("string"),
        col("msg_value").cast("string"),
        *READING_VALUE_COLUMNS,
    )


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox to a new topic and read the messages back."""
    payloads_df = outbox_to_payloads(read_table(spark, data_dir, "outbox_readings"))
    topic = FileTopic(new_workspace_path(spark, "topics"), SENSOR_TOPIC)
    publish_rows(payloads_df, topic)
    return published_readings(spark, topic, payloads_df.schema)


# Omits `msg_value`, because the same number can be serialised in several ways.
PUBLISHED_VALUES_SQL = """
SELECT 'iot_data' AS topic, CAST(NULL AS VARCHAR) AS msg_key,
       device_id, temperature, humidity, day_text AS "timestamp", location.lat, location.lon
FROM outbox_readings
"""


def publish_backfill_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox, backfill the topic, and compare sent and landed counts for each distinct reading.

    The counts differ only when a device ID overflows the payload schema's 32-bit integer type.
    """
    payloads_df = outbox_to_payloads(read_table(spark, data_dir, "outbox_readings"))
    topic = FileTopic(new_workspace_path(spark, "topics"), SENSOR_TOPIC)
    publish_rows(payloads_df, topic)
    landed_df = backfill_topic(
        spark, topic, new_workspace_path(spark, "readings"), RUN_DATE
    )
    return compare_rows(
        *(
            flatten_structs(df).select(*READING_VALUE_COLUMNS)
            for df in (payloads_df, landed_df)
        )
    )


PUBLISH_BACKFILL_RECONCILE_SQL = f"""
WITH sent AS (
    SELECT device_id, temperature, humidity, day_text AS "timestamp", location.lat AS lat, location.lon AS lon
    FROM outbox_readings
), sides AS (
    SELECT *, true AS is_sent FROM sent
    UNION ALL SELECT * REPLACE (TRY_CAST(device_id AS INTEGER) AS device_id), false FROM sent
)
SELECT {READING_COLUMNS}, count(*) FILTER (is_sent) AS sent, count(*) FILTER (NOT is_sent) AS landed
FROM sides GROUP BY ALL
"""
