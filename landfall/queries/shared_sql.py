"""DuckDB SQL fragments shared by the reference queries."""

READING_COLUMNS = 'device_id, temperature, humidity, "timestamp", lat, lon'
IS_EMPTY_READING = """(coalesce(device_id, temperature, humidity, lat, lon) IS NULL AND "timestamp" IS NULL)"""
READING_DAY = """
    CASE WHEN regexp_full_match("timestamp", '[0-9]{8}') AND "timestamp" NOT LIKE '0000%'
         THEN CAST(try_strptime("timestamp", '%Y%m%d') AS DATE) END"""


def json_object_sql(text: str) -> str:
    """Build a SQL expression that returns `text` if it is a JSON object, or null otherwise."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def _extract_double_sql(path: str) -> str:
    return f"""
        CASE WHEN json_type(payload, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') OR (payload ->> '{path}') = 'NaN'
             THEN TRY_CAST(payload ->> '{path}' AS DOUBLE) END"""


# Extracts the reading schema's fields from the JSON object in the `payload` column.
READING_FIELDS = f"""
    CASE WHEN json_type(payload, '$.device_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(payload ->> '$.device_id' AS INTEGER) END AS device_id,
    {_extract_double_sql("$.temperature")} AS temperature,
    {_extract_double_sql("$.humidity")} AS humidity,
    payload ->> '$.timestamp' AS "timestamp",
    {_extract_double_sql("$.location.lat")} AS lat,
    {_extract_double_sql("$.location.lon")} AS lon"""

# CTE with one parsed row per message. Timestamps are in UTC.
READINGS_CTE = f"""
readings AS (
    SELECT *, {READING_FIELDS}
    FROM (
        SELECT *, {json_object_sql("value_text")} AS payload
        FROM (
            SELECT msg_partition, msg_offset, msg_key, msg_value, try(decode(msg_value)) AS value_text,
                   make_timestamp(epoch_us(msg_ts)) AS msg_ts
            FROM iot_messages
        )
    )
)"""


def offset_reached_sql(day: str) -> str:
    """Build a predicate matching `readings` rows at or after their partition's offset for midnight on `day`."""
    return f"bool_or(msg_ts >= TIMESTAMP '{day}') OVER (PARTITION BY msg_partition ORDER BY msg_offset)"
