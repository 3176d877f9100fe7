"""Schemas for the data that the jobs ingest."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Sensor payload. `timestamp` is the measurement date as a yyyyMMdd string.
READING_SCHEMA = (
    StructType()
    .add("device_id", IntegerType())
    .add("temperature", DoubleType())
    .add("humidity", DoubleType())
    .add("timestamp", StringType())
    .add("location", StructType().add("lat", DoubleType()).add("lon", DoubleType()))
)
READING_VALUE_COLUMNS = (
    "device_id",
    "temperature",
    "humidity",
    "timestamp",
    "lat",
    "lon",
)

# A reading queued for publishing. Its `day_text` is sent as the payload's `timestamp`.
OUTBOX_SCHEMA = (
    StructType()
    .add("device_id", LongType())
    .add(READING_SCHEMA["temperature"])
    .add(READING_SCHEMA["humidity"])
    .add(READING_SCHEMA["location"])
    .add("day_text", StringType())
)

# Valid ranges for sensor values (bounds are inclusive).
SENSOR_RANGES = {
    "temperature": (20.0, 30.0),
    "humidity": (50.0, 80.0),
    "lat": (-90.0, 90.0),
    "lon": (-180.0, 180.0),
}

# Topic message envelope. The `msg_` prefix avoids collisions with payload fields such as `timestamp`.
MESSAGE_SCHEMA = (
    StructType()
    .add("topic", StringType())
    .add("msg_partition", IntegerType())
    .add("msg_offset", LongType())
    .add("msg_key", BinaryType())
    .add("msg_value", BinaryType())
    .add("msg_ts", TimestampType())
    .add("ts_type", IntegerType())
)
POSITION_COLUMNS = ("msg_partition", "msg_offset")

# Sales export columns in file order, with their data types after validation.
SALES_TYPES = {
    "date": "date",
    "product": "string",
    "category": "string",
    "quantity": "int",
    "unit_price": "decimal(12,2)",
    "total_sales": "decimal(12,2)",
    "customer_id": "string",
    "region": "string",
}
RAW_SALES_SCHEMA = StructType([StructField(name, StringType()) for name in SALES_TYPES])

# Expected document fields and their types, by collection.
DECLARED_FIELDS = {
    "installations": {
        "name": "string",
        "type": "string",
        "status": "string",
        "location.city": "string",
        "location.country": "string",
        "capacity_kw": "number",
        "installed_at": "instant",
    },
    "products": {
        "sku": "string",
        "name": "string",
        "category": "string",
        "price_usd": "number",
        "in_stock": "boolean",
        "specs.warranty_years": "integer",
        "added_on": "instant",
    },
}
