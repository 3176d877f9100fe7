"""Gap-based sessionization. Sessions are mergeable, so they can be built incrementally across batches."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros, when

from landfall.functions.conversions import period_number


def _to_micros(duration: dt.timedelta) -> int:
    return duration // dt.timedelta(microseconds=1)


def aggregate_activity_spans(
    events: DataFrame, key: str, time_column: str, session_gap: dt.timedelta
) -> DataFrame:
    """Pre-aggregate events into one span per key and time bucket of length `session_gap`.

    Events in the same bucket always belong to the same session, so even a hot key leaves only
    a few spans per day for `merge_sessions` to sort.
    """
    spans = events.groupBy(
        key, period_number(col(time_column), _to_micros(session_gap)).alias("stretch")
    ).agg(
        F.min(time_column).alias("session_start"),
        F.max(time_column).alias("session_end"),
        count("*").alias("messages"),
    )
    return spans.drop("stretch")


def merge_sessions(spans: DataFrame, key: str, session_gap: dt.timedelta) -> DataFrame:
    """Merge each key's spans or sessions that overlap or are at most `session_gap` apart."""
    window = Window.partitionBy(key).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = unix_micros("session_start") - unix_micros(
        max_previous_end
    ) <= _to_micros(session_gap)
    numbered = spans.withColumn(
        "starts", when(is_same_session, 0).otherwise(1)
    ).withColumn("session", F.sum("starts").over(window))
    sessions = numbered.groupBy(key, "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("messages").alias("messages"),
    )
    return sessions.drop("session")
