"""Topic monitors for bar lateness and producer run completion.

Both monitors aggregate over hourly tumbling windows. Their state grows with time rather than
message volume, so they need no watermark and never drop late messages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.sources.keyed_table import KeyedTable
from candlemill.sources.messages import (
    END_MARKER,
    VALID,
    decode_messages,
    get_valid_bars,
)
from candlemill.streaming.runner import drain_updates

_LATENESS_SCHEMA = "hour_start timestamp_ntz, n_bars bigint, min_age_days int, avg_age_days double, max_age_days int"
_ACTIVITY_SCHEMA = (
    "msg_partition bigint, hour_start timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "n_messages bigint, n_valid bigint, newest_date date, finished boolean"
)


def _hourly_window() -> Column:
    return F.window("msg_ts", "1 hour")


def track_lateness(messages: DataFrame, path: str) -> DataFrame:
    """Update and return statistics on bar age in days, grouped by arrival hour."""
    table = KeyedTable(
        messages.sparkSession, f"{path}/hours", _LATENESS_SCHEMA, ["hour_start"]
    )
    age_days = F.date_diff(F.col("msg_ts").cast("date"), "trade_date")
    hourly_df = (
        get_valid_bars(decode_messages(messages))
        .groupBy(_hourly_window())
        .agg(
            F.count("*").alias("n_bars"),
            F.min(age_days).alias("min_age_days"),
            F.avg(age_days).alias("avg_age_days"),
            F.max(age_days).alias("max_age_days"),
        )
    )
    drain_updates(
        hourly_df.withColumn("hour_start", F.col("window.start")),
        f"{path}/checkpoint",
        table.upsert,
    )
    return table.read()


def track_runs(messages: DataFrame, path: str) -> DataFrame:
    """Sessionize each partition's messages with a one-hour inactivity gap.

    A session is ``finished`` if its last message is an end marker.
    """
    key_columns = ["msg_partition", "hour_start"]
    table = KeyedTable(
        messages.sparkSession,
        f"{path}/hours",
        _ACTIVITY_SCHEMA,
        key_columns,
        "hour_start",
    )
    last_message = F.max(
        F.struct(
            "msg_ts", "msg_offset", (F.col("outcome") == END_MARKER).alias("is_marker")
        )
    )
    hourly_df = (
        decode_messages(messages)
        .groupBy("msg_partition", _hourly_window())
        .agg(
            F.min("msg_ts").alias("started_at"),
            F.max("msg_ts").alias("ended_at"),
            F.count("*").alias("n_messages"),
            F.count_if(F.col("outcome") == VALID).alias("n_valid"),
            F.max("trade_date").alias("newest_date"),
            last_message["is_marker"].alias("finished"),
        )
    )
    drain_updates(
        hourly_df.withColumn("hour_start", F.col("window.start")),
        f"{path}/checkpoint",
        table.upsert,
    )
    return _merge_hours_into_sessions(table.read())


def _merge_hours_into_sessions(hourly_df: DataFrame) -> DataFrame:
    """Merge hourly aggregates into sessions. A one-hour gap can only occur between windows, never within one."""
    window_spec = Window.partitionBy("msg_partition").orderBy("hour_start")
    is_new_session = F.col("started_at") >= F.lag("ended_at").over(
        window_spec
    ) + F.expr("INTERVAL 1 HOUR")
    return (
        hourly_df.withColumn("after_pause", is_new_session)
        .withColumn("run", F.count_if("after_pause").over(window_spec))
        .groupBy("msg_partition", "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_messages").alias("n_messages"),
            F.sum("n_valid").alias("n_valid"),
            F.max("newest_date").alias("newest_date"),
            F.max_by("finished", "hour_start").alias("finished"),
        )
        .drop("run")
    )
