"""Streaming signals computed from the first bar and first score for each symbol and day.

A first bar or score may be years old, so these jobs use no watermark. Each deduplicates with an
aggregation, which combines a hot key's duplicates before the shuffle. Each call processes the
data that arrived since the previous call and returns the job's output table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.config import (
    BAR_KEY,
    BUY_FLAG_COLUMNS,
    BUY_THRESHOLD,
    PROBABILITY_COLUMNS,
)
from candlemill.functions.signals import buy_flags
from candlemill.operators.bars import with_web_domain
from candlemill.operators.groups import ensure_min_partitions
from candlemill.operators.ranking import last_per_key
from candlemill.operators.shape import stack_horizons
from candlemill.scratch import materialize
from candlemill.sources.keyed_table import KeyedTable
from candlemill.sources.messages import (
    ARRIVAL_ORDER,
    decode_messages,
    deduplicate_keep_first,
    get_valid_bars,
)
from candlemill.sources.store import filter_complete_updates
from candlemill.sources.tables import KEY_SCHEMA, PROBABILITY_SCHEMA
from candlemill.streaming.runner import drain, drain_updates

_CLOSE_SCHEMA = (
    f"{KEY_SCHEMA}, close_price double, msg_partition bigint, msg_offset bigint"
)
_ALERT_SCHEMA = f"{KEY_SCHEMA}, horizon string, buy_prob double, update_id bigint, scored_at timestamp_ntz, web_domain string"
_PAIR_SCHEMA = (
    f"{KEY_SCHEMA}, close_price double, volume bigint, update_id bigint, {PROBABILITY_SCHEMA}, "
    + ", ".join(f"{flag} boolean" for flag in BUY_FLAG_COLUMNS)
)


def _bar_struct() -> Column:
    """Build a bar struct that sorts by arrival order, so ``min`` selects the earliest bar."""
    return F.struct(*ARRIVAL_ORDER, "close_price", "volume")


def _score_struct() -> Column:
    """Build a score struct that sorts by priority (lowest ``update_id`` first)."""
    return F.struct("update_id", "scored_at", *PROBABILITY_COLUMNS)


def track_latest_closes(messages: DataFrame, path: str) -> DataFrame:
    """Track the latest non-null close for each symbol, with its source partition and offset.

    Dates up to the stored date cannot affect the result. The only additional state is the few later
    dates whose first message had a null close, which duplicates must not backfill.
    """
    closes_table = KeyedTable(
        messages.sparkSession, f"{path}/closes", _CLOSE_SCHEMA, ["symbol"]
    )
    null_closes_table = KeyedTable(
        messages.sparkSession, f"{path}/blank_days", KEY_SCHEMA, BAR_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_dates_df = closes_table.read().select(
            "symbol", F.col("trade_date").alias("known_date")
        )
        newer_bars_df = materialize(
            deduplicate_keep_first(decode_messages(ensure_min_partitions(batch_df)))
            .join(null_closes_table.read(), list(BAR_KEY), "left_anti")
            .join(latest_dates_df, "symbol", "left")
            .where(
                F.col("known_date").isNull()
                | (F.col("trade_date") > F.col("known_date"))
            )
        )
        has_close = F.col("close_price").isNotNull()
        # This write order keeps the batch idempotent if it is retried after either write.
        null_closes_table.append(newer_bars_df.where(~has_close))
        closes_table.upsert(
            last_per_key(newer_bars_df.where(has_close), ["symbol"], ["trade_date"])
        )

    drain(messages, f"{path}/checkpoint", process_batch)
    return closes_table.read()


def emit_buy_alerts(
    updates_df: DataFrame,
    domains_df: DataFrame,
    path: str,
    threshold: float = BUY_THRESHOLD,
) -> DataFrame:
    """Emit one alert for each horizon where a bar's first complete score is at least ``threshold``.

    Alerts cannot be retracted, so the score from the first batch that scores a bar is final, even
    if a later batch contains a higher-priority update.
    """
    table = KeyedTable(
        updates_df.sparkSession,
        f"{path}/alerts",
        _ALERT_SCHEMA,
        [*BAR_KEY, "horizon"],
        "trade_date",
    )
    # In a streaming query, current_timestamp() is the batch timestamp, which Spark preserves on retry.
    candidates_df = filter_complete_updates(updates_df).withColumn(
        "batch_time", F.current_timestamp()
    )
    first_scores_df = candidates_df.groupBy(*BAR_KEY).agg(
        F.min(F.struct("batch_time", _score_struct().alias("score"))).alias("claim")
    )
    scores_df = stack_horizons(
        first_scores_df.select(*BAR_KEY, "claim.score.*"), "buy_prob_ml"
    )
    alerts_df = scores_df.withColumnRenamed("buy_prob_ml", "buy_prob").where(
        F.col("buy_prob") >= threshold
    )
    drain_updates(
        alerts_df,
        f"{path}/checkpoint",
        lambda batch_df: table.append_missing(with_web_domain(batch_df, domains_df)),
    )
    return table.read()


def join_bars_with_scores(
    messages: DataFrame,
    updates_df: DataFrame,
    path: str,
    threshold: float = BUY_THRESHOLD,
) -> DataFrame:
    """Emit one signal row for each symbol and day that has both a bar and a complete score.

    Both streams are unioned and aggregated, so state is one row per key regardless of duplicates on
    either side. A stream-stream join would keep every duplicate in state.
    """
    table = KeyedTable(
        messages.sparkSession, f"{path}/signals", _PAIR_SCHEMA, BAR_KEY, "trade_date"
    )
    bars_df = get_valid_bars(decode_messages(messages)).select(
        *BAR_KEY, _bar_struct().alias("bar")
    )
    scores_df = filter_complete_updates(updates_df).select(
        *BAR_KEY, _score_struct().alias("score")
    )
    joined_df = (
        bars_df.unionByName(scores_df, allowMissingColumns=True)
        .groupBy(*BAR_KEY)
        .agg(F.min("bar").alias("bar"), F.min("score").alias("score"))
        .where(F.col("bar").isNotNull() & F.col("score").isNotNull())
        .select(*BAR_KEY, "bar.*", "score.*")
    )
    drain_updates(
        joined_df.withColumns(buy_flags(threshold)),
        f"{path}/checkpoint",
        table.append_missing,
    )
    return table.read()
