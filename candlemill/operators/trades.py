"""Simulated trades that enter on a buy signal and exit on the next sell signal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.config import BAR_KEY, HORIZONS
from candlemill.functions.numbers import simple_return
from candlemill.operators.series import partition_series
from candlemill.operators.shape import stack_horizons


def build_signal_trades(bucketed: DataFrame) -> DataFrame:
    """Build one row per horizon and trade from bucketed bars with a ``spy_close`` column.

    Bars without a positive close are not tradable. A trade with no closing sell signal stays open and
    is valued at the last bar of its series. A trade can span an entire series, so windowing over whole
    trades is avoided: the series is filtered to signals, then to entries and exits, and each step
    needs only a one-row lag or lead.
    """
    bucket_columns = [horizon.column("bucket") for horizon in HORIZONS]
    tradable = bucketed.where(F.col("close_price") > 0).select(
        "id", *BAR_KEY, "close_price", "spy_close", *bucket_columns
    )
    series = partition_series(tradable, after=1)
    bars = series.with_columns(
        {"is_last": F.lead("id").over(series.window(after=1)).isNull()}
    ).bars()

    bucket = F.col("bucket")
    is_holding = F.col("holding")
    signal_bars = stack_horizons(bars, "bucket").where(
        (bucket != "hold") | F.col("is_last")
    )
    signals = series.subseries(signal_bars, before=1, by=["horizon"])
    signals = signals.with_columns(
        {"holding": F.lag(bucket).over(signals.window(before=1)).eqNullSafe("buy")}
    )
    is_entry = ~is_holding & (bucket == "buy")
    is_exit = is_holding & ((bucket == "sell") | F.col("is_last"))

    events = signals.subseries(signals.bars().where(is_entry | is_exit), after=1)
    event = F.struct("trade_date", "close_price", "spy_close", "bucket")
    trades = events.with_columns(
        {"exit": F.coalesce(F.lead(event).over(events.window(after=1)), event)}
    ).bars()
    return trades.where(is_entry).select(
        "horizon",
        F.col("id").alias("entry_id"),
        "symbol",
        F.col("trade_date").alias("entry_date"),
        F.col("close_price").alias("entry_close"),
        F.col("exit.trade_date").alias("exit_date"),
        F.col("exit.close_price").alias("exit_close"),
        (F.col("exit.bucket") != "sell").alias("is_open"),
        simple_return(F.col("close_price"), F.col("exit.close_price")).alias(
            "trade_return"
        ),
        simple_return(F.col("spy_close"), F.col("exit.spy_close")).alias("spy_return"),
    )
