"""Data quality checks for stored bars and source feeds: coverage, gaps, anomalies and reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.config import BAR_KEY, BAR_VALUE_COLUMNS, BENCHMARK, PRICE_COLUMNS
from candlemill.functions.numbers import all_not_null, sum_or_zero
from candlemill.operators.bars import exclude_benchmark
from candlemill.operators.indicators import LOOKBACK, PANEL_INPUTS, RSI_LENGTHS
from candlemill.operators.joins import lookup_join
from candlemill.operators.ranking import last_per_key, running_totals
from candlemill.operators.series import partition_series
from candlemill.scratch import checkpoint

# Consecutive closes that differ by more than this factor suggest an unadjusted stock split.
JUMP_FACTOR = 1.5


def symbol_coverage(stocks: DataFrame) -> DataFrame:
    """Return the row count, day count, date range and scoring progress for each symbol."""
    daily_counts = stocks.groupBy(*BAR_KEY).agg(
        F.count("*").alias("n_rows"), F.count_if("ml_processed").alias("n_processed")
    )
    return daily_counts.groupBy("symbol").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_days"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.sum("n_processed").alias("n_processed"),
        F.max(F.when(F.col("n_processed") > 0, F.col("trade_date"))).alias(
            "last_processed_date"
        ),
    )


def find_bar_anomalies(bars: DataFrame) -> DataFrame:
    """Find anomalies that would distort indicators or returns, with one row per bar and ``problem``."""
    series = partition_series(bars.select("id", *BAR_KEY, *BAR_VALUE_COLUMNS), before=1)
    window = series.window(before=1)
    lagged_df = series.with_columns(
        {
            "previous_date": F.lag("trade_date").over(window),
            "previous_close": F.lag("close_price").over(window),
        }
    ).bars()
    close = F.col("close_price")
    prev_close = F.col("previous_close")
    checks = {
        "missing_price": ~all_not_null(*PRICE_COLUMNS),
        "missing_volume": F.col("volume").isNull(),
        "nonpositive_price": F.least(*PRICE_COLUMNS) <= 0,
        "bad_range": (F.greatest(*PRICE_COLUMNS) > F.col("high_price"))
        | (F.least(*PRICE_COLUMNS) < F.col("low_price")),
        "repeated_day": F.col("trade_date") == F.col("previous_date"),
        "jump": (close > 0)
        & (prev_close > 0)
        & (F.greatest(close, prev_close) > JUMP_FACTOR * F.least(close, prev_close)),
    }
    problem = F.explode(
        F.array(*(F.when(check, name) for name, check in checks.items()))
    )
    return lagged_df.select("id", *BAR_KEY, problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def missing_trading_days(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Find the gaps within each stock's date range, using the benchmark's dates as the trading calendar.

    Each date maps to the indexes of the surrounding trading days; the two are equal on a trading day.
    The calendar length bounds both the broadcast tables and each symbol's window partition.
    """
    calendar = checkpoint(
        bars.groupBy("trade_date").agg(
            F.max(F.col("symbol") == benchmark).alias("is_trading_day")
        )
    )
    calendar = running_totals(
        calendar,
        [],
        ["trade_date"],
        {"at_or_before": F.col("is_trading_day").cast("int")},
    )
    calendar = checkpoint(
        calendar.withColumn(
            "at_or_after",
            F.col("at_or_before") + (~F.col("is_trading_day")).cast("int"),
        )
    )

    window = Window.partitionBy("symbol").orderBy("trade_date")
    is_endpoint = (
        F.lag("trade_date").over(window).isNull()
        | F.lead("trade_date").over(window).isNull()
    )
    gaps = (
        exclude_benchmark(bars, benchmark)
        .select(*BAR_KEY)
        .distinct()
        .join(F.broadcast(calendar), "trade_date")
        .withColumn("is_end", is_endpoint)
        .where(F.col("is_trading_day") | F.col("is_end"))
        .select(
            "symbol",
            (F.lag("at_or_before").over(window) + 1).alias("first_number"),
            (F.col("at_or_after") - 1).alias("last_number"),
        )
        .where(F.col("first_number") <= F.col("last_number"))
    )
    for bound in ("first", "last"):
        date_lookup = calendar.where("is_trading_day").selectExpr(
            f"at_or_before AS {bound}_number", f"trade_date AS {bound}_missing"
        )
        gaps = gaps.join(F.broadcast(date_lookup), f"{bound}_number")
    n_days = (F.col("last_number") - F.col("first_number") + 1).cast("int")
    return gaps.select(
        "symbol", "first_missing", "last_missing", n_days.alias("n_days")
    )


def scoring_backlog(stocks: DataFrame) -> DataFrame:
    """Summarize unscored rows by symbol and the ``reason`` they are still pending."""
    series = partition_series(
        stocks.select(*PANEL_INPUTS, "ml_processed"), before=LOOKBACK
    )
    window = series.window(before=LOOKBACK)
    close = F.col("close_price")
    has_missing_close = (
        F.count(close).over(window.rowsBetween(-LOOKBACK, 0)) <= LOOKBACK
    )
    shortest_rsi_window = window.rowsBetween(-min(RSI_LENGTHS), 0)
    reason = (
        F.when(series.position <= LOOKBACK, "warm_up")
        .when(F.col("volume").isNull() | has_missing_close, "missing_input")
        .when(
            F.min(close).over(shortest_rsi_window)
            == F.max(close).over(shortest_rsi_window),
            "flat_price",
        )
        .otherwise("ready")
    )
    pending = (
        series.with_columns({"reason": reason}).bars().where(~F.col("ml_processed"))
    )
    return pending.groupBy("symbol", "reason").agg(
        F.count("*").alias("n_rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def ignored_corrections(feed_bars: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Report, per symbol, how often and by how much re-sent closes differ from the first stored close."""
    feed_closes = (
        feed_bars.where(F.col("close_price").isNotNull())
        .groupBy(*BAR_KEY, "close_price")
        .count()
    )
    first_closes = (
        stored_bars.groupBy(*BAR_KEY)
        .agg(F.min_by("close_price", "id").alias("stored_close"))
        .dropna()
    )
    is_mismatch = F.col("close_price") != F.col("stored_close")
    relative_change = F.try_divide(
        F.abs(F.col("close_price") - F.col("stored_close")), F.abs("stored_close")
    )
    return (
        lookup_join(feed_closes, first_closes, BAR_KEY, "inner")
        .groupBy("symbol")
        .agg(
            F.sum("count").alias("n_compared"),
            sum_or_zero(F.when(is_mismatch, F.col("count"))).alias("n_different"),
            F.count_distinct(F.when(is_mismatch, F.col("trade_date"))).alias(
                "n_days_different"
            ),
            F.max(relative_change).alias("max_change"),
        )
    )


def reconcile_feeds(history_bars: DataFrame, document_bars: DataFrame) -> DataFrame:
    """Compare the providers' latest ingested closes for every symbol and date present in either feed."""

    def get_latest_feed_closes(bars: DataFrame, source: str) -> DataFrame:
        closes = last_per_key(
            bars.select(*BAR_KEY, "close_price", "feed_id"), BAR_KEY, ["feed_id"]
        )
        return closes.withColumnsRenamed(
            {"close_price": f"{source}_close", "feed_id": f"{source}_id"}
        )

    found_in = (
        F.when(F.col("history_id").isNull(), "documents")
        .when(F.col("document_id").isNull(), "history")
        .otherwise("both")
    )
    joined_df = get_latest_feed_closes(history_bars, "history").join(
        get_latest_feed_closes(document_bars, "document"), list(BAR_KEY), "full"
    )
    difference = F.col("document_close") - F.col("history_close")
    return joined_df.select(
        *BAR_KEY,
        found_in.alias("found_in"),
        "history_close",
        "document_close",
        difference.alias("difference"),
    )
