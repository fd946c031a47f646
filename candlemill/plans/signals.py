"""Buy flags, buckets and recommendations derived from the stored probabilities."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.config import (
    ALL_TIME,
    BACKTEST_YEAR,
    BAR_KEY,
    BUY_THRESHOLD,
    EVALUATION_PERIOD,
    HORIZONS,
    SELL_THRESHOLD,
    Period,
)
from candlemill.functions.signals import buy_flags, fixed_bucket
from candlemill.operators import buckets, serving
from candlemill.operators.buckets import CUTOFF_COLUMNS, Shares
from candlemill.operators.shape import (
    create_literal_df,
    horizon_columns,
    stack_horizons,
)
from candlemill.plans.inputs import read_stocks
from candlemill.scratch import materialize, new_shared_path
from candlemill.sources.csv_files import parse_signal_lines
from candlemill.sources.tables import read_bars, read_table

log = logging.getLogger(__name__)


def threshold_signals(
    spark: SparkSession, data_dir: str, threshold: float = BUY_THRESHOLD
) -> DataFrame:
    """Flag each probability at or above the threshold as a buy."""
    flags = buy_flags(threshold)
    return (
        read_stocks(spark, data_dir).withColumns(flags).select("id", *BAR_KEY, *flags)
    )


def fixed_buckets(
    spark: SparkSession,
    data_dir: str,
    sell_below: float = SELL_THRESHOLD,
    buy_from: float = BUY_THRESHOLD,
) -> DataFrame:
    """Assign buy, hold or sell buckets using two fixed cutoffs."""
    columns = horizon_columns(
        "bucket", lambda h: fixed_bucket(F.col(h.probability), sell_below, buy_from)
    )
    return (
        read_stocks(spark, data_dir)
        .withColumns(columns)
        .select("id", *BAR_KEY, *columns)
    )


def probability_quantiles(
    spark: SparkSession, data_dir: str, shares: Shares = Shares()
) -> DataFrame:
    """Compute exact quantile cutoffs for the full history, the backtest year and the evaluation period."""
    periods = {
        "all": ALL_TIME,
        str(BACKTEST_YEAR): Period.year(BACKTEST_YEAR),
        "eval": EVALUATION_PERIOD,
    }
    cutoffs = buckets.compute_period_cutoffs(
        read_stocks(spark, data_dir), list(periods.values()), shares=shares
    )
    rows = [
        (name, horizon.name, *cutoffs[period][horizon])
        for name, period in periods.items()
        for horizon in HORIZONS
    ]
    return create_literal_df(
        spark,
        rows,
        "period string, horizon string, n bigint, sell_cut double, buy_cut double",
    )


def approx_probability_quantiles(
    spark: SparkSession, data_dir: str, shares: Shares = Shares()
) -> DataFrame:
    """Estimate quantile cutoffs for the full history in a single pass."""
    return buckets.compute_approx_cutoffs(read_stocks(spark, data_dir), shares)


def quantile_buckets(
    spark: SparkSession, data_dir: str, shares: Shares = Shares()
) -> DataFrame:
    """Bucket probabilities by full-history quantiles: buy for the highest, sell for the lowest, otherwise hold."""
    bucketed = buckets.with_pooled_buckets(read_stocks(spark, data_dir), shares=shares)
    return bucketed.select(
        "id", *BAR_KEY, *(horizon.column("bucket") for horizon in HORIZONS)
    )


def daily_buckets(
    spark: SparkSession, data_dir: str, shares: Shares = Shares()
) -> DataFrame:
    """Assign buckets using per-day cutoffs, which avoid look-ahead bias."""
    bucketed = buckets.with_grouped_buckets(
        read_stocks(spark, data_dir), "trade_date", shares=shares
    )
    return stack_horizons(bucketed, "bucket", *CUTOFF_COLUMNS).select(
        "id", *BAR_KEY, "horizon", "bucket", *CUTOFF_COLUMNS
    )


def signal_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's consecutive runs in a bucket, with their start date, previous bucket and length."""
    return buckets.compute_bucket_runs(
        buckets.with_pooled_buckets(read_stocks(spark, data_dir))
    )


def top_buy_candidates(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top-ranked buy candidates (ten by default) for each day and horizon."""
    return serving.get_top_candidates(
        read_stocks(spark, data_dir),
        read_table(spark, data_dir, "symbol_domains"),
        places,
    )


def signals_lookup(
    spark: SparkSession, data_dir: str, errors_path: str | None = None
) -> DataFrame:
    """Answer the logged signal lookup requests, writing invalid requests to an error table."""
    requests = read_table(spark, data_dir, "signal_requests")
    errors_path = errors_path or new_shared_path(spark, "errors")
    n_errors = materialize(serving.get_invalid_requests(requests), errors_path).count()
    if n_errors:
        log.warning(
            "%d lookups name an unknown horizon or an unreadable date; see %s",
            n_errors,
            errors_path,
        )
    return serving.answer_requests(requests, read_bars(spark, data_dir))


def refused_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid signal lookup requests with their rejection reasons."""
    return serving.get_invalid_requests(read_table(spark, data_dir, "signal_requests"))


def load_dashboard_csv(
    spark: SparkSession, data_dir: str, first_year: int = EVALUATION_PERIOD.first.year
) -> DataFrame:
    """Parse the dashboard's signal CSV into typed out-of-sample rows, skipping malformed lines."""
    return parse_signal_lines(
        read_table(spark, data_dir, "dashboard_lines"), first_year
    )


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols and date ranges available in the dashboard filters."""
    return serving.get_date_bounds(load_dashboard_csv(spark, data_dir))


def dashboard_recommendations(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Build the dashboard's daily buy, hold and sell lists, optionally filtered by symbol or day."""
    signals = materialize(load_dashboard_csv(spark, data_dir))
    return serving.build_recommendations(
        signals, read_table(spark, data_dir, "symbol_domains"), symbol, day
    )


def dashboard_performance(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Build the dashboard's chart series: the bucket curves and the baseline, as percentages."""
    return serving.build_performance_chart(
        materialize(load_dashboard_csv(spark, data_dir)), symbol
    )
