"""Backtests of holding-period returns by signal. ``period`` is the date range to evaluate."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.config import (
    ALL_TIME,
    BACKTEST_YEAR,
    DASHBOARD_HORIZONS,
    EVALUATION_PERIOD,
    HORIZONS,
    Period,
)
from candlemill.jobs.backtest import run_backtest
from candlemill.operators import buckets, curves, evaluation, sketches, trades
from candlemill.operators.bars import filter_benchmark, get_stocks_with_benchmark
from candlemill.operators.buckets import Cutoffs, Shares
from candlemill.operators.groups import compute_group_sizes
from candlemill.operators.shape import create_literal_df
from candlemill.plans.inputs import read_stocks
from candlemill.scratch import new_shared_path
from candlemill.sources.tables import read_bars


def _read_bucketed_stocks(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    return buckets.with_pooled_buckets(read_stocks(spark, data_dir, period))


def signal_performance(
    spark: SparkSession, data_dir: str, period: Period = EVALUATION_PERIOD
) -> DataFrame:
    """Compute out-of-sample return and win-rate curves for the buy, hold and sell buckets."""
    return curves.compute_bucket_curves(_read_bucketed_stocks(spark, data_dir, period))


def approx_signal_performance(
    spark: SparkSession, data_dir: str, period: Period = EVALUATION_PERIOD
) -> DataFrame:
    """Compute out-of-sample bucket curves from approximate cutoffs, including the cutoffs in the result."""
    stocks = read_stocks(spark, data_dir, period)
    approx_cutoffs = {
        name: Cutoffs(*values)
        for name, *values in buckets.compute_approx_cutoffs(stocks).collect()
    }
    curves_df = curves.compute_bucket_curves(
        buckets.with_buckets(stocks, {h: approx_cutoffs[h.name] for h in HORIZONS})
    )
    rows = [
        (name, cutoffs.sell_cut, cutoffs.buy_cut)
        for name, cutoffs in approx_cutoffs.items()
    ]
    return curves_df.join(
        create_literal_df(
            spark, rows, "horizon string, sell_cut double, buy_cut double"
        ),
        "horizon",
    )


def approx_return_percentiles(
    spark: SparkSession, data_dir: str, period: Period = EVALUATION_PERIOD
) -> DataFrame:
    """Estimate return percentiles at each point of the bucket curves."""
    return sketches.estimate_return_percentiles(
        _read_bucketed_stocks(spark, data_dir, period)
    )


def symbol_performance(
    spark: SparkSession, data_dir: str, period: Period = EVALUATION_PERIOD
) -> DataFrame:
    """Compute out-of-sample bucket curves for each symbol, using per-symbol cutoffs."""
    stocks = read_stocks(spark, data_dir, period)
    sizes = compute_group_sizes(stocks, ["symbol"])
    bucketed = buckets.with_grouped_buckets(
        stocks, "symbol", DASHBOARD_HORIZONS, sizes=sizes
    )
    return curves.compute_bucket_curves(
        bucketed,
        curves.build_bucket_charts(DASHBOARD_HORIZONS),
        ["symbol"],
        sizes=sizes,
    )


def point_in_time_performance(
    spark: SparkSession, data_dir: str, period: Period = EVALUATION_PERIOD
) -> DataFrame:
    """Compute bucket curves using cutoffs from prior months only, to avoid look-ahead bias."""
    bucketed = buckets.with_point_in_time_buckets(read_stocks(spark, data_dir), period)
    sizes = compute_group_sizes(read_stocks(spark, data_dir, period), ["symbol"])
    return curves.compute_bucket_curves(
        bucketed, curves.build_bucket_charts(trim=False), sizes=sizes
    )


def excess_return_curve(
    spark: SparkSession, data_dir: str, period: Period = EVALUATION_PERIOD
) -> DataFrame:
    """Compute each bucket's mean excess return and beat rate against the benchmark over the same days."""
    stocks = get_stocks_with_benchmark(read_bars(spark, data_dir).where(period.holds()))
    excess_curves = curves.compute_bucket_curves(
        buckets.with_pooled_buckets(stocks), excess=True
    )
    return excess_curves.withColumnsRenamed(
        {"avg_return": "avg_excess", "win_rate": "beat_rate"}
    )


def signal_trades(
    spark: SparkSession, data_dir: str, period: Period = EVALUATION_PERIOD
) -> DataFrame:
    """Simulate out-of-sample trades from buy signal to sell signal, with the benchmark return for each."""
    stocks = get_stocks_with_benchmark(read_bars(spark, data_dir).where(period.holds()))
    return trades.build_signal_trades(buckets.with_pooled_buckets(stocks))


def baseline_curve(
    spark: SparkSession, data_dir: str, period: Period = EVALUATION_PERIOD
) -> DataFrame:
    """Compute out-of-sample holding-period returns across all stocks, regardless of signal."""
    return curves.compute_holding_curve(read_stocks(spark, data_dir, period))


def benchmark_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the benchmark's holding-period returns."""
    return curves.compute_benchmark_curves(
        filter_benchmark(read_bars(spark, data_dir)), {"all": ALL_TIME}
    ).drop("period")


def best_holding_period(
    spark: SparkSession, data_dir: str, period: Period = EVALUATION_PERIOD
) -> DataFrame:
    """Find the holding period at which each horizon's buy signals outperform the baseline the most."""
    return evaluation.best_holding_periods(
        _read_bucketed_stocks(spark, data_dir, period)
    )


def backtest_report(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    year: int = BACKTEST_YEAR,
    shares: Shares = Shares(),
) -> DataFrame:
    """Write the bucket and benchmark curves to CSV, for the full history and for the given year."""
    return run_backtest(
        read_bars(spark, data_dir),
        path or new_shared_path(spark, "backtest"),
        year,
        shares,
    )


def rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean forward return of rule-based buy signals with the benchmark's, per horizon."""
    return evaluation.rule_evaluation(read_bars(spark, data_dir))


def rule_signal_curve(
    spark: SparkSession, data_dir: str, period: Period = EVALUATION_PERIOD
) -> DataFrame:
    """Compute out-of-sample curves for the three rule scores."""
    return evaluation.rule_score_curves(read_stocks(spark, data_dir), period)


def monthly_bucket_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bucket's returns by month, to check whether outperformance persists."""
    return evaluation.monthly_bucket_returns(
        buckets.with_pooled_buckets(read_stocks(spark, data_dir))
    )


def buy_definition_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report agreement among the rule, lookup, threshold and top-bucket buy signals, and the resulting returns."""
    return evaluation.buy_definition_agreement(
        buckets.with_pooled_buckets(read_stocks(spark, data_dir))
    )


def daily_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rank correlation between probabilities and forward returns."""
    return evaluation.daily_rank_correlation(read_stocks(spark, data_dir))


def bucket_growth(
    spark: SparkSession, data_dir: str, period: Period = EVALUATION_PERIOD
) -> DataFrame:
    """Compute each bucket's out-of-sample growth and drawdown with daily rebalancing."""
    stocks = read_stocks(spark, data_dir, period)
    return evaluation.bucket_growth(buckets.with_grouped_buckets(stocks, "trade_date"))


def rsi_zone_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns for oversold, neutral and overbought RSI readings."""
    return evaluation.rsi_zone_returns(read_stocks(spark, data_dir))
