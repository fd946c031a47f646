"""Backtest job: compare each bucket's return curve with the benchmark over all history and one year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.config import ALL_TIME, BACKTEST_YEAR, BENCHMARK, HORIZONS, Period
from candlemill.operators.bars import filter_benchmark, exclude_benchmark
from candlemill.operators.buckets import Shares, compute_period_cutoffs, with_buckets
from candlemill.operators.curves import (
    compute_benchmark_curves,
    build_bucket_charts,
    compute_bucket_curves,
)
from candlemill.operators.groups import compute_group_sizes
from candlemill.operators.shape import filter_period, union_all
from candlemill.sources.csv_files import write_csv


def backtest_curves(
    bars_df: DataFrame,
    periods: dict[str, Period],
    shares: Shares = Shares(),
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Compute untrimmed return curves per period, horizon and ``curve`` (a bucket or the benchmark).

    Cutoffs and price series are built per period, so no return extends past the period's end.
    """
    stocks_df = exclude_benchmark(bars_df, benchmark)
    cutoffs = compute_period_cutoffs(stocks_df, list(periods.values()), shares=shares)
    bucketed_df = union_all(
        with_buckets(filter_period(stocks_df, name, period), cutoffs[period])
        for name, period in periods.items()
    )
    bucket_curves_df = compute_bucket_curves(
        bucketed_df,
        build_bucket_charts(trim=False),
        ["period"],
        sizes=compute_group_sizes(stocks_df, ["symbol"]),
    )
    benchmark_curves_df = compute_benchmark_curves(
        filter_benchmark(bars_df, benchmark), periods
    ).withColumns(
        {
            "win_rate": F.col("win_rate_all_rows"),
            "horizon": F.explode(F.lit([h.name for h in HORIZONS])),
        }
    )
    is_bucket = F.col("bucket").isNotNull()
    max_holding_days = F.max(F.when(is_bucket, F.col("holding_days"))).over(
        Window.partitionBy("period", "horizon")
    )
    return (
        bucket_curves_df.unionByName(benchmark_curves_df, allowMissingColumns=True)
        .withColumns(
            {
                "length": max_holding_days,
                "curve": F.coalesce("bucket", F.lit(benchmark)),
            }
        )
        .where(F.col("holding_days") <= F.col("length"))
        .select(
            "period", "horizon", "curve", "holding_days", "n", "avg_return", "win_rate"
        )
    )


def run_backtest(
    bars_df: DataFrame,
    path: str,
    year: int = BACKTEST_YEAR,
    shares: Shares = Shares(),
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Write one CSV file per period and horizon under ``path``, and return the curves read back."""
    curves_df = backtest_curves(
        bars_df, {"all": ALL_TIME, str(year): Period.year(year)}, shares, benchmark
    )
    partition_cols = ("period", "horizon")
    return write_csv(
        curves_df.sortWithinPartitions(*partition_cols, "curve", "holding_days"),
        path,
        partition_by=partition_cols,
    )
