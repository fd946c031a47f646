"""Buy, hold and sell buckets based on quantiles of the stored probabilities."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.config import (
    ALL_TIME,
    BUY_FRACTION,
    HORIZONS,
    SELL_FRACTION,
    Horizon,
    Period,
)
from candlemill.functions.signals import quantile_bucket
from candlemill.operators.groups import GroupSizes, compute_group_sizes
from candlemill.operators.joins import lookup_join
from candlemill.operators.quantiles import (
    compute_column_quantiles,
    quantiles,
    compute_expanding_quantiles,
)
from candlemill.operators.series import partition_series
from candlemill.operators.shape import horizon_columns, stack_horizons

CUTOFF_COLUMNS = ("sell_cut", "buy_cut")

# Approximate cutoffs have a relative rank error of at most 1 / accuracy.
CUTOFF_ACCURACY = 4_000


@dataclass(frozen=True)
class Shares:
    """The fractions of all probabilities assigned to the buy and sell buckets."""

    buy: float = BUY_FRACTION
    sell: float = SELL_FRACTION

    def __post_init__(self) -> None:
        if not (0 <= self.buy <= 1 and 0 <= self.sell <= 1):
            raise ValueError(f"Shares must lie between 0 and 1: {self}")

    @property
    def quantiles(self) -> dict[str, float]:
        """The quantile level for each cutoff column."""
        return {"sell_cut": float(self.sell), "buy_cut": 1.0 - self.buy}


class Cutoffs(NamedTuple):
    """Sell and buy cutoffs computed from ``n`` probabilities; both are None if ``n`` is 0."""

    n: int
    sell_cut: float | None
    buy_cut: float | None


def compute_period_cutoffs(
    bars: DataFrame,
    periods: Sequence[Period],
    horizons: Sequence[Horizon] = HORIZONS,
    shares: Shares = Shares(),
) -> dict[Period, dict[Horizon, Cutoffs]]:
    """Compute each horizon's exact cutoffs over all bars in each period."""
    groups_by_alias = {
        f"{h.name}_{i}": (period, h)
        for i, period in enumerate(periods)
        for h in horizons
    }
    probabilities = bars.select(
        *(
            F.when(p.holds(), F.col(h.probability)).alias(name)
            for name, (p, h) in groups_by_alias.items()
        )
    )
    cutoffs_by_period = {period: {} for period in periods}
    for name, (n, cutoffs) in compute_column_quantiles(
        probabilities, list(shares.quantiles.values())
    ).items():
        period, horizon = groups_by_alias[name]
        cutoffs_by_period[period][horizon] = Cutoffs(n, *cutoffs)
    return cutoffs_by_period


def compute_approx_cutoffs(bars: DataFrame, shares: Shares = Shares()) -> DataFrame:
    """Approximate each horizon's cutoffs in a single pass using a mergeable quantile sketch."""
    quantile_levels = list(shares.quantiles.values())
    agg_exprs = {
        **horizon_columns("n", lambda h: F.count(h.probability)),
        **horizon_columns(
            "cuts",
            lambda h: F.percentile_approx(
                h.probability, quantile_levels, CUTOFF_ACCURACY
            ),
        ),
    }
    stacked = stack_horizons(
        bars.agg(*(expr.alias(name) for name, expr in agg_exprs.items())), "n", "cuts"
    )
    return stacked.select(
        "horizon",
        "n",
        *(F.col("cuts")[i].alias(name) for i, name in enumerate(CUTOFF_COLUMNS)),
    )


def with_buckets(bars: DataFrame, cutoffs: Mapping[Horizon, Cutoffs]) -> DataFrame:
    """Add ``bucket_<horizon>`` using the same cutoffs for all bars."""
    return bars.withColumns(
        {
            horizon.column("bucket"): quantile_bucket(
                F.col(horizon.probability), F.lit(sell_cut), F.lit(buy_cut)
            )
            for horizon, (_, sell_cut, buy_cut) in cutoffs.items()
        }
    )


def with_pooled_buckets(
    bars: DataFrame, horizons: Sequence[Horizon] = HORIZONS, shares: Shares = Shares()
) -> DataFrame:
    """Assign buckets using cutoffs computed across all symbols and dates."""
    return with_buckets(
        bars, compute_period_cutoffs(bars, [ALL_TIME], horizons, shares)[ALL_TIME]
    )


def with_grouped_buckets(
    bars: DataFrame,
    group_key: str,
    horizons: Sequence[Horizon] = HORIZONS,
    shares: Shares = Shares(),
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Assign buckets using per-group cutoffs, such as per date or symbol, and add the cutoff columns."""
    probabilities = _unpivot_probabilities(bars, group_key, horizons)
    sizes = sizes or compute_group_sizes(bars, [group_key])
    return _join_cutoffs(
        bars,
        quantiles(
            probabilities,
            [group_key, "horizon"],
            "buy_prob_ml",
            shares.quantiles,
            sizes,
        ),
        group_key,
        horizons,
    )


def with_point_in_time_buckets(
    bars: DataFrame, period: Period, shares: Shares = Shares()
) -> DataFrame:
    """Return the bars in ``period``, each bucketed using cutoffs computed from all earlier months."""
    bars = bars.withColumn("month_start", F.trunc("trade_date", "month"))
    period_bars = bars.where(period.holds())
    months = [
        row["month_start"]
        for row in period_bars.select("month_start").distinct().collect()
    ]
    probabilities = _unpivot_probabilities(bars, "month_start", HORIZONS)
    cutoffs = compute_expanding_quantiles(
        probabilities,
        ["horizon"],
        "month_start",
        months,
        "buy_prob_ml",
        shares.quantiles,
    )
    return _join_cutoffs(period_bars, cutoffs, "month_start", HORIZONS)


def _unpivot_probabilities(
    bars: DataFrame, group_key: str, horizons: Sequence[Horizon]
) -> DataFrame:
    return stack_horizons(
        bars.select(group_key, *(h.probability for h in horizons)),
        "buy_prob_ml",
        horizons=horizons,
    )


def _join_cutoffs(
    bars: DataFrame, cutoffs: DataFrame, join_key: str, horizons: Sequence[Horizon]
) -> DataFrame:
    pivot_exprs = (
        F.expr(f"max(if(horizon = '{h.name}', {name}, NULL)) AS {h.column(name)}")
        for h in horizons
        for name in CUTOFF_COLUMNS
    )
    bucket_exprs = horizon_columns(
        "bucket",
        lambda h: quantile_bucket(
            F.col(h.probability), *(F.col(h.column(name)) for name in CUTOFF_COLUMNS)
        ),
        horizons,
    )
    return lookup_join(
        bars, cutoffs.groupBy(join_key).agg(*pivot_exprs), [join_key]
    ).withColumns(bucket_exprs)


def compute_bucket_runs(bucketed_bars: DataFrame) -> DataFrame:
    """Return one row per horizon and maximal run of a series' consecutive bars in the same bucket.

    A run can span a whole series, so only its first and last rows are kept. Among these boundary
    rows, each run's end is either the same row as its start or the next one.
    """
    bucket_columns = [horizon.column("bucket") for horizon in HORIZONS]
    series = partition_series(
        bucketed_bars.select("id", "symbol", "trade_date", *bucket_columns),
        before=1,
        after=1,
    )
    window = series.window(before=1, after=1)
    window_exprs = {
        "place": series.position,
        **horizon_columns(
            "previous_bucket", lambda h: F.lag(h.column("bucket")).over(window)
        ),
        **horizon_columns(
            "next_bucket", lambda h: F.lead(h.column("bucket")).over(window)
        ),
    }
    stacked = stack_horizons(
        series.with_columns(window_exprs).bars(),
        "bucket",
        "previous_bucket",
        "next_bucket",
    )
    is_run_start = ~F.col("bucket").eqNullSafe(F.col("previous_bucket"))
    is_run_end = ~F.col("bucket").eqNullSafe(F.col("next_bucket"))

    boundaries = series.subseries(
        stacked.where(is_run_start | is_run_end), after=1, by=["horizon"]
    )
    run_end = F.struct("place", "trade_date", "next_bucket")
    boundaries = boundaries.with_columns(
        {
            "end": F.when(is_run_end, run_end).otherwise(
                F.lead(run_end).over(boundaries.window(after=1))
            )
        }
    )
    return (
        boundaries.bars()
        .where(is_run_start)
        .select(
            "horizon",
            F.col("id").alias("first_id"),
            "symbol",
            "bucket",
            "previous_bucket",
            F.col("trade_date").alias("first_date"),
            F.col("end.trade_date").alias("last_date"),
            (F.col("end.place") - F.col("place") + 1).alias("n_rows"),
            F.col("end.next_bucket").isNull().alias("is_current"),
        )
    )
