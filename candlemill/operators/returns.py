"""Forward returns and benchmark outperformance labels for each bar."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.config import BAR_KEY, BENCHMARK, HORIZONS, MAX_LABEL_ROWS, Horizon
from candlemill.functions.numbers import all_not_null, is_true, simple_return
from candlemill.functions.rolling import forward_return
from candlemill.operators.bars import get_stocks_with_benchmark
from candlemill.operators.series import Series, partition_series
from candlemill.operators.shape import horizon_columns, stack_horizons

LABEL_PREFIXES = (
    "outcome_date",
    "forward_return",
    "spy_forward_return",
    "outperformed",
)
_RETURN_COLUMN_BY_PRICE = {
    "close_price": "forward_return",
    "spy_close": "spy_forward_return",
}


def with_forward_returns(series: Series, price_col: str = "close_price") -> Series:
    """Add the forward return of ``price_col`` over each horizon's ``label_rows``."""
    window = series.window(after=MAX_LABEL_ROWS)
    returns = horizon_columns(
        _RETURN_COLUMN_BY_PRICE[price_col],
        lambda h: forward_return(F.col(price_col), h.label_rows, window),
    )
    return series.with_columns(returns)


def with_labels(series: Series) -> Series:
    """Add each horizon's outcome date, stock and benchmark forward returns, and outperformance label.

    The benchmark return uses the stock's start and end dates. An unknown outcome is labelled 0.
    """
    window = series.window(after=MAX_LABEL_ROWS)

    def build_label(horizon: Horizon) -> Column:
        stock, benchmark = (
            F.col(horizon.column(prefix)) for prefix in _RETURN_COLUMN_BY_PRICE.values()
        )
        return is_true(stock > benchmark).cast("int")

    outcome_dates = horizon_columns(
        "outcome_date", lambda h: F.lead("trade_date", h.label_rows).over(window)
    )
    series = with_forward_returns(
        with_forward_returns(series.with_columns(outcome_dates)), "spy_close"
    )
    return series.with_columns(horizon_columns("outperformed", build_label))


def outcome_is_known(horizon: Horizon | None = None) -> Column:
    """Return whether the stock and benchmark returns are both non-null. Pass ``horizon`` for wide-format rows."""
    return all_not_null(
        *(
            horizon.column(prefix) if horizon else prefix
            for prefix in _RETURN_COLUMN_BY_PRICE.values()
        )
    )


def build_labels(
    bars: DataFrame,
    prefixes: Sequence[str] = (),
    keep_cols: Sequence[str] = (),
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Build one labelled row per stock bar and horizon, with that horizon's ``prefixes`` columns and ``keep_cols``."""
    passthrough_cols = [
        *keep_cols,
        *(horizon.column(prefix) for horizon in HORIZONS for prefix in prefixes),
    ]
    stocks = get_stocks_with_benchmark(
        bars.select("id", *BAR_KEY, "close_price", *passthrough_cols), benchmark
    )
    labelled = with_labels(partition_series(stocks, after=MAX_LABEL_ROWS)).bars()
    return stack_horizons(labelled, *LABEL_PREFIXES, *prefixes).select(
        "id", *BAR_KEY, "horizon", *LABEL_PREFIXES, *prefixes, *keep_cols
    )


def compare_labels(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return each horizon's current label and the number of changed labels per ``id``. Missing labels count as 0."""

    def get_label(horizon: Horizon, is_current: bool) -> Column:
        is_match = (F.col("horizon") == horizon.name) & (
            F.col("is_current") == is_current
        )
        return F.max(F.when(is_match, F.col("outperformed")).otherwise(0))

    combined = previous.withColumn("is_current", F.lit(False)).unionByName(
        current.withColumn("is_current", F.lit(True))
    )
    return combined.groupBy("id").agg(
        *(
            get_label(horizon, True).alias(horizon.column("outperformed"))
            for horizon in HORIZONS
        ),
        sum(
            F.abs(get_label(horizon, True) - get_label(horizon, False))
            for horizon in HORIZONS
        ).alias("n_overturned"),
    )


def compute_holding_returns(series: Series, max_days: int) -> DataFrame:
    """Return one row per bar and ``holding_days`` up to ``max_days``, where a ``forward_return`` exists."""
    # collect_list drops nulls, so replace missing closes with NaN to preserve array positions.
    close_or_nan = F.coalesce("close_price", F.lit(math.nan))
    future_closes = F.collect_list(close_or_nan).over(
        series.window(after=max_days).rowsBetween(1, max_days)
    )
    return (
        series.with_columns({"later_closes": future_closes})
        .bars()
        .where(F.col("close_price") != 0)
        .select("*", F.posexplode("later_closes").alias("day", "later_close"))
        .where(~F.isnan("later_close"))
        .select(
            "id",
            *series.keys,
            "trade_date",
            (F.col("day") + 1).alias("holding_days"),
            simple_return(F.col("close_price"), F.col("later_close")).alias(
                "forward_return"
            ),
        )
    )


def with_return_columns(
    series: Series, max_days: int, prefix: str = "forward_return"
) -> Series:
    """Add the holding-period returns in wide format, as ``<prefix>_1`` to ``<prefix>_<max_days>``."""
    window = series.window(after=max_days)
    close = F.col("close_price")
    returns = {
        f"{prefix}_{days}": forward_return(close, days, window)
        for days in range(1, max_days + 1)
    }
    return series.with_columns(returns)


def unpivot_returns(
    wide_df: DataFrame, keys: Sequence[str], prefix: str = "forward_return"
) -> DataFrame:
    """Unpivot ``<prefix>_<days>`` columns to ``keys``, ``holding_days`` and ``forward_return``; drop missing returns."""
    matches = filter(
        None, (re.fullmatch(rf"{prefix}_(\d+)", name) for name in wide_df.columns)
    )
    long_df = wide_df.unpivot(
        list(keys),
        [F.col(m[0]).alias(m[1]) for m in matches],
        "holding_days",
        "forward_return",
    )
    return long_df.withColumn("holding_days", F.col("holding_days").cast("int")).dropna(
        subset="forward_return"
    )


def trim_tail(bars: DataFrame, n_rows: int) -> DataFrame:
    """Drop the last ``n_rows`` rows of each series, keeping only bars with a full holding period."""
    series = partition_series(bars, after=n_rows)
    has_full_period = F.lead("id", n_rows).over(series.window(after=n_rows)).isNotNull()
    return (
        series.with_columns({"has_future": has_full_period})
        .bars()
        .where("has_future")
        .select(*bars.columns)
    )
