"""Technical indicators, the rule-based signal, and the panel that combines them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.config import HORIZONS
from candlemill.functions.numbers import is_true
from candlemill.functions.rolling import (
    lag_diff,
    combine_block_means,
    relative_strength,
    rolling_mean,
    rolling_variance,
    combine_block_variances,
)
from candlemill.kernels.frames import IndicatorWindows
from candlemill.operators.series import Series, partition_series
from candlemill.operators.shape import stack_horizons
from candlemill.operators.smoothing import smooth

# Indicator window lengths, in rows.
AVERAGE_LENGTHS = (3, 5, 10, 20, 26, 50, 100)
MOMENTUM_LENGTHS = tuple(n for horizon in HORIZONS for n in horizon.momentum)
VOLATILITY_LENGTHS = tuple(n for horizon in HORIZONS for n in horizon.volatility)
RSI_LENGTHS = tuple(n for horizon in HORIZONS for n in horizon.rsi)
TREND_FAST, TREND_SLOW, VOLUME_LENGTH = 10, 20, 5

# Relative tolerance, so floating-point error between two means of a flat price is not treated as a trend.
TREND_MARGIN = 1e-10
# Tolerance, relative to the price, within which the MACD line is neither above nor below its signal line.
CROSSING_MARGIN = 1e-9

# Long window frames are built from blocks of this many rows; long volatility lengths must be multiples of it.
BLOCK_SIZE = 10
LOOKBACK = max(AVERAGE_LENGTHS) - 1
RULE_LOOKBACK = TREND_SLOW - 1

SMA_COLUMNS = tuple(f"sma_{n}" for n in AVERAGE_LENGTHS)
EMA_COLUMNS = tuple(f"ema_{n}" for n in AVERAGE_LENGTHS)
MACD_COLUMNS = tuple(
    horizon.column(prefix) for horizon in HORIZONS for prefix in ("macd", "signal")
)
MOMENTUM_COLUMNS = tuple(f"momentum_{n}" for n in MOMENTUM_LENGTHS)
VOLATILITY_COLUMNS = tuple(f"volatility_{n}" for n in VOLATILITY_LENGTHS)
RSI_COLUMNS = tuple(f"rsi_{n}" for n in RSI_LENGTHS)
RULE_COLUMNS = ("uptrend", "vol_confirm", "score", "buy_signal")
NUMERIC_COLUMNS = (
    *SMA_COLUMNS,
    *EMA_COLUMNS,
    *MACD_COLUMNS,
    *MOMENTUM_COLUMNS,
    *VOLATILITY_COLUMNS,
    *RSI_COLUMNS,
)
INDICATOR_COLUMNS = (*NUMERIC_COLUMNS, *RULE_COLUMNS)
INDICATOR_SCHEMA = (
    ", ".join(f"{name} double" for name in NUMERIC_COLUMNS)
    + ", uptrend boolean, vol_confirm boolean, score int, buy_signal boolean"
)
PANEL_INPUTS = ("id", "symbol", "trade_date", "close_price", "volume")

_FRAMES = IndicatorWindows(
    averages=AVERAGE_LENGTHS,
    momentum=MOMENTUM_LENGTHS,
    volatility=VOLATILITY_LENGTHS,
    rsi=RSI_LENGTHS,
    trend=(TREND_FAST, TREND_SLOW),
    trend_margin=TREND_MARGIN,
    volume=VOLUME_LENGTH,
    block=BLOCK_SIZE,
)


def with_close_statistics(series: Series) -> Series:
    """Add ``sma_<n>`` and ``volatility_<n>``: the mean and sample standard deviation of the last n closes.

    Spark re-aggregates a sliding frame for every row, so only short frames are computed directly.
    Long frames combine lagged block aggregates with the remaining individual closes.
    """
    window = series.window(before=LOOKBACK)
    close = F.col("close_price")
    short_stats = {
        **{
            f"sma_{n}": rolling_mean(close, n, window)
            for n in AVERAGE_LENGTHS
            if n <= BLOCK_SIZE
        },
        **{
            f"_variance_{n}": rolling_variance(close, n, window)
            for n in VOLATILITY_LENGTHS
            if n <= BLOCK_SIZE
        },
    }
    lag_specs, long_stats = {}, {}
    for n in (n for n in AVERAGE_LENGTHS if n > BLOCK_SIZE):
        full_block_rows = n - n % BLOCK_SIZE
        mean_lags = _build_lag_specs(
            f"sma_{BLOCK_SIZE}", range(0, full_block_rows, BLOCK_SIZE)
        )
        variance_lags = _build_lag_specs(
            f"_variance_{BLOCK_SIZE}", range(0, full_block_rows, BLOCK_SIZE)
        )
        remainder_lags = _build_lag_specs("close_price", range(full_block_rows, n))
        lag_specs |= mean_lags | variance_lags | remainder_lags
        long_stats[f"sma_{n}"] = combine_block_means(
            dict.fromkeys(mean_lags, BLOCK_SIZE) | dict.fromkeys(remainder_lags, 1)
        )
        if n in VOLATILITY_LENGTHS and not remainder_lags:
            long_stats[f"_variance_{n}"] = combine_block_variances(
                list(mean_lags), list(variance_lags)
            )

    lag_exprs = {
        name: F.lag(column, offset).over(window)
        for name, (column, offset) in lag_specs.items()
    }
    stddev_exprs = {
        f"volatility_{n}": F.expr(f"sqrt(_variance_{n} * {n} / {n - 1})")
        for n in VOLATILITY_LENGTHS
    }
    series = (
        series.with_columns(short_stats)
        .with_columns(lag_exprs)
        .with_columns(long_stats)
        .with_columns(stddev_exprs)
    )
    return series.drop(*lag_exprs, *(f"_variance_{n}" for n in VOLATILITY_LENGTHS))


def _build_lag_specs(column: str, offsets: range) -> dict[str, tuple[str, int]]:
    """Map a temporary column name to its ``(column, offset)`` pair for each lag offset."""
    return {f"_{column}_{offset}_back": (column, offset) for offset in offsets}


def with_momentum(series: Series) -> Series:
    """Add ``momentum_<n>``: the close minus the close n rows earlier."""
    window = series.window(before=max(MOMENTUM_LENGTHS))
    close = F.col("close_price")
    return series.with_columns(
        {f"momentum_{n}": lag_diff(close, n, window) for n in MOMENTUM_LENGTHS}
    )


def with_rsi(series: Series) -> Series:
    """Add ``rsi_<n>`` from unsmoothed sums of the last n price changes, treating null changes as zero."""
    window = series.window(before=max(RSI_LENGTHS))
    with_changes = series.with_columns(
        {"_move": F.zeroifnull(lag_diff(F.col("close_price"), 1, window))}
    )
    rsi_exprs = {
        f"rsi_{n}": relative_strength(F.col("_move"), n, window) for n in RSI_LENGTHS
    }
    return with_changes.with_columns(rsi_exprs).drop("_move")


def with_rule_signal(series: Series) -> Series:
    """Add the rule-based signal: an uptrend and above-average volume score one point each, and two is a buy."""
    window = series.window(before=RULE_LOOKBACK)
    close = F.col("close_price")
    volume = F.col("volume")
    fast_sma = rolling_mean(close, TREND_FAST, window)
    slow_sma = rolling_mean(close, TREND_SLOW, window)
    conditions = {
        "uptrend": is_true(fast_sma - slow_sma > TREND_MARGIN * F.abs(slow_sma)),
        "vol_confirm": is_true(volume > rolling_mean(volume, VOLUME_LENGTH, window)),
    }
    uptrend = F.col("uptrend")
    volume_confirmed = F.col("vol_confirm")
    signal_exprs = {
        "score": uptrend.cast("int") + volume_confirmed.cast("int"),
        "buy_signal": uptrend & volume_confirmed,
    }
    return series.with_columns(conditions).with_columns(signal_exprs)


def with_all_indicators(series: Series) -> DataFrame:
    """Return the series' bars with all 40 indicator and rule columns.

    Each chunk already goes through NumPy for the EMAs, where the other indicators are much
    cheaper to compute than with Spark window functions.
    """
    return compute_incremental_indicators(series, F.lit(True))


def build_indicator_panel(bars: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each bar's close, volume, indicators and ``extra_columns``, computed with a single shuffle."""
    series = partition_series(
        bars.select(*PANEL_INPUTS, *extra_columns), before=LOOKBACK
    )
    return with_all_indicators(series).select(
        *PANEL_INPUTS, *INDICATOR_COLUMNS, *extra_columns
    )


def compute_incremental_indicators(
    series: Series, is_new: Column, runs: Column | None = None
) -> DataFrame:
    """Compute all indicators for the new rows at the end of each series.

    The preceding rows only provide lookback for the windows. Earlier history is represented by the
    EMA state stored on the rows; see :func:`smooth`, which also documents ``runs``.
    """
    series.require(before=LOOKBACK)
    return smooth(series, AVERAGE_LENGTHS, HORIZONS, _FRAMES, is_new, runs)


def compute_incremental_emas(
    series: Series, is_new: Column, runs: Column | None = None
) -> DataFrame:
    """Return the same rows and EMA state as :func:`compute_incremental_indicators`, without the rolling-window cost."""
    return smooth(series.where(is_new), AVERAGE_LENGTHS, HORIZONS, runs=runs)


def find_macd_crossovers(bars: DataFrame) -> DataFrame:
    """Return the rows where a horizon's MACD line crosses its signal line, with the ``side`` it crossed to."""
    series = partition_series(bars.select("id", "symbol", "trade_date", "close_price"))
    macd_histogram = F.col("macd") - F.col("signal")
    side_df = (
        stack_horizons(smooth(series, horizons=HORIZONS), "macd", "signal")
        .where(F.abs(macd_histogram) > CROSSING_MARGIN * F.abs("close_price"))
        .withColumn("side", F.when(macd_histogram > 0, "above").otherwise("below"))
        .drop("macd", "signal")
    )
    side_series = series.subseries(side_df, before=1, by=["horizon"])
    flagged_series = side_series.with_columns(
        {"crossed": F.col("side") != F.lag("side").over(side_series.window(before=1))}
    )
    return (
        flagged_series.bars()
        .where("crossed")
        .select("id", "symbol", "trade_date", "horizon", "side", "close_price")
    )
