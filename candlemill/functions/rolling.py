"""Rolling indicators over ordered, trailing window frames that include the current row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.numbers import simple_return


def _over_full_frame(
    aggregate: Column, value: Column, length: int, window: WindowSpec
) -> Column:
    frame = window.rowsBetween(1 - length, 0)
    return F.when(F.count(value).over(frame) == length, aggregate.over(frame))


def rolling_mean(value: Column, length: int, window: WindowSpec) -> Column:
    """Compute the mean of the last ``length`` values; null if any are missing."""
    return _over_full_frame(F.avg(value), value, length, window)


def rolling_variance(value: Column, length: int, window: WindowSpec) -> Column:
    """Compute the population variance of the last ``length`` values; null if any are missing."""
    return _over_full_frame(F.var_pop(value), value, length, window)


def combine_block_means(block_sizes: Mapping[str, int]) -> Column:
    """Compute the weighted mean of several blocks, given a mapping of mean column name to block size."""
    weighted_sum = " + ".join(
        f"{size} * {mean_col}" for mean_col, size in block_sizes.items()
    )
    return F.expr(f"({weighted_sum}) / {sum(block_sizes.values())}")


def combine_block_variances(
    mean_cols: Sequence[str], variance_cols: Sequence[str]
) -> Column:
    """Compute the population variance of equal-sized blocks as within-block plus between-block variance.

    Means are centered on the first to avoid catastrophic cancellation, so equal means contribute exactly 0.
    """
    deltas = [f"({mean_col} - {mean_cols[0]})" for mean_col in mean_cols]
    sum_squares = " + ".join(
        [*variance_cols, *(f"{delta} * {delta}" for delta in deltas)]
    )
    return F.expr(
        f"({sum_squares}) / {len(mean_cols)} - pow(({' + '.join(deltas)}) / {len(mean_cols)}, 2)"
    )


def lag_diff(value: Column, offset: int, window: WindowSpec) -> Column:
    """Subtract the value ``offset`` rows earlier from the current value."""
    return value - F.lag(value, offset).over(window)


def relative_strength(price_change: Column, length: int, window: WindowSpec) -> Column:
    """Compute RSI: gains as a percentage of the last ``length`` absolute changes; null if all are zero."""
    frame = window.rowsBetween(1 - length, 0)
    gains = _over_full_frame(
        F.sum(F.greatest(price_change, F.lit(0.0))), price_change, length, window
    )
    return 100 * F.try_divide(gains, F.sum(F.abs(price_change)).over(frame))


def forward_return(price: Column, offset: int, window: WindowSpec) -> Column:
    """Compute the return from the current price to the price ``offset`` rows later."""
    return simple_return(price, F.lead(price, offset).over(window))
