"""Exact, linearly interpolated quantiles of probabilities, over any number of rows.

A small group is sorted in a single task. For a large group, a histogram first finds the few bins
that contain the target ranks, avoiding a full shuffle and sort. Whole-column quantiles then refine
those bins with finer histograms. Keyed groups can be too numerous for that, so Spark ranks the
values in those bins instead. All paths interpolate identically between the same two adjacent values.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from candlemill.operators.groups import GroupSizes, compute_group_sizes
from candlemill.operators.joins import lookup_join
from candlemill.operators.ranking import running_totals
from candlemill.scratch import checkpoint, materialize

HISTOGRAM_BINS = 1_024
FINE_HISTOGRAM_BINS = 8_192

Number = TypeVar("Number", float, Column)


def probability_bin(value: Column) -> Column:
    """Return the equal-width bin index of ``value``, after clamping it to [0, 1]."""
    return F.floor(
        F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)) * HISTOGRAM_BINS
    ).cast("int")


def compute_column_quantiles(
    df: DataFrame, levels: Sequence[float]
) -> dict[str, tuple[int, list[float | None]]]:
    """Return each column's non-null count and its quantiles at ``levels``.

    Each pass over the data collects at most two bins per quantile, and the next pass subdivides
    them until each holds one distinct value. Probabilities with six decimals take two passes,
    regardless of row count.
    """
    bins_by_col = _find_quantile_bins(
        df,
        {
            name: f"width_bucket(`{name}`, 0D, 1D, {HISTOGRAM_BINS})"
            for name in df.columns
        },
        levels,
    )
    while cols_to_refine := [
        name for name, bins in bins_by_col.items() if any(b.low < b.high for b in bins)
    ]:
        bins_by_col |= _find_quantile_bins(
            df,
            {
                name: _refined_bin_sql(name, bins_by_col[name])
                for name in cols_to_refine
            },
            levels,
        )

    def interpolate(bins: list[Row], quantile: float) -> float:
        rank = quantile * (bins[0].n - 1)
        lower, upper = (
            max(b.low for b in bins if b.below <= r)
            for r in (math.floor(rank), math.ceil(rank))
        )
        return _lerp(lower, upper, rank - math.floor(rank))

    return {
        name: (
            (bins[0].n, [interpolate(bins, quantile) for quantile in levels])
            if bins
            else (0, [None] * len(levels))
        )
        for name, bins in bins_by_col.items()
    }


def _find_quantile_bins(
    df: DataFrame, bin_exprs: Mapping[str, str], levels: Sequence[float]
) -> dict[str, list[Row]]:
    """Return each column's sorted target bins with their ``low`` and ``high`` values; ``bin_exprs`` holds SQL."""
    structs = (
        f"struct('{name}' AS name, `{name}` AS value, {expr} AS cell)"
        for name, expr in bin_exprs.items()
    )
    histogram = (
        df.selectExpr(f"inline(array({', '.join(structs)}))")
        .where("value IS NOT NULL")
        .groupBy("name", "cell")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("count"),
        )
    )
    target_bins = sorted(_select_target_bins(histogram, ["name"], levels).collect())
    return {name: [b for b in target_bins if b.name == name] for name in bin_exprs}


def _refined_bin_sql(col_name: str, bins: Sequence[Row]) -> str:
    """Build SQL that subdivides each of ``bins`` and maps each range outside them to a single bin."""
    cases = []
    for i, b in enumerate(bins):
        offset = i * (FINE_HISTOGRAM_BINS + 2)
        width = b.high - b.low or 1.0
        sub_bin = f"floor((`{col_name}` - {b.low}D) / {width}D * {FINE_HISTOGRAM_BINS})"
        cases.append(f"WHEN `{col_name}` < {b.low}D THEN {offset - 1}")
        cases.append(f"WHEN `{col_name}` <= {b.high}D THEN {offset} + {sub_bin}")
    return f"CASE {' '.join(cases)} ELSE {len(bins) * (FINE_HISTOGRAM_BINS + 2)} END"


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Return the non-null count ``n`` and one column per quantile in ``levels``, for each group with values."""
    df = df.where(F.col(value_col).isNotNull()).select(*keys, value_col)

    def compute_by_sorting(regular_df: DataFrame) -> DataFrame:
        grouped = regular_df.groupBy(*keys).agg(
            F.count("*").alias("n"),
            F.sort_array(F.collect_list(value_col)).alias("all"),
        )
        return grouped.select(
            *keys,
            "n",
            *_build_quantile_columns(
                lambda rank: F.col("all")[rank.cast("int")], levels
            ),
        )

    def compute_by_histogram(hot_df: DataFrame) -> DataFrame:
        binned = _with_bins(hot_df, keys, value_col)
        target_bins = _select_target_bins(
            binned.groupBy(*keys, "cell").count(), keys, levels.values()
        )
        return _interpolate_quantiles(
            lookup_join(binned, target_bins, [*keys, "cell"], "inner"), keys, levels
        )

    return (sizes or compute_group_sizes(df, keys)).route(
        df, compute_by_sorting, compute_by_histogram
    )


def compute_expanding_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    steps: Sequence,
    value_col: str,
    levels: Mapping[str, float],
) -> DataFrame:
    """For each group and each of ``steps``, compute quantiles over all rows with an earlier ``step_col``.

    A value contributes to every later step. Histogram counts are accumulated rather than rows,
    so each pass still processes a row only once.
    """
    binned = _with_bins(df, [*keys, step_col], value_col).withColumnRenamed(
        step_col, "own_step"
    )
    all_steps = F.lit(list(steps)).cast(f"array<{dict(df.dtypes)[step_col]}>")
    bin_window = Window.partitionBy(*keys, "cell").orderBy("own_step")
    steps_to_fill = F.filter(
        all_steps, lambda s: (s > F.col("own_step")) & (s <= F.coalesce("next_step", s))
    )
    histogram = (
        binned.groupBy(*keys, "own_step", "cell")
        .count()
        .withColumns(
            {
                "count": F.sum("count").over(bin_window),
                "next_step": F.lead("own_step").over(bin_window),
            }
        )
        .select(*keys, F.explode(steps_to_fill).alias(step_col), "cell", "count")
    )
    target_bins = materialize(
        _select_target_bins(histogram, [*keys, step_col], levels.values())
    )
    candidates = binned.join(target_bins, [*keys, "cell"]).where(
        F.col("own_step") < F.col(step_col)
    )
    return _interpolate_quantiles(candidates, [*keys, step_col], levels)


def _with_bins(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    value = F.col(value_col)
    return df.where(value.isNotNull()).select(
        *keys, value.alias("value"), probability_bin(value).alias("cell")
    )


def _quantile_rank_sql(quantile: float) -> str:
    """Build SQL for a quantile's zero-based fractional rank among ``n`` sorted values."""
    return f"((n - 1) * {float(quantile)}D)"


def _lerp(lower: Number, upper: Number, fraction: Number) -> Number:
    """Interpolate linearly. All paths share this formula, so quantiles are bit-identical at any group size."""
    return lower + (upper - lower) * fraction


def _build_quantile_columns(
    get_value_at: Callable[[Column], Column], levels: Mapping[str, float]
) -> list[Column]:
    """Build one column per quantile by interpolating between the values at the two adjacent integer ranks."""
    ranks = {
        name: F.expr(_quantile_rank_sql(quantile)) for name, quantile in levels.items()
    }
    return [
        _lerp(
            get_value_at(F.floor(rank)),
            get_value_at(F.ceil(rank)),
            rank - F.floor(rank),
        ).alias(name)
        for name, rank in ranks.items()
    ]


def _select_target_bins(
    histogram: DataFrame, keys: Sequence[str], levels: Iterable[float]
) -> DataFrame:
    """Return the bins containing a target rank's floor or ceiling, with the count of values ``below`` each."""
    window = Window.partitionBy(*keys).orderBy("cell")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_below = F.sum("count").over(window) - F.col("count")
    bins = histogram.withColumns(
        {"below": count_below, "n": F.sum("count").over(full_window)}
    )
    conditions = (
        f"({rank} > below - 1 AND {rank} < below + count)"
        for rank in map(_quantile_rank_sql, levels)
    )
    return bins.where(" OR ".join(conditions)).drop("count")


def _interpolate_quantiles(
    candidates: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Rank the values within the target bins and interpolate between the two adjacent to each target rank."""
    value_counts = checkpoint(
        candidates.groupBy(*keys, "cell", "below", "n", "value").count()
    )
    ranked = running_totals(
        value_counts, [*keys, "cell"], ["value"], {"within": F.col("count")}
    )

    def get_value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("below") + F.col("within") > rank, F.col("value")))

    return ranked.groupBy(*keys, "n").agg(
        *_build_quantile_columns(get_value_at, levels)
    )
