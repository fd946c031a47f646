"""Reshaping helpers: wide and long horizon formats, and dimension grids for fixed-size reports."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.config import HORIZONS, Horizon, Period


def horizon_columns(
    prefix: str,
    build_column: Callable[[Horizon], Column],
    horizons: Sequence[Horizon] = HORIZONS,
) -> dict[str, Column]:
    """Build one ``<prefix>_<horizon>`` column per horizon."""
    return {horizon.column(prefix): build_column(horizon) for horizon in horizons}


def stack_horizons(
    rows: DataFrame, *prefixes: str, horizons: Sequence[Horizon] = HORIZONS
) -> DataFrame:
    """Unpivot ``<prefix>_<horizon>`` columns into one row per horizon, with ``horizon`` and ``<prefix>`` columns."""
    structs = ", ".join(
        "struct("
        + ", ".join(
            [
                f"'{h.name}' AS horizon",
                *(f"{h.column(prefix)} AS {prefix}" for prefix in prefixes),
            ]
        )
        + ")"
        for h in horizons
    )
    wide_cols = [h.column(prefix) for h in horizons for prefix in prefixes]
    return rows.selectExpr("*", f"inline(array({structs}))").drop(*wide_cols)


def filter_period(bars: DataFrame, name: str, period: Period) -> DataFrame:
    """Filter ``bars`` to a period and add its ``name`` as the ``period`` column."""
    return bars.where(period.holds()).withColumn("period", F.lit(name))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching by name."""
    return reduce(DataFrame.unionByName, dfs)


def build_dimension_grid(
    spark: SparkSession, **dimensions: Sequence[str | int]
) -> DataFrame:
    """Build the Cartesian product of small ``dimensions``: the rows a report shows even without data."""
    grid = spark.range(1, numPartitions=1)
    for name, values in dimensions.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    return grid.drop("id")


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, avoiding serialization through Python workers."""
    structs = F.array(
        *(
            F.struct(*(F.lit(value) for value in row)).cast(f"struct<{schema}>")
            for row in rows
        )
    )
    return build_dimension_grid(spark).select(
        F.inline(structs.cast(f"array<struct<{schema}>>"))
    )


def fill_missing_horizons(
    report: DataFrame,
    count_cols: Sequence[str],
    **extra_dimensions: Sequence[str | int],
) -> DataFrame:
    """Add rows for the horizons missing from ``report``, with ``count_cols`` set to 0 and other metrics null."""
    grid = build_dimension_grid(
        report.sparkSession,
        horizon=[horizon.name for horizon in HORIZONS],
        **extra_dimensions,
    )
    return grid.join(report, grid.columns, "left").fillna(0, list(count_cols))


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed text, behind a predicate pushdown barrier.

    Spark inlines a column's expression into every pushed-down filter that references it, which
    would parse the same text repeatedly. Filters on a generator's output cannot be pushed down.
    """
    passthrough_cols = (name for name in rows.columns if name not in columns)
    return rows.withColumns(columns).select(
        *passthrough_cols, F.inline_outer(F.array(F.struct(*columns)))
    )
