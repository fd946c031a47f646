"""Performance curves: mean return and win rate for every holding period.

Each bar has up to 150 holding-period returns, which are never exploded into rows. Spark shuffles
the bars by series once; each task reduces its bars' returns to small matrices of partial
aggregates, and Spark sums them.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from candlemill.config import HORIZONS, MAX_CURVE_ROWS, Horizon, Period
from candlemill.functions.numbers import fraction_true
from candlemill.kernels import holding
from candlemill.kernels.holding import CurveSpec
from candlemill.operators.groups import GroupSizes
from candlemill.operators.series import Series, partition_series
from candlemill.operators.shape import filter_period, build_dimension_grid, union_all

BASELINE = CurveSpec("baseline", "baseline", MAX_CURVE_ROWS)

# Bars per block, chosen so that a block's returns fit in the CPU cache.
_BLOCK_ROWS = 1_024


def build_return_aggregates(column: str = "forward_return") -> list[Column]:
    """Build the aggregates for a return column: ``n``, ``avg_return`` and ``win_rate`` (the fraction above 0)."""
    return [
        F.count(column).alias("n"),
        F.avg(column).alias("avg_return"),
        fraction_true(F.col(column) > 0).alias("win_rate"),
    ]


def build_bucket_charts(
    horizons: Sequence[Horizon] = HORIZONS, trim: bool = True
) -> list[CurveSpec]:
    """Build one chart spec per horizon, with a curve for each bucket."""
    return [
        CurveSpec(horizon.name, horizon.column("bucket"), horizon.curve_rows, trim)
        for horizon in horizons
    ]


def summarize_returns(
    series: Series,
    charts: Sequence[CurveSpec],
    summarize: holding.Summarize,
    summary_schema: str,
    block_rows: int,
    group_keys: Sequence[str] = (),
    excess: bool = False,
) -> DataFrame:
    """Compute partial aggregates of the returns per ``group_keys``, ``curve``, ``chart`` and ``holding_days``.

    ``group_keys`` must be a subset of the series' keys. If ``excess`` is true, the ``spy_close`` return
    over the same days is subtracted from each return.
    """
    series.require(after=max(chart.days for chart in charts))
    price_columns = ["close_price", "spy_close"] if excess else ["close_price"]
    curve_exprs = (
        F.when(series.is_own, F.col(chart.curve)).alias(chart.curve) for chart in charts
    )
    chunks = series.packed(*price_columns, *curve_exprs).select(*group_keys, "bars")
    input_schema = series.rows.schema
    output_schema = StructType(
        [
            *(StructField(name, input_schema[name].dataType) for name in group_keys),
            StructField("curve", input_schema[charts[0].curve].dataType),
            *StructType.fromDDL(f"chart string, holding_days int, {summary_schema}"),
        ]
    )

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from holding.summarize_chunks(batch, charts, summarize, block_rows)

    return chunks.mapInArrow(summarize_batches, output_schema)


def compute_curves(
    series: Series,
    charts: Sequence[CurveSpec],
    group_keys: Sequence[str] = (),
    excess: bool = False,
) -> DataFrame:
    """Compute each curve's ``n``, ``avg_return`` and ``win_rate`` for every holding period that has returns."""
    schema = "n bigint, gain double, wins bigint"
    partial_totals = summarize_returns(
        series, charts, holding.totals, schema, _BLOCK_ROWS, group_keys, excess
    )
    return partial_totals.groupBy(*group_keys, "chart", "curve", "holding_days").agg(
        F.sum("n").alias("n"),
        (F.sum("gain") / F.sum("n")).alias("avg_return"),
        (F.sum("wins") / F.sum("n")).alias("win_rate"),
    )


def _build_grouped_series(
    bars: DataFrame, group_keys: Sequence[str], sizes: GroupSizes | None = None
) -> Series:
    series = partition_series(
        bars,
        after=MAX_CURVE_ROWS,
        keys=list(dict.fromkeys([*group_keys, "symbol"])),
        sizes=sizes,
    )
    return series.with_columns({BASELINE.curve: F.lit(BASELINE.name)})


def compute_bucket_curves(
    bucketed_bars: DataFrame,
    charts: Sequence[CurveSpec] | None = None,
    group_keys: Sequence[str] = (),
    excess: bool = False,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Compute a curve per ``horizon`` and ``bucket``, with series partitioned by ``group_keys`` and symbol."""
    curves = compute_curves(
        _build_grouped_series(bucketed_bars, group_keys, sizes),
        charts or build_bucket_charts(),
        group_keys,
        excess,
    )
    return curves.withColumnsRenamed({"chart": "horizon", "curve": "bucket"})


def compute_holding_curve(bars: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Compute the buy-and-hold curve over all bars, with series partitioned by ``group_keys`` and symbol."""
    return compute_curves(
        _build_grouped_series(bars, group_keys), [BASELINE], group_keys
    ).drop("chart", "curve")


def compute_benchmark_curves(
    bars: DataFrame, periods: Mapping[str, Period]
) -> DataFrame:
    """Run :func:`compute_holding_curve` per period, fill in missing holding periods and add ``win_rate_all_rows``.

    ``win_rate_all_rows`` uses all bars as its denominator, so a return that is not yet known counts as a loss.
    """
    bars = union_all(
        filter_period(bars, name, period) for name, period in periods.items()
    )
    grid = build_dimension_grid(
        bars.sparkSession,
        period=list(periods),
        holding_days=range(1, BASELINE.days + 1),
    )
    holding_days = F.explode(F.sequence(F.lit(1), F.lit(BASELINE.days)))
    curves = (
        grid.join(compute_holding_curve(bars, ["period"]), grid.columns, "left")
        .join(
            bars.groupBy("period").count().withColumn("holding_days", holding_days),
            grid.columns,
            "left",
        )
        .fillna(0, ["n"])
    )
    wins = F.rint(F.zeroifnull("win_rate") * F.col("n"))
    return curves.withColumn("win_rate_all_rows", wins / F.col("count")).drop("count")
