"""Exponential moving averages (EMAs) and MACD lines, which depend on a series' full history.

Spark has no window function for a recurrence, so each window partition is smoothed with NumPy.
The recurrence is linear in its initial state. When a series is split into segments, each segment
first computes a small transition from its initial state to its final state. Composing these
transitions gives every segment its exact initial state, so all segments can be smoothed in parallel.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from candlemill.config import Horizon
from candlemill.functions.numbers import is_true
from candlemill.kernels.frames import IndicatorWindows
from candlemill.kernels.recurrence import (
    GAP,
    PLACE,
    RUN,
    STATE,
    STEP,
    IS_REQUESTED,
    EmaCalculator,
)
from candlemill.operators.groups import estimate_num_partitions
from candlemill.operators.joins import lookup_join
from candlemill.operators.series import POSITION, SEGMENT, SERIES_ORDER, Series
from candlemill.scratch import materialize


def smooth(
    series: Series,
    spans: Sequence[int] = (),
    horizons: Sequence[Horizon] = (),
    windows: IndicatorWindows | None = None,
    is_new: Column | None = None,
    runs: Column | None = None,
) -> DataFrame:
    """Return the bars with ``ema_<span>`` and per-horizon ``macd_`` and ``signal_`` columns added.

    Call this last on a series, because Spark loses partitioning information when rows pass through
    Python. Add window columns and drop unused columns beforehand.

    If the input has ``GAP`` and ``STATE`` columns, each series resumes from the values in its first
    row, or starts from scratch if they are null. Each output row then holds the values after that row.

    The rolling indicators in ``windows`` are computed in the same pass. If ``is_new`` is given, only
    the range of rows matching it is smoothed and returned; earlier rows provide the window lookback.

    If ``runs`` (an integer column) is given, each window partition returns only the last row of every
    run of equal values, with the run length in ``RUN``.
    """
    has_state = STATE in series.rows.columns
    calculator = EmaCalculator(
        spans,
        {horizon.name: tuple(horizon.macd) for horizon in horizons},
        SERIES_ORDER,
        has_state,
    )
    is_new = F.lit(True) if is_new is None else is_new
    df = series.rows.withColumn(IS_REQUESTED, is_true(series.is_own & is_new))
    if runs is not None:
        df = df.withColumn(RUN, runs.cast("bigint"))
    if series.is_cut:
        initial_states = materialize(
            _compute_initial_states(series.where(is_new), calculator)
        )
        state_columns = (
            F.coalesce(f"_start.{name}", name if has_state else F.lit(None)).alias(name)
            for name in (GAP, STATE)
        )
        joined = df.join(initial_states, list(series.piece_keys), "left")
        df = joined.select(*df.drop(GAP, STATE).columns, *state_columns)
    schema_df = df.drop(IS_REQUESTED)
    if windows:
        schema_df = schema_df.selectExpr(
            "*",
            *(
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in windows.types.items()
            ),
        )
    # The window keeps each partition's rows contiguous and sorted, so they can be processed in batches.
    # With one UDF call per window partition, call overhead would dominate for small ones.
    smoothed = df.withColumn(PLACE, F.row_number().over(series.window())).mapInArrow(
        lambda batches: calculator.smooth(batches, windows and windows.extend),
        _extend_schema(schema_df, calculator.columns, DoubleType()).toNullable(),
    )
    bars = replace(series, rows=smoothed).bars()
    return bars if has_state else bars.drop(GAP, STATE)


def _compute_initial_states(series: Series, calculator: EmaCalculator) -> DataFrame:
    """Return one row per segment with its initial gap and EMA state."""
    keys = series.piece_keys
    vector_type = ArrayType(DoubleType())
    segment_rows = series.segments.where(series.is_own)
    if not calculator.resumes:
        segment_rows = segment_rows.withColumns(
            {GAP: F.lit(None).cast("double"), STATE: F.lit(None).cast(vector_type)}
        )
    preceding_window = (
        Window.partitionBy(*series.keys)
        .orderBy(SEGMENT)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows_before = F.zeroifnull(
        F.col("first_row") - F.min("first_row").over(preceding_window)
    )
    rows_since_last_close = (
        F.col("first_row") - 1 - F.max("last_close").over(preceding_window)
    )
    segment_starts = (
        segment_rows.groupBy(*keys)
        .agg(
            F.min(POSITION).alias("first_row"),
            F.max(F.when(F.col("close_price").isNotNull(), F.col(POSITION))).alias(
                "last_close"
            ),
            *(F.first(name, ignorenulls=True).alias(name) for name in (GAP, STATE)),
        )
        .select(
            *keys,
            F.coalesce(
                rows_since_last_close, F.col(GAP) + rows_before, F.lit(math.inf)
            ).alias(GAP),
            F.when(rows_before == 0, F.col(STATE)).alias(STATE),
        )
    )
    closes = lookup_join(
        segment_rows.select(*keys, *SERIES_ORDER, "close_price"), segment_starts, keys
    )
    return (
        closes.repartition(
            estimate_num_partitions(closes.sparkSession, series.sizes.n_hot_rows), *keys
        )
        .groupBy(*keys)
        .applyInArrow(
            lambda segment: calculator.summarize(segment),
            _extend_schema(closes, [STEP], vector_type),
        )
        .repartition(*series.keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(lambda transitions: calculator.chain(transitions), closes.schema)
        .select(*keys, F.struct(GAP, STATE).alias("_start"))
    )


def _extend_schema(
    df: DataFrame, names: Sequence[str], data_type: DataType
) -> StructType:
    return StructType([*df.schema, *(StructField(name, data_type) for name in names)])
