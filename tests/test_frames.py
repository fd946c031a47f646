"""Tests that the panel exactly matches the individual indicators while avoiding their costly sliding windows."""

import pytest

from candlemill.config import HORIZONS
from candlemill.kernels.recurrence import RUN
from candlemill.operators import indicators
from candlemill.operators.groups import GROUP_LIMIT_SETTING
from candlemill.operators.series import partition_series
from candlemill.operators.smoothing import smooth
from tests.compare import get_physical_plan


def bars(spark):
    """Build series of 1 to 400 bars with duplicate dates, null values and a constant-price period."""
    return spark.range(700).selectExpr(
        "id",
        "string(if(id < 400, -1, int(sqrt(id - 400)))) AS symbol",
        "DATE'2024-01-01' + int(id * 0.9) AS trade_date",
        "CASE WHEN id % 131 = 0 THEN NULL WHEN id BETWEEN 140 AND 255 THEN 0.1D ELSE 50 + sin(id) END AS close_price",
        "nullif(id * 7 % 23, 5) AS volume",
    )


@pytest.mark.parametrize("group_limit", [20_000, 60])
def test_panel_matches_window_indicators_across_batches_and_segments(
    spark, group_limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    session.conf.set(GROUP_LIMIT_SETTING, group_limit)
    series = indicators.with_rsi(
        indicators.with_momentum(
            partition_series(bars(spark), before=indicators.LOOKBACK)
        )
    )
    expected_df = indicators.with_close_statistics(
        indicators.with_rule_signal(series)
    ).bars()
    panel_df = indicators.build_indicator_panel(bars(session))
    assert sorted(panel_df.select(*expected_df.columns).collect()) == sorted(
        expected_df.collect()
    )
    assert "avg(" not in get_physical_plan(panel_df)


def test_smooth_returns_last_row_and_length_of_each_run(spark):
    series = partition_series(bars(spark))
    rows_by_run = {}
    for row in sorted(smooth(series, [3], HORIZONS).collect()):
        rows_by_run.setdefault((row["symbol"], row["id"] // 50), []).append(row)
    last_rows_df = smooth(
        series, [3], HORIZONS, runs=(series.rows["id"] / 50).cast("int")
    )
    actual = last_rows_df.select(*last_rows_df.drop(RUN).columns, RUN).collect()
    assert sorted(actual) == sorted(
        (*rows[-1], len(rows)) for rows in rows_by_run.values()
    )
