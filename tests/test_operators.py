"""Tests for the core operators against hand-computed examples and brute-force references."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from candlemill.operators import indicators
from candlemill.operators.bars import get_symbol_history
from candlemill.operators.groups import compute_group_sizes
from candlemill.operators.quantiles import compute_column_quantiles, quantiles
from candlemill.operators.ranking import (
    last_per_key,
    with_average_ranks,
    running_totals,
)
from candlemill.operators.series import partition_series
from tests import brute_force


def make_bars_with_closes(spark, **closes_by_symbol):
    rows = [
        (symbol, date(2000, 1, 1) + timedelta(days=2 * n), close, 100)
        for symbol, series in closes_by_symbol.items()
        for n, close in enumerate(series)
    ]
    schema = (
        "id bigint, symbol string, trade_date date, close_price double, volume bigint"
    )
    return spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)][::-1], schema
    )


def test_indicators_match_hand_computed_values(spark):
    bars_df = make_bars_with_closes(
        spark, A=[10.0, 11.0, 12.0, 11.0, 11.0, 11.0, 11.0, 14.0], OTHER=[1e9] * 5
    )
    panel = (
        indicators.build_indicator_panel(bars_df)
        .where("symbol = 'A'")
        .orderBy("id")
        .toArrow()
        .to_pydict()
    )
    expected = {
        "sma_3": [None, None, 11, 11.333333, 11.333333, 11, 11, 12],
        "ema_3": [10, 10.5, 11.25, 11.125, 11.0625, 11.03125, 11.015625, 12.507813],
        "macd_short": [
            0,
            0.277778,
            0.632716,
            0.422668,
            0.29402,
            0.211321,
            0.15568,
            0.950078,
        ],
        "signal_short": [
            0,
            0.138889,
            0.385802,
            0.404235,
            0.349127,
            0.280224,
            0.217952,
            0.584015,
        ],
        "momentum_3": [None, None, None, 1, 0, -1, 0, 3],
        "volatility_3": [None, None, 1, 0.57735, 0.57735, 0, 0, 1.732051],
        "rsi_3": [None, None, 100, 66.666667, 50, 0, None, 100],
    }
    for name, values in expected.items():
        assert panel[name] == pytest.approx(values, abs=1e-6), name


def test_constant_price_has_exactly_zero_volatility_and_no_trend(spark):
    panel_df = indicators.build_indicator_panel(
        make_bars_with_closes(spark, A=[207_194.88] * 130, B=[0.1] * 130)
    )
    latest_rows = last_per_key(
        panel_df, ["symbol"], ["trade_date"], count_as="n_bars"
    ).collect()
    for row in latest_rows:
        assert {
            row[name]
            for name in (*indicators.VOLATILITY_COLUMNS, *indicators.MACD_COLUMNS)
        } == {0}
        assert {row[name] for name in indicators.EMA_COLUMNS} == {row["close_price"]}
        assert (row["n_bars"], row["uptrend"], row["rsi_14"]) == (130, False, None)
    assert len(latest_rows) == 2


def test_ema_and_macd_use_full_history_across_segments_and_nulls(spark, tiny_groups):
    rng = np.random.default_rng(5)
    closes_by_symbol = {
        "SPIKE": [1e18, *rng.uniform(1, 2, 1_500).tolist()],
        "GAPS": [
            *[None] * 200,
            5.0,
            *[None] * 150,
            *rng.uniform(1, 9, 98).tolist(),
            *[None] * 64,
            7.0,
            8.0,
        ],
        "EMPTY": [None] * 70,
        "SHORT": [None, 3.0, None, 4.0],
    }
    panel_pdf = (
        indicators.build_indicator_panel(
            make_bars_with_closes(spark, **closes_by_symbol)
        )
        .orderBy("id")
        .toArrow()
        .to_pandas()
    )
    for symbol, series in closes_by_symbol.items():
        expected_pdf = brute_force.compute_ema_and_macd(pd.Series(series, dtype=float))
        actual_pdf = panel_pdf.loc[panel_pdf["symbol"] == symbol, expected_pdf.columns]
        np.testing.assert_allclose(actual_pdf, expected_pdf, rtol=1e-9, atol=1e-12)


def test_window_exceeding_configured_lookback_raises(spark):
    with pytest.raises(ValueError, match="arranged for 10 and 0"):
        indicators.with_momentum(
            partition_series(make_bars_with_closes(spark, A=[1.0]), before=10)
        )


@pytest.fixture
def uneven_groups(spark, tiny_groups):
    rng = np.random.default_rng(6)
    values = np.where(rng.random(900) < 0.4, 0.25, rng.normal(0.5, 0.5, 900).round(2))
    pdf = pd.DataFrame(
        {"id": rng.permutation(900), "key": rng.zipf(1.6, 900) % 40, "value": values}
    )
    return pdf, spark.createDataFrame(pdf)


def test_group_sizes_identify_hot_keys(uneven_groups, tiny_groups):
    pdf, df = uneven_groups
    hot_key_counts = pdf["key"].value_counts().loc[lambda counts: counts > tiny_groups]
    sizes = compute_group_sizes(df, ["key"])
    assert (sizes.n_rows, sizes.n_hot_rows) == (900, hot_key_counts.sum())
    assert {row["key"] for row in sizes.hot_keys.collect()} == set(hot_key_counts.index)


def test_running_totals_and_ranks_match_pandas_on_skewed_groups(uneven_groups):
    pdf, df = uneven_groups
    groups = pdf.sort_values("id").groupby("key")["value"]
    totals_pdf = (
        running_totals(df, ["key"], ["id"], {"total": F.col("value")})
        .orderBy("id")
        .toPandas()
    )
    np.testing.assert_allclose(totals_pdf["total"], groups.cumsum(), atol=1e-12)
    ranks_pdf = with_average_ranks(df, ["key"], ["value"]).orderBy("id").toPandas()
    np.testing.assert_array_equal(ranks_pdf["value_rank"], groups.rank())


def test_quantiles_match_pandas_on_skewed_groups(uneven_groups):
    pdf, df = uneven_groups
    quantile_levels = {"least": 0.0, "third": 1 / 3, "most": 1.0}
    actual_pdf = (
        quantiles(df, ["key"], "value", quantile_levels).orderBy("key").toPandas()
    )
    for name, quantile in quantile_levels.items():
        np.testing.assert_allclose(
            actual_pdf[name], pdf.groupby("key")["value"].quantile(quantile), atol=1e-12
        )


def test_quantiles_are_bitwise_identical_across_code_paths(spark, request):
    rng = np.random.default_rng(8)
    quantile_levels = {"sell_cut": 0.2, "buy_cut": 0.8}
    adjacent_float_groups = [
        0.7 + np.spacing(0.7) * rng.integers(200, size=size) for size in range(102, 122)
    ]
    groups = [*adjacent_float_groups, *(rng.random(size) for size in range(102, 122))]
    pairs = [
        (key, float(value)) for key, values in enumerate(groups) for value in values
    ]
    df = spark.createDataFrame(pairs, "key int, v double")
    single_task_rows = sorted(quantiles(df, ["key"], "v", quantile_levels).collect())
    request.getfixturevalue("tiny_groups")
    assert (
        sorted(quantiles(df, ["key"], "v", quantile_levels).collect())
        == single_task_rows
    )
    for key in (1, 21):
        _, column_quantiles = compute_column_quantiles(
            df.where(df.key == key).select("v"), [0.2, 0.8]
        )["v"]
        assert tuple(column_quantiles) == single_task_rows[key][2:]


def test_column_quantiles_handle_edge_case_distributions(spark):
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame(
        {
            "even": rng.random(1_001),
            "equal": 0.75,
            "neighbours": 0.5 + rng.integers(3, size=1_001) * math.ulp(0.5),
            "tiny": 10.0 ** -rng.integers(30, size=1_001),
            "huge": rng.uniform(-1, 1, 1_001) * 1e307,
        }
    )
    df = spark.createDataFrame(pdf).withColumn("none", F.lit(None).cast("double"))
    quantile_levels = [0, 0.2, 0.7777, 1]
    actual = compute_column_quantiles(df, quantile_levels)
    assert actual.pop("none") == (0, [None] * 4)
    for name, (n, values) in actual.items():
        assert n == 1_001
        np.testing.assert_allclose(
            values, pdf[name].quantile(quantile_levels), rtol=1e-12
        )
