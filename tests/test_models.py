"""Tests that random forests and calibration give exact counts and match the quality of brute-force references."""

import os

import numpy as np
import pandas as pd
import pytest

from candlemill import plans
from candlemill.config import TRAINING_PERIOD
from candlemill.models.calibration import fit_calibration
from candlemill.models.features import build_labelled_panel
from candlemill.sources.tables import read_bars
from tests import brute_force


def reference_forest_scores(
    train_pdf: pd.DataFrame, test_pdf: pd.DataFrame, depth: int = 5
) -> np.ndarray:
    features = np.stack(train_pdf["features"])
    labels = train_pdf["outperformed"].to_numpy()
    return brute_force.forest_probability(
        features, labels, np.stack(test_pdf["features"]), depth
    )


def approx_reference_auc(scores: np.ndarray, test_pdf: pd.DataFrame):
    """Return the AUC of the reference forest's ``scores`` as a ``pytest.approx``. Requires at least 5,000 rows."""
    assert len(test_pdf) >= 5_000
    return pytest.approx(
        brute_force.auc(scores, test_pdf["outperformed"].to_numpy()), abs=0.06
    )


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory) -> str:
    """Return a data directory with about a fifth of the symbols in the largest sample dataset."""
    data_dir = tmp_path_factory.mktemp("large")
    bars_df = read_bars(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1")
    bars_df.where("symbol = 'SPY' OR crc32(symbol) % 5 = 0").write.parquet(
        str(data_dir / "stock_data.parquet")
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("train_forests", 3),
        ("forest_holdout_metrics", 3),
        ("forest_tuning", 9),
        ("evaluate_periods", 9),
        ("recalibrate_probabilities", 3),
        ("score_all_horizons", 0),
        ("forest_feature_importance", 0),
        ("walk_forward_scores", 0),
        ("retrained_model_backtest", 0),
        ("stored_vs_fresh_scores", 0),
        ("export_features_csv", 0),
    ],
)
def test_model_queries_handle_empty_training_data(spark, empty_dir, name, n_rows):
    result_df = plans.catalog()[name](spark, empty_dir)
    rows = result_df.collect()
    assert len(rows) == n_rows
    assert all(
        row[column] is None
        for row in rows
        for column, dtype in result_df.dtypes
        if dtype == "double"
    )


def test_calibration_is_null_for_separable_labels(spark):
    nearly_separable_rows = [("long", p / 100, int(p >= 50)) for p in range(100)] + [
        ("long", 0.51, 0)
    ]
    rows = [
        ("short", 0.2, 0),
        ("short", 0.5, 0),
        ("short", 0.5, 1),
        ("medium", 0.1, 1),
        ("medium", 0.9, 1),
        *nearly_separable_rows,
    ]
    fits = fit_calibration(
        spark.createDataFrame(rows, "horizon string, probability double, label int")
    ).collect()
    assert [row[:4] for row in fits[:2]] == [
        ("short", 3, None, None),
        ("medium", 2, None, None),
    ]
    _, probabilities, labels = map(np.array, zip(*nearly_separable_rows))
    assert fits[2][2:4] == pytest.approx(
        brute_force.logistic_fit(probabilities, labels), abs=1e-5
    )
