"""Tests that classification metrics are exact without shuffling one row per prediction."""

import numpy as np
import pyarrow as pa
import pytest

from candlemill.kernels import tallies
from candlemill.models import metrics
from candlemill.operators.ranking import running_totals
from tests import brute_force


def verify_measures_and_count_ranked_rows(
    spark, monkeypatch, probability_expr: str
) -> int:
    """Check all metrics against a brute-force reference and return the number of rows passed to ``running_totals``."""
    ranked_row_counts = []

    def running_totals_spy(df, *args):
        ranked_row_counts.append(df.count())
        return running_totals(df, *args)

    monkeypatch.setattr(metrics, "running_totals", running_totals_spy)
    predictions_df = spark.range(4_000, numPartitions=3).selectExpr(
        "if(id % 2 = 0, 'a', NULL) AS model",
        f"{probability_expr} AS probability",
        "int(pmod(hash(id), 3) = 0) AS label",
    )
    prediction_rows = predictions_df.collect()
    metric_rows = metrics.classification_metrics(predictions_df, ["model"]).collect()
    assert len(metric_rows) == 2
    for model, *actual_metrics in metric_rows:
        probs, labels = map(
            np.array,
            zip(*(row[1:] for row in prediction_rows if row["model"] == model)),
        )
        expected_metrics = [
            probs.mean(),
            np.mean(labels == (probs >= 0.5)),
            np.mean((probs - labels) ** 2),
            brute_force.auc(probs, labels),
        ]
        assert actual_metrics == pytest.approx(
            [len(probs), labels.sum(), *expected_metrics], rel=1e-12
        )
    return sum(ranked_row_counts)


def test_metrics_use_aggregated_counts_for_small_bins(spark, monkeypatch):
    assert (
        verify_measures_and_count_ranked_rows(
            spark, monkeypatch, "0.49D + id % 1001 / 50000"
        )
        == 0
    )


def test_only_oversized_bins_are_ranked_row_by_row(spark, monkeypatch, tiny_groups):
    assert (
        verify_measures_and_count_ranked_rows(
            spark, monkeypatch, "if(id % 4 = 0, 0.5D + id / 1e7, id % 5 / 5)"
        )
        == 1_000
    )


def test_pack_aggregates_equal_probabilities_per_block(monkeypatch):
    monkeypatch.setattr(tallies, "BLOCK_ROWS", 4)
    table = pa.table(
        {
            "cell": [0] * 6,
            "probability": [0.0, -0.0, 1e-9, 0.0, 0.0, 0.0],
            "label": [1, 0, 1, 0, 1, 1],
        }
    )
    count_batches = tallies.unpack(
        tallies.pack(table.to_batches(2), ["cell"]), ["cell"]
    )
    actual = [
        [tuple(row.values())[1:] for row in batch.to_pylist()]
        for batch in count_batches
    ]
    assert actual == [[(0.0, 1, 2), (1e-9, 1, 0)], [(0.0, 2, 0)]]
