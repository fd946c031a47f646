"""Platt scaling: a logistic mapping from stored probabilities to the observed rate of outperforming the benchmark."""

from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from candlemill.config import HORIZONS
from candlemill.models.metrics import label_counts
from candlemill.operators.shape import create_literal_df
from candlemill.scratch import materialize
from candlemill.session import run_concurrently

MAX_ITERATIONS = 100
TOLERANCE = 1e-6


def fit_calibration(predictions: DataFrame) -> DataFrame:
    """Fit the maximum-likelihood ``intercept`` and ``slope`` for each horizon on its ``n`` predictions.

    Both are null if a threshold separates the labels, because the likelihood then has no unique
    finite maximum. Predictions with the same probability are aggregated into one weighted row.
    """
    spark = predictions.sparkSession
    counts = materialize(
        label_counts(predictions, ["horizon"]).withColumn(
            "n", F.expr("positives + negatives")
        )
    )
    summaries = counts.groupBy("horizon").agg(
        F.sum("n").alias("n"), _labels_overlap().alias("overlap")
    )
    summary_by_horizon = {row["horizon"]: row for row in summaries.collect()}

    def fit_horizon(horizon: str, summary: Row | None) -> tuple:
        if not summary or not summary["overlap"]:
            return horizon, summary["n"] if summary else 0, None, None, 0
        training_df = counts.where(F.col("horizon") == horizon).select(
            array_to_vector(F.array("probability")).alias("features"),
            F.expr("positives / n AS label"),
            "n",
        )
        estimator = GeneralizedLinearRegression(
            family="binomial", weightCol="n", maxIter=MAX_ITERATIONS, tol=TOLERANCE
        )
        model = estimator.fit(training_df)
        if model.summary.numIterations >= MAX_ITERATIONS:
            raise RuntimeError(
                f"The calibration of the {horizon} horizon did not converge"
            )
        return (
            horizon,
            summary["n"],
            model.intercept,
            float(model.coefficients[0]),
            model.summary.numIterations,
        )

    results = run_concurrently(
        spark,
        (
            partial(fit_horizon, h.name, summary_by_horizon.get(h.name))
            for h in HORIZONS
        ),
    )
    return create_literal_df(
        spark,
        results,
        "horizon string, n bigint, intercept double, slope double, rounds int",
    )


def _labels_overlap() -> Column:
    positive_score, negative_score = (
        F.when(F.col(column) > 0, F.col("probability"))
        for column in ("positives", "negatives")
    )
    return (F.min(positive_score) < F.max(negative_score)) & (
        F.min(negative_score) < F.max(positive_score)
    )
