"""Random forest training, and evaluation of the models and the stored probabilities."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.config import (
    BAR_KEY,
    EVALUATION_PERIOD,
    HORIZONS,
    PROBABILITY_COLUMNS,
    TRAINING_PERIOD,
    Period,
)
from candlemill.functions.numbers import all_not_null
from candlemill.models import features, metrics, validation
from candlemill.models.calibration import fit_calibration
from candlemill.models.forest import Forests
from candlemill.operators import curves
from candlemill.operators.buckets import with_pooled_buckets
from candlemill.operators.indicators import build_indicator_panel
from candlemill.plans.inputs import read_stocks
from candlemill.scratch import materialize, new_shared_path
from candlemill.sources.tables import read_bars

COMPARED_PERIODS = {
    "eval": EVALUATION_PERIOD,
    "2024": Period.year(2024),
    "recent": Period(date(2025, 1, 1)),
}

_STORED_SCORE_COLUMNS = {
    horizon.probability: horizon.column("stored") for horizon in HORIZONS
}


def _materialize_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(features.build_labelled_panel(read_bars(spark, data_dir)))


def _materialize_panel_with_stored_scores(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    bars = read_bars(spark, data_dir).withColumnsRenamed(_STORED_SCORE_COLUMNS)
    return materialize(
        features.build_labelled_panel(bars, *_STORED_SCORE_COLUMNS.values())
    )


def training_matrix(
    spark: SparkSession,
    data_dir: str,
    training: Period = TRAINING_PERIOD,
    evaluation: Period | None = None,
) -> DataFrame:
    """Return each horizon's complete feature vectors with their labels and dataset splits."""
    matrix = features.training_matrix(
        features.build_labelled_panel(read_bars(spark, data_dir)), training, evaluation
    )
    return matrix.select("id", *BAR_KEY, "horizon", "split", "features", "outperformed")


def label_leakage_audit(
    spark: SparkSession, data_dir: str, training: Period = TRAINING_PERIOD
) -> DataFrame:
    """Count training labels that are imputed or leak prices from the evaluation period."""
    return features.label_leakage(
        features.build_labelled_panel(read_bars(spark, data_dir)), training
    )


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    training: Period = TRAINING_PERIOD,
    evaluation: Period = EVALUATION_PERIOD,
) -> DataFrame:
    """Measure each feature's drift between the training and evaluation periods."""
    return features.feature_drift(
        build_indicator_panel(read_stocks(spark, data_dir)), training, evaluation
    )


def train_forests(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    training: Period = TRAINING_PERIOD,
) -> DataFrame:
    """Fit and save one forest per horizon, then build a training report from the reloaded models."""
    panel = _materialize_panel(spark, data_dir)
    path = path or new_shared_path(spark, "forests")
    Forests.fit(panel, training).save(path)
    return validation.training_report(panel, Forests.load(spark, path), training)


def score_all_horizons(
    spark: SparkSession, data_dir: str, training: Period = TRAINING_PERIOD
) -> DataFrame:
    """Train the forests and predict each stock bar's probability of outperforming the benchmark."""
    panel = _materialize_panel(spark, data_dir)
    scored = Forests.fit(panel, training).score(panel)
    return scored.select(
        "id",
        *BAR_KEY,
        features.count_complete_horizons().alias("n_complete"),
        *PROBABILITY_COLUMNS
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, training: Period = TRAINING_PERIOD
) -> DataFrame:
    """Return the feature importances of each horizon's forest."""
    return Forests.fit(_materialize_panel(spark, data_dir), training).importances()


def forest_holdout_metrics(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    training: Period = TRAINING_PERIOD,
    evaluation: Period = EVALUATION_PERIOD,
) -> DataFrame:
    """Evaluate retrained forests on the holdout period against a majority-class baseline."""
    panel = _materialize_panel(spark, data_dir)
    path = path or new_shared_path(spark, "holdout-predictions")
    return validation.holdout_report(
        panel, Forests.fit(panel, training), path, training, evaluation
    )


def forest_tuning(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    training: Period = TRAINING_PERIOD,
) -> DataFrame:
    """Tune tree depth for each horizon, using the last training year as the validation set."""
    path = path or new_shared_path(spark, "tuning-predictions")
    return validation.tune_depth(_materialize_panel(spark, data_dir), path, training)


def walk_forward_scores(
    spark: SparkSession,
    data_dir: str,
    training: Period = TRAINING_PERIOD,
    evaluation: Period = EVALUATION_PERIOD,
) -> DataFrame:
    """Run walk-forward scoring, retraining the forests before each evaluation year."""
    return validation.walk_forward_scores(
        _materialize_panel(spark, data_dir), training.first, evaluation
    )


def retrained_model_backtest(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    training: Period = TRAINING_PERIOD,
    evaluation: Period = EVALUATION_PERIOD,
) -> DataFrame:
    """Compute out-of-sample bucket curves for retrained forests without updating the stored scores."""
    panel = _materialize_panel(spark, data_dir)
    scored = (
        Forests.fit(panel, training)
        .score(panel)
        .select("id", *BAR_KEY, "close_price", *PROBABILITY_COLUMNS)
    )
    complete_scores = {
        name: F.when(all_not_null(*PROBABILITY_COLUMNS), F.col(name))
        for name in PROBABILITY_COLUMNS
    }
    materialized = materialize(
        scored.withColumns(complete_scores),
        path or new_shared_path(spark, "fresh-scores"),
    )
    return curves.compute_bucket_curves(
        with_pooled_buckets(materialized.where(evaluation.holds()))
    )


def stored_vs_fresh_scores(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Compare the write-once stored probabilities with those from retrained forests, by month."""
    panel = _materialize_panel_with_stored_scores(spark, data_dir)
    scored = (
        Forests.fit(panel)
        .score(panel)
        .select(
            "id", "trade_date", *PROBABILITY_COLUMNS, *_STORED_SCORE_COLUMNS.values()
        )
    )
    return metrics.monthly_score_gaps(
        materialize(scored, path or new_shared_path(spark, "fresh-scores"))
    )


def evaluate_periods(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    training: Period = TRAINING_PERIOD,
    periods: Mapping[str, Period] = COMPARED_PERIODS,
) -> DataFrame:
    """Compare retrained forests with the stored probabilities on prediction quality and returns, by period."""
    panel = _materialize_panel_with_stored_scores(spark, data_dir)
    path = path or new_shared_path(spark, "fresh-scores")
    return validation.compare_periods(
        panel, Forests.fit(panel, training), periods, path
    )


def stored_score_metrics(
    spark: SparkSession,
    data_dir: str,
    training: Period = TRAINING_PERIOD,
    evaluation: Period | None = None,
) -> DataFrame:
    """Compute accuracy, Brier score and AUC for the stored probabilities, in and out of sample."""
    predictions = metrics.stored_predictions(
        read_bars(spark, data_dir).where(Period(training.first).holds())
    )
    predictions = predictions.withColumn(
        "split", features.split_name(training, evaluation)
    )
    return metrics.classification_metrics(predictions, ["horizon", "split"]).drop(
        "avg_probability"
    )


def probability_calibration(
    spark: SparkSession, data_dir: str, evaluation: Period = EVALUATION_PERIOD
) -> DataFrame:
    """Compare the stored out-of-sample probabilities with observed rates in ten calibration bins."""
    return metrics.calibration_bins(
        metrics.stored_predictions(read_bars(spark, data_dir).where(evaluation.holds()))
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, evaluation: Period = EVALUATION_PERIOD
) -> DataFrame:
    """Report out-of-sample selections and returns for each buy threshold from 5% to 95%."""
    return metrics.threshold_sweep(
        metrics.stored_predictions(read_bars(spark, data_dir).where(evaluation.holds()))
    )


def recalibrate_probabilities(
    spark: SparkSession, data_dir: str, training: Period = TRAINING_PERIOD
) -> DataFrame:
    """Fit a logistic calibration curve that maps each horizon's stored probabilities to observed rates."""
    return fit_calibration(
        metrics.stored_predictions(read_bars(spark, data_dir)).where(training.holds())
    )
