"""Random forest evaluation: training metrics, holdout metrics, depth tuning and walk-forward validation.

Every function expects a labelled panel that has been materialized to a table.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.config import (
    BUY_FRACTION,
    EVALUATION_PERIOD,
    HORIZONS,
    TRAINING_PERIOD,
    Horizon,
    Period,
)
from candlemill.models.features import has_clean_label, is_complete, training_matrix
from candlemill.models.forest import (
    Forests,
    ForestSettings,
    fit_depths,
    fit_forest,
    with_probability,
)
from candlemill.models.metrics import classification_metrics
from candlemill.operators.joins import lookup_join
from candlemill.operators.quantiles import quantiles
from candlemill.operators.returns import LABEL_PREFIXES, outcome_is_known
from candlemill.operators.shape import (
    create_literal_df,
    horizon_columns,
    stack_horizons,
    union_all,
    fill_missing_horizons,
)
from candlemill.scratch import materialize
from candlemill.session import run_concurrently

TUNING_DEPTHS = (3, 5, 8)

_SCORE_PREFIX_BY_ORIGIN = {"stored": "stored", "fresh": "buy_prob_ml"}


def _predict_by_horizon(forests: Forests, df: DataFrame) -> DataFrame:
    stacked = stack_horizons(forests.score(df), "buy_prob_ml", *LABEL_PREFIXES)
    stacked = stacked.withColumnsRenamed(
        {"buy_prob_ml": "probability", "outperformed": "label"}
    )
    return stacked.where(F.col("probability").isNotNull())


def _summarize_training_rows(panel: DataFrame, training_period: Period) -> DataFrame:
    return (
        training_matrix(panel.where(training_period.holds()), training_period)
        .groupBy("horizon")
        .agg(
            F.count("*").alias("n_train"),
            F.sum("outperformed").alias("n_positive"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )


def training_report(
    panel: DataFrame, forests: Forests, training_period: Period = TRAINING_PERIOD
) -> DataFrame:
    """Return training set statistics and in-sample metrics for each horizon's model."""
    train_metrics = classification_metrics(
        _predict_by_horizon(forests, panel.where(training_period.holds())), ["horizon"]
    )
    model_info = create_literal_df(
        panel.sparkSession,
        [
            (horizon.name, len(horizon.inputs), model is not None)
            for horizon, model in forests.models.items()
        ],
        "horizon string, n_features int, has_model boolean",
    )
    return (
        fill_missing_horizons(
            _summarize_training_rows(panel, training_period), ["n_train", "n_positive"]
        )
        .join(model_info, "horizon")
        .join(
            train_metrics.select(
                "horizon", "avg_probability", F.col("auc").alias("train_auc")
            ),
            "horizon",
            "left",
        )
    )


def holdout_report(
    panel: DataFrame,
    forests: Forests,
    predictions_path: str,
    training_period: Period = TRAINING_PERIOD,
    holdout_period: Period = EVALUATION_PERIOD,
) -> DataFrame:
    """Return each horizon's holdout metrics alongside a majority-class baseline.

    Only rows with a known outcome are evaluated. Their predictions are written to ``predictions_path``.
    """
    holdout_df = panel.where(holdout_period.holds())
    predictions = _predict_by_horizon(forests, holdout_df).where(outcome_is_known())
    predictions = materialize(
        predictions.select("id", "horizon", "probability", "label"), predictions_path
    )
    counts = (
        training_matrix(holdout_df)
        .where(outcome_is_known())
        .groupBy("horizon")
        .agg(F.count("*").alias("n_eval"), F.sum("outperformed").alias("n_positive"))
    )
    majority_labels = _summarize_training_rows(panel, training_period).selectExpr(
        "horizon", "2 * n_positive > n_train AS guess_positive"
    )
    n_majority_correct = F.when(F.col("guess_positive"), F.col("n_positive")).when(
        ~F.col("guess_positive"), F.col("n_eval") - F.col("n_positive")
    )
    metrics = classification_metrics(predictions, ["horizon"]).select(
        "horizon", "accuracy", "brier", "auc"
    )
    return (
        fill_missing_horizons(counts, ["n_eval", "n_positive"])
        .join(majority_labels, "horizon", "left")
        .withColumn(
            "majority_accuracy", F.try_divide(n_majority_correct, F.col("n_eval"))
        )
        .drop("guess_positive")
        .join(metrics, "horizon", "left")
    )


def tune_depth(
    panel: DataFrame,
    predictions_path: str,
    training_period: Period = TRAINING_PERIOD,
    depths: Sequence[int] = TUNING_DEPTHS,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the AUC per horizon and depth, validating on the last training year and fitting on earlier years.

    The validation predictions are written to ``predictions_path``.
    """
    spark = panel.sparkSession
    validation_period = Period(
        date(training_period.last.year, 1, 1), training_period.last
    )
    fit_period = training_period.before(validation_period)
    fit_jobs = (
        partial(
            fit_depths, panel.where(has_clean_label(h, fit_period)), h, depths, settings
        )
        for h in HORIZONS
    )
    models = dict(zip(HORIZONS, run_concurrently(spark, fit_jobs)))

    def score_validation_set(horizon: Horizon, depth: int) -> DataFrame:
        validation_df = panel.where(
            is_complete(horizon) & has_clean_label(horizon, validation_period)
        )
        return with_probability(
            validation_df, horizon, models[horizon][depth], "probability"
        ).select(
            "id",
            F.lit(horizon.name).alias("horizon"),
            F.lit(depth).alias("max_depth"),
            "probability",
            F.col(horizon.column("outperformed")).alias("label"),
        )

    trials = (
        partial(score_validation_set, horizon, depth)
        for depth in sorted(depths, reverse=True)
        for horizon in HORIZONS
    )
    predictions = materialize(
        union_all(run_concurrently(spark, trials)), predictions_path
    )
    trial_keys = ["horizon", "max_depth"]
    auc_scores = classification_metrics(
        predictions.where(F.col("probability").isNotNull()), trial_keys
    ).select(*trial_keys, "auc")
    counts = (
        training_matrix(panel.where(training_period.holds()), training_period)
        .where(outcome_is_known())
        .groupBy("horizon")
        .agg(
            F.count_if(fit_period.holds("outcome_date")).alias("n_fit"),
            F.count_if(
                validation_period.holds() & validation_period.holds("outcome_date")
            ).alias("n_validation"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("horizon").orderBy(F.desc("auc"), "max_depth")
    )
    return (
        fill_missing_horizons(counts, ["n_fit", "n_validation"])
        .withColumn("max_depth", F.explode(F.lit(list(depths))))
        .join(auc_scores, trial_keys, "left")
        .withColumn("is_best", F.col("auc").isNotNull() & (rank == 1))
    )


def walk_forward_scores(
    panel: DataFrame,
    training_start: date = TRAINING_PERIOD.first,
    evaluation_period: Period = EVALUATION_PERIOD,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score each year of ``evaluation_period`` with models trained only on outcomes known before that year."""
    evaluation_df = panel.where(evaluation_period.holds())
    years = sorted(
        row[0]
        for row in evaluation_df.select(F.year("trade_date")).distinct().collect()
    )

    def score_year(horizon: Horizon, year: Period) -> DataFrame:
        complete_df = panel.where(is_complete(horizon))
        train_df = complete_df.where(
            has_clean_label(horizon, Period(training_start).before(year))
        )
        n_train, last_outcome_date = train_df.agg(
            F.count("*"), F.max(horizon.column("outcome_date"))
        ).first()
        test_df = complete_df.where(evaluation_period.holds() & year.holds())
        return with_probability(
            test_df, horizon, fit_forest(train_df, horizon, settings), "buy_prob"
        ).select(
            "id",
            "symbol",
            "trade_date",
            F.lit(horizon.name).alias("horizon"),
            F.lit(n_train).cast("bigint").alias("n_train"),
            F.lit(last_outcome_date).cast("date").alias("last_outcome_date"),
            "buy_prob",
        )

    periods = [Period.year(year) for year in years or [evaluation_period.first.year]]
    yearly_scores = run_concurrently(
        panel.sparkSession,
        (partial(score_year, h, year) for year in periods for h in HORIZONS),
    )
    return union_all(yearly_scores)


def compare_periods(
    panel: DataFrame,
    forests: Forests,
    periods: Mapping[str, Period],
    scores_path: str,
    buy_fraction: float = BUY_FRACTION,
) -> DataFrame:
    """Compare ``stored_<horizon>`` and fresh probabilities by AUC and buy-bucket excess return, per period and horizon.

    Both are evaluated on the same rows: those with complete features, a stored probability and a known
    outcome. The fresh probabilities of all rows are written to ``scores_path``.
    """

    def compute_excess_return(horizon: Horizon) -> Column:
        is_eligible = is_complete(horizon) & F.col(horizon.column("stored")).isNotNull()
        stock_return, benchmark_return = (
            F.col(horizon.column(prefix))
            for prefix in ("forward_return", "spy_forward_return")
        )
        return F.when(is_eligible, stock_return - benchmark_return)

    prefixes = ("buy_prob_ml", "stored", "outperformed", "excess")
    group_keys = ["period", "horizon", "origin"]
    scored_df = forests.score(panel).withColumns(
        horizon_columns("excess", compute_excess_return)
    )
    scored_df = scored_df.select(
        "id",
        "trade_date",
        *(horizon.column(prefix) for prefix in prefixes for horizon in HORIZONS),
    )
    predictions = _stack_encoded_predictions(
        materialize(scored_df, scores_path), list(periods.values())
    )
    cutoffs = quantiles(
        predictions, group_keys, "probability", {"buy_cut": 1 - buy_fraction}
    ).drop("n")
    buy_signals = lookup_join(predictions, cutoffs, group_keys).where(
        F.col("probability") >= F.col("buy_cut")
    )
    buy_returns = buy_signals.groupBy(*group_keys).agg(
        F.avg("excess").alias("buy_excess")
    )
    metric_exprs = {
        f"{origin}_{metric}": F.max(
            F.when(F.col("origin") == origin_index, F.col(metric))
        )
        for origin_index, origin in enumerate(_SCORE_PREFIX_BY_ORIGIN)
        for metric in ("auc", "buy_excess")
    }
    agg_exprs = {"n": F.max("n"), "n_positive": F.max("n_positive"), **metric_exprs}
    metrics_by_origin = classification_metrics(predictions, group_keys).join(
        buy_returns, group_keys
    )
    report = metrics_by_origin.groupBy("period", "horizon").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    names_by_key = {
        "period": list(periods),
        "horizon": [horizon.name for horizon in HORIZONS],
    }
    report = report.withColumns(
        {key: F.lit(names)[F.col(key)] for key, names in names_by_key.items()}
    )
    return fill_missing_horizons(
        report, ["n", "n_positive"], period=list(periods)
    ).select("period", "horizon", *agg_exprs)


def _stack_encoded_predictions(
    scored_df: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Unpivot the scores to one row per evaluated bar, ``period``, ``horizon`` and ``origin``.

    The three keys are integer-encoded because several passes group by them and strings are slower to compare.
    """
    prediction_structs = (
        F.struct(
            F.lit(horizon_index).alias("horizon"),
            F.lit(origin_index).alias("origin"),
            F.col(horizon.column(prefix)).alias("probability"),
            F.col(horizon.column("outperformed")).alias("label"),
            F.col(horizon.column("excess")).alias("excess"),
        )
        for horizon_index, horizon in enumerate(HORIZONS)
        for origin_index, prefix in enumerate(_SCORE_PREFIX_BY_ORIGIN.values())
    )
    period_flags = F.posexplode(
        F.array(*(period.holds() for period in periods)).cast("array<boolean>")
    )
    in_period_df = scored_df.select(
        "*", period_flags.alias("period", "is_inside")
    ).where("is_inside")
    return in_period_df.select(
        "period", F.inline(F.array(*prediction_structs))
    ).dropna()
