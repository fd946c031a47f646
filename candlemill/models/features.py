"""The models' inputs and labels, and reports on how far they can be trusted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.config import (
    BENCHMARK,
    EVALUATION_PERIOD,
    HORIZONS,
    MAX_LABEL_ROWS,
    TRAINING_PERIOD,
    Horizon,
    Period,
)
from candlemill.functions.numbers import all_not_null
from candlemill.operators.bars import get_stocks_with_benchmark
from candlemill.operators.indicators import (
    LOOKBACK,
    NUMERIC_COLUMNS,
    PANEL_INPUTS,
    with_all_indicators,
)
from candlemill.operators.returns import LABEL_PREFIXES, outcome_is_known, with_labels
from candlemill.operators.series import partition_series
from candlemill.operators.shape import (
    build_dimension_grid,
    horizon_columns,
    stack_horizons,
    fill_missing_horizons,
)


def build_labelled_panel(
    bars: DataFrame, *keep: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Every stock bar with all indicators, each horizon's labels and the ``keep`` columns."""
    stocks = get_stocks_with_benchmark(
        bars.select(*dict.fromkeys([*PANEL_INPUTS, *keep])), benchmark
    )
    return with_all_indicators(
        with_labels(partition_series(stocks, before=LOOKBACK, after=MAX_LABEL_ROWS))
    )


def is_complete(horizon: Horizon) -> Column:
    """Whether a row has all of the horizon's model inputs."""
    return all_not_null(*horizon.inputs)


def has_clean_label(horizon: Horizon, period: Period) -> Column:
    """Whether a row's label is no guess, and rests on no price from outside the period."""
    return (
        outcome_is_known(horizon)
        & period.holds()
        & period.holds(horizon.column("outcome_date"))
    )


def count_complete_horizons() -> Column:
    """For how many horizons a row has all model inputs."""
    return sum(is_complete(horizon).cast("int") for horizon in HORIZONS)


def split_name(
    training: Period = TRAINING_PERIOD, evaluation: Period | None = None
) -> Column:
    """``train``, ``eval`` or ``unused``. Without a period of its own, evaluation is everything after training."""
    evaluation = evaluation or Period(training.first)
    return (
        F.when(training.holds(), "train")
        .when(evaluation.holds(), "eval")
        .otherwise("unused")
    )


def training_matrix(
    panel: DataFrame,
    training: Period = TRAINING_PERIOD,
    evaluation: Period | None = None,
) -> DataFrame:
    """One row per bar and horizon with complete inputs: its ``features``, labels and ``split``."""
    flags = horizon_columns("is_complete", is_complete)
    rows = panel.withColumns({**flags, "split": split_name(training, evaluation)})
    rows = stack_horizons(rows, "is_complete", *LABEL_PREFIXES).where("is_complete")
    # Built after the stacking, the vectors are left out of a plan that only counts rows and labels.
    vector = F.coalesce(
        *(F.when(F.col("horizon") == h.name, F.array(*h.inputs)) for h in HORIZONS)
    )
    return rows.select(
        "id",
        "symbol",
        "trade_date",
        "horizon",
        "split",
        vector.alias("features"),
        *LABEL_PREFIXES,
    )


def label_leakage(panel: DataFrame, training: Period = TRAINING_PERIOD) -> DataFrame:
    """Per horizon, the training labels that are guessed, that use later prices, and that are clean."""
    known = outcome_is_known()
    in_time = training.holds("outcome_date")
    report = (
        training_matrix(panel.where(training.holds()), training)
        .groupBy("horizon")
        .agg(
            F.count("*").alias("n_train"),
            F.sum("outperformed").alias("n_positive"),
            F.count_if(~known).alias("n_unknown"),
            F.count_if(known & ~in_time).alias("n_leaking"),
            F.count_if(known & in_time).alias("n_clean"),
            F.avg(F.when(known & in_time, F.col("outperformed"))).alias(
                "clean_positive_rate"
            ),
        )
    )
    return fill_missing_horizons(
        report, ["n_train", "n_positive", "n_unknown", "n_leaking", "n_clean"]
    )


def feature_drift(
    panel: DataFrame,
    training: Period = TRAINING_PERIOD,
    evaluation: Period = EVALUATION_PERIOD,
) -> DataFrame:
    """Per feature, how many training deviations its evaluation mean lies from its training mean."""
    features = ["close_price", "volume", *NUMERIC_COLUMNS]
    split = F.when(training.holds(), "train").when(evaluation.holds(), "eval")
    # Merging partial results can leave a trace of deviation in a constant; that must stay 0.
    summaries = ", ".join(
        f"struct('{name}' AS feature, count({name}) AS n, avg({name}) AS mean, "
        f"stddev_samp({name}) * if(min({name}) < max({name}), 1, 0) AS stddev)"
        for name in features
    )
    by_split = panel.groupBy(split.alias("split")).agg(
        F.expr(f"array({summaries})").alias("summaries")
    )
    side_by_side = (
        by_split.select("split", F.inline("summaries"))
        .groupBy("feature")
        .pivot("split", ["train", "eval"])
        .agg(*(F.max(measure).alias(measure) for measure in ("n", "mean", "stddev")))
    )
    report = build_dimension_grid(panel.sparkSession, feature=features).join(
        side_by_side, "feature", "left"
    )
    drift = F.try_divide(
        F.col("eval_mean") - F.col("train_mean"), F.col("train_stddev")
    )
    return report.fillna(0, ["train_n", "eval_n"]).withColumn("drift", drift)
