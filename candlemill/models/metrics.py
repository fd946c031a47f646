"""Exact evaluation metrics for predictions with a ``probability`` and a binary ``label`` (0 or 1)."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.config import BENCHMARK, BUY_THRESHOLD, CLASSIFICATION_THRESHOLD
from candlemill.functions.signals import probability_bin_index
from candlemill.kernels import tallies
from candlemill.operators.groups import compute_group_sizes, estimate_num_partitions
from candlemill.operators.quantiles import probability_bin
from candlemill.operators.ranking import running_totals
from candlemill.operators.returns import build_labels, outcome_is_known
from candlemill.operators.shape import stack_horizons, fill_missing_horizons
from candlemill.scratch import materialize

CALIBRATION_BINS = 10
SWEEP_STEPS = 20


def stored_predictions(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return the stored probabilities that have known outcomes, one row per bar and horizon."""
    labelled = build_labels(bars, ["buy_prob_ml"], benchmark=benchmark)
    labelled = labelled.withColumnsRenamed(
        {"buy_prob_ml": "probability", "outperformed": "label"}
    )
    return labelled.where(F.col("probability").isNotNull() & outcome_is_known())


def label_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct probability."""
    return predictions.groupBy(*keys, "probability").agg(
        F.sum("label").alias("positives"), F.sum(1 - F.col("label")).alias("negatives")
    )


def classification_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``n_positive``, ``avg_probability``, ``accuracy``, ``brier`` and ``auc`` per group.

    ROC AUC is the fraction of positive-negative pairs that are ranked correctly. To avoid enumerating
    pairs or sorting an entire group, the negatives ranked below each positive are counted within its
    probability bin (``cell``) and added to the negatives in all lower bins.
    """
    p = F.col("probability")
    positives = F.col("positives")
    negatives = F.col("negatives")
    binned = predictions.select(
        *keys, probability_bin(p).alias("cell"), "probability", "label"
    )
    bin_sums = _cell_sums(binned, [*keys, "cell"])
    lower_bin_negatives = (
        F.sum(negatives).over(Window.partitionBy(*keys).orderBy("cell")) - negatives
    )
    bin_sums = bin_sums.withColumn(
        "ordered",
        F.col("ordered_within") + positives * lower_bin_negatives.cast("double"),
    )
    n = F.sum(positives + negatives)
    return bin_sums.groupBy(*keys).agg(
        n.alias("n"),
        F.sum(positives).alias("n_positive"),
        (F.sum(p) / n).alias("avg_probability"),
        (F.sum("right") / n).alias("accuracy"),
        (F.sum("squared_error") / n).alias("brier"),
        F.try_divide(
            F.sum("ordered"), F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
    )


def _cell_sums(predictions: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the metrics' partial sums per bin. Only bins too large for one task are shuffled as unpacked rows."""

    def apply_kernel(df: DataFrame, kernel: Callable, value_ddl: str) -> DataFrame:
        schema = StructType(
            [*predictions.select(*keys).schema, *StructType.fromDDL(value_ddl)]
        )
        return df.mapInArrow(partial(kernel, keys=keys), schema.toNullable())

    def aggregate_small_bins(small_bins: DataFrame) -> DataFrame:
        grouped = small_bins.repartition(
            estimate_num_partitions(small_bins.sparkSession, bin_sizes.n_rows), *keys
        ).groupBy(*keys)
        bin_tallies = grouped.agg(F.collect_list("tally").alias("tallies"))
        return apply_kernel(
            bin_tallies,
            partial(tallies.add_up, threshold=CLASSIFICATION_THRESHOLD),
            tallies.SUM_SCHEMA,
        )

    def aggregate_skewed_bins(skewed_bins: DataFrame) -> DataFrame:
        p = F.col("probability")
        positives = F.col("positives")
        negatives = F.col("negatives")
        totals = F.sum(positives).alias("positives"), F.sum(negatives).alias(
            "negatives"
        )
        counts = materialize(
            apply_kernel(skewed_bins, tallies.unpack, tallies.COUNT_SCHEMA)
            .groupBy(*keys, p)
            .agg(*totals)
        )
        counts = running_totals(
            counts, keys, ["probability"], {"negatives_so_far": negatives}
        )
        return counts.groupBy(*keys).agg(
            *totals,
            F.sum((positives + negatives) * p).alias("probability"),
            F.sum(
                F.when(p >= CLASSIFICATION_THRESHOLD, positives).otherwise(negatives)
            ).alias("right"),
            F.sum(positives * (1 - p) * (1 - p) + negatives * p * p).alias(
                "squared_error"
            ),
            F.sum(positives * (F.col("negatives_so_far") - negatives / 2)).alias(
                "ordered_within"
            ),
        )

    packed = materialize(apply_kernel(predictions, tallies.pack, "tally binary"))
    bin_sizes = compute_group_sizes(
        packed,
        keys,
        spillable=True,
        weight=F.expr(f"length(tally) div {tallies.ENTRY_BYTES}"),
    )
    return bin_sizes.route(packed, aggregate_small_bins, aggregate_skewed_bins)


def calibration_bins(predictions: DataFrame) -> DataFrame:
    """Compare the mean predicted probability with the observed hit rate in ten equal-width bins per horizon."""
    bin_index = probability_bin_index(F.col("probability"), CALIBRATION_BINS)
    return predictions.groupBy("horizon", bin_index.alias("band")).agg(
        F.count("*").alias("n"),
        F.avg("probability").alias("avg_probability"),
        F.avg("label").alias("hit_rate"),
    )


def threshold_sweep(predictions: DataFrame) -> DataFrame:
    """Compute the selection count, hit rate, recall and average return per horizon and buy threshold.

    Rows are aggregated once by the highest threshold they meet, then summed cumulatively across thresholds.
    """
    step_totals = predictions.groupBy(
        "horizon",
        probability_bin_index(F.col("probability"), SWEEP_STEPS).alias("step"),
    ).agg(
        F.count("*").alias("n"),
        F.sum("label").alias("hits"),
        F.sum("forward_return").alias("gain"),
    )
    horizon_window = Window.partitionBy("horizon")

    def cumulative_sum(column: str) -> Column:
        return F.sum(column).over(horizon_window.orderBy(F.desc("step")))

    sweep = fill_missing_horizons(
        step_totals, ["n", "hits"], step=range(SWEEP_STEPS)
    ).select(
        "horizon",
        (F.col("step") * (100 // SWEEP_STEPS)).alias("threshold_pct"),
        cumulative_sum("n").alias("n_selected"),
        F.try_divide(cumulative_sum("hits"), cumulative_sum("n")).alias("hit_rate"),
        F.try_divide(cumulative_sum("hits"), F.sum("hits").over(horizon_window)).alias(
            "recall"
        ),
        F.try_divide(cumulative_sum("gain"), cumulative_sum("n")).alias("avg_return"),
    )
    return sweep.where(F.col("threshold_pct") > 0)


def monthly_score_gaps(
    scores: DataFrame, threshold: float = BUY_THRESHOLD
) -> DataFrame:
    """Compare the ``stored_`` probabilities with the recomputed ``buy_prob_ml_`` probabilities per horizon and month."""
    stored = F.col("stored")
    recomputed = F.col("buy_prob_ml")
    return (
        stack_horizons(
            scores.withColumn("month_start", F.trunc("trade_date", "month")),
            "stored",
            "buy_prob_ml",
        )
        .where(stored.isNotNull() & recomputed.isNotNull())
        .groupBy("horizon", "month_start")
        .agg(
            F.count("*").alias("n"),
            F.avg(stored).alias("avg_stored"),
            F.avg(recomputed).alias("avg_fresh"),
            F.avg(F.abs(stored - recomputed)).alias("avg_gap"),
            F.count_if((stored >= threshold) != (recomputed >= threshold)).alias(
                "n_flipped"
            ),
        )
    )
