"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

The features are lexicon densities, the proximity of lexicon terms to "you", and the rates of uppercase
letters, punctuation and obfuscated words. Apart from a few seed words, the lexicon is learned from the
labelled data, so it covers the same languages. Training features use out-of-fold lexicons to match how
unseen documents are scored. One fold is held out from tree training for calibration.

Scores depend only on the text, and null text is treated as empty. Every row is scored regardless of its
ID. Labels other than 0 and 1 are ignored, and an ID with conflicting labels counts as toxic. If the labels
contain only one class, every score equals that class; with no labels, every score is 0. Existing columns
with the same names as the output columns are overwritten.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.kernels import toxic_signals
from candlemill.llm.kernels.texts import map_texts, iter_text_batches
from candlemill.scratch import cached, materialize, scratch_scope

NUM_FOLDS = 5
CALIBRATION_FOLD = 0
ROWS_PER_TRAINING_TASK = 10_000
# A term's weight is the fraction of its documents that are toxic, smoothed by this pseudocount of clean documents.
PRIOR_CLEAN_DOCUMENTS = 2
MIN_TERM_WEIGHT = 0.5
# A term explains a toxic text if its weight is at least this fraction of the highest term weight in that text.
MIN_EXPLAINED_FRACTION = 0.85
MIN_EXPLAINED_TEXTS = 2


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training on at most ``max_labelled_rows`` hash-sampled labelled IDs and ``max_terms`` terms."""

    max_labelled_rows: int = 50_000
    max_terms: int = 20_000
    n_trees: int = 20
    max_depth: int = 3
    step_size: float = 0.3
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, tree ensemble and calibration model. If ``trees`` is None, every text scores ``constant``."""

    lexicon: Mapping[str, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    constant: float = 0.0


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Sample examples (``text``, ``label``, ``family``, ``fold``), keeping one per near-duplicate family and label.

    Without deduplication, a document labelled many times would add all of its words to the lexicon.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").try_cast("double").alias("label")
    ).where(F.col("label").isin(0, 1))
    limit = settings.max_labelled_rows
    candidates = valid_labels.where(
        F.pmod(
            F.xxhash64(F.lit(settings.seed), "doc_id"),
            F.lit(max(valid_labels.count(), limit)),
        )
        < limit
    )
    sample = (
        candidates.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.hash("doc_id"), "doc_id")
        .limit(limit)
    )

    def compute_family_ids(texts: list[str]) -> pa.Array:
        return pa.array(map(toxic_signals.family, texts), pa.int64())

    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    dedup_window = Window.partitionBy("family", "label").orderBy(F.xxhash64("text"))
    return (
        labelled.select(
            "text",
            "label",
            map_texts(F.col("text"), compute_family_ids, "long").alias("family"),
        )
        .withColumn("turn", F.row_number().over(dedup_window))
        .where(F.col("turn") == 1)
        .select(
            "text",
            "label",
            "family",
            F.pmod(F.hash("family"), F.lit(NUM_FOLDS)).alias("fold"),
        )
    )


def _learn_lexicons(
    examples: DataFrame, settings: TrainingSettings
) -> list[dict[str, float]]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon learned from all examples.

    Long texts share rare words by chance, so a term is kept only if it explains enough toxic texts.
    Terms that always co-occur with a much higher-weighted term are excluded.
    """

    def extract_terms(texts: list[str]) -> pa.Array:
        return pa.array(map(toxic_signals.terms, texts), pa.list_(pa.string()))

    def out_of_fold_weight(fold: int) -> Column:
        in_other_fold = F.col("fold") != fold
        return F.count_if(in_other_fold & (F.col("label") == 1)) / (
            F.count_if(in_other_fold) + PRIOR_CLEAN_DOCUMENTS
        )

    # If most examples are toxic, common words get high weights too, so require a weight well above the base rate.
    min_weight = max(
        MIN_TERM_WEIGHT, (examples.agg(F.avg("label")).first()[0] or 0) ** 0.5
    )
    terms = map_texts(F.col("text"), extract_terms, "array<string>")
    # A seed word already explains a toxic label, so do not attribute the label to the text's other terms.
    is_explained_by_seed = (F.col("label") == 1) & F.arrays_overlap(
        "terms", F.lit(sorted(toxic_signals.SEED_LEXICON))
    )

    def explode_terms(df: DataFrame) -> DataFrame:
        unexplained = df.withColumn("terms", terms).where(~is_explained_by_seed)
        return unexplained.select(
            "label", "family", "fold", F.explode("terms").alias("term")
        )

    candidates = (
        explode_terms(examples)
        .groupBy("term")
        .agg(
            F.array(*map(out_of_fold_weight, range(NUM_FOLDS + 1))).alias("weights"),
            F.sum("label").alias("n_toxic"),
        )
        .where(F.array_max("weights") >= min_weight)
        .orderBy(F.desc("n_toxic"), "term")
        .limit(settings.max_terms)
        .select("term", F.posexplode("weights").alias("left_out", "weight"))
        .where(F.col("weight") >= min_weight)
    )
    selected_terms = (
        explode_terms(examples.where(F.col("label") == 1))
        .join(F.broadcast(candidates), "term")
        .where(F.col("fold") != F.col("left_out"))
        .withColumn(
            "heaviest", F.max("weight").over(Window.partitionBy("family", "left_out"))
        )
        .where(F.col("weight") >= MIN_EXPLAINED_FRACTION * F.col("heaviest"))
        .groupBy("left_out", "term", "weight")
        .count()
        .where(F.col("count") >= MIN_EXPLAINED_TEXTS)
        .collect()
    )
    return [
        {row.term: row.weight for row in selected_terms if row.left_out == fold}
        for fold in range(NUM_FOLDS + 1)
    ]


def _out_of_fold_features(
    examples: DataFrame, weights_by_fold: list[dict[str, float]]
) -> DataFrame:
    lexicons = list(map(toxic_signals.Lexicon, weights_by_fold))

    @F.arrow_udf("array<double>")
    def extract_features(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, folds in batches:
            row_lexicons = (lexicons[fold] for fold in folds.to_pylist())
            values = map(
                toxic_signals.features,
                chain.from_iterable(iter_text_batches([texts])),
                row_lexicons,
            )
            yield pa.array(values, pa.list_(pa.float64()))

    text_bytes = F.col("text").cast("string").cast("binary")
    return examples.select(
        "label",
        "family",
        "fold",
        extract_features(text_bytes, "fold").alias("features"),
    )


def _with_tree_score(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).withColumn(
        "tree_score", vector_to_array("probability")[1]
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train a toxicity model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label."""
    spark = documents.sparkSession
    with scratch_scope(spark):
        examples = materialize(_build_training_examples(documents, labels, settings))
        is_training_row = F.col("fold") != CALIBRATION_FOLD
        n_examples, toxic_rate, n_classes = examples.agg(
            F.count("*"),
            F.avg("label"),
            F.count_distinct(F.when(is_training_row, F.col("label"))),
        ).first()
        if n_classes < 2:
            return ToxicityModel({}, constant=toxic_rate or 0.0)

        lexicons = _learn_lexicons(examples, settings)
        # Tree training is sensitive to row order, so make the order independent of the input file layout.
        n_partitions = 1 + n_examples // ROWS_PER_TRAINING_TASK
        partitioned = _out_of_fold_features(examples, lexicons).repartitionById(
            n_partitions, F.hash("family", "label")
        )
        sorted_df = partitioned.sortWithinPartitions("family", "label").withColumn(
            "features", array_to_vector("features")
        )
        with cached(sorted_df) as features_df:
            trees = GBTClassifier(
                maxIter=settings.n_trees,
                maxDepth=settings.max_depth,
                stepSize=settings.step_size,
                minInstancesPerNode=1 + n_examples // 1000,
                seed=settings.seed,
            ).fit(features_df.where(is_training_row))
            holdout = _with_tree_score(
                features_df.where(~is_training_row), trees
            ).select("tree_score", "label")
            # Anchor points at (0, 0) and (1, 1) make the calibration cover the full range even if its fold is small.
            anchors = spark.range(2, numPartitions=1).select(
                *[F.col("id").cast("double")] * 2
            )
            calibration = IsotonicRegression(
                featuresCol="tree_score", predictionCol="score"
            ).fit(holdout.union(anchors))
        return ToxicityModel(lexicons[-1], trees, calibration)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability that ``text`` is toxic) and ``predicted`` (1 if ``score >= 0.5``, else 0)."""
    lexicon = toxic_signals.Lexicon(model.lexicon)

    def extract_features(texts: list[str]) -> pa.Array:
        return pa.array(
            [toxic_signals.features(text, lexicon) for text in texts],
            pa.list_(pa.float64()),
        )

    rows = documents.select(F.struct("*").alias("row"))
    if model.trees is None:
        scored = rows.withColumn("score", F.lit(model.constant))
    else:
        feature_vector = array_to_vector(
            map_texts(F.col("row.text"), extract_features, "array<double>")
        )
        scored = model.calibration.transform(
            _with_tree_score(rows.withColumn("features", feature_vector), model.trees)
        )
    row = (
        F.col("row")
        .withField("score", F.col("score"))
        .withField("predicted", (F.col("score") >= 0.5).cast("int"))
    )
    return scored.select(row.alias("row")).select("row.*")
