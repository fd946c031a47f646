"""Quality filtering with adaptive thresholds per language and source. Everything runs in the JVM.

Metrics are computed per document. For documents that pass the base rules, they are aggregated into
mergeable quantile sketches by language and source. Each group's outlier bounds (Tukey fences) are
derived from its quartiles and joined back to the documents.

Null text has no words and fails the base rules. A null language or source forms its own group. Each
row is evaluated and counted independently, regardless of its id. Bounds are inclusive. Empty input
produces an empty result, and extra columns are never read.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.columns import (
    group_key,
    index_range,
    let,
    ratio_or_zero,
    text_or_empty,
)
from candlemill.llm.skew import lookup_join
from candlemill.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Keeps the rank error of the quartiles within about 0.1%.
SKETCH_SIZE = 2048


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts, checked for high outliers and, if ``two_sided``, for low outliers too.

    ``min_spread`` is a floor on the interquartile range (IQR), so that a group of nearly identical
    documents does not reject every slight deviation.
    """

    name: str
    part: str
    whole: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio rounded to two decimals, so that sketch results do not depend on merge order."""
        return F.round(ratio_or_zero(F.col(self.part), F.col(self.whole)), 2)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. Outlier bounds lie ``fence_width`` IQRs beyond the quartiles.

    A group with fewer than ``min_group_size`` documents passing the base rules falls back to the bounds
    of its language, or to the corpus-wide bounds if the language also has too few.
    """

    signals: tuple[QualitySignal, ...] = (
        QualitySignal("symbols_per_word", "n_symbols", "n_words", min_spread=0.04),
        QualitySignal("dup_line_share", "n_dup_lines", "n_lines", min_spread=0.17),
        QualitySignal(
            "repeat_word_share", "n_repeat_words", "n_words", min_spread=0.15
        ),
        QualitySignal(
            "mean_word_length", "word_chars", "n_words", min_spread=0.6, two_sided=True
        ),
    )
    fence_width: float = 3.0
    min_group_size: int = 100


def _items_with_duplicate_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must also order them by key."""

    def find_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), find_duplicates)


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Each trigram's hash (high bits) and position (low bits) are packed into a long and sorted to find
    candidates cheaply. The few candidates are then compared by text, so hash collisions do not affect
    the result.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    packed_hashes = F.transform(
        index_range(F.size(words) - 2),
        lambda start: F.shiftleft(F.xxhash64(*get_trigram(start)), 32).bitwiseOR(start),
    )
    candidates = F.transform(
        _items_with_duplicate_key(
            packed_hashes, lambda packed: F.shiftright(packed, 32)
        ),
        unpack_trigram,
    )
    starts = _items_with_duplicate_key(
        candidates, lambda candidate: candidate["words"]
    )["start"]
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
            )
        )
    )


def text_counts(text: Column) -> Column:
    """Return a struct of the ``COUNT_COLUMNS`` metrics for the full text. Blank lines are not counted."""
    text = text_or_empty(text)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != ""
    )

    def compute_counts(words: Column, lines: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeat_words(words),
            F.size(lines),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(COUNT_COLUMNS, values)
            )
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: compute_counts(words, lines)),
    )


def _select_text_counts(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    # The inline generator blocks predicate pushdown, which would recompute the counts in downstream filters.
    return documents.select(
        passthrough_col, "lang", "source", F.inline(F.array(text_counts(F.col("text"))))
    )


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the ``COUNT_COLUMNS`` for each document."""
    return _select_text_counts(documents, F.col("doc_id"))


def _base_failure_reason() -> Column:
    is_too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return F.when(F.col("n_words") < MIN_WORDS, "too_short").when(
        is_too_repetitive, "too_repetitive"
    )


def _aggregate_iqr_bounds(rules: QualityRules) -> Column:
    """Build an aggregate expression that merges sketches and computes ``(low, high)`` bounds for each signal."""

    def compute_bounds(signal: QualitySignal) -> Column:
        merged_sketch = F.kll_merge_agg_double(signal.name, SKETCH_SIZE)
        q1, q3 = (
            F.kll_sketch_get_quantile_double(merged_sketch, F.lit(rank))
            for rank in (0.25, 0.75)
        )
        margin = rules.fence_width * F.greatest(q3 - q1, F.lit(signal.min_spread))
        lower_bound = F.round(q1 - margin, 6) if signal.two_sided else F.lit(0.0)
        return F.struct(
            lower_bound.alias("low"), F.round(q3 + margin, 6).alias("high")
        ).alias(signal.name)

    return F.struct(*map(compute_bounds, rules.signals))


def fit_thresholds(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit outlier bounds for each group with at least one document that passes the base rules.

    The result has ``lang``, ``source``, ``n_documents`` and ``fences``. Only sketches are shuffled,
    one set per group and task, so large groups do not cause skew.
    """
    sketches_df = (
        metrics_df.where(_base_failure_reason().isNull())
        .groupBy("lang", "source")
        .agg(
            F.count("*").alias("size"),
            *(
                F.kll_sketch_agg_double(signal.value(), SKETCH_SIZE).alias(signal.name)
                for signal in rules.signals
            ),
        )
    )
    rollup_df = materialize(
        sketches_df.rollup("lang", "source").agg(
            F.grouping_id().alias("level"),
            F.sum("size").alias("n_documents"),
            _aggregate_iqr_bounds(rules).alias("fences"),
        )
    ).withColumn("language", group_key(F.col("lang")))
    groups_df, languages_df, corpus_df = (
        rollup_df.where(F.col("level") == level) for level in (0b00, 0b01, 0b11)
    )
    reliable_bounds = F.when(
        F.col("n_documents") >= rules.min_group_size, F.col("fences")
    )

    corpus_bounds_json = corpus_df.agg(F.to_json(F.first("fences"))).first()[0]
    corpus_bounds = F.from_json(
        F.lit(corpus_bounds_json).cast("string"), rollup_df.schema["fences"].dataType
    )
    fallbacks_df = languages_df.select(
        "language", F.coalesce(reliable_bounds, corpus_bounds).alias("fallback")
    )
    joined_df = lookup_join(
        groups_df, fallbacks_df, "language", spread_by=F.col("source")
    )
    return joined_df.select(
        "lang",
        "source",
        "n_documents",
        F.coalesce(reliable_bounds, "fallback").alias("fences"),
    )


def _with_rejection_reason(
    metrics_df: DataFrame, thresholds: DataFrame, rules: QualityRules, spread_by: Column
) -> DataFrame:
    """Add ``reason``, the first rule a row fails. Groups without thresholds are checked against the base rules only."""
    join_key = group_key(F.col("lang"), F.col("source")).alias("group")
    joined_df = lookup_join(
        metrics_df.select("*", join_key),
        thresholds.select(join_key, "fences"),
        "group",
        spread_by,
    )

    def flag_outlier(signal: QualitySignal) -> Column:
        bounds = F.col("fences")[signal.name]
        return F.when(
            ~signal.value().between(bounds["low"], bounds["high"]), signal.name
        )

    return joined_df.withColumn(
        "reason", F.coalesce(_base_failure_reason(), *map(flag_outlier, rules.signals))
    )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and the rejection ``reason`` for each row.

    The text is read once and never shuffled.
    """
    metrics_df = materialize(compute_quality_metrics(documents))
    evaluated_df = _with_rejection_reason(
        metrics_df,
        fit_thresholds(metrics_df, rules),
        rules,
        F.struct("doc_id", "word_chars"),
    )
    flag_cols = _base_failure_reason().isNotNull().alias("base_failed"), F.col(
        "reason"
    ).isNull().alias("kept")
    return evaluated_df.select("doc_id", *COUNT_COLUMNS, *flag_cols, "reason")


def filter_by_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    thresholds: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass the quality rules, preserving all columns.

    Without precomputed ``thresholds`` from :func:`fit_thresholds`, metrics are computed twice:
    once to fit the thresholds and once to filter. The extra pass avoids shuffling the text.
    """
    if thresholds is None:
        thresholds = fit_thresholds(compute_quality_metrics(documents), rules)
    metrics_df = _select_text_counts(documents, F.struct("*").alias("document"))
    evaluated_df = _with_rejection_reason(
        metrics_df, thresholds, rules, F.struct("document.doc_id", "document.text")
    )
    return evaluated_df.where(F.col("reason").isNull()).select("document.*")
