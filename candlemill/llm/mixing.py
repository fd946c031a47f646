"""Source mixing to target weights using Poisson resampling. Everything runs in the JVM.

A source's sampling rate is its target size divided by its current size. Each document's copy count is
drawn from a Poisson distribution with that mean, so every source matches its weight in expectation.
Sampling is hash-based and deterministic: task retries or a different input partitioning produce the
same rows in the same order.

Sizes are measured in characters; null or empty text counts as one. A null source is treated as a
separate source. Rows with the same id and text get the same draw. Empty input produces an empty result.
Added columns overwrite existing columns of the same name, and all others are passed through.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.columns import group_key, text_or_empty, hash_to_unit_interval
from candlemill.llm.skew import lookup_join, shuffle_partitions
from candlemill.scratch import materialize

CHARACTERS_PER_PARTITION = 256_000_000
COPIES_PER_BLOCK = 100


@dataclass(frozen=True)
class MixSettings:
    """Target source proportions for an output corpus of ``epochs`` times the input size.

    ``weights`` are relative. Unlisted sources are dropped, and the weight of a source with no documents
    is redistributed to the others. If ``weights`` is omitted, each source is weighted by its size raised
    to ``exponent``: 1 keeps the current proportions and 0 weights all sources equally.
    """

    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.5
    epochs: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        if not all(
            0 <= value < math.inf
            for value in (self.epochs, *(self.weights or {}).values())
        ):
            raise ValueError("Epochs and weights must be finite and not negative")

    def weight(self, source: Column, size: Column) -> Column:
        """Return the relative weight of a source."""
        if self.weights is None:
            return F.pow(size, self.exponent)
        weight_exprs = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in self.weights.items()
        )
        return F.coalesce(*weight_exprs, F.lit(0.0))


def compute_sampling_rates(
    documents: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return ``n_documents``, ``size``, ``target_share`` and ``rate`` (mean copies per document) per ``source``."""
    size = F.greatest(F.length(text_or_empty(F.col("text"))), F.lit(1))
    sizes_df = documents.groupBy("source").agg(
        F.count("*").alias("n_documents"), F.sum(size).alias("size")
    )
    sources_df = materialize(sizes_df).withColumn(
        "weight", settings.weight(F.col("source"), F.col("size"))
    )
    total_size, total_weight = sources_df.agg(F.sum("size"), F.sum("weight")).first()
    target_share = F.col("weight") / (total_weight or 1.0)
    rate = target_share * (settings.epochs * (total_size or 0)) / F.col("size")
    # Round away floating-point differences caused by the summation order of the weights.
    return sources_df.select(
        "source",
        "n_documents",
        "size",
        target_share.alias("target_share"),
        F.round(rate, 9).alias("rate"),
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    The PMF is computed in log space to avoid underflow for large means. The tail probability beyond
    the largest count evaluated is less than 1e-18.
    """

    def make_state(log_pmf: Column, cdf: Column, count: Column) -> Column:
        return F.struct(
            log_pmf.alias("log_mass"), cdf.alias("reached"), count.alias("count")
        )

    def update_state(acc: Column, count: Column) -> Column:
        log_pmf = acc["log_mass"] + F.log(mean / count)
        next_state = make_state(log_pmf, acc["reached"] + F.exp(log_pmf), count)
        return F.when(acc["reached"] > probability, acc).otherwise(next_state)

    counts = F.sequence(F.lit(1), F.ceil(mean + 9 * F.sqrt(mean) + 16))
    return F.aggregate(
        counts, make_state(-mean, F.exp(-mean), F.lit(0).cast("long")), update_state
    )["count"]


def _replicate_rows(df: DataFrame, max_rate: float, n_partitions: int) -> DataFrame:
    """Replicate each row ``n_copies`` times, numbering the copies in ``copy_no``.

    A small source with a large weight would cause skew, as the few tasks that read it would generate
    all its copies. Its documents are first exploded to one row per block of copies and repartitioned.
    """

    def explode_range(start: Column, end: Column, step: int = 1) -> Column:
        return F.explode(F.when(start <= end, F.sequence(start, end, F.lit(step))))

    n_copies = F.col("n_copies")
    block_start = F.col("copy_no")
    is_high_rate = F.col("rate") > COPIES_PER_BLOCK
    low_rate_df = df.where(~is_high_rate).withColumn(
        "copy_no", explode_range(F.lit(1), n_copies)
    )
    if max_rate <= COPIES_PER_BLOCK:
        return low_rate_df
    blocks_df = df.where(is_high_rate).withColumn(
        "copy_no", explode_range(F.lit(1), n_copies, COPIES_PER_BLOCK)
    )
    copy_numbers = explode_range(
        block_start, F.least(block_start + COPIES_PER_BLOCK - 1, n_copies)
    )
    return low_rate_df.union(
        blocks_df.repartition(n_partitions, "draw", "copy_no").withColumn(
            "copy_no", copy_numbers
        )
    )


def _resample_and_shuffle(documents: DataFrame, settings: MixSettings) -> DataFrame:
    rates_df = compute_sampling_rates(documents, settings)
    hashed_df = documents.select(
        F.struct("*").alias("row"),
        group_key(F.col("source")).alias("group"),
        F.xxhash64(F.lit(settings.seed), "doc_id", "text").alias("draw"),
    )
    joined_df = lookup_join(
        hashed_df,
        rates_df.select(group_key(F.col("source")).alias("group"), "rate"),
        "group",
        F.col("draw"),
    )
    copy_counts_df = joined_df.withColumn(
        "n_copies",
        poisson_quantile(hash_to_unit_interval(F.col("draw")), F.col("rate")),
    )

    expected_size, max_rate = (
        rates_df.agg(F.sum(F.col("size") * F.col("rate")), F.max("rate"))
        .fillna(0)
        .first()
    )
    n_partitions = max(
        shuffle_partitions(documents.sparkSession),
        math.ceil(expected_size / CHARACTERS_PER_PARTITION),
    )
    copies_df = _replicate_rows(copy_counts_df, max_rate, n_partitions).withColumn(
        "shuffle_key", hash_to_unit_interval(F.xxhash64("draw", "copy_no"))
    )
    # Uniform keys make equal-width ranges balanced. A global sort would reread the text to sample range boundaries.
    return copies_df.repartitionById(
        n_partitions, (F.col("shuffle_key") * n_partitions).cast("int")
    ).sortWithinPartitions("shuffle_key")


def mix_sources(
    documents: DataFrame, settings: MixSettings = MixSettings(), with_draws: bool = True
) -> DataFrame:
    """Resample documents to the target source weights and return them in a global pseudorandom order.

    ``with_draws`` adds the source's ``rate``, the document's ``n_copies``, the one-based ``copy_no``
    and the ``shuffle_key``, which orders rows across and within partitions.
    """
    row = F.col("row")
    for name in ("rate", "n_copies", "copy_no", "shuffle_key") if with_draws else ():
        row = row.withField(name, F.col(name))
    return (
        _resample_and_shuffle(documents, settings)
        .select(row.alias("row"))
        .select("row.*")
    )
