"""Pipeline that builds a shuffled, tokenized training corpus from raw documents.

Each stage takes a Spark session, the previous stage's output, and the data directory. Every stage
except the last preserves the ``documents`` schema and is materialized to shared storage before
the next stage reads it, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import bpe, line_dedup, mixing, quality, simhash
from candlemill.llm.tables import repartition_for_parallelism, read
from candlemill.scratch import materialize, new_scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source."""
    return quality.filter_by_quality(repartition_for_parallelism(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and drop documents left empty."""
    return line_dedup.deduplicate_lines_and_filter(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return simhash.remove_near_duplicates(
        docs, simhash.SimHashSettings(shingle_words=3, max_distance=3)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target proportion and shuffle the documents globally."""
    return mixing.mix_sources(docs, with_draws=False)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, their digests, and whether they decode to the original text."""
    round_trips = F.col("decoded") == F.coalesce("text", F.lit(""))
    encoded_df = bpe.round_trip(docs, bpe.load_vocabulary())
    return encoded_df.select(
        "doc_id",
        *bpe.digest_columns(),
        round_trips.alias("round_trips"),
        "lang",
        "source",
        "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_tokens", tokenize),
]


def _materialize_stages(spark: SparkSession, sf_dir: str, n_stages: int) -> DataFrame:
    """Run the first ``n_stages`` stages and materialize the output, then clean up intermediate results."""
    if not n_stages:
        return read(spark, sf_dir, "documents")
    (_, stage), path = STAGES[n_stages - 1], new_scratch_path(spark)
    with scratch_scope(spark):
        return materialize(
            stage(spark, _materialize_stages(spark, sf_dir, n_stages - 1), sf_dir), path
        )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``."""
    _, last_stage = STAGES[-1]
    return last_stage(
        spark, _materialize_stages(spark, sf_dir, len(STAGES) - 1), sf_dir
    )
