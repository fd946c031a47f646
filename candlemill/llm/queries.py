"""Corpus queries that run each operator with production settings on a full table from a data directory.

The ``sql`` directory contains DuckDB reference implementations of some queries. The tests compare the results.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import (
    archive,
    bpe,
    extraction,
    licenses,
    line_dedup,
    mixing,
    neighbours,
    quality,
    simhash,
    toxicity,
)
from candlemill.llm.tables import repartition_for_parallelism, read
from candlemill.scratch import new_shared_path

HOLDOUT_MODULUS = 5
QUERY_SAMPLE_MODULUS = 20


def get_sql(name: str) -> str:
    """Return the reference SQL for the named query."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    pages = repartition_for_parallelism(read(spark, data_dir, "pages"))
    return extraction.extract_main_text(pages).select(
        "page_id", "url", "text", "n_chars"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences in each document. The ``base`` columns cover only the four plain licence mentions."""
    scanned = licenses.scan_licenses(
        repartition_for_parallelism(read(spark, data_dir, "documents"))
    )
    mentions = F.col("mentions")
    return scanned.withColumn(
        "mentions", F.filter("matches", lambda match: match["mention"])
    ).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["start"]).alias("first_word"),
        F.array_max(mentions["start"]).alias("last_word"),
        licenses.format_labels(mentions).alias("base_labels"),
        licenses.format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each page as a WARC record, restore the records and return their capture metadata."""
    path = new_shared_path(spark, "archive")
    archive.archive_pages(read(spark, data_dir, "pages"), path)
    captures = archive.list_captures(archive.restore_records(spark, path))
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity using a model trained without the 20% holdout set."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(
        documents, read(spark, data_dir, "labels").where(~_is_held_out())
    )
    scored = toxicity.score_toxicity(repartition_for_parallelism(documents), model)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any three-line spans that appear earlier in the corpus."""
    cleaned = line_dedup.remove_duplicate_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "text",
        "n_removed_lines",
        F.size("removed_spans").cast("long").alias("n_spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against the thresholds for its language and source."""
    return quality.evaluate_quality(
        repartition_for_parallelism(read(spark, data_dir, "documents"))
    ).drop("n_lines")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        repartition_for_parallelism(read(spark, data_dir, "documents"))
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours in the full table for every 20th embedding."""
    embeddings = read(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_SAMPLE_MODULUS == 0)
    return neighbours.find_neighbours(neighbours.build_index(embeddings), queries)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through the tokenizer and return digests of its token IDs and decoded text."""
    documents = repartition_for_parallelism(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return bpe.round_trip(documents, bpe.load_vocabulary()).select(
        "doc_id", *bpe.digest_columns()
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one epoch of documents in random order, weighting each source by the square root of its size."""
    return mixing.mix_sources(read(spark, data_dir, "documents"))


ALL = (
    page_texts,
    license_report,
    archived_captures,
    toxicity_scores,
    deduplicated_lines,
    quality_verdicts,
    near_duplicates,
    nearest_embeddings,
    token_digests,
    mixed_documents,
)
