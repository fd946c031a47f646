"""A content-addressed archive of WARC records, with payloads deduplicated by SHA-256.

An archive is a directory of Parquet tables. ``heads`` stores each record's exact header bytes and
its payload address. ``payloads`` stores the payload bytes, bucketed by address so that the join that
restores the records shuffles only the headers. ``layout`` stores the bucket count and is written
last as a commit marker: an archive without it is incomplete.

Digests are verified twice. On write, payloads that share an address must be byte-identical.
On read, every payload must hash to its address.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import warc
from candlemill.llm.columns import text_or_empty
from candlemill.llm.skew import (
    salted_lookup_join,
    shuffle_partitions,
    with_group_aggregates,
)
from candlemill.scratch import materialize, scratch_scope

MIN_REVISIT_BYTES = 1000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def address_of(payload: Column) -> Column:
    """Return the payload's content address, its 32-byte SHA-256 digest."""
    return F.unhex(F.sha2(payload, 256))


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, as bucketing requires the catalog. On exit, drop the table but keep its files."""
    name = f"archive_payloads_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _store(heads: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write the ``(head, address)`` rows and their ``payload`` column, deduplicating map-side before the shuffle."""
    spark = heads.sparkSession
    buckets = min(
        shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    by_address = (
        payloads.where(F.length("payload") > 0)
        .groupBy(address_of(F.col("payload")).alias("address"))
        .agg(
            F.count("*").alias("n_copies"),
            F.collect_set(F.col("payload").cast("string")).alias("versions"),
        )
    )
    collision_error = F.raise_error(
        F.concat(F.lit("Different payloads have the digest "), F.hex("address"))
    )
    unique_payload = F.when(
        F.size("versions") == 1, F.col("versions")[0].cast("binary")
    ).otherwise(collision_error)
    writer = by_address.select(
        "address", "n_copies", unique_payload.alias("payload")
    ).write
    with _temp_table_name(spark) as table:
        writer.bucketBy(buckets, "address").saveAsTable(
            table, "parquet", path=f"{path}/payloads", compression="zstd"
        )
    heads.write.parquet(f"{path}/heads", compression="zstd")
    spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(
        f"{path}/layout"
    )


def archive_records(records: DataFrame, path: str) -> None:
    """Archive the binary ``record`` column to the new directory ``path``, skipping null records."""
    parts = warc.split(records.dropna(subset="record"))
    address = F.when(F.length("payload") > 0, address_of(F.col("payload")))
    _store(
        parts.select("head", address.alias("address")), parts.select("payload"), path
    )


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: str = UNKNOWN_DATE,
) -> None:
    """Archive one WARC record per ``(page_id, url, html)`` row to the new directory ``path``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id
    becomes a response record and the others become revisit records that refer to it. Rows tied for the
    largest id are all responses, and null ids sort lowest. Null HTML is treated as an empty payload.
    Empty input produces an empty archive, and extra columns are never read.
    """
    payload = text_or_empty(F.col("html")).cast("binary")
    page_metadata = pages.select(
        "page_id",
        warc.target_uri(F.col("url")).alias("uri"),
        F.length(payload).alias("n_bytes"),
        F.sha1(payload).alias("sha1"),
        address_of(payload).alias("address"),
    )
    record_id = warc.record_id(F.col("page_id"), F.col("uri"), F.col("sha1"))
    with scratch_scope(pages.sparkSession):
        captures = with_group_aggregates(
            materialize(page_metadata.withColumn("record_id", record_id)),
            ["address"],
            [F.max(F.struct("page_id", "record_id")).alias("response")],
            spread_by=F.col("record_id"),
        )
        is_revisit = (F.col("n_bytes") >= min_revisit_bytes) & ~F.col(
            "page_id"
        ).eqNullSafe(F.col("response.page_id"))
        stored_bytes = F.when(is_revisit, 0).otherwise(F.col("n_bytes"))
        header_fields = {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": F.col("record_id"),
            "WARC-Date": F.lit(captured_at),
            "WARC-Target-URI": F.col("uri"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
            "WARC-Profile": F.when(is_revisit, warc.REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, F.col("response.record_id")),
            "Page-ID": F.col("page_id"),
        }
        heads = captures.select(
            warc.build_http_head(header_fields, F.col("n_bytes"), stored_bytes).alias(
                "head"
            ),
            F.when(stored_bytes > 0, F.col("address")).alias("address"),
        )
        _store(heads, pages.select(payload.alias("payload")), path)


def _read_payloads(spark: SparkSession, path: str, buckets: int) -> DataFrame:
    location = f"{path}/payloads".replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} (address BINARY, n_copies BIGINT, payload BINARY) USING parquet "
            f"CLUSTERED BY (address) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table)


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """Restore every ``record`` in an archive byte for byte. A missing or corrupt payload fails the job.

    A payload is hot if its copy count exceeds the average number of records per bucket. To avoid skew, its
    headers are salted and the payload is replicated for each salt; all other payloads stay in their buckets.
    """
    buckets = spark.read.schema("buckets int").parquet(f"{path}/layout").first()[0]
    heads = spark.read.schema("head binary, address binary").parquet(f"{path}/heads")
    payloads = _read_payloads(spark, path, buckets)
    n_salts = F.ceil(F.col("n_copies") / max(1, heads.count() / buckets))
    hot_payloads = payloads.withColumn("n_slices", n_salts).where(F.col("n_slices") > 1)
    # Safe to broadcast: copy counts sum to at most the record count, so there are fewer hot payloads than buckets.
    hot_addresses = F.broadcast(hot_payloads.select("address", "n_slices"))

    heads_with_address = heads.where(F.col("address").isNotNull())
    cold = heads_with_address.join(hot_addresses, "address", "anti").join(
        payloads, "address", "left"
    )
    salted = heads_with_address.join(hot_addresses, "address").withColumn(
        "slice", 1 + F.pmod(F.hash("head"), "n_slices")
    )
    hot = salted.join(
        hot_payloads.withColumn("slice", F.explode(F.sequence(F.lit(1), n_salts))),
        ["address", "slice"],
    )
    integrity_error = F.raise_error(
        F.concat(F.lit("The archive has no intact payload at "), F.hex("address"))
    )
    verified = F.when(
        address_of(F.col("payload")) == F.col("address"), F.col("payload")
    ).otherwise(integrity_error)
    record = warc.assemble_record(F.col("head"), verified).alias("record")
    header_only = heads.where(F.col("address").isNull()).select(
        warc.assemble_record(F.col("head"), F.lit(b""))
    )
    return cold.select(record).union(hot.select(record)).union(header_only)


def list_captures(records: DataFrame) -> DataFrame:
    """Parse capture metadata from each ``record``, resolving revisits to their original records.

    The columns are ``page_id``, the ``payload_bytes`` and SHA-1 ``payload_digest`` of the full
    payload, ``record_type``, ``refers_to`` (a revisit's original page), ``record_id`` and ``url``.
    If a revisit's original is missing from the input, the columns taken from the original are null.
    """
    parsed = warc.split(records).select(
        warc.extract_first_header(F.col("head")).alias("header"), "payload"
    )
    header = F.col("header")
    captures = materialize(
        parsed.select(
            warc.get_header_field(header, "Page-ID").try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            warc.get_header_field(header, "WARC-Type").alias("record_type"),
            warc.get_header_field(header, "WARC-Refers-To").alias("original_id"),
            warc.get_header_field(header, "WARC-Record-ID").alias("record_id"),
            warc.get_header_field(header, "WARC-Target-URI").alias("url"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = captures.where(~is_revisit)
    originals = non_revisits.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    ).dropDuplicates(["original_id"])
    revisits = captures.where(is_revisit).drop("payload_bytes", "payload_digest")
    resolved = salted_lookup_join(
        revisits, originals, "original_id", spread_by=F.col("record_id")
    )
    return resolved.unionByName(non_revisits, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
        "url",
    )
