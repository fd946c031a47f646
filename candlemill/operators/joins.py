"""Skew-aware joins, for data where one key may account for a large share of the rows."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.operators.groups import (
    WIDE_ROWS_PER_TASK,
    group_limit,
    estimate_num_partitions,
)
from candlemill.scratch import materialize
from candlemill.session import run_concurrently

SALT_BUCKETS = 64
# A hash bucket is hot above both the group limit and HOT_FACTOR times the mean size (about 0.1% of all rows).
KEY_BUCKETS, HOT_FACTOR = 4_096, 4

MAX_BROADCAST_BYTES = 48 * 2**20
# Estimated size of a value in a broadcast table; numbers and dates take 8 bytes.
_VALUE_BYTES = {"string": 32, "array": 128}
_ROW_BYTES = 16


def is_broadcastable(table: DataFrame, n_rows: int) -> bool:
    """Return whether ``n_rows`` rows of ``table`` fit the broadcast limit, assuming keys and short values."""
    row_bytes = _ROW_BYTES + sum(
        _VALUE_BYTES.get(field.dataType.typeName(), 8) for field in table.schema
    )
    return n_rows * row_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if ``table``, with ``n_rows`` rows, is small enough."""
    return F.broadcast(table) if is_broadcastable(table, n_rows) else table


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a computed lookup ``table`` with one row per key.

    The table is materialized first, so Spark knows its actual size and broadcasts it only if it is
    small. Otherwise both sides are plain shuffles, the only join plan in which adaptive query
    execution (AQE) splits a skewed key; it cannot do so directly on top of an aggregation.
    """
    return lookup_join_materialized(rows, materialize(table), keys, how)


def lookup_join_materialized(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a :func:`lookup_join` against a table that is already backed by files."""
    # Spark does not split a skewed key if the next operator can reuse the join's partitioning by ``keys``.
    # An extra join key prevents that reuse.
    rows_hashed, table_hashed = (
        df.withColumn("_key_hash", F.hash(*keys)) for df in (rows, table)
    )
    joined = rows_hashed.join(table_hashed, [*keys, "_key_hash"], how).drop("_key_hash")
    return joined.select(*dict.fromkeys([*rows.columns, *joined.columns]))


def left_hash_join(
    rows: DataFrame, extra: DataFrame, key: str, n_rows: int
) -> DataFrame:
    """Left join about ``n_rows`` wide ``rows`` to as many narrow ``extra`` rows on a unique ``key``.

    Each task hashes a bounded partition of the narrow side, so the wide side is neither sorted nor spilled.
    """
    n_partitions = estimate_num_partitions(
        rows.sparkSession, n_rows, WIDE_ROWS_PER_TASK
    )
    return rows.repartition(n_partitions, key).join(
        extra.repartition(n_partitions, key).hint("shuffle_hash"), key, "left"
    )


def salted_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], row_id: str, other_id: str
) -> DataFrame:
    """Inner join, salting the keys that are skewed on either side, regardless of session settings.

    Each side salts the rows of its hot keys by id and is replicated across the other side's salt
    values. Both sides are read twice: the first pass counts keys in a fixed number of hash
    buckets, which keeps its shuffle minimal.
    """
    spark = rows.sparkSession
    bucket = F.pmod(F.hash(*keys), F.lit(KEY_BUCKETS))

    def compute_salt_counts(df: DataFrame) -> dict[int, int]:
        counts = dict(df.groupBy(bucket).count().collect())
        threshold = max(
            group_limit(spark), HOT_FACTOR * sum(counts.values()) / KEY_BUCKETS
        )
        return {
            bucket_id: math.ceil(n_rows / threshold)
            for bucket_id, n_rows in counts.items()
            if n_rows > threshold
        }

    salt_cols = ["_row_slice", "_other_slice"]
    salt_counts = dict(
        zip(
            salt_cols,
            run_concurrently(
                spark, (partial(compute_salt_counts, df) for df in (rows, other))
            ),
        )
    )
    if not any(salt_counts.values()):
        return rows.join(other, list(keys))

    def get_salt_count(salt_col: str) -> Column:
        return F.coalesce(
            *(
                F.when(bucket == bucket_id, n)
                for bucket_id, n in salt_counts[salt_col].items()
            ),
            F.lit(1),
        )

    def add_salt(
        df: DataFrame, id_col: str, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salted = df.withColumn(
            salt_col, F.pmod(F.xxhash64(id_col), get_salt_count(salt_col)).cast("int")
        )
        return salted.withColumn(
            other_salt_col,
            F.explode(F.sequence(F.lit(0), get_salt_count(other_salt_col) - 1)),
        )

    return (
        add_salt(rows, row_id, *salt_cols)
        .join(add_salt(other, other_id, *reversed(salt_cols)), [*keys, *salt_cols])
        .drop(*salt_cols)
    )


def fan_out_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Inner join where each row of ``other`` matches a large group of ``rows``.

    If ``other`` is within the group limit, it is broadcast to avoid shuffling ``rows``.
    Otherwise ``rows`` is salted and ``other`` is replicated for every salt value.
    """
    if other.count() <= group_limit(rows.sparkSession):
        return rows.join(F.broadcast(other), list(keys))
    salted = rows.withColumn("_slice", F.pmod(F.hash(row_id), F.lit(SALT_BUCKETS)))
    replicated = other.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_slice"]).drop("_slice")
