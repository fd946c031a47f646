"""Joins and grouped aggregations for data with skewed keys.

Hot keys are salted explicitly, so skew handling does not depend on the session configuration.
Only salt values present in the data are expanded, so salting adds no cost for non-skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.scratch import materialize

MAX_BROADCAST_ROWS = 100_000

_SALT_COLUMN = "_slice"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _with_salt(rows: DataFrame, spread_by: Column) -> DataFrame:
    return rows.withColumn(
        _SALT_COLUMN,
        F.pmod(F.hash(spread_by), F.lit(shuffle_partitions(rows.sparkSession))),
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    spread_by: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add group-level ``aggregates`` to each row, like a window but without shuffling a group into one partition.

    Rows in groups that fail ``having`` are dropped. ``rows`` is scanned twice. Grouping keys must be
    non-null, and ``spread_by`` must vary within a large group.
    """
    salted = _with_salt(rows, spread_by)
    aggregated = salted.groupBy(*keys).agg(
        *aggregates, F.collect_set(_SALT_COLUMN).alias(_SALT_COLUMN)
    )
    if having is not None:
        aggregated = aggregated.where(having)
    return salted.join(
        aggregated.withColumn(_SALT_COLUMN, F.explode(_SALT_COLUMN)),
        [*keys, _SALT_COLUMN],
    ).drop(_SALT_COLUMN)


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: Column
) -> DataFrame:
    """Perform a salted left join to a lookup ``table`` of any size with one row per ``key``. ``rows`` is scanned twice."""
    salted = _with_salt(rows, spread_by)
    salted_lookup = salted.select(key, _SALT_COLUMN).distinct().join(table, key)
    return salted.join(salted_lookup, [key, _SALT_COLUMN], "left").drop(_SALT_COLUMN)


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: Column
) -> DataFrame:
    """Left join to a typically small lookup ``table`` with one fixed-width row per ``key``.

    The table is materialized and counted. A small table is broadcast to avoid shuffling ``rows``;
    a larger one falls back to a salted join.
    """
    table = materialize(table)
    if table.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table), key, "left")
    return salted_lookup_join(rows, table, key, spread_by)
