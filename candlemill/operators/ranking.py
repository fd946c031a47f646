"""Ordered operations on groups of any size: running totals, ranks, and first, last or top-N rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators.groups import (
    GroupSizes,
    compute_group_sizes,
    estimate_num_partitions,
)
from candlemill.operators.joins import lookup_join
from candlemill.scratch import materialize


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each of ``amounts``.

    ``order_by`` must not have ties within a group. Hot groups are range-partitioned by ``order_by``;
    each partition is summed independently and offset by the totals of the preceding partitions.
    """
    sizes = sizes or compute_group_sizes(df, keys, spillable=True)

    def build_running_sums(*partition_cols: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {name: F.sum(amount).over(window) for name, amount in amounts.items()}

    def sum_by_range(hot_df: DataFrame) -> DataFrame:
        partitioned = hot_df.repartitionByRange(
            estimate_num_partitions(hot_df.sparkSession, sizes.n_hot_rows),
            *keys,
            *order_by,
        )
        # Spark resamples the range boundaries for every plan, so both consumers must read one materialized copy.
        partitioned = materialize(
            partitioned.withColumn("_range", F.spark_partition_id())
        )
        preceding = (
            Window.partitionBy(*keys)
            .orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = (
            partitioned.groupBy(*keys, "_range")
            .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
            .select(
                *keys,
                "_range",
                F.struct(*(F.sum(n).over(preceding).alias(n) for n in amounts)).alias(
                    "_start"
                ),
            )
        )
        totals = {
            name: subtotal + F.zeroifnull(f"_start.{name}")
            for name, subtotal in build_running_sums(*keys, "_range").items()
        }
        return (
            partitioned.join(offsets, [*keys, "_range"])
            .withColumns(totals)
            .select(*hot_df.columns, *amounts)
        )

    return sizes.route(
        df,
        lambda regular_df: regular_df.withColumns(build_running_sums(*keys)),
        sum_by_range,
    )


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each group."""
    return running_totals(df, keys, order_by, {output_col: F.lit(1)}, sizes)


def with_average_ranks(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Add ``<column>_rank``, the value's rank within its group. Ties get their average rank."""
    sizes = sizes or compute_group_sizes(df, keys, spillable=True)

    def rank_by_window(regular_df: DataFrame) -> DataFrame:
        windows = {name: Window.partitionBy(*keys).orderBy(name) for name in columns}
        return regular_df.withColumns(
            {
                f"{name}_rank": (F.rank().over(w) + F.count("*").over(w)) / 2
                for name, w in windows.items()
            }
        )

    def rank_by_value_counts(hot_df: DataFrame) -> DataFrame:
        ranked = hot_df = materialize(hot_df)
        for name in columns:
            counts = hot_df.groupBy(*keys, name).count()
            counts = running_totals(
                counts, keys, [name], {"last_rank": F.col("count")}, sizes.of_hot_rows()
            )
            rank = F.col("last_rank") - (F.col("count") - 1) / 2
            ranked = lookup_join(
                ranked,
                counts.select(*keys, name, rank.alias(f"{name}_rank")),
                [*keys, name],
                "inner",
            )
        return ranked

    return sizes.route(df, rank_by_window, rank_by_value_counts)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with their row number in ``place``.

    Spark recognises a limit on a row number and applies it in every task before the shuffle.
    """
    ranked = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(F.col("place") <= n)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key by ``order_by``, optionally with the key's row count.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    return _select_row_per_key(df, keys, order_by, F.min_by, count_as)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row per key by ``order_by``; see :func:`first_per_key`."""
    return _select_row_per_key(df, keys, order_by, F.max_by, count_as)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    count_as: str | None,
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    count_cols = [count_as] if count_as else []
    aggregated = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_row"),
        *(F.count("*").alias(name) for name in count_cols),
    )
    return aggregated.select(*keys, "_row.*", *count_cols)
