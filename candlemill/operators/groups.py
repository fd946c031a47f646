"""Partition sizing and data skew detection.

A standard window sends each group to one task, and a single hot key can account for a large
fraction of the rows. Operators therefore compute group sizes first, use the standard plan for
normal-sized groups, and spread hot groups across many tasks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.numbers import sum_or_zero
from candlemill.operators.shape import union_all
from candlemill.scratch import materialize

GROUP_LIMIT_SETTING = "spark.candlemill.maxGroupRows"
# About 80 years of trading days; only a series with many duplicates exceeds this.
DEFAULT_GROUP_LIMIT = 20_000
ROWS_PER_TASK = 1_000_000
# Lower target for rows with dozens of columns, so that a task can sort them in memory.
WIDE_ROWS_PER_TASK = 250_000
MAX_TASKS = 200_000

Transform = Callable[[DataFrame], DataFrame]


def group_limit(spark: SparkSession, spillable: bool = False) -> int:
    """Return the row count above which a group is considered hot.

    A series must fit in memory. A group that is only sorted is ``spillable`` and may fill a whole task.
    """
    return int(
        spark.conf.get(
            GROUP_LIMIT_SETTING,
            str(ROWS_PER_TASK if spillable else DEFAULT_GROUP_LIMIT),
        )
    )


def estimate_num_partitions(
    spark: SparkSession, n_rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Estimate the partition count for work whose cost scales with row count rather than shuffle size."""
    return min(
        MAX_TASKS, max(spark.sparkContext.defaultParallelism, n_rows // rows_per_task)
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive parsing, if it would use at most half of them.

    A small compressed text file can still be expensive to parse. Larger scans are left unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() * 2 <= n_cores else df


@dataclass(frozen=True)
class GroupSizes:
    """Row counts and hot keys returned by :func:`compute_group_sizes`.

    The result can be reused for any subset or finer grouping of the same rows.
    ``hot_keys`` lists the hot groups and is set only when there are both hot and normal groups.
    """

    n_rows: int
    n_hot_rows: int
    hot_keys: DataFrame | None = None

    def of_hot_rows(self) -> "GroupSizes":
        """Return the sizes for the hot groups only."""
        return GroupSizes(self.n_hot_rows, self.n_hot_rows)

    def separate(self, df: DataFrame) -> tuple[DataFrame | None, DataFrame | None]:
        """Split ``df`` into normal and hot groups, returning None for a side that has no groups."""
        if self.hot_keys is None:
            return (None, df) if self.n_hot_rows else (df, None)
        keys = self.hot_keys.columns
        normal_df, hot_df = (
            df.join(self.hot_keys, keys, how).select(*df.columns)
            for how in ("anti", "semi")
        )
        return normal_df, hot_df

    def route(
        self, df: DataFrame, normal_transform: Transform, hot_transform: Transform
    ) -> DataFrame:
        """Apply the matching transform to the normal and hot groups, then union the results."""
        branches = zip(self.separate(df), (normal_transform, hot_transform))
        return union_all(
            transform(subset) for subset, transform in branches if subset is not None
        )


def compute_group_sizes(
    df: DataFrame,
    keys: Sequence[str],
    spillable: bool = False,
    weight: Column | None = None,
) -> GroupSizes:
    """Detect hot groups with a pre-aggregated count that needs only the key columns.

    For packed rows, ``weight`` gives the number of records each row represents.
    """
    counts = df.groupBy(*keys).agg(
        (F.count("*") if weight is None else F.sum(weight)).alias("count")
    )
    is_hot = F.col("count") > group_limit(df.sparkSession, spillable)
    n_rows, n_hot_rows = counts.agg(
        sum_or_zero("count"), sum_or_zero(F.when(is_hot, F.col("count")))
    ).first()
    if n_hot_rows in (0, n_rows):
        return GroupSizes(n_rows, n_hot_rows)
    return GroupSizes(
        n_rows, n_hot_rows, materialize(counts.where(is_hot).select(*keys))
    )
