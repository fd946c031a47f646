"""Approximate aggregations using mergeable sketches, where exact results would need a large shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.config import BAR_KEY, MAX_CURVE_ROWS
from candlemill.kernels import holding
from candlemill.operators.curves import build_bucket_charts, summarize_returns
from candlemill.operators.groups import WIDE_ROWS_PER_TASK, estimate_num_partitions
from candlemill.operators.series import partition_series

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
PROFILE_BLOCK_ROWS = 32_768
# Maximum number of upstream tasks whose quantile sketches are merged by one task.
MERGE_FAN_IN = 500


def count_distinct_bars_per_day(sent_bars: DataFrame) -> DataFrame:
    """Return the bar count and estimated distinct symbols, bars and cumulative bars per arrival date."""
    daily_sketches = sent_bars.groupBy(
        F.col("msg_ts").cast("date").alias("arrival_date")
    ).agg(
        F.count("*").alias("n_valid"),
        F.hll_sketch_agg(F.xxhash64("symbol"), REGISTER_BITS).alias("symbols"),
        F.hll_sketch_agg(F.xxhash64(*BAR_KEY), REGISTER_BITS).alias("bars"),
    )
    # The unpartitioned window is safe because it processes only one sketch per day.
    cumulative_sketch = F.hll_union_agg("bars").over(Window.orderBy("arrival_date"))
    return daily_sketches.select(
        "arrival_date",
        "n_valid",
        F.hll_sketch_estimate("symbols").alias("distinct_symbols"),
        F.hll_sketch_estimate("bars").alias("distinct_bars"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_bars_so_far"),
    )


def estimate_return_percentiles(
    bucketed: DataFrame, fan_in: int = MERGE_FAN_IN
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile returns at each point of the trimmed bucket curves.

    Each task reduces its returns to quantile sketches (values at evenly spaced ranks), merged by tree aggregation.
    The rank error stays below 0.4%, even at the maximum number of tasks.
    ``percentile_approx`` would sort every return, as it falls back to sorting beyond 128 groups per task.
    """
    series = partition_series(bucketed, after=MAX_CURVE_ROWS)
    group_keys = ["chart", "curve", "holding_days"]
    schema = "n bigint, profile array<double>"
    sketches = summarize_returns(
        series, build_bucket_charts(), holding.profiles, schema, PROFILE_BLOCK_ROWS
    )
    sketches = sketches.select(
        *group_keys, F.spark_partition_id().alias("branch"), "n", "profile"
    )
    max_branch_id = max(
        estimate_num_partitions(
            bucketed.sparkSession, series.sizes.n_rows, WIDE_ROWS_PER_TASK
        )
        - 1,
        1,
    )
    while max_branch_id:
        max_branch_id //= fan_in
        sketches = sketches.withColumn("branch", F.expr(f"branch div {fan_in}"))
        sketches = sketches.groupBy(*group_keys, "branch").applyInArrow(
            holding.merge_profiles, sketches.schema
        )
    return sketches.select(
        F.col("chart").alias("horizon"),
        F.col("curve").alias("bucket"),
        "holding_days",
        "n",
        *(
            F.col("profile")[int(q * holding.PROFILE_POINTS)].alias(name)
            for name, q in PERCENTILES.items()
        ),
    )
