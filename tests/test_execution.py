"""Tests for query execution: minimal shuffles, pruned scans, and materialization to the shared folder."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from candlemill.config import PROBABILITY_COLUMNS
from candlemill.operators import serving
from candlemill.operators.groups import ensure_min_partitions
from candlemill.operators.joins import lookup_join, salted_join
from candlemill.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    new_shared_path,
    scratch_scope,
    get_shared_folder,
)
from candlemill.session import run_concurrently
from candlemill.sources.folders import exists
from tests.compare import get_physical_plan


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session config for the duration of a test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def test_repartitions_only_scans_with_too_few_partitions(spark):
    assert (
        ensure_min_partitions(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert "Exchange" not in get_physical_plan(
        ensure_min_partitions(spark.range(100, numPartitions=50))
    )


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    settings("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    skewed_df = spark.range(100_000).withColumn("key", F.least("id", F.lit(1_000)))
    totals_df = (
        lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("count"), F.max("id"))
    )
    assert max(totals_df.collect()) == (1_000, 99_000, 99_999)
    assert "skew=true" in get_physical_plan(totals_df)


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_folder_setting():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_scope_deletes_only_its_own_files(spark):
    existing_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(existing_df)])
        retained_df = materialize(scoped_df, new_shared_path(spark, "lasting"))
    assert not any(exists(spark, file) for file in scoped_df.inputFiles())
    assert existing_df.count() == retained_df.count() == 3


def make_scored_bars(spark, n_rows: int, symbol_expr: str, day_offset_expr: str):
    """Build scored bars whose symbol and day offset are SQL expressions over ``id``."""
    columns = (
        f"{symbol_expr} AS symbol",
        f"DATE'2024-01-01' + int({day_offset_expr}) AS trade_date",
        "1D + id AS close_price",
    )
    probabilities = (f"id / {n_rows}D AS {name}" for name in PROBABILITY_COLUMNS)
    return spark.range(n_rows).selectExpr(
        "id", *columns, "id AS volume", *probabilities
    )


@pytest.fixture
def unaided(settings, tiny_groups):
    """Disable automatic broadcast joins and adaptive query execution so that neither masks skew."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.enabled", False)
    settings("spark.sql.shuffle.partitions", 16)


def count_rows_per_partition(df) -> list[int]:
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize("n_requests, n_bars", [(3_000, 1), (1, 3_000), (400, 400)])
def test_lookups_handle_key_skew_on_either_side(spark, unaided, n_requests, n_bars):
    request_exprs = (
        "id AS request_id",
        "'2024-01-01' AS date_text",
        "'long' AS horizon",
        "'hot' AS symbol",
    )
    requests_df = spark.range(n_requests).selectExpr(*request_exprs)
    counts = count_rows_per_partition(
        serving.answer_requests(
            requests_df, make_scored_bars(spark, n_bars, "'HOT'", "0")
        )
    )
    assert sum(counts) == n_requests * n_bars > 3 * max(counts)


def test_recommendations_distribute_hot_symbol_across_partitions(spark, unaided):
    bars_df = make_scored_bars(
        spark, 3_000, "if(id < 2900, 'HOT', string(id))", "id % 50"
    )
    signals_df = bars_df.withColumnRenamed("id", "line_no")
    domains_df = spark.createDataFrame(
        [("HOT", "hot.example")], "symbol string, web_domain string"
    )
    counts = count_rows_per_partition(
        serving.build_recommendations(signals_df, domains_df)
    )
    assert sum(counts) == 2 * 3_000 > 3 * max(counts)


def test_salted_join_matches_unsalted_join(spark, tiny_groups):
    left_df = spark.range(600).selectExpr(
        "id AS a", "if(id < 400, id % 2, id % 50) AS key"
    )
    right_df = spark.range(500).selectExpr(
        "id AS b", "if(id < 300, 1 + id % 2, nullif(id % 70, 9)) AS key"
    )
    assert sorted(
        salted_join(left_df, right_df, ["key"], "a", "b").collect()
    ) == sorted(left_df.join(right_df, "key").collect())
