"""Tests for salted joins, group aggregates and connected components."""

import random

import pytest
from pyspark.sql import functions as F

from candlemill.llm.components import connected_components
from candlemill.llm.skew import lookup_join, with_group_aggregates


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows share the hot key 0."""
    return spark.range(900).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )


def count_hot_key_partitions(df) -> int:
    return len(
        {
            row.task
            for row in df.withColumn("task", F.spark_partition_id()).collect()
            if row.key == 0
        }
    )


def test_group_aggregates_spread_hot_key_across_partitions(rows, nothing_is_small):
    aggregated_df = with_group_aggregates(
        rows, ["key"], [F.count("*").alias("n")], spread_by=F.col("id")
    )
    assert {row.id: row.n for row in aggregated_df.collect()} == {
        n: 1 if n % 3 else 300 for n in range(900)
    }
    assert count_hot_key_partitions(aggregated_df) > 1


def test_lookup_join_spreads_hot_key_across_partitions(spark, rows, nothing_is_small):
    lookup_df = spark.range(0, 900, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = lookup_join(rows, lookup_df, "key", spread_by=F.col("id"))
    assert sorted((row.id, row.value) for row in joined_df.collect()) == [
        (n, 0 if n % 3 == 0 else None if n % 2 else -n) for n in range(900)
    ]
    assert count_hot_key_partitions(joined_df) > 1


def test_connected_components_handles_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(-20, 40), 60)
    star = [(500, leaf) for leaf in range(100, 400)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (601, 602),
        (602, 603),
        (603, 601),
        (602, 601),
        (700, 700),
        (None, 800),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    members = {-20: range(-19, 40), 100: [*range(101, 400), 500], 601: [602, 603]}
    assert roots == {node: root for root, nodes in members.items() for node in nodes}
