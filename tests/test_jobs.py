"""Tests for the output and idempotency of jobs that write data."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from candlemill import cli
from candlemill.config import BAR_KEY, PRICE_COLUMNS
from candlemill.jobs.home import Home
from candlemill.jobs.maintenance import backfill
from candlemill.sources.keyed_table import KeyedTable
from candlemill.sources.messages import ARRIVAL_ORDER
from candlemill.sources.tables import read_table


def test_keyed_table_append_upsert_and_replace(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "a table"), "k int, v string", ["k"], counter="k"
    )

    def make_df(*pairs):
        return spark.createDataFrame(pairs, table.schema)

    assert (
        not table.exists() and table.read().collect() == [] and table.note("k") is None
    )
    table.append(make_df((1, "a"), (2, "b")))
    initial_snapshot_df = table.read()
    table.upsert(make_df((2, "c"), (3, "d")))
    with pytest.raises(PySparkException):
        table.upsert(make_df((1, "lost")).withColumn("v", F.raise_error("v")))
    assert table.append_missing(make_df((3, "ignored"), (4, "e"))).collect() == [
        (4, "e")
    ]
    for value in ("f", None, "g"):
        table.upsert(make_df((2, value)))
        assert sorted(table.read().collect()) == [
            (1, "a"),
            (2, value),
            (3, "d"),
            (4, "e"),
        ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert table.note("k") == 4 and table.changes_since(
        table.version() - 1
    ).collect() == [(2, "g")]
    table.replace(make_df((9, "z")))
    assert table.read().collect() == [(9, "z")]
    assert sorted(initial_snapshot_df.collect()) == [(1, "a"), (2, "b")]


def test_publish_orders_hot_key_duplicates_without_reading_existing_messages(
    spark, tmp_path, tiny_groups
):
    topic = Home(spark, str(tmp_path)).topic
    key_exprs = "string(id % 2 * id) AS symbol", "DATE'2024-01-01' AS trade_date"
    bars_df = spark.range(600).selectExpr(
        *key_exprs, *(f"1D AS {column}" for column in PRICE_COLUMNS), "id AS volume"
    )
    topic.publish(bars_df.where("volume < 300").repartition(3), ["volume"])
    # Add a dummy non-Parquet file so that any attempt to read the topic fails.
    (tmp_path / "topic/unreadable").write_text("no messages")
    topic.publish(bars_df.where("volume >= 300").repartition(3), ["volume"])
    published_rows = (
        spark.read.parquet(f"{topic.path}/part-*")
        .where("msg_key = '0'")
        .orderBy(*ARRIVAL_ORDER)
        .collect()
    )
    assert [json.loads(row["msg_value"])["volume"] for row in published_rows] == list(
        range(0, 600, 2)
    )


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command in the test session and returns its stdout."""

    def run_command(*argv: str) -> str:
        args = cli.build_parser().parse_args(argv)
        args.command(spark, args)
        return capsys.readouterr().out

    return run_command
