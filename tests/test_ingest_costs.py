"""Tests that ingestion and corrections avoid unnecessary materialization and shuffles."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from candlemill.operators import joins
from candlemill.sources import store as store_module
from candlemill.sources.keyed_table import KeyedTable
from candlemill.sources.messages import deduplicate_keep_first, get_valid_bars
from candlemill.sources.store import BarStore
from candlemill.sources.tables import SCHEMAS
from candlemill.streaming.ingest import classify_ingest_outcomes
from tests.compare import get_physical_plan


def bars(spark, symbols: str):
    rows = [
        (n, symbol, date(2024, 1, 2), *[1.0] * 4, n, None, None, None, False)
        for n, symbol in enumerate(symbols)
    ]
    return spark.createDataFrame(rows, SCHEMAS["stock_data"])


@pytest.fixture
def store(spark, tmp_path) -> BarStore:
    return BarStore(spark, str(tmp_path)).load(bars(spark, "AB"))


@pytest.fixture
def decoded(spark):
    metadata_columns = {
        "msg_ts": F.lit(0),
        "msg_partition": F.lit(0),
        "msg_offset": F.col("id"),
        "outcome": F.lit("valid"),
    }
    return bars(spark, "ABCC").withColumns(metadata_columns)


def test_deduplicated_batch_is_stored_without_materializing(
    store, decoded, monkeypatch
):
    monkeypatch.delattr(store_module, "materialize")
    inserted_df = store.add_bars(
        deduplicate_keep_first(decoded), get_valid_bars(decoded)
    )
    assert inserted_df.select("symbol", "msg_offset").collect() == [("C", 2)]
    monkeypatch.setattr(store_module, "_FEW_CANDIDATES", 0)
    assert store.add_bars(
        deduplicate_keep_first(decoded), get_valid_bars(decoded)
    ).isEmpty()


def test_ingest_outcomes_look_up_only_bars_inserted_from_messages(
    store, decoded, monkeypatch
):
    store.add_bars(deduplicate_keep_first(decoded))
    materialized_dfs = []
    monkeypatch.setattr(
        joins, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    outcomes = sorted(classify_ingest_outcomes(decoded, store).collect())
    assert [row["outcome"] for row in outcomes] == [
        "already_stored",
        "already_stored",
        "inserted",
        "repeat",
    ]
    assert materialized_dfs[-1].count() == 1


def test_correction_does_not_shuffle_store_by_id(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    store = BarStore(session, str(tmp_path)).load(bars(session, "AB"))
    original_write = KeyedTable._write
    plans = []

    def capture_plan_and_write(table, df, *args):
        plans.append(get_physical_plan(df))
        return original_write(table, df, *args)

    monkeypatch.setattr(KeyedTable, "_write", capture_plan_and_write)
    store.correct_bars(bars(session, "BC"))
    assert sorted(store.read().select("symbol", "volume").collect()) == [
        ("A", 0),
        ("B", 0),
        ("C", 1),
    ]
    assert "hashpartitioning" not in plans[0]
