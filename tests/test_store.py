"""Tests that updates to the store and its derived tables read and rewrite only the affected data."""

import re
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from candlemill.config import BAR_COLUMNS, Period
from candlemill.operators.indicators import build_indicator_panel
from candlemill.operators.serving import lookup_signals
from candlemill.sources import keyed_table
from candlemill.sources.keyed_table import KeyedTable
from candlemill.sources.store import BarStore, find_missing_bars
from candlemill.sources.tables import SCHEMAS
from tests.compare import get_physical_plan

DAYS = [date(2023, 1, 1) + timedelta(days=n) for n in range(500)]
NEW_DAY = DAYS[-1] + timedelta(days=1)
MISSING_DAY = DAYS[300]


def bars(spark, rows):
    """Build unscored bars from ``(symbol, day, close)`` tuples."""
    full_rows = [
        (n, *row[:2], 1.0, row[2], 1.0, 1.0, n, None, None, None, False)
        for n, row in enumerate(rows)
    ]
    return spark.createDataFrame(full_rows, SCHEMAS["stock_data"])


@pytest.fixture
def store(spark, tmp_path) -> BarStore:
    """Build a store where GAPS has leading null closes and a long run of them across a quarter boundary."""
    close_fns = {
        "A": lambda n: 10.0 + n % 17,
        "GAPS": lambda n: None if n < 100 or 260 < n < 420 else 50.0 + n % 11,
        "SPY": lambda n: 400.0 + n % 7,
    }
    rows = [
        (symbol, day, close_fn(n))
        for symbol, close_fn in close_fns.items()
        for n, day in enumerate(DAYS)
        if day != MISSING_DAY
    ]
    return BarStore(spark, str(tmp_path / "bars")).load(
        bars(spark, [*rows, ("A", DAYS[272], 3.0)])
    )


def get_scanned_quarter_partitions(df) -> set[str]:
    return {Path(file).parent.name for file in df.inputFiles()}


def test_single_day_ingest_and_lookup_scan_one_partition(spark, store):
    new_bars_df = bars(spark, [("A", NEW_DAY, 1.0)]).select(*BAR_COLUMNS)
    signals_df = lookup_signals(store.read(Period(NEW_DAY, NEW_DAY)), NEW_DAY, "long")
    for df in (
        find_missing_bars(new_bars_df, store.read_around(new_bars_df)),
        signals_df,
    ):
        assert re.search(
            r"PartitionFilters: \[[^]]*quarter#\d+ = 20242", get_physical_plan(df)
        )
        assert get_scanned_quarter_partitions(df) == {"quarter=20242"}


def test_write_scores_rewrites_one_partition_without_merge_on_read(spark, store):
    files_before = set(store.read().inputFiles())
    update = (1, "A", DAYS[0], 0.1, 0.2, 0.3, None)
    scored_df = store.write_scores(
        spark.createDataFrame([update], SCHEMAS["score_updates"])
    )
    assert scored_df.count() == store.read().where("ml_processed").count() == 1
    assert {
        Path(file).parent.name for file in files_before ^ set(store.read().inputFiles())
    } == {"quarter=20231"}
    assert not re.search("Join|Exchange|Union", get_physical_plan(store.read()))
    assert store.prices_changed_since(1).isEmpty()


def test_last_id_does_not_scan_table(spark, store, monkeypatch):
    inserted_row = store.add_bars(bars(spark, [("A", NEW_DAY, 1.0)])).first()
    store.add_bars(bars(spark, []))
    monkeypatch.delattr(KeyedTable, "_load")
    assert store.last_id() == inserted_row["id"] > 1497


def test_add_bars_is_idempotent_for_extreme_dates(spark, store):
    for day in (date.min, date(1582, 10, 10), date.max):
        assert [
            store.add_bars(bars(spark, [("A", day, 1.0)])).count() for _ in range(2)
        ] == [1, 0]


def test_only_fragmented_partitions_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_FOLDERS", 2)
    unaffected_files = store.read(Period.year(2023)).inputFiles()
    for symbol in "XY":
        store.add_bars(bars(spark, [(symbol, NEW_DAY, 1.0)]))
    assert (
        len({Path(file).parent for file in store.read(Period(NEW_DAY)).inputFiles()})
        == 1
    )
    assert store.read(Period.year(2023)).inputFiles() == unaffected_files
    assert [row["symbol"] for row in store.prices_changed_since(2).collect()] == ["Y"]
