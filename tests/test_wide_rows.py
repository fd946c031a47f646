"""Tests that wide rows are numbered and joined without being sorted."""

import pytest

from candlemill.operators import joins
from candlemill.operators.series import with_duplicate_numbers
from tests.compare import get_physical_plan


@pytest.mark.parametrize("few_repeats", [True, False])
def test_duplicate_numbering_shuffles_only_duplicate_dates(
    spark, monkeypatch, few_repeats
):
    if not few_repeats:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1)
    bars_df = spark.range(7).selectExpr(
        "id", "if(id < 5, 'A', NULL) AS symbol", "id % 5 div 4 AS trade_date"
    )
    numbered_df = with_duplicate_numbers(bars_df)
    assert [row["copy_no"] for row in sorted(numbered_df.collect())] == [
        1,
        2,
        3,
        4,
        1,
        1,
        2,
    ]
    assert ("LeftAnti, BuildRight" in get_physical_plan(numbered_df)) == few_repeats


def test_left_hash_join_does_not_sort(spark):
    joined_df = joins.left_hash_join(
        spark.range(3), spark.range(2).selectExpr("id", "id + 5 AS extra"), "id", 3
    )
    assert sorted(joined_df.collect()) == [(0, 5), (1, 6), (2, None)]
    assert "Sort" not in get_physical_plan(joined_df)
