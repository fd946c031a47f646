"""Tests that counting training matrix rows does not compute their feature vectors."""

from datetime import date

from pyspark.sql import functions as F

from candlemill.config import HORIZONS
from candlemill.models.features import training_matrix
from candlemill.operators.returns import LABEL_PREFIXES
from candlemill.scratch import materialize
from tests.compare import get_physical_plan


def test_feature_vectors_are_pruned_when_unused(spark):
    column_names = {
        name for h in HORIZONS for name in (*h.inputs, *map(h.column, LABEL_PREFIXES))
    }
    column_exprs = {
        name: F.expr(f"double(id + {index})")
        for index, name in enumerate(sorted(column_names))
    }
    column_exprs |= {
        "symbol": F.lit("A"),
        "trade_date": F.lit(date(2022, 1, 3)),
        "sma_100": F.expr("if(id > 2, 1D, NULL)"),
    }
    panel_df = materialize(spark.range(5).withColumns(column_exprs))
    matrix_df = training_matrix(panel_df)
    counts_df = matrix_df.groupBy("horizon").count()
    assert "array(close_price" in get_physical_plan(
        matrix_df
    ) and "array(close_price" not in get_physical_plan(counts_df)
    assert dict(counts_df.collect()) == {"short": 5, "medium": 5, "long": 2}
    bar = panel_df.where("id = 4").first()
    vectors_df = matrix_df.where("id = 4").select("horizon", "features")
    assert dict(vectors_df.collect()) == {
        h.name: [bar[name] for name in h.inputs] for h in HORIZONS
    }
