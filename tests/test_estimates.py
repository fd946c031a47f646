"""Tests that approximate results stay within their stated error bounds."""

import numpy as np
import pytest

from candlemill import plans
from candlemill.operators.buckets import with_pooled_buckets
from candlemill.operators.sketches import estimate_return_percentiles


def assert_rank_is_near(
    estimate: float, values: np.ndarray, quantile: float, rank_error: float
) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_approximate_queries_handle_empty_input(spark, empty_dir):
    catalog = plans.catalog()
    assert [
        row[1:]
        for row in catalog["approx_probability_quantiles"](spark, empty_dir).collect()
    ] == [(0, None, None)] * 3
    for name in (
        "approx_signal_performance",
        "approx_return_percentiles",
        "approx_distinct_bars",
    ):
        assert catalog[name](spark, empty_dir).collect() == []
