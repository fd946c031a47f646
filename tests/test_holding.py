"""Tests that peak memory for holding-period returns does not scale with batch size."""

import tracemalloc

import numpy as np
import pyarrow as pa

from candlemill.kernels import holding

SERIES_LENGTH = 1_000


def summarize(n_series: int) -> tuple[int, int]:
    """Summarize ``n_series`` series and report the number of returns and the peak memory usage in bytes."""
    n_bars = n_series * SERIES_LENGTH
    bars = pa.StructArray.from_arrays(
        [np.arange(1.0, n_bars + 1), pa.repeat("buy", n_bars)],
        ["close_price", "bucket"],
    )
    chunks = pa.record_batch(
        {
            "bars": pa.ListArray.from_arrays(
                np.arange(0, n_bars + 1, SERIES_LENGTH, dtype=np.int32), bars
            )
        }
    )
    summaries = holding.summarize_chunks(
        chunks, [holding.CurveSpec("short", "bucket", 2)], holding.totals, 1_024
    )
    tracemalloc.start()
    try:
        return (
            sum(batch["n"].to_numpy().sum() for batch in summaries),
            tracemalloc.get_traced_memory()[1],
        )
    finally:
        tracemalloc.stop()


def test_large_batch_is_unpacked_incrementally():
    (_, small_peak), (n_returns, large_peak) = summarize(100), summarize(1_050)
    assert n_returns == 1_050 * (2 * SERIES_LENGTH - 3)
    assert large_peak < 2 * small_peak
