"""Partial aggregates of holding-period returns, computed in blocks from packed time series chunks."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

# A profile is a quantile sketch of returns with this many evenly spaced quantiles. Building or
# merging profiles adds a rank error of at most 0.5 / PROFILE_POINTS.
PROFILE_POINTS = 400
_PROFILE_RANKS = (np.arange(PROFILE_POINTS) + 0.5) / PROFILE_POINTS

# Approximate number of bars to unpack at a time, regardless of the input batch size.
MAX_UNPACKED_BARS = 100_000

Summarize = Callable[[np.ndarray], dict[str, np.ndarray | pa.Array]]


class CurveSpec(NamedTuple):
    """Specification for return curves over 1 to ``days`` holding days, one per value of the column ``curve``.

    With ``trim``, only bars that can be held for the full period are included, so every
    point on a curve covers the same bars.
    """

    name: str
    curve: str
    days: int
    trim: bool = False


def summarize_chunks(
    chunks: pa.RecordBatch,
    charts: Sequence[CurveSpec],
    summarize: Summarize,
    block_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one summary row per curve, block of bars and holding period.

    Each chunk holds ordered ``bars`` and any grouping columns. A bar with a null curve is used only
    as an exit price. If ``spy_close`` is present, the benchmark return is subtracted from each return.
    """
    chunk_lengths = chunks["bars"].value_lengths().to_numpy()
    _, offsets, counts = np.unique(
        (np.cumsum(chunk_lengths) - 1) // MAX_UNPACKED_BARS,
        return_index=True,
        return_counts=True,
    )
    for offset, count in zip(offsets, counts):
        yield from _summarize_slice(
            chunks.slice(offset, count), charts, summarize, block_rows
        )


def _summarize_slice(
    chunks: pa.RecordBatch,
    charts: Sequence[CurveSpec],
    summarize: Summarize,
    block_rows: int,
) -> Iterator[pa.RecordBatch]:
    group_cols = [name for name in chunks.column_names if name != "bars"]
    bars = pa.Table.from_struct_array(chunks["bars"].flatten())
    chunk_lengths = chunks["bars"].value_lengths().to_numpy()
    chunk_indices = np.repeat(np.arange(len(chunk_lengths)), chunk_lengths)
    row_indices = np.arange(len(bars))
    remaining_rows = np.cumsum(chunk_lengths)[chunk_indices] - row_indices - 1

    # Pad between chunks with NaN so returns never cross a chunk boundary.
    padding = max(chart.days for chart in charts)
    padded_indices = row_indices + padding * chunk_indices
    prices = []
    for name in ("close_price", "spy_close"):
        if name in bars.column_names:
            prices.append(np.full(padded_indices[-1] + padding + 1, np.nan))
            prices[-1][padded_indices] = bars[name].to_numpy()

    for chart in charts:
        is_eligible = bars[chart.curve].is_valid().to_numpy() & (
            remaining_rows >= (chart.days if chart.trim else 1)
        )
        keyed_bars = pa.table(
            {
                **{name: chunks[name].take(chunk_indices) for name in group_cols},
                "curve": bars[chart.curve],
                "at": padded_indices,
            }
        )
        curves = (
            keyed_bars.filter(is_eligible)
            .group_by([*group_cols, "curve"], use_threads=False)
            .aggregate([("at", "list")])
        )
        group_indices, summaries = [], []
        for group_index, entry_indices in enumerate(curves["at_list"].to_numpy()):
            for start in range(0, len(entry_indices), block_rows):
                gains, *benchmark_returns = (
                    _holding_period_returns(
                        p, entry_indices[start : start + block_rows], chart.days
                    )
                    for p in prices
                )
                group_indices.append(group_index)
                summaries.append(
                    pa.record_batch(
                        summarize(
                            gains - benchmark_returns[0] if benchmark_returns else gains
                        )
                    )
                )
        if group_indices:
            yield from _build_summary_batches(
                curves.drop_columns("at_list").take(group_indices), chart, summaries
            )


def _holding_period_returns(
    prices: np.ndarray, entry_indices: np.ndarray, days: int
) -> np.ndarray:
    """Compute a return matrix with one row per bar and one column per holding period; NaN where undefined."""
    entry_prices = prices[entry_indices]
    returns = sliding_window_view(prices[1:], days)[entry_indices]
    returns /= np.where(entry_prices == 0, np.nan, entry_prices)[:, None]
    returns -= 1
    return returns


def _build_summary_batches(
    group_keys: pa.Table, chart: CurveSpec, summaries: list[pa.RecordBatch]
) -> list[pa.RecordBatch]:
    block_indices, day_indices = np.divmod(
        np.arange(len(group_keys) * chart.days, dtype=np.int32), chart.days
    )
    table = group_keys.append_column(
        "chart", pa.repeat(chart.name, len(group_keys))
    ).take(block_indices)
    table = table.append_column("holding_days", pa.array(day_indices + 1))
    for name, column in zip(
        summaries[0].column_names, pa.concat_batches(summaries).columns
    ):
        table = table.append_column(name, column)
    return table.filter(table["n"].to_numpy() > 0).to_batches()


def totals(gains: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the return count, sum of returns and number of positive returns per holding period."""
    is_missing = np.isnan(gains)
    gains[is_missing] = 0
    return {
        "n": len(gains) - is_missing.sum(axis=0),
        "gain": gains.sum(axis=0),
        "wins": (gains > 0).sum(axis=0),
    }


def profiles(gains: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
    """Compute the return count and quantile sketch per holding period."""
    counts = len(gains) - np.isnan(gains).sum(axis=0)
    quantiles = np.take_along_axis(
        np.sort(gains.T), (counts[:, None] * _PROFILE_RANKS).astype(int), axis=1
    )
    return {"n": counts, "profile": pa.array(list(quantiles))}


def merge_profiles(parts: pa.Table) -> pa.Table:
    """Merge partial quantile sketches into one row, summing ``n`` and taking other columns from the first row."""
    counts = parts["n"].to_numpy()
    quantiles = parts["profile"].combine_chunks().flatten().to_numpy()
    sort_order = np.argsort(quantiles)
    cumulative_weights = np.cumsum(np.repeat(counts, PROFILE_POINTS)[sort_order])
    merged = quantiles[
        sort_order[
            np.searchsorted(cumulative_weights, _PROFILE_RANKS * cumulative_weights[-1])
        ]
    ]
    first_row = parts.slice(0, 1).drop_columns(["n", "profile"])
    return first_row.append_column("n", pa.array([counts.sum()])).append_column(
        "profile", pa.array([merged])
    )
