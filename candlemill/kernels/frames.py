"""Rolling indicators computed inside a task over ordered time series chunks.

Spark re-aggregates a sliding window frame for every row. These kernels vectorize over lagged columns
in Spark's summation order, so the floating-point results are identical. A column holds many
chunks, and a frame that extends before the start of its chunk yields null.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def _lagged_values(values: np.ndarray, lags: Sequence[int]) -> list[np.ndarray]:
    """Return ``values`` shifted by each lag, padded with leading NaNs."""
    max_lag = max(lags, default=0)
    padded = np.concatenate([np.full(max_lag, np.nan), values])
    return [padded[max_lag - lag : len(padded) - lag] for lag in lags]


def _window_values(values: np.ndarray, length: int) -> list[np.ndarray]:
    return _lagged_values(values, range(length - 1, -1, -1))


def _rolling_mean(values: np.ndarray, length: int) -> np.ndarray:
    return sum(_window_values(values, length)) / length


def _rolling_variance(values: np.ndarray, length: int) -> np.ndarray:
    """Compute the rolling population variance by Welford's method, which gives exactly 0 for equal values."""
    mean = sum_squares = 0.0
    for count, value in enumerate(_window_values(values, length), 1):
        delta = value - mean
        mean_update = delta / count
        mean = mean + mean_update
        sum_squares = sum_squares + delta * (delta - mean_update)
    return sum_squares / length


class IndicatorWindows(NamedTuple):
    """Indicator window sizes. Means and variances over more than ``block`` rows are combined from blocks."""

    averages: Sequence[int]
    momentum: Sequence[int]
    volatility: Sequence[int]
    rsi: Sequence[int]
    trend: tuple[int, int]
    trend_margin: float
    volume: int
    block: int

    @property
    def types(self) -> Mapping[str, str]:
        """The SQL type of each column that :meth:`extend` adds."""
        window_sizes = {
            "momentum": self.momentum,
            "rsi": self.rsi,
            "sma": self.averages,
            "volatility": self.volatility,
        }
        numeric_types = {
            f"{prefix}_{n}": "double"
            for prefix in window_sizes
            for n in window_sizes[prefix]
        }
        return {
            **numeric_types,
            "uptrend": "boolean",
            "vol_confirm": "boolean",
            "score": "int",
            "buy_signal": "boolean",
        }

    def extend(self, batch: pa.RecordBatch, place: np.ndarray) -> pa.RecordBatch:
        """Append ``close_price`` and ``volume`` indicators; ``place`` is the 1-based row number within each chunk."""
        close, volume = (
            np.asarray(batch[name], float) for name in ("close_price", "volume")
        )
        with np.errstate(all="ignore"):
            indicators = (
                self._changes(close, place)
                | self._statistics(close, place)
                | self._rule(close, volume, place)
            )
        names = list(self.types)
        return pa.record_batch(
            [*batch.columns, *(indicators[name] for name in names)],
            [*batch.column_names, *names],
        )

    def _changes(self, close: np.ndarray, place: np.ndarray) -> dict[str, pa.Array]:
        columns = {}
        for n, lagged_close in zip(self.momentum, _lagged_values(close, self.momentum)):
            columns[f"momentum_{n}"] = pa.array(
                close - lagged_close, mask=np.isnan(close - lagged_close) | (place <= n)
            )
        price_change = np.diff(close, prepend=np.nan)
        price_change[np.isnan(price_change) | (place == 1)] = 0
        for n in self.rsi:
            gains = sum(_window_values(np.maximum(price_change, 0), n))
            total_abs_change = sum(_window_values(np.abs(price_change), n))
            columns[f"rsi_{n}"] = pa.array(
                100 * (gains / total_abs_change),
                mask=(total_abs_change == 0) | (place < n),
            )
        return columns

    def _statistics(self, close: np.ndarray, place: np.ndarray) -> dict[str, pa.Array]:
        row_indices, columns = np.arange(len(close)), {}
        consecutive_closes = np.minimum(
            place,
            row_indices
            - np.maximum.accumulate(np.where(np.isnan(close), row_indices, -1)),
        )
        block_stats = _rolling_mean(close, self.block), _rolling_variance(
            close, self.block
        )
        for n in self.averages:
            mean = (
                _rolling_mean(close, n)
                if n <= self.block
                else self._long_mean(close, block_stats[0], n)
            )
            columns[f"sma_{n}"] = pa.array(mean, mask=consecutive_closes < n)
        for n in self.volatility:
            variance = (
                _rolling_variance(close, n)
                if n < self.block
                else self._long_variance(*block_stats, n)
            )
            columns[f"volatility_{n}"] = pa.array(
                np.sqrt(variance * n / (n - 1)), mask=consecutive_closes < n
            )
        return columns

    def _long_mean(
        self, close: np.ndarray, block_mean: np.ndarray, length: int
    ) -> np.ndarray:
        full_block_rows = length - length % self.block
        block_sums = _lagged_values(
            self.block * block_mean, range(0, full_block_rows, self.block)
        )
        return (
            sum([*block_sums, *_lagged_values(close, range(full_block_rows, length))])
            / length
        )

    def _long_variance(
        self, block_mean: np.ndarray, block_variance: np.ndarray, length: int
    ) -> np.ndarray:
        """Compute the variance over full blocks as within-block plus between-block variance."""
        lags = range(0, length, self.block)
        deltas = [mean - block_mean for mean in _lagged_values(block_mean, lags[1:])]
        sum_squares = sum(
            [
                *_lagged_values(block_variance, lags),
                *(delta * delta for delta in deltas),
            ]
        )
        return sum_squares / len(lags) - (sum(deltas) / len(lags)) ** 2

    def _rule(
        self, close: np.ndarray, volume: np.ndarray, place: np.ndarray
    ) -> dict[str, pa.Array]:
        fast_sma, slow_sma = (_rolling_mean(close, n) for n in self.trend)
        uptrend = (fast_sma - slow_sma > self.trend_margin * np.abs(slow_sma)) & (
            place >= max(self.trend)
        )
        volume_confirmed = (volume > _rolling_mean(volume, self.volume)) & (
            place >= self.volume
        )
        return {
            "uptrend": pa.array(uptrend),
            "vol_confirm": pa.array(volume_confirmed),
            "score": pa.array(uptrend.astype(np.int32) + volume_confirmed),
            "buy_signal": pa.array(uptrend & volume_confirmed),
        }
