"""Executor-side kernel that evaluates the exponential moving average (EMA) recurrence over time series chunks.

The state vector holds one value per EMA and per signal line. ``gap`` is the number of consecutive
null closes immediately before the chunk; it is infinite if the series has no non-null close yet.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

GAP = "_gap"
STATE = "_state"
STEP = "_step"
PLACE = "_place"
IS_REQUESTED = "_wanted"
RUN = "_run"


def _scan(decay: np.ndarray, inputs: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Return ``start`` followed by ``y[t] = decay[t] * y[t-1] + inputs[t]``, using log(n) vectorised passes."""
    decay = np.vstack([np.zeros_like(start), np.broadcast_to(decay, inputs.shape)])
    values = np.vstack([start, inputs])
    stride = 1
    while stride < len(values):
        values[stride:] += decay[stride:] * values[:-stride]
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return values


class EmaCalculator:
    """Computes ``ema_<span>``, ``macd_<name>`` and ``signal_<name>`` from ``close_price``.

    If ``resumes`` is true, the output also includes the gap and state after each row.
    """

    def __init__(
        self,
        spans: Sequence[int],
        macds: Mapping[str, tuple[int, int, int]],
        order_by: Sequence[str],
        resumes: bool,
    ):
        self.resumes = resumes
        all_spans = sorted(
            {
                *spans,
                *(span for fast, slow, _ in macds.values() for span in (fast, slow)),
            }
        )
        self.columns = [
            *(f"ema_{span}" for span in spans),
            *(f"macd_{name}" for name in macds),
            *(f"signal_{name}" for name in macds),
        ]
        self._order = [(name, "ascending") for name in order_by]
        self._shown = [all_spans.index(span) for span in spans]
        self._fast = [all_spans.index(fast) for fast, _, _ in macds.values()]
        self._slow = [all_spans.index(slow) for _, slow, _ in macds.values()]
        self._alpha = 2 / (np.array(all_spans) + 1)
        self._signal_alpha = 2 / (
            np.array([signal for _, _, signal in macds.values()]) + 1
        )
        self._width = len(all_spans) + len(macds)

    def _kept(self, has_close: np.ndarray, gap: float) -> np.ndarray:
        """Return the weight of the previous EMAs at each non-null close; preceding null closes reduce it."""
        weight = (1 - self._alpha) ** np.diff(
            np.flatnonzero(has_close), prepend=-1 - gap
        )[:, None]
        return weight / (weight + self._alpha)

    def _states(self, close: np.ndarray, state: np.ndarray, gap: float) -> np.ndarray:
        """Return the state vector after each row."""
        has_close = ~np.isnan(close)
        prices = np.concatenate([[0.0], close[has_close]])[:, None]
        decay = self._kept(has_close, gap)
        initial_emas, initial_signals = np.split(state, [len(self._alpha)])
        # Scan the EMA's deviation from the close so that a constant price gives an exactly constant EMA.
        emas = (prices + _scan(decay, -decay * np.diff(prices, axis=0), initial_emas))[
            np.cumsum(has_close)
        ]
        macd_lines = emas[:, self._fast] - emas[:, self._slow]
        return np.hstack(
            [
                emas,
                _scan(
                    1 - self._signal_alpha,
                    self._signal_alpha * macd_lines,
                    initial_signals,
                )[1:],
            ]
        )

    def _influence(self, has_close: np.ndarray, gap: float) -> np.ndarray:
        """Return the transition matrix: the weight of each initial state value in each final state value."""
        n_emas = len(self._alpha)
        signal_idx = np.arange(len(self._signal_alpha))
        ema_weights = np.cumprod(
            np.vstack([np.ones(n_emas), self._kept(has_close, gap)]), axis=0
        )[np.cumsum(has_close)]
        decay = (1 - self._signal_alpha) ** np.arange(len(has_close), -1, -1)[:, None]
        signal_weights = ema_weights.T @ (self._signal_alpha * decay[1:])
        matrix = np.diag(np.concatenate([ema_weights[-1], decay[0]]))
        matrix[self._fast, n_emas + signal_idx] += signal_weights[
            self._fast, signal_idx
        ]
        matrix[self._slow, n_emas + signal_idx] -= signal_weights[
            self._slow, signal_idx
        ]
        return matrix

    def smooth(
        self,
        batches: Iterator[pa.RecordBatch],
        enrich: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch] | None,
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ``IS_REQUESTED`` rows with indicator columns. Chunks must be sorted, with row numbers in ``PLACE``.

        ``enrich`` runs before filtering to add columns that depend on all rows. If a ``RUN`` column exists, only
        the last row of each run of equal values in a chunk is returned, with ``RUN`` set to the run length.
        """
        for batch in _align_batches_to_chunks(batches):
            row_numbers = _column_to_numpy(batch, PLACE)
            requested = _column_to_numpy(batch, IS_REQUESTED)
            if not requested.any():
                continue
            batch = batch.drop_columns([PLACE, IS_REQUESTED])
            batch = enrich(batch, row_numbers) if enrich else batch
            is_first = np.diff(np.cumsum(row_numbers == 1)[requested], prepend=0) > 0
            batch = self._with_averages(
                batch if requested.all() else batch.filter(requested),
                np.flatnonzero(is_first),
            )
            yield (
                _run_length_encode(batch, is_first)
                if RUN in batch.column_names
                else batch
            )

    def _with_averages(
        self, batch: pa.RecordBatch, chunk_starts: np.ndarray
    ) -> pa.RecordBatch:
        """Append the indicator columns, resuming each chunk from the gap and state in its first row, if present."""
        closes = _column_to_numpy(batch, "close_price")
        states = np.empty((len(closes), self._width))
        gaps = np.empty(len(closes))
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(closes)]):
            close = closes[start:end]
            row_indices = np.arange(end - start)
            gap = _get_scalar_or_default(batch, GAP, math.inf, start)
            state = _get_scalar_or_default(batch, STATE, [0.0] * self._width, start)
            states[start:end] = self._states(close, np.array(state), gap)
            gaps[start:end] = row_indices - np.maximum.accumulate(
                np.where(np.isnan(close), -1 - gap, row_indices)
            )
        if self.resumes:
            offsets = np.arange(len(closes) + 1, dtype=np.int32) * self._width
            for name, updated in (
                (GAP, pa.array(gaps)),
                (STATE, pa.ListArray.from_arrays(offsets, states.ravel())),
            ):
                batch = batch.set_column(batch.column_names.index(name), name, updated)
        states = np.ascontiguousarray(states.T)
        null_mask = np.isinf(gaps)
        values = [
            *states[self._shown],
            *(states[self._fast] - states[self._slow]),
            *states[len(self._alpha) :],
        ]
        indicator_columns = [
            pa.array(column, mask=null_mask if null_mask.any() else None)
            for column in values
        ]
        return pa.record_batch(
            [*batch.columns, *indicator_columns], [*batch.column_names, *self.columns]
        )

    def summarize(self, segment: pa.Table) -> pa.Table:
        """Return the segment's first row with ``STEP``, the offset and matrix of the segment's state transition."""
        segment = segment.sort_by(self._order)
        close = segment["close_price"].to_numpy()
        gap = _get_scalar_or_default(segment, GAP, math.inf)
        offset = self._states(close, np.zeros(self._width), gap)[-1]
        matrix = self._influence(~np.isnan(close), gap)
        return segment.slice(0, 1).append_column(
            STEP, pa.array([np.concatenate([offset, *matrix])])
        )

    def chain(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each segment's transition with its initial state. Input must be sorted by series and segment.

        The first segment of a series either supplies its own state or has an infinite gap and starts from zero.
        """
        state = np.zeros(self._width)
        for batch in batches:
            initial_states = []
            transitions = (
                batch[STEP]
                .flatten()
                .to_numpy()
                .reshape(-1, self._width + 1, self._width)
            )
            for transition, gap, saved_state in zip(
                transitions, batch[GAP].to_pylist(), batch[STATE].to_pylist()
            ):
                initial_states.append(
                    np.zeros(self._width)
                    if math.isinf(gap)
                    else np.array(saved_state or state)
                )
                state = transition[0] + initial_states[-1] @ transition[1:]
            yield batch.drop_columns([STEP, STATE]).append_column(
                STATE, pa.array(initial_states, pa.list_(pa.float64()))
            )


def _align_batches_to_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that every batch ends on a chunk boundary. Each batch grows by at most one chunk."""
    buffer = []
    for batch in batches:
        if len(chunk_starts := np.flatnonzero(_column_to_numpy(batch, PLACE) == 1)):
            yield pa.concat_batches([*buffer, batch.slice(0, chunk_starts[-1])])
            buffer, batch = [], batch.slice(chunk_starts[-1])
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _run_length_encode(batch: pa.RecordBatch, is_first: np.ndarray) -> pa.RecordBatch:
    run_ends = np.flatnonzero(
        np.append(is_first[1:] | (np.diff(_column_to_numpy(batch, RUN)) != 0), True)
    )
    return batch.take(run_ends).set_column(
        batch.column_names.index(RUN), RUN, pa.array(np.diff(run_ends, prepend=-1))
    )


def _column_to_numpy(rows: pa.RecordBatch, name: str) -> np.ndarray:
    return rows[name].to_numpy(zero_copy_only=False)


def _get_scalar_or_default(
    rows: pa.Table | pa.RecordBatch, name: str, default: object, row_index: int = 0
) -> object:
    value = (
        rows[name][row_index].as_py()
        if rows.schema.get_field_index(name) >= 0
        else None
    )
    return default if value is None else value
