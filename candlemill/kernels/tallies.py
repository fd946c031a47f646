"""Executor-side kernels that pack and aggregate label counts per distinct probability.

A tally packs the counts for one probability bucket into a single binary value, so Spark shuffles
one row for thousands of predictions.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

BLOCK_ROWS = 500_000

COUNT_SCHEMA = "probability double, positives bigint, negatives bigint"
SUM_SCHEMA = "positives bigint, negatives bigint, probability double, right bigint, squared_error double, ordered_within double"

_ENTRY_DTYPE = [("probability", "<f8"), ("positives", "<u4"), ("negatives", "<u4")]
ENTRY_BYTES = np.dtype(_ENTRY_DTYPE).itemsize


def pack(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Buffer rows of ``probability`` and ``label`` into blocks and yield one ``tally`` per key in each block."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= BLOCK_ROWS:
            yield from _pack_label_counts(pa.Table.from_batches(buffer), keys)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield from _pack_label_counts(pa.Table.from_batches(buffer), keys)


def _pack_label_counts(block: pa.Table, keys: Sequence[str]) -> list[pa.RecordBatch]:
    groups = block.group_by(keys, use_threads=False).aggregate(
        [("probability", "list"), ("label", "list")]
    )
    tallies = []
    for probabilities, labels in zip(groups["probability_list"], groups["label_list"]):
        label_values = labels.values.to_numpy()
        counts = _merge_label_counts(
            probabilities.values.to_numpy(), label_values, 1 - label_values
        )
        entries = np.empty(len(counts[0]), _ENTRY_DTYPE)
        entries["probability"], entries["positives"], entries["negatives"] = counts
        tallies.append(entries.tobytes())
    return (
        groups.select(keys)
        .append_column("tally", pa.array(tallies, pa.binary()))
        .to_batches()
    )


def _merge_label_counts(
    probability: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct probabilities in ascending order, with their total positive and negative counts."""
    order = probability.argsort()
    sorted_probs = probability[order]
    group_starts = np.flatnonzero(
        np.concatenate([[True], sorted_probs[1:] != sorted_probs[:-1]])
    )
    sums = (
        np.add.reduceat(counts[order], group_starts, dtype=np.int64)
        for counts in (positives, negatives)
    )
    return [sorted_probs[group_starts], *sums]


def _counts(tally: bytes) -> list[np.ndarray]:
    entries = np.frombuffer(tally, _ENTRY_DTYPE)
    return _merge_label_counts(*(entries[name] for name, _ in _ENTRY_DTYPE))


def unpack(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Explode each ``tally`` into one row per distinct probability, with the key and ``COUNT_SCHEMA`` columns."""
    for batch in batches:
        for row_index, tally in enumerate(batch["tally"]):
            counts = _counts(tally.as_py())
            repeated_keys = batch.select(keys).take(np.full(len(counts[0]), row_index))
            yield pa.record_batch(
                [*repeated_keys.columns, *counts], [*keys, *dict(_ENTRY_DTYPE)]
            )


def add_up(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Aggregate each bucket's ``tallies`` into the keys and ``SUM_SCHEMA``, predicting 1 at or above ``threshold``."""
    for batch in filter(len, batches):
        sums = pa.RecordBatch.from_pylist(
            [
                _compute_metric_sums(b"".join(bucket.as_py()), threshold)
                for bucket in batch["tallies"]
            ]
        )
        yield pa.record_batch(
            [*batch.select(keys).columns, *sums.columns], [*keys, *sums.column_names]
        )


def _compute_metric_sums(tally: bytes, threshold: float) -> dict[str, float]:
    p, positives, negatives = _counts(tally)
    terms = {
        "positives": positives,
        "negatives": negatives,
        "probability": (positives + negatives) * p,
        "right": np.where(p >= threshold, positives, negatives),
        "squared_error": positives * (1 - p) * (1 - p) + negatives * p * p,
        "ordered_within": positives * (negatives.cumsum() - negatives / 2),
    }
    # Sum sequentially to match Spark; NumPy's sum() uses pairwise summation and rounds differently.
    return {name: values.cumsum()[-1].item() for name, values in terms.items()}
