"""Arrow UDF helpers that pass whole texts to Python in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_BATCH_BYTES = 1 << 20


def iter_text_batches(batches: Iterable[pa.Array]) -> Iterator[list[str]]:
    """Decode each Arrow batch into lists of strings of about ``TEXT_BATCH_BYTES``, never splitting a text.

    Nulls become empty strings, and invalid UTF-8 bytes become U+FFFD.
    """
    for batch in batches:
        texts, n_bytes = [], 0
        for value in batch:
            encoded = value.as_py() or b""
            texts.append(encoded.decode(errors="replace"))
            n_bytes += len(encoded)
            if n_bytes >= TEXT_BATCH_BYTES:
                yield texts
                texts, n_bytes = [], 0
        if texts:
            yield texts


def map_texts(
    text: Column, batch_fn: Callable[[list[str]], pa.Array], result_type: str
) -> Column:
    """Apply ``batch_fn`` to batches of a text column as an Arrow UDF. It must return one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(batch_fn, iter_text_batches(batches))

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for each reference.
    return F.arrow_udf(apply, result_type).asNondeterministic()(
        text.cast("string").cast("binary")
    )
