"""Helpers for running a streaming query over all available data and replaying a table as a stream."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.scratch import materialize, scratch_scope

REPLAY_CHUNKS = 2

# State keys never expire, so use RocksDB to keep state on executor disks rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STATE_SETTINGS`` not set on the session. A query retains the settings it starts with."""
    with _query_start_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def drain(
    stream_df: DataFrame,
    checkpoint_path: str,
    handler: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Call ``handler`` on each micro-batch available since the checkpoint, then stop the query.

    Spark retries an uncommitted batch on restart, so ``handler`` must be idempotent.
    Any intermediate results it materializes are cleaned up after each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            handler(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with _state_store_defaults(stream_df.sparkSession):
        query = writer.option("checkpointLocation", checkpoint_path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def drain_updates(
    aggregated_df: DataFrame,
    checkpoint_path: str,
    handler: Callable[[DataFrame], object],
) -> None:
    """Run :func:`drain` on a streaming aggregation, passing each batch's updated rows to ``handler``.

    Each batch is fully materialized first. State is committed as a side effect of computing the
    rows, so it would be lost if ``handler`` ran a plan that skips them.
    """
    drain(
        aggregated_df,
        checkpoint_path,
        lambda batch_df, _: handler(materialize(batch_df)),
        "update",
    )


def split_by_time(
    df: DataFrame, time_col: Column, n_chunks: int
) -> Iterator[DataFrame]:
    """Split ``df`` into ``n_chunks`` consecutive ranges of the integer column ``time_col``.

    A file source reads files as they appear, regardless of the order their rows were sent in. Writing
    and processing one chunk at a time preserves that order across batches.
    """
    min_time, max_time = df.agg(F.min(time_col), F.max(time_col)).first()
    min_time, max_time = min_time or 0, max_time or 0
    for chunk_index in range(n_chunks):
        start, end = (
            min_time + (max_time + 1 - min_time) * i // n_chunks
            for i in (chunk_index, chunk_index + 1)
        )
        yield df.where(time_col.between(start, end - 1))


def arrival_seconds() -> Column:
    """Return the message arrival time in seconds since the epoch."""
    return F.timestamp_diff(
        "SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("msg_ts")
    )
