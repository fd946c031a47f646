"""The bar message topic, backed by either Kafka or a directory of Parquet files."""

import re
import time
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.config import BAR_KEY
from candlemill.operators.groups import ROWS_PER_TASK, compute_group_sizes
from candlemill.sources.folders import (
    commit_version,
    glob_paths,
    resolve_hadoop_path,
    make_folder,
    move,
    next_version,
    list_versions,
)
from candlemill.sources.messages import ARRIVAL_ORDER, encode_messages
from candlemill.sources.tables import SCHEMAS

# Cap a micro-batch at 1,000 tasks' worth of messages, which bounds reprocessing after a failure.
MAX_BATCH_MESSAGES = 1_000 * ROWS_PER_TASK

_SCHEMA = SCHEMAS["bar_messages"]
_MIN_FILES_PER_BATCH = 8
# Spark ignores directories whose names start with an underscore.
_STAGING_DIR = "_deliveries"
# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def _utc_time(microseconds: Column) -> Column:
    return F.timestamp_add("MICROSECOND", microseconds, _epoch())


class Topic(Protocol):
    """Interface for publishing and consuming bar messages."""

    def publish(self, bars: DataFrame, order_by: Sequence[str]) -> None:
        """Publish one message per bar, ordered by ``order_by`` within each symbol and date."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages from the earliest offset, using the ``bar_messages`` schema."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for replays and deployments without a broker.

    Spark processes files in modification time order. Writers set these times explicitly, so the batch
    size limit never affects which duplicate of a bar is read first. On storage that manages its own
    modification times, set the limit to None. Concurrent writers are not supported.
    """

    path: str
    max_messages_per_batch: int | None = MAX_BATCH_MESSAGES

    @property
    def _file_messages(self) -> int:
        """Maximum messages per file. A batch spans several files, so small trailing files still leave it mostly full."""
        return min(
            max(
                (self.max_messages_per_batch or MAX_BATCH_MESSAGES)
                // _MIN_FILES_PER_BATCH,
                1,
            ),
            ROWS_PER_TASK,
        )

    def append(self, messages: DataFrame) -> None:
        """Append recorded messages that already have a timestamp, partition and offset."""
        self._deliver(messages.orderBy(*ARRIVAL_ORDER))

    def publish(self, bars: DataFrame, order_by: Sequence[str]) -> None:
        """Publish bars as messages ordered after all existing ones, without scanning the topic."""
        versions = list_versions(bars.sparkSession, f"{self.path}/{_STAGING_DIR}")
        metadata = versions[-1].notes if versions else {}
        sent_at = max(time.time_ns() // 1_000, metadata.get("last_time", 0) + 1)
        # Ordering only matters per bar key. Sort each key within one task, unless it has too many rows.
        sorted_bars = compute_group_sizes(bars, BAR_KEY, spillable=True).route(
            bars,
            lambda small: small.repartition(*BAR_KEY).sortWithinPartitions(*order_by),
            lambda large: large.orderBy(*order_by),
        )
        offset = (
            F.monotonically_increasing_id() % _ROWS_PER_PARTITION
            + metadata.get("last_offset", 0)
            + 1
        )
        self._deliver(
            encode_messages(sorted_bars).select(
                F.spark_partition_id().cast("bigint").alias("msg_partition"),
                offset.alias("msg_offset"),
                _utc_time(F.lit(sent_at)).alias("msg_ts"),
                "msg_key",
                "msg_value",
            )
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, oldest files first."""
        max_files = (
            self.max_messages_per_batch
            and self.max_messages_per_batch // self._file_messages
        )
        return read_folder_stream(spark, self.path, _SCHEMA, max_files)

    def _deliver(self, messages: DataFrame) -> None:
        last_time = F.max(F.timestamp_diff("MICROSECOND", _epoch(), "msg_ts"))
        append_stream_files(
            messages,
            self.path,
            self._file_messages,
            last_time=last_time,
            last_offset=F.max("msg_offset"),
        )


def append_stream_files(
    rows: DataFrame, path: str, rows_per_file: int = ROWS_PER_TASK, **aggregates: Column
) -> None:
    """Append ``rows`` to a streaming source directory so that the files are processed in order.

    Files are written to a staging directory, then moved into place with increasing modification times.
    ``aggregates`` are computed over the rows and stored as metadata in the directory's commit log.
    """
    spark = rows.sparkSession
    staging_path = f"{path}/{_STAGING_DIR}"
    version = next_version(staging_path, list_versions(spark, staging_path), "delivery")
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(version.path)
    stats = (
        spark.read.schema(rows.schema)
        .parquet(version.path)
        .agg(*aggregates.values())
        .first()
        if aggregates
        else ()
    )
    file_names = sorted(
        (name for (name,) in glob_paths(spark, version.path, "part-*")),
        key=_parse_part_file_index,
    )
    first_mtime = max(time.time_ns() // 1_000_000, version.notes.get("next_stamp", 0))
    commit_version(
        spark,
        version,
        **dict(zip(aggregates, stats)),
        next_stamp=first_mtime + len(file_names),
    )
    for mtime, name in enumerate(file_names, first_mtime):
        file_system, hadoop_path = resolve_hadoop_path(spark, f"{version.path}/{name}")
        file_system.setTimes(hadoop_path, mtime, -1)
        move(spark, f"{version.path}/{name}", f"{path}/{name}")


def _parse_part_file_index(name: str) -> tuple[int, int]:
    """Parse the task's partition index and per-task file counter from a part file name."""
    return tuple(map(int, re.match(r"part-(\d+)-.*c(\d+)\.", name).groups()))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    When the batch size is limited, messages in earlier micro-batches are treated as having arrived first.
    """

    servers: str
    name: str = "stock_data"
    max_messages_per_batch: int | None = MAX_BATCH_MESSAGES
    # Split a hot partition into several offset ranges to avoid a straggler task.
    max_messages_per_task: int = ROWS_PER_TASK

    def publish(self, bars: DataFrame, order_by: Sequence[str]) -> None:
        """Publish bars to Kafka. Ordering only matters per bar key, so each key is written by a single task."""
        sorted_messages = encode_messages(
            bars.repartition(*BAR_KEY).sortWithinPartitions(*order_by)
        )
        records = sorted_messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).option("topic", self.name).save()

    def read_options(self) -> dict[str, str]:
        """Return the Kafka source options."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(self.max_messages_per_task),
        }
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return options

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages still retained by the brokers."""
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.read_options()).load()
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the ``bar_messages`` schema, with timestamps in UTC."""
    return records.select(
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        _utc_time(F.unix_micros("timestamp")).alias("msg_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def read_folder_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet directory, creating it if needed so the query can start before any files arrive."""
    make_folder(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)
