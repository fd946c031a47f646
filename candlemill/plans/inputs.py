"""Shared helpers for reading plan inputs from a data directory and creating workspaces."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.config import ALL_TIME, Period
from candlemill.jobs.home import Home
from candlemill.operators.bars import exclude_benchmark
from candlemill.operators.groups import ensure_min_partitions
from candlemill.scratch import new_shared_path
from candlemill.sources.messages import decode_messages
from candlemill.sources.quotes import Feed, document_feed, history_feed
from candlemill.sources.tables import read_bars, read_table


def read_stocks(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Read the stored bars for a period, excluding the benchmark."""
    return exclude_benchmark(read_bars(spark, data_dir)).where(period.holds())


def read_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the recorded messages, returning the outcome and bar for each."""
    return decode_messages(
        ensure_min_partitions(read_table(spark, data_dir, "bar_messages"))
    )


def read_documents(spark: SparkSession, data_dir: str) -> Feed:
    """Read the raw JSON responses as a feed."""
    return document_feed(
        ensure_min_partitions(read_table(spark, data_dir, "quote_documents"))
    )


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[Feed, Feed]:
    """Read the raw quote history downloads and the raw JSON responses as a pair of feeds."""
    return history_feed(read_table(spark, data_dir, "quote_history")), read_documents(
        spark, data_dir
    )


def create_empty_home(spark: SparkSession, purpose: str) -> Home:
    """Create an empty workspace under the shared directory."""
    return Home(spark, new_shared_path(spark, purpose))


def create_home_with_stored_bars(
    spark: SparkSession, data_dir: str, purpose: str
) -> Home:
    """Create a workspace seeded with a copy of the stored bars, leaving the source table unchanged."""
    workspace = create_empty_home(spark, purpose)
    workspace.store.load(read_table(spark, data_dir, "stock_data"))
    return workspace
