"""Ingestion of bars and scores into the store, and CSV exports.

Plans that modify the store run against a copy of the stored bars under the shared directory.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.config import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    BENCHMARK,
    BUY_FLAG_COLUMNS,
    FIRST_QUOTE_DATE,
    PRICE_COLUMNS,
    PROBABILITY_COLUMNS,
)
from candlemill.functions.signals import buy_flags
from candlemill.jobs import exports
from candlemill.jobs.maintenance import SplitStore, backfill
from candlemill.jobs.publish import publish_feed, read_archive
from candlemill.jobs.scoring import ScoringSettings, train_and_score
from candlemill.jobs.sync import sync_database
from candlemill.models.features import build_labelled_panel
from candlemill.models.forest import Forests
from candlemill.operators.bars import exclude_benchmark
from candlemill.operators.series import with_duplicate_numbers
from candlemill.plans.inputs import (
    create_empty_home,
    create_home_with_stored_bars,
    read_decoded,
    read_documents,
    read_feeds,
)
from candlemill.scratch import materialize, new_shared_path
from candlemill.sources.messages import (
    MESSAGE_ID,
    encode_messages,
    deduplicate_keep_first,
    deduplicate_keep_last,
)
from candlemill.sources.quotes import Feed, history_feed
from candlemill.sources.relational import RelationalStore, embedded_database
from candlemill.sources.store import apply_score_updates
from candlemill.sources.tables import read_bars, read_table

log = logging.getLogger(__name__)


def _publish(spark: SparkSession, feed: Feed) -> DataFrame:
    workspace = create_empty_home(spark, "publish")
    publish_feed(feed, workspace.topic, workspace.archive, workspace.feed_problems)
    return read_archive(spark, workspace.archive)


def publish_quote_history(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_QUOTE_DATE,
    end: date | None = None,
) -> DataFrame:
    """Publish the raw quote history downloads as bar messages and return the archive."""
    return _publish(
        spark, history_feed(read_table(spark, data_dir, "quote_history"), start, end)
    )


def publish_quote_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw JSON responses as bar messages and return the archive."""
    return _publish(spark, read_documents(spark, data_dir))


def bars_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored bar to a message key and JSON value for republishing."""
    return encode_messages(read_bars(spark, data_dir)).select(
        "id", "msg_key", "msg_value"
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each recorded message into a typed bar or a rejection reason."""
    return read_decoded(spark, data_dir).select(*MESSAGE_ID, "outcome", *BAR_COLUMNS)


def dedup_first_arrival(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Rebuild the bar table in one batch, keeping the first valid message per symbol and trade date."""
    bars = deduplicate_keep_first(read_decoded(spark, data_dir)).select(
        *BAR_COLUMNS, *MESSAGE_ID, "n_messages"
    )
    return materialize(bars, path or new_shared_path(spark, "rebuilt-bars"))


def backfill_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing bars from the feeds, preferring the quote history feed, and return the inserted rows."""
    store = create_home_with_stored_bars(spark, data_dir, "backfill").store
    return backfill(store, read_feeds(spark, data_dir)).select(
        *BAR_COLUMNS, "feed", "feed_id"
    )


def upsert_corrected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each bar's prices from its latest valid message and return all rows in the store."""
    store = create_home_with_stored_bars(spark, data_dir, "corrections").store
    store.correct_bars(deduplicate_keep_last(read_decoded(spark, data_dir)))
    change_type = F.when(F.col("msg_offset").isNull(), "updated").otherwise("inserted")
    outcome = F.when(F.col("priced_in").isNull(), "unchanged").otherwise(change_type)
    bars = with_duplicate_numbers(
        store.read().select("id", *BAR_COLUMNS, outcome.alias("outcome"))
    )
    return bars.select(*BAR_KEY, "copy_no", *BAR_VALUE_COLUMNS, "outcome")


def pending_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the score write-back, returning the pending rows it would update and their new scores."""
    scored = apply_score_updates(
        read_bars(spark, data_dir), read_table(spark, data_dir, "score_updates")
    )
    return scored.select("id", *BAR_KEY, *PROBABILITY_COLUMNS, "update_id")


def score_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply external score updates to pending rows and return all rows in the store."""
    store = create_home_with_stored_bars(spark, data_dir, "writeback").store
    log.info(
        "Scored %d rows",
        store.write_scores(read_table(spark, data_dir, "score_updates")).count(),
    )
    flagged = store.read().withColumns(buy_flags())
    return flagged.select(
        "id",
        *BAR_KEY,
        *PROBABILITY_COLUMNS,
        *BUY_FLAG_COLUMNS,
        "ml_processed",
        "update_id"
    )


def train_score_and_store(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = ScoringSettings()
) -> DataFrame:
    """Run the scoring job (retrain, score pending rows, export) and return the stock rows."""
    workspace = create_home_with_stored_bars(spark, data_dir, "scoring")
    train_and_score(workspace.store, workspace.exports, settings)
    flagged = exclude_benchmark(workspace.store.read(), settings.benchmark).withColumns(
        buy_flags(settings.threshold)
    )
    newly_scored = F.col("update_id").isNotNull().alias("newly_scored")
    return flagged.select(
        "id",
        *BAR_KEY,
        "close_price",
        *PROBABILITY_COLUMNS,
        *BUY_FLAG_COLUMNS,
        "ml_processed",
        newly_scored
    )


def split_store_tables(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Split the store into bar and score tables, quarantining duplicate bars, and return the signal view."""
    return (
        SplitStore(spark, path or new_shared_path(spark, "split-store"))
        .load(read_bars(spark, data_dir))
        .signals()
    )


def sync_relational_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new bars and scores to a database over JDBC and return its bar table.

    This uses an embedded database seeded with a copy of the stored bars. Use
    :func:`candlemill.jobs.sync.sync_database` for a database that is reachable from a cluster.
    """
    with embedded_database(spark) as url:
        database = RelationalStore(spark, url)
        database.create(read_bars(spark, data_dir).withColumns(buy_flags()))
        incoming_bars = deduplicate_keep_first(read_decoded(spark, data_dir))
        sync_database(
            database, incoming_bars, read_table(spark, data_dir, "score_updates")
        )
        synced = materialize(database.read())
    return with_duplicate_numbers(synced).select(
        *BAR_KEY, "copy_no", *BAR_VALUE_COLUMNS, *PROBABILITY_COLUMNS, "ml_processed"
    )


def export_signals_csv(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export the stock rows with their scores and buy flags for the dashboard, and read them back."""
    return exports.export_signals(
        read_bars(spark, data_dir), path or new_shared_path(spark, "signals-csv")
    )


def export_features_csv(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export every stock row's indicators with scores from retrained forests, and read them back."""
    panel = materialize(
        build_labelled_panel(read_bars(spark, data_dir), *PRICE_COLUMNS)
    )
    return exports.export_features(
        Forests.fit(panel).score(panel), path or new_shared_path(spark, "features-csv")
    )


def export_benchmark_csv(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Export the benchmark's closes, and read them back."""
    return exports.export_benchmark(
        read_bars(spark, data_dir),
        path or new_shared_path(spark, "benchmark-csv"),
        benchmark,
    )


def export_latest_rows(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    limit: int = exports.LATEST_ROWS,
) -> DataFrame:
    """Export the latest bars as a report, and read them back."""
    return exports.export_latest(
        read_bars(spark, data_dir), path or new_shared_path(spark, "latest-csv"), limit
    )
