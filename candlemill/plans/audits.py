"""Coverage and data quality audits for the stored bars and the feeds."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import audits, bars, serving, sketches
from candlemill.plans.inputs import read_decoded, read_feeds, read_stocks
from candlemill.sources.messages import get_valid_bars
from candlemill.sources.tables import read_bars, read_table


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts, dates and scoring progress for each symbol in the stock universe."""
    return audits.symbol_coverage(read_stocks(spark, data_dir))


def symbol_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar history, with row numbers, for every symbol on the symbol list."""
    return bars.get_symbol_history(
        read_bars(spark, data_dir), read_table(spark, data_dir, "symbol_domains")
    )


def latest_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's latest known close, its staleness and the company's web domain."""
    return serving.compute_close_freshness(
        read_stocks(spark, data_dir), read_table(spark, data_dir, "symbol_domains")
    )


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars with missing or invalid values, duplicate dates or split-like price jumps."""
    return audits.find_bar_anomalies(read_bars(spark, data_dir))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each stock's history, which make indicator windows span more days than intended."""
    return audits.missing_trading_days(read_bars(spark, data_dir))


def scoring_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each symbol's pending rows have not been scored yet."""
    return audits.scoring_backlog(read_stocks(spark, data_dir))


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find re-sent closes that differ from the stored values and are ignored by first-write-wins ingestion."""
    return audits.ignored_corrections(
        get_valid_bars(read_decoded(spark, data_dir)), read_bars(spark, data_dir)
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest closes from the two providers."""
    history, documents = read_feeds(spark, data_dir)
    return audits.reconcile_feeds(history.bars, documents.bars)


def feed_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the downloads, responses and entries rejected during publishing, with the reason for each."""
    history, documents = read_feeds(spark, data_dir)
    return history.problems.unionByName(documents.problems)


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct symbol and bar counts to measure replays in the topic."""
    return sketches.count_distinct_bars_per_day(
        get_valid_bars(read_decoded(spark, data_dir))
    )
