"""Technical indicators computed over each stock's bars, ordered by trade date."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.config import BAR_KEY, HORIZONS
from candlemill.operators import indicators
from candlemill.operators.series import Series, partition_series
from candlemill.operators.smoothing import smooth
from candlemill.plans.inputs import read_stocks
from candlemill.scratch import new_shared_path
from candlemill.sources.keyed_table import KeyedTable
from candlemill.streaming.derived import FeatureTable


def _read_series(spark: SparkSession, data_dir: str, *more: str) -> Series:
    bars = read_stocks(spark, data_dir).select("id", *BAR_KEY, "close_price", *more)
    return partition_series(bars, before=indicators.LOOKBACK)


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple moving averages of the close, null until there is a full window of consecutive closes."""
    bars = indicators.with_close_statistics(_read_series(spark, data_dir)).bars()
    return bars.select("id", *BAR_KEY, *indicators.SMA_COLUMNS)


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the close, seeded with each stock's first close."""
    return smooth(_read_series(spark, data_dir), indicators.AVERAGE_LENGTHS).drop(
        "close_price"
    )


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each horizon's MACD line (fast EMA minus slow EMA) and its signal line."""
    return smooth(_read_series(spark, data_dir), horizons=HORIZONS).select(
        "id", *BAR_KEY, *indicators.MACD_COLUMNS
    )


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in close price, in currency units, over six lookback periods."""
    return (
        indicators.with_momentum(_read_series(spark, data_dir))
        .bars()
        .drop("close_price")
    )


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of the close for six window sizes."""
    bars = indicators.with_close_statistics(_read_series(spark, data_dir)).bars()
    return bars.select("id", *BAR_KEY, *indicators.VOLATILITY_COLUMNS)


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index: recent gains as a percentage of total absolute price changes."""
    return indicators.with_rsi(_read_series(spark, data_dir)).bars().drop("close_price")


def rule_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule-based buy signal: an uptrend on above-average volume."""
    return (
        indicators.with_rule_signal(_read_series(spark, data_dir, "volume"))
        .bars()
        .drop("close_price", "volume")
    )


def indicator_panel(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write all forty indicator and rule columns to a feature table, overwriting any previous run."""
    table = KeyedTable(
        spark,
        path or new_shared_path(spark, "features"),
        FeatureTable.schema,
        FeatureTable.key,
    )
    return table.replace(indicators.build_indicator_panel(read_stocks(spark, data_dir)))


def macd_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a MACD line crosses its signal line."""
    return indicators.find_macd_crossovers(read_stocks(spark, data_dir))
