"""Filters for stored bars, and joins to the benchmark and the symbol list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.config import BAR_COLUMNS, BENCHMARK
from candlemill.operators.joins import lookup_join_materialized
from candlemill.operators.ranking import with_row_numbers
from candlemill.operators.series import SERIES_ORDER


def exclude_benchmark(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return the bars of every symbol except the benchmark."""
    return bars.where(F.col("symbol") != benchmark)


def filter_benchmark(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return only the benchmark's bars."""
    return bars.where(F.col("symbol") == benchmark)


def get_benchmark_closes(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return one ``spy_close`` per date, taken from the benchmark's first stored bar for that date."""
    return (
        filter_benchmark(bars, benchmark)
        .groupBy("trade_date")
        .agg(F.min_by("close_price", "id").alias("spy_close"))
    )


def with_benchmark_close(
    df: DataFrame, bars: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Add ``spy_close`` by left-joining the benchmark closes from ``bars`` on the exact trade date.

    The broadcast side has one row per date, so it stays small regardless of the table size.
    """
    return df.join(
        F.broadcast(get_benchmark_closes(bars, benchmark)), "trade_date", "left"
    )


def get_stocks_with_benchmark(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return the non-benchmark bars with ``spy_close`` added."""
    return with_benchmark_close(exclude_benchmark(bars, benchmark), bars, benchmark)


def with_web_domain(df: DataFrame, domains: DataFrame) -> DataFrame:
    """Add each symbol's ``web_domain``, defaulting to an empty string for unmatched symbols.

    The lookup table grows with the symbol universe, so Spark decides from its size whether to broadcast it.
    """
    return lookup_join_materialized(
        df, domains.select("symbol", "web_domain"), ["symbol"]
    ).fillna("", ["web_domain"])


def filter_symbols(
    bars: DataFrame, symbols: DataFrame | Sequence[str] | None
) -> DataFrame:
    """Return the bars of the given symbols, or all bars if ``symbols`` is None."""
    if symbols is None:
        return bars
    if isinstance(symbols, DataFrame):
        return lookup_join_materialized(
            bars, symbols.select("symbol"), ["symbol"], "left_semi"
        )
    return bars.where(F.col("symbol").isin(list(symbols)))


def get_symbol_history(
    bars: DataFrame, symbols: DataFrame | Sequence[str] | None = None
) -> DataFrame:
    """Return the bars of the given symbols with ``seq``, the row number within each symbol's series."""
    numbered = with_row_numbers(
        filter_symbols(bars.select("id", *BAR_COLUMNS), symbols),
        ["symbol"],
        SERIES_ORDER,
        "seq",
    )
    return numbered.select("id", *BAR_COLUMNS, F.col("seq").cast("int"))


def latest_closes(bars: DataFrame) -> DataFrame:
    """Return each symbol's ``last_date`` and the ``close_date`` and ``close_price`` of its latest non-null close."""
    non_null_close = F.when(
        F.col("close_price").isNotNull(), F.struct(*SERIES_ORDER, "close_price")
    )
    latest = bars.groupBy("symbol").agg(
        F.max("trade_date").alias("last_date"), F.max(non_null_close).alias("bar")
    )
    return latest.select(
        "symbol",
        "last_date",
        F.col("bar.trade_date").alias("close_date"),
        "bar.close_price",
    )
