"""Explicit schemas and readers for the input tables, each a Parquet file or directory in the data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.config import PRICE_COLUMNS, PROBABILITY_COLUMNS
from candlemill.functions.numbers import finite_or_null

KEY_SCHEMA = "symbol string, trade_date date"
VALUE_SCHEMA = "open_price double, close_price double, high_price double, low_price double, volume bigint"
PROBABILITY_SCHEMA = ", ".join(f"{name} double" for name in PROBABILITY_COLUMNS)

SCHEMAS = {
    "stock_data": f"id bigint, {KEY_SCHEMA}, {VALUE_SCHEMA}, {PROBABILITY_SCHEMA}, ml_processed boolean",
    "bar_messages": "msg_partition bigint, msg_offset bigint, msg_ts timestamp_ntz, msg_key string, msg_value string",
    "quote_history": (
        "fetch_id bigint, row_no bigint, symbol string, quote_ts timestamp_ntz, "
        "open_price double, high_price double, low_price double, close_price double, volume double"
    ),
    "quote_documents": "response_id bigint, symbol string, fetched_at timestamp_ntz, payload string",
    "score_updates": f"update_id bigint, {KEY_SCHEMA}, {PROBABILITY_SCHEMA}, scored_at timestamp_ntz",
    "dashboard_lines": "line_no bigint, csv_line string",
    "signal_requests": "request_id bigint, requested_at timestamp_ntz, date_text string, horizon string, symbol string",
    "symbol_domains": "symbol string, web_domain string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with its declared schema, without any cleaning."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def with_finite_numbers(
    rows: DataFrame, columns: Sequence[str] = (*PRICE_COLUMNS, *PROBABILITY_COLUMNS)
) -> DataFrame:
    """Replace NaN and infinite values with null, the library's only representation of missing data."""
    return rows.withColumns({name: finite_or_null(F.col(name)) for name in columns})


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all bars and their probabilities, including the benchmark's, with non-finite values set to null."""
    return with_finite_numbers(read_table(spark, data_dir, "stock_data"))
