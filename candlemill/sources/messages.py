"""Bar messages: flat JSON objects with a symbol, a date, four prices and a volume."""

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.config import BAR_COLUMNS, BAR_KEY, BAR_VALUE_COLUMNS, PRICE_COLUMNS
from candlemill.functions.text import (
    STRICT_JSON_OPTIONS,
    parse_date,
    parse_decimal,
    parse_finite,
    parse_integer,
    parse_json_object,
)
from candlemill.operators.ranking import first_per_key, last_per_key
from candlemill.operators.shape import with_pushdown_barrier

MESSAGE_KEYS = ("symbol", "date", *BAR_VALUE_COLUMNS)
END_MARKER_KEY = "end_of_data"
JSON_OUTPUT = {"ignoreNullFields": "false"}

# A message is identified by its topic partition and offset.
MESSAGE_ID = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("msg_ts", *MESSAGE_ID)

VALID = "valid"
END_MARKER = "end_marker"

# Canonical format: all keys in standard order, a symbol without escapes, and numbers that cannot overflow.
_INTEGER_PATTERN = r"(?:0|[1-9]\d{0,17}+)"
_CANONICAL_MESSAGE_PATTERN = (
    r'\A\{"symbol": ?"[^"\\\x00-\x1f]*+", ?"date": ?"[1-9]\d{3}-\d\d-\d\d"'
    + "".join(
        rf', ?"{price}": ?{_INTEGER_PATTERN}(?:\.\d++)?' for price in PRICE_COLUMNS
    )
    + rf', ?"volume": ?{_INTEGER_PATTERN}\}}\z'
)
# When parsed as a string, an unquoted NaN or Infinity is returned in quotes.
_NON_FINITE_PATTERN = r'\A("?)(?:NaN|-?Infinity)\1\z'
# Matches any non-string JSON value parsed as a string, but also some real strings, such as the ticker 7203.
_MAYBE_NON_STRING_PATTERN = r'\A(?:[-\d"\[{]|true\z|false\z)'


def message_fields() -> list[Column]:
    """Return the bar columns aliased to their JSON keys, in message order."""
    return [F.col(column).alias(key) for column, key in zip(BAR_COLUMNS, MESSAGE_KEYS)]


def encode_messages(bars: DataFrame) -> DataFrame:
    """Add ``msg_value`` (the bar as JSON) and ``msg_key`` (the symbol, to preserve per-symbol ordering)."""
    payload = F.to_json(F.struct(*message_fields()), JSON_OUTPUT)
    return bars.withColumns({"msg_key": F.col("symbol"), "msg_value": payload})


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each message, adding its validation ``outcome`` and the bar columns (null unless valid).

    The other outcomes are ``malformed``, ``end_marker``, ``missing_field``, ``bad_date`` and
    ``bad_value``. Supports both batch and streaming DataFrames.

    Nearly all messages use the producers' canonical format. A regex fast path validates those
    at a fraction of the cost of JSON parsing; only the rest fall back to the JSON parser.
    """
    token_cols, parsed_cols, result_cols = _build_decoding_steps(
        messages.sparkSession.sparkContext
    )
    decoded = with_pushdown_barrier(
        with_pushdown_barrier(messages, **token_cols).withColumns(parsed_cols),
        **result_cols,
    )
    masked = decoded.withColumn(
        "_bar", F.when(F.col("outcome") == VALID, F.col("_bar"))
    )
    return masked.select(*messages.columns, "outcome", "_bar.*")


@lru_cache(maxsize=1)
def _build_decoding_steps(context: SparkContext) -> tuple[dict[str, Column], ...]:
    """Build each step's column expressions, cached per ``context`` to avoid rebuilding them every micro-batch."""
    payload, tokens, canonical_bar, fields = map(
        F.col, ("msg_value", "_pieces", "_plain", "_fields")
    )
    is_canonical = tokens.isNotNull()
    schema = ", ".join(f"{key} string" for key in MESSAGE_KEYS)
    canonical_outcome = F.when(
        canonical_bar["trade_date"].isNull(), "bad_date"
    ).otherwise(VALID)
    return (
        {
            "_pieces": F.when(
                payload.rlike(_CANONICAL_MESSAGE_PATTERN), F.split(payload, '"')
            )
        },
        {
            "_plain": _parse_canonical_bar(tokens),
            "_fields": F.when(~is_canonical, parse_json_object(payload, schema)),
        },
        {
            "outcome": F.when(is_canonical, canonical_outcome).otherwise(
                _classify_message(payload, fields)
            ),
            "_bar": F.when(is_canonical, canonical_bar).otherwise(
                _parse_bar_fields(fields)
            ),
        },
    )


def _parse_canonical_bar(tokens: Column) -> Column:
    """Parse a bar from a canonical message split on double quotes. Numeric tokens look like ``: 1.5, ``."""
    numbers = {
        name: F.btrim(F.get(tokens, 10 + 2 * i), F.lit(":, }"))
        for i, name in enumerate(BAR_VALUE_COLUMNS)
    }
    return F.struct(
        F.get(tokens, 3).alias("symbol"),
        F.get(tokens, 7).try_cast("date").alias("trade_date"),
        *(numbers[price].try_cast("double").alias(price) for price in PRICE_COLUMNS),
        numbers["volume"].try_cast("bigint").alias("volume"),
    )


def _parse_bar_fields(fields: Column) -> Column:
    return F.struct(
        fields["symbol"].alias("symbol"),
        parse_date(fields["date"]).alias("trade_date"),
        *(parse_finite(fields[price]).alias(price) for price in PRICE_COLUMNS),
        parse_integer(fields["volume"]).alias("volume"),
    )


def _classify_message(payload: Column, fields: Column) -> Column:
    """Return the validation outcome, reparsing only if a field is null or the symbol may not be a string."""

    def has_keys(*keys: str) -> Column:
        """Check that all ``keys`` are present. JSON nulls are replaced with 0, so only missing keys parse as null."""
        without_nulls = F.regexp_replace(payload, r"(?<=[:\s])null", "0")
        parsed = F.from_json(
            without_nulls,
            ", ".join(f"{key} string" for key in keys),
            STRICT_JSON_OPTIONS,
        )
        return F.forall(
            F.array(parsed),
            lambda values: F.concat(*(values[key] for key in keys)).isNotNull(),
        )

    has_missing_key = F.concat(
        *(fields[key] for key in MESSAGE_KEYS)
    ).isNull() & ~has_keys(*MESSAGE_KEYS)

    symbol = fields["symbol"]
    symbol_type = F.schema_of_variant(
        F.from_json(payload, "symbol variant", STRICT_JSON_OPTIONS)["symbol"]
    )
    has_bad_value = symbol.isNull() | (
        symbol.rlike(_MAYBE_NON_STRING_PATTERN) & ~symbol_type.eqNullSafe("STRING")
    )
    has_bad_value |= (
        parse_integer(fields["volume"]).isNull() & fields["volume"].isNotNull()
    )
    for price in PRICE_COLUMNS:
        has_bad_value |= parse_decimal(fields[price]).isNull() & ~fields[price].rlike(
            _NON_FINITE_PATTERN
        )

    return (
        F.when(fields.isNull(), "malformed")
        .when(
            has_missing_key,
            F.when(has_keys(END_MARKER_KEY), END_MARKER).otherwise("missing_field"),
        )
        .when(parse_date(fields["date"]).isNull(), "bad_date")
        .when(has_bad_value, "bad_value")
        .otherwise(VALID)
    )


def get_valid_bars(decoded: DataFrame) -> DataFrame:
    """Return the bars from valid messages, with each message's timestamp, partition and offset."""
    return decoded.where(F.col("outcome") == VALID).select(*BAR_COLUMNS, *ARRIVAL_ORDER)


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return messages that are neither valid bars nor end markers, with their payload and rejection ``reason``."""
    rejected = decoded.where(~F.col("outcome").isin(VALID, END_MARKER))
    return rejected.select(
        *ARRIVAL_ORDER, "msg_value", F.col("outcome").alias("reason")
    )


def deduplicate_keep_first(decoded: DataFrame) -> DataFrame:
    """Return the earliest valid bar per symbol and date, with the valid message count as ``n_messages``."""
    return first_per_key(
        get_valid_bars(decoded), BAR_KEY, ARRIVAL_ORDER, count_as="n_messages"
    )


def deduplicate_keep_last(decoded: DataFrame) -> DataFrame:
    """Return the latest valid bar per symbol and date, i.e. the provider's most recent revision."""
    return last_per_key(get_valid_bars(decoded), BAR_KEY, ARRIVAL_ORDER)
