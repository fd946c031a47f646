"""Strict conversion between strings and typed values. Malformed input parses to null."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.numbers import finite_or_null

# Spark's casts alone would also accept "2024", "2024-01-05T10:00", "1d" and "0x1p3".
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
# Matches unquoted tokens that the parser accepts as infinite, other than Infinity and -Infinity.
_UNSUPPORTED_INFINITY_PATTERN = (
    r'\A(?:[^"I+]++|"(?:[^"\\]++|\\.)*+"|I(?!NF)|\+(?!I))*+[I+]'
)
# Randomize internal field names so input cannot collide with or spoof them.
_PAIR, _IS_SECOND, _CORRUPT = (f"_{uuid.uuid4().hex}" for _ in range(3))


def parse_date(text: Column) -> Column:
    """Parse a valid year-month-day date, with optional zero padding and no surrounding characters."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double; overflow gives an infinite value."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_finite(text: Column) -> Column:
    """Parse a decimal number as a finite double; overflow gives null."""
    return finite_or_null(parse_decimal(text))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with no fractional part or exponent."""
    return text.try_cast("bigint")


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    normalized = F.lower(text)
    return F.when(normalized == "true", True).when(normalized == "false", False)


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` into a struct of ``fields_ddl``; null unless it is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the input is
    wrapped in an array with a sentinel that must parse as the second element. The parser also
    continues past some syntax errors, which only show up in the corrupt record column.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_PAIR}":['), text, F.lit(f',{{"{_IS_SECOND}":true}}]}}')
    )
    has_unsupported_infinity = (
        text.contains("INF") | text.contains("+I")
    ) & text.rlike(_UNSUPPORTED_INFINITY_PATTERN)
    schema = (
        f"{_PAIR} array<struct<{fields_ddl}, {_IS_SECOND} boolean>>, {_CORRUPT} string"
    )
    parsed = F.from_json(
        F.when(~has_unsupported_infinity, wrapped),
        schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT},
    )

    def extract_valid_object(wrapper: Column) -> Column:
        pair = wrapper[_PAIR]
        return F.when(
            wrapper[_CORRUPT].isNull()
            & (F.size(pair) == 2)
            & F.get(pair, 1)[_IS_SECOND],
            F.get(pair, 0),
        )

    # Bind the result to a lambda variable so the JSON is parsed once, however often it is referenced.
    return F.transform(F.array(parsed), extract_valid_object)[0]


def format_money(amount: Column) -> Column:
    """Format as ``$1,234.50``, rounding the exact binary value half to even, or as ``NA`` for null."""
    # Spark prints only enough digits to distinguish doubles, which is too few for cents at 2^46 and above.
    integer_part = F.when(F.abs(amount) >= 2**46, amount.try_cast("bigint"))
    large_amount_text = F.concat(
        F.format_number(integer_part, 0),
        F.substring(F.format_number(F.abs(amount - integer_part), 2), 2, 3),
    )
    return F.coalesce(
        F.concat(F.lit("$"), F.coalesce(large_amount_text, F.format_number(amount, 2))),
        F.lit("NA"),
    )


def format_us_date(date_col: Column) -> Column:
    """Format a date as month/day/year, e.g. ``01/05/2024``."""
    return F.date_format(date_col, "MM/dd/yyyy")


def format_iso_midnight(date_col: Column) -> Column:
    """Like ``2024-01-05T00:00:00``."""
    return F.concat(date_col.cast("string"), F.lit("T00:00:00"))
