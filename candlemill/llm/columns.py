"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside a higher-order function's lambda for every element,
    which would make processing time quadratic in the text length.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty(text: Column) -> Column:
    """Cast ``text`` to string, replacing null with an empty string."""
    return F.coalesce(text.cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)


def group_key(*columns: Column) -> Column:
    """Hash any combination of columns into a 16-byte join key, treating null as a distinct value."""
    return F.unhex(
        F.md5(F.to_json(F.array(*(column.cast("string") for column in columns))))
    )


def document_key(doc_id: Column, text: Column) -> Column:
    """Build a non-null join key that distinguishes documents with null or duplicate ids.

    Keys sort by id, nulls last, and then by a hash of the text.
    """
    fields = (
        doc_id.isNull(),
        F.coalesce(doc_id.cast("long"), F.lit(0)),
        F.xxhash64(text.cast("string")),
    )
    # Cast to the exact type the key has when read from Parquet, so joins can reuse an existing shuffle on it.
    return F.struct(*fields).cast(
        "struct<unnamed: boolean, doc_id: long, text_hash: long>"
    )
