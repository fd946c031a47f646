"""Tests for message and CSV parsing and for value formatting. All corrupted input is synthetic."""

import json
import random
from datetime import date, datetime, timezone

from pyspark.sql import functions as F
from candlemill.functions.text import format_iso_midnight, format_money, format_us_date
from candlemill.sources.messages import decode_messages
from candlemill.sources.tables import SCHEMAS
from candlemill.sources.topic import KafkaTopic, from_kafka_records
from tests import brute_force
from tests.odd_tables import make_corrupted_messages, message_text

SAMPLE_PRICE_BAR = dict(
    symbol="AAA",
    trade_date=date(2024, 2, 29),
    open_price=1.5,
    close_price=20.25,
    high_price=30,
    low_price=0.5,
    volume=1200,
)


def _inject_typos(rng: random.Random, text: str) -> str:
    for _ in range(rng.choice([1, 1, 2, 3])):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", *'"\\{}[],: \t\n-.0123eEx', "null"])
            + text[index + rng.randrange(3) :]
        )
    return text


def test_decoding_fuzzed_messages_matches_reference_json_parser(spark):
    rng = random.Random(3)
    valid_payloads = [
        message_text(SAMPLE_PRICE_BAR),
        message_text(SAMPLE_PRICE_BAR, low_price=None, note={"a": ["b"]}),
    ]
    payloads = [
        *make_corrupted_messages(SAMPLE_PRICE_BAR),
        *(
            _inject_typos(rng, payload)
            for payload in valid_payloads
            for _ in range(10_000)
        ),
    ]
    decoded_rows = decode_messages(
        spark.createDataFrame([(payload,) for payload in payloads], "msg_value string")
    ).collect()
    assert len(decoded_rows) == len(payloads)
    for payload, *actual in decoded_rows:
        expected = brute_force.decode(payload)
        assert actual == [*expected, *[None] * (len(actual) - len(expected))], payload


def test_adversarial_messages_are_classified_correctly(spark):
    valid_payload = message_text(SAMPLE_PRICE_BAR)
    nested_array = "[" * 1_100 + "]" * 1_100
    cases = {
        valid_payload + ',{"__is_second":true}]} junk': "malformed",
        valid_payload + '],"__pair":[' + valid_payload: "malformed",
        valid_payload[:-1] + ', "__is_second": "x", "__corrupt": 1}': "valid",
        valid_payload[:-1] + f', "extra": {nested_array}}}': "valid",
        valid_payload[:-1] + f', "extra": {"7" * 5_000}}}': "valid",
        valid_payload[:-1].replace("20.25", "null")
        + f', "extra": {nested_array}}}': "valid",
        valid_payload[:-1].replace("volume", "amount")
        + f', "extra": {nested_array}}}': "missing_field",
        valid_payload[:-1]
        + ', "note": "\\"+INF, or: null\\null", "volume": null}': "valid",
        '{"end_of_data":null}': "end_marker",
        **{
            valid_payload.replace("20.25", price): "malformed"
            for price in ("+INF", "-INF", "+Infinity")
        },
        **{
            valid_payload.replace("20.25", price): "valid"
            for price in ("NaN", "Infinity", "-Infinity")
        },
        **{
            valid_payload.replace("20.25", json.dumps(price)): "bad_value"
            for price in ('"NaN', 'NaN"')
        },
    }
    decoded_df = decode_messages(
        spark.createDataFrame([(payload,) for payload in cases], "msg_value string")
    )
    assert dict(decoded_df.select("msg_value", "outcome").collect()) == cases


def test_kafka_records_convert_to_messages_with_utc_timestamps(spark):
    record = (
        2,
        7,
        datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc),
        "Å".encode(),
        b"{}",
    )
    schema = (
        "partition int, offset bigint, timestamp timestamp, key binary, value binary"
    )
    messages_df = from_kafka_records(spark.createDataFrame([record], schema))
    assert (
        ", ".join(" ".join(column) for column in messages_df.dtypes)
        == SCHEMAS["bar_messages"]
    )
    assert tuple(messages_df.first()) == (2, 7, datetime(2025, 3, 9, 2, 30), "Å", "{}")


def test_kafka_reads_from_earliest_offset_in_bounded_batches():
    options = KafkaTopic(
        "broker.example:9092", max_messages_per_batch=5_000
    ).read_options()
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "earliest",
        "5000",
    )


def test_format_money_rounds_exact_binary_value(spark):
    amounts = [n / 1000 for n in range(-3_000, 3_000)] + [
        1234.565,
        999_999.995,
        207_194.875,
        1e15 + 0.125,
        -0.0,
        1e-9,
    ]
    formatted_df = spark.createDataFrame(
        [(a,) for a in [*amounts, None]], "a double"
    ).select(format_money(F.col("a")))
    assert [row[0] for row in formatted_df.collect()] == [
        *(f"${amount:,.2f}" for amount in amounts),
        "NA",
    ]


def test_formats_us_and_iso_dates(spark):
    date_column = F.lit(date(2024, 1, 5))
    formatted_row = (
        spark.range(1)
        .select(format_us_date(date_column), format_iso_midnight(date_column))
        .first()
    )
    assert tuple(formatted_row) == ("01/05/2024", "2024-01-05T00:00:00")
