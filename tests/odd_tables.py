"""Small test tables that cover every edge case the jobs must handle.

All symbols, prices and domains, and the corrupted messages, documents and CSV lines, are
synthetic test data.
"""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from candlemill.config import BAR_VALUE_COLUMNS, PRICE_COLUMNS, PROBABILITY_COLUMNS
from candlemill.sources.tables import SCHEMAS

# Smaller than the longest window and holding period, so that both span several segments.
TINY_GROUP_LIMIT = 64

HOT_SYMBOL = "HOT"
HOT_DAY = date(2024, 3, 6)
EDGE_CASE_SYMBOLS = [
    "spy",
    "SPY ",
    " ÅB",
    'A, "B" \\ C',
    "two\nlines",
    "cr\r\nlf",
    "",
    "7203",
    "#1",
    "null",
]
DAYS = [date(2020, 10, 1) + timedelta(days=3 * n) for n in range(620)]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(output_dir: Path, name: str, rows: list[dict]) -> None:
    """Write one input table as Parquet. Columns missing from a row are null."""
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet")


def _maybe_inject_edge_case(
    rng: random.Random, probability: float, value: object, *edge_cases: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else value


def _generate_random_walk(
    rng: random.Random, symbol: str, days: list[date], price: float, dirt: float = 0.004
) -> list[dict]:
    bars = []
    for day in days:
        price = round(price * math.exp(rng.gauss(0, 0.02)), 4)
        prices = zip(PRICE_COLUMNS, (price * 0.999, price, price * 1.01, price * 0.99))
        bar = {
            name: _maybe_inject_edge_case(
                rng, dirt, round(value, 4), None, math.nan, math.inf, 0.0
            )
            for name, value in prices
        }
        volume = _maybe_inject_edge_case(
            rng, dirt, rng.randrange(10**6), None, 0, 2**40
        )
        bars.append({"symbol": symbol, "trade_date": day, **bar, "volume": volume})
    return bars


def _generate_probabilities(rng: random.Random) -> dict:
    edge_cases = (
        None,
        math.nan,
        -math.inf,
        0.0,
        0.2,
        0.3,
        0.5,
        0.7,
        0.75,
        1.0,
        -0.5,
        1.5,
    )
    base_values = (
        round(rng.random(), 3),
        0.5 + rng.random() * 1e-9,
        _maybe_inject_edge_case(rng, 0.4, rng.random(), 0.8),
    )
    return {
        name: _maybe_inject_edge_case(rng, 0.1, value, *edge_cases)
        for name, value in zip(PROBABILITY_COLUMNS, base_values)
    }


def _generate_stored_bars(rng: random.Random) -> list[dict]:
    hot_bars = _generate_random_walk(
        rng, HOT_SYMBOL, sorted(DAYS + [HOT_DAY] * 700), 50.0
    )
    for bar in hot_bars[:130] + hot_bars[600:860]:
        bar["close_price"] = None
    halted_bars = _generate_random_walk(rng, "HALTED", DAYS[250:], 0.07, dirt=0)
    for bar in halted_bars[:30] + halted_bars[150:270]:
        bar["close_price"] = 0.1
    bars = [
        *hot_bars,
        *halted_bars,
        *_generate_random_walk(
            rng,
            "SPY",
            sorted(rng.sample(DAYS, 600) + DAYS[400:440:4]),
            300.0,
            dirt=0.02,
        ),
        *_generate_random_walk(
            rng,
            "AAA",
            sorted(rng.sample(DAYS, 560) + DAYS[::50]),
            150_000.0,
            dirt=0.002,
        ),
        *_generate_random_walk(rng, "NEGATIVE", DAYS[380:490], -20.0),
        *_generate_random_walk(
            rng,
            "OFF_CALENDAR",
            [day + timedelta(days=1) for day in DAYS[400:440:7]] + [DAYS[420]],
            5.0,
        ),
        *({"symbol": "NO_PRICES", "trade_date": day} for day in DAYS[-3:]),
    ]
    for length, symbol in enumerate(EDGE_CASE_SYMBOLS, 1):
        bars += _generate_random_walk(
            rng, symbol, DAYS[415 : 415 + length], 10.0, dirt=0.1
        )
    ids = rng.sample(range(-100, 10**5), len(bars))
    # Give the hot symbol ascending ids so that its runs of null closes stay contiguous.
    for bar, bar_id in zip(bars, sorted(ids[: len(hot_bars)]) + ids[len(hot_bars) :]):
        bar.update(
            id=bar_id,
            ml_processed=rng.choice([True, True, False, False, None]),
            **_generate_probabilities(rng),
        )
    return rng.sample(bars, len(bars))


def message_text(bar: dict, **changes: object) -> str:
    """Serialize a bar as a JSON message payload, adding or overriding fields from ``changes``."""
    values = {name: bar.get(name) for name in BAR_VALUE_COLUMNS}
    return json.dumps(
        {
            "symbol": bar["symbol"],
            "date": bar["trade_date"].isoformat(),
            **values,
            **changes,
        }
    )


def make_corrupted_messages(bar: dict) -> list[str | None]:
    """Return corrupted variants of a bar's message. Some of them are still valid."""
    payload = message_text(bar)
    day = bar["trade_date"]
    field_overrides = {
        "symbol": [None, 7203, True, ["A"], {"a": 1}, math.nan, "true", "[x"],
        "date": [
            None,
            "",
            "2024-02-30",
            f"{day} ",
            f"{day}\n",
            f"{day}T00:00",
            "0000-01-01",
            20240105,
            "2031-1-5",
        ],
        "close_price": ["n/a", "", "1d", "0x1p3", True, [1], "12.5", 1e300, 3, -1.5],
        "volume": [1.5, "1.2M", 2**63, -(2**63), "17", True, math.nan],
    }
    return [
        *(
            None,
            "",
            "null",
            "42",
            "[]",
            "{}",
            "restarted",
            payload[:40],
            f"[{payload}]",
            payload + payload,
            f"{payload} x",
        ),
        *(
            f"{payload}]",
            f"{payload},{payload}",
            payload.replace('"', "'"),
            payload.replace("symbol", "Symbol"),
            f" {payload}\n",
        ),
        *(
            '{"end_of_data": true}',
            '{"end_of_data": null}',
            message_text(bar, end_of_data=True),
        ),
        *(
            payload[:-1] + ', "symbol": "LAST"}',
            payload[:-1] + ', "date": null}',
            message_text(bar, extra={"date": "x"}),
        ),
        *(
            message_text(bar, **{key: value})
            for key, values in field_overrides.items()
            for value in values
        ),
    ]


def _generate_messages(rng: random.Random, stored_bars: list[dict]) -> list[dict]:
    later_days = [DAYS[-1] + timedelta(days=n) for n in range(1, 9)]
    bars = [
        *rng.sample(stored_bars, 300),
        *_generate_random_walk(rng, "AAA", DAYS[300::2] + later_days, 140_000.0),
        *_generate_random_walk(rng, "NEW", DAYS[440:] * 2, 30.0, dirt=0.002),
        *_generate_random_walk(
            rng, "SPY", DAYS[430:] * 2 + later_days, 310.0, dirt=0.05
        ),
        *_generate_random_walk(
            rng, HOT_SYMBOL, [HOT_DAY] * 400 + later_days * 30, 50.0, dirt=0.2
        ),
    ]
    payloads = [
        *map(message_text, bars),
        *make_corrupted_messages(
            _generate_random_walk(rng, "ODD", [HOT_DAY], 9.0, dirt=0)[0]
        ),
    ]
    rng.shuffle(payloads)
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    partition_timestamps = [datetime(2025, 3, 9, 1, 30)] * 3
    rows = []
    for offset, payload in enumerate([*payloads, '{"end_of_data": true}'], 2**32):
        partition = rng.choice([0, 0, 1, 2])
        partition_timestamps[partition] += _maybe_inject_edge_case(
            rng,
            0.03,
            rng.randrange(2) * 1000 * microsecond,
            hour,
            hour - microsecond,
            7 * hour,
        )
        rows.append(
            {
                "msg_partition": partition,
                "msg_offset": offset,
                "msg_ts": partition_timestamps[partition],
                "msg_value": payload,
            }
        )
    return rng.sample(rows, len(rows))


def _generate_downloads(rng: random.Random) -> list[dict]:
    rows = []
    last_volumes = [
        7.9,
        -7.9,
        None,
        math.nan,
        math.inf,
        2.0**63,
        -(2.0**63),
        1.0,
        2.0,
        3.0,
    ]
    for fetch_id, last_volume in enumerate(last_volumes):
        symbol = ["AAA", "NEW", "SPY", 'A, "B" \\ C'][fetch_id % 4]
        bars = _generate_random_walk(
            rng, symbol, DAYS[25:60] + [DAYS[59]], 40.0, dirt=0.1
        )
        for row_no, bar in enumerate(bars):
            volume = last_volume if bar is bars[-1] else None if row_no == 0 else 1000.5
            quote_ts = datetime.combine(
                bar["trade_date"], datetime.min.time()
            ) + timedelta(minutes=41 * row_no)
            rows.append(
                {
                    **bar,
                    "fetch_id": fetch_id,
                    "row_no": row_no,
                    "quote_ts": quote_ts,
                    "volume": volume,
                }
            )
    rows.append({**rows[100], "row_no": 99, "symbol": "SHARES_A_FAILED_FETCH"})
    return rng.sample(rows + rows[::9], len(rows + rows[::9]))


def _generate_score_updates(rng: random.Random, stored_bars: list[dict]) -> list[dict]:
    targets = [
        *rng.sample(stored_bars, 500),
        *({"symbol": "NEW", "trade_date": day} for day in DAYS[400:] * 2),
    ]
    rows = [
        {
            **target,
            **_generate_probabilities(rng),
            "update_id": i,
            "scored_at": datetime(2025, 3, 9, 2, i % 60),
        }
        for i, target in enumerate(rng.sample(targets, len(targets)))
    ]
    return rows[::-1] + rows[::20]


def _generate_csv_lines(rng: random.Random, stored_bars: list[dict]) -> list[dict]:
    columns = [
        "id",
        "symbol",
        *BAR_VALUE_COLUMNS,
        "trade_date",
        *PROBABILITY_COLUMNS,
        "ml_processed",
    ]
    buffer = io.StringIO()
    recent_bars = (
        bar
        for bar in stored_bars
        if bar["trade_date"] > date(2023, 11, 1) and "\n" not in bar["symbol"]
    )
    csv.writer(buffer).writerows(
        [bar.get(name) for name in columns] for bar in recent_bars
    )
    lines = [
        *buffer.getvalue().splitlines(),
        *(
            None,
            "",
            ",".join(columns),
            '1,"CUT OFF',
            "1,AAA,1,2,3",
            "1,AAA,1,2,3,4,5, 2024-05-05",
        ),
        "x,ODD,#N/A, 1234.565 ,1d,1e999,1.5,2024-5-6,NaN,,0.5,TRUE,extra,fields",
        "9223372036854775808,ODD,1,0.125,1,1, 12 ,2024-05-07,0.1",
        "3,ODD,1,-2.675,1,1,1,2024-05-08,,,,yes",
        "3,ODD,1,,1,1,1,2026-01-01,,,,false",
    ]
    lines += lines[::40]
    return [
        {"line_no": 2 * i, "csv_line": line}
        for i, line in enumerate(rng.sample(lines, len(lines)))
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    date_strings = [
        str(HOT_DAY),
        "2024-3-6",
        f"{HOT_DAY} ",
        "2024-02-30",
        "latest",
        "",
        None,
        *map(str, DAYS[414:420]),
    ]
    horizons = ["short", "medium", "long", "long", "Long", "short ", "", None]
    symbols = ["AAA", "aaa", "hot", "spy", " åb", "AAA ", "All", "", None]
    return [
        {
            "request_id": i,
            "requested_at": datetime(2025, 1, 1),
            "date_text": rng.choice(date_strings),
            "horizon": rng.choice(horizons),
            "symbol": rng.choice(symbols),
        }
        for i in range(1_500)
    ]
