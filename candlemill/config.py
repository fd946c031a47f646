"""Signal strategy configuration: horizons, periods and thresholds."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

BENCHMARK = "SPY"

# A probability sets the buy flag at or above BUY_THRESHOLD, makes a lookup return "buy" at or above
# CLASSIFICATION_THRESHOLD, and falls into the fixed sell bucket below SELL_THRESHOLD.
BUY_THRESHOLD = 0.75
CLASSIFICATION_THRESHOLD = 0.5
SELL_THRESHOLD = 0.2

# Fractions of all probabilities assigned to the buy and sell quantile buckets.
BUY_FRACTION = 0.2
SELL_FRACTION = 0.2

BAR_KEY = ("symbol", "trade_date")
PRICE_COLUMNS = ("open_price", "close_price", "high_price", "low_price")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_COLUMNS = (*BAR_KEY, *BAR_VALUE_COLUMNS)


class MacdSpans(NamedTuple):
    """Spans of a MACD's fast EMA, slow EMA and signal line."""

    fast: int
    slow: int
    signal: int


@dataclass(frozen=True)
class Horizon:
    """A prediction horizon and the indicator window sizes used for its model's features.

    Offsets and window sizes count rows per symbol, not calendar days. Horizon-specific
    values are stored in columns named ``<prefix>_<horizon>``.
    """

    name: str
    label_rows: int
    curve_rows: int
    sma: tuple[int, ...]
    ema: tuple[int, ...]
    macd: MacdSpans
    momentum: tuple[int, ...]
    volatility: tuple[int, ...]
    rsi: tuple[int, ...]

    def column(self, prefix: str) -> str:
        """Return this horizon's column name for ``prefix``."""
        return f"{prefix}_{self.name}"

    @property
    def probability(self) -> str:
        """Name of the column holding the probability of outperforming the benchmark."""
        return self.column("buy_prob_ml")

    @property
    def inputs(self) -> list[str]:
        """The model's input columns, in feature vector order."""
        return [
            "close_price",
            "volume",
            *(f"sma_{n}" for n in self.sma),
            *(f"ema_{n}" for n in self.ema),
            self.column("macd"),
            self.column("signal"),
            *(f"momentum_{n}" for n in self.momentum),
            *(f"volatility_{n}" for n in self.volatility),
            *(f"rsi_{n}" for n in self.rsi),
        ]


# The three horizons, with the lookahead offsets and indicator window sizes that define the strategy.
SHORT = Horizon(
    name="short",
    label_rows=5,
    curve_rows=10,
    sma=(3, 5, 10),
    ema=(3, 5, 10),
    macd=MacdSpans(3, 8, 3),
    momentum=(1, 3),
    volatility=(3, 5),
    rsi=(3, 7),
)
MEDIUM = Horizon(
    name="medium",
    label_rows=20,
    curve_rows=100,
    sma=(10, 20, 50),
    ema=(10, 26),
    macd=MacdSpans(12, 26, 9),
    momentum=(5, 10),
    volatility=(10, 20),
    rsi=(14,),
)
LONG = Horizon(
    name="long",
    label_rows=60,
    curve_rows=150,
    sma=(20, 50, 100),
    ema=(26, 50),
    macd=MacdSpans(26, 100, 18),
    momentum=(20, 50),
    volatility=(50, 100),
    rsi=(28,),
)
HORIZONS = (SHORT, MEDIUM, LONG)
DASHBOARD_HORIZONS = (SHORT, LONG)

PROBABILITY_COLUMNS = tuple(horizon.probability for horizon in HORIZONS)
BUY_FLAG_COLUMNS = tuple(horizon.column("buy_ml") for horizon in HORIZONS)
MAX_LABEL_ROWS = max(horizon.label_rows for horizon in HORIZONS)
MAX_CURVE_ROWS = max(horizon.curve_rows for horizon in HORIZONS)


@dataclass(frozen=True)
class Period:
    """An inclusive date range; a bound of ``None`` leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def year(cls, year: int) -> "Period":
        """Return the period covering one calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    def before(self, other: "Period") -> "Period":
        """Return the range from this period's start through the day before ``other`` starts."""
        return Period(self.first, other.first and other.first - timedelta(days=1))

    def holds(self, date_col: str | Column = "trade_date") -> Column:
        """Check whether ``date_col`` is in the period, using comparisons that allow predicate pushdown."""
        date_col = F.col(date_col) if isinstance(date_col, str) else date_col
        # Cast from strings: date objects go through Java's legacy calendar, which rejects years before 1000.
        # That calendar also skips ten days of 1582, so avoid pushing down a start date in that year.
        start_date, end_date = (
            F.lit(bound and bound.isoformat()).cast("date")
            for bound in (self.first, self.last)
        )
        in_period = F.lit(True)
        if self.first:
            in_period &= (
                F.date_diff(date_col, start_date) >= 0
                if self.first.year == 1582
                else date_col >= start_date
            )
        if self.last:
            in_period &= date_col <= end_date
        return in_period


ALL_TIME = Period()
TRAINING_PERIOD = Period(date(2021, 1, 1), date(2023, 12, 31))
EVALUATION_PERIOD = Period(date(2024, 1, 1))
FIRST_QUOTE_DATE = date(2021, 1, 1)
BACKTEST_YEAR = 2023
