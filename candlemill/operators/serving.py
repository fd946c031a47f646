"""What people ask of the signals: lookups, daily lists and the dashboard's charts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.config import (
    BAR_KEY,
    DASHBOARD_HORIZONS,
    CLASSIFICATION_THRESHOLD,
    HORIZONS,
    PROBABILITY_COLUMNS,
)
from candlemill.functions.numbers import is_true
from candlemill.functions.text import (
    format_iso_midnight,
    format_money,
    format_us_date,
    parse_date,
)
from candlemill.operators.bars import filter_symbols, latest_closes, with_web_domain
from candlemill.operators.buckets import with_pooled_buckets
from candlemill.operators.curves import (
    BASELINE,
    build_bucket_charts,
    compute_bucket_curves,
    compute_holding_curve,
)
from candlemill.operators.joins import fan_out_join, salted_join
from candlemill.operators.ranking import top_n_per_key
from candlemill.operators.shape import stack_horizons
from candlemill.scratch import checkpoint, materialize

HORIZON_NAMES = [horizon.name for horizon in HORIZONS]


def _request_error() -> Column:
    is_known = is_true(F.col("horizon").isin(HORIZON_NAMES))
    return F.when(~is_known, "unknown_horizon").when(
        parse_date(F.col("date_text")).isNull(), "bad_date"
    )


def get_invalid_requests(requests: DataFrame) -> DataFrame:
    """The lookups that cannot be answered, each with its ``error``."""
    return requests.withColumn("error", _request_error()).where(
        F.col("error").isNotNull()
    )


def answer_requests(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per sound lookup and scored bar that it asks for; no symbol asks for all of a day."""
    asked = requests.where(_request_error().isNull()).select(
        "request_id",
        "horizon",
        parse_date(F.col("date_text")).alias("trade_date"),
        F.upper(F.coalesce("symbol", F.lit(""))).alias("symbol"),
    )
    scored = bars.select("id", *BAR_KEY, *PROBABILITY_COLUMNS).where(
        F.coalesce(*PROBABILITY_COLUMNS).isNotNull()
    )
    for_one = salted_join(
        asked.where(F.col("symbol") != ""), scored, BAR_KEY, "request_id", "id"
    )
    for_all = fan_out_join(
        scored, asked.where(F.col("symbol") == "").drop("symbol"), ["trade_date"], "id"
    )
    return _format_responses(for_one.unionByName(for_all), "request_id")


def lookup_signals(
    bars: DataFrame, day: date, horizon: str, symbol: str | None = None
) -> DataFrame:
    """A single lookup, as one filtered scan."""
    if horizon not in HORIZON_NAMES:
        raise ValueError(f"Unknown horizon {horizon!r}; choose one of {HORIZON_NAMES}")
    asked = filter_symbols(
        bars.where(F.col("trade_date") == day), [symbol.upper()] if symbol else None
    )
    return _format_responses(asked.withColumn("horizon", F.lit(horizon)))


def _format_responses(matches: DataFrame, *keep: str) -> DataFrame:
    probability = F.coalesce(
        *(F.when(F.col("horizon") == h.name, F.col(h.probability)) for h in HORIZONS)
    )
    return matches.where(probability.isNotNull()).select(
        *keep,
        "id",
        format_iso_midnight(F.col("trade_date")).alias("date_iso"),
        "symbol",
        "horizon",
        probability.alias("buy_prob"),
        (probability >= CLASSIFICATION_THRESHOLD).alias("buy_signal"),
    )


def get_top_candidates(
    stocks: DataFrame, domains: DataFrame, places: int = 10
) -> DataFrame:
    """Per horizon and day, the bars with the highest probabilities."""
    rows = stack_horizons(
        stocks.select("id", *BAR_KEY, "close_price", *PROBABILITY_COLUMNS),
        "buy_prob_ml",
    )
    rows = rows.withColumnRenamed("buy_prob_ml", "buy_prob").where(
        F.col("buy_prob").isNotNull()
    )
    best = top_n_per_key(
        rows, ["trade_date", "horizon"], [F.desc("buy_prob"), F.asc("id")], places
    )
    return with_web_domain(best, domains).select(
        "horizon",
        "trade_date",
        "place",
        "id",
        "symbol",
        "buy_prob",
        "close_price",
        "web_domain",
    )


def compute_close_freshness(stocks: DataFrame, domains: DataFrame) -> DataFrame:
    """Each symbol's last known close, and how many days it lags behind the newest bar of all."""
    newest_day = stocks.agg(F.max("trade_date")).scalar()
    closes = latest_closes(stocks).withColumn(
        "days_stale", F.date_diff(newest_day, "close_date")
    )
    return with_web_domain(closes.drop("last_date"), domains)


def get_date_bounds(signals: DataFrame) -> DataFrame:
    """What the dashboard can be asked for: each symbol's range of days, and under null that of all."""
    return signals.rollup("symbol").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count("*").alias("n_rows"),
    )


def build_recommendations(
    signals: DataFrame,
    domains: DataFrame,
    symbol: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """The dashboard's buy, hold and sell lists, ready for display.

    ``symbol`` and ``day`` narrow the list; the cut-offs always come from all of ``signals``.
    """
    latest = materialize(
        with_web_domain(
            latest_closes(signals.withColumn("id", F.col("line_no"))), domains
        )
    )
    newest_day = latest.agg(F.max("last_date")).scalar()
    shown = filter_symbols(
        with_pooled_buckets(signals, horizons=DASHBOARD_HORIZONS),
        [symbol] if symbol else None,
    )
    if day:
        shown = shown.where(F.col("trade_date") == day)
    about_symbol = latest.select(
        "symbol", format_money(F.col("close_price")).alias("latest_close"), "web_domain"
    )
    shown = salted_join(
        shown, about_symbol, ["symbol"], "line_no", "symbol"
    ).withColumns(
        {
            "date_text": format_us_date(F.col("trade_date")),
            "day_close": format_money(F.col("close_price")),
            "is_latest_day": F.col("trade_date") == newest_day,
        }
    )
    details = [
        "date_text",
        "bucket",
        "day_close",
        "latest_close",
        "web_domain",
        "is_latest_day",
    ]
    return stack_horizons(shown, "bucket", horizons=DASHBOARD_HORIZONS).select(
        "line_no", "horizon", "symbol", *details
    )


def build_performance_chart(signals: DataFrame, symbol: str | None = None) -> DataFrame:
    """The dashboard's chart series in percent: each bucket's trimmed curve, and the baseline.

    With ``symbol``, the buckets are that symbol's own, while the baseline still covers all.
    """
    bars = signals.withColumn("id", F.col("line_no"))
    bucketed = with_pooled_buckets(
        filter_symbols(bars, [symbol] if symbol else None), horizons=DASHBOARD_HORIZONS
    )
    drawn = checkpoint(
        compute_bucket_curves(
            bucketed, [*build_bucket_charts(DASHBOARD_HORIZONS), BASELINE]
        )
    )
    is_baseline = F.col("bucket") == BASELINE.name
    curves = drawn.where(~is_baseline)
    lengths = curves.groupBy("horizon").agg(F.max("holding_days").alias("length"))
    baseline = (
        lengths.select(
            "horizon", F.explode(F.sequence(F.lit(1), "length")).alias("holding_days")
        )
        .join(
            (
                compute_holding_curve(bars)
                if symbol
                else drawn.where(is_baseline).drop("horizon")
            ),
            "holding_days",
        )
        .withColumn("bucket", F.lit(BASELINE.name))
    )
    return curves.unionByName(baseline).select(
        "horizon",
        F.initcap("bucket").alias("curve"),
        "holding_days",
        "n",
        (100 * F.col("avg_return")).alias("avg_return_pct"),
        (100 * F.col("win_rate")).alias("win_rate_pct"),
    )
