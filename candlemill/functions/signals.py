"""Rules that map a probability to a flag or a bucket."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.config import BUY_THRESHOLD, HORIZONS, SELL_THRESHOLD
from candlemill.functions.numbers import is_true


def meets_threshold(probability: Column, threshold: float) -> Column:
    """Check whether the probability is at least ``threshold``; false if it is null."""
    return is_true(probability >= threshold)


def buy_flags(threshold: float = BUY_THRESHOLD) -> dict[str, Column]:
    """Build the ``buy_ml_<horizon>`` flag expressions, keyed by column name."""
    return {
        h.column("buy_ml"): meets_threshold(F.col(h.probability), threshold)
        for h in HORIZONS
    }


def fixed_bucket(
    probability: Column,
    sell_threshold: float = SELL_THRESHOLD,
    buy_threshold: float = BUY_THRESHOLD,
) -> Column:
    """Assign buy at or above ``buy_threshold``, sell strictly below ``sell_threshold``, otherwise hold."""
    return (
        F.when(probability >= buy_threshold, "buy")
        .when(probability < sell_threshold, "sell")
        .otherwise("hold")
    )


def quantile_bucket(
    probability: Column, sell_cutoff: Column, buy_cutoff: Column
) -> Column:
    """Assign buy, sell or hold using inclusive quantile cutoffs. Buy takes precedence if both match."""
    return (
        F.when(probability >= buy_cutoff, "buy")
        .when(probability <= sell_cutoff, "sell")
        .otherwise("hold")
    )


def probability_bin_index(probability: Column, num_bins: int) -> Column:
    """Return the probability's zero-based index among ``num_bins`` equal-width, left-inclusive bins.

    Each bin edge is compared separately, since scaling could round a value across an edge.
    """
    return sum((probability >= i / num_bins).cast("int") for i in range(1, num_bins))
