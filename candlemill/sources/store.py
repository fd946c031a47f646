"""The stored bar table and its three incremental writes: inserts, corrections and score updates.

Each write is atomic and idempotent: it applies only the outstanding changes, so it can be
retried after a failure. It reads and writes only the affected quarterly partitions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.config import (
    ALL_TIME,
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    PROBABILITY_COLUMNS,
    Period,
)
from candlemill.functions.numbers import all_not_null
from candlemill.operators.joins import lookup_join, lookup_join_materialized
from candlemill.operators.ranking import first_per_key
from candlemill.scratch import materialize, scratch_scope
from candlemill.sources.keyed_table import KeyedTable
from candlemill.sources.tables import SCHEMAS, with_finite_numbers

# Lineage columns for a bar and its scores; null where these were imported from an existing table.
LINEAGE_SCHEMA = "msg_partition bigint, msg_offset bigint, feed string, feed_id bigint, update_id bigint"

# Buckets are hash-partitioned across tasks, so an even distribution requires several per task.
_ID_BUCKETS_PER_TASK = 8
_FEW_CANDIDATES = 250_000


def is_pending() -> Column:
    """Return a predicate for bars awaiting scores. Bars with a null ``ml_processed`` flag do not match."""
    return ~F.col("ml_processed")


def filter_complete_updates(updates: DataFrame) -> DataFrame:
    """Keep the score updates in which all three probabilities are non-null and finite."""
    return with_finite_numbers(updates, PROBABILITY_COLUMNS).where(
        all_not_null(*PROBABILITY_COLUMNS)
    )


def find_missing_bars(
    candidates: DataFrame, stored: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Return the candidates whose symbol and date are not in ``stored``.

    Pass materialized candidates, or the cached DataFrame they derive from as ``source``. If that input is
    small, such as a streaming micro-batch, its keys are broadcast so only matching stored keys are shuffled.
    """
    incoming_keys = (candidates if source is None else source).select(*BAR_KEY)
    stored_keys = stored.select(*BAR_KEY)
    if incoming_keys.count() <= _FEW_CANDIDATES:
        stored_keys = stored_keys.join(
            F.broadcast(incoming_keys), list(BAR_KEY), "left_semi"
        )
    return candidates.join(stored_keys.distinct(), list(BAR_KEY), "left_anti")


def apply_score_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply ``updates`` to the matching pending bars and return the updated rows.

    If a symbol and date have several complete updates, the one with the lowest ``update_id`` is used.
    """
    complete_updates = filter_complete_updates(updates).select(
        *BAR_KEY, *PROBABILITY_COLUMNS, "update_id"
    )
    pending = stored.where(is_pending()).drop(*PROBABILITY_COLUMNS, "update_id")
    scored = lookup_join(
        pending,
        first_per_key(complete_updates, BAR_KEY, ["update_id"]),
        BAR_KEY,
        "inner",
    )
    return scored.withColumn("ml_processed", F.lit(True))


def prepare_new_rows(bars: DataFrame, last_id: int | None) -> DataFrame:
    """Assign surrogate ids above ``last_id`` and mark the bars as unprocessed. Bar keys must be unique.

    Bars are hashed into buckets by key, and ids within a bucket increase in steps of the bucket
    count. This gives nearly contiguous ids that are deterministic across retries, without a global sort.
    """
    num_buckets = _ID_BUCKETS_PER_TASK * int(
        bars.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = F.pmod(F.xxhash64(*BAR_KEY), F.lit(num_buckets))
    row_num = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*BAR_KEY)).cast("bigint")
    )
    return bars.withColumns(
        {
            "id": (row_num - 1) * num_buckets + bucket + (last_id or 0) + 1,
            "ml_processed": F.lit(False),
        }
    )


class BarStore:
    """The bars of all symbols with their write-once scores, keyed by ``id``.

    ``priced_in`` is the version that inserted or last corrected a bar; it is null for imported bars.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        schema = f"{SCHEMAS['stock_data']}, {LINEAGE_SCHEMA}, priced_in int"
        self._table = KeyedTable(
            spark, path, schema, ["id"], day="trade_date", counter="id"
        )

    def exists(self) -> bool:
        """Return whether the store has a committed version."""
        return self._table.exists()

    def version(self) -> int:
        """Return the latest committed version number."""
        return self._table.version()

    def last_id(self) -> int | None:
        """Return the high-water mark of ``id``. Bars inserted later get higher ids."""
        return self._table.note("id")

    def read(self, period: Period = ALL_TIME) -> DataFrame:
        """Read a snapshot of the bars in ``period``; later writes do not affect the result."""
        return self._table.read(period)

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the bars in the quarters and ``trade_date`` range of ``rows``. Finding those evaluates ``rows``."""
        return self._table.read_around(rows)

    def prices_changed_since(self, version: int) -> DataFrame:
        """Return the bars that were inserted or corrected after ``version``."""
        return self._table.changes_since(version).where(F.col("priced_in") > version)

    def loaded_since(self, version: int) -> bool:
        """Return whether the store was fully reloaded after ``version``."""
        return self._table.replaced_since(version)

    def load(self, bars: DataFrame) -> "BarStore":
        """Overwrite the store with the rows of an existing ``stock_data`` table."""
        self._table.replace(with_finite_numbers(bars).drop("priced_in"))
        return self

    def add_bars(
        self, candidates: DataFrame, source: DataFrame | None = None
    ) -> DataFrame:
        """Insert and return the candidates that are not yet stored. Expects one row per symbol and date.

        If the candidates derive from a cached DataFrame, pass it as ``source`` to avoid
        materializing them and shuffling them a second time.
        """
        with scratch_scope(self.spark):
            if source is None:
                source = candidates = materialize(candidates)
            inserts = prepare_new_rows(
                find_missing_bars(candidates, self.read_around(source), source),
                self.last_id(),
            )
            return self._table.append(self._priced_now(inserts))

    def correct_bars(self, corrections: DataFrame) -> DataFrame:
        """Upsert corrections: update all matching bars, including duplicates, and insert missing ones.

        ``corrections`` must have one row per symbol and date. Existing scores are preserved. Returns
        the updated and inserted rows.
        """
        with scratch_scope(self.spark):
            corrections, values = materialize(corrections), F.struct(*BAR_VALUE_COLUMNS)
            stored = self.read_around(corrections)
            updates = (
                lookup_join_materialized(
                    stored,
                    corrections.select(*BAR_KEY, values.alias("corrected")),
                    BAR_KEY,
                    "inner",
                )
                .where(~values.eqNullSafe(F.col("corrected")))
                .withColumns(
                    {name: F.col("corrected")[name] for name in BAR_VALUE_COLUMNS}
                )
            )
            inserts = prepare_new_rows(
                find_missing_bars(corrections, stored), self.last_id()
            )
            return self._table.upsert(
                self._priced_now(updates.unionByName(inserts, allowMissingColumns=True))
            )

    def write_scores(self, updates: DataFrame) -> DataFrame:
        """Write scores to the pending bars matching ``updates`` and return them. Evaluates ``updates`` twice."""
        with scratch_scope(self.spark):
            return self._table.upsert(
                apply_score_updates(self.read_around(updates), updates)
            )

    def _priced_now(self, bars: DataFrame) -> DataFrame:
        return bars.withColumn("priced_in", F.lit(self.version() + 1))
