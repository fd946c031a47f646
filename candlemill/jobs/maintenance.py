"""Bar store maintenance: backfill from the quote feeds and migration to keyed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.config import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    PROBABILITY_COLUMNS,
)
from candlemill.functions.numbers import all_not_null
from candlemill.operators.joins import lookup_join
from candlemill.operators.ranking import first_per_key
from candlemill.operators.shape import union_all
from candlemill.scratch import cached
from candlemill.session import run_concurrently
from candlemill.sources.keyed_table import KeyedTable
from candlemill.sources.quotes import Feed
from candlemill.sources.store import BarStore
from candlemill.sources.tables import (
    KEY_SCHEMA,
    PROBABILITY_SCHEMA,
    SCHEMAS,
    VALUE_SCHEMA,
)


def backfill(store: BarStore, feeds: Sequence[Feed]) -> DataFrame:
    """Insert feed bars that are missing from the store, and return them.

    Duplicates are resolved in favor of the first feed in the list, then its earliest download.
    """
    candidate_dfs = (
        feed.bars.withColumns({"feed": F.lit(feed.name), "rank": F.lit(i)})
        for i, feed in enumerate(feeds)
    )
    return store.add_bars(
        first_per_key(
            union_all(candidate_dfs), BAR_KEY, ["rank", "feed_id", *BAR_VALUE_COLUMNS]
        )
    )


class SplitStore:
    """Separate bar and score tables, unique by symbol and trade date, plus a table of duplicate rows."""

    def __init__(self, spark: SparkSession, path: str):
        bar_schema = f"{KEY_SCHEMA}, {VALUE_SCHEMA}, id bigint, n_set_aside bigint"
        self.bars = KeyedTable(spark, f"{path}/bars", bar_schema, BAR_KEY)
        self.scores = KeyedTable(
            spark, f"{path}/scores", f"{KEY_SCHEMA}, {PROBABILITY_SCHEMA}", BAR_KEY
        )
        self.set_aside = KeyedTable(
            spark, f"{path}/set_aside", SCHEMAS["stock_data"], ["id"]
        )

    def load(self, source_df: DataFrame) -> "SplitStore":
        """Load the tables from one source, deduplicating to the lowest ``id`` per symbol and trade date."""
        first_rows_df = first_per_key(source_df, BAR_KEY, ["id"], count_as="n_rows")
        with cached(
            first_rows_df.withColumn("n_set_aside", F.col("n_rows") - 1)
        ) as deduped_df:
            duplicate_keys_df = self.bars.replace(deduped_df).where(
                F.col("n_set_aside") > 0
            )
            duplicate_rows_df = lookup_join(
                source_df,
                duplicate_keys_df.select(*BAR_KEY, F.col("id").alias("kept_id")),
                BAR_KEY,
                "inner",
            )
            run_concurrently(
                source_df.sparkSession,
                [
                    lambda: self.scores.replace(
                        deduped_df.where(all_not_null(*PROBABILITY_COLUMNS))
                    ),
                    lambda: self.set_aside.replace(
                        duplicate_rows_df.where(F.col("id") != F.col("kept_id"))
                    ),
                ],
            )
        return self

    def signals(self) -> DataFrame:
        """Return all bars, left-joined with their scores."""
        joined_df = self.bars.read().join(self.scores.read(), list(BAR_KEY), "left")
        has_scores = all_not_null(*PROBABILITY_COLUMNS).alias("has_scores")
        return joined_df.select(
            *BAR_COLUMNS, "id", *PROBABILITY_COLUMNS, has_scores, "n_set_aside"
        )
