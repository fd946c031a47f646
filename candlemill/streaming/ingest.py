"""Ingest the first valid message for each symbol and day from the bar topic into the store.

Producers resend full histories, so bars arrive years late and a watermark would drop them.
Deduplicating against the store's existing keys also makes batch retries and replays idempotent.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.config import BAR_KEY
from candlemill.functions.numbers import sum_or_zero
from candlemill.operators.groups import GroupSizes, ensure_min_partitions
from candlemill.operators.joins import lookup_join
from candlemill.operators.ranking import running_totals
from candlemill.scratch import cached, materialize
from candlemill.session import run_concurrently
from candlemill.sources.keyed_table import KeyedTable
from candlemill.sources.messages import (
    ARRIVAL_ORDER,
    END_MARKER,
    MESSAGE_ID,
    VALID,
    decode_messages,
    deduplicate_keep_first,
    get_rejected_messages,
    get_valid_bars,
)
from candlemill.sources.store import BarStore
from candlemill.streaming.runner import drain

log = logging.getLogger(__name__)

INSERTED = "inserted"
REPEAT = "repeat"
ALREADY_STORED = "already_stored"
STEP_BARS = 5_000

_REJECT_SCHEMA = "msg_partition bigint, msg_offset bigint, msg_ts timestamp_ntz, msg_value string, reason string"
_COUNT_SCHEMA = "batch_id bigint, msg_partition bigint, outcome string, n_messages bigint, last_offset bigint"
_STEP_COUNTS = ("n_messages", "n_inserted", "n_skipped", "n_rejected")
_STEP_SCHEMA = (
    f"batch_id bigint, step_no bigint, {', '.join(f'{name} bigint' for name in _STEP_COUNTS)}, "
    "last_msg_ts timestamp_ntz, last_partition bigint, last_offset bigint"
)
_STEP_END_COLUMNS = ("last_msg_ts", "last_partition", "last_offset")

AfterBatch = Callable[[DataFrame, int], object]


@dataclass
class IngestReport:
    """Message counts for one ingest run."""

    consumed: int = 0
    inserted: int = 0
    rejected: int = 0


class Ingest:
    """Ingests messages into ``store``, writing the checkpoint and rejected messages under ``path``."""

    def __init__(self, store: BarStore, path: str):
        self.store = store
        self.path = path
        self.rejects = KeyedTable(
            store.spark, f"{path}/rejects", _REJECT_SCHEMA, MESSAGE_ID, "msg_ts"
        )

    def drain(self, messages: DataFrame, *after_batch: AfterBatch) -> IngestReport:
        """Consume all messages that have arrived since the last run.

        Once a batch's bars are stored, each ``after_batch`` callback receives the decoded messages and batch ID.
        """
        report = IngestReport()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            invalid_payload = F.when(F.col("outcome") != VALID, F.col("msg_value"))
            decoded_df = decode_messages(
                ensure_min_partitions(batch_df.drop("msg_key"))
            ).withColumn("msg_value", invalid_payload)
            with cached(decoded_df):
                report.consumed += decoded_df.count()
                n_inserted, n_rejected = run_concurrently(
                    batch_df.sparkSession,
                    [
                        lambda: self.store.add_bars(
                            deduplicate_keep_first(decoded_df),
                            get_valid_bars(decoded_df),
                        ).count(),
                        lambda: self.rejects.append_missing(
                            get_rejected_messages(decoded_df)
                        ).count(),
                    ],
                )
                report.inserted += n_inserted
                report.rejected += n_rejected
                for callback in after_batch:
                    callback(decoded_df, batch_id)

        drain(messages, f"{self.path}/checkpoint", process_batch)
        log.info("Ingested: %s", report)
        return report


def classify_ingest_outcomes(decoded_df: DataFrame, store: BarStore) -> DataFrame:
    """Return the arrival order columns and ``outcome`` of each message in a stored batch.

    Valid messages are classified as inserted, repeat or already_stored based on the stored bar's source
    message, not on whether this attempt inserted it, so a retried batch produces the same outcomes.
    """
    lineage_df = (
        store.read_around(decoded_df)
        .where(F.col("msg_offset").isNotNull())
        .select(*BAR_KEY, *MESSAGE_ID)
    )
    stored_df = lookup_join(
        lineage_df, decoded_df.select("symbol").distinct(), ["symbol"], "left_semi"
    )
    source_ids_df = stored_df.groupBy(*BAR_KEY).agg(
        *(F.max(name).alias(f"source_{name}") for name in MESSAGE_ID)
    )
    is_source = F.expr(" AND ".join(f"{name} = source_{name}" for name in MESSAGE_ID))
    outcome = (
        F.when(is_source, INSERTED).when(~is_source, REPEAT).otherwise(ALREADY_STORED)
    )
    is_valid = F.col("outcome") == VALID
    valid_df = lookup_join(decoded_df.where(is_valid), source_ids_df, BAR_KEY).select(
        *ARRIVAL_ORDER, outcome.alias("outcome")
    )
    return valid_df.unionByName(
        decoded_df.where(~is_valid).select(*ARRIVAL_ORDER, "outcome")
    )


class IngestMetrics:
    """Tracks cumulative message counts by topic partition and ingest outcome."""

    def __init__(self, ingest: Ingest):
        self._store = ingest.store
        key_columns = ["batch_id", "msg_partition", "outcome"]
        self._counts = KeyedTable(
            ingest.store.spark, f"{ingest.path}/counts", _COUNT_SCHEMA, key_columns
        )

    def record(self, decoded_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's counts after its bars are stored. A retried batch overwrites its own counts."""
        by_outcome = classify_ingest_outcomes(decoded_df, self._store).groupBy(
            "msg_partition", "outcome"
        )
        counts_df = by_outcome.agg(
            F.count("*").alias("n_messages"), F.max("msg_offset").alias("last_offset")
        )
        self._counts.upsert(counts_df.withColumn("batch_id", F.lit(batch_id)))

    def read(self) -> DataFrame:
        """Return the cumulative message count and last offset per partition and outcome."""
        return (
            self._counts.read()
            .groupBy("msg_partition", "outcome")
            .agg(
                F.sum("n_messages").alias("n_messages"),
                F.max("last_offset").alias("last_offset"),
            )
        )


class IngestProgressLog:
    """Tracks ingest progress through the backlog in steps of ``step_bars`` inserted bars.

    Each batch logs partial counts per step after its bars are stored, so steps are independent of batch boundaries.
    """

    def __init__(self, ingest: Ingest, step_bars: int = STEP_BARS):
        self._store = ingest.store
        self._step_bars = step_bars
        key_columns = ["batch_id", "step_no"]
        self._shares = KeyedTable(
            ingest.store.spark,
            f"{ingest.path}/steps",
            _STEP_SCHEMA,
            key_columns,
            "last_msg_ts",
        )

    def record(self, decoded_df: DataFrame, batch_id: int) -> None:
        """Log a batch's progress after its bars are stored, unless a previous attempt already logged it."""
        is_inserted = F.col("outcome") == INSERTED
        is_skipped = F.col("outcome").isin(ALREADY_STORED, REPEAT, END_MARKER)
        n_prior_inserts = (
            self._shares.read()
            .where(F.col("batch_id") < batch_id)
            .agg(sum_or_zero("n_inserted"))
            .first()[0]
        )
        # The whole batch is a single ordered group, so running totals always use range partitioning.
        group_sizes = GroupSizes(*[decoded_df.count()] * 2)
        outcomes_df = classify_ingest_outcomes(decoded_df, self._store)
        totals_df = running_totals(
            outcomes_df,
            [],
            ARRIVAL_ORDER,
            {"so_far": is_inserted.cast("int")},
            group_sizes,
        )
        count_exprs = (
            F.count("*"),
            F.count_if(is_inserted),
            F.count_if(is_skipped),
            F.count_if(~is_inserted & ~is_skipped),
        )
        last_message = F.max(
            F.struct(
                *(
                    F.col(column).alias(name)
                    for column, name in zip(ARRIVAL_ORDER, _STEP_END_COLUMNS)
                )
            )
        )
        partial_counts_df = (
            totals_df.withColumn(
                "before", F.col("so_far") - is_inserted.cast("int") + n_prior_inserts
            )
            .groupBy(F.expr(f"before div {self._step_bars} + 1").alias("step_no"))
            .agg(
                *(expr.alias(name) for expr, name in zip(count_exprs, _STEP_COUNTS)),
                last_message.alias("last"),
            )
        )
        self._shares.append_missing(
            materialize(
                partial_counts_df.select(
                    "*", "last.*", F.lit(batch_id).alias("batch_id")
                )
            )
        )

    def read(self) -> DataFrame:
        """Return the counts and last message of each step. The latest step may be incomplete."""
        steps = self._shares.read().groupBy("step_no")
        steps = steps.agg(
            *(F.sum(name).alias(name) for name in _STEP_COUNTS),
            F.max(F.struct(*_STEP_END_COLUMNS)).alias("end"),
        )
        return steps.select("step_no", *_STEP_COUNTS, "end.*")
