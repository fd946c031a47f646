"""Directory layout of the workspace shared by all jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.groups import ROWS_PER_TASK
from candlemill.sources.store import BarStore
from candlemill.sources.tables import SCHEMAS
from candlemill.sources.topic import MAX_BATCH_MESSAGES, FolderTopic, read_folder_stream
from candlemill.streaming.ingest import Ingest


@dataclass(frozen=True)
class Home:
    """The directory where jobs persist data between runs, and their micro-batch size limit."""

    spark: SparkSession
    path: str
    max_batch_messages: int | None = MAX_BATCH_MESSAGES

    @property
    def store(self) -> BarStore:
        """The store for bars and scores."""
        return BarStore(self.spark, f"{self.path}/bars")

    @property
    def topic(self) -> FolderTopic:
        """The file-based bar topic for deployments without a broker."""
        return FolderTopic(f"{self.path}/topic", self.max_batch_messages)

    @property
    def ingest(self) -> Ingest:
        """The job that ingests messages into the store."""
        return Ingest(self.store, f"{self.path}/ingest")

    @property
    def score_inbox(self) -> str:
        """Landing directory for Parquet score updates from an external scorer."""
        return f"{self.path}/score_updates"

    def score_stream(self) -> DataFrame:
        """Read score updates as a stream. Each file counts as ``ROWS_PER_TASK`` rows toward the batch limit."""
        max_files = self.max_batch_messages and max(
            1, self.max_batch_messages // ROWS_PER_TASK
        )
        return read_folder_stream(
            self.spark, self.score_inbox, SCHEMAS["score_updates"], max_files
        )

    @property
    def archive(self) -> str:
        """Directory for the JSON Lines archive of all published messages."""
        return f"{self.path}/archive"

    @property
    def feed_problems(self) -> str:
        """Directory for quote feed records that could not be published."""
        return f"{self.path}/feed_problems"

    @property
    def exports(self) -> str:
        """Directory for CSV exports."""
        return f"{self.path}/exports"
