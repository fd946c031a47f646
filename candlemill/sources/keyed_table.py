"""A versioned, copy-on-write Parquet table with a primary key.

Parquet files are immutable, and overwriting a directory that a job also reads loses data if the
job fails midway. Each write therefore creates a new version, partitioned by calendar quarter, that
appends to or replaces the affected partitions. A read is a plain scan of the active directories. A
failed job leaves the table unchanged, and a DataFrame keeps seeing the snapshot it was read from.

Concurrent writers are not supported.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.config import ALL_TIME, Period
from candlemill.operators.joins import broadcast_if_small
from candlemill.scratch import materialize, scratch_scope, write_parquet
from candlemill.sources.folders import (
    Version,
    commit_version,
    glob_paths,
    next_version,
    list_versions,
)

SNAPSHOT = "snapshot"
APPEND = "append"
REWRITE = "rewrite"

# A quarter spread over more directories than this is compacted, which bounds its read cost.
MAX_FOLDERS = 64


def quarter_of(day: str) -> Column:
    """Return a date column's year and quarter as an integer, e.g. 20243 for Q3 2024."""
    return F.year(day) * 10 + F.quarter(day)


@dataclass(frozen=True)
class KeyedTable:
    """A table stored at ``path``, with the given DDL ``schema`` and one row per ``key``.

    It is partitioned by the quarter of the ``day`` column, which must never change for a key; without
    ``day`` it has a single partition. Each version records the high-water mark of the ``counter`` column.
    Write methods fill missing columns with null and return the inserted or updated rows.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    day: str | None = None
    counter: str | None = None

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max((version.number for version in self._versions()), default=0)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version() > 0

    def note(self, name: str) -> int | None:
        """Return the high-water mark of ``counter`` or of a writer-supplied metadata entry, without a scan."""
        return next(
            (version.notes.get(name) for version in reversed(self._versions())), None
        )

    def read(self, period: Period = ALL_TIME) -> DataFrame:
        """Read the current rows whose ``day`` falls within ``period``."""
        bounds = (period.first or date.min, period.last or date.max)
        first, last = (day.year * 10 + (day.month + 2) // 3 for day in bounds)
        folders = self._folders()
        quarters = (
            None
            if period == ALL_TIME
            else [quarter for quarter in folders if first <= quarter <= last]
        )
        return self._visible(self._scan(folders, quarters)).where(
            period.holds(self.day)
        )

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the table pruned to the quarters and date range of ``rows``. Finding those evaluates ``rows``."""
        if self.day is None or not self.exists():
            return self.read()
        quarters, period = self._extent(rows)
        pruned = self._visible(self._scan(self._folders(), quarters))
        return pruned.where(period.holds(F.col(self.day).cast("date")))

    def changes_since(self, version: int) -> DataFrame:
        """Return the current rows that were inserted or updated after ``version``."""
        return self._visible(
            self._scan(self._folders(after=version)).where(
                F.col("changed_in") > version
            )
        )

    def replaced_since(self, version: int) -> bool:
        """Return whether the table was fully overwritten after ``version``, which may have removed rows."""
        return any(
            commit.kind == SNAPSHOT and commit.number > version
            for commit in self._versions()
        )

    def replace(self, rows: DataFrame, **metadata: int) -> DataFrame:
        """Overwrite the entire table with ``rows``."""
        return self._write(self._conform(rows), SNAPSHOT, metadata)

    def append(self, rows: DataFrame) -> DataFrame:
        """Append rows whose keys are known to be new, then compact any fragmented partitions."""
        written = self._write(self._conform(rows), APPEND, {})
        folders = self._folders()
        if fragmented_quarters := [
            quarter for quarter, paths in folders.items() if len(paths) > MAX_FOLDERS
        ]:
            self._write(self._scan(folders, fragmented_quarters), REWRITE, {})
        return written

    def append_missing(self, rows: DataFrame) -> DataFrame:
        """Idempotently append the rows whose keys are not yet in the table. Evaluates ``rows`` twice."""
        return self.append(
            rows.join(
                self.read_around(rows).select(*self.key), list(self.key), "left_anti"
            )
        )

    def upsert(self, rows: DataFrame, **metadata: int) -> DataFrame:
        """Insert ``rows``, replacing any with matching keys. Only affected partitions are read and rewritten."""
        if not self.exists():
            return self.replace(rows, **metadata)
        with scratch_scope(self.spark):
            updates = materialize(self._conform(rows))
            existing = self._scan(
                self._folders(), self._extent(updates)[0] if self.day else None
            )
            unchanged = existing.join(
                self._replaced_keys(updates), list(self.key), "left_anti"
            )
            return self._write(updates.unionByName(unchanged), REWRITE, metadata)

    def _replaced_keys(self, updates: DataFrame) -> DataFrame:
        """Return the update keys that may already exist, broadcast if small to avoid shuffling existing rows."""
        keys = updates.select(*self.key)
        if self.counter in self.key:
            keys = keys.where(F.col(self.counter) <= F.lit(self.note(self.counter)))
        return broadcast_if_small(keys, keys.count())

    def _versions(self) -> list[Version]:
        return list_versions(self.spark, self.path)

    def _folders(self, after: int = 0) -> dict[int, list[str]]:
        """Map each quarter to its active partition directories, considering only versions newer than ``after``."""
        committed = self._versions()
        quarters_by_version = {}
        active_folders = {}
        for version, partition in glob_paths(
            self.spark, self.path, "version=*/quarter=*"
        ):
            quarters_by_version.setdefault(f"{self.path}/{version}", []).append(
                int(partition.removeprefix("quarter="))
            )
        for version in (version for version in committed if version.number > after):
            active_folders = {} if version.kind == SNAPSHOT else active_folders
            for quarter in quarters_by_version.get(version.path, []):
                previous_folders = (
                    active_folders.get(quarter, []) if version.kind == APPEND else []
                )
                active_folders[quarter] = [
                    *previous_folders,
                    f"{version.path}/quarter={quarter}",
                ]
        return active_folders

    def _quarter(self) -> Column:
        return F.zeroifnull(quarter_of(self.day)) if self.day else F.lit(0)

    def _extent(self, rows: DataFrame) -> tuple[list[int], Period]:
        """Collect the distinct quarters and date range of ``rows``. The result is small regardless of row count."""
        day = F.col(self.day).cast("date")
        quarters, min_date, max_date = rows.agg(
            F.collect_set(self._quarter()), F.min(day), F.max(day)
        ).first()
        return quarters, Period(min_date, max_date)

    def _conform(self, rows: DataFrame) -> DataFrame:
        input_columns = set(rows.columns)
        dtypes = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }
        casts = (
            f"CAST({name if name in input_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in dtypes.items()
        )
        return rows.selectExpr(*casts, "CAST(NULL AS int) AS changed_in")

    def _load(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self._conform(self.spark.range(0).drop("id").limit(0)).withColumn(
                "quarter", F.lit(0)
            )
        reader = self.spark.read.schema(
            f"{self.schema}, changed_in int, version string, quarter int"
        )
        return reader.option("basePath", self.path).parquet(*paths).drop("version")

    def _scan(
        self, folders: dict[int, list[str]], quarters: Iterable[int] | None = None
    ) -> DataFrame:
        selected_quarters = sorted(
            folders if quarters is None else folders.keys() & quarters
        )
        rows = self._load(
            [path for quarter in selected_quarters for path in folders[quarter]]
        )
        return (
            rows
            if quarters is None
            else rows.where(F.col("quarter").isin(selected_quarters))
        ).drop("quarter")

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.drop("changed_in", "quarter")

    def _write(self, rows: DataFrame, kind: str, metadata: dict[str, int]) -> DataFrame:
        version = next_version(self.path, self._versions(), kind)
        rows = rows.fillna(version.number, "changed_in").withColumn(
            "quarter", self._quarter()
        )
        write_parquet(
            self._in_file_order(rows, kind) if self.day else rows,
            version.path,
            "quarter",
        )
        written = self._visible(
            self._load([version.path]).where(F.col("changed_in") == version.number)
        )
        commit_version(
            self.spark, version, **metadata, **self._summarize(version, written)
        )
        return written

    def _in_file_order(self, rows: DataFrame, kind: str) -> DataFrame:
        """Rebalance by quarter to produce well-sized files, and sort by date to enable data skipping."""
        return rows.hint("rebalance", "quarter").sortWithinPartitions(
            "quarter", self.day
        )

    def _summarize(self, version: Version, written: DataFrame) -> dict[str, int | None]:
        """Compute a version's metadata from its rows before it is committed."""
        return (
            {self.counter: written.agg(F.max(self.counter)).first()[0]}
            if self.counter
            else {}
        )
