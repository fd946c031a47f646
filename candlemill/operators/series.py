"""Partitioning of bars into time series, with each window partition sized to fit one task.

A series is one symbol's bars ordered by date, with ties broken by id. Nearly every series is a
single window partition. A series longer than the group limit is split into overlapping segments,
each including the lookback and lookahead rows its windows need, so window functions give the
same results as they would on the whole series.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.config import BAR_KEY, Period
from candlemill.operators.groups import (
    WIDE_ROWS_PER_TASK,
    GroupSizes,
    group_limit,
    compute_group_sizes,
    estimate_num_partitions,
)
from candlemill.operators.joins import is_broadcastable
from candlemill.operators.ranking import with_row_numbers
from candlemill.scratch import materialize

SERIES_ORDER = ("trade_date", "id")
SEGMENT = "_segment"
POSITION = "_position"
_IS_OVERLAP = "_borrowed"


@dataclass(frozen=True)
class Series:
    """Bars partitioned by series and segment, so that all windows over them share one shuffle.

    ``segments`` holds the pre-shuffle rows of the series that were split,
    or None if no series was split.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    before: int
    after: int
    sizes: GroupSizes
    segments: DataFrame | None = None

    @property
    def is_cut(self) -> bool:
        """Whether any series was split into segments."""
        return self.segments is not None

    @property
    def piece_keys(self) -> tuple[str, ...]:
        """The window partition columns."""
        return (*self.keys, SEGMENT) if self.is_cut else self.keys

    @property
    def is_own(self) -> Column:
        """False for overlap rows copied from neighbouring segments."""
        return ~F.col(_IS_OVERLAP) if self.is_cut else F.lit(True)

    @property
    def position(self) -> Column:
        """The 1-based row number within the whole series."""
        local_position = F.row_number().over(self.window()).cast("bigint")
        return F.coalesce(POSITION, local_position) if self.is_cut else local_position

    def require(self, before: int = 0, after: int = 0) -> None:
        """Raise if the lookback or lookahead exceeds the configured overlap, even if no series was split."""
        if before > self.before or after > self.after:
            raise ValueError(
                f"{before} rows before and {after} after are needed, "
                f"but the series was arranged for {self.before} and {self.after}"
            )

    def window(self, before: int = 0, after: int = 0) -> WindowSpec:
        """Return the ordered window for expressions that look ``before`` rows back and ``after`` rows ahead."""
        self.require(before, after)
        return Window.partitionBy(*self.piece_keys).orderBy(*SERIES_ORDER)

    def with_columns(self, columns: Mapping[str, Column]) -> "Series":
        """Return a copy with ``columns`` added."""
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def drop(self, *columns: str) -> "Series":
        """Return a copy without ``columns``."""
        return replace(self, rows=self.rows.drop(*columns))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Series":
        """Apply a transformation that must preserve the rows and their partitioning."""
        return replace(self, rows=func(self.rows))

    def where(self, condition: Column) -> "Series":
        """Filter the series to a range, using a condition on columns that existed when it was partitioned."""
        segments = self.segments.where(condition) if self.is_cut else None
        return replace(self, rows=self.rows.where(condition), segments=segments)

    def between(self, period: Period) -> "Series":
        """Filter the series to ``period``."""
        return self.where(period.holds())

    def subseries(
        self, df: DataFrame, before: int = 0, after: int = 0, by: Sequence[str] = ()
    ) -> "Series":
        """Partition a subset of these rows by the series keys plus ``by``, reusing the group sizes."""
        # Segmenting reads its input three times, which is cheap for a scan but not for a computed DataFrame.
        return partition_series(
            materialize(df) if self.is_cut else df,
            before,
            after,
            (*self.keys, *by),
            self.sizes,
        )

    def packed(self, *columns: Column | str) -> DataFrame:
        """Collect each window partition into one row whose ``bars`` is a sorted array of date, id and ``columns``."""
        bars = F.sort_array(F.collect_list(F.struct(*SERIES_ORDER, *columns)))
        return self.rows.groupBy(*self.piece_keys).agg(bars.alias("bars"))

    def bars(self) -> DataFrame:
        """Return the bars with any added columns, excluding overlap rows."""
        return (
            self.rows.where(self.is_own).drop(SEGMENT, POSITION, _IS_OVERLAP)
            if self.is_cut
            else self.rows
        )


def partition_series(
    bars: DataFrame,
    before: int = 0,
    after: int = 0,
    keys: Sequence[str] = ("symbol",),
    sizes: GroupSizes | None = None,
) -> Series:
    """Repartition ``bars`` into series for windows that look ``before`` rows back and ``after`` rows ahead.

    Pass ``sizes`` when the group sizes are already known, or are cheaper to compute on the
    DataFrame that ``bars`` was derived from.
    """
    sizes = sizes or compute_group_sizes(bars, keys)
    n_partitions = estimate_num_partitions(
        bars.sparkSession, sizes.n_rows, WIDE_ROWS_PER_TASK
    )
    regular_df, hot_df = sizes.separate(bars)
    if hot_df is None:
        return Series(
            bars.repartition(n_partitions, *keys), tuple(keys), before, after, sizes
        )
    df = segments = _split_into_segments(
        hot_df, keys, sizes.of_hot_rows(), before, after
    )
    if regular_df is not None:
        unsplit_df = regular_df.withColumns(
            {SEGMENT: F.lit(0), _IS_OVERLAP: F.lit(False)}
        )
        df = segments.unionByName(unsplit_df, allowMissingColumns=True)
    return Series(
        df.repartition(n_partitions, *keys, SEGMENT),
        tuple(keys),
        before,
        after,
        sizes,
        segments,
    )


def _split_into_segments(
    bars: DataFrame, keys: Sequence[str], sizes: GroupSizes, before: int, after: int
) -> DataFrame:
    """Assign each bar to a segment and replicate it to the other segments whose windows need it."""
    # The square root balances the number of segments per series against their length.
    segment_size = max(group_limit(bars.sparkSession), math.isqrt(sizes.n_rows))

    def get_segment_id(offset: int) -> Column:
        return F.expr(f"greatest({POSITION} - 1 + {offset}, 0) div {segment_size}")

    return (
        with_row_numbers(bars, keys, SERIES_ORDER, POSITION, sizes)
        .withColumn(
            SEGMENT,
            F.explode(F.sequence(get_segment_id(-after), get_segment_id(before))),
        )
        .withColumn(_IS_OVERLAP, F.col(SEGMENT) != get_segment_id(0))
    )


def with_duplicate_numbers(bars: DataFrame) -> DataFrame:
    """Add ``copy_no``, a 1-based row number per symbol and date, ordered by id. Pass a materialized table.

    Duplicates are usually rare, so they are detected by counting key hashes and only those rows are shuffled.
    """
    key_hash = F.xxhash64(*BAR_KEY)
    duplicate_hashes = materialize(
        bars.groupBy(key_hash.alias("_mark")).count().where("count > 1").drop("count")
    )
    if not is_broadcastable(duplicate_hashes, duplicate_hashes.count()):
        return _number_duplicates(bars)
    unique_df, duplicates_df = (
        bars.join(F.broadcast(duplicate_hashes), key_hash == F.col("_mark"), how)
        for how in ("anti", "semi")
    )
    return unique_df.withColumn("copy_no", F.lit(1)).unionByName(
        _number_duplicates(duplicates_df)
    )


def _number_duplicates(bars: DataFrame) -> DataFrame:
    numbered = with_row_numbers(
        bars,
        BAR_KEY,
        ["id"],
        "copy_no",
        compute_group_sizes(bars, ["symbol"], spillable=True),
    )
    return numbered.withColumn("copy_no", F.col("copy_no").cast("int"))
