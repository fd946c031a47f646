"""Line-level deduplication within and across documents.

Each sliding window of three consecutive lines is hashed to 128 bits. The first occurrence of a window
in the corpus is kept. Lines covered by later occurrences are merged into spans and removed.

Lines are split on ``\\n`` and compared exactly. Blank lines are skipped when building windows and are
removed only if they fall inside a span. Occurrences are ordered by ``doc_id`` (nulls last, ties broken
by a hash of the text), then by line number. Rows with the same id and text are treated as one document
and get the same result. Text that is null, empty or shorter than one window is returned unchanged.
Empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.columns import document_key, index_range, let
from candlemill.llm.skew import with_group_aggregates
from candlemill.scratch import materialize, new_scratch_path, scratch_scope

WINDOW_LINES = 3
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"


def _is_blank(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE_CHARS)) == ""


def _hash_line_windows(lines: Column, window_lines: int) -> Column:
    """Return the hash and the first and last line numbers of each window of ``window_lines`` non-blank lines."""

    def hash_windows(line_numbers: Column) -> Column:
        def hash_window(start: Column) -> Column:
            line_texts = [
                lines[line_numbers[start + offset]] for offset in range(window_lines)
            ]
            return F.struct(
                F.xxhash64(F.lit(0), *line_texts).alias("hash_high"),
                F.xxhash64(F.lit(1), *line_texts).alias("hash_low"),
                line_numbers[start].alias("first_line"),
                line_numbers[start + window_lines - 1].alias("last_line"),
            )

        return F.transform(
            index_range(F.size(line_numbers) - window_lines + 1), hash_window
        )

    return let(
        F.filter(
            index_range(F.size(lines)),
            lambda line_number: ~_is_blank(lines[line_number]),
        ),
        hash_windows,
    )


def _find_duplicate_windows(windows_df: DataFrame) -> DataFrame:
    position = F.struct("document", "first_line")
    repeated_df = with_group_aggregates(
        windows_df,
        ["hash_high", "hash_low"],
        [F.min(position).alias("first_place"), F.count("*").alias("occurrences")],
        spread_by=position,
        having=F.col("occurrences") > 1,
    )
    return repeated_df.where(position != F.col("first_place")).select(
        "document", "first_line", "last_line"
    )


def _merge_into_spans(duplicates_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent windows. Group size is bounded by the document's line count."""
    windows_df = duplicates_df.groupBy("document").agg(
        F.collect_set(F.struct("first_line", "last_line")).alias("windows")
    )
    window_spec = Window.partitionBy("document").orderBy("first_line")
    is_span_start = (
        F.col("first_line") > F.lag("last_line", 1, -2).over(window_spec) + 1
    )
    return (
        windows_df.select("document", F.inline("windows"))
        .withColumn("span", F.count_if(is_span_start).over(window_spec))
        .groupBy("document", "span")
        .agg(
            F.struct(
                F.min("first_line").alias("first_line"),
                F.max("last_line").alias("last_line"),
            ).alias("lines")
        )
        .groupBy("document")
        .agg(F.sort_array(F.collect_list("lines")).alias("spans"))
    )


def find_duplicate_spans(
    documents: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return the ``document`` key and duplicate ``spans`` of each document that contains duplicate lines.

    Spans are zero-based, inclusive line ranges. Only hashes and positions are shuffled.
    """
    spark = documents.sparkSession
    text = F.col("text").cast("string")
    windows_df = documents.select(
        document_key(F.col("doc_id"), text).alias("document"),
        let(
            F.split(text, "\n"), lambda lines: _hash_line_windows(lines, window_lines)
        ).alias("windows"),
    )
    result_path = new_scratch_path(spark)
    with scratch_scope(spark):
        # Use inline_outer because inline would evaluate each array a second time to filter out empty ones.
        hashes_df = materialize(
            windows_df.select("document", F.inline_outer("windows")).dropna(
                subset="first_line"
            )
        )
        return materialize(
            _merge_into_spans(_find_duplicate_windows(hashes_df)), result_path
        )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.concat(
        F.array(F.lit(0)), F.transform(spans, lambda span: span["last_line"] + 1)
    )

    def get_remaining_lines(lines: Column) -> Column:
        ends = F.concat(spans["first_line"], F.array(F.size(lines)))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    return F.array_join(let(F.split(text, "\n"), get_remaining_lines), "\n")


def _with_deduplicated_text(documents: DataFrame, window_lines: int) -> DataFrame:
    """Return each ``row`` as a struct with deduplicated text, along with the removed ``spans``."""
    keyed_df = documents.select(
        document_key(F.col("doc_id"), F.col("text")).alias("document"),
        F.struct("*").alias("row"),
    )
    text = F.col("row.text").cast("string")
    spans = F.col("spans")
    deduplicated_text = F.when(spans.isNull(), text).otherwise(
        _remove_spans(text, spans)
    )
    # Force a sort-merge join: the spans table grows with the corpus and has variable-width rows, so never broadcast it.
    return keyed_df.join(
        find_duplicate_spans(documents, window_lines).hint("merge"), "document", "left"
    ).select(
        F.col("row").withField("text", deduplicated_text).alias("row"),
        F.coalesce(spans, F.array()).alias("spans"),
    )


def remove_duplicate_lines(
    documents: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return every row with its deduplicated ``text``, ``removed_spans`` and ``n_removed_lines``.

    Existing columns with these names are overwritten; all others are unchanged.
    """
    n_removed = F.aggregate(
        "spans",
        F.lit(0),
        lambda acc, span: acc + span["last_line"] - span["first_line"] + 1,
    )
    row = (
        F.col("row")
        .withField("n_removed_lines", n_removed.cast("long"))
        .withField("removed_spans", F.col("spans"))
    )
    return _with_deduplicated_text(documents, window_lines).select(
        F.inline(F.array(row))
    )


def deduplicate_lines_and_filter(
    documents: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove duplicate lines and drop rows whose text becomes blank as a result. No columns are added."""
    is_fully_duplicated = (F.size("spans") > 0) & _is_blank(F.col("row.text"))
    return (
        _with_deduplicated_text(documents, window_lines)
        .where(~is_fully_duplicated)
        .select("row.*")
    )
