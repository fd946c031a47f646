"""Main content extraction from web pages using tag-path ratios (based on Wu et al., CIKM 2013).

Within a page, block text lengths and punctuation counts are aggregated by root-to-leaf tag path.
The resulting ratios are smoothed over related paths, combined into one score and compared with the top score.
Paths whose markup indicates boilerplate, such as menus, ads and runs of user comments, score
zero. Pages are processed independently, so no shuffle is required.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.kernels.tag_paths import main_text
from candlemill.llm.kernels.texts import map_texts

THRESHOLD = 0.5


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Extract the main content of ``html`` into ``text``, and add its length in code points as ``n_chars``.

    Character references are decoded, whitespace within a block collapses to a single space, and blocks
    are joined with newlines; ``<br>`` ends a block. Null or empty HTML and pages without content
    produce an empty string. Malformed markup is repaired as needed to build tag paths, and pages are
    never truncated. Tied paths and duplicate rows are all retained. Existing ``text`` and
    ``n_chars`` columns are overwritten.
    """

    def extract_batch(html_batch: list[str]) -> pa.Array:
        return pa.array(
            [main_text(html, threshold) for html in html_batch], pa.string()
        )

    extracted = pages.withColumn(
        "text", map_texts(F.col("html"), extract_batch, "string")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
