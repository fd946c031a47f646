"""Small test corpora with edge-case rows. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "embeddings": {
        "vec_id": "int64",
        "embedding": pa.list_(pa.float32()),
        "label": "int32",
    },
}
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row document group spans windows count score predicted features probability rate size weight draw repeat reason "
    "n_words fences fingerprint root leaf shard block slice _slice ids decoded address payload head matches a.b"
).split()


def generate_text(seed: int, n_words: int = 80, n_lines: int = 1) -> str:
    """Generate lines of words built from random syllables. Each seed produces different text."""
    rng = random.Random(seed)
    syllables = "ba ke di lo mu ran tes vi zor an el it os ur pha que".split()
    return "\n".join(
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
        )
        + "."
        for _ in range(n_lines)
    )


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows], pa.schema(SCHEMAS[name])
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(table(name, rows)).repartition(3)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with a single language and source, and sequential IDs starting at 0."""
    return make_df(
        spark,
        "documents",
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS})


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build typical rows plus edge cases: nulls, duplicates, special characters and extreme lengths."""
    typical_rows = [
        (n, generate_text(n, 20, 5), "en" if n % 3 else "de", f"src{min(n % 5, 2)}", 0)
        for n in range(60)
    ]
    edge_case_texts = [
        None,
        "",
        " \t\n\n",
        "one",
        "İK \U0001f600 a\x00b\x1c\xa0c\r\n",
        generate_text(99, 40, 2500),
        "x" * 30_000,
    ]
    edge_case_rows = [
        (100 + n, text, "en", "src0", None) for n, text in enumerate(edge_case_texts)
    ]
    duplicate_rows = [
        typical_rows[1],
        (2, generate_text(200, 20, 5), "en", "src0", 0),
        (110, typical_rows[3][1], None, None, None),
    ]
    article = (
        f"<nav><a href=/>Home</a></nav><article><p>{generate_text(1, 400)}</article>"
    )
    rng = random.Random(0)
    return {
        "documents": [
            *typical_rows,
            *edge_case_rows,
            *duplicate_rows,
            (None, generate_text(201, 20, 5), None, "src1", 0),
            (None,),
        ],
        "pages": [
            (1, "http://a.example/", article),
            *[(2, None, article)] * 2,
            (3, "x\r\n\r\ny", ""),
            (None,),
        ],
        "labels": [
            *((n, 1, n % 2) for n in range(40)),
            (1, 1, 0),
            (41, None, None),
            (None, 1, 1),
        ],
        "embeddings": [
            *((n, [rng.gauss(0, 1) for _ in range(4)], 0) for n in range(50)),
            *(
                (60, None),
                (80, [0.0] * 4),
                (100, [1.0, None, 0.0, 0.0]),
                (None, [1.0] * 4),
                (0, [1.0] * 4),
            ),
        ],
    }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all four corpus tables as Parquet. Any table missing from ``tables`` is written empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the corpus tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return conn.sql(sql).to_arrow_table()
