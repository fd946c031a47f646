"""Build, parse, read and write WARC records (ISO 28500) as binary columns.

A record consists of a *head*, a payload and a terminating blank line. The head is the WARC header,
plus the HTTP header if the record contains an HTTP message.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.kernels.warc_records import RECORD_END, split_records

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20

_BLANK_LINE = RECORD_END.decode()


def _build_header(first_line: str, fields: Mapping[str, Column]) -> Column:
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat(F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(_BLANK_LINE))


def build_http_head(
    fields: Mapping[str, Column], payload_bytes: Column, stored_bytes: Column
) -> Column:
    """Build the head of an HTML response record that stores ``stored_bytes`` of payload. Null fields are omitted."""
    content_type = F.lit("text/html; charset=utf-8")
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": content_type, "Content-Length": payload_bytes},
    )
    content_fields = {
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + stored_bytes,
    }
    return F.concat(
        _build_header("WARC/1.1", {**fields, **content_fields}), http_header
    ).cast("binary")


def target_uri(url: Column) -> Column:
    """Percent-encode whitespace in the URL to prevent header injection. Null becomes ``about:blank``."""
    uri = F.coalesce(url.cast("string"), F.lit("about:blank"))
    for character in "\r\n\t ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def record_id(*key_columns: Column) -> Column:
    """Generate a deterministic name-based UUID so that a retried task writes the same record."""
    digest = F.md5(F.to_json(F.struct(*key_columns)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def extract_first_header(data: Column) -> Column:
    """Return the text before the first blank line. For a full record, this is the WARC header."""
    return F.substring_index(data.cast("string"), _BLANK_LINE, 1)


def get_header_field(header: Column, name: str) -> Column:
    """Return the value of a header field, or null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def split(records: DataFrame) -> DataFrame:
    """Split each ``record`` into ``head`` and ``payload``, preserving the exact bytes."""
    record = F.col("record")
    with_header = records.select("record", extract_first_header(record).alias("header"))
    block_start = F.octet_length("header") + len(RECORD_END)
    block_end = F.length(record) - len(RECORD_END)
    http_header_bytes = F.octet_length(
        extract_first_header(F.substr(record, block_start + 1))
    ) + len(RECORD_END)
    is_http = F.lower(get_header_field(F.col("header"), "Content-Type")).startswith(
        "application/http"
    )
    head_bytes = F.least(
        block_start + F.when(is_http, http_header_bytes).otherwise(0), block_end
    )
    return with_header.select("record", head_bytes.alias("head_bytes")).select(
        F.substr(record, F.lit(1), F.col("head_bytes")).alias("head"),
        F.substr(
            record, F.col("head_bytes") + 1, block_end - F.col("head_bytes")
        ).alias("payload"),
    )


def assemble_record(head: Column, payload: Column) -> Column:
    """Assemble a record from its head and payload. Inverse of :func:`split`."""
    return F.concat(head, payload, F.lit(RECORD_END))


def write_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write each partition's ``record`` column as one WARC file in the new directory ``path``."""
    without_terminator = F.substr(
        "record", F.lit(1), F.length("record") - len(RECORD_END)
    ).cast("string")
    records.select(without_terminator).write.text(
        path, compression=compression, lineSep=_BLANK_LINE
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` from the plain or gzipped WARC files in ``path``. A task holds one raw file at a time."""

    def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for record in split_records(content.as_py()):
                buffer.append(record)
                buffer_bytes += len(record)
                if buffer_bytes >= BATCH_BYTES:
                    yield pa.record_batch({"record": pa.array(buffer, pa.binary())})
                    buffer, buffer_bytes = [], 0
        yield pa.record_batch({"record": pa.array(buffer, pa.binary())})

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(parse_records, "record binary")
    )
