"""Split a WARC file into records using their Content-Length headers."""

import gzip
import io
import re
from collections.abc import Iterator

GZIP_MAGIC = b"\x1f\x8b"
RECORD_END = b"\r\n\r\n"
CONTENT_LENGTH_PATTERN = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)


def split_records(content: bytes) -> Iterator[bytes]:
    """Yield the raw bytes of each record in a plain or gzipped WARC file. Raise an error if the file is corrupt."""
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(GZIP_MAGIC)
        else io.BytesIO(content)
    )
    while line := stream.readline():
        lines = [line]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = CONTENT_LENGTH_PATTERN.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"Not the start of a WARC record: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"A WARC record is not as long as it states: {header[:200]!r}"
            )
        yield header + block + RECORD_END
