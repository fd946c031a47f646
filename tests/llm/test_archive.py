"""Round-trip tests for the content-addressed archive, using synthetic records and simulated corruption."""

import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from candlemill.llm import archive, warc
from candlemill.llm.kernels.warc_records import split_records
from tests.llm.corpus import make_df, with_clashing_columns


def record(
    record_id: int,
    block: bytes,
    content_type: bytes = b"application/http;msgtype=response",
) -> bytes:
    header = (
        b"WARC/1.0\r\nwarc-record-id:  <urn:x:%d>\r\nX-Note: caf\xe9\r\n" % record_id
    )
    return header + b"content-type:\t%b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        content_type,
        len(block),
        block,
    )


BINARY_PAYLOAD = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n\r\n"
RECORDS = [
    *(
        record(n, b"HTTP/1.1 200 OK\r\nAge: %d\r\n\r\n%b" % (n, BINARY_PAYLOAD))
        for n in range(40)
    ),
    *(record(40 + n, b"HTTP/1.1 200 OK\r\n\r\nbody %d" % (n // 2)) for n in range(30)),
    record(70, b"HTTP/1.1 304 Not Modified\r\n\r\n"),
    record(71, b"HTTP/1.1 200 cut off"),
    record(72, b""),
    record(73, b"\xff" * 3_000_000, b"image/png"),
    *[record(74, BINARY_PAYLOAD, b"text/plain")] * 2,
]


@pytest.fixture
def stored(spark, tmp_path):
    records_df = spark.createDataFrame(
        pa.table({"record": [*RECORDS, None]})
    ).repartition(3)
    archive.archive_records(
        with_clashing_columns(records_df), str(tmp_path / "archive")
    )
    return tmp_path / "archive"


def collect_sorted_records(records_df) -> list[bytes]:
    return sorted(records_df.toArrow()["record"].to_pylist())


def test_records_round_trip_exactly_and_payloads_are_deduplicated(spark, stored):
    assert collect_sorted_records(
        archive.restore_records(spark, str(stored))
    ) == sorted(RECORDS)
    payloads = pq.read_table(stored / "payloads").to_pylist()
    assert len(payloads) == 17
    assert {
        "address": hashlib.sha256(BINARY_PAYLOAD).digest(),
        "n_copies": 42,
        "payload": BINARY_PAYLOAD,
    } in payloads
    assert spark.catalog.listTables() == []


def test_restore_uses_bucketed_scan_and_distributes_hot_payloads(
    spark, stored, nothing_is_small, capsys
):
    restored_df = archive.restore_records(spark, str(stored))
    restored_df.explain()
    assert "Bucketed: true" in capsys.readouterr().out
    partition_ids = {
        row.task
        for row in restored_df.withColumn("task", F.spark_partition_id()).collect()
        if BINARY_PAYLOAD in row.record
    }
    assert len(partition_ids) > 1


def test_restore_raises_on_corrupted_payload(spark, stored, tmp_path):
    for subdir in ("heads", "layout", "payloads"):
        (tmp_path / "damaged" / subdir).mkdir(parents=True)
        for file in (stored / subdir).glob("*.parquet"):
            table = pq.read_table(file)
            if subdir == "payloads":
                corrupted_payloads = [
                    payload.replace(b"body 7", b"body 8")
                    for payload in table["payload"].to_pylist()
                ]
                table = table.set_column(
                    2, "payload", pa.array(corrupted_payloads, pa.binary())
                )
            pq.write_table(table, tmp_path / "damaged" / subdir / file.name)
    with pytest.raises(Exception, match="no intact payload"):
        archive.restore_records(spark, str(tmp_path / "damaged")).collect()


def test_archive_raises_on_hash_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        archive, "address_of", lambda payload: F.substr(payload, F.lit(1), F.lit(1))
    )
    with pytest.raises(Exception, match="Different payloads"):
        archive.archive_pages(
            make_df(spark, "pages", [(1, "u", "ab"), (2, "u", "ac")]),
            str(tmp_path / "archive"),
        )


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_records_round_trip_through_warc_files(spark, stored, tmp_path, compression):
    warc.write_files(
        archive.restore_records(spark, str(stored)),
        str(tmp_path / "files"),
        compression,
    )
    assert collect_sorted_records(
        warc.read_files(spark, str(tmp_path / "files"))
    ) == sorted(RECORDS)


def test_split_records_reads_multi_member_gzip_and_rejects_truncated_input():
    assert list(split_records(b"".join(map(gzip.compress, RECORDS)))) == RECORDS
    with pytest.raises(ValueError, match="not as long"):
        list(split_records(RECORDS[0][:-9]))


def test_large_duplicate_pages_become_revisit_records_referencing_max_page_id(
    spark, tmp_path
):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (1, "a b\r\nWARC-Type: x", large_html),
        *[(7, None, large_html)] * 2,
        (None, "u", large_html),
    ]
    rows += [(2, "u", small_html), (3, "u", small_html), (4, "u", None), (5, "u", "")]
    path = str(tmp_path / "it's an archive")
    archive.archive_pages(with_clashing_columns(make_df(spark, "pages", rows)), path)
    records_df = archive.restore_records(spark, path)

    def sha1(text):
        return hashlib.sha1(text.encode()).hexdigest()

    assert [
        tuple(row)[:5]
        for row in archive.list_captures(records_df).orderBy("page_id").collect()
    ] == [
        (None, 1000, sha1(large_html), "revisit", 7),
        (1, 1000, sha1(large_html), "revisit", 7),
        (2, 999, sha1(small_html), "response", None),
        (3, 999, sha1(small_html), "response", None),
        (4, 0, sha1(""), "response", None),
        (5, 0, sha1(""), "response", None),
        *[(7, 1000, sha1(large_html), "response", None)] * 2,
    ]
    assert list(
        split_records(b"".join(collect_sorted_records(records_df)))
    ) == collect_sorted_records(records_df)
