"""All pages and archives in this module, including the corrupt ones, are synthetic test data."""

import gzip
import re
import tracemalloc
from base64 import b32encode
from hashlib import sha1
from io import BytesIO
from itertools import repeat
from pathlib import Path

import pytest

from freshtable.llm import queries, warc
from freshtable.llm.warc import archive_pages, list_pages, read_archives
from freshtable.llm.warc_format import read_chunks, write_record
from tests.builders import march_day
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import PAGE_SCHEMA, make_documents_df, make_prose

THIRD_PARTY_ARCHIVE = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID:\r\n <urn:a>\r\nContent-Length: 5\r\n\r\n"
    b"a: bc\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:b>\r\nContent-Length: 21\r\n"
    b"Content-Type: application/http;msgtype=response\r\n\r\nHTTP/1.0 200 OK\r\n\r\nhi\r\n\r\n"
)


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def expected_pages(rows: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    captures = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    expected, seen = [], set()
    for page_id, payload in captures:
        candidate_ids = [
            n for n, other in captures if other == payload and n is not None
        ]
        response_id = (
            max(candidate_ids, default=None)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        is_duplicate = len(payload) >= min_revisit_bytes and (page_id, payload) in seen
        seen.add((page_id, payload))
        type_and_ref = (
            ("revisit", response_id)
            if is_duplicate or response_id != page_id
            else ("response", None)
        )
        expected.append((page_id, len(payload), digest(payload), *type_and_ref, True))
    return expected


@pytest.mark.parametrize(("min_revisit_bytes", "crowded"), [(0, 100), (0, 1), (4, 100)])
def test_edge_case_pages_round_trip(
    spark, warehouse, monkeypatch, min_revisit_bytes, crowded
):
    monkeypatch.setattr(warc, "_MOST_CROWDED_PAYLOADS", crowded)
    rows = [
        *(
            (n, f"https://example.com/{n}", "<p>a third of all pages")
            for n in range(100, 105)
        ),
        (1, None, None),
        (2, "", ""),
        (3, "https://example.com/é b\r\nWARC-Type: revisit", "é😀" * 700),
        (4, "https://example.com/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
        *[(5, "https://example.com/", make_prose(5, 50_000))] * 2,
        (6, "https://example.com/", "x" * 2000),
        (None, "https://example.com/", "x" * 2000),
        (None, "https://example.com/", "alone"),
    ]
    pages_df = make_documents_df(spark, rows, PAGE_SCHEMA)
    assert archive_pages(
        pages_df, warehouse, march_day(1), min_revisit_bytes, 1000
    ) == len(rows)

    chunks_df = read_archives(spark, warehouse, chunk_bytes=777)
    expected = expected_pages(rows, min_revisit_bytes)
    assert_rows_equal(list_pages(chunks_df).drop("url"), expected)

    payloads = {}
    chunk_data_df = chunks_df.select(
        "record_id", "chunk_no", "data", "bytes_so_far", "digest_so_far"
    )
    for record_id, _, data, running_size, running_digest in sorted(
        collect_rows(chunk_data_df)
    ):
        payloads[record_id] = payload = payloads.get(record_id, b"") + data
        assert len(data) <= 777 and (running_size, running_digest) == (
            len(payload),
            digest(payload),
        )
    assert set(payloads.values()) == {(html or "").encode() for _, _, html in rows}
    response_bytes = sum(
        size for _, size, _, kind, _, _ in expected if kind == "response"
    )
    assert sum(map(len, payloads.values())) == response_bytes


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_writes_separate_record_for_each_duplicate_row(
    spark, warehouse, monkeypatch, min_revisit_bytes
):
    monkeypatch.setattr(warc, "_REPEATS_PER_BLOCK", 3)
    url = "https://example.com/"
    row_counts = {
        (1, url, "common"): 8,
        (2, url, "common"): 2,
        (3, url, "tiny"): 4,
        (None,) * 3: 2,
    }
    rows = [row for row, count in row_counts.items() for _ in range(count)]
    pages_df = make_documents_df(spark, rows, PAGE_SCHEMA)
    assert archive_pages(
        pages_df, warehouse, march_day(1), min_revisit_bytes, 3
    ) == len(rows)

    chunks_df = read_archives(spark, warehouse)
    assert chunks_df.select("record_id").distinct().count() == len(rows)
    assert_rows_equal(
        list_pages(chunks_df).drop("url"), expected_pages(rows, min_revisit_bytes)
    )


def test_record_conforms_to_warc_spec(spark, warehouse):
    archive_pages(
        make_documents_df(spark, [(7, "https://example.com/", "hé")], PAGE_SCHEMA),
        warehouse,
        march_day(1),
    )
    (archive,) = Path(warehouse).iterdir()
    header, block = gzip.decompress(archive.read_bytes()).decode().split("\r\n\r\n", 1)
    version, *lines = header.split("\r\n")
    fields = dict(line.split(": ") for line in lines)

    assert version == "WARC/1.1" and fields["WARC-Date"] == "2025-03-01T00:00:00Z"
    assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"])
    assert block.startswith("HTTP/1.1 200 OK\r\n") and block.endswith(
        "\r\n\r\nhé\r\n\r\n"
    )
    assert int(fields["Content-Length"]) == len(block.encode()) - 4
    with pytest.raises(FileExistsError):
        archive_pages(
            make_documents_df(spark, [], PAGE_SCHEMA), warehouse, march_day(1)
        )


def test_splits_archives_by_target_file_size(spark, warehouse):
    rows = [(n, None, make_prose(n, 500)) for n in range(600)]
    archive_pages(
        make_documents_df(spark, rows, PAGE_SCHEMA),
        warehouse,
        march_day(1),
        archive_bytes=100_000,
    )
    sizes = [
        len(gzip.decompress(path.read_bytes())) for path in Path(warehouse).iterdir()
    ]
    assert len(sizes) > 16 and max(sizes) < 200_000
    assert_rows_equal(
        list_pages(read_archives(spark, warehouse)).drop("url"), expected_pages(rows)
    )


def test_deduplicates_common_payloads_before_chunking(spark, warehouse, monkeypatch):
    monkeypatch.setattr(
        warc,
        "write_archives",
        lambda headers_df, chunks_df, *_: chunks_df.select("data"),
    )
    rows = [(n, None, "common") for n in range(50)] + [(50, None, "rare")]
    chunks_df = archive_pages(
        make_documents_df(spark, rows, PAGE_SCHEMA), warehouse, march_day(1)
    )
    assert_rows_equal(chunks_df, [(b"common",), (b"rare",)])


def test_empty_input_writes_no_records(spark, warehouse):
    assert (
        archive_pages(
            make_documents_df(spark, [], PAGE_SCHEMA), warehouse, march_day(1)
        )
        == 0
    )
    assert list_pages(read_archives(spark, warehouse)).isEmpty()


def test_reads_uncompressed_third_party_archives(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(THIRD_PARTY_ARCHIVE)
    assert_rows_equal(
        read_archives(spark, str(tmp_path), 3).select(
            "record_id", "chunk_no", "data", "is_last"
        ),
        [
            ("<urn:a>", 0, b"a: ", False),
            ("<urn:a>", 1, b"bc", True),
            ("<urn:b>", 0, b"hi", True),
        ],
    )


@pytest.mark.parametrize(
    "damaged", [THIRD_PARTY_ARCHIVE[:-5], THIRD_PARTY_ARCHIVE[:30], b"<html>"]
)
def test_rejects_corrupt_archive(damaged):
    with pytest.raises(ValueError):
        list(read_chunks(BytesIO(damaged), 100))


def test_streams_large_record_with_bounded_memory(tmp_path):
    chunk = bytes(65_536)
    num_chunks = 1000
    path = tmp_path / "huge.warc.gz"
    tracemalloc.start()
    with path.open("wb") as stream:
        write_record(
            stream,
            {"WARC-Type": "resource"},
            b"",
            repeat(chunk, num_chunks),
            65_536 * num_chunks,
        )
    with gzip.open(path) as stream:
        size = max(part.size for part in read_chunks(stream, 65_536))
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert size == 65_536 * num_chunks and peak_memory < size / 20
