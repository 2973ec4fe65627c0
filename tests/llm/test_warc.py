"""Tests for WARC round trips and for reading the same records at any split size."""

import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from tests.llm.support import pages, prose
from tests.support import sort_rows, collect_sorted_rows
from tillworks.llm.queries import archived_pages
from tillworks.llm.warc_reader import (
    GZIP_MAGIC,
    ArchiveReader,
    CorruptArchiveError,
    read_warc,
)
from tillworks.llm.warc_writer import write_warc


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: a\r\n b\r\ncontent-length: %d\r\n\r\n"
        % len(block)
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def read_blocks_by_split(content: bytes, split_bytes: int) -> list[bytes]:
    reader = ArchiveReader(pa.BufferReader(content), "test")
    offsets = range(0, len(content), split_bytes)
    return [
        record.block
        for start in offsets
        for record in reader.records(start, min(start + split_bytes, len(content)))
    ]


@pytest.mark.parametrize("split", [1, 7, 100, 5000, 10**6])
def test_reads_each_record_exactly_once_at_any_split_size(split):
    # Stored uncompressed, these payloads look like record boundaries: they contain the gzip magic bytes,
    # a non-WARC gzip member and a complete nested archive.
    random_payload = random.Random(1).randbytes(150_000 if split >= 100 else 300)
    blocks = [
        b"",
        GZIP_MAGIC * 5,
        gzip.compress(b"other"),
        make_gzip_member(b"inner") * (2000 if split > 100 else 3),
        random_payload,
        b"end",
    ]
    assert (
        read_blocks_by_split(
            b"".join(make_gzip_member(block, level=0) for block in blocks), split
        )
        == blocks
    )


@pytest.mark.parametrize("split", [50, 10**6])
def test_corrupt_archive_raises_error(split):
    # Deliberately corrupt a valid archive: truncate it, zero a byte range, or recompress it as one gzip member.
    content = b"".join(make_gzip_member(b"record %d" % i) for i in range(20))
    for corrupted in (
        content[:-5],
        content[:900] + bytes(20) + content[920:],
        gzip.compress(gzip.decompress(content)),
    ):
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_split(corrupted, split)


def test_archived_pages_handles_edge_case_rows(spark, tmp_path):
    long_text = prose(1, 300_000)
    rows = [
        (3, "u", "é😀"),
        (2, None, "é😀"),
        (None, "", "é😀"),
        (5, "u", None),
        (4, "u", ""),
        (6, "u", long_text),
        (7, "u", long_text + "."),
    ]
    rows += [
        (8, "a b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n"),
        (9, "u", "twin"),
        (9, "u", "twin"),
        (10, "u", "twin"),
        (10, "u", "twin"),
    ]
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    duplicate_to_original = {3: 2, None: 2, 5: 4, 10: 9}
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in duplicate_to_original else "response"
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                record_type,
                duplicate_to_original.get(page_id),
            )
        )
    assert collect_sorted_rows(archived_pages(spark, str(tmp_path))) == sort_rows(
        expected
    )


def test_revisits_reference_original_response_with_small_splits(spark, tmp_path):
    rows = [(i, f"http://a/{i}", prose(i % 20, i % 20)) for i in range(40)]
    output_dir = str(tmp_path / "with space%20")
    manifest_df = write_warc(pages(spark, rows), output_dir, min_revisit_bytes=50)
    records_by_url = {
        row.url: row for row in read_warc(spark, output_dir, split_bytes=1500).collect()
    }
    assert (
        sum(file.records for file in manifest_df.collect()) == len(records_by_url) == 40
    )
    for page_id, url, html in rows:
        if page_id >= 20 and len(html) >= 50:
            response = records_by_url[
                records_by_url[url].headers["warc-refers-to-target-uri"]
            ]
            assert (
                records_by_url[url].headers["warc-refers-to"]
                == response.headers["warc-record-id"]
            )
            assert (records_by_url[url].payload, response.payload) == (
                b"",
                html.encode(),
            )
        else:
            assert (records_by_url[url].record_type, records_by_url[url].payload) == (
                "response",
                html.encode(),
            )


def test_empty_input(spark, tmp_path):
    assert write_warc(pages(spark, []), str(tmp_path)).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []
