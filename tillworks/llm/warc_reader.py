"""A splittable reader for gzipped WARC archives that needs no index.

Each archive is split into byte ranges. A task scans its range for the gzip magic bytes, validates each candidate by
decoding it as a WARC record, and reads members sequentially from the first valid one. A task owns the records that
start in its range, even if they end beyond it.
"""

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.files import open_file
from tillworks.llm.tasks import CHUNK_BYTES, Batches, Columns, map_batches

GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 20
DECOMPRESS_STEP_BYTES = 1 << 14
# Maximum size of a stored (uncompressed) deflate block. An archive nested in another record's payload therefore
# cannot appear as a longer run of consecutive valid members.
MAX_STORED_BLOCK_BYTES = 65_535
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_SCHEMA = "file string, offset long, headers map<string, string>, http_headers map<string, string>, payload binary"


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a gzip member containing exactly one WARC record."""


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read each record of the ``*.warc.gz`` files in a folder exactly once, regardless of ``split_bytes``.

    Each row has ``file``, ``offset``, ``record_type``, ``url``, all WARC ``headers`` keyed by lowercase name, and
    ``payload``. For an HTTP message, the payload is the raw body and ``http_headers`` is populated; otherwise it is
    the whole content block. A record may span many splits. An empty folder or empty archives produce no rows. A
    corrupt or truncated archive fails the job with the file and offset instead of silently dropping records.
    """
    files = (
        spark.read.format("binaryFile")
        .load(folder, pathGlobFilter="*.warc.gz")
        .select("path", "length")
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / split_bytes)
    )
    step = max(1, min(split_bytes, max(total_bytes // num_tasks, READ_BYTES)))
    start_offsets = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(step))
    splits = (
        files.filter("length > 0")
        .withColumn("start", F.explode(start_offsets))
        .select("path", "start", F.least(F.col("start") + step, "length").alias("stop"))
    )
    return map_batches(
        splits.repartition(num_tasks), _read_splits, RECORD_SCHEMA
    ).withColumns(
        {
            "record_type": F.col("headers")["warc-type"],
            "url": F.col("headers")["warc-target-uri"],
        }
    )


def payload_digest(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 of a binary column, as used in WARC digest headers."""

    def hex_to_base32(sha1: Column) -> Column:
        groups = (
            F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        )
        return F.translate(
            F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32_DIGITS
        )

    # Wrap the hash in an array so that it is evaluated once for all four groups.
    return F.transform(F.array(F.sha1(payload)), hex_to_base32)[0]


class WarcRecord(NamedTuple):
    """A WARC record whose gzip member spans the byte range ``[offset, end)``."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


class ArchiveReader:
    """A buffered reader for an open WARC archive."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, stop: int) -> Iterator[WarcRecord]:
        """Yield the records that start in the byte range ``[start, stop)``."""
        offset = (
            next(filter(self._starts_chain, self._candidates(start, stop)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < stop:
            yield (record := self._record_at(offset))
            offset = record.end
        # The next task skips candidates that fail validation, so corruption just past this range must be raised here.
        self._follow_chain(offset)

    def _candidates(self, start: int, stop: int) -> Iterator[int]:
        for chunk_start in range(start, stop, DECOMPRESS_STEP_BYTES):
            data = self._read(
                chunk_start,
                min(DECOMPRESS_STEP_BYTES, stop - chunk_start) + len(GZIP_MAGIC) - 1,
            )
            pos = -1
            while (pos := data.find(GZIP_MAGIC, pos + 1)) >= 0:
                yield chunk_start + pos

    def _starts_chain(self, offset: int) -> bool:
        try:
            self._follow_chain(offset)
        except CorruptArchiveError:
            return False
        return True

    def _follow_chain(self, offset: int) -> None:
        stop = min(offset + MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < stop:
            offset = self._record_at(offset).end

    def _record_at(self, offset: int) -> WarcRecord:
        try:
            content, end = self._member_at(offset)
            header_bytes, _, rest = content.partition(BLANK_LINE)
            headers = _parse_headers(header_bytes)
            length = int(headers["content-length"])
            if (
                not header_bytes.startswith(b"WARC/")
                or not 0 <= length <= len(rest)
                or rest[length:].strip(b"\r\n")
            ):
                raise ValueError("the member is not one whole record")
        except (zlib.error, KeyError, ValueError) as error:
            raise CorruptArchiveError(
                f"No WARC record at byte {offset} of {self._name}: {error}"
            ) from error
        return WarcRecord(offset, end, headers, rest[:length])

    def _member_at(self, offset: int) -> tuple[bytes, int]:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        chunks = []
        while not decompressor.eof:
            if not (data := self._read(offset, DECOMPRESS_STEP_BYTES)):
                raise ValueError("the file ends inside the member")
            chunks.append(decompressor.decompress(data))
            offset += len(data)
            if not b"WARC/".startswith(chunks[0][:5]):
                raise ValueError("the member holds something else")
        return b"".join(chunks), offset - len(decompressor.unused_data)

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        if not 0 <= offset - self._buffer_start <= len(self._buffer) - length:
            self._buffer, self._buffer_start = (
                self._file.read_at(min(READ_BYTES, self._size - offset), offset),
                offset,
            )
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + length
        ]


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse the headers after the start line, unfolding continuation lines. Duplicate names keep the last value."""
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, colon, value in fields if colon}


def _read_splits(batches: Batches) -> Iterator[Columns]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        with open_file(split["path"]) as file:
            buffered_records, buffered_bytes = [], 0
            for record in ArchiveReader(file, split["path"]).records(
                split["start"], split["stop"]
            ):
                buffered_records.append(record)
                buffered_bytes += len(record.block) + record.end - record.offset
                if buffered_bytes >= CHUNK_BYTES:
                    yield _records_to_columns(split["path"], buffered_records)
                    buffered_records, buffered_bytes = [], 0
            yield _records_to_columns(split["path"], buffered_records)


def _records_to_columns(path: str, records: list[WarcRecord]) -> Columns:
    messages = [_parse_http_message(record) for record in records]
    return {
        "file": [path] * len(records),
        "offset": [record.offset for record in records],
        "headers": [record.headers for record in records],
        "http_headers": [headers for headers, _ in messages],
        "payload": [body for _, body in messages],
    }


def _parse_http_message(record: WarcRecord) -> tuple[dict[str, str] | None, bytes]:
    if not record.headers.get("content-type", "").startswith("application/http"):
        return None, record.block
    header_bytes, _, body = record.block.partition(BLANK_LINE)
    return _parse_headers(header_bytes), body
