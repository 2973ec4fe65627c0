"""Write pages as WARC 1.1 archives, with one gzip member per record and deduplicated payloads."""

import base64
import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.files import create_file, new_folder
from tillworks.llm.joins import salted_join
from tillworks.llm.tasks import Batches, Columns, map_batches, chunk_text_batches
from tillworks.llm.warc_reader import GZIP_WBITS
from tillworks.scratch import checkpointed

PAGE_ID_HEADER = "WARC-Page-ID"
ORIGINAL_PAGE_ID_HEADER = "WARC-Refers-To-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
MANIFEST_DIR = "manifest"


def write_warc(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row to a new ``folder`` and return the file manifest, which is written last.

    The payload is the full HTML in UTF-8, or empty if the HTML is null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the row with the smallest id (nulls last) becomes a response record and the others become
    revisit records that refer to it. Rows with the same id and payload get the same record type. A null id is
    omitted from its record, a null or empty URL becomes ``about:blank``, and spaces and control characters in ids
    and URLs are percent-encoded. Other columns are ignored, and empty input produces no archives. A retried task
    overwrites its own file.
    """
    spark = pages.sparkSession
    folder = new_folder(spark, folder)
    payload = F.coalesce(pages[html_col].cast("binary"), F.lit(b""))
    sort_key = F.struct(
        pages[id_col].isNull().alias("nameless"), pages[id_col].alias("id")
    )
    payloads = pages.select(
        sort_key.alias("rank"), pages[url_col].alias("url"), payload.alias("text")
    )
    # Deduplicate on SHA-256, because the SHA-1 used in the record headers has known collisions.
    payloads = payloads.withColumn("content", F.unhex(F.sha2("text", 256)))

    content_hashes = checkpointed(
        payloads.filter(F.octet_length("text") >= min_revisit_bytes).drop("text")
    )
    originals = (
        content_hashes.groupBy("content")
        .agg(
            F.min(F.struct("rank", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    revisits = checkpointed(
        salted_join(content_hashes, originals, ["content"], spread="rank", how="inner")
        .filter("rank != original.rank")
        .select("content", "rank", "original")
        .distinct()
    )
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = payloads.join(revisits, ["content", "rank"], "left").selectExpr(
        "rank.id",
        "url",
        "text",
        "original.rank.id AS original_id",
        "original.url AS original_url",
    )
    manifest = map_batches(
        records,
        partial(_write_archive, folder, date),
        "file string, records long, bytes long",
    )
    manifest.write.parquet(f"{folder}/{MANIFEST_DIR}")
    return spark.read.parquet(f"{folder}/{MANIFEST_DIR}")


def _write_archive(folder: str, date: str, batches: Batches) -> Iterator[Columns]:
    pages = (
        page for chunk in chunk_text_batches(batches) for page in chunk.to_pylist()
    )
    if not (first_page := next(pages, None)):
        return
    file_name = f"pages-{TaskContext.get().partitionId():06}.warc.gz"
    record_count = 0
    bytes_written = 0
    with create_file(f"{folder}/{file_name}") as file:
        for page in itertools.chain([first_page], pages):
            bytes_written += file.write(
                zlib.compress(_serialize_record(page, date), wbits=GZIP_WBITS)
            )
            record_count += 1
    yield {"file": [file_name], "records": [record_count], "bytes": [bytes_written]}


def _serialize_record(page: dict, date: str) -> bytes:
    payload = page["text"]
    is_revisit = page["original_id"] is not None
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["id"], date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_value(page["url"] or UNKNOWN_URL),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if page["id"] is not None:
        headers[PAGE_ID_HEADER] = _escape_header_value(page["id"])
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(page["original_id"], date, digest),
            "WARC-Refers-To-Target-URI": _escape_header_value(
                page["original_url"] or UNKNOWN_URL
            ),
            "WARC-Refers-To-Date": date,
            ORIGINAL_PAGE_ID_HEADER: _escape_header_value(page["original_id"]),
        }
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"


def _make_record_id(page_id, date: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {date} {digest}').urn}>"


def _escape_header_value(value) -> str:
    return UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), str(value))
