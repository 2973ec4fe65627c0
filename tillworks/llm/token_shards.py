"""Sharded token id storage, compressed with one Re-Pair grammar per shard and supporting random-access decoding.

The output folder contains the shard files and a Parquet ``manifest`` that lists them in order. The manifest is written
last and references only files from successful tasks, so orphaned files from a lost executor are never read.

A shard file consists of `HEADER`, then the Zstandard-compressed tables (rules, their expansion lengths, each
document's id and length, and each block's token offset), then the symbols in bit-packed blocks of `BLOCK_SYMBOLS`.
"""

import struct
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.llm.arrays import to_binary_array, lengths_to_offsets
from tillworks.llm.files import create_file, new_folder, open_file
from tillworks.llm.grammar import Grammar, compress
from tillworks.llm.tasks import Batches, Columns, map_batches
from tillworks.llm.tokens import ID, Encoding
from tillworks.scratch import checkpointed
from tillworks.sources.paths import SharedPath

MAGIC = b"REPAIR01"
# Magic bytes; terminal, rule, document and block counts; size of the compressed tables in bytes.
HEADER = struct.Struct("<8s5Q")
BLOCK_SYMBOLS = 4096
SHARD_TOKENS = 1_000_000
MANIFEST_DIR = "manifest"


def write_token_shards(
    docs_df: DataFrame,
    encoding: Encoding,
    folder: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize each text in full, write the token ids as shards in a new ``folder``, and return the manifest.

    Documents are sorted by ascending integer id, nulls first. Rows with duplicate ids are all written, ordered by
    text hash. A shard is closed once it reaches ``shard_tokens`` tokens, and a document is never split across shards.
    A null or empty text produces only the end-of-document token. Other columns are ignored, and empty input produces
    an empty manifest.
    """
    spark = docs_df.sparkSession
    folder = new_folder(spark, folder)
    sort_keys = [F.col("id"), F.xxhash64("text")]
    texts_df = docs_df.select(
        docs_df[id_col].cast("long").alias("id"), docs_df[text_col].alias("text")
    )
    shards_df = checkpointed(
        map_batches(
            texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
            partial(_write_shards, encoding, folder, shard_tokens),
            "file string, part int, start long, documents long, tokens long, rules long, bytes long",
        )
    )
    # The unpartitioned window is safe here: it has only one row per write task.
    part_offset = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    offsets_df = (
        shards_df.groupBy("part")
        .agg(F.sum("tokens").alias("tokens"))
        .select("part", part_offset.alias("earlier"))
    )
    manifest_df = shards_df.join(offsets_df, "part").withColumn(
        "start", F.col("start") + F.col("earlier")
    )
    manifest_df.drop("part", "earlier").write.parquet(f"{folder}/{MANIFEST_DIR}")
    return spark.read.parquet(f"{folder}/{MANIFEST_DIR}")


def read_token_shards(
    spark: SparkSession, folder: str, id_col: str = "doc_id"
) -> DataFrame:
    """Return each document's id, global token offset ``start``, ``n_tokens`` and little-endian 32-bit ``ids``."""
    folder = SharedPath(spark, folder).qualified()
    manifest_df = spark.read.parquet(f"{folder}/{MANIFEST_DIR}")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, manifest_df.count() // 16
    )
    schema = "id long, start long, n_tokens long, ids binary"
    docs_df = map_batches(
        manifest_df.repartition(num_partitions, "file"),
        partial(_read_shards, folder),
        schema,
    )
    return docs_df.withColumnRenamed("id", id_col)


class ShardReader:
    """Random-access reader for a shard file. Document ``i`` has id ``document_ids[i]`` and starts at ``offsets[i]``."""

    def __init__(self, file: pa.NativeFile):
        magic, num_terminals, num_rules, num_docs, num_blocks, table_bytes = (
            HEADER.unpack(file.read_at(HEADER.size, 0))
        )
        if magic != MAGIC:
            raise ValueError("Not a token shard")
        tables = np.frombuffer(
            zstandard.decompress(file.read_at(table_bytes, HEADER.size)), "<i8"
        )
        (
            rule_pairs,
            rule_lengths,
            doc_ids,
            null_mask,
            doc_lengths,
            self._block_offsets,
            _,
        ) = np.split(
            tables,
            np.cumsum(
                [2 * num_rules, num_rules, num_docs, num_docs, num_docs, num_blocks]
            ),
        )
        self.document_ids = pa.array(doc_ids, mask=null_mask.astype(bool))
        self.offsets = lengths_to_offsets(doc_lengths)
        self._grammar = Grammar(num_terminals, rule_pairs.reshape(-1, 2), rule_lengths)
        self._file = file
        self._first_block = HEADER.size + table_bytes

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in the range ``[start, stop)``, reading only the blocks that contain them."""
        stop = min(stop, self.offsets[-1])
        if start >= stop:
            return np.empty(0, ID)
        start_block = np.searchsorted(self._block_offsets, start, "right") - 1
        num_blocks = np.searchsorted(self._block_offsets, stop) - start_block
        bit_width = _bits_per_symbol(self._grammar)
        block_bytes = bit_width * BLOCK_SYMBOLS // 8
        packed = self._file.read_at(
            num_blocks * block_bytes, self._first_block + start_block * block_bytes
        )
        bit_planes = np.frombuffer(packed, np.uint8).reshape(
            num_blocks, bit_width, BLOCK_SYMBOLS // 8
        )
        byte_planes = np.zeros((4, num_blocks * BLOCK_SYMBOLS), np.uint8)
        for bit in range(bit_width):
            byte_planes[bit // 8] |= np.unpackbits(bit_planes[:, bit]) * np.uint8(
                1 << bit % 8
            )
        symbols = np.stack(byte_planes, axis=1).view(ID).ravel().astype(np.int64)
        base_offset = self._block_offsets[start_block]
        return self._grammar.expand(symbols, start - base_offset, stop - base_offset)


def _bits_per_symbol(grammar: Grammar) -> int:
    return (grammar.terminals + len(grammar.rules)).bit_length()


def _serialize_shard(
    document_ids: pa.Array, tokens: np.ndarray, grammar: Grammar, symbols: np.ndarray
) -> bytes:
    block_offsets = lengths_to_offsets(grammar.lengths_of(symbols))[:-1:BLOCK_SYMBOLS]
    ids = document_ids.fill_null(0).to_numpy()
    null_mask = document_ids.is_null().to_numpy(zero_copy_only=False)
    tables = np.concatenate(
        [grammar.rules.ravel(), grammar.lengths, ids, null_mask, tokens, block_offsets],
        dtype="<i8",
    )
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        tables.tobytes()
    )
    # Each block is stored as bit planes: bit 0 of every symbol, then bit 1, and so on.
    byte_planes = (
        np.pad(symbols.astype(ID), (0, -len(symbols) % BLOCK_SYMBOLS))
        .view(np.uint8)
        .reshape(-1, 4)
        .T.copy()
    )
    bit_planes = [
        np.packbits(byte_planes[bit // 8] & np.uint8(1 << bit % 8))
        for bit in range(_bits_per_symbol(grammar))
    ]
    blocks = np.stack(
        [plane.reshape(len(block_offsets), -1) for plane in bit_planes], axis=1
    )
    header_fields = (
        grammar.terminals,
        len(grammar.rules),
        len(ids),
        len(block_offsets),
        len(compressed),
    )
    return HEADER.pack(MAGIC, *header_fields) + compressed + blocks.tobytes()


def _iter_shard_contents(
    encoding: Encoding, shard_tokens: int, batches: Batches
) -> Iterator[tuple]:
    """Yield the document ids, document lengths and token ids of each shard."""
    doc_ids = pa.array([], pa.int64())
    doc_lengths = np.empty(0, np.int64)
    token_ids = np.empty(0, ID)
    for chunk, chunk_token_ids, offsets in encoding.encode(batches):
        doc_ids = pa.concat_arrays([doc_ids, chunk["id"]])
        doc_lengths = np.append(doc_lengths, np.diff(offsets))
        token_ids = np.append(token_ids, chunk_token_ids)
        while len(token_ids) >= shard_tokens:
            num_docs = np.searchsorted(doc_lengths.cumsum(), shard_tokens) + 1
            num_tokens = doc_lengths[:num_docs].sum()
            yield doc_ids[:num_docs], doc_lengths[:num_docs], token_ids[:num_tokens]
            doc_ids = doc_ids[num_docs:]
            doc_lengths = doc_lengths[num_docs:]
            token_ids = token_ids[num_tokens:]
    if len(token_ids):
        yield doc_ids, doc_lengths, token_ids


def _write_shards(
    encoding: Encoding, folder: str, shard_tokens: int, batches: Batches
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    start = 0
    for shard_index, (doc_ids, doc_lengths, token_ids) in enumerate(
        _iter_shard_contents(encoding, shard_tokens, batches)
    ):
        grammar, symbols = compress(token_ids)
        filename = f"shard-{partition_id:06}-{shard_index:05}-{attempt_id}.repair"
        with create_file(f"{folder}/{filename}") as file:
            bytes_written = file.write(
                _serialize_shard(doc_ids, doc_lengths, grammar, symbols)
            )
        yield {
            "file": [filename],
            "part": [partition_id],
            "start": [start],
            "documents": [len(doc_lengths)],
            "tokens": [len(token_ids)],
            "rules": [len(grammar.rules)],
            "bytes": [bytes_written],
        }
        start += len(token_ids)


def _read_shards(folder: str, batches: Batches) -> Iterator[Columns]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_file(f"{folder}/{entry['file']}") as file:
            reader = ShardReader(file)
            token_ids = reader.ids(0, reader.offsets[-1])
        yield {
            "id": reader.document_ids,
            "start": entry["start"] + reader.offsets[:-1],
            "n_tokens": np.diff(reader.offsets),
            "ids": to_binary_array(token_ids, reader.offsets),
        }
