"""Word shingling and exact corpus-wide shingle counts, used to find candidate pairs of similar documents.

With each set's shingles sorted by ascending frequency, two similar sets must share a shingle in a short prefix of
both (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). Shingles that occur in exactly the same documents form
a *family*; they are adjacent in the sort order, so they can be handled as one unit. Most documents have so many
unique shingles that their prefix contains no shared family, and they can be pruned without any comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    lengths_to_offsets,
    offsets_to_list_indices,
    gather_list_positions,
    run_offsets,
    splitmix64,
)
from tillworks.llm.exchange import PAYLOAD_SCHEMA, Exchange
from tillworks.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    chunk_text_batches,
    get_column_type,
)
from tillworks.llm.words import Words, hash_ngrams
from tillworks.scratch import briefly_checkpointed, checkpointed
from tillworks.session import run_concurrently

BYTES_PER_WORD = 6


def compute_shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word n-grams.

    A non-empty text with fewer than ``n`` words produces a single shingle of all its words.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(word_hashes, n)
    shingle_sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start < n:
            shingle_sets.append(
                hash_ngrams(word_hashes[start:stop], max(stop - start, 1))
            )
        else:
            sorted_hashes = np.sort(ngram_hashes[start : stop - n + 1])
            shingle_sets.append(sorted_hashes[run_offsets(sorted_hashes)[:-1]])
    return shingle_sets


def compute_set_digest(shingles: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(shingles) if len(shingles) else None


@dataclass(frozen=True)
class ShingleCensus:
    """Corpus-wide shingle statistics for a DataFrame with ``id`` and ``text`` columns.

    ``documents``: one row per input row, with its ``rank`` (id, then row number), its ``text_hash``, and the ``size``
    and ``digest`` of its shingle set.
    ``sets``: one row per distinct non-empty set, with its ``digest``, ``size``, ``node`` id and minimum ``rank``.
    ``prefixes``: one row per ``family`` in a ``node``'s prefix. ``remaining`` is the number of shingles from that
    family onward, and ``typical`` is the mean log frequency of the node's shingles.
    """

    documents: DataFrame
    sets: DataFrame
    prefixes: DataFrame

    @classmethod
    def of(cls, df: DataFrame, n: int, threshold: Fraction) -> "ShingleCensus":
        text_bytes = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        exchange = Exchange.sized_for(text_bytes // BYTES_PER_WORD, fields=3)
        doc_schema = f"id {get_column_type(df, 'id')}, row long, text_hash long, size long, digest binary, node long"
        scan_df = map_batches(
            df.withColumn("text_hash", F.xxhash64("text")),
            partial(_scan_documents, n, exchange),
            f"{doc_schema}, holders array<long>, {PAYLOAD_SCHEMA}",
        )
        with briefly_checkpointed(scan_df) as checkpointed_scan_df:
            rank = F.struct(F.isnull("id").alias("nameless"), "id", "row")
            docs_df = checkpointed_scan_df.filter("row IS NOT NULL").withColumn(
                "rank", rank
            )
            docs_by_set = docs_df.filter("size > 0").groupBy("digest", "size")
            payloads_df = checkpointed_scan_df.filter("bucket IS NOT NULL")
            families_df = exchange.deliver(
                payloads_df,
                _count_shingle_families,
                "holder long, frequency long, family long, shingles long",
            )
            doc_stats_df, sets_df, families_df = run_concurrently(
                df.sparkSession,
                lambda: checkpointed(
                    docs_df.select(
                        "rank", "text_hash", "size", "digest", "node", "holders"
                    )
                ),
                lambda: checkpointed(
                    docs_by_set.agg(
                        F.min("node").alias("node"), F.min("rank").alias("rank")
                    )
                ),
                lambda: checkpointed(
                    families_df.groupBy("holder", "frequency", "family").agg(
                        F.sum("shingles").alias("shingles")
                    )
                ),
            )
        node_families_df = doc_stats_df.select(
            "node", F.explode("holders").alias("holder")
        ).join(families_df, "holder")
        prefixes_df = _compute_prefixes(
            node_families_df.join(sets_df.select("node", "size"), "node"), threshold
        )
        return cls(
            doc_stats_df.drop("node", "holders"), sets_df, checkpointed(prefixes_df)
        )


def _compute_prefixes(node_families_df: DataFrame, threshold: Fraction) -> DataFrame:
    node_window = Window.partitionBy("node")
    return node_families_df.select(
        "family",
        "node",
        "size",
        F.sum("shingles")
        .over(node_window.orderBy(F.desc("frequency"), F.desc("family")))
        .alias("remaining"),
        (
            F.sum(F.col("shingles") * F.log("frequency")).over(node_window)
            / F.col("size")
        ).alias("typical"),
    ).filter(
        F.col("remaining") * threshold.denominator
        >= F.col("size") * threshold.numerator
    )


def _scan_documents(n: int, exchange: Exchange, batches: Batches) -> Iterator[Columns]:
    """Yield per-document metadata, and shuffle payloads for counting each chunk's distinct shingles.

    Each shingle is emitted once per chunk with a *holder* id, which identifies either the only document or the group
    of documents in the chunk that contain it. This pre-aggregation avoids skew in the counting tasks, even for a
    shingle that occurs in every document.
    """
    base_id = TaskContext.get().partitionId() << 36
    for chunk in chunk_text_batches(batches):
        shingle_sets, first_row_by_digest = compute_shingle_sets(chunk["text"], n), {}
        digests = [compute_set_digest(shingles) for shingles in shingle_sets]
        nodes = np.array(
            [
                first_row_by_digest.setdefault(digest, row)
                for row, digest in enumerate(digests)
            ]
        )
        deduped_sets = [
            shingles if node == row else shingles[:0]
            for row, (shingles, node) in enumerate(zip(shingle_sets, nodes))
        ]

        shingles, rows = np.concatenate(deduped_sets), np.arange(len(shingle_sets))
        order = np.argsort(shingles)
        shingles, source_rows = (
            shingles[order],
            np.repeat(rows, [len(shingle_set) for shingle_set in deduped_sets])[order],
        )
        run_bounds = run_offsets(shingles)
        holders = source_rows[run_bounds[:-1]]
        doc_counts = np.diff(run_bounds)
        shared_runs = np.flatnonzero(doc_counts > 1)
        group_hashes = np.add.reduceat(splitmix64(rows)[source_rows], run_bounds[:-1])[
            shared_runs
        ]
        _, first_indices, group_ids = np.unique(
            group_hashes, return_index=True, return_inverse=True
        )
        holders[shared_runs] = len(rows) + group_ids
        yield exchange.send(shingles[run_bounds[:-1]], base_id + holders, doc_counts)

        positions, group_offsets = gather_list_positions(
            run_bounds, shared_runs[first_indices]
        )
        member_rows = np.concatenate([rows, source_rows[positions]])
        holder_ids = np.concatenate(
            [rows, len(rows) + offsets_to_list_indices(group_offsets)]
        )[np.argsort(member_rows)]
        yield {
            "id": chunk["id"],
            "row": base_id + rows,
            "text_hash": chunk["text_hash"],
            "size": [len(shingle_set) for shingle_set in shingle_sets],
            "digest": digests,
            "node": base_id + nodes,
            "holders": pa.LargeListArray.from_arrays(
                lengths_to_offsets(np.bincount(member_rows)), base_id + holder_ids
            ),
        }
        base_id += len(rows) + len(first_indices)


def _count_shingle_families(table: np.ndarray) -> Columns:
    """Count a bucket's shingles per holder and family, excluding shingles that occur in only one document.

    Shingles whose truncated keys collide are counted together, which only affects their position in the global order.
    """
    keys, holders, doc_counts = table
    run_bounds = run_offsets(keys)
    frequencies = np.add.reduceat(doc_counts, run_bounds[:-1])
    shared_runs = np.flatnonzero(frequencies > 1)
    positions, offsets = gather_list_positions(run_bounds, shared_runs)
    holders = holders[positions]
    shingle_indices = offsets_to_list_indices(offsets)
    families = np.add.reduceat(splitmix64(holders), offsets[:-1])[shingle_indices]
    _, first_indices, counts = np.unique(
        splitmix64(families) + holders, return_index=True, return_counts=True
    )
    return {
        "holder": holders[first_indices],
        "frequency": frequencies[shared_runs][shingle_indices[first_indices]],
        "family": families[first_indices].view(np.int64),
        "shingles": counts,
    }
