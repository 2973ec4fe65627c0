"""Detect benchmark contamination in a training corpus: items that were copied, edited or paraphrased.

An item's seeds are its rare word n-grams, meaning those that are unlikely under corpus-wide word frequencies. By
this measure a seed stays rare no matter how often its item was copied or how many other items contain it. An
n-gram may skip one word, in the item or in the document, so a match does not need n consecutive intact words.
Passages around seed hits are joined to the items on the seed, and Smith-Waterman alignment scores each distinct
passage against each of its candidate items. Only those passages are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.alignment import MATCH, align, can_reach_score
from tillworks.llm.arrays import run_offsets
from tillworks.llm.joins import row_match_condition, salted_join
from tillworks.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    chunk_text_batches,
    get_column_type,
)
from tillworks.llm.words import Words, hash_ngrams, slice_ngrams
from tillworks.scratch import checkpointed
from tillworks.session import enable_skew_join_optimization

SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
# Both broadcast tables are bounded in size: 0.5 MB of word frequencies and a Bloom filter of up to 16 MB.
WORD_HASH_SLOTS = 1 << 16
MAX_FILTER_SLOTS = 1 << 24
BLOOM_FILTER_PROBES = 3
# The numbers of words that an n-gram may skip before its last word.
SEED_GAPS = (0, 1)
# Seed hits in the same block of this many words share a passage.
PASSAGE_STRIDE = 256
# A passage with many candidate items is aligned across several tasks, with about this many items in each.
ITEMS_PER_TILE = 256


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for selecting seeds and accepting matches.

    A seed has ``seed_words`` words and at least ``seed_bits`` bits of information. So that text made of common words
    is still searched, an item also keeps the rarest n-gram of every span that is long enough to be a match, and the
    ``spare_seeds`` n-grams that best distinguish it from other items.

    A match must score at least ``min_share`` of an exact copy of its item. The score of ``sure_words`` exact words is
    always sufficient, and a score below that of ``min_words`` never is, unless the whole item matches exactly.
    """

    seed_words: int = 3
    seed_bits: float = 24.0
    spare_seeds: int = 3
    min_share: float = 0.45
    min_words: int = 8
    sure_words: int = 13

    def needed_score(self, item_length: int) -> float:
        return MATCH * min(
            item_length,
            self.sure_words,
            max(self.min_words, self.min_share * item_length),
        )


class ContaminationScan:
    """Scan ``docs`` for matches of the items in ``benchmark`` (``item_id``, ``text``).

    Case and punctuation are ignored, and texts are never truncated. A document or item that is null or shorter than
    a seed matches nothing. Null ids and duplicate documents are preserved, while duplicate items count once. Other
    columns are ignored. An empty corpus yields no rows, and an empty benchmark leaves all documents clean.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        sensitivity: MatchThresholds = MatchThresholds(),
    ):
        self._docs = docs
        self._id_col = id_col
        self._text_col = text_col
        enable_skew_join_optimization(docs.sparkSession)
        broadcast = docs.sparkSession.sparkContext.broadcast
        n = sensitivity.seed_words
        corpus = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
        items = checkpointed(
            map_batches(
                benchmark.select("item_id", "text").distinct(),
                partial(
                    _extract_item_features,
                    sensitivity,
                    broadcast(_compute_word_information(corpus)),
                ),
                f"item_id {get_column_type(benchmark, 'item_id')}, item binary, item_words binary, item_length long, "
                "seed array<long>, bits array<double>, stretch_seeds array<long>",
            )
        )
        seeds = checkpointed(_select_rare_seeds(items, sensitivity))
        passages = checkpointed(
            map_batches(
                corpus.withColumn("text_hash", F.xxhash64("text")),
                partial(
                    _extract_passages, n, broadcast(_build_seed_bloom_filter(seeds))
                ),
                f"id {get_column_type(corpus, 'id')}, text_hash long, origin long, "
                "passage binary, words binary, hits array<long>",
            )
        )
        passage_matches = _find_matches(passages, seeds, items, sensitivity).join(
            items.select("item", "item_id", "item_length").distinct(), "item"
        )
        self._matches = checkpointed(
            salted_join(
                passages.drop("words", "hits"),
                passage_matches,
                ["passage"],
                spread="id",
                how="inner",
            )
            .select(
                "id",
                "text_hash",
                "item_id",
                (F.col("score") / (MATCH * F.col("item_length"))).alias("similarity"),
                (F.col("origin") + F.col("start")).alias("start_word"),
                (F.col("origin") + F.col("stop")).alias("end_word"),
            )
            .distinct()
        )

    def matches(self) -> DataFrame:
        """Return the best match per passage and item: document id, ``item_id``, ``similarity`` and word span.

        The similarity is 1 for an exact copy of the whole item.
        """
        return self._matches.drop("text_hash").withColumnRenamed("id", self._id_col)

    def per_document(self) -> DataFrame:
        """Return each document's id, ``contaminated``, ``n_items``, and best-matching ``item_id`` and ``similarity``.

        Ties are broken by the smallest item id. A clean document has a null ``item_id`` and a similarity of 0.
        """
        best_match = F.min(
            F.struct((-F.col("similarity")).alias("distance"), "item_id")
        )
        match_summary = self._matches.groupBy("id", "text_hash").agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            best_match.alias("best"),
        )
        doc_keys = self._docs.select(
            self._docs[self._id_col].alias("row_id"),
            F.xxhash64(self._docs[self._text_col]).alias("row_hash"),
        )
        return doc_keys.join(
            match_summary, F.expr("row_id <=> id AND row_hash = text_hash"), "left"
        ).select(
            F.col("row_id").alias(self._id_col),
            F.isnotnull("best").alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            F.coalesce(-F.col("best.distance"), F.lit(0.0)).alias("similarity"),
        )

    def clean_documents(self) -> DataFrame:
        """Return the documents with no benchmark match, keeping all their columns."""
        join_condition = row_match_condition(
            self._docs, self._matches, self._id_col, self._text_col
        )
        return self._docs.join(self._matches, join_condition, "left_anti")


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts).folded(SEPARATOR_PATTERN)
    return words.hashes(), words.offsets


def _word_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (WORD_HASH_SLOTS - 1)


def _count_words(batches: Batches) -> Iterator[Columns]:
    counts = np.zeros(WORD_HASH_SLOTS, np.int64)
    for chunk in chunk_text_batches(batches):
        counts += np.bincount(
            _word_slots(_hash_words(chunk["text"])[0]), minlength=WORD_HASH_SLOTS
        )
    yield {"slot": np.flatnonzero(counts), "count": counts[counts > 0]}


def _compute_word_information(corpus: DataFrame) -> np.ndarray:
    """Count the corpus's words by hash slot and return each slot's information content in bits."""
    partial_counts = map_batches(
        corpus.select("text"), _count_words, "slot int, count long"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    counts = np.ones(WORD_HASH_SLOTS)
    counts[totals["slot"].to_numpy()] += totals["count"].to_numpy()
    return np.log2(counts.sum() / counts)


def _extract_item_features(
    sensitivity: MatchThresholds, word_bits: Broadcast, batches: Batches
) -> Iterator[Columns]:
    n = sensitivity.seed_words
    for chunk in chunk_text_batches(batches):
        hashes, offsets = _hash_words(chunk["text"])
        items = np.split(hashes, offsets[1:-1])
        item_bits = [word_bits.value[_word_slots(words)] for words in items]
        yield {
            "item_id": chunk["item_id"],
            "item": [xxhash.xxh3_128_digest(words) for words in items],
            "item_words": [words.tobytes() for words in items],
            "item_length": np.diff(offsets),
            "seed": [
                np.hstack([hash_ngrams(words, n, gap) for gap in SEED_GAPS]).view(
                    np.int64
                )
                for words in items
            ],
            "bits": [
                np.hstack([sum(slice_ngrams(bits, n, gap)) for gap in SEED_GAPS])
                for bits in item_bits
            ],
            "stretch_seeds": [
                _select_span_seeds(*item, sensitivity)
                for item in zip(items, item_bits, strict=True)
            ],
        }


def _select_span_seeds(
    words: np.ndarray, bits: np.ndarray, sensitivity: MatchThresholds
) -> np.ndarray:
    """Return the rarest n-gram of each span of an item that is long enough to be a match on its own."""
    n = sensitivity.seed_words
    span_length = int(sensitivity.needed_score(len(words)) / MATCH)
    if len(words) < n:
        return np.empty(0, np.int64)
    windows = sliding_window_view(
        sum(slice_ngrams(bits, n)), max(span_length - n + 1, 1)
    )
    return hash_ngrams(words, n)[
        np.unique(windows.argmax(axis=1) + np.arange(len(windows)))
    ].view(np.int64)


def _select_rare_seeds(items: DataFrame, sensitivity: MatchThresholds) -> DataFrame:
    ngrams = (
        items.select("item", "item_length", F.inline(F.arrays_zip("seed", "bits")))
        .groupBy("item", "item_length", "seed")
        .agg(F.max("bits").alias("bits"))
    )
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy("count", F.desc("bits"), "seed")
    )
    is_rare = F.col("bits") >= sensitivity.seed_bits
    return (
        salted_join(ngrams, ngrams.groupBy("seed").count(), ["seed"], spread="item")
        .withColumn("place", rank)
        .filter(is_rare | (F.col("place") <= sensitivity.spare_seeds))
        .select("seed", "item", "item_length")
        .union(items.select(F.explode("stretch_seeds"), "item", "item_length"))
        .distinct()
    )


def _build_seed_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter whose slots store the log2 of how many words a match may extend from its seed.

    More seeds mean more false-positive passages, which the exact join on the seed then drops.
    """
    bloom_filter = np.zeros(
        min(MAX_FILTER_SLOTS, 256 << seeds.count().bit_length()), np.uint8
    )
    low_bits = F.col("seed").bitwiseAND(0xFFFFFFFF)
    high_bits = F.shiftrightunsigned("seed", 32)
    slots = F.array(
        *(
            (low_bits + probe * high_bits) % len(bloom_filter)
            for probe in range(BLOOM_FILTER_PROBES)
        )
    )
    occupied_slots = (
        seeds.select(F.explode(slots.cast("array<int>")).alias("slot"), "item_length")
        .groupBy("slot")
        .agg(F.ceil(F.log2(2 * F.max("item_length"))).cast("byte").alias("reach"))
        .toArrow()
    )
    bloom_filter[occupied_slots["slot"].to_numpy()] = occupied_slots["reach"].to_numpy()
    return bloom_filter


def _probe_bloom_filter(
    ngrams: np.ndarray, bloom_filter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the n-grams that pass the filter, and the context radius of each in words."""
    mask = np.uint64(len(bloom_filter) - 1)
    hits = np.flatnonzero(bloom_filter[(ngrams & mask).view(np.int64)])
    slots = [
        ngrams[hits] + np.uint64(probe) * (ngrams[hits] >> np.uint64(32)) & mask
        for probe in range(BLOOM_FILTER_PROBES)
    ]
    exponents = bloom_filter[np.array(slots)].min(axis=0).astype(np.int64)
    return hits[exponents > 0], 1 << exponents[exponents > 0]


def _find_seed_hits(
    hashes: np.ndarray, offsets: np.ndarray, n: int, bloom_filter: np.ndarray
) -> np.ndarray:
    """Return four rows: the sorted positions of candidate seeds, their hashes, context radii and document indices."""
    seed_hits = []
    for gap in SEED_GAPS:
        ngrams = hash_ngrams(hashes, n, gap)
        hits, radii = _probe_bloom_filter(ngrams, bloom_filter)
        doc_indices = np.searchsorted(offsets, hits, "right") - 1
        seed_hits.append(
            np.stack([hits, ngrams[hits].view(np.int64), radii, doc_indices])[
                :, hits + n + gap <= offsets[doc_indices + 1]
            ]
        )
    seed_hits = np.hstack(seed_hits)
    return seed_hits.take(np.argsort(seed_hits[0], kind="stable"), axis=1)


def _extract_passages(
    n: int, seed_filter: Broadcast, batches: Batches
) -> Iterator[Columns]:
    for chunk in chunk_text_batches(batches):
        hashes, offsets = _hash_words(chunk["text"])
        hits, ngrams, radii, doc_indices = _find_seed_hits(
            hashes, offsets, n, seed_filter.value
        )
        hit_offsets = run_offsets(hits - (hits - offsets[doc_indices]) % PASSAGE_STRIDE)
        doc_indices = doc_indices[hit_offsets[:-1]]
        starts = np.maximum(
            np.minimum.reduceat(hits - radii, hit_offsets[:-1]), offsets[doc_indices]
        )
        stops = np.minimum(
            np.maximum.reduceat(hits + n + radii, hit_offsets[:-1]),
            offsets[doc_indices + 1],
        )
        words = [
            hashes[start:stop].tobytes()
            for start, stop in zip(starts, stops, strict=True)
        ]
        yield {
            "id": chunk["id"].take(doc_indices),
            "text_hash": chunk["text_hash"].take(doc_indices),
            "origin": starts - offsets[doc_indices],
            "passage": [xxhash.xxh3_128_digest(passage) for passage in words],
            "words": words,
            "hits": pa.LargeListArray.from_arrays(hit_offsets, ngrams),
        }


def _find_candidate_pairs(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each ``passage`` and ``item`` pair that shares a seed, and the ``tile`` in which it is aligned.

    Seeds that occur in the same set of items are grouped, so a shared span is joined to its items once, not per seed.
    """
    seed_groups = checkpointed(
        seeds.groupBy("seed").agg(
            F.bit_xor(F.xxhash64("item")).alias("group"),
            F.ceil(F.count("*") / ITEMS_PER_TILE).alias("tiles"),
        )
    )
    group_items = seeds.join(seed_groups, "seed").select(
        "group", "item", F.pmod(F.xxhash64("item"), "tiles").alias("tile")
    )
    passage_groups = (
        passages.select("passage", F.explode("hits").alias("seed"))
        .join(seed_groups, "seed")
        .select("passage", "group")
    )
    return (
        salted_join(
            passage_groups.distinct(),
            group_items.distinct(),
            ["group"],
            spread="passage",
            how="inner",
        )
        .groupBy("passage", "item")
        .agg(F.max("tile").alias("tile"))
    )


def _find_matches(
    passages: DataFrame,
    seeds: DataFrame,
    items: DataFrame,
    sensitivity: MatchThresholds,
) -> DataFrame:
    candidates = checkpointed(_find_candidate_pairs(passages, seeds)).join(
        items.select("item", "item_words").distinct(), "item"
    )
    pairs = salted_join(
        candidates,
        passages.select("passage", "words").distinct(),
        ["passage"],
        spread="tile",
        how="inner",
    )
    schema = "passage binary, item binary, score long, start long, stop long"
    return map_batches(pairs, partial(_align_pairs, sensitivity), schema)


def _align_pairs(sensitivity: MatchThresholds, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        matches = []
        for i, texts in enumerate(
            zip(batch["item_words"], batch["words"], strict=True)
        ):
            item, passage = (np.frombuffer(text.as_py(), np.uint64) for text in texts)
            min_score = sensitivity.needed_score(len(item))
            if (
                can_reach_score(item, passage, min_score)
                and (alignment := align(item, passage)).score >= min_score
            ):
                matches.append((i, *alignment))
        match_indices, score, start, stop = np.array(matches, np.int64).reshape(-1, 4).T
        keys = {name: batch[name].take(match_indices) for name in ("passage", "item")}
        yield {**keys, "score": score, "start": start, "stop": stop}
