"""Encode text as token ids using a Hugging Face ``tokenizers`` definition file."""

import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillworks.llm.arrays import lengths_to_offsets, gather_list_positions
from tillworks.llm.tasks import Batches, get_or_build_cached, chunk_text_batches
from tillworks.llm.words import Words

ID = np.dtype("<u4")
MEMO_BYTES = 24 << 20
WORDS_PER_CALL = 64
# Inserted between words in a batched call, so that its token id marks where each word's tokens end.
WORD_SEPARATOR = " ~ "
PLAIN_STEM_PATTERN = r"^[A-Z\p{Ll}]+$"
PROBE_TEXT = " One  two\tTHREE!?\n\nfour's , fives' été.\r\n6 7 "


@dataclass(frozen=True)
class Encoding:
    """A tokenizer's JSON ``definition`` and the ``end_id`` token appended to each document.

    Set ``by_word`` only if the tokenizer lowercases, discards whitespace, and never merges across whitespace or
    between a letter and punctuation. Each distinct word is then tokenized once per worker and cached, which is many
    times faster and produces the same ids.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, name: str, end_id: int, by_word: bool = False, folder: str | None = None
    ) -> "Encoding":
        """Load the file ``name`` from ``folder`` (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
        encoding = cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"),
            end_id,
            by_word,
        )
        if by_word and not _CachingEncoder(encoding.definition).works_by_word():
            raise ValueError(
                f"The tokenizer {name} heeds white space, case or punctuation, so it needs whole texts"
            )
        return encoding

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize the ``text`` column, yielding ``(chunk, token ids, row offsets)``. Null text is treated as empty."""
        encoder = get_or_build_cached(_CachingEncoder, self.definition)
        for chunk in chunk_text_batches(batches):
            ids, offsets = (encoder.by_word if self.by_word else encoder.whole)(
                chunk["text"]
            )
            yield chunk, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )


class _CachingEncoder:
    """A tokenizer wrapper with a size-bounded cache of encoded words."""

    def __init__(self, definition: str):
        # Avoid oversubscribing the CPU: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = np.empty(0, ID)
        self._offsets = lengths_to_offsets([])

    def works_by_word(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe_texts = pa.array([PROBE_TEXT, *added_tokens])
        return np.array_equal(self.whole(probe_texts)[0], self.by_word(probe_texts)[0])

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids_of(text or "") for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(encoded), ID), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts.cast(pa.string()))
        word_parts = _split_stems_and_suffixes(words.vocabulary)
        cache_indices = self._places_of(word_parts.dictionary)[
            word_parts.indices.to_numpy()
        ]
        positions, offsets = gather_list_positions(self._offsets, cache_indices)
        return words.spelled(self._ids[positions], offsets[::2])

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _places_of(self, vocabulary: pa.Array) -> np.ndarray:
        while (
            len(self._words)
            and self._words.nbytes + self._ids.nbytes + self._offsets.nbytes
            > MEMO_BYTES
        ):
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            half = len(self._words) // 2
            self._words, self._offsets = self._words[:half], self._offsets[: half + 1]
            self._ids = self._ids[: self._offsets[-1]]
        cache_indices = np.full(len(vocabulary), -1)
        vocab_indices = pc.index_in(self._words, value_set=vocabulary)
        cache_indices[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._remember(vocabulary.take(cache_misses))
        return cache_indices

    def _remember(self, words: pa.Array) -> None:
        separator_id = self._ids_of(WORD_SEPARATOR)[0]
        word_strings = words.to_numpy(zero_copy_only=False)
        ids = [np.empty(0, int)]
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = word_strings[start : start + WORDS_PER_CALL]
            delimited_ids = np.array(
                self._ids_of(WORD_SEPARATOR.join(batch) + WORD_SEPARATOR)
            )
            delimited_ids[delimited_ids == separator_id] = -1
            if np.count_nonzero(delimited_ids < 0) != len(batch):
                # A word contains the separator token, so fall back to encoding each word separately.
                delimited_ids = np.array(
                    [token for word in batch for token in (*self._ids_of(word), -1)]
                )
            ids.append(delimited_ids)
        ids = np.concatenate(ids)
        end_offsets = np.flatnonzero(ids < 0) - np.arange(len(words))
        self._ids = np.concatenate([self._ids, ids[ids >= 0].astype(ID)])
        self._offsets = np.concatenate([self._offsets, self._offsets[-1] + end_offsets])
        self._words = pa.concat_arrays([self._words, words])


def _split_stems_and_suffixes(words: pa.Array) -> pa.DictionaryArray:
    """Split each word into a lowercase stem and trailing punctuation, so that ``Word,`` and ``word!`` share a stem.

    Words whose stem does not match `PLAIN_STEM_PATTERN` are left unchanged and get an empty suffix.
    """
    stems = pc.ascii_rtrim(words, string.punctuation)
    is_plain = pc.match_substring_regex(stems, PLAIN_STEM_PATTERN)
    words = pc.if_else(is_plain, pc.ascii_lower(words), words)
    stem_lengths, word_lengths = (
        pc.binary_length(part).to_numpy()
        for part in (pc.if_else(is_plain, stems, words), words)
    )
    offsets = lengths_to_offsets(
        np.column_stack([stem_lengths, word_lengths - stem_lengths]).ravel()
    ).astype(np.int32)
    return pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), words.buffers()[2]
    ).dictionary_encode()
