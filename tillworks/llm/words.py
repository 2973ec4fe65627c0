"""Tokenize a chunk of texts into dictionary-encoded words, so expensive operations run once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillworks.llm.arrays import lengths_to_offsets, gather_list_positions


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. A null text has no words."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = token_lists.flatten().dictionary_encode()
        vocabulary = encoded.dictionary
        codes = encoded.indices.to_numpy().astype(np.intp)
        offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
        # Drop the empty tokens produced by leading or trailing whitespace.
        if (empty_code := vocabulary.index("").as_py()) >= 0:
            empty_positions = np.flatnonzero(codes == empty_code)
            codes = np.delete(codes, empty_positions)
            codes -= codes > empty_code
            offsets -= np.searchsorted(empty_positions, offsets)
            vocabulary = pa.concat_arrays(
                [vocabulary[:empty_code], vocabulary[empty_code + 1 :]]
            )
        return cls(vocabulary, codes, offsets)

    def folded(self, separators: str) -> "Words":
        """Lowercase the words and split them further on the regular expression ``separators``."""
        subwords = Words.of(
            pc.replace_substring_regex(pc.utf8_lower(self.vocabulary), separators, " ")
        )
        return Words(
            subwords.vocabulary, *self.spelled(subwords.codes, subwords.offsets)
        )

    def spelled(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each word to its vocabulary entry's list of values. Return the flat values and per-text offsets."""
        positions, word_offsets = gather_list_positions(offsets, self.codes)
        return values[positions], word_offsets[self.offsets]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in text order."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]


def slice_ngrams(values: np.ndarray, n: int, gap: int = 0) -> list[np.ndarray]:
    """Return ``n`` slices, where slice ``k`` holds element ``k`` of every n-gram.

    ``gap`` values are skipped before the last element of each n-gram.
    """
    num_ngrams = max(len(values) - n - gap + 1, 0)
    return [
        values[start : start + num_ngrams] for start in (*range(n - 1), n - 1 + gap)
    ]


def hash_ngrams(hashes: np.ndarray, n: int, gap: int = 0) -> np.ndarray:
    """Hash the n-grams from `slice_ngrams`. Entry ``i`` is the n-gram starting at ``i``; the gap is not hashed."""
    slices = slice_ngrams(hashes, n, gap)
    ngram_hashes = np.full(len(slices[0]), n, np.uint64)
    for word_hashes in slices:
        ngram_hashes ^= word_hashes
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
    return ngram_hashes
