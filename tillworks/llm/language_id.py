"""Language identification using a mixture model.

Each language is a distribution over the byte n-grams of its words, and a document is a mixture: every word is drawn
from one language. Expectation-maximisation (EM) estimates a document's mixture weights. Languages are then added
greedily by descending weight while the log-likelihood gain exceeds a per-language penalty (based on Lui, Lau and
Baldwin, "Automatic detection and language identification of multilingual documents", 2014). An extra background
component, uniform over all n-grams, accounts for words that fit no known language.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    lengths_to_offsets,
    offsets_to_list_indices,
    gather_list_positions,
    splitmix64,
)
from tillworks.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    map_batches,
    prepare_session,
    slice_by_size,
    chunk_text_batches,
    tidy_task,
)
from tillworks.llm.words import Words

UNDETERMINED = "und"
NGRAM_BYTE_LENGTHS = (1, 2, 3, 4)
# N-grams are hashed into 2**16 slots, which caps the model at 64 MB regardless of the training data.
SLOT_BITS = 16
MAX_LANGUAGES = 255
SMOOTHING_MASS = 0.01
# Matches everything except letters and the combining marks that follow them.
SEPARATOR_PATTERN = r"^\pM+|[^\pL\pM]\PL*"
MAX_ITERATIONS = 50
TOLERANCE = 1e-3
# Limit on chunk bytes times model components, which bounds the size of the word likelihood matrix.
CHUNK_CELLS = 5 * CHUNK_BYTES
PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, mixture: array<struct<lang: string, share: double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-probabilities. Row ``i`` of ``log_chances`` is ``languages[i]``; the last is the uniform component."""

    languages: tuple[str, ...]
    log_chances: np.ndarray


def fit_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Fit a model from per-language n-gram counts over the full texts, ignoring rows with a null text or language."""
    labelled_docs = docs.select(
        docs[text_col].alias("text"), docs[lang_col].cast("string").alias("lang")
    )
    labels = (
        labelled_docs.select("lang")
        .dropna()
        .distinct()
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"Column {lang_col} holds more than {MAX_LANGUAGES} languages")
    languages = [label.lang for label in labels]
    totals = (
        map_batches(
            labelled_docs.dropna(),
            partial(_count_ngrams, languages),
            "language int, slot int, count long",
        )
        .groupBy("language", "slot")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << SLOT_BITS))
    counts[totals["language"].to_numpy(), totals["slot"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    trained_indices = np.flatnonzero(counts.any(axis=1))
    counts = np.vstack([counts[trained_indices], np.ones(1 << SLOT_BITS)])
    probs = (1 - SMOOTHING_MASS) * counts / counts.sum(
        axis=1, keepdims=True
    ) + SMOOTHING_MASS / (1 << SLOT_BITS)
    return LanguageModel(
        tuple(languages[i] for i in trained_indices), np.log(probs).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    penalty: float = 2.0,
) -> DataFrame:
    """Return each row's id, ``lang_pred``, ``score`` and ``mixture``, predicted from its full text alone.

    ``mixture`` lists the selected languages and their shares of the words in descending order; each language is
    penalised by ``penalty`` times the log of the word count. ``lang_pred`` is the trained language with the largest
    share, with ties broken alphabetically. ``score`` is that share times the confidence that no unselected language
    fits better. A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has
    no languages. Null ids and duplicate rows are preserved, other columns are ignored, and empty input gives empty
    output. No shuffle is required.
    """
    predictions = docs.select(
        docs[id_col].alias("id"),
        _prediction_column(docs, text_col, model, penalty).alias("prediction"),
    )
    return predictions.select(F.col("id").alias(id_col), "prediction.*")


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score: float = 0.25,
    penalty: float = 2.0,
) -> DataFrame:
    """Keep the rows whose `identify_languages` score is at least ``min_score``, with all their columns.

    A model with no languages cannot score texts, so only texts without letters are dropped in that case.
    """
    if not model.languages:
        return docs.filter(docs[text_col].rlike(r"\p{L}"))
    return docs.filter(
        _prediction_column(docs, text_col, model, penalty)["score"] >= min_score
    )


def _prediction_column(
    docs: DataFrame, text_col: str, model: LanguageModel, penalty: float
) -> Column:
    prepare_session(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION_SCHEMA)
    def predict_languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with tidy_task():
            for texts in batches:
                spans = slice_by_size(
                    texts,
                    min(
                        CHUNK_BYTES,
                        CHUNK_CELLS // len(broadcast_model.value.log_chances),
                    ),
                )
                yield pa.concat_arrays(
                    [
                        _predict_batch(texts[span], broadcast_model.value, penalty)
                        for span in spans
                    ]
                )

    return predict_languages(docs[text_col])


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the word indices and hash slots of all n-grams. Words are padded with a space on each side."""
    padded = pc.binary_join_element_wise(" ", vocabulary.cast(pa.string()), " ", "")
    word_indices = offsets_to_list_indices(
        lengths_to_offsets(pc.binary_length(padded).to_numpy())
    )
    byte_values = np.frombuffer(padded.buffers()[2] or b"", np.uint8, len(word_indices))
    ngrams = np.ones(len(word_indices) + 1, np.uint64)
    for n in NGRAM_BYTE_LENGTHS:
        ngrams = ngrams[:-1] << np.uint64(8) | byte_values[n - 1 :]
        within_word = word_indices[: len(ngrams)] == word_indices[n - 1 :]
        yield word_indices[n - 1 :][within_word], (
            splitmix64(ngrams[within_word]) >> np.uint64(64 - SLOT_BITS)
        ).astype(np.intp)


def _count_ngrams(languages: list[str], batches: Batches) -> Iterator[Columns]:
    counts = defaultdict(lambda: np.zeros(1 << SLOT_BITS))
    for chunk in chunk_text_batches(batches):
        for language in chunk["lang"].unique():
            words = Words.of(
                chunk["text"].filter(pc.equal(chunk["lang"], language))
            ).folded(SEPARATOR_PATTERN)
            word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            for word_indices, ngram_slots in _hash_ngrams(words.vocabulary):
                counts[languages.index(language.as_py())] += np.bincount(
                    ngram_slots, word_counts[word_indices], 1 << SLOT_BITS
                )
    for language, slot_counts in counts.items():
        slots = np.flatnonzero(slot_counts)
        yield {
            "language": np.full(len(slots), language),
            "slot": slots,
            "count": slot_counts[slots].astype(np.int64),
        }


@dataclass(frozen=True)
class _Evidence:
    """Word likelihoods ``chances[component, word]``, relative to each word's maximum. Documents start at ``offsets``."""

    chances: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: Words, model: LanguageModel) -> "_Evidence":
        """Score the texts that have words. Each byte occurs in n-grams of every length, so scores are averaged over n."""
        scores = np.zeros((len(model.log_chances), len(words.vocabulary)), np.float32)
        for word_indices, ngram_slots in _hash_ngrams(words.vocabulary):
            for component_scores, log_probs in zip(
                scores, model.log_chances, strict=True
            ):
                component_scores += np.bincount(
                    word_indices, log_probs[ngram_slots], len(component_scores)
                )
        # Clip the scores so that a single outlier word cannot rule out a language.
        relative_scores = np.maximum(
            (scores - scores.max(axis=0)) / len(NGRAM_BYTE_LENGTHS), -12
        )
        return cls(
            np.exp(relative_scores).take(words.codes, axis=1), np.unique(words.offsets)
        )

    def only(self, doc_indices: np.ndarray) -> "_Evidence":
        positions, offsets = gather_list_positions(self.offsets, doc_indices)
        return _Evidence(self.chances.take(positions, axis=1), offsets)

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.offsets[:-1], axis=-1)

    def mixed(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's likelihood under its document's mixture ``weights[component, document]``."""
        return np.einsum(
            "cw,cw->w", self.chances, np.repeat(weights, np.diff(self.offsets), axis=1)
        )

    def fit(self, allowed_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over each document's components in ``allowed_mask``; return mixture weights and log-likelihoods."""
        weights = (allowed_mask / allowed_mask.sum(axis=0)).astype(np.float32)
        active_docs = np.arange(weights.shape[1])
        evidence = self
        for _ in range(MAX_ITERATIONS):
            old_weights = weights[:, active_docs]
            expected_counts = old_weights * evidence.per_document(
                evidence.chances / evidence.mixed(old_weights)
            )
            weights[:, active_docs] = new_weights = (
                expected_counts / expected_counts.sum(axis=0)
            )
            unconverged = np.flatnonzero(
                np.abs(new_weights - old_weights).max(axis=0) > TOLERANCE
            )
            if not len(unconverged):
                break
            if len(unconverged) < len(active_docs):
                active_docs = active_docs[unconverged]
                evidence = evidence.only(unconverged)
        return weights, self.per_document(np.log(self.mixed(weights)))


def _select_language_mixture(
    evidence: _Evidence, component_loglik: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights of each document's best component subset, given the single-component log-likelihoods."""
    component_cost = penalty * np.log1p(np.diff(evidence.offsets))
    full_weights, upper_bound = evidence.fit(np.ones(component_loglik.shape, bool))
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    weights = (
        np.arange(len(component_loglik))[:, None] == component_loglik.argmax(axis=0)
    ).astype(float)
    best_scores = component_loglik.max(axis=0) - component_cost
    for size in range(2, len(component_loglik) + 1):
        # The likelihood of the full mixture is an upper bound for every subset.
        candidates = np.flatnonzero(upper_bound - size * component_cost > best_scores)
        if not len(candidates):
            break
        fitted_weights, loglik = evidence.only(candidates).fit(
            ranks[:, candidates] < size
        )
        scores = loglik - size * component_cost[candidates]
        improved = scores > best_scores[candidates]
        weights[:, candidates[improved]], best_scores[candidates[improved]] = (
            fitted_weights[:, improved],
            scores[improved],
        )
    return weights


def _predict_batch(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.StructArray:
    labels = pa.array([*model.languages, UNDETERMINED])
    words = Words.of(texts).folded(SEPARATOR_PATTERN)
    nonempty_docs = np.flatnonzero(np.diff(words.offsets))
    weights = np.zeros((len(texts), len(labels)))
    lang_indices = np.full(len(texts), len(labels) - 1)
    scores = np.zeros(len(texts))
    if len(nonempty_docs) and model.languages:
        evidence = _Evidence.of(words, model)
        component_loglik = evidence.per_document(np.log(evidence.chances)).astype(float)
        weights[nonempty_docs] = _select_language_mixture(
            evidence, component_loglik, penalty
        ).T
        lang_indices[nonempty_docs], scores[nonempty_docs] = _get_top_language(
            weights[nonempty_docs, :-1], component_loglik[:-1].T
        )

    doc_indices, components = np.nonzero(weights)
    components = components[
        np.lexsort((-weights[doc_indices, components], doc_indices))
    ]
    entries = pa.StructArray.from_arrays(
        [labels.take(components), weights[doc_indices, components]], ["lang", "share"]
    )
    mixture = pa.ListArray.from_arrays(
        lengths_to_offsets(np.count_nonzero(weights, axis=1)).astype(np.int32), entries
    )
    return pa.StructArray.from_arrays(
        [labels.take(lang_indices), scores, mixture], ["lang_pred", "score", "mixture"]
    )


def _get_top_language(
    weights: np.ndarray, component_loglik: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and score of each document's top trained language."""
    doc_indices = np.arange(len(weights))
    top_language = np.where(
        weights.any(axis=1), weights.argmax(axis=1), component_loglik.argmax(axis=1)
    )
    unselected_loglik = np.logaddexp.reduce(
        np.where(weights > 0, -np.inf, component_loglik), axis=1
    )
    confidence = np.exp(
        -np.logaddexp(
            0, unselected_loglik - component_loglik[doc_indices, top_language]
        )
    )
    return top_language, np.minimum(weights[doc_indices, top_language] * confidence, 1)
