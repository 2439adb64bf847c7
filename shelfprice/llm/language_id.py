"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over the byte n-grams of its words, and each document as
a mixture of a few languages. Expectation-maximisation (EM) estimates the mixture proportions. A
language is added to the mixture only if it improves the log likelihood by more than a penalty.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from shelfprice.functions.columns import array_sum
from shelfprice.llm.arrays import pack_runs, run_offsets, run_ids, run_sums, unpack_runs
from shelfprice.llm.words import (
    SLICE_BYTES,
    Words,
    slice_batches,
    iter_slices,
    split_words,
    text_or_empty,
)
from shelfprice.operators.array_sums import sum_over_batches
from shelfprice.session import SEED, collect_small
from shelfprice.sources.tables import create_small_table

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NGRAM_HASH_BITS = 17
MAX_LANGUAGES = 500

# Fraction of each language's probability mass that is spread uniformly over all n-grams.
SMOOTHING = 0.01

# Lower bound on a word's likelihood in any language, relative to its most likely language. This
# prevents a single name or loan word from adding a language to the mixture.
LOAN_WORD_ODDS = 1e-4

EM_MAX_ITERATIONS = 100
EM_TOLERANCE = 1e-3

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, languages array<string>, proportions array<double>"
)
_ASCII_NON_LETTERS = bytes(set(range(128)) - set(string.ascii_letters.encode()))
_NORMALIZATION_TABLE = bytes.maketrans(
    _ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS)
).lower()


class LanguageModel(NamedTuple):
    """N-gram model whose ``log_probabilities`` has shape (languages, hashed n-grams)."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(
    labelled_df: DataFrame, documents_per_language: int = 10_000
) -> LanguageModel:
    """Fit an n-gram model of ``text`` for each ``lang``, ignoring rows where either is null.

    Languages with more than ``documents_per_language`` rows are downsampled to about that many
    whole texts by a hash of ``doc_id``. If there are no valid rows, the model has no languages and
    predicts undetermined for every text.
    """
    valid_df = labelled_df.select("doc_id", "text", "lang").dropna(
        subset=["text", "lang"]
    )
    lang_counts = sorted(
        collect_small(valid_df.groupBy("lang").count(), "languages", MAX_LANGUAGES)
    )
    shape = (len(lang_counts), 1 << NGRAM_HASH_BITS)
    if not lang_counts:
        return LanguageModel([], np.zeros(shape, np.float32))

    def count_batch_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(shape)
        for label in batch["label"].unique().to_pylist():
            for chunk in slice_batches([batch.filter(pc.equal(batch["label"], label))]):
                words = _split_letter_words(chunk["text"])
                word_freqs = np.bincount(words.codes, minlength=len(words.spellings))
                for ngrams, ngrams_per_word in _hash_char_ngrams(words.spellings):
                    counts[label] += np.bincount(
                        ngrams, np.repeat(word_freqs, ngrams_per_word), shape[1]
                    )
        return counts

    rates = [
        (lang, i, documents_per_language / count)
        for i, (lang, count) in enumerate(lang_counts)
    ]
    labels_df = create_small_table(
        labelled_df.sparkSession, rates, "lang string, label int, rate double"
    )
    uniform_hash = pmod(xxhash64(lit(SEED), "doc_id"), lit(1 << 52)) / (1 << 52)
    sample_df = valid_df.join(broadcast(labels_df), "lang").filter(
        uniform_hash < col("rate")
    )
    counts = sum_over_batches(
        sample_df.select("label", "text"), count_batch_ngrams, shape
    )
    probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - SMOOTHING) * probabilities + SMOOTHING / shape[1]
    return LanguageModel(
        [lang for lang, _ in lang_counts], np.log(smoothed).astype(np.float32)
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = 10.0
) -> DataFrame:
    """Add language predictions based only on each row's full ``text``, without a shuffle.

    ``languages`` and ``proportions`` describe the selected mixture, in descending order of word
    proportion. Each language after the first must improve the log likelihood by ``penalty`` plus
    half the log of the word count. Words that match no trained language account for a proportion
    that is not listed. ``lang_pred`` is the top language, with ties broken alphabetically.
    ``score`` is its proportion times its probability relative to the unselected languages.

    A text that is null or has no letters gets ``und``, score 0 and empty arrays. Returns one row
    per input row. Existing columns with the same names are overwritten.
    """
    prediction = _prediction_column(documents.sparkSession, model, penalty)
    output_columns = ("lang_pred", "score", "languages", "proportions")
    return documents.withColumns({name: prediction[name] for name in output_columns})


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    penalty: float = 10.0,
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with at least ``min_score``.

    The proportions of secondary languages are added to the score from ``identify_languages``, so a
    text is kept however many trained languages it mixes. It is dropped if it is mostly in unknown
    languages, is null or has no letters.
    """
    prediction = _prediction_column(documents.sparkSession, model, penalty)
    secondary_proportion = array_sum(
        F.slice(prediction["proportions"], 2, len(model.languages))
    )
    meets_min_score = prediction["score"] + secondary_proportion >= min_score
    return documents.filter((prediction["lang_pred"] != UNDETERMINED) & meets_min_score)


def select_mixture(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Select each text's languages greedily and return their proportions (languages x texts).

    ``likelihoods`` has shape (languages, words). Starting from the best single language, add the
    language with the largest log likelihood gradient until the gain no longer exceeds the penalty.
    """
    monolingual_ll = run_sums(np.log(likelihoods), word_counts, np.float64)
    proportions = np.eye(len(monolingual_ll), dtype=likelihoods.dtype)[
        :, monolingual_ll.argmax(axis=0)
    ]
    best_ll = monolingual_ll.max(axis=0)
    text_idx = np.arange(len(word_counts))
    is_active = word_counts > 0
    for _ in range(len(monolingual_ll) - 1):
        mixture = _mixture_likelihoods(
            likelihoods, word_counts, proportions[:, text_idx]
        )
        gradients = np.where(
            proportions[:, text_idx] > 0,
            0,
            run_sums(likelihoods / mixture, word_counts),
        )
        # The log likelihood is concave, so a language with a per-word gradient <= 1 cannot improve it.
        is_active &= gradients.max(axis=0) > word_counts
        if not is_active.any():
            break
        likelihoods = likelihoods.compress(np.repeat(is_active, word_counts), axis=1)
        text_idx = text_idx[is_active]
        word_counts = word_counts[is_active]

        initial = 0.9 * proportions[:, text_idx]
        initial[gradients.argmax(axis=0)[is_active], np.arange(len(text_idx))] = 0.1
        trial = _run_em(likelihoods, word_counts, initial)
        trial_ll = run_sums(
            np.log(_mixture_likelihoods(likelihoods, word_counts, trial)),
            word_counts,
            np.float64,
        )
        is_active = trial_ll - best_ll[text_idx] > penalty + np.log(word_counts) / 2
        proportions[:, text_idx[is_active]], best_ll[text_idx[is_active]] = (
            trial[:, is_active],
            trial_ll[is_active],
        )
    return proportions


def _run_em(
    likelihoods: np.ndarray, word_counts: np.ndarray, proportions: np.ndarray
) -> np.ndarray:
    """Fit mixture proportions by EM. Convergence is per text, so batching does not affect results."""
    active_idx = np.arange(len(word_counts))
    for _ in range(EM_MAX_ITERATIONS):
        responsibilities = likelihoods * np.repeat(
            proportions[:, active_idx], word_counts, axis=1
        )
        responsibilities /= responsibilities.sum(axis=0)
        updated = run_sums(responsibilities, word_counts) / word_counts
        is_active = (
            np.abs(updated - proportions[:, active_idx]).max(axis=0) > EM_TOLERANCE
        )
        proportions[:, active_idx] = updated
        if not is_active.any():
            break
        likelihoods = likelihoods.compress(np.repeat(is_active, word_counts), axis=1)
        active_idx = active_idx[is_active]
        word_counts = word_counts[is_active]
    return proportions


def _mixture_likelihoods(
    likelihoods: np.ndarray, word_counts: np.ndarray, proportions: np.ndarray
) -> np.ndarray:
    return (likelihoods * np.repeat(proportions, word_counts, axis=1)).sum(axis=0)


def _prediction_column(
    spark: SparkSession, model: LanguageModel, penalty: float
) -> Column:
    # An extra row models all unknown languages as a uniform distribution over n-grams.
    unknown_row = np.full(
        (1, 1 << NGRAM_HASH_BITS), -NGRAM_HASH_BITS * np.log(2), np.float32
    )
    log_probs_bc = spark.sparkContext.broadcast(
        np.vstack([model.log_probabilities, unknown_row])
    )
    languages = [*model.languages, UNDETERMINED]
    max_slice_bytes = SLICE_BYTES // (len(languages) // 16 + 1)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        slices = iter_slices(texts, max_slice_bytes)
        return pa.concat_arrays(
            [
                _predict_batch(texts[s], languages, log_probs_bc.value, penalty)
                for s in slices
            ]
        )

    return predict(text_or_empty())


def _predict_batch(
    texts: pa.Array, languages: list[str], log_probs: np.ndarray, penalty: float
) -> pa.Array:
    words = _split_letter_words(texts)
    likelihoods = _word_likelihoods(words.spellings, log_probs).take(
        words.codes, axis=1
    )
    proportions = select_mixture(likelihoods, words.per_text, penalty).astype(
        np.float64
    )
    monolingual_ll = run_sums(np.log(likelihoods), words.per_text, np.float64)

    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    proportions[-1], proportions[:, ~has_letter], monolingual_ll[-1] = (
        0,
        0,
        np.finfo(np.float32).min,
    )
    ranking = np.lexsort((-monolingual_ll, -proportions), axis=0)
    proportions, monolingual_ll = (
        np.take_along_axis(values, ranking, 0)
        for values in (proportions, monolingual_ll)
    )
    unselected_odds = np.exp(np.minimum(monolingual_ll - monolingual_ll[0], 0)).sum(
        axis=0, where=proportions == 0
    )

    languages = pa.array(languages)
    is_selected = proportions.T > 0
    offsets = run_offsets(is_selected.sum(axis=1)).astype(np.int32)
    fields = {
        "lang_pred": languages.take(
            np.where(has_letter, ranking[0], len(languages) - 1)
        ),
        "score": np.minimum(proportions[0], 1) / (1 + unselected_odds),
        "languages": pa.ListArray.from_arrays(
            offsets, languages.take(ranking.T[is_selected])
        ),
        "proportions": pa.ListArray.from_arrays(offsets, proportions.T[is_selected]),
    }
    return pa.record_batch(fields).to_struct_array()


def _word_likelihoods(vocab: pa.Array, log_probs: np.ndarray) -> np.ndarray:
    """Return likelihoods (languages x words) relative to each word's most likely language."""
    word_ll = sum(
        run_sums(log_probs.take(ngrams, axis=1), counts)
        for ngrams, counts in _hash_char_ngrams(vocab)
    )
    # Scale down because every byte is counted once per n-gram length, which overstates the evidence.
    return np.exp((word_ll - word_ll.max(axis=0)) / MAX_NGRAM_LENGTH) + np.float32(
        LOAN_WORD_ODDS
    )


def _split_letter_words(texts: pa.Array) -> Words:
    data, lengths = unpack_runs(texts, np.uint8)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    return split_words(pack_runs(normalized, lengths).view(pa.string()))


def _hash_char_ngrams(vocab: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the hashed n-grams of the space-padded words and their count per word."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(vocab), " ", "")
    data, lengths = unpack_runs(padded, np.uint8)
    word_idx = run_ids(lengths).astype(np.int32)
    ngrams = np.zeros(len(data) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] << 8 | data[offset:]
        word_ngrams = ngrams[word_idx[offset:] == word_idx[: len(ngrams)]]
        # Fibonacci hashing: the multiplier is 2**32 divided by the golden ratio.
        yield word_ngrams * np.uint32(0x9E3779B1) >> (32 - NGRAM_HASH_BITS), np.maximum(
            lengths - offset, 0
        )
