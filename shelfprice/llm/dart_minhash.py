"""DartMinHash (Christiani, 2020): weighted MinHash signatures of word shingles, computed per task.

A shingle of weight ``w`` covers the region ``[0, w) x [0, infinity)`` of a plane whose second axis is
time. Darts are points of a hash-seeded Poisson process on these planes, so all documents share the
same darts, and a dart hits a document if it lands in one of its regions. Each dart maps to one
signature coordinate, and each coordinate keeps its earliest hit. Two signatures match in a coordinate
with probability equal to the weighted Jaccard similarity. The cost is about ``k log k`` darts for
``k`` coordinates plus a few hashes per shingle, instead of ``k`` hashes per shingle.
"""

import itertools
import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfprice.llm.arrays import GOLDEN_GAMMA, run_offsets, run_ids, run_ranges, mix64
from shelfprice.llm.words import casefold_hashes, split_words, window_hashes

# Length of the first time span. Each later span doubles the total time covered.
INITIAL_SPAN = 0.5


class WeightedShingles(NamedTuple):
    """Concatenated weighted shingle sets. A shingle's weight is its frequency in the text.

    Each unit of weight is a separate hash in ``cells``, so the number of cells two texts share
    equals the sum of their per-shingle minimum weights.
    """

    cells: np.ndarray
    per_text: np.ndarray


def build_weighted_shingles(texts: pa.Array, width: int) -> WeightedShingles:
    """Build case-insensitive shingles of ``width`` words. A shorter text yields a single shingle."""
    words = split_words(texts)
    # Pad short texts with blank words so that every text has at least one shingle.
    padded_lengths = np.maximum(words.per_text, width)
    starts = run_offsets(padded_lengths)[:-1]
    hashes = np.zeros(padded_lengths.sum(), np.uint64)
    hashes[run_ranges(starts, words.per_text)] = casefold_hashes(words.spellings)[
        words.codes
    ]
    n_shingles = padded_lengths - width + 1
    cells = window_hashes(hashes, width)[run_ranges(starts + width - 1, n_shingles)]

    text_shingle_keys = pd.Series(
        cells + run_ids(n_shingles).view(np.uint64) * GOLDEN_GAMMA
    )
    duplicates = text_shingle_keys[text_shingle_keys.duplicated()]
    occurrence_idx = duplicates.groupby(duplicates).cumcount().to_numpy()
    cells[duplicates.index] = mix64(cells[duplicates.index] + mix64(occurrence_idx))
    return WeightedShingles(cells, n_shingles)


def compute_signatures(shingles: WeightedShingles, signature_size: int) -> np.ndarray:
    """Return a (texts x coordinates) matrix of the earliest dart to hit each text in each coordinate.

    A dart packs its span, its time within the span and its coordinate into 64 bits, so the earliest
    dart has the smallest value. A text is complete after the first span that leaves none of its
    coordinates empty.
    """
    empty_sentinel = np.iinfo(np.uint64).max
    signatures = np.full((len(shingles.per_text), signature_size), empty_sentinel)
    cells = shingles.cells
    text_idx = run_ids(shingles.per_text)
    for span in itertools.count():
        if not len(cells):
            return signatures
        region_hashes = mix64(cells + span)
        thresholds = _poisson_thresholds(INITIAL_SPAN * 2 ** max(span - 1, 0))
        hit_idx = np.flatnonzero(region_hashes >= thresholds[0])
        n_hits = np.searchsorted(thresholds, region_hashes[hit_idx], side="right")
        darts = mix64(
            run_ranges(region_hashes[hit_idx].view(np.int64), n_hits).view(np.uint64)
        )
        darts = darts >> 6 | np.uint64(span << 58)
        coords = ((darts & 0xFFFFFF) * signature_size >> 24).view(np.int64)
        np.minimum.at(
            signatures.ravel(),
            np.repeat(text_idx[hit_idx] * signature_size, n_hits) + coords,
            darts,
        )
        is_incomplete = (signatures == empty_sentinel).any(axis=1)[text_idx]
        cells = cells[is_incomplete]
        text_idx = text_idx[is_incomplete]


def _poisson_thresholds(mean: float) -> np.ndarray:
    """Return the Poisson CDF scaled to the uint64 range, for inverse transform sampling.

    The number of thresholds at or below a uniform random value is Poisson-distributed.
    """
    counts = np.arange(1, mean + 10 * math.sqrt(mean) + 15)
    pmf = np.exp(np.append(0, np.cumsum(np.log(mean / counts))) - mean)
    return (np.minimum(np.cumsum(pmf), 1 - 2**-53) * 2.0**64).astype(np.uint64)
