"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive sketch of a set of word shingles.

Each element draws an exponentially distributed value per register. A register stores the minimum
as a truncated 16-bit logarithm. The fraction of equal registers in two sketches approximates the
Jaccard similarity of their sets, and the element-wise maximum is the sketch of their union.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbside.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    is_run_start,
    sizes_to_segment_ids,
    concat_ranges,
    rolling_hashes,
)
from curbside.llm.words import Words

REGISTER_DTYPE = np.dtype("<u2")

# Logarithm base and exponential rate given in the paper for 16-bit registers.
BASE = 1.001
RATE = 20.0

# Reject a pair when the log-likelihood at the threshold is this many nats below the maximum. The
# false negative rate is about one in a million for pairs exactly at the threshold.
_REJECTION_THRESHOLD_NATS = 12.0


def compute_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct word shingle hashes of each text, and the per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words yields a single
    shingle, and a text with no words yields none.
    """
    words = Words.between_spaces(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    lengths = np.repeat(np.minimum(words.counts, shingle_size), counts)
    hashes = rolling_hashes(
        words.hashes, concat_ranges(words.bounds[:-1], counts), lengths
    )
    offsets = sizes_to_offsets(counts)
    for start, end in itertools.pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_mask = is_run_start(hashes)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return hashes[distinct_mask], sizes_to_offsets(distinct_mask)[offsets]


def sketch(elements: np.ndarray, offsets: np.ndarray, num_registers: int) -> np.ndarray:
    """Compute one row of registers per set. An empty set yields all zeros.

    Each element's values are generated in ascending order as Poisson process arrivals, each
    assigned to a random register. An element can therefore be dropped once its latest arrival
    exceeds all of its set's minima, which usually happens after the first draw.
    """
    minima = np.full((len(offsets) - 1, num_registers), np.inf)
    set_ids = sizes_to_segment_ids(np.diff(offsets))
    last_arrivals = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        draw_ids = np.arange(
            num_draws, num_draws + max(num_draws // 2, 1), dtype=np.uint64
        ) + np.uint64(1)
        bits = mix64(elements + (draw_ids * GOLDEN_GAMMA)[:, None])
        high = (bits >> np.uint64(16)).view(np.int64)
        low = bits.view(np.int64) & 0xFFFF
        arrivals = last_arrivals - np.cumsum(np.log((high + 1) / 2**48), axis=0)
        flat_indices = set_ids * num_registers + (low * num_registers >> 16)
        np.minimum.at(minima.reshape(-1), flat_indices.ravel(), arrivals.ravel())
        active = np.flatnonzero(arrivals[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_arrivals = arrivals[-1][active]
        num_draws += len(draw_ids)
    with np.errstate(divide="ignore"):
        levels = np.floor(1 - np.log(minima / (RATE * num_registers)) / math.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(a, b)


class JointEstimate:
    """Jaccard similarity estimator for pairs of sketches with known set sizes."""

    def __init__(
        self, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
    ):
        self._above = (a > b).sum(axis=1)
        self._below = (a < b).sum(axis=1)
        self._registers = a.shape[1]
        self._equal = self._registers - self._above - self._below
        self._u = size_a / (size_a + size_b)
        self._v = size_b / (size_a + size_b)

    def most_likely(self) -> np.ndarray:
        """Return the maximum likelihood estimate, using the closed form for a base close to 1."""
        u, v = self._u, self._v
        left = u**2 * (self._equal + self._below)
        right = v**2 * (self._equal + self._above)
        sqrt_discriminant = np.sqrt(
            (left - right) ** 2 + 4 * self._above * self._below * (u * v) ** 2
        )
        return (left + right - sqrt_discriminant) / (2 * self._registers * u * v)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the observed counts of greater, less and equal registers."""
        p_above, p_below = (
            -np.log1p(-np.maximum(size - other_size * similarity, 0) * (1 - 1 / BASE))
            / math.log(BASE)
            for size, other_size in ((self._u, self._v), (self._v, self._u))
        )
        outcomes = (
            (self._above, p_above),
            (self._below, p_below),
            (self._equal, 1 - p_above - p_below),
        )
        return sum(count * np.log(np.maximum(prob, 1e-300)) for count, prob in outcomes)

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return whether each pair's similarity could plausibly be at least ``threshold``."""
        estimate = self.most_likely()
        log_ratio = self.log_likelihood(estimate) - self.log_likelihood(threshold)
        upper_bound = np.minimum(self._u / self._v, self._v / self._u)
        return (upper_bound > threshold - 1e-9) & (
            (estimate >= threshold) | (log_ratio < _REJECTION_THRESHOLD_NATS)
        )
