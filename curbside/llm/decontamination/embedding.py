"""CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) and bit-sampling LSH.

The embedding is a random walk over a sequence of words. Each step emits the current word, then
advances or stays based on a random bit that depends only on the step and the word. Two walks
misaligned by an edit quickly realign, so a small edit distance maps to a small Hamming distance.
Sampling a few positions of the embedding gives a key that similar sequences are likely to share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from curbside.llm.arrays import GOLDEN_GAMMA, mix64

_NUM_TRIALS = 400
_MAX_WALKS = 1024


def embed_windows(
    symbols: np.ndarray, starts: np.ndarray, length: int, num_steps: int, walk_id: int
) -> np.ndarray:
    """Return the CGK embedding of the ``length``-word window at each start, one per column.

    ``walk_id`` seeds the random walk. Steps past the end of a window are padded with 0.
    """
    salts = mix64(
        np.arange(num_steps, dtype=np.uint64) + np.uint64(walk_id << 32)
    ) | np.uint64(1)
    embeddings = np.empty((num_steps, len(starts)), np.uint64)
    positions, ends = starts.copy(), starts + length
    for step, salt in enumerate(salts):
        np.multiply(
            symbols.take(positions, mode="clip"), positions < ends, out=embeddings[step]
        )
        positions += ((embeddings[step] * salt) >> np.uint64(63)).view(np.int64)
    return embeddings


@dataclass(frozen=True)
class WindowHasher:
    """Bit-sampling LSH for fixed-length windows: ``tables`` keys for each of ``walks`` walks."""

    length: int
    walks: int
    tables: int = 8
    samples: int = 4

    def keys(self, symbols: np.ndarray, starts: np.ndarray, walk_id: int) -> np.ndarray:
        """Return the LSH keys for one walk, with one row per table and one column per window."""
        num_steps = 2 * self.length
        embeddings = embed_windows(symbols, starts, self.length, num_steps, walk_id)
        table_ids = np.arange(self.tables, dtype=np.uint64) + np.uint64(
            walk_id * self.tables + 1
        )
        keys = np.repeat(mix64(table_ids)[:, None], len(starts), axis=1)
        # Stratify the samples across the embedding so that they cover different words.
        for stratum in np.array_split(
            np.arange(num_steps), min(self.samples, num_steps)
        ):
            offsets = mix64(
                table_ids * GOLDEN_GAMMA + np.uint64(stratum[0])
            ) % np.uint64(len(stratum))
            keys = (keys + embeddings[stratum[offsets]]) * GOLDEN_GAMMA
        return keys

    @classmethod
    def for_recall(cls, length: int, num_edits: int, recall: float) -> WindowHasher:
        """Return the hasher with the fewest walks that meets ``recall`` at ``num_edits`` edits.

        The theoretical distortion bound is too loose for tuning, so recall is measured on randomly
        generated and edited windows with a fixed seed. To allow for sampling error, the measured
        miss rate must be at most half the target miss rate.
        """
        hasher = cls(length, 1)
        if not num_edits:
            return hasher
        originals, edited = _generate_edited_windows(length, num_edits)
        starts = np.arange(_NUM_TRIALS) * length
        is_matched = np.zeros(_NUM_TRIALS, bool)
        for walk_id in range(_MAX_WALKS):
            missed = starts[~is_matched]
            collisions = hasher.keys(originals, missed, walk_id) == hasher.keys(
                edited, missed, walk_id
            )
            is_matched[~is_matched] = collisions.any(axis=0)
            if 1 - is_matched.mean() <= (1 - recall) / 2:
                return cls(length, walk_id + 1)
        raise ValueError(
            f"recall {recall} is out of reach for {num_edits} edits in {length} words"
        )


def _generate_edited_windows(
    length: int, num_edits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened random windows and copies with substitutions, insertions and deletions."""
    rng = np.random.default_rng(length)
    originals = rng.integers(1, 2**64, (_NUM_TRIALS, length + num_edits), np.uint64)
    edited = []
    for words in originals.tolist():
        edit_ops = rng.integers(
            (0, 0, 1), (length, 3, 2**63), (num_edits, 3), np.uint64
        )
        for position, edit_type, word in edit_ops.tolist():
            words[position : position + (edit_type != 0)] = [word] * (edit_type != 1)
        edited.append(words[:length])
    return originals[:, :length].ravel(), np.array(edited, np.uint64).ravel()
