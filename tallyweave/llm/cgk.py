"""Locality-sensitive hashing (LSH) for edit distance, based on the CGK embedding.

The CGK embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk over a sequence.
Each step emits the current symbol, then advances or stays according to a random bit determined by
the step and that symbol. Walks over similar sequences resynchronise after an edit, so a small edit
distance maps to a small Hamming distance. Sampling a few output positions then gives an LSH key
(Zhang and Zhang, KDD 2017). Symbols are non-zero 64-bit integers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_KEYS_PER_WALK = 12
_SAMPLES_PER_KEY = 3
_WALKS_PER_TRIAL = 2
_ALLOWED_MISSES = 5


@dataclass(frozen=True)
class WalkHasher:
    """Computes LSH keys for fixed-length sequences by sampling steps of CGK random walks.

    `coins` holds one hash multiplier per walk and step. `steps` and `weights` hold the sampled
    step and its multiplier for each walk, key and sample.
    """

    coins: np.ndarray
    steps: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, length: int, n_walks: int, rng: np.random.Generator) -> WalkHasher:
        # A walk averages two steps per symbol. Stop where the faster walks run out of symbols,
        # because padding is identical across sequences and would make unrelated ones collide.
        n_steps = max(1, 2 * (length - math.isqrt(2 * length)))
        shape = (n_walks, _KEYS_PER_WALK, _SAMPLES_PER_KEY)
        steps = rng.integers(n_steps, size=shape)
        return cls(
            _random_odd_integers((n_walks, n_steps), rng),
            steps,
            _random_odd_integers(shape, rng),
        )

    @classmethod
    def for_recall(cls, length: int, max_edits: int, recall: float) -> WalkHasher:
        """Build a hasher with enough walks to reach `recall` for sequences `max_edits` apart.

        Recall is estimated on random sequences. The miss rate is capped at half of what `recall`
        allows, as a margin for sampling error.
        """
        rng = np.random.default_rng([length, max_edits])
        n_trials = round(2 * _ALLOWED_MISSES / (1 - recall))
        originals = _random_odd_integers((n_trials, length), rng)
        edited = _apply_random_edits(originals, max_edits, rng)
        hashers = []
        while not hashers or len(originals) > _ALLOWED_MISSES:
            hashers.append(new_hasher := cls.draw(length, _WALKS_PER_TRIAL, rng))
            is_miss = ~(new_hasher.keys(originals) == new_hasher.keys(edited)).any(
                axis=1
            )
            originals = originals[is_miss]
            edited = edited[is_miss]
        fields = zip(
            *((hasher.coins, hasher.steps, hasher.weights) for hasher in hashers)
        )
        return cls(*map(np.concatenate, fields))

    def embed(self, sequences: np.ndarray) -> np.ndarray:
        """Return the emitted symbols by walk, step and sequence, with 0 past a sequence's end."""
        padded = np.pad(sequences, ((0, 0), (0, 1)))
        n_walks, n_steps = self.coins.shape
        positions = np.tile(np.arange(0, padded.size, padded.shape[1]), (n_walks, 1))
        embeddings = np.empty((n_walks, n_steps, len(sequences)), np.uint64)
        for step in range(n_steps):
            embeddings[:, step] = symbols = padded.take(positions)
            positions += (symbols * self.coins[:, step, None] >> 63).view(np.int64)
        return embeddings

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return one row of LSH keys for each row of `sequences`."""
        walk_indices = np.arange(len(self.coins))[:, None, None]
        sampled = self.embed(sequences)[walk_indices, self.steps]
        return (
            (sampled * self.weights[..., None])
            .sum(axis=2)
            .reshape(-1, len(sequences))
            .T
        )


def _random_odd_integers(
    shape: tuple[int, ...], rng: np.random.Generator
) -> np.ndarray:
    return rng.integers(2**64, size=shape, dtype=np.uint64) | 1


def _apply_random_edits(
    sequences: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply `n_edits` random substitutions, deletions or insertions per row, keeping its length."""
    n_rows, length = sequences.shape
    edit_mask = rng.random((n_rows, length)).argsort(axis=1) < n_edits
    substitute_mask, delete_mask, insert_mask = (
        edit_mask & type_mask
        for type_mask in rng.integers(3, size=(n_rows, length)) == [[[0]], [[1]], [[2]]]
    )
    symbols = _random_odd_integers((n_rows, 2 * length + n_edits), rng)
    symbols[:, 0 : 2 * length : 2][~substitute_mask] = sequences[~substitute_mask]
    skip_mask = np.zeros(symbols.shape, bool)
    skip_mask[:, 0 : 2 * length : 2], skip_mask[:, 1 : 2 * length : 2] = (
        delete_mask,
        ~insert_mask,
    )
    return np.take_along_axis(
        symbols, skip_mask.argsort(axis=1, kind="stable")[:, :length], axis=1
    )
