"""Word shingles and their min-max signatures (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard similarity,
and likewise for the maximum. Using both halves the hashing cost for a given signature length. It also lowers the
variance, since the minimum and maximum cannot be the same element.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallyhouse.llm.arrays import GOLDEN_GAMMA, mix64, window_hashes
from tallyhouse.llm.words import LOWERCASE_TABLE, Words

PERMUTATION_BATCH_SIZE = 2048


def shingle_sets(size: int, texts: list[bytes]) -> Iterator[np.ndarray]:
    """Yield each text's distinct `size`-word shingles as sorted 64-bit hashes.

    A text with fewer than `size` words has a single shingle, or none if it has no words.
    """
    words = Words(texts, LOWERCASE_TABLE)
    hashes = words.hashes()
    shingles = window_hashes(hashes, size).view(np.int64)
    for offset, n_words in zip(words.offsets.tolist(), words.counts.tolist()):
        if n_words <= size:
            yield window_hashes(hashes[offset : offset + n_words], n_words).view(
                np.int64
            )
        else:
            sorted_shingles = np.sort(shingles[offset : offset + n_words - size + 1])
            yield sorted_shingles[
                np.concatenate([[True], sorted_shingles[1:] != sorted_shingles[:-1]])
            ]


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max hashing with `bands` LSH bands, each holding the min and max under `permutations_per_band` permutations.

    With the defaults, the false negative rate (no matching band) is 3e-7 at similarity 0.85 and 6e-5 at 0.8.
    """

    bands: int = 32
    permutations_per_band: int = 3
    seed: int = 0

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return one (min, max) row per permutation of the shingle set, which must not be empty."""
        multipliers, offsets = self._permutations
        extrema = []
        for start in range(0, len(shingles), PERMUTATION_BATCH_SIZE):
            permuted = multipliers * shingles[
                start : start + PERMUTATION_BATCH_SIZE
            ].astype(np.uint32)
            permuted += offsets
            extrema += [permuted.min(axis=1), permuted.max(axis=1)]
        extrema = np.array(extrema)
        return np.column_stack([extrema.min(axis=0), extrema.max(axis=0)])

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per signature band, or an empty array for an empty set."""
        if len(shingles) == 0:
            return shingles
        pairs = self.signature(shingles).view(np.uint64).ravel()
        salted_hashes = mix64(
            pairs + np.arange(len(pairs), dtype=np.uint64) * GOLDEN_GAMMA
        )
        return salted_hashes.reshape(self.bands, -1).sum(axis=1).view(np.int64)

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The odd multipliers and the offsets that define affine permutations of the 32-bit integers."""
        shape = 2, self.bands * self.permutations_per_band, 1
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            1 << 32, size=shape, dtype=np.uint32
        )
        return multipliers | 1, offsets
