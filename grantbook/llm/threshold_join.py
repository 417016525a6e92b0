"""Find pairs of integer vectors whose inner product meets a threshold, within a single task.

Implements L2AP (Anastasiu and Karypis, 2014) with a per-anchor threshold:

1. By Cauchy-Schwarz, the dimensions from a given *cut* onwards contribute at most the product of
   the two suffix norms. An anchor's cut is the first position where this bound falls below its
   threshold. The inverted index omits the dimensions from there on.
2. Scanning the index accumulates a partial score for each pair.
3. A pair is pruned if its partial score plus the product of the suffix norms is below the
   threshold. The few remaining candidates are scored exactly.

Dimensions are grouped into bands with one posting list each, so scanning a list is a single small
matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BAND_SIZE = 8

# Tolerance for floating-point error in the bounds, relative to the product of the two norms.
_TOLERANCE = 1e-9
_COMPONENT_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class BandedVectors:
    """Vectors split into fixed-size bands of dimensions.

    ``values[i, b]`` is band b of vector i, and ``suffix_norms[i, b]`` is its norm from band b on.
    """

    values: np.ndarray
    suffix_norms: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> BandedVectors:
        n_bands = -(-matrix.shape[1] // BAND_SIZE)
        padded = np.pad(matrix, ((0, 0), (0, n_bands * BAND_SIZE - matrix.shape[1])))
        values = padded.reshape(len(matrix), n_bands, BAND_SIZE)
        squared_norms = np.pad(
            np.square(values, dtype=float).sum(axis=2), ((0, 0), (0, 1))
        )
        return cls(
            values, np.sqrt(np.cumsum(squared_norms[:, ::-1], axis=1))[:, ::-1].copy()
        )

    def __len__(self) -> int:
        return len(self.values)

    def __getitem__(self, selection: np.ndarray) -> BandedVectors:
        return BandedVectors(self.values[selection], self.suffix_norms[selection])

    @property
    def norms(self) -> np.ndarray:
        return self.suffix_norms[:, 0]


class InvertedIndex:
    """An index of ``anchors``, pruned by their ``thresholds``, for vector norms up to ``max_norm``.

    ``postings`` holds, for each band, the anchors indexed in that band and their values.
    """

    def __init__(self, anchors: BandedVectors, thresholds: np.ndarray, max_norm: float):
        self._anchors = anchors
        self._thresholds = thresholds
        self._needed = thresholds - _TOLERANCE * max_norm * anchors.norms
        in_prefix = anchors.suffix_norms[:, :-1] * max_norm >= self._needed[:, None]
        self._cuts = in_prefix.sum(axis=1)
        indices_by_band = enumerate(
            map(np.flatnonzero, (in_prefix & anchors.values.any(axis=2)).T)
        )
        self.postings = [
            (indices, anchors.values[indices, band].astype(float))
            for band, indices in indices_by_band
        ]

    def candidates(self, vectors: BandedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor and vector indices of the pairs not pruned by the norm bound."""
        suffix_norms = self._anchors.suffix_norms[
            np.arange(len(self._anchors)), self._cuts
        ]
        upper_bounds = vectors.suffix_norms.T[self._cuts] * suffix_norms[:, None]
        for band, (anchor_indices, values) in enumerate(self.postings):
            selection = (
                slice(None)
                if len(anchor_indices) == len(upper_bounds)
                else anchor_indices
            )
            upper_bounds[selection] += values @ vectors.values[:, band].T.astype(float)
        return np.nonzero(upper_bounds >= self._needed[:, None])

    def join(
        self, vectors: BandedVectors
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(anchor_indices, vector_indices, scores)`` batches of pairs meeting their threshold."""
        pairs = np.stack(self.candidates(vectors))
        batch_size = max(
            1, _COMPONENT_BATCH_SIZE // (BAND_SIZE * len(self.postings) + 1)
        )
        for start in range(0, pairs.shape[1], batch_size):
            anchor_indices, vector_indices = pairs[:, start : start + batch_size]
            scores = np.einsum(
                "ibd,ibd->i",
                self._anchors.values[anchor_indices],
                vectors.values[vector_indices],
            )
            is_match = scores >= self._thresholds[anchor_indices]
            yield anchor_indices[is_match], vector_indices[is_match], scores[is_match]
