"""Spherical-cap filters from a random product code (Becker, Ducas, Gama and Laarhoven, 2016).

The space is randomly rotated and split into blocks, each with its own random unit codewords. A filter direction takes
one codeword per block, giving ``codewords ** NUM_BLOCKS`` directions. A vector's inner product with a direction is a
sum of one term per block, so its matching filters can be enumerated without scanning every direction.
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

NUM_BLOCKS = 3
# A vector matching fewer filters than this also gets the next nearest ones, so it still collides with its duplicates.
MIN_FILTERS = 16

_TRIAL_VECTORS = 512
_MAX_MEAN_FILTERS = 128


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


@dataclass(frozen=True)
class ProductCode:
    """Filters for unit vectors of a fixed dimension. The same field values produce the same code in every task."""

    dimension: int
    codewords: int
    seed: int = 0
    cap_height: float = 1.0

    @classmethod
    def for_recall(
        cls, dimension: int, cosine: float, recall: float, max_codewords: int, seed: int
    ) -> "ProductCode":
        """Return the largest code, up to ``max_codewords`` per block, that reaches ``recall`` for pairs at ``cosine``.

        Recall is estimated on random pairs, which represent any data because the code is randomly rotated. The cap
        height is set so the median vector matches ``MIN_FILTERS`` filters. Code sizes increase until vectors match too
        many filters, as happens in low dimensions. If no code qualifies, all vectors share a single filter.
        """
        rng = np.random.default_rng(seed)
        vectors, noise = normalize_vectors(
            rng.standard_normal((2, _TRIAL_VECTORS, dimension))
        )
        orthogonal = noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
        neighbours = (
            vectors
            if dimension == 1
            else cosine * vectors
            + np.sqrt(1 - cosine**2) * normalize_vectors(orthogonal)
        )
        best_code = cls(dimension, 1, seed)
        candidate_sizes = [
            max_codewords >> shift for shift in range(max_codewords.bit_length())
        ]
        for size in sorted(
            size for size in candidate_sizes if size**NUM_BLOCKS > MIN_FILTERS**2
        ):
            code = cls(dimension, size, seed)
            code = replace(
                code,
                cap_height=float(
                    np.median(_top_inner_products(code._terms(vectors))[:, 0])
                ),
            )
            row_indices, filter_ids = code.decode(vectors)
            if len(row_indices) > _MAX_MEAN_FILTERS * _TRIAL_VECTORS:
                break
            collisions = set(zip(row_indices, filter_ids)) & set(
                zip(*code.decode(neighbours))
            )
            if (
                len({row_index for row_index, _ in collisions})
                >= recall * _TRIAL_VECTORS
            ):
                best_code = replace(code)
        return best_code

    @cached_property
    def parts(self) -> np.ndarray:
        """Each codeword's vector contribution to a filter direction, indexed by block and codeword."""
        rng = np.random.default_rng([self.seed, self.dimension])
        block_width = self.dimension // NUM_BLOCKS + 2
        rotation, _ = np.linalg.qr(
            rng.standard_normal((NUM_BLOCKS * block_width, self.dimension))
        )
        codewords = normalize_vectors(
            rng.standard_normal((NUM_BLOCKS, self.codewords, block_width))
        ) / np.sqrt(NUM_BLOCKS)
        return codewords @ rotation.reshape(NUM_BLOCKS, block_width, self.dimension)

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id for every filter that each unit vector matches, in ascending order.

        A partial codeword combination is pruned once even the best codewords of the remaining blocks cannot reach
        the threshold, so the cost scales with the number of matches rather than the size of the code.
        """
        block_scores = self._terms(vectors)
        top_scores = _top_inner_products(block_scores)
        slack = (
            top_scores[:, -1] - np.minimum(self.cap_height, top_scores[:, 0]) + 1e-12
        )
        row_indices = np.arange(len(vectors))
        filter_ids = np.zeros(len(vectors), np.int64)
        for score_gaps in block_scores.max(axis=2, keepdims=True) - block_scores:
            prefix_indices, codeword_indices = np.nonzero(
                score_gaps[row_indices] <= slack[:, None]
            )
            row_indices = row_indices[prefix_indices]
            filter_ids = filter_ids[prefix_indices] * self.codewords + codeword_indices
            slack = slack[prefix_indices] - score_gaps[row_indices, codeword_indices]
        return row_indices, filter_ids

    def _terms(self, vectors: np.ndarray) -> np.ndarray:
        """Compute inner products indexed by block, vector and codeword."""
        return vectors @ self.parts.transpose(0, 2, 1)


def _top_inner_products(block_scores: np.ndarray) -> np.ndarray:
    """Return each vector's ``MIN_FILTERS`` largest inner products with full filter directions, in ascending order."""
    top_scores, *remaining_blocks = np.sort(block_scores, axis=2)[:, :, -MIN_FILTERS:]
    for block in remaining_blocks:
        top_scores = np.sort(
            (top_scores[:, :, None] + block[:, None, :]).reshape(len(top_scores), -1),
            axis=1,
        )[:, -MIN_FILTERS:]
    return top_scores
