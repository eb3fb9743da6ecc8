"""Weighted Jaccard similarity and MinHash sketches whose per-sample collision rate estimates it.

The sampler implements improved consistent weighted sampling (ICWS): S. Ioffe, "Improved Consistent
Sampling, Weighted Minhash and L1 Sketching", ICDM 2010.
"""

import numpy as np

from hamsift.llm.arrays import offsets_to_row_indices
from hamsift.llm.shingles import mix64

# Shingles per sampling batch, sized so that their random numbers fit in the CPU cache.
_STRIDE = 384
_UNIFORMS = 5
_COLUMNS_PER_BATCH = 2048
# Exceeds the relative rounding error of the float32 matrix product in overlap_bounds.
_BOUND_TOLERANCE = 1e-3


def weighted_jaccard(
    hashes: np.ndarray,
    weights: np.ndarray,
    other_hashes: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Return sum(min weights) / sum(max weights). Hashes must be sorted in ascending order."""
    positions = np.searchsorted(other_hashes[:-1], hashes)
    is_shared = other_hashes[positions] == hashes
    overlap = np.minimum(weights, other_weights[positions])[is_shared].sum(
        dtype=np.float64
    )
    return overlap / (
        weights.sum(dtype=np.float64) + other_weights.sum(dtype=np.float64) - overlap
    )


def overlap_bounds(
    hashes: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on sum(min weights) per ``left``/``right`` pair, except self-pairs.

    The minimum of two weights is at most their geometric mean, and those means can be summed with
    a matrix product. The bound is tight when shared shingles have equal counts in both texts.
    """
    row_indices = offsets_to_row_indices(offsets)
    _, codes, doc_freqs = np.unique(hashes, return_inverse=True, return_counts=True)
    is_shared = doc_freqs > 1
    for side in left, right:
        is_shared &= (
            np.bincount(codes[np.isin(row_indices, side)], minlength=len(doc_freqs)) > 0
        )
    entries = np.flatnonzero(is_shared[codes])
    batch_ids, columns = np.divmod(
        np.cumsum(is_shared)[codes[entries]] - 1, _COLUMNS_PER_BATCH
    )

    bounds = np.zeros((len(left), len(right)))
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        batch = entries[batch_ids == batch_id]
        sqrt_weights = np.zeros((len(offsets) - 1, _COLUMNS_PER_BATCH), np.float32)
        sqrt_weights[row_indices[batch], columns[batch_ids == batch_id]] = np.sqrt(
            weights[batch]
        )
        bounds += sqrt_weights[left] @ sqrt_weights[right].T
    return bounds * (1 + _BOUND_TOLERANCE)


class ConsistentSampler:
    """Weighted MinHash sampler that draws ``n_samples`` deterministically across processes."""

    def __init__(self, n_samples: int):
        seeds = mix64(np.arange(1, _UNIFORMS * (n_samples + 1) + 1, dtype=np.uint64))
        self._salts = seeds[:_UNIFORMS].reshape(_UNIFORMS, 1, 1)
        self._multipliers = (
            seeds[_UNIFORMS:].astype(np.uint32).reshape(_UNIFORMS, -1, 1) | 1
        )
        self._samples = np.arange(n_samples)

    def sample(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of the selected shingle and its quantized weight for each sample."""
        min_log_key = np.full(len(self._samples), np.inf, np.float32)
        signature = np.zeros(len(self._samples), np.uint64)
        for start in range(0, len(hashes), _STRIDE):
            batch = slice(start, start + _STRIDE)
            u1, u2, u3, u4, beta = self._uniforms(hashes[batch])
            step, scale = -np.log(u1 * u2), -np.log(u3 * u4)
            level = np.floor(np.log(weights[batch]) / step + beta)
            log_key = np.log(scale) - step * (level - beta + 1)

            min_index = self._samples, log_key.argmin(axis=1)
            candidates = hashes[batch][min_index[1]] + level[min_index].astype(
                np.int64
            ).view(np.uint64)
            signature = np.where(
                log_key[min_index] < min_log_key, candidates, signature
            )
            min_log_key = np.minimum(log_key[min_index], min_log_key)
        return signature

    def band_keys(
        self, hashes: np.ndarray, weights: np.ndarray, n_bands: int
    ) -> np.ndarray:
        """Return one LSH key per band. Keys match if all samples in that band match."""
        sample_hashes = mix64(
            mix64(self.sample(hashes, weights)) + self._samples.view(np.uint64)
        )
        return sample_hashes.reshape(n_bands, -1).sum(axis=1).view(np.int64)

    def _uniforms(self, hashes: np.ndarray) -> np.ndarray:
        """Generate five uniform values in the open interval (0, 1) per sample and shingle."""
        bits = mix64(hashes + self._salts).astype(np.uint32) * self._multipliers
        # Use the top 23 bits as the mantissa of a float in [1, 2).
        bits >>= 9
        bits |= 0x3F800000
        uniforms = bits.view(np.float32)
        uniforms -= np.float32(1 - 2**-24)
        return uniforms
