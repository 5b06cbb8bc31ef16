"""Vectorized MinHash signatures and similarity measures for weighted sets."""

import numpy as np

from tallybook.llm.words import update_rolling_hash, find_run_starts, splitmix64

# Elements per chunk, sized so that the samples-by-elements arrays fit in the CPU cache.
_CHUNK_SIZE = 512


def compute_weighted_minhash(
    keys: np.ndarray,
    weights: np.ndarray,
    set_sizes: np.ndarray,
    num_samples: int,
    seed: int,
) -> np.ndarray:
    """Return ``num_samples`` 64-bit hashes per set, using improved consistent weighted sampling (Ioffe, 2010).

    The sets are concatenated in ``keys`` and ``weights`` and must be non-empty. Two sets collide on a sample with
    probability equal to their weighted Jaccard similarity. Each element's random values are derived by hashing its key.
    """
    rng = np.random.default_rng(seed)
    multipliers = rng.integers(
        0, 1 << 32, (5, 2, num_samples, 1), np.uint32
    ) | np.uint32(1)
    key_hashes = splitmix64(keys ^ rng.integers(0, 1 << 64, dtype=np.uint64))
    set_ids = np.repeat(np.arange(len(set_sizes)), set_sizes)
    log_weights = np.log(weights).astype(np.float32)
    min_ranks = np.full((len(set_sizes), num_samples), np.inf, np.float32)
    signatures = np.zeros((len(set_sizes), num_samples), np.uint64)
    sample_indices = np.arange(num_samples)

    for chunk_start in range(0, len(keys), _CHUNK_SIZE):
        chunk = slice(chunk_start, chunk_start + _CHUNK_SIZE)
        low, high = key_hashes[chunk].astype(np.uint32), (
            key_hashes[chunk] >> np.uint64(32)
        ).astype(np.uint32)
        u1, u2, u3, u4, shift = (
            _bits_to_uniform(low * low_mult + high * high_mult)
            for low_mult, high_mult in multipliers
        )
        step, scale = -np.log(u1 * u2), -np.log(u3 * u4)
        level = np.floor(log_weights[chunk] / step + shift)
        log_rank = np.log(scale) - step * (level - shift + 1)

        boundaries = [*find_run_starts(set_ids[chunk]).tolist(), len(low)]
        for start, end in zip(boundaries, boundaries[1:]):
            set_id = set_ids[chunk_start + start]
            min_indices = start + log_rank[:, start:end].argmin(axis=1)
            ranks = log_rank[sample_indices, min_indices]
            levels = level[sample_indices, min_indices]
            is_new_min = ranks < min_ranks[set_id]
            min_ranks[set_id, is_new_min] = ranks[is_new_min]
            signatures[set_id, is_new_min] = update_rolling_hash(
                key_hashes[chunk_start + min_indices],
                levels.astype(np.int64).view(np.uint64),
            )[is_new_min]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per band of each signature. Keys are seeded by band number so they differ across bands."""
    keys = np.tile(np.arange(1, num_bands + 1, dtype=np.uint64), (len(signatures), 1))
    for row in range(signatures.shape[1] // num_bands):
        keys = splitmix64(
            update_rolling_hash(
                keys, signatures[:, row * num_bands : (row + 1) * num_bands]
            )
        )
    return keys.view(np.int64)


def overlap(
    keys: np.ndarray,
    weights: np.ndarray,
    other_keys: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Return the sum of the minimum weights over the keys shared by two sorted, non-empty sets."""
    indices = np.minimum(np.searchsorted(other_keys, keys), len(other_keys) - 1)
    return float(
        np.minimum(weights, other_weights[indices])[other_keys[indices] == keys].sum(
            dtype=np.float64
        )
    )


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    """Map the upper 23 bits to a uniform float in the open interval (0, 1)."""
    return (bits >> np.uint32(9) | np.uint32(0x3F800000)).view(np.float32) - np.float32(
        1 - 2.0**-24
    )
