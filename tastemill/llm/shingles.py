"""Task-local word shingle operations: hashing, MinHash sketching and exact comparison of small groups."""

import numpy as np
import xxhash

SKETCH_TOKENS = 128
TOKEN_TYPE = np.dtype("<u2")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Multiplying by an odd number permutes the 32-bit integers. There is one permutation per MinHash token.
_PERMUTATIONS = np.array(
    [[xxhash.xxh32_intdigest(b"", seed) | 1] for seed in range(SKETCH_TOKENS)],
    np.uint32,
)
_SHINGLES_PER_BATCH = 2048


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's ``width``-word shingles; a shorter text is one shingle.

    Words are split on ASCII whitespace, and only A-Z is lowercased.
    """
    words = (text or b"").lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    n_shingles = max(len(words) - width + 1, 1)
    shingles = word_hashes[:n_shingles].copy()
    for offset in range(1, min(width, len(words))):
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(29)
        shingles += word_hashes[offset : offset + n_shingles]
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def minhash_sketch(shingles: np.ndarray) -> np.ndarray:
    """Compute the MinHash sketch of a non-empty set, keeping 16 bits of the minimum under each permutation."""
    hashes = (shingles >> np.uint64(32)).astype(np.uint32)
    batches = (
        hashes[start : start + _SHINGLES_PER_BATCH]
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH)
    )
    return np.minimum.reduce(
        [(_PERMUTATIONS * batch).min(axis=1) for batch in batches]
    ).astype(TOKEN_TYPE)


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the exact intersection size of each pair of different sets by multiplying incidence matrices."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    elements = elements[order]
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    is_duplicate = np.append(False, elements[1:] == elements[:-1])
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = columns[-1] + 1 if len(columns) else 0
    for offset in range(0, n_columns, _SHINGLES_PER_BATCH):
        start, end = np.searchsorted(columns, [offset, offset + _SHINGLES_PER_BATCH])
        incidence = np.zeros(
            (len(sets), min(_SHINGLES_PER_BATCH, n_columns - offset)), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - offset] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes
