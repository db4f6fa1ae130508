"""Word shingles as 64-bit hashes, and their MinHash signatures."""

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from buycast.llm.arrays import GOLDEN_RATIO_64, hash_uint64, count_values
from buycast.llm.texts import chunk_text

SIGNATURE_TOKENS = 256

_PERMUTATIONS = (
    hash_uint64(np.arange(SIGNATURE_TOKENS, dtype=np.uint64)).astype(np.uint32) | 1
)
_SHINGLES_PER_STEP = 256


def word_hashes(text: str) -> np.ndarray:
    """Hash each word in order, after lowercasing A-Z and splitting on ASCII whitespace."""
    chunks = (chunk.encode().lower().split() for chunk in chunk_text(text))
    hashes = [
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        for words in chunks
    ]
    return np.concatenate(hashes) if hashes else np.empty(0, np.uint64)


def shingle_set(text: str, width: int) -> np.ndarray:
    """Return sorted, distinct hashes of ``width``-word shingles; fewer words form one shingle."""
    words = word_hashes(text)
    shingles = words
    for offset in range(1, min(width, len(words))):
        shingles = shingles[:-1] * GOLDEN_RATIO_64 + words[offset:]
    return count_values(hash_uint64(shingles))[0]


def signature(shingles: np.ndarray) -> bytes:
    """Compute a MinHash signature, hashing each permutation's minimum to a single byte."""
    min_hashes = np.full(SIGNATURE_TOKENS, 2**32 - 1, np.uint32)
    values = shingles.astype(np.uint32) | 1
    for start in range(0, len(values), _SHINGLES_PER_STEP):
        permuted = values[start : start + _SHINGLES_PER_STEP, None] * _PERMUTATIONS
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    return hash_uint64(min_hashes.astype(np.uint64)).astype(np.uint8).tobytes()


def summarise(text: str, width: int) -> tuple[int, bytes | None, bytes | None]:
    """Return the shingle set's size, digest and signature, or ``(0, None, None)`` if empty."""
    shingles = shingle_set(text, width)
    if not len(shingles):
        return 0, None, None
    return len(shingles), xxh3_128_digest(shingles.tobytes()), signature(shingles)
