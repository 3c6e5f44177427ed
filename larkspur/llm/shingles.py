"""Sets of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)

# A to Z become a to z; every other byte, and so every other letter, stays.
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> _SHIFT)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> _SHIFT)


def split_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text, parted by ASCII white space."""
    return text.translate(_LOWER).split() if text else []


def shingle_set(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    if not words:
        return np.empty(0, np.uint64)
    digest = xxhash.xxh3_64_intdigest
    hashes = np.array([digest(w) for w in words], np.uint64)
    width = min(size, len(words))
    runs = len(words) - width + 1
    rolled = np.full(runs, width, np.uint64)
    for i in range(width):
        rolled = (rolled + hashes[i : i + runs]) * _MULTIPLIER
        rolled ^= rolled >> _SHIFT
    return np.unique(mix(rolled))
