"""Hashed word shingles of a text."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
# Characters that part words.
BLANKS = b"\t\n\v\f\r "

# A word's hash is the sum of its bytes' random numbers, each times one for its place.  Fixed seed: hashes are stored.
_random = np.random.default_rng(20240229)
_BYTES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_PLACES = _random.integers(0, 2**64, 4096, dtype=np.uint64) | np.uint64(1)
_BLANK = np.isin(np.arange(256), list(BLANKS))
_BYTES[_BLANK] = 0


def spread(hashes: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits, in place, so that the lowest are a random sample."""
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def word_hashes(text: str | None, fold_case: bool = True) -> np.ndarray:
    """64-bit hashes of the words between BLANKS, in order; lower-cased unless told otherwise.

    All words of a text are hashed at once, and nothing is kept between texts.
    """
    text = text or ""
    raw = np.frombuffer((text.lower() if fold_case else text).encode("utf-8", "surrogatepass"), dtype=np.uint8)
    begins = ~_BLANK[raw]
    begins[1:] &= _BLANK[raw[:-1]]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, np.diff(starts, append=len(raw)))
    values = _BYTES[raw[starts[0] :]]
    values *= _PLACES[place % len(_PLACES)]
    return spread(np.add.reduceat(values, starts - starts[0]))


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of every run of ``words`` words.

    A text with fewer words has one shingle, all of them; one without words
    has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    count = len(hashes) - width + 1
    rolled = hashes[:count].copy()
    for i in range(1, width):
        rolled *= np.uint64(0x9E3779B97F4A7C15)
        rolled += hashes[i : i + count]
    return np.unique(spread(rolled))
