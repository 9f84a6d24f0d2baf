"""Words and word shingles as 64-bit hashes, for operators that compare texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Odd factors that keep the order of words in a shingle's hash.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


#: What parts words: white space, or anything but letters and digits.
SPACE_APART, LETTERS_APART = r"[ \t-\r]+", r"[^\p{L}\p{N}]+"


def word_hashes(text: Column, apart: str = SPACE_APART) -> Column:
    """Hashes of the words of a text in order, A-Z in lower case; an empty array for null."""
    words = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), apart)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each hash over all of its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for each run of ``size`` words; one for all words if there are fewer, none without words."""
    words = words.astype(np.int64, copy=False).view(np.uint64)
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total += words[i : len(words) - size + 1 + i] * FACTORS[i]
    return mixed(total + np.uint64(size))
