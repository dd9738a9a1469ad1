"""Unsigned 64-bit hashes of words and word n-grams, deterministic across tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc
import xxhash

from ledgerwatch.llm.words import Words

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Words) -> np.ndarray:
    """Return the hash of each word."""
    encoded = pc.dictionary_encode(words.spellings())
    vocab_hashes = map(
        xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(vocab_hashes, np.uint64)[encoded.indices.to_numpy()]


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words, excluding partial windows at the end."""
    for step in doubling_steps(width):
        hashes = mix_bits(hashes[:-step] * _ODD_MULTIPLIER + hashes[step:])
    return hashes


def doubling_steps(width: int) -> Iterator[int]:
    """Yield the offsets at which to combine windows, growing them from size 1 to ``width`` by repeated doubling."""
    current_width = 1
    while current_width < width:
        yield min(current_width, width - current_width)
        current_width *= 2


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective xorshift-multiply mix to each value."""
    return (values ^ values >> np.uint64(32)) * _ODD_MULTIPLIER
