"""Tokenize text into words, using column expressions or vectorized operations on a batch within a task.

Only ASCII characters act as delimiters or change case, so both implementations agree and the vectorized one can
operate directly on UTF-8 bytes.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Matches tokens delimited by ASCII whitespace.
SPACED_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

BATCH_BYTES = 4 << 20

_SLICE_BYTES = 1 << 19
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_bytes(column_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return (
        F.coalesce(F.col(column_name).cast("string"), F.lit(""))
        .cast("binary")
        .alias(column_name)
    )


def extract_lowercase_words(pattern: str, column_name: str = "text") -> Column:
    """Tokenize a text column after lowercasing its ASCII letters. Null produces an empty array."""
    text = F.coalesce(F.col(column_name).cast("string"), F.lit(""))
    # ``lower`` is much faster, but it also changes non-ASCII letters, so use it only for pure ASCII text.
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.regexp_extract_all(lowercased, F.lit(pattern), 0)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` for the rest of the session, unless a limit is already configured.

    Several copies of each batch are held off-heap, and Spark's default batch size assumes small rows.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def slice_by_bytes(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Return consecutive slices of roughly ``target_bytes`` each, without splitting any text.

    The default size keeps intermediate arrays in the CPU cache.
    """
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // target_bytes
    )
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


@dataclass(frozen=True)
class Words:
    """Tokenized texts stored as flat arrays. Text ``i`` spans the word indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    byte_bounds: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], pattern: str) -> "Words":
        """Tokenize UTF-8 ``texts`` using one of this module's patterns."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        byte_bounds = np.cumsum([0, *map(len, texts)])
        is_word_byte = np.zeros(256, bool)
        is_word_byte[
            list(b"".join(re.findall(pattern.encode(), bytes(range(256)))))
        ] = True
        in_word = is_word_byte.take(data)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[byte_bounds] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return cls(
            data,
            byte_bounds,
            in_word,
            starts,
            ends,
            np.searchsorted(starts, byte_bounds),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def starts_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start an n-gram of ``width`` words within a single text."""
        return np.arange(width, len(self.starts) + width) <= np.repeat(
            self.bounds[1:], np.diff(self.bounds)
        )

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data[self.in_word])]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words as dense integer IDs, one per distinct word."""
        return (
            pc.dictionary_encode(self.spellings()).indices.to_numpy().astype(np.int64)
        )


def rank_suffixes(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Rank all suffixes by their first ``depth`` tokens using prefix doubling. Equal prefixes share a rank."""
    ranks, prefix_length = tokens, 1
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        shifted_ranks = np.zeros_like(ranks)
        shifted_ranks[:-step] = ranks[step:] + 1
        ranks = np.unique(
            ranks * (ranks.max(initial=0) + 2) + shifted_ranks, return_inverse=True
        )[1]
        prefix_length += step
    return ranks


def window_coverage_mask(window_starts: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of positions covered by windows of size ``width`` starting wherever ``window_starts`` is true."""
    n_started = np.cumsum(window_starts)
    n_ended = np.zeros_like(n_started)
    n_ended[width:] = n_started[:-width]
    return n_started > n_ended


def count_per_segment(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values in ``mask`` between each pair of consecutive ``bounds``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))
