"""Paragraph splitting and MinHash signatures for duplicate text detection.

A paragraph is a line with a minimum number of words. Lines alone miss passages pasted into the middle of a line or
across several lines, so each text is also covered with fixed-length windows selected by content (winnowing). Two
documents that share a long enough passage select the same windows within it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.hashing import doubling_steps, mix_bits, hash_windows, hash_words
from ledgerwatch.llm.words import SPACED_WORD_PATTERN, Words, slice_by_bytes, text_bytes

_HIGH_BITS = np.uint64(0xFFFFFFFF00000000)


@dataclass(frozen=True)
class ParagraphSettings:
    """Duplicate detection settings. Words are split on ASCII whitespace and compared ignoring ASCII case."""

    shingle_words: int = 5
    min_jaccard: float = 0.8
    # Length of a winnowed window, and the minimum length for a line to count as a paragraph.
    min_words: int = 32
    # An exact duplicate of this many words is always detected, regardless of its offset.
    sure_words: int = 50
    # Probability of detecting a pair with similarity exactly ``min_jaccard``. It rises quickly above that.
    min_recall: float = 0.995
    rows_per_band: int = 3

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words <= self.sure_words:
            raise ValueError(
                "The word counts must rise from shingle_words over min_words to sure_words."
            )
        if not (0 < self.min_jaccard <= 1 and 0 < self.min_recall < 1):
            raise ValueError(
                "The similarity must be above 0 and at most 1, and the recall between 0 and 1."
            )

    @property
    def n_bands(self) -> int:
        """The minimum number of LSH bands needed to reach ``min_recall``."""
        miss_probability = 1 - self.min_jaccard**self.rows_per_band
        return (
            ceil(log(1 - self.min_recall) / log(miss_probability))
            if miss_probability
            else 1
        )

    @property
    def margin(self) -> int:
        """The maximum number of words in a duplicate passage before its first winnowed window or after its last."""
        return self.sure_words - self.min_words


def split_paragraphs(docs: DataFrame, settings: ParagraphSettings) -> DataFrame:
    """Return each paragraph's ``doc_id``, word span [``start``, ``end``), ``content`` hash and LSH keys (``bands``).

    Winnowed windows overlap and must match exactly, so the content hash is their only key and ``bands`` is null.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part] for batch in batches for part in slice_by_bytes(batch["text"])
        ):
            words = Words.of(
                [text.lower() for text in rows["text"].to_pylist()], SPACED_WORD_PATTERN
            )
            hashes = hash_words(words)
            for starts, ends, content_hashes, bands in (
                _fingerprint_lines(words, hashes, settings),
                _winnow_windows(words, hashes, settings),
            ):
                doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
                span = (np.stack([starts, ends]) - words.bounds[doc_indices]).astype(
                    np.int32
                )
                columns = [
                    rows["doc_id"].take(doc_indices),
                    *span,
                    content_hashes.view(np.int64),
                    bands,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "end", "content", "bands"]
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes())
    return texts.mapInArrow(
        split_batches,
        "doc_id bigint, start int, end int, content bigint, bands array<bigint>",
    )


def _fingerprint_lines(
    words: Words, hashes: np.ndarray, settings: ParagraphSettings
) -> tuple:
    bounds = np.union1d(
        words.bounds,
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n"))),
    )
    is_paragraph = np.diff(bounds) >= settings.min_words
    starts = bounds[:-1][is_paragraph]
    ends = bounds[1:][is_paragraph]

    n_shingles = ends - starts - settings.shingle_words + 1
    shingle_offsets = np.cumsum(n_shingles) - n_shingles
    positions = np.arange(n_shingles.sum()) - np.repeat(shingle_offsets, n_shingles)
    shingles = hash_windows(hashes, settings.shingle_words)[
        np.repeat(starts, n_shingles) + positions
    ]
    content_hashes = np.add.reduceat(
        mix_bits(shingles + positions.view(np.uint64)), shingle_offsets
    )

    keys = np.tile(np.arange(settings.n_bands, dtype=np.uint64), (len(starts), 1))
    for row in range(settings.n_bands * settings.rows_per_band):
        band = row % settings.n_bands
        permutation = np.uint64(xxhash.xxh64_intdigest(b"", row) | 1)
        keys[:, band] = mix_bits(keys[:, band]) + np.minimum.reduceat(
            shingles * permutation, shingle_offsets
        )
    offsets = np.arange(len(starts) + 1) * settings.n_bands
    return (
        starts,
        ends,
        content_hashes,
        pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64)),
    )


def _winnow_windows(
    words: Words, hashes: np.ndarray, settings: ParagraphSettings
) -> tuple:
    """Select the window with the minimum hash in each span of ``sure_words`` words."""
    window_hashes = hash_windows(hashes, settings.min_words)
    minima = window_hashes & _HIGH_BITS | np.arange(len(window_hashes), dtype=np.uint64)
    for step in doubling_steps(settings.margin + 1):
        minima = np.minimum(minima[:-step], minima[step:])
    starts = np.unique(
        minima[words.starts_window(settings.sure_words)[: len(minima)]] & ~_HIGH_BITS
    ).view(np.int64)

    # In a run of one repeated word, all windows tie and are selected. One per margin length is enough to cover it.
    keep_mask = np.ones(len(starts), bool)
    keep_mask[1:] = (np.diff(window_hashes[starts]) != 0) | (
        np.diff(starts // (settings.margin + 1)) != 0
    )
    starts = starts[keep_mask]
    return (
        starts,
        starts + settings.min_words,
        window_hashes[starts],
        pa.nulls(len(starts), pa.list_(pa.int64())),
    )
