"""Quality filtering by compression ratio: a text must compress about as well as prose of the same length.

Repetitive text compresses too well, and encoded data barely compresses. The ratio is measured on the whole document
and on fixed-size chunks, which expose low-quality spans that the document average would hide. Ordinary words can also
mask repetitive filler between them, so dense padding is extracted and compressed separately as well. No shuffle is
required.
"""

import re
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.words import (
    SPACED_WORD_PATTERN,
    Words,
    count_per_segment,
    window_coverage_mask,
    configure_arrow_batch_size,
    slice_by_bytes,
    rank_suffixes,
    text_bytes,
)

_SYMBOLS = b"#*$%&|<>"
_NON_PUNCTUATION_BYTES = bytes(range(256)).translate(None, string.punctuation.encode())
_PUNCTUATION_PATTERN = f"[{re.escape(string.punctuation)}]"
# Non-sentence punctuation: standalone punctuation tokens and runs of the same character.
_PADDING_PATTERN = re.compile(
    rf"(?<!\S){_PUNCTUATION_PATTERN}+(?!\S)|({_PUNCTUATION_PATTERN})\1+".encode()
)
_ZSTD_LEVEL = 3
_REPORT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, ratio double, n_chunks bigint, n_bad_chunks bigint, reason string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet. Ratios are the zstandard-compressed size divided by the original size."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    # (size in bytes, min ratio, max ratio). Thresholds between entries are interpolated on log size.
    bands: tuple[tuple[int, float, float], ...] = (
        (16, 0.60, 2.00),
        (64, 0.50, 1.30),
        (256, 0.38, 0.95),
        (1_024, 0.32, 0.73),
        (4_096, 0.26, 0.68),
        (65_536, 0.18, 0.65),
        (1_048_576, 0.15, 0.65),
    )
    # Multibyte scripts are denser per byte. The max ratio scales up by this times the continuation byte fraction.
    multibyte_allowance: float = 0.4
    chunk_bytes: int = 2_048
    max_bad_chunk_share: float = 0.3
    # Padding is dense if it exceeds both thresholds. It is filler if it also compresses below the min ratio for its
    # length and a few characters account for most of the text's punctuation. Source code uses a wider variety.
    max_padding_per_word: float = 0.3
    max_padding_share: float = 0.07
    filler_marks: int = 5
    filler_share: float = 0.9

    def band(
        self, n_bytes: np.ndarray | int, multibyte_fraction: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum acceptable compression ratios."""
        sizes, min_ratios, max_ratios = zip(*self.bands, strict=True)
        log_bytes, knots = np.log(n_bytes), np.log(sizes)
        allowance = 1 + self.multibyte_allowance * multibyte_fraction
        return (
            np.interp(log_bytes, knots, min_ratios),
            np.interp(log_bytes, knots, max_ratios) * allowance,
        )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's ``doc_id``, full-text quality metrics, ``kept`` flag and first rejection ``reason``, if any.

    ``base_failed`` flags texts with too few words or too many words in repeated n-grams. Rows are evaluated
    independently, so null IDs and duplicate rows are preserved. A null or empty text has no words and a null ratio,
    and is ``too_short``; very long texts use the last band. Values equal to a threshold pass. Other columns are
    ignored, and empty input gives empty output.
    """
    configure_arrow_batch_size(docs.sparkSession)
    return docs.select("doc_id", _build_report_column(rules).alias("report")).select(
        "doc_id", "report.*"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.filter(_build_report_column(rules)["kept"])


def _build_report_column(rules: QualityRules) -> Column:
    @F.arrow_udf(_REPORT_SCHEMA)
    def quality_report(texts: pa.Array) -> pa.Array:
        reports = [
            _assess_batch(texts[part].to_pylist(), rules)
            for part in slice_by_bytes(texts)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(reports)

    return quality_report(text_bytes())


def _assess_batch(texts: list[bytes], rules: QualityRules) -> pa.StructArray:
    words = Words.of(texts, SPACED_WORD_PATTERN)
    n_bytes = np.diff(words.byte_bounds)
    n_words = np.diff(words.bounds)
    n_continuations = count_per_segment(words.data & 0xC0 == 0x80, words.byte_bounds)
    n_repeat_words = _count_repeated_ngram_words(words, rules.repeat_window)

    compress = zstandard.ZstdCompressor(level=_ZSTD_LEVEL).compress
    divisor = np.maximum(n_bytes, 1)
    chunk_size = rules.chunk_bytes
    ratio = np.array([len(compress(text)) for text in texts]) / divisor
    min_ratio, max_ratio = rules.band(divisor, n_continuations / divisor)

    # Align the last chunk with the end of the text, so all chunks are the same size and every byte is covered.
    n_chunks = np.where(n_bytes > chunk_size, -(-n_bytes // chunk_size), 0)
    chunk_bounds = np.concatenate([[0], np.cumsum(n_chunks)])
    doc_indices = np.repeat(np.arange(len(texts)), n_chunks)
    offsets = np.minimum(
        (np.arange(len(doc_indices)) - chunk_bounds[doc_indices]) * chunk_size,
        n_bytes[doc_indices] - chunk_size,
    )
    chunks = [
        words.data[start : start + chunk_size]
        for start in words.byte_bounds[doc_indices] + offsets
    ]
    chunk_ratio = np.array([len(compress(data)) for data in chunks]) / chunk_size
    chunk_min_ratio, chunk_max_ratio = rules.band(
        chunk_size, (n_continuations / divisor)[doc_indices]
    )
    n_bad_chunks = count_per_segment(
        (chunk_ratio < chunk_min_ratio) | (chunk_ratio > chunk_max_ratio), chunk_bounds
    )

    failures = {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * n_repeat_words > rules.max_repeat_percent * n_words,
        "repetitive": ratio < min_ratio,
        "incompressible": ratio > max_ratio,
        "bad_chunks": n_bad_chunks > rules.max_bad_chunk_share * n_chunks,
        "filler": np.array(
            [
                _has_filler(*pair, rules, compress)
                for pair in zip(texts, n_words.tolist())
            ],
            bool,
        ),
    }
    reason = np.select(list(failures.values()), list(failures), "")
    report = {
        "n_words": n_words,
        "word_chars": n_bytes
        - n_continuations
        - count_per_segment(~words.in_word, words.byte_bounds),
        "n_symbols": n_bytes
        - np.array([len(text.translate(None, _SYMBOLS)) for text in texts], np.int64),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text) for text in texts], np.int64
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": failures["too_short"] | failures["repeated_words"],
        "kept": reason == "",
        "ratio": pa.array(ratio, mask=n_bytes == 0),
        "n_chunks": n_chunks,
        "n_bad_chunks": n_bad_chunks,
        "reason": pa.array(reason, mask=reason == ""),
    }
    return pa.record_batch(report).to_struct_array()


def _has_filler(
    text: bytes, n_words: int, rules: QualityRules, compress: Callable[[bytes], bytes]
) -> bool:
    punctuation = text.translate(None, _NON_PUNCTUATION_BYTES)
    n_allowed = rules.max_padding_per_word * n_words
    if len(punctuation) <= n_allowed:
        return False
    padding_tokens = [match[0] for match in _PADDING_PATTERN.finditer(text)]
    padding = b" ".join(padding_tokens)
    if len(padding_tokens) <= n_allowed or len(
        padding
    ) <= rules.max_padding_share * len(text):
        return False
    n_frequent = np.sort(np.bincount(np.frombuffer(punctuation, np.uint8)))[
        -rules.filler_marks :
    ].sum()
    min_ratio, _ = rules.band(len(padding), 0)
    return n_frequent > rules.filler_share * len(punctuation) and len(
        compress(padding)
    ) < min_ratio * len(padding)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_ngram_words(words: Words, ngram_size: int) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring at least twice in that text."""
    is_ngram_start = words.starts_window(ngram_size)
    ngram_keys = (
        words.owners() * len(is_ngram_start) + rank_suffixes(words.ids(), ngram_size)
    )[is_ngram_start]
    _, inverse, counts = np.unique(ngram_keys, return_inverse=True, return_counts=True)
    is_repeated = np.zeros_like(is_ngram_start)
    is_repeated[is_ngram_start] = counts[inverse] > 1
    return count_per_segment(
        window_coverage_mask(is_repeated, ngram_size), words.bounds
    )
