"""Detect licenses with an exact set-similarity join between text blocks and license templates.

Tokens are word bigrams. A block matches a template when it contains at least a given fraction of the template's
tokens. Blocks are sliding windows of twice the maximum template length with 50% overlap, so a notice always fits
within one block regardless of line wrapping.

Tokens are ordered by corpus frequency. A matching block must contain one of the template's rarest tokens (prefix
filter), have enough tokens overall (length filter), and have enough after the first shared token (positional
filter). Only pairs that pass all three filters are intersected. Document text is read once and never shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.license_templates import PHRASES, TEMPLATES
from ledgerwatch.llm.staging import materialize_lookup, row_key, materialize
from ledgerwatch.llm.words import PLAIN_WORD_PATTERN, Words, slice_by_bytes, text_bytes
from ledgerwatch.session import create_small_table

MIN_CONTAINMENT = 0.8

LabeledTexts = Sequence[tuple[str, str]]

_MIN_STRIDE_WORDS = 64
_SCAN_SCHEMA = (
    "n_words bigint, phrases array<struct<word: bigint, label: string>>, "
    "blocks array<struct<first_word: bigint, tokens: array<int>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: LabeledTexts = TEMPLATES,
    phrases: LabeledTexts = PHRASES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Scan documents for license phrases and templates, returning one row per input row.

    The ``templates`` and ``phrases`` arguments are (label, text) pairs. Matching ignores case and punctuation.

    The output columns are ``doc_id``, ``n_words`` and the sorted arrays ``phrases`` and ``matches``. ``phrases``
    holds the 0-based ``word`` offset and ``label`` of each phrase occurrence. ``matches`` holds the ``first_word``,
    ``label`` and ``containment`` of each block-template pair that reaches ``min_containment``.

    Null or empty text yields zero words and two empty arrays. Rows with null or duplicate IDs are scanned
    independently, and there is no text length limit. All tied templates are returned. Other columns are ignored.
    Empty input returns an empty result.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("The containment must be above 0 and at most 1.")
    lexicon = _Lexicon.of(templates, phrases)
    features = docs.select(
        "doc_id",
        row_key().alias("row_key"),
        _extract_scan_features(lexicon).alias("reading"),
    )
    features = materialize(
        features.select("doc_id", "row_key", "reading.*"), "license-readings"
    )

    matches = _similarity_join(
        features.select("row_key", F.inline("blocks")), lexicon, min_containment
    )
    match = F.struct("first_word", "label", "containment")
    matches_by_row = matches.groupBy("row_key").agg(
        F.sort_array(F.collect_set(match)).alias("matches")
    )
    return features.join(
        materialize_lookup(matches_by_row, "license-matches", 64 * F.size("matches")),
        "row_key",
        "left",
    ).select(
        "doc_id",
        "n_words",
        "phrases",
        F.coalesce("matches", F.array()).alias("matches"),
    )


@dataclass(frozen=True)
class _Lexicon:
    """Integer-encoded templates and phrases. Out-of-vocabulary words get the ID ``len(spellings)``."""

    spellings: list[bytes]
    word_pairs: np.ndarray
    phrases: list[tuple[str, list[int]]]
    templates: list[tuple[str, list[int]]]
    stride: int

    @classmethod
    def of(cls, templates: LabeledTexts, phrases: LabeledTexts) -> "_Lexicon":
        words_by_text = {
            text: re.findall(PLAIN_WORD_PATTERN.encode(), text.encode().lower())
            for _, text in (*templates, *phrases)
        }
        if any(len(words_by_text[text]) < 2 for _, text in templates) or not all(
            words_by_text.values()
        ):
            raise ValueError("A template needs at least two words, and a phrase one.")
        vocab = sorted({word for words in words_by_text.values() for word in words})
        word_to_id = {word: i for i, word in enumerate(vocab)}
        ids_by_text = {
            text: np.array([word_to_id[word] for word in words])
            for text, words in words_by_text.items()
        }
        template_bigrams = [
            (label, np.unique(_encode_bigrams(ids_by_text[text], len(vocab))))
            for label, text in templates
        ]
        bigram_vocab = np.unique(
            np.concatenate(
                [np.empty(0, np.int64), *(codes for _, codes in template_bigrams)]
            )
        )
        return cls(
            vocab,
            bigram_vocab,
            [(label, ids_by_text[text].tolist()) for label, text in sorted(phrases)],
            [
                (label, np.searchsorted(bigram_vocab, codes).tolist())
                for label, codes in template_bigrams
            ],
            max(
                [
                    _MIN_STRIDE_WORDS,
                    *(len(words_by_text[text]) for _, text in templates),
                ]
            ),
        )


def _encode_bigrams(word_ids: np.ndarray, vocab_size: int) -> np.ndarray:
    return word_ids[:-1].astype(np.int64) * (vocab_size + 1) + word_ids[1:]


def _similarity_join(
    blocks: DataFrame, lexicon: _Lexicon, min_containment: float
) -> DataFrame:
    """Join blocks to the templates they contain. Collected and broadcast data is bounded by the template set size."""
    token_counts = dict(
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    ranks = np.argsort(
        np.argsort(
            [token_counts.get(token, 0) for token in range(len(lexicon.word_pairs))],
            kind="stable",
        )
    )
    prefix_index = create_small_table(
        blocks.sparkSession,
        _build_prefix_index(lexicon, ranks, min_containment),
        {
            "rank": "int",
            "template_place": "int",
            "label": "string",
            "template": "array<int>",
            "needed": "int",
        },
    )
    rank_lookup = F.expr(f"cast(array({', '.join(map(str, ranks))}) as array<int>)")
    return (
        blocks.withColumn(
            "tokens",
            F.sort_array(F.transform("tokens", lambda token: rank_lookup[token])),
        )
        .select("*", F.posexplode_outer("tokens").alias("place", "rank"))
        .join(F.broadcast(prefix_index), "rank")
        .filter("size(tokens) >= needed")
        .filter(
            "least(size(tokens) - place, size(template) - template_place) >= needed"
        )
        # Deduplicate candidate pairs by verifying each one only at its first shared token.
        .filter(
            "not arrays_overlap(slice(tokens, 1, place), slice(template, 1, template_place))"
        )
        .withColumn("overlap", F.size(F.array_intersect("tokens", "template")))
        .filter("overlap >= needed")
        .withColumn("containment", F.col("overlap") / F.size("template"))
    )


def _build_prefix_index(
    lexicon: _Lexicon, ranks: np.ndarray, min_containment: float
) -> Iterator[tuple]:
    """Yield index rows for each template's k + 1 rarest tokens, where a matching block may be missing at most k."""
    for label, tokens in lexicon.templates:
        template_ranks = sorted(ranks[tokens].tolist())
        min_overlap = ceil(Fraction(str(min_containment)) * len(template_ranks))
        for position, rank in enumerate(
            template_ranks[: len(template_ranks) - min_overlap + 1]
        ):
            yield rank, position, label, template_ranks, min_overlap


def _extract_scan_features(lexicon: _Lexicon) -> Column:
    """Return a struct column with each document's word count, phrase occurrences and token blocks.

    Blocks keep only tokens that occur in a template, since no other token can contribute to a match.
    """

    def process_batch(texts: list[bytes]) -> pa.StructArray:
        words = Words.of([text.lower() for text in texts], PLAIN_WORD_PATTERN)
        vocab_indices = pc.index_in(
            words.spellings(), pa.array(lexicon.spellings, pa.large_binary())
        )
        word_ids = vocab_indices.fill_null(len(lexicon.spellings)).to_numpy()
        columns = [
            np.diff(words.bounds),
            _find_phrase_positions(words, word_ids, lexicon),
            _blocks(words, word_ids, lexicon),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "phrases", "blocks"])

    @F.arrow_udf(_SCAN_SCHEMA)
    def extract_license_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                process_batch(texts[batch_slice].to_pylist())
                for batch_slice in slice_by_bytes(texts)
            ]
        )

    return extract_license_features(text_bytes())


def _find_phrase_positions(
    words: Words, word_ids: np.ndarray, lexicon: _Lexicon
) -> pa.ListArray:
    matches = []
    for label, phrase in lexicon.phrases:
        starts = np.flatnonzero(word_ids == phrase[0])
        starts = starts[
            starts + len(phrase)
            <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
        ]
        for offset, word_id in enumerate(phrase):
            starts = starts[word_ids[starts + offset] == word_id]
        matches += [(start, label) for start in starts.tolist()]
    matches.sort()
    starts = np.array([start for start, _ in matches], np.int64)
    return _group_by_document(
        words,
        starts,
        "word",
        "label",
        pa.array([label for _, label in matches], pa.string()),
    )


def _blocks(words: Words, word_ids: np.ndarray, lexicon: _Lexicon) -> pa.ListArray:
    bigram_codes = _encode_bigrams(word_ids, len(lexicon.spellings))
    positions = np.flatnonzero(
        np.isin(bigram_codes, lexicon.word_pairs) & words.starts_window(2)[:-1]
    )
    tokens = np.searchsorted(lexicon.word_pairs, bigram_codes[positions])
    n_tokens = max(len(lexicon.word_pairs), 1)
    doc_starts = words.bounds[np.searchsorted(words.bounds, positions, "right") - 1]

    # Each token falls in the first half of one block and the second half of the document's previous block, if any.
    current_block = positions - (positions - doc_starts) % lexicon.stride
    previous_block = np.maximum(current_block - lexicon.stride, doc_starts)
    block_starts, block_tokens = np.divmod(
        np.unique(np.stack([current_block, previous_block]) * n_tokens + tokens),
        n_tokens,
    )
    unique_starts, offsets = np.unique(block_starts, return_index=True)
    token_sets = pa.ListArray.from_arrays(
        np.append(offsets, len(block_tokens)), block_tokens.astype(np.int32)
    )
    return _group_by_document(words, unique_starts, "first_word", "tokens", token_sets)


def _group_by_document(
    words: Words,
    positions: np.ndarray,
    position_field: str,
    value_field: str,
    values: pa.Array,
) -> pa.ListArray:
    """Group ``values`` by document, converting ascending batch ``positions`` to document-relative word offsets."""
    relative_positions = (
        positions - words.bounds[np.searchsorted(words.bounds, positions, "right") - 1]
    )
    entries = pa.StructArray.from_arrays(
        [relative_positions, values], [position_field, value_field]
    )
    return pa.ListArray.from_arrays(np.searchsorted(positions, words.bounds), entries)
