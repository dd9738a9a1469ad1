"""Find repeated token n-grams (runs) in a host partition and classify its blocks using host-level statistics.

A slot is a DOM path shared across pages. The body is the slot that contains a host's articles, and text there is
boilerplate only if it appears sitewide. Text outside the body is boilerplate if even one other page has it in the
same slot, provided that the slot consists mostly of repeated text.
"""

from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerwatch.llm.hashing import mix_bits, hash_windows, hash_words
from ledgerwatch.llm.html_blocks import ContentZone
from ledgerwatch.llm.words import (
    SPACED_WORD_PATTERN,
    Words,
    count_per_segment,
    window_coverage_mask,
    rank_suffixes,
)

_SLOTS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("slot", "content", "size"), pa.int64()))
)


@dataclass(frozen=True)
class ExtractionSettings:
    """Thresholds for classifying repeated text as boilerplate."""

    # The n-gram size in word and markup tokens, and the minimum fraction of a block that repeated n-grams must cover.
    run_tokens: int = 5
    block_coverage: float = 0.7
    # Minimum fraction of repeated n-grams for a slot to count as part of the template.
    slot_coverage: float = 0.5
    # Minimum fraction and number of pages on which text in the body slot must appear.
    sitewide_share: float = 0.6
    sitewide_pages: int = 3
    # Minimum number of pages for text inside an element marked up as the article.
    marked_pages: int = 5
    # A marked-up article is treated as a duplicate and kept intact if common n-grams cover this fraction of it.
    copy_coverage: float = 0.9
    # Target partition size for splitting large hosts. This bounds task memory without affecting results.
    part_pages: int = 256
    part_bytes: int = 4 << 20

    @property
    def common_share(self) -> float:
        """Minimum fraction of a host's pages for an n-gram to count as common. At least two pages are also required."""
        return self.sitewide_share / 2


class HostStats(NamedTuple):
    """Host-level statistics passed to each partition. Each field is an integer array that is empty until computed."""

    n_versions: np.ndarray
    counted_elsewhere: np.ndarray
    body_slot: np.ndarray
    usual_slots: np.ndarray
    template_slots: np.ndarray
    candidate_runs: np.ndarray
    shared_runs: np.ndarray
    common_runs: np.ndarray
    sitewide_runs: np.ndarray
    marked_runs: np.ndarray


@dataclass(frozen=True)
class Blocks:
    """A partition's blocks in columnar form. ``page`` is the source row index; duplicate pages share a ``version``."""

    texts: list[str]
    bounds: np.ndarray
    page: np.ndarray
    version: np.ndarray
    slot: np.ndarray
    zone: np.ndarray
    is_title: np.ndarray
    shared_depth: np.ndarray

    @classmethod
    def of(cls, partition: pa.Table) -> "Blocks":
        """Flatten the partition's ``blocks`` column."""
        pages = partition["blocks"].combine_chunks()
        texts, *metadata = pages.flatten().flatten()
        block_counts = pages.value_lengths().to_numpy()
        bounds = np.concatenate([[0], np.cumsum(block_counts)])
        page_indices = np.repeat(np.arange(len(pages)), block_counts)
        metadata = (column.to_numpy(zero_copy_only=False) for column in metadata)
        return cls(
            texts.to_pylist(),
            bounds,
            page_indices,
            partition["version"].to_numpy()[page_indices],
            *metadata,
        )

    def page_total(self, values: np.ndarray) -> np.ndarray:
        """Return, for each block, the sum of ``values`` over its page."""
        return np.bincount(self.page, values)[self.page]

    def in_body(self, facts: HostStats) -> np.ndarray:
        """Return a mask of the blocks in the host's article body slot."""
        return _is_in(self.slot, facts.body_slot)

    def counted_as(self, facts: HostStats) -> np.ndarray:
        """Return each block's 1-based version ID, or 0 if that version is counted in another partition."""
        return (np.unique(self.version, return_inverse=True)[1] + 1) * ~_is_in(
            self.version, facts.counted_elsewhere
        )


@dataclass(frozen=True)
class _Stream:
    """The concatenated token stream of a partition.

    For each token, ``block`` is its block index and ``run`` is the hash of the n-gram starting there. The hash is
    valid only where ``whole`` is true, meaning that the n-gram fits within the page.
    """

    tokens: Words
    block: np.ndarray
    whole: np.ndarray
    run: np.ndarray
    run_in_slot: np.ndarray

    @classmethod
    def of(cls, blocks: Blocks, ngram_size: int) -> "_Stream":
        tagged_texts = [
            f"<{slot}> {text} </{slot}>".encode()
            for slot, text in zip(blocks.slot.tolist(), blocks.texts)
        ]
        tokens = Words.of(tagged_texts, SPACED_WORD_PATTERN)
        block_indices = tokens.owners()
        page_ends = tokens.bounds[blocks.bounds[1:]][blocks.page]
        fits_in_page = (
            np.arange(len(block_indices)) + ngram_size <= page_ends[block_indices]
        )
        ngram_hashes = hash_windows(
            np.pad(hash_words(tokens), (0, ngram_size - 1)), ngram_size
        )
        slot_ngram_hashes = mix_bits(
            ngram_hashes + blocks.slot.view(np.uint64)[block_indices]
        )
        return cls(
            tokens,
            block_indices,
            fits_in_page,
            ngram_hashes.view(np.int64),
            slot_ngram_hashes.view(np.int64),
        )


def outlines(blocks: Blocks) -> dict[str, pa.Array]:
    """Return the text hash and length per slot for each distinct ``version``, excluding boilerplate and titles."""
    slots_by_version = {}
    for start, end in zip(blocks.bounds, blocks.bounds[1:]):
        if start < end and blocks.version[start] not in slots_by_version:
            texts_by_slot = defaultdict(list)
            for block_index in start + np.flatnonzero(
                blocks.zone[start:end] != ContentZone.FURNITURE
            ):
                texts_by_slot[blocks.slot[block_index]].append(
                    "" if blocks.is_title[block_index] else blocks.texts[block_index]
                )
            slots_by_version[blocks.version[start]] = [
                (
                    slot,
                    xxhash.xxh3_64_intdigest("\n".join(texts).encode()) >> 1,
                    sum(map(len, texts)),
                )
                for slot, texts in texts_by_slot.items()
            ]
    return {
        "version": pa.array(list(slots_by_version), pa.int64()),
        "slots": pa.array(list(slots_by_version.values()), _SLOTS_TYPE),
    }


def frequent_runs(
    blocks: Blocks, facts: HostStats, settings: ExtractionSettings
) -> dict[str, np.ndarray]:
    """Return n-grams whose local page count exceeds half this partition's share of the common n-gram threshold.

    Any longer repeat is a chain of overlapping n-grams, so suffixes only need sorting by their first n tokens.
    """
    stream = _Stream.of(blocks, settings.run_tokens)
    version_ids = blocks.counted_as(facts)
    starts = np.flatnonzero(stream.whole)
    ranks = rank_suffixes(stream.tokens.ids(), settings.run_tokens)[starts]
    starts, n_pages = _group_suffixes_by_rank(
        starts, ranks, version_ids[stream.block[starts]]
    )

    n_versions = facts.n_versions.max(initial=1)
    partition_fraction = np.count_nonzero(np.unique(version_ids)) / n_versions
    is_frequent = (
        n_pages > max(2, settings.common_share * n_versions) * partition_fraction / 2
    )
    return {"run": stream.run[starts[is_frequent]], "n_pages": n_pages[is_frequent]}


def run_counts(
    blocks: Blocks, facts: HostStats, settings: ExtractionSettings
) -> dict[str, np.ndarray | pa.Array]:
    """Count this partition's pages for each candidate n-gram and each n-gram outside the body (``aside``).

    ``slot`` is null except for ``aside`` n-grams that start and end in the same slot.
    """
    ngram_size = settings.run_tokens
    stream = _Stream.of(blocks, ngram_size)
    version_ids = blocks.counted_as(facts)

    def count_pages(
        ngram_hashes: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(mask & stream.whole)
        return _group_suffixes_by_rank(
            starts,
            np.unique(ngram_hashes[starts], return_inverse=True)[1],
            version_ids[stream.block[starts]],
        )

    is_aside_block = (
        ~blocks.in_body(facts)
        & (blocks.zone != ContentZone.FURNITURE)
        & ~_is_marked_title(blocks)
    )
    overlaps_aside = window_coverage_mask(
        is_aside_block[stream.block][::-1], ngram_size
    )[::-1]
    counts = count_pages(
        stream.run, _is_in(stream.run, facts.candidate_runs)
    ), count_pages(stream.run_in_slot, overlaps_aside)
    starts, n_pages = np.hstack(counts)
    is_aside_ngram = np.arange(len(starts)) >= len(counts[0][0])
    first_slot = blocks.slot[stream.block[starts]]
    last_slot = blocks.slot[stream.block[starts + ngram_size - 1]]
    return {
        "run": np.where(is_aside_ngram, stream.run_in_slot[starts], stream.run[starts]),
        "n_pages": n_pages,
        "aside": is_aside_ngram,
        "slot": pa.array(first_slot, mask=~is_aside_ngram | (first_slot != last_slot)),
    }


def detect_boilerplate(
    blocks: Blocks, facts: HostStats, settings: ExtractionSettings
) -> np.ndarray:
    """Return a mask of the blocks that come from the host's page template."""
    stream = _Stream.of(blocks, settings.run_tokens)

    def count_covered_tokens(
        ngram_hashes: np.ndarray, repeated_hashes: np.ndarray
    ) -> np.ndarray:
        is_covered = window_coverage_mask(
            stream.whole & _is_in(ngram_hashes, repeated_hashes), settings.run_tokens
        )
        return count_per_segment(is_covered, stream.tokens.bounds)

    n_tokens = np.diff(stream.tokens.bounds)
    in_main_zone = blocks.zone >= ContentZone.MAIN
    in_body = blocks.in_body(facts)
    n_sitewide = np.where(
        in_main_zone,
        count_covered_tokens(stream.run, facts.marked_runs),
        count_covered_tokens(stream.run, facts.sitewide_runs),
    )
    in_template = (
        ~in_body
        & _is_in(blocks.slot, facts.template_slots)
        & (blocks.zone != ContentZone.FURNITURE)
    )
    in_template &= ~in_main_zone | _is_in(blocks.slot, facts.usual_slots)
    n_shared = count_covered_tokens(stream.run_in_slot, facts.shared_runs) * in_template

    n_common = blocks.page_total(
        count_covered_tokens(stream.run, facts.common_runs) * in_body
    )
    is_duplicate = n_common >= settings.copy_coverage * blocks.page_total(
        n_tokens * in_body
    )
    is_protected = _is_marked_title(blocks) | (in_main_zone & in_body & is_duplicate)
    return (
        np.maximum(n_shared, n_sitewide) >= settings.block_coverage * n_tokens
    ) & ~is_protected


def _group_suffixes_by_rank(
    starts: np.ndarray, ranks: np.ndarray, version_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start offset and the distinct page count for each suffix rank. Version ID 0 is not counted."""
    suffix_array = np.argsort(ranks * (version_ids.max(initial=0) + 1) + version_ids)
    ranks = ranks[suffix_array]
    version_ids = version_ids[suffix_array]
    is_new_ngram = np.diff(ranks, prepend=-1) != 0
    is_new_page = (is_new_ngram | (np.diff(version_ids, prepend=-1) != 0)) & (
        version_ids > 0
    )
    return starts[suffix_array[is_new_ngram]], count_per_segment(
        is_new_page, np.append(np.flatnonzero(is_new_ngram), len(ranks))
    )


def _is_marked_title(blocks: Blocks) -> np.ndarray:
    return blocks.is_title & (blocks.zone >= ContentZone.MAIN)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set, pa.int64())).to_numpy(
        zero_copy_only=False
    )
