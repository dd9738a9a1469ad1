"""Extract the main text of web pages by removing boilerplate repeated across each host's pages.

A suffix array is built over the concatenated token streams of a host's pages. Adjacent entries identify the n-grams
shared by distinct pages, and blocks covered by those n-grams are classified as boilerplate. The stream includes
tokens for each block's DOM path, so a sequence of short menu items also forms a long match.

Repetition alone misses some boilerplate: comments and one-off ads are unique, and a host may have only one page.
Blocks that the markup identifies as boilerplate are therefore dropped too. Conversely, not all repeated text is
boilerplate: an article is kept intact when another page copies or quotes it.
"""

from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ledgerwatch.llm.host_repeats import (
    PARTITION_KEYS,
    compute_host_stats,
    apply_with_host_stats,
)
from ledgerwatch.llm.html_blocks import Block, ContentZone, parse_blocks
from ledgerwatch.llm.html_runs import (
    Blocks,
    ExtractionSettings,
    HostStats,
    detect_boilerplate,
)
from ledgerwatch.llm.staging import materialize_lookup
from ledgerwatch.llm.words import count_per_segment, slice_by_bytes, text_bytes
from ledgerwatch.session import get_shuffle_partitions

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_BLOCKS_TYPE = pa.list_(
    pa.struct(
        zip(Block._fields, (pa.string(), pa.int64(), pa.int8(), pa.bool_(), pa.int32()))
    )
)


def extract_main_text(
    pages: DataFrame, settings: ExtractionSettings = ExtractionSettings()
) -> DataFrame:
    """Extract each page's main text, returning one row per input row.

    The output columns are ``page_id``, ``url``, ``text``, ``n_blocks``, ``n_repeated`` and ``n_kept``. ``text`` is
    the retained blocks in document order, separated by blank lines. ``n_repeated`` counts the blocks classified as
    boilerplate by repetition. Null, empty or boilerplate-only HTML yields empty text. Pages without a URL are grouped
    under one host. Pages with identical blocks, including duplicate rows, are counted once and get identical text.
    IDs may be null, and there is no page size limit. Other columns are ignored. Empty input returns an empty result.

    Repetition is counted across all pages of a host, regardless of its size. Pages are parsed once and their visible
    text is shuffled once. That text is cached in memory, and partitions that do not fit are reread from the shuffle.
    """
    partitioned_pages = _parse_and_partition_pages(pages, settings).persist(
        StorageLevel.MEMORY_ONLY
    )
    return apply_with_host_stats(
        partitioned_pages,
        compute_host_stats(partitioned_pages, settings),
        lambda partition, host_stats: _extract_partition_text(
            partition, host_stats, settings
        ),
        "page_id bigint, url string, text string, n_blocks bigint, n_repeated bigint, n_kept bigint",
    )


def _parse_and_partition_pages(
    pages: DataFrame, settings: ExtractionSettings
) -> DataFrame:
    """Parse pages into ``blocks`` with a content hash, ``version``, and partition by host.

    Large hosts are salted so that each group of pages fits in a single task.
    """
    host = F.lower(
        F.regexp_extract(
            F.coalesce(F.col("url").cast("string"), F.lit("")), _HOST_PATTERN, 1
        )
    )
    pages_with_host = pages.select(
        "page_id", F.col("url").cast("string"), host.alias("host"), text_bytes("html")
    )
    required_partitions = F.greatest(
        F.count("*") / settings.part_pages,
        F.sum(F.length("html")) / settings.part_bytes,
    )
    large_hosts = (
        pages_with_host.groupBy("host")
        .agg(F.ceil(required_partitions).alias("n_parts"))
        .where("n_parts > 1")
    )

    @F.arrow_udf(from_arrow_type(_BLOCKS_TYPE))
    def parse_visible_blocks(documents: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _parse_html_batch(documents[batch_slice].to_pylist())
                for batch_slice in slice_by_bytes(documents)
            ]
        )

    parsed_pages = pages_with_host.join(
        materialize_lookup(large_hosts, "large-hosts", F.octet_length("host")),
        "host",
        "left",
    ).select(
        "host",
        F.pmod(
            F.xxhash64("page_id", "url", "html"), F.coalesce("n_parts", F.lit(1))
        ).alias("part"),
        F.col("page_id").cast("bigint"),
        "url",
        parse_visible_blocks("html").alias("blocks"),
    )
    partitioned_pages = parsed_pages.repartition(
        get_shuffle_partitions(pages.sparkSession), *PARTITION_KEYS
    ).sortWithinPartitions(*PARTITION_KEYS)
    return partitioned_pages.withColumn("version", F.xxhash64("blocks"))


def _parse_html_batch(documents: Sequence[bytes]) -> pa.Array:
    return pa.array(
        [parse_blocks(html.decode(errors="replace")) for html in documents],
        _BLOCKS_TYPE,
    )


def _extract_partition_text(
    partition: pa.Table, host_stats: HostStats, settings: ExtractionSettings
) -> pa.Table:
    blocks = Blocks.of(partition)
    is_repeated = detect_boilerplate(blocks, host_stats, settings)
    in_body = blocks.in_body(host_stats)
    keep_mask = _restrict_to_article(
        blocks, ~is_repeated & (blocks.zone != ContentZone.FURNITURE)
    )
    texts = []
    for page in map(slice, blocks.bounds, blocks.bounds[1:]):
        if ContentZone.ARTICLE not in blocks.zone[page][keep_mask[page]]:
            content_masks = (
                blocks.is_title[page] & keep_mask[page],
                in_body[page] & keep_mask[page],
            )
            keep_mask[page] &= _infer_article_mask(
                *content_masks, blocks.shared_depth[page]
            )
        texts.append("\n\n".join(compress(blocks.texts[page], keep_mask[page])))
    return pa.table(
        {
            "page_id": partition["page_id"],
            "url": partition["url"],
            "text": pa.array(texts, pa.string()),
            "n_blocks": np.diff(blocks.bounds),
            "n_repeated": count_per_segment(is_repeated, blocks.bounds),
            "n_kept": count_per_segment(keep_mask, blocks.bounds),
        }
    )


def _restrict_to_article(blocks: Blocks, keep_mask: np.ndarray) -> np.ndarray:
    """Restrict each page's mask to its main element, then to its article.

    Each step applies only if that zone contains a title or at least a quarter of the remaining text.
    """
    text_lengths = np.array([len(text) for text in blocks.texts], np.int64)
    for zone in (ContentZone.MAIN, ContentZone.ARTICLE):
        in_zone = keep_mask & (blocks.zone >= zone)
        has_title = blocks.page_total(in_zone & blocks.is_title) > 0
        should_restrict = has_title | (
            4 * blocks.page_total(text_lengths * in_zone)
            >= blocks.page_total(text_lengths * keep_mask)
        )
        keep_mask = in_zone | (
            keep_mask
            & (
                ~should_restrict
                | (blocks.is_title & ~has_title & (blocks.zone >= ContentZone.MAIN))
            )
        )
    return keep_mask


def _infer_article_mask(
    is_title: np.ndarray, in_body: np.ndarray, shared_depth: np.ndarray
) -> np.ndarray | bool:
    """Select the blocks under the lowest common ancestor of the title and body, for pages without article markup.

    Returns True, keeping every block, if either the title or the body is missing.
    """
    if not (is_title.any() and (in_body & ~is_title).any()):
        return True
    first, *_, last = np.flatnonzero(is_title | in_body)
    subtree_ids = np.cumsum(shared_depth < shared_depth[first + 1 : last + 1].min())
    return subtree_ids == subtree_ids[first]
