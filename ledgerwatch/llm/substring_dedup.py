"""Passage-level deduplication across documents, using MinHash LSH banding on paragraphs.

Identical paragraphs are deduplicated first. Those that collide in a band are verified by exact Jaccard similarity,
and each connected component is kept only in its earliest document. A floating paragraph that also occurs in an
earlier document is verified word for word, then extended to the full passage that the two documents share.

Hashes are shuffled for all paragraphs, but text is shuffled only for those that collide and for the final rewrite.
"""

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ledgerwatch.llm.linking import (
    EDGE_SCHEMA,
    find_connected_components,
    reduce_edges,
    tile_buckets,
)
from ledgerwatch.llm.paragraphs import ParagraphSettings, split_paragraphs
from ledgerwatch.llm.staging import materialize_lookup, materialize
from ledgerwatch.llm.words import SPACED_WORD_PATTERN, extract_lowercase_words

_TILE_SIDE = 256
_ORDINARY_BYTES = 4_096
_REWRITE_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "removed": pa.list_(
            pa.struct({"start": pa.int32(), "end": pa.int32(), "source_id": pa.int64()})
        ),
    }
)


def remove_repeated_passages(
    docs: DataFrame, settings: ParagraphSettings = ParagraphSettings()
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller id, keeping all rows and columns.

    ``removed`` lists the removed spans as word offsets into the original text, from ``start`` to ``end`` (exclusive),
    each with the ``source_id`` of an earlier document containing the passage. It replaces any column of that name.

    Text with nothing to remove, including null and empty text, is returned unchanged. Repetition within a document is
    kept. Duplicate rows count as one document and get identical results. Rows with a null id, and different texts that
    share an id, are ambiguous as sources: they are left unchanged and cause no removals. Empty input gives empty output.
    """
    texts = _drop_ambiguous_ids(docs)
    paragraphs = materialize(split_paragraphs(texts, settings), "paragraphs")
    lines = paragraphs.where("bands is not null")
    first_occurrence = F.min(F.struct("doc_id", "start", "end", "bands")).alias("first")
    distinct_lines = materialize(
        lines.groupBy("content").agg(first_occurrence).select("content", "first.*"),
        "distinct-paragraphs",
    )
    members = materialize(
        _with_representatives(
            distinct_lines.select("content", F.explode("bands").alias("bucket"))
        ),
        "collisions",
    )
    runs = materialize(
        _find_duplicate_runs(paragraphs.where("bands is null"), settings), "pasted-runs"
    )

    # Fetch all excerpts needed for verification in one pass over the texts: colliding lines and the sources of runs.
    sources = runs.select("source.*").distinct()
    required_spans = (
        distinct_lines.drop("bands")
        .join(members, "content", "left_semi")
        .unionByName(sources, allowMissingColumns=True)
    )
    excerpts = materialize(_with_excerpts(required_spans, texts), "excerpts")
    line_excerpts = excerpts.where("content is not null").select("content", "excerpt")
    source_excerpts = excerpts.where("content is null").select(
        F.struct(*sources.columns).alias("source"), "excerpt"
    )

    near_duplicates = _find_duplicate_lines(
        lines,
        distinct_lines,
        find_connected_components(
            _build_similarity_edges(members, line_excerpts, settings)
        ),
    )
    passages = runs.join(source_excerpts, "source").withColumn(
        "source_id", F.col("source.doc_id")
    )
    removal_span = F.struct("start", "end", "source_id", "n_before", "excerpt")
    removals = (
        passages.unionByName(near_duplicates, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.collect_set(removal_span).alias("cuts"),
            F.sum(F.expr("64 + coalesce(octet_length(excerpt), 0)")).alias("size"),
        )
    )

    rows = docs.select("doc_id", F.struct("*").alias("row"))
    rows = rows.join(
        materialize_lookup(removals, "cuts", F.col("size")), "doc_id", "left"
    )
    rewritten = (
        F.col("row")
        .withField("text", F.coalesce(F.col("rewrite.text").cast("string"), "row.text"))
        .withField("removed", F.coalesce("rewrite.removed", F.array()))
    )
    return (
        rows.select("row", _build_rewrite_column().alias("rewrite"))
        .select(rewritten.alias("row"))
        .select("row.*")
    )


def _drop_ambiguous_ids(docs: DataFrame) -> DataFrame:
    """Drop documents whose id is null or maps to several different texts. Text is compared only for duplicate ids."""
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").where(
        "doc_id is not null"
    )
    duplicate_ids = materialize_lookup(
        texts.groupBy("doc_id").count().where("count > 1"), "repeated-ids"
    )
    if duplicate_ids.count() == 0:
        return texts
    texts_differ = (F.min(F.xxhash64("text")) != F.max(F.xxhash64("text"))).alias(
        "differ"
    )
    ambiguous_ids = (
        texts.join(duplicate_ids, "doc_id")
        .groupBy("doc_id")
        .agg(texts_differ)
        .where("differ")
    )
    return texts.join(
        materialize_lookup(ambiguous_ids, "ambiguous-ids"), "doc_id", "left_anti"
    )


def _find_duplicate_lines(
    lines: DataFrame, distinct_lines: DataFrame, roots: DataFrame
) -> DataFrame:
    """Find lines whose component also occurs in an earlier document. ``source_id`` is the earliest such document."""
    roots = roots.withColumnRenamed("node", "content")
    component_sources = (
        distinct_lines.join(roots, "content")
        .groupBy("root")
        .agg(F.min("doc_id").alias("source_id"))
    )
    clustered = roots.join(
        materialize_lookup(component_sources, "component-sources"), "root"
    )
    line_sources = distinct_lines.join(clustered, "content", "left").select(
        "content", F.coalesce("source_id", "doc_id").alias("source_id")
    )
    duplicates = lines.join(
        materialize(line_sources, "paragraph-sources"), "content"
    ).where("doc_id > source_id")
    return duplicates.select("doc_id", "start", "end", "source_id")


def _with_representatives(keys: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, each with its bucket's representative as ``leader``."""
    buckets = keys.groupBy("bucket").agg(
        F.min("content").alias("leader"), F.count("*").alias("n_members")
    )
    return keys.join(
        materialize_lookup(buckets.where("n_members > 1"), "band-buckets"), "bucket"
    )


def _build_similarity_edges(
    members: DataFrame, excerpts: DataFrame, settings: ParagraphSettings
) -> DataFrame:
    """Build verified edges connecting all similar paragraphs in each bucket, avoiding an all-pairs comparison.

    Each member is first compared with the bucket's representative, which resolves a bucket of near-duplicates in one
    pass. Unmatched members may still be similar to another member, so they are then compared with all others in tiles.
    """
    items = excerpts.select("content", F.struct("content", "excerpt").alias("item"))
    non_representatives = members.where("content != leader")
    representative_pairs = (
        non_representatives.select("content", "leader")
        .distinct()
        .join(items.select("content", F.array("item").alias("probes")), "content")
        .join(
            items.select(
                F.col("content").alias("leader"), F.array("item").alias("others")
            ),
            "leader",
        )
    )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(
                list(_find_similar_pairs(batch, settings)), ["node", "parent"]
            )
            for batch in batches
        )

    def emit_reduced_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return reduce_edges(_find_similar_pairs(batch, settings) for batch in batches)

    representative_edges = materialize(
        representative_pairs.select("probes", "others").mapInArrow(
            emit_edges, EDGE_SCHEMA
        ),
        "leader-links",
    )
    matches_representative = (F.col("content") == F.col("node")) & (
        F.col("leader") == F.col("parent")
    )
    remaining = non_representatives.where("n_members > 2").join(
        representative_edges, matches_representative, "left"
    )
    remaining = materialize(
        remaining.select("bucket", "content", F.isnull("node").alias("is_probe")),
        "followers",
    )
    remaining = remaining.join(
        materialize_lookup(
            remaining.where("is_probe").select("bucket").distinct(), "mixed-buckets"
        ),
        "bucket",
    )
    candidates = _filter_by_shared_shingles(
        excerpts.join(remaining, "content", "left_semi"), settings
    )
    remaining = materialize(
        remaining.join(candidates, "content"), "unsettled-paragraphs"
    )
    weight = F.ceil(F.octet_length("item.excerpt") / _ORDINARY_BYTES)
    return representative_edges.union(
        tile_buckets(remaining.join(items, "content"), _TILE_SIDE, weight).mapInArrow(
            emit_reduced_edges, EDGE_SCHEMA
        )
    )


def _filter_by_shared_shingles(
    excerpts: DataFrame, settings: ParagraphSettings
) -> DataFrame:
    """Drop paragraphs that share too few shingles with the others to reach the Jaccard threshold.

    A widely quoted passage fills a bucket with otherwise dissimilar paragraphs. This upper bound on similarity
    prunes them in linear time, with no false negatives.
    """
    starts = F.sequence(F.lit(1), F.size("words") - settings.shingle_words + 1)
    shingles = F.transform(
        starts,
        lambda start: F.xxhash64(F.slice("words", start, settings.shingle_words)),
    )
    paragraph_shingles = (
        excerpts.select("content", F.split("excerpt", " ").alias("words"))
        .select("content", F.array_distinct(shingles).alias("shingles"))
        .select(
            "content",
            F.size("shingles").alias("n_shingles"),
            F.explode_outer("shingles").alias("shingle"),
        )
    )
    below_threshold = (
        paragraph_shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("n"),
            F.min("content").alias("content"),
            F.min("n_shingles").alias("n_shingles"),
        )
        .where("n = 1")
        .groupBy("content", "n_shingles")
        .count()
        .where(
            (F.col("n_shingles") - F.col("count")) / F.col("n_shingles")
            < settings.min_jaccard
        )
    )
    return excerpts.select("content").join(below_threshold, "content", "left_anti")


def _find_similar_pairs(
    tiles: pa.RecordBatch, settings: ParagraphSettings
) -> np.ndarray:
    """Return similar (probe, candidate) content hashes as a 2 x N array, skipping pairs already connected in a tile."""

    def build_shingle_sets(items: pa.ListScalar) -> list[tuple[int, set[str]]]:
        tokenized = (
            (item["content"], item["excerpt"].split(" ")) for item in items.as_py()
        )
        offsets = range(settings.shingle_words)
        return [
            (content, set(map(" ".join, zip(*(words[offset:] for offset in offsets)))))
            for content, words in tokenized
        ]

    edges = []
    for probe_list, candidate_list in zip(
        tiles["probes"], tiles["others"], strict=True
    ):
        probes, candidates = build_shingle_sets(probe_list), build_shingle_sets(
            candidate_list
        )
        components = {content: {content} for content, _ in (*probes, *candidates)}
        for probe, probe_shingles in probes:
            for candidate, candidate_shingles in candidates:
                if components[probe] is not components[candidate]:
                    n_shared = len(probe_shingles & candidate_shingles)
                    if (
                        n_shared
                        / (len(probe_shingles) + len(candidate_shingles) - n_shared)
                        >= settings.min_jaccard
                    ):
                        edges.append((probe, candidate))
                        merged = components[probe] | components[candidate]
                        components.update(dict.fromkeys(merged, merged))
    return np.array(edges, np.int64).reshape(-1, 2).T


def _find_duplicate_runs(
    floating_paragraphs: DataFrame, settings: ParagraphSettings
) -> DataFrame:
    """Find runs of floating paragraphs that occur in an earlier document. ``source`` spans are padded on both sides."""
    doc_id_ranges = floating_paragraphs.groupBy("content").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    shared = floating_paragraphs.join(
        materialize_lookup(
            doc_id_ranges.where("last_id > source_id"), "shared-windows"
        ),
        "content",
    )
    shared = materialize(
        shared.select("content", "doc_id", "start", "end", "source_id"), "window-places"
    )
    source_offsets = (
        shared.where("doc_id = source_id")
        .groupBy("content")
        .agg(F.min("start").alias("origin"))
    )
    duplicates = shared.where("doc_id > source_id").join(
        materialize(source_offsets, "window-origins"), "content"
    )

    alignment_window = Window.partitionBy("doc_id", "source_id", "shift").orderBy(
        "start"
    )
    is_run_start = F.coalesce(
        F.col("start") > F.lag("end").over(alignment_window), F.lit(True)
    )
    source = F.struct(
        F.col("source_id").alias("doc_id"),
        F.expr("start + shift - n_before").alias("start"),
        (F.col("end") + F.col("shift") + settings.margin).alias("end"),
    )
    return (
        duplicates.withColumn("shift", F.col("origin") - F.col("start"))
        .withColumn("run", F.count_if(is_run_start).over(alignment_window))
        .groupBy("doc_id", "source_id", "shift", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn(
            "n_before", F.least(F.col("start") + F.col("shift"), F.lit(settings.margin))
        )
        .select("doc_id", "start", "end", "n_before", source.alias("source"))
    )


def _with_excerpts(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``excerpt``, the lowercased words of ``doc_id`` in ``[start, end)``. Each document is split only once."""
    span = F.struct(*(name for name in spans.columns if name != "doc_id"))
    spans_by_doc = spans.groupBy("doc_id").agg(F.collect_list(span).alias("spans"))
    return (
        texts.join(
            materialize_lookup(spans_by_doc, "wanted-excerpts", 40 * F.size("spans")),
            "doc_id",
        )
        .select(
            "doc_id",
            "spans",
            extract_lowercase_words(SPACED_WORD_PATTERN).alias("words"),
        )
        .select("doc_id", "words", F.inline("spans"))
        .select(
            *spans.columns,
            F.expr("array_join(slice(words, start + 1, end - start), ' ')").alias(
                "excerpt"
            ),
        )
        .distinct()
    )


def _build_rewrite_column() -> Column:
    """Build a struct of the rewritten text and its removed spans. Text with nothing to remove is not sent to Python."""

    @F.arrow_udf(from_arrow_type(_REWRITE_TYPE))
    def rewrite_texts(texts: pa.Array, removals: pa.Array) -> pa.Array:
        pairs = (
            (text.as_py(), spans.as_py())
            for text, spans in zip(texts, removals, strict=True)
        )
        return pa.array(
            [_remove_spans(text, spans) if spans else None for text, spans in pairs],
            _REWRITE_TYPE,
        )

    return rewrite_texts(
        F.when(F.col("cuts").isNotNull(), F.col("row.text").cast("binary")), "cuts"
    )


def _remove_spans(
    text: bytes, candidates: Sequence[Mapping]
) -> tuple[bytes, list[tuple[int, int, int]]]:
    words = text.lower().split()
    removed = []
    for start, end, source_id in sorted(
        span
        for candidate in candidates
        for span in _verify_and_extend_span(candidate, words)
    ):
        if removed and start <= removed[-1][1]:
            start, previous_end, source_id = removed.pop()
            end = max(end, previous_end)
        removed.append((start, end, source_id))

    # Parts alternate between whitespace and words. Keep one of the two separators around a span, preferring newlines.
    parts = re.split(rb"(\S+)", text)
    for start, end, _ in reversed(removed):
        is_interior = start > 0 and end < len(words)
        separator = (
            max(parts[2 * start], parts[2 * end], key=lambda space: space.count(b"\n"))
            if is_interior
            else b""
        )
        parts[2 * start : 2 * end + 1] = [separator]
    return b"".join(parts), removed


def _verify_and_extend_span(
    span: Mapping, words: Sequence[bytes]
) -> Iterator[tuple[int, int, int]]:
    """Yield the span to remove. A duplicate run must equal its source, and is extended while the two texts match."""
    start, end = span["start"], span["end"]
    if span["excerpt"] is not None:
        source = span["excerpt"].encode().split()
        shift = span["n_before"] - start
        if words[start:end] != source[start + shift : end + shift]:
            return
        while (
            min(start, start + shift) > 0
            and words[start - 1] == source[start + shift - 1]
        ):
            start -= 1
        while (
            end < min(len(words), len(source) - shift)
            and words[end] == source[end + shift]
        ):
            end += 1
    yield start, end, span["source_id"]
