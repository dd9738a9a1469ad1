"""Near-duplicate detection with SimHash, using the anchor points of a covering code to generate candidate pairs.

Two fingerprints within Hamming distance ``d`` are within ``d // 2`` in at least one of their halves. The anchors of a
half are the codewords of the perfect Hamming code on 31 of its bits, whose covering radius is 1. Each fingerprint is
a probe at its nearest anchor, and is replicated to every other anchor within the radius plus ``d // 2``. It therefore
reaches the nearest anchor of each of its neighbours, where probes are compared with all fingerprints in the bucket.

For a distance of 3 this gives at most 32 replicas per distinct fingerprint, over 2 ** 27 anchors. A code of radius 1
on the whole fingerprint would need about 10,000 replicas.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.linking import (
    EDGE_SCHEMA,
    find_connected_components,
    reduce_edges,
    tile_buckets,
)
from ledgerwatch.llm.staging import (
    with_row_key,
    materialize_lookup,
    row_key,
    materialize,
)
from ledgerwatch.llm.words import configure_arrow_batch_size, text_bytes

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_CODE_BITS = 31
_CHECK_BITS = 5
_COVERING_RADIUS = 1
_TILE_SIDE = 1_024
_HASHES_PER_VOTE = 1 << 15


def find_simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected when their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest id in the connected component. Null or empty text has fingerprint 0 and is matched like any other. Rows
    with a null id are matched too, but ``component_id`` is null only if all ids in the component are null. Duplicate
    rows get identical results. All shingles are used regardless of text length, and tied bits resolve to 0. Other
    columns are ignored, and empty input gives empty output.
    """
    clustered = _with_representatives(docs, shingle_words, max_distance)
    return clustered.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, even if duplicated. Preserves all columns."""
    duplicates = (
        _with_representatives(docs, shingle_words, max_distance)
        .groupBy(
            "row_key", (F.col("row_key") == F.col("leader.row_key")).alias("leads")
        )
        .count()
        .filter("not leads or count > 1")
    )
    duplicates = materialize_lookup(duplicates, "near-duplicates")
    rows = with_row_key(docs)
    deduplicated = rows.join(duplicates, "row_key", "left_anti")
    if duplicates.filter("leads").count():
        deduplicated = deduplicated.union(
            rows.join(
                duplicates.filter("leads"), "row_key", "left_semi"
            ).dropDuplicates(["row_key"])
        )
    return deduplicated.select("row.*")


def compute_fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text``: the bits set in the XXH64 of more than half of its lowercased shingles."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text_bytes())


def cluster_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_side: int = _TILE_SIDE,
) -> DataFrame:
    """Map each distinct ``fingerprint`` that has a neighbour to ``root``, the smallest one in its component."""

    def find_close_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for probe_list, candidate_list in zip(
                batch["probes"], batch["others"], strict=True
            ):
                probes = probe_list.values.to_numpy()
                candidates = candidate_list.values.to_numpy()
                distances = np.bitwise_count(
                    (probes[:, None] ^ candidates).view(np.uint64)
                )
                rows, columns = np.nonzero(distances <= max_distance)
                yield probes[rows], candidates[columns]

    tiles = tile_buckets(
        _replicate_to_anchors(distinct_fingerprints, max_distance // 2), tile_side
    )
    edges = tiles.mapInArrow(
        lambda batches: reduce_edges(find_close_pairs(batches)), EDGE_SCHEMA
    )
    return find_connected_components(edges).withColumnRenamed("node", "fingerprint")


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint and component representative. Only distinct fingerprints are clustered."""
    configure_arrow_batch_size(docs.sparkSession)
    fingerprints = docs.select(
        "doc_id",
        row_key().alias("row_key"),
        compute_fingerprint(shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "row_key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("leader")),
        "distinct-fingerprints",
    )

    roots = cluster_fingerprints(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    component_representatives = (
        distinct_fingerprints.join(roots, "fingerprint")
        .groupBy("root")
        .agg(F.min("leader").alias("first"))
    )
    clustered = roots.join(
        materialize_lookup(component_representatives, "component-leaders"), "root"
    )
    representatives = distinct_fingerprints.join(
        clustered, "fingerprint", "left"
    ).select("fingerprint", F.coalesce("first", "leader").alias("leader"))
    return fingerprints.join(
        materialize(representatives, "fingerprint-leaders"), "fingerprint"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _replicate_to_anchors(
    distinct_fingerprints: DataFrame, half_distance: int
) -> DataFrame:
    """Replicate each fingerprint to all anchors in range of either half, as a probe at each half's nearest anchor."""
    halves = distinct_fingerprints.select(
        "fingerprint", F.explode(F.array(F.lit(0), F.lit(32))).alias("shift")
    ).withColumn(
        "half",
        F.expr(f"shiftrightunsigned(fingerprint, shift) & {(1 << _CODE_BITS) - 1}"),
    )
    flip_masks_sql = ", ".join(
        f"array({', '.join(map(str, masks))})"
        for masks in _build_flip_masks(_COVERING_RADIUS + half_distance)
    )
    replicas = halves.withColumn(
        "flip", F.explode(F.expr(f"array({flip_masks_sql})")[_syndrome(F.col("half"))])
    )
    return replicas.select(
        F.expr(f"(half ^ flip) | shiftleft(bigint(shift), {_CODE_BITS})").alias(
            "bucket"
        ),
        F.col("fingerprint").alias("item"),
        (F.bit_count("flip") <= _COVERING_RADIUS).alias("is_probe"),
    )


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based positions of the set bits. Anchors have syndrome 0."""
    masks = [
        sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check_bit & 1)
        for check_bit in range(_CHECK_BITS)
    ]
    return sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * (1 << check_bit)
        for check_bit, mask in enumerate(masks)
    )


def _build_flip_masks(max_bits: int) -> list[list[int]]:
    """For each syndrome, list the masks of up to ``max_bits`` set bits that flip such a word into an anchor."""
    masks_by_syndrome = [[] for _ in range(1 << _CHECK_BITS)]
    for n_bits in range(max_bits + 1):
        for positions in combinations(range(1, _CODE_BITS + 1), n_bits):
            masks_by_syndrome[reduce(xor, positions, 0)].append(
                sum(1 << (position - 1) for position in positions)
            )
    return masks_by_syndrome
