import random
import re
import string
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from ledgerwatch.llm import queries
from ledgerwatch.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_simhash_components,
)
from tests.llm.corpus import (
    FORCE_SHUFFLE_CONF,
    assert_extra_columns_preserved,
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    create_df_with_extra_columns,
)
from tests.support import configured


def reference_simhash(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^ \t-\r]+", lowered)
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_by_hamming_distance(fingerprints, max_distance=3):
    clusters = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(clusters, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return clusters


def reference_clusters(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    clusters = cluster_by_hamming_distance(fp for _, fp in fingerprints)
    rows_with_id = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in rows_with_id
                    if other_fp in clusters[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]


def test_job_matches_brute_force(spark, small_dir):
    expected = reference_clusters(
        read_stored_rows(small_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(queries.simhash_components(spark, small_dir)) == Counter(
        (doc_id, f"{fp:016x}", component) for doc_id, fp, component in expected
    )


def test_edge_cases_match_brute_force(spark):
    text = generate_text(1, 3000)
    rows = [
        *make_edge_case_documents(),
        (7, text),
        (3, f"{text} more"),
        (None, text.upper()),
        (1, "Two words"),
        (2, "a b c d"),
    ]
    actual = find_simhash_components(create_documents_df(spark, rows)).collect()
    assert Counter(
        (doc_id, fp % 2**64, component) for doc_id, fp, component in actual
    ) == Counter(reference_clusters(rows))


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_clustering_has_full_recall_with_skewed_buckets(spark, max_distance):
    rng = random.Random(max_distance)

    def flip_random_bits(value, n_bits, bits=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(bits, n_bits))

    centres = [rng.getrandbits(64) for _ in range(400)]
    fingerprints = {
        *centres,
        *(
            flip_random_bits(centre, rng.randint(1, max_distance + 1))
            for centre in centres
        ),
    }
    fingerprints |= {
        flip_random_bits(centres[0], rng.randint(1, 7), range(30, 64))
        for _ in range(150)
    }
    signed_fingerprints = [(fp + 2**63) % 2**64 - 2**63 for fp in fingerprints]
    fingerprints_df = create_df_with_extra_columns(
        spark, zip(signed_fingerprints), fingerprint=pa.int64()
    )
    expected = {
        fp: min(cluster)
        for fp, cluster in cluster_by_hamming_distance(
            signed_fingerprints, max_distance
        ).items()
        if len(cluster) > 1
    }
    assert (
        dict(
            cluster_fingerprints(fingerprints_df, max_distance, tile_side=16).collect()
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        *make_edge_case_documents(),
        *((doc_id, generate_text("copied", 40)) for doc_id in range(100, 20, -1)),
    ]
    with configured(spark, FORCE_SHUFFLE_CONF):
        deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows))
        assert to_multiset(deduplicated_df, "doc_id") == Counter(
            zip([21, 9000, 9003, 9004, 9010, 9011, 9011, None])
        )
        assert_extra_columns_preserved(deduplicated_df)


def test_empty_table(spark):
    assert find_simhash_components(create_documents_df(spark, [])).collect() == []
