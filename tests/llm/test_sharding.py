import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import queries
from ledgerwatch.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.corpus import (
    FORCE_SHUFFLE_CONF,
    assert_extra_columns_preserved,
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    read_stored_rows,
)
from tests.support import configured


@pytest.mark.parametrize("size", [1, 2, 5, 31, 1024, 10_101])
def test_permutation_is_bijective_and_invertible(spark, size):
    permutation = Permutation(size, seed=7)
    permuted_df = spark.range(size).withColumn("to", permutation.apply(F.col("id")))
    rows = permuted_df.withColumn("back", permutation.invert(F.col("to"))).collect()
    assert (
        sorted(row.to for row in rows)
        == [row.back for row in rows]
        == list(range(size))
    )


def test_permutations_are_uncorrelated_within_and_across_seeds(spark):
    permutations_df = spark.range(20_000).select(
        "id", *(Permutation(20_000, seed).apply(F.col("id")) for seed in (1, 2))
    )
    columns = np.array(permutations_df.collect()).T
    correlations = np.corrcoef([*columns, np.roll(columns[1], 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.03


def test_permutation_scales_to_a_trillion_rows(spark):
    permutation = Permutation(10**12 + 7, seed=1)
    permuted_df = spark.range(10**12, 10**12 + 7).withColumn(
        "to", permutation.apply(F.col("id"))
    )
    assert all(
        row.id == row.back
        for row in permuted_df.withColumn(
            "back", permutation.invert(F.col("to"))
        ).collect()
    )


def test_job_assigns_rows_to_eight_balanced_shards(spark, small_dir):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    result_df = queries.shard_assignment(spark, small_dir)
    expected = Counter(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in rows
    )
    assert (
        to_multiset(result_df, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert to_multiset(result_df, "slot", "shard") == Counter(
        divmod(position, 8) for position in range(len(rows))
    )


def test_edge_case_shard_assignment_is_independent_of_partitioning(spark):
    rows = [*make_edge_case_documents(), *[(5, "same")] * 30]
    first_df = assign_shards(
        create_documents_df(spark, rows).withColumn("slot", F.lit("old")), 3
    )
    assert to_multiset(first_df, "slot", "shard") == Counter(
        divmod(position, 3) for position in range(len(rows))
    )
    assert_extra_columns_preserved(first_df)
    with configured(spark, FORCE_SHUFFLE_CONF):
        second_df = assign_shards(
            create_documents_df(spark, reversed(rows))
            .withColumn("slot", F.lit("old"))
            .repartition(5),
            3,
        )
    assert to_multiset(first_df, "doc_id", "text", "shard", "slot") == to_multiset(
        second_df, "doc_id", "text", "shard", "slot"
    )
    assert assign_shards(create_documents_df(spark, []), 3).collect() == []


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    with configured(spark, FORCE_SHUFFLE_CONF):
        write_shards(
            assign_shards(spark.range(101), 2, key="id"), str(tmp_path / "shards")
        )
    for shard, n_rows in enumerate([51, 50]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(n_rows))
