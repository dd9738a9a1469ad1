"""Seeded shuffles and train/test splits based on transaction ids and independent of row order."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.draws import SEED, seeded_hash
from ledgerwatch.functions.temporal import time_literal
from ledgerwatch.operators.condensing import WEIGHT_COLUMN, pre_aggregate, count_where
from ledgerwatch.operators.ledger import filter_labelled
from ledgerwatch.operators.ordering import (
    AggregateFunction,
    RunningAggregate,
    with_running_aggregates,
)
from ledgerwatch.session import get_shuffle_partitions, create_small_table
from ledgerwatch.sources.storage import checkpoint

TEST_SHARE = 0.2

# The stratified split buckets hashes by their leading bits, giving at most 1,024 buckets for each of the two classes.
_BUCKET_BITS = 10


def shuffle_rows(transactions: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the rows in a reproducible random order."""
    return transactions.orderBy(
        seeded_hash("transaction_id", seed, "shuffle"), "transaction_id"
    )


def with_folds(matrix: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add a zero-based ``fold``, assigned round-robin in random order within each ``label``."""
    ranked = _with_random_rank(
        matrix.withColumn("_draw", seeded_hash("transaction_id", seed, "fold")),
        "fold",
        ["label"],
    )
    return ranked.withColumn("fold", F.expr(f"int((fold - 1) % {n_folds})")).drop(
        "_draw"
    )


def holdout_sizes(
    class_sizes: Mapping[int, int], test_fraction: float = TEST_SHARE
) -> dict[int, int]:
    """Return the test row count per label. The total is rounded up and allocated in proportion to class size."""
    n_rows = sum(class_sizes.values())
    n_test = math.ceil(n_rows * Fraction(str(test_fraction)))
    n_fraud = math.floor(
        Fraction(n_test * class_sizes.get(1, 0), n_rows or 1) + Fraction(1, 2)
    )
    return {0: n_test - n_fraud, 1: n_fraud}


def stratified_split(
    ledger: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> Column:
    """Return an expression assigning labelled rows to 'train' or 'test', with exactly ``holdout_sizes`` test rows.

    Each class's test rows are those with the lowest hashes, so only the cutoff row is needed. A histogram of the
    hashes locates its bucket, and only that bucket is sorted. The expression can then be applied to any table
    with the same ids and labels, without a join or a shuffle.
    """
    split_hash = seeded_hash("transaction_id", seed, "split")
    hashed_df = filter_labelled(ledger).select(
        "is_fraud", split_hash.alias("_draw"), "transaction_id"
    )
    is_test = F.lit(False)
    for label, cutoff_hash, cutoff_id in _find_test_cutoff_rows(
        hashed_df, test_fraction
    ):
        within_cutoff = (split_hash < cutoff_hash) | (
            (split_hash == cutoff_hash) & (F.col("transaction_id") <= cutoff_id)
        )
        is_test |= (F.col("is_fraud") == label) & within_cutoff
    return F.when(is_test, "test").otherwise("train")


def training_labels(ledger: DataFrame, test_fraction: float = TEST_SHARE) -> DataFrame:
    """Return one weighted row per ``label`` in a stratified split's training set, computed from class sizes alone."""
    class_sizes = dict(pre_aggregate(filter_labelled(ledger), "is_fraud").collect())
    test_sizes = holdout_sizes(class_sizes, test_fraction)
    train_sizes = [
        (label, n_rows - test_sizes[label])
        for label, n_rows in class_sizes.items()
        if n_rows > test_sizes[label]
    ]
    return create_small_table(
        ledger.sparkSession, train_sizes, {"label": "int", WEIGHT_COLUMN: "bigint"}
    )


def time_split(test_start: str) -> Column:
    """Return an expression assigning transactions before ``test_start`` to 'train' and the rest to 'test'."""
    return F.when(
        F.col("transaction_dt") < time_literal(test_start), "train"
    ).otherwise("test")


def class_weights(train_df: DataFrame) -> DataFrame:
    """Compute the row count and balanced class weight for each observed ``label``, sorted by label."""
    class_sizes = train_df.groupBy("label").agg(count_where(train_df).alias("n_train"))
    return class_sizes.withColumn(
        "weight", F.avg("n_train").over(Window.partitionBy()) / F.col("n_train")
    ).orderBy("label")


def _leading_bits(n_bits: int) -> Column:
    """Return the hash's leading bits. Hashes are uniform, so these form balanced range partitions without sampling."""
    return F.shiftright("_draw", 64 - n_bits)


def _with_random_rank(
    hashed_df: DataFrame, rank_col: str, keys: Sequence[str] = (), prefix_bits: int = 0
) -> DataFrame:
    """Add a one-based row number per group in hash order. A group's hashes share their first ``prefix_bits`` bits."""
    range_bucket = _leading_bits(
        prefix_bits + get_shuffle_partitions(hashed_df.sparkSession).bit_length()
    )
    aggregates = {rank_col: RunningAggregate(AggregateFunction.SUM, F.lit(1))}
    return with_running_aggregates(
        hashed_df,
        aggregates,
        keys=keys,
        order=["_draw", "transaction_id"],
        slices=range_bucket,
    )


def _find_test_cutoff_rows(hashed_df: DataFrame, test_fraction: float) -> list[Row]:
    """Return the last test row in hash order for each class that has test rows."""
    bucketed = hashed_df.withColumn("bucket", _leading_bits(_BUCKET_BITS))
    positions = _find_test_cutoff_positions(
        sorted(bucketed.groupBy("is_fraud", "bucket").count().collect()), test_fraction
    )
    cutoffs = create_small_table(
        hashed_df.sparkSession,
        positions,
        {"is_fraud": "int", "bucket": "bigint", "last_rank": "bigint"},
    )
    candidates = checkpoint(bucketed.join(F.broadcast(cutoffs), ["is_fraud", "bucket"]))
    ranked = _with_random_rank(candidates, "rank", ["is_fraud"], _BUCKET_BITS)
    return ranked.filter("rank = last_rank").select(hashed_df.columns).collect()


def _find_test_cutoff_positions(
    histogram: list[tuple[int, int, int]], test_fraction: float
) -> Iterator[tuple[int, int, int]]:
    """Yield (label, bucket, rank in bucket) for each class's last test row, given sorted (label, bucket, count) rows."""
    class_sizes = Counter()
    for label, _, n_rows in histogram:
        class_sizes[label] += n_rows
    remaining = holdout_sizes(class_sizes, test_fraction)
    for label, bucket, n_rows in histogram:
        if 0 < remaining[label] <= n_rows:
            yield label, bucket, remaining[label]
        remaining[label] -= n_rows
