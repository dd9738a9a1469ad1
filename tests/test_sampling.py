"""Tests for the stratified split, class weights and fold assignment."""

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import sampling
from ledgerwatch.plans.training import stratified_split
from ledgerwatch.sources.tables import read_ledger
from tests.comparison import assert_same_rows, collect_rows
from tests.support import create_ledger_df


def get_holdout_rows(ledger_df, **options):
    holdout_df = ledger_df.filter(
        sampling.stratified_split(ledger_df, **options) == "test"
    )
    return sorted(collect_rows(holdout_df.select("is_fraud", "transaction_id")))


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ((9700, 300), (1940, 60)),
        ((15, 25), (3, 5)),
        ((2, 2), (0, 1)),
        ((6, 0), (2, 0)),
        ((0, 1), (0, 1)),
        ((0, 0), (0, 0)),
    ],
)
def test_split_holds_out_exact_count_per_class(spark, sizes, expected):
    labels = [0] * sizes[0] + [1] * sizes[1] + [None] * 3
    test_labels = [
        label
        for label, _ in get_holdout_rows(
            create_ledger_df(spark, ({"is_fraud": label} for label in labels))
        )
    ]
    assert test_labels == [0] * expected[0] + [1] * expected[1]


def test_split_depends_on_the_seed_but_not_on_row_order(spark, small_dir):
    ledger_df = read_ledger(spark, small_dir)
    assert (
        get_holdout_rows(ledger_df)
        == get_holdout_rows(ledger_df.repartition(5, "amount"))
        != get_holdout_rows(ledger_df, seed=1)
    )


def test_holdout_fraction_is_uniform_across_months(spark, medium_dir):
    monthly_fractions_df = (
        stratified_split(spark, medium_dir)
        .join(read_ledger(spark, medium_dir), "transaction_id")
        .groupBy(F.month("transaction_dt"))
        .agg(F.expr("avg(int(split = 'test'))"))
    )
    assert [
        fraction for _, fraction in monthly_fractions_df.collect()
    ] == pytest.approx([0.2] * 12, abs=0.04)


def test_class_weights_give_both_classes_equal_total_weight(spark):
    weights_df = sampling.class_weights(
        spark.range(8000).selectExpr("int(id < 240) AS label")
    )
    assert_same_rows(
        collect_rows(weights_df), [(0, 7760, 4000 / 7760), (1, 240, 4000 / 240)]
    )


def test_training_label_counts_match_stratified_split(spark, awkward_dir):
    expected_df = (
        stratified_split(spark, awkward_dir)
        .filter("split = 'train'")
        .groupBy("label")
        .count()
    )
    assert_same_rows(
        collect_rows(sampling.training_labels(read_ledger(spark, awkward_dir))),
        collect_rows(expected_df),
    )


def test_folds_are_stratified_and_independent_of_row_order(spark):
    df = spark.range(1003).selectExpr(
        "'T' || id AS transaction_id", "int(id < 31) AS label"
    )
    folds_df = sampling.with_folds(df, 5)
    fold_sizes = sorted(collect_rows(folds_df.groupBy("label", "fold").count()))
    assert [n for *_, n in fold_sizes] == [195, 195, 194, 194, 194, 7, 6, 6, 6, 6]
    assert_same_rows(
        collect_rows(sampling.with_folds(df.repartition(3, "label"), 5)),
        collect_rows(folds_df),
    )
