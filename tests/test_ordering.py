"""Tests that running aggregates computed in slices match standard window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerwatch.operators import ordering
from ledgerwatch.operators.ordering import (
    AggregateFunction,
    FrameEnd,
    RunningAggregate,
    with_row_number,
    with_running_aggregates,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.support import configured


@pytest.fixture(autouse=True)
def several_slices(spark):
    """Disable AQE partition coalescing so the small test tables keep multiple partitions."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def rows(spark):
    """Return a DataFrame with half its rows in one group, a null group, null and tied sort keys, and null values."""
    return spark.range(12_000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'large' WHEN id % 9 > 0 THEN 'g' || id % 500 END AS team",
        "if(id % 13 = 0, NULL, pmod(hash(id), 700) / 7) AS place",
        "if(id % 3 = 0, NULL, hash(id) % 100) AS value",
    )


@pytest.mark.parametrize("keys", [[], ["team"]])
@pytest.mark.parametrize("slices", [None, "floor(place / 10)"])
def test_running_aggregates_match_standard_window_for_every_function_and_frame(
    rows, keys, slices
):
    order_cols = ["place", "id"]
    aggregates = {
        f"{agg_func.name}_{frame_end.name}": RunningAggregate(
            agg_func, F.col("value"), frame_end
        )
        for agg_func in AggregateFunction
        for frame_end in FrameEnd
    }
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    expected_df = rows.withColumns(
        {
            name: aggregate.fold.of("value").over(
                window.rowsBetween(Window.unboundedPreceding, aggregate.reach.value)
            )
            for name, aggregate in aggregates.items()
        }
    ).fillna(0, [name for name in aggregates if name.startswith("SUM")])
    actual_df = with_running_aggregates(
        rows, aggregates, keys=keys, order=order_cols, slices=slices and F.expr(slices)
    )
    assert_same_rows(
        collect_rows(actual_df.select(expected_df.columns)), collect_rows(expected_df)
    )


@pytest.mark.parametrize("max_broadcast_blocks", [0, 1000])
def test_row_numbers_follow_string_code_point_order(
    spark, monkeypatch, max_broadcast_blocks
):
    monkeypatch.setattr(ordering, "_MAX_BROADCAST_BLOCKS", max_broadcast_blocks)
    names = [
        f"{prefix}{i}"
        for prefix in ("\uff5e", "\U0001f6d2", "a", "B", '"\\')
        for i in range(900)
    ]
    numbered_df = with_row_number(
        spark.tvf.explode(F.split(F.lit("|".join(names)), r"\|")).orderBy("col"),
        "position",
    )
    assert sorted(collect_rows(numbered_df.select("position", "col"))) == list(
        enumerate(sorted(names), start=1)
    )
