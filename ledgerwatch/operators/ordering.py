"""Running aggregates and row numbers over groups of any size.

A standard window sorts each group in a single task. Here the sort order is split into contiguous slices. Each slice
is aggregated independently, seeded by an offset row that holds the aggregate of the preceding slices. The only step
that processes a whole group reads just one row per slice.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerwatch.session import get_shuffle_partitions
from ledgerwatch.sources.storage import checkpoint

_MAX_BROADCAST_BLOCKS = 1_000_000


class AggregateFunction(Enum):
    """An aggregate function that can also merge its own partial results. Nulls are ignored, as in SQL."""

    SUM = "sum"
    MIN = "min"
    MAX = "max"

    def of(self, value: Column | str) -> Column:
        """Apply this aggregate function to ``value``."""
        return F.call_function(self.value, value)


class FrameEnd(Enum):
    """The upper bound of a running aggregate's window frame, relative to the current row."""

    PREVIOUS_ROW = -1
    CURRENT_ROW = 0
    LAST_ROW = Window.unboundedFollowing


@dataclass(frozen=True)
class RunningAggregate:
    """The aggregate ``fold(value)`` from the group's first row to the frame end ``reach``. An empty sum is 0.

    With ``whole_ties``, a range frame treats rows tied on the first sort column as peers. That column must then
    be an integer, and tied rows must not be split across slices.
    """

    fold: AggregateFunction
    value: Column
    reach: FrameEnd = FrameEnd.CURRENT_ROW
    whole_ties: bool = False


def with_running_aggregates(
    rows: DataFrame,
    aggs: Mapping[str, RunningAggregate],
    *,
    order: Sequence[str],
    keys: Sequence[str] = (),
    slices: Column | None = None,
) -> DataFrame:
    """Add one column per running aggregate, partitioned by ``keys`` in ascending ``order``. ``rows`` is read twice.

    By default the slices are range partitions, checkpointed so that retried tasks see the same boundaries. To skip
    both steps, pass as ``slices`` an integer column that is non-decreasing in ``order`` and distributes rows evenly.
    """
    if slices is None:
        partitioned_df = rows.repartitionByRange(
            get_shuffle_partitions(rows.sparkSession), *keys, *order
        )
        sliced_df = checkpoint(
            partitioned_df.withColumn("_slice", F.spark_partition_id())
        )
    else:
        sliced_df = rows.withColumn("_slice", slices)
    inputs_df = sliced_df.withColumns({name: agg.value for name, agg in aggs.items()})

    # For a frame ending at the last row, the offset row already holds the group total, so data rows must not add to it.
    data_df = inputs_df.drop(
        *(name for name, agg in aggs.items() if agg.reach is FrameEnd.LAST_ROW)
    )
    seeded_df = data_df.withColumn("_is_data", F.lit(True)).unionByName(
        _compute_slice_offsets(inputs_df, aggs, keys).withColumn(
            "_is_data", F.lit(False)
        ),
        allowMissingColumns=True,
    )
    # Offset rows are null in the sort columns, so they sort first.
    sort_cols = [*order[:1], "_is_data", *order[1:]]
    aggregated_df = _accumulate(
        _repartition_slices_round_robin(seeded_df),
        aggs,
        ["_slice", "_task", *keys],
        sort_cols,
    )
    sum_cols = [name for name, agg in aggs.items() if agg.fold is AggregateFunction.SUM]
    return (
        aggregated_df.filter("_is_data")
        .drop("_slice", "_task", "_is_data")
        .fillna(0, sum_cols)
    )


def with_row_number(
    rows: DataFrame, name: str, blocks: Sequence[str] = ()
) -> DataFrame:
    """Number the rows from 1 in their existing order, such as after ``orderBy``, without shuffling them.

    Rows read from files arrive in contiguous blocks, but the blocks can be in any order. ``blocks`` then names the
    columns that identify and order the blocks. One offset row is computed per task and block. Only if there are too
    many to sort in one task and broadcast are the offsets computed in slices and attached with a shuffle join.
    """
    indexed_df = checkpoint(
        rows.withColumns(
            {"_task": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    indexed_df = indexed_df.withColumn("_block", F.struct(*blocks, "_task"))
    sizes_df = checkpoint(
        indexed_df.groupBy("_block").agg(
            F.count("_id").alias("_n"), F.max("_id").alias("_last_id")
        )
    )
    if sizes_df.count() <= _MAX_BROADCAST_BLOCKS:
        offsets_df = F.broadcast(
            sizes_df.withColumn("_end", F.sum("_n").over(Window.orderBy("_block")))
        )
    else:
        offsets_df = with_running_aggregates(
            sizes_df,
            {"_end": RunningAggregate(AggregateFunction.SUM, F.col("_n"))},
            order=["_block"],
        )
    return indexed_df.join(offsets_df, "_block").select(
        *rows.columns, F.expr("_end - (_last_id - _id)").alias(name)
    )


def rank_top_n(
    rows: DataFrame, n: int, name: str, order: Sequence[Column | str], first: int = 1
) -> DataFrame:
    """Return the top ``n`` rows by ``order``, numbered from ``first``. Each task emits at most ``n`` rows."""
    return (
        rows.orderBy(*order)
        .limit(n)
        .withColumn(name, F.row_number().over(Window.orderBy(*order)) + (first - 1))
    )


def _compute_slice_offsets(
    inputs_df: DataFrame, aggs: Mapping[str, RunningAggregate], keys: Sequence[str]
) -> DataFrame:
    """Return one row per group and slice that aggregates the preceding slices, or all slices for ``LAST_ROW``."""
    totals_df = inputs_df.groupBy("_slice", *keys).agg(
        *(agg.fold.of(name).alias(name) for name, agg in aggs.items())
    )
    offset_aggs = {
        name: (
            agg
            if agg.reach is FrameEnd.LAST_ROW
            else RunningAggregate(agg.fold, agg.value, FrameEnd.PREVIOUS_ROW)
        )
        for name, agg in aggs.items()
    }
    return _accumulate(totals_df, offset_aggs, keys, ["_slice"])


def _repartition_slices_round_robin(sliced_df: DataFrame) -> DataFrame:
    """Assign slices to partitions round-robin. Hash partitioning would give some tasks several and others none."""
    n_tasks = get_shuffle_partitions(sliced_df.sparkSession)
    return sliced_df.withColumn(
        "_task", F.expr(f"int(pmod(_slice, {n_tasks}))")
    ).repartitionById(n_tasks, "_task")


def _accumulate(
    inputs_df: DataFrame,
    aggs: Mapping[str, RunningAggregate],
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Replace each column named in ``aggs`` with its running aggregate."""
    window = Window.partitionBy(*keys)

    def build_frame(agg: RunningAggregate) -> WindowSpec:
        if agg.whole_ties:
            return window.orderBy(order[0]).rangeBetween(
                Window.unboundedPreceding, agg.reach.value
            )
        return window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, agg.reach.value
        )

    return inputs_df.withColumns(
        {name: agg.fold.of(name).over(build_frame(agg)) for name, agg in aggs.items()}
    )
