"""Deterministic shuffling into shards, using only built-in Spark functions.

Rows are numbered in key order, and a seeded Feistel network permutes the row numbers. Shard and slot are the remainder
and quotient of the permuted number, so the mapping can be computed in either direction without a lookup table.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.ordering import with_row_number

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A seeded permutation of the integers in [0, ``size``).

    The Feistel network operates on a ``height`` by ``width`` domain, in which fewer than ``height`` values are out of
    range. Cycle walking brings an out-of-range result back into range in at most that many steps.
    """

    size: int
    seed: int

    @property
    def height(self) -> int:
        return isqrt(max(self.size, 1) - 1) + 1

    @property
    def width(self) -> int:
        return -(-max(self.size, 1) // self.height)

    def apply(self, index: Column) -> Column:
        """Map ``index`` to its permuted position."""

        def apply_round(value: Column, round_number: Column) -> Column:
            left = _integer_divide(value, self.width)
            right = value % self.width
            return (
                right * self.height
                + (left + self._noise(right, round_number)) % self.height
            )

        return self._walk(
            index,
            lambda x: F.aggregate(
                F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS)), x, apply_round
            ),
        )

    def invert(self, index: Column) -> Column:
        """Map a permuted ``index`` back to its original position."""

        def invert_round(value: Column, round_number: Column) -> Column:
            right = _integer_divide(value, self.height)
            return (
                F.pmod(value - self._noise(right, round_number), F.lit(self.height))
                * self.width
                + right
            )

        return self._walk(
            index,
            lambda x: F.aggregate(
                F.sequence(F.lit(_FEISTEL_ROUNDS), F.lit(1)), x, invert_round
            ),
        )

    def _noise(self, right: Column, round_number: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("bigint"), round_number, right),
            F.lit(self.height),
        )

    def _walk(self, index: Column, network: Callable[[Column], Column]) -> Column:
        permuted = network(index.cast("bigint"))
        steps = F.array_repeat(F.lit(0), self.height * self.width - self.size)
        cycle_walked = F.aggregate(
            steps,
            permuted,
            lambda acc, _: F.when(acc < self.size, acc).otherwise(network(acc)),
        )
        return F.when(permuted < self.size, permuted).otherwise(cycle_walked)


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 42, key: str = "doc_id"
) -> DataFrame:
    """Add zero-based ``row_number``, ``shard`` and ``slot`` columns. Shard row counts differ by at most one.

    The result depends on the rows and the seed, not on the input partitioning. Null keys sort first, ties are broken
    by a hash of the row contents, and each duplicate row gets its own slot. Text length does not affect balancing.
    All columns go through one range shuffle, so pass only those you need. Existing columns with the same name as an
    output column are overwritten. Empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    # Use the input partition ID as the last sort key, so heavily duplicated rows are still split across ranges.
    sorted_df = df.select(
        F.col(key).alias("key"),
        F.xxhash64(F.to_json(F.struct("*"))).alias("contents"),
        F.spark_partition_id().alias("origin"),
        F.struct("*").alias("row"),
    ).orderBy("key", "contents", "origin")
    numbered_df = with_row_number(sorted_df.select("row"), "position")
    permuted_index = Permutation(numbered_df.count(), seed).apply(F.col("position") - 1)
    sharded_row = (
        F.col("row")
        .withField("row_number", F.col("position") - 1)
        .withField("shard", (F.col("shuffled") % n_shards).cast("int"))
        .withField("slot", _integer_divide(F.col("shuffled"), n_shards))
    )
    return (
        numbered_df.withColumn("shuffled", permuted_index)
        .select(sharded_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Reading a shard's files in name order yields rows in slot order.

    Multiple tasks can write each shard, so shards can be any size.
    """
    partitioned_df = sharded_df.repartitionByRange(
        "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    partitioned_df.write.partitionBy("shard").parquet(path)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
