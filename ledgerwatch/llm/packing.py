"""Bin-pack document chunks into training sequences without splitting any chunk.

Packing is solved globally over the corpus. Spark computes a histogram of chunk lengths, the packing plan is built
from that histogram, and each chunk is assigned a position in the plan by its rank among chunks of the same length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.packing_plan import Placement, plan_packing
from ledgerwatch.llm.staging import materialize
from ledgerwatch.operators.ordering import (
    AggregateFunction,
    FrameEnd,
    RunningAggregate,
    with_running_aggregates,
)
from ledgerwatch.session import get_shuffle_partitions, create_small_table

SEQUENCE_TOKENS = 4_096
LARGE_PIECE_FRACTION = 0.25
N_GROUPS = 256

_HASH_BITS = 32


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    large_fraction: float = LARGE_PIECE_FRACTION,
    n_groups: int = N_GROUPS,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence.

    Offsets are contiguous and independent of input partitioning. Chunks of equal length are ranked by row hash so
    that adjacent documents are not packed together, and each duplicate row gets its own position. Other columns
    pass through, including nulls, but existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input
    returns an empty result. The histogram has at most ``capacity`` rows, and the plan a small multiple of that.

    Raises ``ValueError`` if any ``length`` is null or outside the range 1 to ``capacity``.
    """
    spark = chunks.sparkSession
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length")).cast(
        "bigint"
    )
    hashed_chunks = materialize(
        chunks.select(
            valid_length.alias("length"),
            row_hash.alias("draw"),
            F.struct("*").alias("row"),
        ),
        "pieces",
    )

    length_counts = dict(hashed_chunks.groupBy("length").count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have a length from 1 to {capacity}."
        )
    placements = plan_packing(length_counts, capacity, large_fraction, n_groups)
    plan = create_small_table(
        spark, placements, dict.fromkeys(Placement._fields, "bigint")
    )

    # Bucket by hash range to avoid skew when most chunks have the same length.
    hash_bucket = F.shiftright(
        F.shiftright("draw", 64 - _HASH_BITS) * get_shuffle_partitions(spark),
        _HASH_BITS,
    )
    rank = RunningAggregate(AggregateFunction.SUM, F.lit(1), FrameEnd.PREVIOUS_ROW)
    ranked_chunks = with_running_aggregates(
        hashed_chunks,
        {"rank": rank},
        order=["draw"],
        keys=["length"],
        slices=hash_bucket,
    )
    packed_row = (
        F.col("row")
        .withField(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        )
        .withField(
            "offset",
            F.expr("first_offset + (rank - first_rank) % per_sequence * length"),
        )
    )
    return (
        ranked_chunks.join(F.broadcast(plan), "length")
        .filter("rank >= first_rank and rank < first_rank + n_pieces")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence, with concatenated token ``ids``, ``doc_ids`` and ``offsets``.

    Trainers use the offsets to mask attention across document boundaries.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "pieces.ids",
                F.lit(b""),
                lambda acc, chunk_ids: F.concat(acc, chunk_ids),
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
