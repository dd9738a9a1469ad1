"""Key lookups on large Parquet tables.

In a table sorted by key, files, row groups and pages cover narrow key ranges, so a range filter lets Spark skip those
that cannot match. Unsorted tables can be pre-filtered with a Bloom filter during the scan, before a join's shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.sources.storage import is_complete, stage, write_table

_MAX_RANGES = 100
_MAX_PREFIX = 24

# The Bloom filter is broadcast, so its size is capped. More keys per word leave more false positives for the join.
_KEYS_PER_WORD = 8
_MAX_BLOOM_FILTER_WORDS = 1_000_000


def write_sorted_if_absent(df: DataFrame, key: str, path: str) -> DataFrame:
    """Return the table at ``path``, first writing ``df`` sorted by ``key`` if no committed table exists."""
    if is_complete(df.sparkSession, path):
        return df.sparkSession.read.schema(df.schema).parquet(path)
    return write_table(df.orderBy(key), path)


def build_key_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate of up to about 100 narrow ranges that cover every ``key`` value in ``keys_df``.

    Small key sets get one range per key. Larger sets are grouped by the longest prefix that stays within the range
    limit, so that a cluster of recent ids and a few old outliers do not match everything in between.
    """
    keys = keys_df.select(key).dropna()
    ranges = [(value, value) for (value,) in keys.distinct().take(_MAX_RANGES + 1)]
    if len(ranges) > _MAX_RANGES:
        prefix_lengths = keys.withColumn(
            "length", F.explode(F.sequence(F.lit(0), F.lit(_MAX_PREFIX)))
        )
        n_prefixes = F.approx_count_distinct(F.left(key, "length")).alias("n")
        candidate_lengths = (
            prefix_lengths.groupBy("length")
            .agg(n_prefixes)
            .filter(F.col("n") <= 0.8 * _MAX_RANGES)
        )
        prefix = F.left(key, F.lit(candidate_lengths.agg(F.max("length")).first()[0]))
        ranges = [
            row[1:]
            for row in keys.groupBy(prefix).agg(F.min(key), F.max(key)).collect()
        ]
    return _any_of([F.col(key).between(*bounds) for bounds in ranges] or [F.lit(False)])


def lookup_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a table sorted by ``key`` that match ``keys_df``, which should be materialised or cached."""
    return df.filter(build_key_range_filter(keys_df, key)).join(
        keys_df.select(key).distinct(), key, "left_semi"
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may be in the materialised ``keys_df`` and rows that cannot match.

    ``df`` is not shuffled. Uses a blocked Bloom filter in which each key sets three bits of one 64-bit word.
    """
    key_hash = F.xxhash64(*keys)
    n_words = min(keys_df.count() // _KEYS_PER_WORD + 1, _MAX_BLOOM_FILTER_WORDS)
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(n_words))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = stage(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits")),
        "sieve",
    )
    joined_df = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.filter(may_match).drop("_word", "_bits"), joined_df.filter(
        ~may_match
    ).drop("_word", "_bits")


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, because a long chain overflows the optimiser's stack."""
    middle = len(conditions) // 2
    return (
        _any_of(conditions[:middle]) | _any_of(conditions[middle:])
        if middle
        else conditions[0]
    )
