"""Compute outlier-robust customer baselines using iterative sigma clipping.

A customer's retained amounts always form a range, so the state between iterations is a single struct, ``kept``. It
holds their count ``n``, ``mean`` and ``std``, the ``low`` and ``high`` bounds for the next iteration, and whether that
iteration ``drops`` any amounts. Amounts are rounded to cents, and each entry represents ``n`` equal amounts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.customers import find_skewed_keys, max_broadcast_customers
from ledgerwatch.session import get_shuffle_partitions
from ledgerwatch.sources.storage import checkpoint

# Widens the clipping bounds slightly so floating-point error cannot drop an amount exactly on the boundary.
_TOLERANCE_FACTOR = 1 + 1e-12

# Row count per customer at which pre-aggregating equal amounts is worth the extra shuffle.
_MIN_COUNTED_AMOUNTS = 50_000


def compute_trimmed_baseline(
    ledger: DataFrame, n_sigma: float = 3.0, max_array_size: int = 300_000
) -> DataFrame:
    """Drop amounts more than ``n_sigma`` standard deviations from each customer's mean, repeating until convergence.

    Returns the kept and dropped counts, the number of iterations that dropped amounts, and the final mean and standard
    deviation. Customers with up to about ``max_array_size`` distinct amounts are trimmed within a single array. Larger
    customers are never collected into an array: each iteration runs as a distributed aggregation.
    """
    if n_sigma < 1:
        raise ValueError(
            "A limit below one deviation could drop all amounts of a customer."
        )
    sigma_limit = n_sigma * _TOLERANCE_FACTOR
    partial_results = []
    entries = ledger.filter("amount IS NOT NULL").selectExpr(
        "customer_id", "rint(amount * 100) AS cents", "1L AS n"
    )
    if volume_split := _split_large_customers(
        entries, min(_MIN_COUNTED_AMOUNTS, max_array_size)
    ):
        amount_counts = checkpoint(
            volume_split.entries.groupBy("customer_id", "cents").agg(
                F.sum("n").alias("n")
            )
        )
        if cardinality_split := _split_large_customers(amount_counts, max_array_size):
            partial_results = list(_trim_with_joins(cardinality_split, sigma_limit))
            amount_counts = cardinality_split.others
        entries = volume_split.others.unionByName(amount_counts)
    return reduce(
        DataFrame.unionByName, partial_results, _trim_with_arrays(entries, sigma_limit)
    ).selectExpr(
        "customer_id",
        "kept.n AS n_kept",
        "n_amounts - kept.n AS n_dropped",
        "n_passes AS n_rounds",
        "kept.mean / 100 AS cust_mean_amount",
        "kept.std / 100 AS cust_std_amount",
    )


@dataclass(frozen=True)
class _LargeCustomerSplit:
    """Large customers' ``entries``, the remaining entries (``others``), and the join ``hint`` for per-customer state."""

    entries: DataFrame
    others: DataFrame
    hint: str


def _split_large_customers(
    entries: DataFrame, max_entries: int
) -> _LargeCustomerSplit | None:
    skewed_keys = checkpoint(find_skewed_keys(entries, "customer_id", max_entries))
    n_skewed = skewed_keys.count()
    if n_skewed == 0:
        return None
    hint = (
        "broadcast"
        if n_skewed <= max_broadcast_customers(entries.sparkSession)
        else "merge"
    )
    skewed_df, remaining_df = (
        entries.join(skewed_keys.hint(hint), "customer_id", how)
        for how in ("left_semi", "left_anti")
    )
    return _LargeCustomerSplit(skewed_df, remaining_df, hint)


def _build_trim_state(
    n: Column,
    mean: Column,
    std: Column,
    min_cents: Column,
    max_cents: Column,
    sigma_limit: float,
) -> Column:
    """Build the clipping state from summary statistics. A single amount has a null ``std``, leaving bounds unchanged."""
    low = F.greatest(min_cents, mean - std * sigma_limit)
    high = F.least(max_cents, mean + std * sigma_limit)
    fields = {
        "n": n,
        "mean": mean,
        "std": std,
        "low": low,
        "high": high,
        "drops": (low > min_cents) | (high < max_cents),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _trim_with_arrays(entries: DataFrame, sigma_limit: float) -> DataFrame:
    """Clip by folding over each customer's entries. One step per entry suffices, as all but the last drop an entry."""

    def build_state(retained: Column, n_passes: Column) -> Column:
        return F.struct(
            _describe_sorted(retained, sigma_limit).alias("kept"),
            n_passes.alias("n_passes"),
        )

    def update_state(state: Column, _: Column) -> Column:
        stats = state["kept"]
        in_range = F.filter(
            "entries", lambda entry: entry["cents"].between(stats["low"], stats["high"])
        )
        next_state = _bind(
            in_range, lambda retained: build_state(retained, state["n_passes"] + 1)
        )
        return F.when(stats["drops"], next_state).otherwise(state)

    final_state = F.aggregate(
        "entries", build_state(F.col("entries"), F.lit(0)), update_state
    )
    # Repartition explicitly: map-side collect_list saves no shuffle data, and the fold is CPU-heavy for its input size.
    return (
        entries.repartition(get_shuffle_partitions(entries.sparkSession), "customer_id")
        .groupBy("customer_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("cents", "n"))).alias("entries"),
            F.sum("n").alias("n_amounts"),
        )
        .select("customer_id", "n_amounts", F.inline(F.array(final_state)))
    )


def _describe_sorted(entries: Column, sigma_limit: float) -> Column:
    min_cents = entries[0]["cents"]
    max_cents = F.element_at(entries, -1)["cents"]

    def weighted_sum(term: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            entries,
            F.lit(0.0),
            lambda acc, entry: acc + entry["n"] * term(entry["cents"]),
        )

    def build_state(n: Column, mean: Column) -> Column:
        variance = F.try_divide(
            weighted_sum(lambda amount: F.pow(amount - mean, 2.0)), n - 1
        )
        return _bind(
            F.sqrt(variance),
            lambda std: _build_trim_state(
                n, mean, std, min_cents, max_cents, sigma_limit
            ),
        )

    count_and_sum = F.array(
        weighted_sum(lambda _: F.lit(1.0)), weighted_sum(lambda amount: amount)
    )
    return _bind(
        count_and_sum,
        lambda totals: build_state(totals[0].cast("bigint"), totals[1] / totals[0]),
    )


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _trim_with_joins(
    split: _LargeCustomerSplit, sigma_limit: float
) -> Iterator[DataFrame]:
    """Join each customer's state to their entries once per iteration, yielding customers as they converge."""
    # Variance subtracts two large sums. Use exact decimals to avoid catastrophic cancellation in doubles.
    decimal_cents = F.col("cents").cast("bigint").cast("decimal(18, 0)")
    n = F.sum("n")
    total = F.sum(decimal_cents * F.col("n"))
    sum_squares = F.sum(decimal_cents * decimal_cents * F.col("n"))
    variance = F.try_divide((n * sum_squares - total * total).cast("double") / n, n - 1)
    stats = _build_trim_state(
        n,
        total.cast("double") / n,
        F.sqrt(variance),
        F.min("cents"),
        F.max("cents"),
        sigma_limit,
    ).alias("kept")

    state = split.entries.groupBy("customer_id").agg(
        n.alias("n_amounts"), F.lit(0).alias("n_passes"), stats
    )
    while True:
        state = checkpoint(state)
        yield state.filter("NOT kept.drops")
        unconverged = state.filter("kept.drops")
        if unconverged.isEmpty():
            return
        state = (
            split.entries.join(unconverged.hint(split.hint), "customer_id")
            .filter("cents BETWEEN kept.low AND kept.high")
            .groupBy("customer_id", "n_amounts", F.expr("n_passes + 1 AS n_passes"))
            .agg(stats)
        )
