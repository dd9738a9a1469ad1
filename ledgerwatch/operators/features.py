"""Model features derived from each customer's transaction history in the ledger."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import signals
from ledgerwatch.functions.numeric import to_cents
from ledgerwatch.functions.temporal import DAY_MICROS
from ledgerwatch.functions.text import quoted
from ledgerwatch.operators.customers import SkewSplit, HistoryAggregate
from ledgerwatch.operators.ledger import filter_labelled
from ledgerwatch.operators.ordering import AggregateFunction

# The 24 model inputs, in the order in which models receive them.
MODEL_FEATURES = (
    "amount",
    "hour_of_day",
    "day_of_week",
    "is_online",
    "is_foreign",
    "is_weekend",
    "is_night",
    "is_business_hour",
    "amount_zscore",
    "hours_since_last_txn",
    "txn_count_24h",
    "merchant_risk_score",
    "amount_log",
    "is_high_amount",
    *(signals.MERCHANT_PREFIX + name for name in signals.MERCHANT_TYPES),
)

# Columns of a feature table that describe a row but are never used as model inputs.
NON_FEATURE_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_dt",
    "country",
    "is_fraud",
    "cust_mean_amount",
    "cust_std_amount",
    "prev_txn_dt",
)

# Amounts of more than 15 digits are divided by this factor and summed as doubles, so their squares cannot overflow.
_OVERFLOW_SCALE = 2.0**540


def feature_table(
    ledger_df: DataFrame,
    *,
    vocabulary: Sequence[str] = signals.MERCHANT_TYPES,
    trailing: bool = False,
) -> DataFrame:
    """Build one row of features per transaction, using the customer's full history as the baseline.

    The baseline includes the current row and later ones. By default so does ``txn_count_24h``, which counts
    everything after the 24-hour cut-off; ``trailing`` ends that count at the row's own timestamp.
    Use ``build_point_in_time_features`` to avoid look-ahead leakage entirely.
    """
    amount = F.col("amount")
    history_aggs = {
        "prev_txn_dt": _previous_txn_time(),
        "_n_expired": _count_prior_rows(DAY_MICROS),
    }
    total_aggs = {
        "_mean_cents": F.avg(to_cents(amount)),
        "_std": F.stddev_samp(amount),
        "_lowest": F.min(amount),
        "_highest": F.max(amount),
    }
    if trailing:
        history_aggs["_n_visible"] = _count_prior_rows(0)
    else:
        total_aggs["_n_visible"] = F.count(F.lit(1))
    history_df = (
        SkewSplit.split(ledger_df).with_history(history_aggs, total_aggs).rows()
    )
    mean = F.expr("_mean_cents / 100")
    std = F.expr(
        "CASE WHEN _std IS NULL THEN 1D WHEN _lowest = _highest THEN 0D ELSE _std END"
    )
    return _derive_features(history_df, ledger_df.columns, mean, std, vocabulary)


def build_point_in_time_features(
    ledger_df: DataFrame, *, vocabulary: Sequence[str] = signals.MERCHANT_TYPES
) -> DataFrame:
    """Build the feature table as of each transaction's timestamp, with an extra ``n_prior`` column.

    The baseline covers the ``n_prior`` strictly earlier amounts. Until two distinct amounts exist, the
    new-customer baseline applies. Adding later transactions never changes a row.
    """
    # With large, similar amounts, sums of squares suffer catastrophic cancellation in doubles; decimals stay exact.
    amount = F.col("amount")
    decimal_amount = amount.try_cast("decimal(15, 2)")
    scaled_overflow = F.when(decimal_amount.isNull(), amount / _OVERFLOW_SCALE)
    history_aggs = {
        "prev_txn_dt": _previous_txn_time(),
        "_n_expired": _count_prior_rows(DAY_MICROS),
        "_n_visible": _count_prior_rows(0),
        "n_prior": HistoryAggregate(
            AggregateFunction.SUM, F.expr("int(amount IS NOT NULL)"), min_age=1
        ),
        "_sum": HistoryAggregate(AggregateFunction.SUM, decimal_amount, min_age=1),
        "_sum_squares": HistoryAggregate(
            AggregateFunction.SUM, decimal_amount * decimal_amount, min_age=1
        ),
        "_outsize_sum": HistoryAggregate(
            AggregateFunction.SUM, scaled_overflow, min_age=1
        ),
        "_outsize_squares": HistoryAggregate(
            AggregateFunction.SUM, scaled_overflow * scaled_overflow, min_age=1
        ),
        "_lowest": HistoryAggregate(AggregateFunction.MIN, amount, min_age=1),
        "_highest": HistoryAggregate(AggregateFunction.MAX, amount, min_age=1),
    }
    history_df = (
        SkewSplit.split(ledger_df)
        .with_history(history_aggs)
        .rows()
        .withColumns(_prior_moments())
    )
    has_variance = F.expr("_lowest < _highest")
    mean = F.when(has_variance, F.col("_mean")).otherwise(signals.NEW_CUSTOMER_MEAN)
    std = F.when(has_variance, F.col("_std")).otherwise(signals.NEW_CUSTOMER_STD)
    return _derive_features(
        history_df, [*ledger_df.columns, "n_prior"], mean, std, vocabulary
    )


def trailing_velocity(ledger_df: DataFrame) -> DataFrame:
    """Split ``txn_count_24h`` into a trailing 24-hour count and a count of later transactions."""
    id_cols = ["transaction_id", "customer_id", "transaction_dt"]
    history_aggs = {
        "n_so_far": _count_prior_rows(0),
        "n_expired": _count_prior_rows(DAY_MICROS),
    }
    history_df = (
        SkewSplit.split(ledger_df.select(*id_cols))
        .with_history(history_aggs, {"n_txns": F.count(F.lit(1))})
        .rows()
    )
    return history_df.selectExpr(
        *id_cols,
        "n_so_far - n_expired AS trailing_count",
        "n_txns - n_so_far AS later_count",
    )


def feature_names(features_df: DataFrame) -> list[str]:
    """Return the names of a feature table's model input columns, including any extra ledger columns."""
    return [name for name in features_df.columns if name not in NON_FEATURE_COLUMNS]


def model_inputs(names: Sequence[str] = MODEL_FEATURES) -> list[Column]:
    """Return the feature columns cast to double, with nulls replaced by 0."""
    return [
        F.expr(f"coalesce(double({quoted(name)}), 0D) AS {quoted(name)}")
        for name in names
    ]


def build_feature_matrix(
    features_df: DataFrame,
    names: Sequence[str] = MODEL_FEATURES,
    *,
    split: Column | None = None,
) -> DataFrame:
    """Select the id, ``label``, optional ``split`` and model inputs from the labelled rows of a feature table."""
    split_cols = [] if split is None else [split.alias("split")]
    return filter_labelled(features_df).select(
        "transaction_id", F.expr("is_fraud AS label"), *split_cols, *model_inputs(names)
    )


def _previous_txn_time() -> HistoryAggregate:
    return HistoryAggregate(AggregateFunction.MAX, F.col("transaction_dt"))


def _count_prior_rows(min_age: int) -> HistoryAggregate:
    return HistoryAggregate(AggregateFunction.SUM, F.lit(1), min_age)


def _prior_moments() -> dict[str, Column]:
    """Compute ``_mean`` and ``_std`` from decimal sums, falling back to doubles if an amount or product overflows."""
    n, scale = F.col("n_prior"), _OVERFLOW_SCALE
    exact_numerator = F.expr(
        "if(_outsize_squares = 0, try_multiply(n_prior, _sum_squares) - try_multiply(_sum, _sum), NULL)"
    )
    scaled_sum = F.col("_outsize_sum") + F.expr("double(_sum)") / scale
    scaled_sum_sq = (
        F.col("_outsize_squares") + F.expr("double(_sum_squares)") / scale / scale
    )
    scaled_range = F.col("_highest") / scale - F.col("_lowest") / scale

    def compute_std(numerator: Column) -> Column:
        return F.sqrt(F.try_divide(F.try_divide(numerator, n), n - 1))

    # Clamp the standard deviation to the bounds implied by the range of the amounts, which limits cancellation error.
    approx_std = F.least(
        F.greatest(
            compute_std(F.abs(n * scaled_sum_sq - scaled_sum * scaled_sum)),
            scaled_range * compute_std(n / 2),
        ),
        scaled_range / 2**0.5,
    )
    return {
        "_mean": F.expr("try_divide(double(_sum), n_prior)")
        + F.expr("try_divide(_outsize_sum, n_prior)") * scale,
        "_std": F.coalesce(
            compute_std(exact_numerator.cast("double")), approx_std * scale
        ),
    }


def _derive_features(
    history_df: DataFrame,
    passthrough_cols: Sequence[str],
    mean: Column,
    std: Column,
    vocabulary: Sequence[str],
) -> DataFrame:
    amount = F.col("amount")
    hour = F.col("hour_of_day")
    merchant = F.col("merchant_type")
    prev_txn_dt = F.col("prev_txn_dt")
    derived_cols = {
        "is_weekend": signals.is_weekend(F.col("day_of_week")),
        "is_night": signals.is_night(hour),
        "is_business_hour": signals.is_business_hour(hour),
        "cust_mean_amount": mean,
        "cust_std_amount": std,
        "amount_zscore": signals.amount_zscore(amount, mean, std),
        "prev_txn_dt": prev_txn_dt,
        "hours_since_last_txn": signals.hours_since(
            prev_txn_dt, F.col("transaction_dt")
        ),
        "txn_count_24h": F.expr("_n_visible - _n_expired"),
        "merchant_risk_score": signals.merchant_risk(merchant),
        "amount_log": F.log1p(amount),
        "is_high_amount": signals.is_high_amount(amount, mean),
        **signals.one_hot_encode_merchant(merchant, vocabulary),
    }
    return history_df.select(
        *(quoted(name) for name in passthrough_cols if name != "merchant_type"),
        *(column.alias(name) for name, column in derived_cols.items()),
    )
