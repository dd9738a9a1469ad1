"""Score transactions and messages. All scoring is row-wise and supports both batch and streaming DataFrames."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import signals
from ledgerwatch.functions.decisions import (
    DECISION_THRESHOLD,
    format_alert,
    predict_label,
)
from ledgerwatch.functions.numeric import to_flag, percent, round_half_even
from ledgerwatch.functions.temporal import format_current_time
from ledgerwatch.functions.text import quoted
from ledgerwatch.models.bundles import INPUTS_COLUMN, Bundle, build_input_expressions
from ledgerwatch.operators.features import MODEL_FEATURES

# Default values for fields missing from a message.
FIELD_DEFAULTS = {
    "amount": 0.0,
    "hour_of_day": 12,
    "day_of_week": 1,
    "is_online": 0,
    "is_foreign": 0,
}

# Default values for recent customer activity, which cannot be derived from a single message.
ACTIVITY_DEFAULTS = {"hours_since_last_txn": 6.0, "txn_count_24h": 1.0}

SCORED_RECORD_COLUMNS = (
    "transaction_id",
    "customer_id",
    "amount",
    "merchant",
    "fraud_prob",
    "is_fraud",
    "scored_at",
    "alert",
)


def with_serving_inputs(
    df: DataFrame,
    mean: Column | float = signals.NEW_CUSTOMER_MEAN,
    std: Column | float = signals.NEW_CUSTOMER_STD,
) -> DataFrame:
    """Add the 24 model inputs derived from each row's fields and the given spending baseline."""
    inputs = {
        name: F.ifnull(name, F.lit(default)) for name, default in FIELD_DEFAULTS.items()
    }
    amount = inputs["amount"]
    hour = inputs["hour_of_day"]
    merchant = F.col("merchant_type")
    inputs |= {name: F.lit(value) for name, value in ACTIVITY_DEFAULTS.items()}
    inputs |= {
        "is_weekend": signals.is_weekend(inputs["day_of_week"]),
        # Unlike in the feature table, a negative hour counts as night here.
        "is_night": to_flag(hour <= signals.LAST_NIGHT_HOUR),
        "is_business_hour": signals.is_business_hour(hour),
        "amount_zscore": (amount - mean) / std,
        "merchant_risk_score": signals.merchant_risk(merchant),
        "amount_log": F.log1p(amount),
        "is_high_amount": signals.is_high_amount(amount, F.lit(mean)),
        **signals.one_hot_encode_merchant(merchant),
    }
    return df.withColumn(
        INPUTS_COLUMN,
        _to_input_struct([inputs[name] for name in MODEL_FEATURES], MODEL_FEATURES),
    )


def with_history_inputs(
    features: DataFrame, feature_names: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Add the model input struct from the columns of a feature table or matrix."""
    return features.withColumn(
        INPUTS_COLUMN,
        _to_input_struct([quoted(name) for name in feature_names], feature_names),
    )


def with_prediction(
    df: DataFrame, bundle: Bundle, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add the unrounded probability ``score`` and predicted label ``pred`` to rows with model inputs."""
    return bundle.score(df).withColumn("pred", predict_label(F.col("score"), threshold))


def with_record_fields(predictions: DataFrame) -> DataFrame:
    """Add the ``SCORED_RECORD_COLUMNS`` to predictions. ``is_fraud`` holds the prediction, not the true label."""
    predicted_label = F.col("pred")
    return predictions.withColumns(
        {
            "merchant": F.col("merchant_type"),
            "fraud_prob": round_half_even(F.col("score"), 4),
            "is_fraud": predicted_label,
            "scored_at": format_current_time(),
            "alert": format_alert(predicted_label),
        }
    )


def score_transactions(
    df: DataFrame, bundle: Bundle, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Score transactions or decoded messages without customer history, adding the ``SCORED_RECORD_COLUMNS``."""
    return with_record_fields(
        with_prediction(with_serving_inputs(df), bundle, threshold)
    ).drop(INPUTS_COLUMN)


def alert_counts() -> list[Column]:
    """Return the ``processed``, ``flagged`` and ``flagged_pct`` aggregate expressions for scored records."""
    processed = F.count("is_fraud")
    flagged = F.expr("count_if(is_fraud = 1)")
    return [
        processed.alias("processed"),
        flagged.alias("flagged"),
        percent(flagged, processed).alias("flagged_pct"),
    ]


def score_with_bundles(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Cross join model input rows with the bundles in ``registry``, adding ``inputs``, ``scaled_inputs`` and ``score``.

    Bundles are joined as data, so the query plan does not grow with their number. Spark broadcasts a small registry.
    """
    feature_names = df.schema[INPUTS_COLUMN].dataType.names
    # array_position returns 0 for a missing feature, which selects the default of zero at index 0.
    input_values = F.expr(
        f"array(0D, {', '.join(build_input_expressions(df, feature_names))})"
    )
    feature_indices = F.transform(
        "features.name", lambda name: F.array_position(F.lit(feature_names), name)
    )
    scale_sql = "(input, term) -> (input - coalesce(term.mean, 0D)) / coalesce(nullif(term.scale, 0D), 1D)"
    terms_sql = (
        "zip_with(features.weight, scaled_inputs, (weight, input) -> weight * input)"
    )
    return (
        df.withColumn(INPUTS_COLUMN, input_values)
        .join(registry.withColumn("places", feature_indices))
        .withColumn(
            "inputs", F.expr(f"transform(places, place -> {INPUTS_COLUMN}[place])")
        )
        .withColumn("scaled_inputs", F.expr(f"zip_with(inputs, features, {scale_sql})"))
        .withColumn(
            "score",
            F.expr(
                f"1 / (1 + exp(-aggregate({terms_sql}, intercept, (total, term) -> total + term)))"
            ),
        )
        .drop(INPUTS_COLUMN, "places", "intercept", "features")
    )


def _to_input_struct(
    values: Sequence[Column | str], feature_names: Sequence[str]
) -> Column:
    """Build a struct of doubles, casting each field. A struct-level cast would be inlined into every score filter."""
    fields = (
        (F.lit(name), F.call_function("double", value))
        for name, value in zip(feature_names, values)
    )
    return F.named_struct(*chain.from_iterable(fields))
