"""Train models using the merchant types and extra numeric columns observed in a ledger.

Spark column names are case-insensitive, but merchant types are case-sensitive. To avoid collisions, input columns are
aliased by index and their original names are stored in the bundle.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerwatch.functions.signals import MERCHANT_PREFIX, one_hot_encode_merchant
from ledgerwatch.functions.text import quoted
from ledgerwatch.models.bundles import load_bundle
from ledgerwatch.models.fitting import DEFAULT_SETTINGS, ModelSettings
from ledgerwatch.models.selection import (
    ModelSelectionResult,
    select_best_model_from_features,
)
from ledgerwatch.operators.features import MODEL_FEATURES, feature_table
from ledgerwatch.operators.merchants import fit_vocabulary, collect_vocabulary
from ledgerwatch.operators.scoring import with_history_inputs
from ledgerwatch.schemas import TRANSACTION_SCHEMA

log = logging.getLogger(__name__)


def select_on_observed(
    ledger: DataFrame, output_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> ModelSelectionResult:
    """Select the best model using raw fields, extra numeric columns, derived features and one-hot merchant types."""
    numeric_cols = (
        field.name for field in ledger.schema if isinstance(field.dataType, NumericType)
    )
    extra_cols = [name for name in numeric_cols if name not in TRANSACTION_SCHEMA]
    if conflicting_cols := [
        name
        for name in extra_cols
        if name in MODEL_FEATURES or name.startswith(MERCHANT_PREFIX)
    ]:
        raise ValueError(
            f"The columns {conflicting_cols} are named like derived features; rename them."
        )
    values = F.array(
        *(
            F.nanvl(F.col(quoted(name)).cast("double"), F.lit(0.0))
            for name in extra_cols
        )
    )
    ledger_with_extras = ledger.select(
        *TRANSACTION_SCHEMA,
        values.cast("array<double>").alias("extras"),
        F.col("merchant_type").alias("merchant"),
    )

    base_features = [
        name for name in MODEL_FEATURES if not name.startswith(MERCHANT_PREFIX)
    ]
    inputs = {
        **{name: F.col(name) for name in base_features if name in TRANSACTION_SCHEMA},
        **{name: F.col("extras")[index] for index, name in enumerate(extra_cols)},
        **{
            name: F.col(name)
            for name in base_features
            if name not in TRANSACTION_SCHEMA
        },
        **one_hot_encode_merchant(
            F.col("merchant"), collect_vocabulary(fit_vocabulary(ledger))
        ),
    }
    log.info("Model features, in order: %s", list(inputs))
    alias_to_feature = {f"input_{index}": name for index, name in enumerate(inputs)}
    aliased_cols = (
        inputs[name].alias(alias) for alias, name in alias_to_feature.items()
    )
    features = feature_table(ledger_with_extras, vocabulary=()).select(
        "transaction_id", "is_fraud", *aliased_cols
    )
    return select_best_model_from_features(
        features, alias_to_feature, output_dir, settings
    )


def rescore_with_best_model(result: ModelSelectionResult) -> DataFrame:
    """Reload the best model and score the labelled rows, including their unscaled ``inputs`` in saved feature order."""
    saved_bundle = load_bundle(result.matrix.sparkSession, result.winner_path)
    best_model = saved_bundle.renamed(
        {name: alias for alias, name in result.names.items()}
    )
    return best_model.score(
        with_history_inputs(result.matrix, best_model.features)
    ).select(
        "transaction_id",
        "label",
        "split",
        F.array(*best_model.features).alias("inputs"),
        F.lit(best_model.name).alias("model_name"),
        "score",
    )
