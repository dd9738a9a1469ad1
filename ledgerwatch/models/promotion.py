"""Promote a challenger only if it has a higher AUC than the live model on the latest labelled transactions."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.models.bundles import INPUTS_COLUMN, Bundle, load_bundle, deploy_bundle
from ledgerwatch.models.fitting import fit_logistic
from ledgerwatch.models.selection import get_training_set
from ledgerwatch.operators.features import build_feature_matrix
from ledgerwatch.operators.ranking import model_metrics
from ledgerwatch.operators.sampling import time_split
from ledgerwatch.operators.scoring import with_history_inputs, with_serving_inputs
from ledgerwatch.session import create_small_table
from ledgerwatch.sources.storage import write_table

log = logging.getLogger(__name__)

_DECISION_SCHEMA = {"live_auc": "double", "challenger_auc": "double", "promoted": "int"}


def train_and_evaluate_challenger(
    ledger: DataFrame, live_model: Bundle, test_start: str, output_dir: str
) -> DataFrame:
    """Train a logistic ``challenger`` on data before ``test_start`` and evaluate both models from that point on.

    The challenger is trained on serving inputs, which need no transaction history. Writes ``test_scores`` and
    ``decision``, and returns the scores. As the last step, the better model is deployed to ``in_service``;
    ``live_model`` is chosen on a tie or if the test set is missing a class.
    """
    spark = ledger.sparkSession
    features = with_serving_inputs(ledger).select(
        "transaction_id", "transaction_dt", "is_fraud", f"{INPUTS_COLUMN}.*"
    )
    matrix = build_feature_matrix(features, split=time_split(test_start))
    replace(fit_logistic(get_training_set(matrix)), name="challenger").save(
        spark, f"{output_dir}/challenger"
    )
    challenger = load_bundle(spark, f"{output_dir}/challenger")

    score_cols = ["live_score", "challenger_score"]
    test_df = with_history_inputs(matrix.filter("split = 'test'"))
    for bundle, score_col in zip((live_model, challenger), score_cols, strict=True):
        test_df = bundle.score(test_df, score_col)
    scores = write_table(
        test_df.select("transaction_id", "label", *score_cols),
        f"{output_dir}/test_scores",
    )

    auc = dict(
        model_metrics(scores.unpivot("label", score_cols, "model", "score"))
        .select("model", "auc")
        .collect()
    )
    live_auc, challenger_auc = map(auc.get, score_cols)
    promoted = int(live_auc is not None and challenger_auc > live_auc)
    write_table(
        create_small_table(
            spark, [(live_auc, challenger_auc, promoted)], _DECISION_SCHEMA
        ),
        f"{output_dir}/decision",
    )
    best_model = challenger if promoted else live_model
    deploy_bundle(spark, best_model, f"{output_dir}/in_service")
    log.info(
        "Test AUC: live %s, challenger %s. In service: %s.",
        live_auc,
        challenger_auc,
        best_model.name,
    )
    return scores.withColumn("promoted", F.lit(promoted))
