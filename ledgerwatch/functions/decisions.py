"""Convert fraud probabilities to predicted labels and alert messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.functions.numeric import to_flag

# Below 0.5 because a false negative (missed fraud) costs more than a false positive.
DECISION_THRESHOLD = 0.4

# Downstream consumers of scored records match on these exact strings.
ALERT_TEXT = "🔴 FRAUD ALERT"
CLEAR_TEXT = "✅ CLEAR"


def predict_label(probability: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 if the unrounded probability is at or above the threshold, else 0."""
    return to_flag(probability >= threshold)


def format_alert(prediction: Column) -> Column:
    """Return ``ALERT_TEXT`` if the prediction is 1, else ``CLEAR_TEXT``."""
    return F.when(prediction == 1, ALERT_TEXT).otherwise(CLEAR_TEXT)
