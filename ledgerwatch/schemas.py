"""Schemas of the tables shared between jobs."""

from collections.abc import Mapping

TRANSACTION_SCHEMA = {
    "transaction_id": "string",
    "customer_id": "string",
    "transaction_dt": "timestamp_ntz",
    "amount": "double",
    "merchant_type": "string",
    "country": "string",
    "hour_of_day": "int",
    "day_of_week": "int",
    "is_online": "int",
    "is_foreign": "int",
    "is_fraud": "int",
}

# A message is a transaction without its label and with its timestamp as a string.
MESSAGE_SCHEMA = {
    name: dtype for name, dtype in TRANSACTION_SCHEMA.items() if name != "is_fraud"
} | {"transaction_dt": "string"}

# One message delivered on a topic. Arrival order is received_at, then message_id.
ENVELOPE_SCHEMA = {
    "message_id": "bigint",
    "received_at": "timestamp_ntz",
    "payload": "string",
}

# One line of a delivered file. Among lines for the same transaction, the highest line_id is the latest.
CSV_LINE_SCHEMA = {"line_id": "bigint", "file_name": "string", "line_text": "string"}

LOGGED_SCORE_SCHEMA = {
    "transaction_id": "string",
    "model": "string",
    "label": "int",
    "score": "double",
}

MERCHANT_RATING_SCHEMA = {"merchant_type": "string", "merchant_risk_score": "double"}

MODEL_BUNDLE_SCHEMA = {
    "model_name": "string",
    "intercept": "double",
    "features": "array<struct<name: string, weight: double, mean: double, scale: double>>",
}

EVENT_SCHEMA = {
    "event_id": "bigint",
    "ts": "timestamp_ntz",
    "user_id": "bigint",
    "event_type": "string",
    "value": "double",
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
