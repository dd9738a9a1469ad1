"""Encode transactions as JSON messages, and strictly validate and decode messages read from a topic.

Parsing uses ``from_json``, which is lenient in two ways that would let a malformed message be scored: it ignores text
after the first value, and it coerces any value to a string for string fields. This module rejects both cases.
"""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.numeric import is_finite
from ledgerwatch.functions.temporal import format_current_time, format_time, parse_time
from ledgerwatch.schemas import ENVELOPE_SCHEMA, MESSAGE_SCHEMA, to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}

# Matches a JSON string: group 1 is a key with its colon, and group 2 is the opening quote of a value.
_JSON_STRING_PATTERN = r'("(?:[^"\\]++|\\.)*+"\s*+:)|(")(?:[^"\\]++|\\.)*+"'

# Matches any string that ``from_json`` could have coerced from an object, array, boolean or number.
# Numbers sort between '-' and ':', and infinite values are rendered in quotes.
_MAY_BE_COERCED = """
    startswith({0}, '{{') OR startswith({0}, '[') OR startswith({0}, '"') OR {0} IN ('true', 'false')
    OR ({0} BETWEEN '-' AND ':' AND NOT contains({0}, ' '))
"""

# ``from_json`` ignores trailing content. There is none if the only closing brace is the last character. Otherwise,
# a payload that parses when wrapped in both an array and an object can only have trailing whitespace.
_IS_SINGLE_JSON_VALUE = """
    (endswith(payload, '}') AND octet_length(substring_index(payload, '}', 1)) + 1 = octet_length(payload))
    OR (json_array_length('[' || payload || ']') <=> 1 AND json_object_keys('{"":' || payload || '}') IS NOT NULL)
"""


def encode_messages(transactions: DataFrame, *, keep_time: bool = False) -> DataFrame:
    """Serialise each transaction to a JSON ``payload``, without the label and with explicit nulls.

    ``transaction_dt`` becomes the send time unless ``keep_time`` is set; the hour and weekday are never recomputed.
    """
    timestamp = (
        format_time(F.col("transaction_dt")) if keep_time else format_current_time()
    )
    payload = F.to_json(F.struct(*MESSAGE_SCHEMA), {"ignoreNullFields": "false"})
    return transactions.withColumn("transaction_dt", timestamp).select(
        payload.alias("payload")
    )


def validate_messages(envelopes: DataFrame) -> DataFrame:
    """Decode a batch or stream of envelopes, adding a ``reason`` to each message that cannot be scored.

    The reason is 'empty', 'not_object' or 'wrong_type', and null for a valid message. Values are not coerced, unknown
    keys are ignored, and duplicate keys take the last value. Only rejected messages keep their payload.
    """
    # The generator blocks predicate pushdown, so downstream filters do not repeat this parse.
    parsed_df = envelopes.select(
        *ENVELOPE_SCHEMA, F.inline(F.array(_parse(MESSAGE_SCHEMA)))
    )
    validated_df = parsed_df.select(
        *ENVELOPE_SCHEMA, *MESSAGE_SCHEMA, _reject_reason().alias("reason")
    )
    return validated_df.withColumns(
        {
            "payload": F.expr("if(reason IS NULL, NULL, payload)"),
            "event_time": parse_time(F.col("transaction_dt")),
        }
    )


def valid_messages(validated_df: DataFrame) -> DataFrame:
    """Return the valid, typed messages. ``event_time`` is the parsed ``transaction_dt``, or null if unparseable."""
    return validated_df.filter("reason IS NULL").select(
        "message_id", "received_at", *MESSAGE_SCHEMA, "event_time"
    )


def rejected_messages(validated_df: DataFrame) -> DataFrame:
    """Return the dead-letter messages with their original payload and rejection reason."""
    return validated_df.filter("reason IS NOT NULL").select(*ENVELOPE_SCHEMA, "reason")


def decode_messages(envelopes: DataFrame) -> DataFrame:
    """Decode a batch or stream of envelopes and return only the valid messages."""
    return valid_messages(validate_messages(envelopes))


def _parse(schema: Mapping[str, str], payload: Column | str = "payload") -> Column:
    """Parse JSON with ``schema`` plus a ``_broken`` field, which is non-null on a syntax or type conversion error."""
    return F.from_json(
        payload, to_ddl({**schema, "_broken": "string"}), _STRICT_JSON_OPTIONS
    )


def _reject_reason() -> Column:
    """Return the rejection reason, or null if valid. Only corrupt or possibly coerced messages are parsed again."""
    is_corrupt = F.col("_broken").isNotNull()
    has_syntax_error = is_corrupt & _parse({})["_broken"].isNotNull()
    maybe_coerced = F.expr(
        " OR ".join(
            _MAY_BE_COERCED.format(name)
            for name, dtype in MESSAGE_SCHEMA.items()
            if dtype == "string"
        )
    )
    emptied = _parse(
        dict.fromkeys(MESSAGE_SCHEMA, "string"),
        F.regexp_replace("payload", _JSON_STRING_PATTERN, "$1$2$2"),
    )
    has_wrong_type = (is_corrupt | maybe_coerced) & F.exists(
        F.array(emptied), _has_type_mismatch
    )
    return (
        F.when(F.expr("payload IS NULL OR payload = ''"), "empty")
        .when(~F.expr(_IS_SINGLE_JSON_VALUE) | has_syntax_error, "not_object")
        .when(~is_finite(F.col("amount")) | has_wrong_type, "wrong_type")
    )


def _has_type_mismatch(emptied: Column) -> Column:
    """Check for mistyped fields in an all-string struct parsed after emptying the payload's JSON string values."""

    def is_mismatched(name: str) -> Column:
        text, dtype = emptied[name], MESSAGE_SCHEMA[name]
        return text.isNotNull() & (
            text != "" if dtype == "string" else F.isnull(text.try_cast(dtype))
        )

    return reduce(operator.or_, map(is_mismatched, MESSAGE_SCHEMA))
