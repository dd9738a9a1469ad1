"""Tests for strict JSON decoding (checked against Python's JSON parser) and message publishing."""

import json
import math
import random
import re
from unittest.mock import Mock

import pytest

from ledgerwatch.plans.scoring import publish_transactions
from ledgerwatch.schemas import ENVELOPE_SCHEMA, MESSAGE_SCHEMA
from ledgerwatch.sources.messages import decode_messages, validate_messages
from ledgerwatch.sources.tables import read_ledger
from ledgerwatch.sources.topics import FolderTopic, KafkaTopic, kafka_envelopes, publish
from tests.comparison import assert_same_rows, collect_rows
from tests.support import parse_timestamp, create_df, create_ledger_df

# Synthetic malformed and edge-case payloads.
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "5",
    '"text"',
    "[]",
    "[{}]",
    "{}",
    " {} \n",
    "{",
    "}",
    "x}",
    "{}}",
    "{} {}",
    "{},{}",
    "{}]",
    '{}],"x":[1',
    '{},"x":1',
    "{} x",
    "{}\x00",
    "\ufeff{}",
    "{'amount': 1}",
    "{amount: 1}",
    '{"amount": 1,}',
    '{"amount": 1 /* note */}',
    '{"memo": NaN}',
    '{"memo": "a\tb"}',
    '{"country": "a\n}',
    '{"country": "a\\x"}',
    '{"memo": "}"}',
    '{"memo": {"amount": "x", "amount": 2}}',
    '{"Amount": "x"}',
    '{"_broken": "x"}',
    '{"amount": "x", "amount": 5}',
    '{"amount": 5, "amount": "x"}',
    '{"amount": 5, "amount": null}',
    '{"country": 1, "country": "IN"}',
    '{"country": "IN", "country": 1}',
    '{"am\\u006funt": 3}',
    '{"hour_of_day": 99999999999, "hour_of_day": 3}',
    '{"country": {"a": 1, "a": 2}}',
    '{"amount": {"a": 1, "a": 2}}',
    '{"transaction_id":"123","country":{"a":1,"a":2},"country":"IN"}',
    '{"amount": {"a": 1, "a": 2}, "amount": 5}',
    '{"country": "1\\": ", "customer_id" : "2\\\\", "memo": ["a", ":"]}',
    '{"country": "1' + '\\"' * 20_000 + '"}',
    '{"memo": "' + "long " * 20_000 + '", "amount": 1}',
]
RAW_FIELD_VALUES = [
    "null",
    "true",
    "false",
    "0",
    "-0",
    "7",
    "007",
    "+7",
    "7.",
    ".5",
    "7.0",
    "7e0",
    "-1E+2",
    "0.1",
    "2147483647",
    "2147483648",
    "-2147483648",
    "-2147483649",
    "1" * 30,
    "1e308",
    "1e999",
    "-1e999",
    "1e-999",
    "NaN",
    "Infinity",
    '""',
    '"7"',
    '"true"',
    '"NaN"',
    '"Infinity"',
    '"{}"',
    '" a "',
    '"\\u00e9\\n\\""',
    '"\\ud83d\\uded2"',
    "[]",
    "[1]",
    "{}",
]


def reference_validation(payload):
    """Return the rejection reason, or the ten parsed fields if the message is valid."""
    if not payload:
        return "empty"
    try:
        parsed = json.loads(payload, parse_constant=int)
    except ValueError:
        return "not_object"
    if not isinstance(parsed, dict):
        return "not_object"
    type_checks = {
        "string": lambda value: type(value) is str,
        "int": lambda value: type(value) is int and -(2**31) <= value < 2**31,
        "double": lambda value: type(value) in (int, float) and math.isfinite(value),
    }
    fields = {name: parsed.get(name) for name in MESSAGE_SCHEMA}
    if not all(
        value is None or type_checks[MESSAGE_SCHEMA[name]](value)
        for name, value in fields.items()
    ):
        return "wrong_type"
    return fields | {
        "amount": None if fields["amount"] is None else float(fields["amount"])
    }


def generate_fuzzed_messages(n):
    """Yield n variants of a valid synthetic message with characters randomly replaced, inserted or deleted."""
    rng = random.Random(3)
    valid_payload = '{"transaction_id": "T1", "amount": 12.5, "country": "IN", "hour_of_day": 3, "x": [1, {"y": null}]}'
    for _ in range(n):
        text = valid_payload
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *'{}[]",:\\ \n0.e-'])
                + text[index + rng.randint(0, 1) :]
            )
        yield text


def create_envelopes_df(spark, payloads):
    return create_df(
        spark,
        ({"message_id": i, "payload": payload} for i, payload in enumerate(payloads)),
        ENVELOPE_SCHEMA,
    )


@pytest.mark.parametrize(
    "payloads",
    [
        EDGE_CASE_PAYLOADS,
        [
            f'{{"{name}": {value}}}'
            for name in MESSAGE_SCHEMA
            for value in RAW_FIELD_VALUES
        ],
        list(generate_fuzzed_messages(5000)),
    ],
    ids=["tricky", "every value in every field", "damaged"],
)
def test_decoding_matches_strict_reference_parser(spark, payloads):
    validated_rows = validate_messages(create_envelopes_df(spark, payloads)).collect()
    assert len(validated_rows) == len(payloads)
    decoded = {
        payloads[row.message_id]: row.reason
        or {name: row[name] for name in MESSAGE_SCHEMA}
        for row in validated_rows
    }
    assert {
        payload: result
        for payload, result in decoded.items()
        if result != reference_validation(payload)
    } == {}


def test_event_time_requires_valid_timestamp_in_exact_format(spark):
    expected_times = {
        "2024-02-29 23:59:59": parse_timestamp("2024-02-29 23:59:59"),
        "0001-01-01 00:00:00": parse_timestamp("0001-01-01"),
        **dict.fromkeys(
            [
                "2023-02-29 00:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01 23:59:60",
                "0000-01-01 00:00:00",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-1-1 00:00:00",
                "2024-01-01T00:00:00",
                "2024-01-01 00:00:00\n",
                "2024-01-01",
                "",
            ]
        ),
    }
    decoded_df = decode_messages(
        create_envelopes_df(
            spark, [json.dumps({"transaction_dt": text}) for text in expected_times]
        )
    )
    assert (
        dict(collect_rows(decoded_df.select("transaction_dt", "event_time")))
        == expected_times
    )


def test_published_messages_match_schema_and_use_publish_time(spark, awkward_dir):
    published_df = publish_transactions(spark, awkward_dir)
    unchanged_cols = [name for name in MESSAGE_SCHEMA if name != "transaction_dt"]
    assert_same_rows(
        collect_rows(published_df.select(unchanged_cols)),
        collect_rows(read_ledger(spark, awkward_dir).select(unchanged_cols)),
    )
    for row in published_df.collect():
        assert json.loads(row.payload) == {name: row[name] for name in MESSAGE_SCHEMA}
        assert (
            re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", row.transaction_dt)
            and row.transaction_dt > "2025"
        )


def test_republishing_with_keep_time_assigns_unique_ids_and_preserves_event_time(
    spark, awkward_dir, tmp_path
):
    ledger_df = read_ledger(spark, awkward_dir)
    topic = FolderTopic(str(tmp_path / "topic"))
    published_counts = [publish(ledger_df, topic, keep_time=True) for _ in range(2)]
    assert published_counts == [ledger_df.count()] * 2
    decoded_df = decode_messages(topic.read(spark))
    assert decoded_df.select("message_id").distinct().count() == sum(published_counts)
    expected_times = collect_rows(ledger_df.select("transaction_id", "transaction_dt"))
    assert_same_rows(
        collect_rows(decoded_df.select("transaction_id", "event_time")),
        expected_times * 2,
    )


def test_publish_failure_before_commit_delivers_nothing_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    ledger_df = create_ledger_df(spark, [{}] * 9)
    topic = FolderTopic(str(tmp_path / "topic"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            "ledgerwatch.sources.topics.put_marker",
            Mock(side_effect=OSError("simulated stop")),
        )
        publish(ledger_df, topic)
    assert topic.read(spark).count() == 0
    assert publish(ledger_df, topic) == topic.read(spark).count() == 9
    assert publish(create_ledger_df(spark, []), topic) == 0


def test_publish_raises_when_ledger_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="bank_transactions is missing"):
        publish_transactions(spark, str(tmp_path))


def test_kafka_options_use_acks_all_and_latest_offsets():
    topic = KafkaTopic("broker.invalid:9092")
    expected_writer_options = {
        "topic": "transactions",
        "kafka.acks": "all",
        "kafka.retries": "3",
    }
    assert topic.writer_options().items() >= expected_writer_options.items()
    assert (
        topic.reader_options().items()
        >= {"subscribe": "transactions", "startingOffsets": "latest"}.items()
    )
    assert int(topic.reader_options()["maxOffsetsPerTrigger"]) > 0


def test_kafka_message_ids_are_unique_across_partitions(spark):
    records_df = spark.range(6).selectExpr(
        "id div 3 AS offset",
        "int(id % 3) AS partition",
        "current_timestamp() AS timestamp",
        "binary('{}') AS value",
    )
    envelopes_df = kafka_envelopes(records_df)
    assert dict(envelopes_df.dtypes) == ENVELOPE_SCHEMA
    assert decode_messages(envelopes_df).select("message_id").distinct().count() == 6
