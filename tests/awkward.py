"""Small input tables that cover edge cases. All rows, including the malformed ones, are synthetic test data."""

import csv
import io
import json
import random
from datetime import datetime, timedelta

from ledgerwatch.functions.signals import MERCHANT_TYPES
from ledgerwatch.operators.features import MODEL_FEATURES
from ledgerwatch.schemas import MESSAGE_SCHEMA, TRANSACTION_SCHEMA
from ledgerwatch.sources.csv_lines import HEADER

POOLED_ACCOUNT = "POOL"

# Start of daylight saving time in New York: the following hour does not exist in local time.
DST_TRANSITION = datetime(2024, 3, 10, 2)

_BASE_TIMESTAMPS = (
    DST_TRANSITION,
    datetime(2024, 9, 30, 23, 50),
    datetime(2024, 10, 31, 23, 50),
    datetime(1969, 12, 31, 23, 50),
)
_OFFSET_SECONDS = (
    0,
    0,
    1,
    599,
    600,
    601,
    1200,
    1201,
    1800,
    450,
    86_399,
    86_400,
    86_401,
    87_000,
    172_800,
)
_AMOUNTS = (
    None,
    0.0,
    -0.5,
    -1.0,
    -250.0,
    0.1,
    20.0,
    20.0,
    1500.0,
    1500.01,
    4999.99,
    5000.0,
    88_000.25,
)
_UNICODE_NAMES = ("Caf\u00e9", "Cafe\u0301", "\U0001f6d2", "\uff5e")
_MERCHANTS = (
    *MERCHANT_TYPES,
    None,
    "",
    " Pharmacy",
    "pharmacy",
    'A "b", c',
    *_UNICODE_NAMES,
)


def generate_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    ledger = _generate_ledger(rng)
    customers = [POOLED_ACCOUNT, "C1", "FLAT", "LONE", "N1"]
    new_transactions = [
        _generate_transaction(rng, f"NEW{n}", rng.choice(customers)) for n in range(90)
    ]
    return {
        "bank_transactions": ledger,
        "txn_messages": _generate_messages(
            rng, rng.sample(ledger, 150) + new_transactions
        ),
        "txn_csv_lines": _generate_csv_lines(
            rng, rng.sample(ledger, 40) + new_transactions[:30]
        ),
        "logged_scores": _generate_logged_scores(rng, ledger + new_transactions),
        "merchant_ratings": [
            {"merchant_type": name, "merchant_risk_score": score}
            for name, score in {
                "Pharmacy": 0.0,
                "Clothing": None,
                "Ferry": 0.4,
                "": 0.9,
                "Caf\u00e9": 0.1,
            }.items()
        ],
        "model_bundles": _generate_bundles(rng),
        "events": _generate_events(rng),
    }


def _generate_transaction(
    rng: random.Random, transaction_id: str, customer_id: str
) -> dict:
    return {
        "transaction_id": transaction_id,
        "customer_id": customer_id,
        "transaction_dt": rng.choice(_BASE_TIMESTAMPS)
        + timedelta(seconds=rng.choice(_OFFSET_SECONDS)),
        "amount": (
            rng.choice(_AMOUNTS)
            if rng.random() < 0.3
            else round(rng.lognormvariate(5, 1.2), 2)
        ),
        "merchant_type": rng.choice(_MERCHANTS),
        "country": rng.choice(["IN", "GB ", "", None]),
        "hour_of_day": rng.choice([None, -1, 0, 4, 5, 8, 9, 17, 18, 24]),
        "day_of_week": rng.choice([None, 0, 4, 5, 6, 7]),
        "is_online": rng.choice([None, 0, 1]),
        "is_foreign": rng.choice([None, 0, 0, 1]),
        "is_fraud": rng.choice([None, 0, 0, 0, 0, 1]),
    }


def _generate_ledger(rng: random.Random) -> list[dict]:
    customers = [
        POOLED_ACCOUNT if n % 3 == 0 else f"C{rng.randrange(25)}" for n in range(450)
    ]
    rows = [
        _generate_transaction(rng, f"T{n}", customer_id)
        for n, customer_id in enumerate(customers)
    ]
    edge_case_amounts = {
        "LONE": [50.0],
        "FLAT": [0.1] * 7,
        "BLANK": [None, None],
        "TRIPLE": [0.1, 0.1, 0.1, 0.9],
    }
    for customer_id, amounts in edge_case_amounts.items():
        rows += [
            _generate_transaction(rng, f"{customer_id}{n}", customer_id)
            | {"amount": amount}
            for n, amount in enumerate(amounts)
        ]
    rng.shuffle(rows)
    return rows


def _generate_messages(rng: random.Random, transactions: list[dict]) -> list[dict]:
    """Generate messages in arrival order, including duplicates and malformed payloads."""
    payloads = [
        None,
        "",
        " ",
        "null",
        "[]",
        "{}",
        "{}",
        '{"amount": NaN}',
        '{"amount": "5"}',
        '{"amount": 5} x',
    ]
    for row in transactions + rng.choices(transactions, k=60) + transactions[-1:] * 40:
        fields = {name: row[name] for name in MESSAGE_SCHEMA} | {
            "transaction_dt": str(row["transaction_dt"])
        }
        fields |= rng.choice(
            [{}] * 12
            + [
                {"amount": 7.125},
                {"transaction_dt": "2024-02-30 10:00:00"},
                {"country": 1},
            ]
        )
        text = json.dumps(
            {name: value for name, value in fields.items() if rng.random() > 0.04}
        )
        payloads.append(text if rng.random() > 0.03 else text[:-9])
    rng.shuffle(payloads)
    arrival_times = (
        DST_TRANSITION
        + timedelta(
            days=rng.choice([0, 1, 9]),
            seconds=rng.choice(_OFFSET_SECONDS) + rng.choice([0, 0, 0.001]),
        )
        for _ in payloads
    )
    message_ids = rng.sample(range(10_000), len(payloads))
    return [
        {"message_id": message_id, "received_at": received_at, "payload": payload}
        for (received_at, message_id), payload in zip(
            sorted(zip(arrival_times, message_ids)), payloads
        )
    ]


def _generate_csv_lines(rng: random.Random, transactions: list[dict]) -> list[dict]:
    texts = [HEADER, HEADER, "", " ", "a;b;c", 'T1,"C1,2024-01-01 00:00:00,1,,,,,,,']
    overrides = [
        {"is_fraud": 1},
        {"amount": None},
        {"customer_id": "C2"},
        {"amount": "?"},
        {"customer_id": ""},
    ]
    override_choices = [{}] * 6 + overrides
    for row in transactions + rng.choices(transactions, k=25):
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            TRANSACTION_SCHEMA,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(row | rng.choice(override_choices))
        texts.append(buffer.getvalue().rstrip("\r\n"))
    rng.shuffle(texts)
    lines = [
        {"line_id": 3 * n, "file_name": f"drop{n % 3}.csv", "line_text": text}
        for n, text in enumerate(texts)
    ]
    return [
        *lines,
        {
            "line_id": 3 * len(lines),
            "file_name": "header_only.csv",
            "line_text": HEADER,
        },
    ]


def _generate_logged_scores(rng: random.Random, transactions: list[dict]) -> list[dict]:
    rows = []
    for row in rng.sample(transactions, 200):
        label = rng.choice([None, 0, 0, 0, 1])
        discrete_score = rng.choice([None, 0.0, 0.15, 0.35, 0.39996, 0.4, 0.55, 1.0])
        outcomes = {
            "Gradient Boosting": (label, discrete_score),
            "Random Forest": (label, discrete_score),
            "inverted": (label, rng.random() * (0.7 if label else 1)),
            "no fraud": (0, 0.1),
            "all fraud": (1, discrete_score),
            "timed out": (label, None),
        }
        rows += [
            {
                "transaction_id": row["transaction_id"],
                "model": model,
                "label": logged_label,
                "score": score,
            }
            for model, (logged_label, score) in outcomes.items()
        ] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_bundles(rng: random.Random) -> list[dict]:
    scales = {"amount": 900.0, "hours_since_last_txn": 90_000.0, "txn_count_24h": 70.0}
    live_features = [
        {
            "name": name,
            "weight": rng.uniform(-0.4, 0.6),
            "mean": 0.5,
            "scale": scales.get(name, 3.0),
        }
        for name in MODEL_FEATURES
    ]
    edge_case_features = [
        {"name": "is_fraud", "weight": 9.0, "mean": 0.1, "scale": 0.0},
        {"name": "Amount", "weight": 1.0},
        {"name": "amount_log", "weight": 0.2, "scale": 2.0},
    ]
    return [
        {"model_name": "live", "intercept": -0.5, "features": live_features},
        {
            "model_name": "strange `one`",
            "intercept": 0.0,
            "features": edge_case_features,
        },
        {
            "model_name": "saturated",
            "intercept": 1e-7,
            "features": [{"name": "amount", "weight": -50.0}],
        },
    ]


def _generate_events(rng: random.Random) -> list[dict]:
    return [
        {
            "event_id": rng.choice([0, 0, -7, 123_456_789]),
            "ts": rng.choice(
                [
                    None,
                    DST_TRANSITION + timedelta(microseconds=999_999),
                    _BASE_TIMESTAMPS[-1],
                ]
            ),
            "user_id": rng.choice([None, 3, -12, 98_765]),
            "event_type": rng.choice([None, "", "view"]),
            "value": value,
        }
        for value in (
            None,
            float("nan"),
            float("inf"),
            float("-inf"),
            0.125,
            1.015,
            -0.001,
            2999.996,
            1e308,
        )
        * 3
    ]
