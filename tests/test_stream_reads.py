"""Tests that rows read per micro-batch scale with batch size, not with ledger size or stream history."""

import json
import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ledgerwatch.models.bundles import LogisticBundle, Term
from ledgerwatch.schemas import ENVELOPE_SCHEMA
from ledgerwatch.sources.lookups import write_sorted_if_absent
from ledgerwatch.sources.storage import stage
from ledgerwatch.sources.topics import FolderTopic, publish
from ledgerwatch.streaming import baselines, bursts, scoring, totals, velocity
from ledgerwatch.streaming.runner import StreamJob
from tests.comparison import collect_rows
from tests.support import (
    parse_timestamp,
    create_df,
    generate_synthetic_ledger,
    count_input_rows,
)

AMOUNT_ONLY_BUNDLE = LogisticBundle("by amount", -10.0, [Term("amount", 0.1)])
N_CUSTOMERS = 300_000


def timestamp_at_offset(seconds):
    return parse_timestamp("2024-05-01") + timedelta(seconds=seconds)


def run_bursts_batch(spark, job, events):
    """Process one batch of (customer_id, transaction_id, seconds) events and return the number of rows read."""
    topic = FolderTopic(job.path("topic"))
    payloads = (
        {
            "customer_id": customer_id,
            "transaction_id": transaction_id,
            "transaction_dt": str(timestamp_at_offset(seconds)),
        }
        for customer_id, transaction_id, seconds in events
    )
    topic.deliver(
        create_df(
            spark,
            ({"payload": json.dumps(payload)} for payload in payloads),
            ENVELOPE_SCHEMA,
        ).coalesce(1)
    )
    query = bursts.start_velocity_bursts(topic.subscribe(spark), job)
    query.awaitTermination()
    return count_input_rows(spark, query.runId)


def test_rows_read_per_batch_stay_constant_for_continuously_active_account(
    spark, tmp_path
):
    job = StreamJob(str(tmp_path))
    batches = [
        [("POOL", f"T{n:06}", n) for n in range(start, start + 1000)]
        for start in range(0, 10_000, 1000)
    ]
    rows_read = [run_bursts_batch(spark, job, batch) for batch in batches]
    assert 1000 < rows_read[-1] < 1.1 * rows_read[1]
    run_bursts_batch(spark, job, [batches[0][0], batches[4][7], ("POOL", "late", -600)])
    assert collect_rows(bursts.read_bursts(spark, job)) == [
        ("POOL", timestamp_at_offset(-600), timestamp_at_offset(9999), 10_001)
    ]


def test_duplicate_ids_count_once_per_session_when_sessions_merge(spark, tmp_path):
    rng = random.Random(1)
    job = StreamJob(str(tmp_path))
    events = []
    for _ in range(4):
        batch = [
            (f"C{rng.randrange(20)}", f"T{rng.randrange(25)}", 300 * rng.randrange(40))
            for _ in range(150)
        ]
        run_bursts_batch(spark, job, batch)
        events += batch

    sessions = defaultdict(list)
    for customer_id, transaction_id, seconds in sorted(
        events, key=lambda event: event[2]
    ):
        if (
            not sessions[customer_id]
            or seconds > sessions[customer_id][-1][-1][0] + 600
        ):
            sessions[customer_id].append([])
        sessions[customer_id][-1].append((seconds, transaction_id))
    expected = [
        (
            customer_id,
            timestamp_at_offset(session[0][0]),
            timestamp_at_offset(session[-1][0]),
            len({transaction_id for _, transaction_id in session}),
        )
        for customer_id in sessions
        for session in sessions[customer_id]
    ]
    assert sorted(collect_rows(bursts.read_bursts(spark, job, min_txns=1))) == sorted(
        expected
    )


@pytest.fixture(scope="module")
def ledger(spark):
    ledger_df = generate_synthetic_ledger(spark, N_CUSTOMERS).withColumn(
        "customer_id", F.expr("'C' || transaction_id")
    )
    return stage(ledger_df.repartition(4, "amount"), "ledger")


@pytest.mark.parametrize(
    "name", ["outcomes", "baseline updates", "baseline scorer", "velocity"]
)
def test_small_batch_avoids_full_table_scan(spark, ledger, tmp_path, name):
    topic = FolderTopic(str(tmp_path / "topic"))
    job = StreamJob(str(tmp_path / "job"))

    def start_baseline_scorer(stream_df):
        baseline_df = ledger.selectExpr(
            "customer_id", "amount AS cust_mean_amount", "1D AS cust_std_amount"
        )
        scorer = scoring.make_baseline_scorer(
            AMOUNT_ONLY_BUNDLE,
            write_sorted_if_absent(baseline_df, "customer_id", job.path("baseline")),
        )
        return scoring.start_scorer(stream_df, scorer, job)

    start_query = {
        "outcomes": lambda stream_df: totals.start_alert_outcomes(
            stream_df, ledger, AMOUNT_ONLY_BUNDLE, job
        ),
        "baseline updates": lambda stream_df: baselines.start_baseline_updates(
            stream_df, ledger, job
        ),
        "baseline scorer": start_baseline_scorer,
        "velocity": lambda stream_df: velocity.start_velocity_features(stream_df, job),
    }[name]
    if name == "velocity":
        publish(ledger, topic)
        start_query(topic.subscribe(spark)).awaitTermination()
    publish(ledger.filter("transaction_id BETWEEN 'T0001000' AND 'T0001009'"), topic)
    query = start_query(topic.subscribe(spark))
    query.awaitTermination()
    assert 10 <= count_input_rows(spark, query.runId) < N_CUSTOMERS / 5


def test_messages_without_transaction_id_add_no_deduplication_state(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    job = StreamJob(str(tmp_path / "job"))
    payloads = ["{}"] * 5 + ['{"transaction_id": "T1"}'] * 2
    topic.deliver(
        create_df(
            spark,
            (
                {"message_id": n, "payload": payload}
                for n, payload in enumerate(payloads)
            ),
            ENVELOPE_SCHEMA,
        )
    )
    query = scoring.start_deduplicating_scorer(
        topic.subscribe(spark), AMOUNT_ONLY_BUNDLE, job
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert scoring.scored_table(spark, job).read().count() == 6
