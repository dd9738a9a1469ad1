"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, restarts and replays."""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerwatch.functions.temporal import time_literal
from ledgerwatch.models.bundles import LogisticBundle, Term
from ledgerwatch.operators.customers import (
    BROADCAST_ROWS_SETTING,
    SKEW_THRESHOLD_SETTING,
)
from ledgerwatch.plans import streams
from ledgerwatch.plans.catalog import discover_jobs
from ledgerwatch.plans.sql import definition, definition_names, with_definitions
from ledgerwatch.schemas import ENVELOPE_SCHEMA
from ledgerwatch.sources.batch_tables import AppendTable
from ledgerwatch.sources.tables import CSV_LINES, MESSAGES, MODEL_BUNDLES
from ledgerwatch.sources.topics import FolderTopic, publish
from ledgerwatch.streaming import ingest, latency, runner
from ledgerwatch.streaming.arrival_order import out_of_order_table
from ledgerwatch.streaming.runner import StreamJob
from ledgerwatch.streaming.scoring import (
    dead_letter_table,
    make_message_scorer,
    scored_table,
    start_scorer,
)
from tests import awkward
from tests.comparison import assert_matches_sql, collect_rows
from tests.support import (
    append_rows,
    parse_timestamp,
    configured,
    create_df,
    create_ledger_df,
    run_selected_concurrently,
    write_tables,
)

AMOUNT_ONLY_BUNDLE = LogisticBundle("by amount", -10.0, [Term("amount", 0.1)])


@contextmanager
def stopping_after_each_write() -> Iterator[None]:
    """Fail a job's second micro-batch once after each table write, before the batch is committed."""
    original_append = AppendTable.append
    failed_paths = set()

    def append_and_fail(table, df, batch_id):
        stored_df = original_append(table, df, batch_id)
        if batch_id == 1 and table.path not in failed_paths:
            failed_paths.add(table.path)
            raise OSError("simulated stop")
        return stored_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(AppendTable, "append", append_and_fail)
        yield


def run_in_three_batches(spark, base_dir: Path, name: str):
    """Start the job anew for each third of its input, and again after every simulated stop."""
    tables = awkward.generate_tables()
    source_table = CSV_LINES if name == "stream_ingest_csv_drops" else MESSAGES
    rows = tables.pop(source_table)
    data_dir = write_tables(base_dir / "data", **tables)
    output_dir = str(base_dir / "output")
    n_failures = 0
    for batch_index in range(3):
        append_rows(
            base_dir / "data",
            source_table,
            rows[batch_index * len(rows) // 3 : (batch_index + 1) * len(rows) // 3],
        )
        result_df = None
        while result_df is None:
            try:
                result_df = discover_jobs()[name](spark, data_dir, output_dir)
            except StreamingQueryException as error:
                assert "simulated stop" in str(error)
                n_failures += 1
    assert n_failures > 0
    return result_df, data_dir, StreamJob(output_dir)


@pytest.fixture(scope="module")
def restarted(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("restarts")

    def check_job(name):
        result_df, data_dir, _ = run_in_three_batches(spark, base_dir / name, name)
        assert_matches_sql(result_df, data_dir, definition(name))

    settings = {
        SKEW_THRESHOLD_SETTING: "25",
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with configured(spark, settings), stopping_after_each_write():
        return run_selected_concurrently(request, check_job)


@pytest.mark.parametrize(
    "name", [name for name in definition_names() if name.startswith("stream_")]
)
def test_matches_sql_after_restarts_and_batch_replays(restarted, name):
    restarted[name].result()


def test_scorer_writes_each_message_exactly_once_to_scored_or_dead_letter_table(
    spark, tmp_path
):
    with stopping_after_each_write():
        scored_df, data_dir, job = run_in_three_batches(spark, tmp_path, "stream_score")
    actual_df = scored_df.drop("scored_at")
    expected_sql = with_definitions(
        f"-- uses: scored_messages\nSELECT {', '.join(actual_df.columns)} FROM scored_messages"
    )
    assert_matches_sql(actual_df, data_dir, expected_sql)
    assert_matches_sql(
        dead_letter_table(spark, job).read(), data_dir, definition("stream_rejects")
    )
    assert all(
        re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", row.scored_at)
        for row in scored_df.collect()
    )


def test_streaming_csv_ingest_matches_batch_ingest(spark, awkward_dir, tmp_path):
    streams.stream_ingest_csv_drops(spark, awkward_dir, str(tmp_path))
    job = StreamJob(str(tmp_path))
    assert_matches_sql(
        ingest.transactions_table(spark, job).read(),
        awkward_dir,
        definition("ingest_transaction_csv"),
    )
    assert_matches_sql(
        ingest.quarantine_table(spark, job).read(),
        awkward_dir,
        definition("csv_quarantine"),
    )


def test_late_message_merges_two_bursts(spark, tmp_path):
    start = parse_timestamp("2024-05-01 23:40:00")

    def run_batch(*offsets):
        payload_template = (
            '{{"transaction_id": "T{}", "customer_id": "A", "transaction_dt": "{}"}}'
        )
        rows = [
            {
                "message_id": n,
                "received_at": start,
                "payload": payload_template.format(n, start + timedelta(seconds=n)),
            }
            for n in offsets
        ]
        append_rows(tmp_path, MESSAGES, rows)
        bursts = collect_rows(
            streams.stream_velocity_bursts(
                spark, str(tmp_path), str(tmp_path / "output")
            )
        )
        return sorted(
            ((first_ts - start).seconds, (last_ts - start).seconds, n)
            for _, first_ts, last_ts, n in bursts
        )

    assert run_batch(0, 10, 20, 1220, 1230, 1240, 9000, 9001, 9002) == [
        (0, 20, 3),
        (1220, 1240, 3),
        (9000, 9002, 3),
    ]
    assert run_batch(620) == [(0, 1240, 7), (9000, 9002, 3)]


def test_velocity_features_skip_batches_outside_lookback_window(spark, tmp_path):
    def run_batch(hour):
        received_at = parse_timestamp("2024-05-01") + timedelta(hours=hour)
        append_rows(
            tmp_path,
            MESSAGES,
            [
                {
                    "message_id": hour,
                    "received_at": received_at,
                    "payload": '{"customer_id": "A"}',
                }
            ],
        )
        features_df = streams.stream_velocity_features(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return collect_rows(
            features_df.filter(f"message_id = {hour}").select(
                "hours_since_last_txn", "txn_count_24h"
            )
        )

    assert [run_batch(hour) for hour in (0, 100)] == [[(24.0, 1)], [(100.0, 1)]]
    (tmp_path / "output/velocity_features/batch_id=0").rename(tmp_path / "archived")
    assert [run_batch(hour) for hour in (101, 124)] == [[(1.0, 2)], [(23.0, 2)]]


@pytest.mark.parametrize("backlog", [[], [1, 2]])
def test_backlog_is_skipped_on_first_start_but_not_on_restart(spark, tmp_path, backlog):
    topic = FolderTopic(str(tmp_path / "topic"))
    job = StreamJob(str(tmp_path / "scorer"))

    def publish_messages(message_ids):
        if message_ids:
            topic.deliver(
                create_df(
                    spark,
                    [{"message_id": n, "payload": "{}"} for n in message_ids],
                    ENVELOPE_SCHEMA,
                )
            )

    def run_scorer(message_ids):
        job.skip_backlog(topic.subscribe(spark))
        publish_messages(message_ids)
        start_scorer(
            topic.subscribe(spark), make_message_scorer(AMOUNT_ONLY_BUNDLE), job
        ).awaitTermination()

    publish_messages(backlog)
    run_scorer([3])
    publish_messages([4])
    run_scorer([5])
    assert sorted(
        row.message_id for row in scored_table(spark, job).read().collect()
    ) == [3, 4, 5]


def test_backlog_is_skipped_after_interrupted_first_start(spark, tmp_path, monkeypatch):
    topic = FolderTopic(str(tmp_path / "topic"))
    job = StreamJob(str(tmp_path / "scorer"))
    topic.deliver(
        create_df(spark, [{"message_id": 1, "payload": "{}"}], ENVELOPE_SCHEMA)
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(runner, "_ignore", Mock(side_effect=OSError("simulated stop")))
        job.skip_backlog(topic.subscribe(spark))
    job.skip_backlog(topic.subscribe(spark))
    topic.deliver(
        create_df(spark, [{"message_id": 2, "payload": "{}"}], ENVELOPE_SCHEMA)
    )
    start_scorer(
        topic.subscribe(spark), make_message_scorer(AMOUNT_ONLY_BUNDLE), job
    ).awaitTermination()
    assert [row.message_id for row in scored_table(spark, job).read().collect()] == [2]


@pytest.mark.parametrize(
    "name",
    ["stream_score_once", "stream_velocity_features", "stream_score_with_totals"],
)
def test_out_of_order_message_is_reported(spark, tmp_path, caplog, name):
    write_tables(tmp_path, **{MODEL_BUNDLES: awkward.generate_tables()[MODEL_BUNDLES]})
    for second in (5, 0):
        message = {
            "message_id": second,
            "payload": '{"transaction_id": "T1", "customer_id": "A"}',
        }
        append_rows(
            tmp_path,
            MESSAGES,
            [message | {"received_at": parse_timestamp(f"2024-05-01 12:00:0{second}")}],
        )
        discover_jobs()[name](spark, str(tmp_path), str(tmp_path / "output"))
    out_of_order_df = out_of_order_table(
        spark, StreamJob(str(tmp_path / "output"))
    ).read()
    assert collect_rows(out_of_order_df) == [
        (0, parse_timestamp("2024-05-01 12:00:00"))
    ]
    assert "1 messages came after later arrivals" in caplog.text


def test_skip_backlog_is_noop_after_starting_from_earliest(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    job = StreamJob(str(tmp_path / "scorer"))
    for message_id in (1, 2):
        topic.deliver(
            create_df(
                spark, [{"message_id": message_id, "payload": "{}"}], ENVELOPE_SCHEMA
            )
        )
        if message_id == 2:
            job.skip_backlog(topic.subscribe(spark))
        start_scorer(
            topic.subscribe(spark), make_message_scorer(AMOUNT_ONLY_BUNDLE), job
        ).awaitTermination()
    assert sorted(
        row.message_id for row in scored_table(spark, job).read().collect()
    ) == [1, 2]


def test_latency_summary_counts_records_within_goal(spark):
    arrival_times = [
        "2024-01-01 11:59:59.750",
        "2024-01-01 11:59:59",
        "2024-01-01 11:59:56.500",
    ]
    rows = [
        {"received_at": parse_timestamp(ts), "is_fraud": n % 2}
        for n, ts in enumerate(arrival_times)
    ]
    scored_df = create_df(
        spark, rows, {"received_at": "timestamp_ntz", "is_fraud": "int"}
    )
    summary = latency.latency_summary(
        scored_df, time_literal("2024-01-01 12:00:00")
    ).first()
    assert (summary.n_scored, summary.n_alerts, summary.n_within_goal) == (3, 1, 2)
    assert (summary.p50_seconds, summary.max_seconds) == (1.0, 3.5)


def test_overall_latency_percentiles_cover_all_batches(spark, tmp_path):
    job = StreamJob(str(tmp_path))
    schema = {"received_at": "timestamp_ntz", "is_fraud": "int"}
    for batch_id in range(4):
        readable_at = parse_timestamp("2024-01-01") + timedelta(minutes=batch_id)
        delays = [
            timedelta(seconds=tenths / 10) for tenths in range(batch_id + 1, 101, 4)
        ]
        scored_table(spark, job).append(
            create_df(
                spark, ({"received_at": readable_at - d} for d in delays), schema
            ),
            batch_id,
        )
        metrics_df = spark.range(1).select(
            F.lit(25).alias("n_scored"),
            time_literal(str(readable_at)).alias("readable_at"),
        )
        latency.latency_table(spark, job).append(metrics_df, batch_id)
    summary = latency.overall_latency_summary(spark, job).first()
    assert (
        summary.p50_seconds,
        summary.p95_seconds,
        summary.p99_seconds,
        summary.max_seconds,
    ) == (5.0, 9.5, 9.9, 10.0)
    assert (summary.n_batches, summary.n_scored, summary.within_goal_pct) == (
        4,
        100,
        10.0,
    )


def test_running_scorer_reports_latency_per_batch(spark, tmp_path, caplog):
    topic = FolderTopic(str(tmp_path / "topic"))
    job = StreamJob(str(tmp_path / "scorer"), "50 milliseconds")
    monitor = latency.make_latency_monitor(spark, job, goal_seconds=0.0)
    query = start_scorer(
        topic.subscribe(spark), make_message_scorer(AMOUNT_ONLY_BUNDLE), job, monitor
    )
    try:
        for amounts in ([5.0, 500.0], [700.0]):
            publish(
                create_ledger_df(spark, ({"amount": amount} for amount in amounts)),
                topic,
            )
            query.processAllAvailable()
    finally:
        query.stop()
    batch_metrics = (
        latency.latency_table(spark, job).read().filter("n_scored > 0").collect()
    )
    assert (
        sum(row.n_scored for row in batch_metrics),
        sum(row.n_alerts for row in batch_metrics),
    ) == (3, 2)
    assert all(0 < row.p50_seconds <= row.max_seconds < 120 for row in batch_metrics)
    assert any(
        record.levelno == logging.WARNING and record.name == latency.__name__
        for record in caplog.records
    )
