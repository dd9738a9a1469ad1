"""Tests for end-to-end workflows and the CLI."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerwatch.cli import main
from ledgerwatch.models.bundles import LogisticBundle, Term, load_bundle
from ledgerwatch.operators.features import MODEL_FEATURES
from ledgerwatch.operators.scoring import score_transactions
from ledgerwatch.plans.catalog import discover_jobs
from ledgerwatch.plans.workflows import end_to_end_run, live_scoring_run
from ledgerwatch.sources import topics
from ledgerwatch.sources.csv_dataset import write_dataset
from ledgerwatch.sources.csv_lines import HEADER
from ledgerwatch.sources.tables import LEDGER, read_ledger
from tests import awkward
from tests.comparison import assert_same_rows, collect_rows
from tests.support import SMALL_MODEL_SETTINGS, generate_synthetic_ledger


def test_run_summary_matches_ledger_and_output_tables(spark, awkward_dir, tmp_path):
    summary = collect_rows(
        end_to_end_run(spark, awkward_dir, str(tmp_path), settings=SMALL_MODEL_SETTINGS)
    )
    labels = [row["is_fraud"] for row in awkward.generate_tables()[LEDGER]]
    n_rows = len(labels)
    n_labelled = len(labels) - labels.count(None)
    n_test = -(-n_labelled // 5)
    best_row = (
        spark.read.parquet(str(tmp_path / "training/model_comparison"))
        .filter("is_best = 1")
        .first()
    )
    n_flagged = (
        spark.read.parquet(str(tmp_path / "scored")).filter("is_fraud = 1").count()
    )
    dataset_stats = (
        n_rows,
        n_labelled,
        100 * labels.count(1) / n_labelled,
        24,
        n_labelled - n_test,
        n_test,
    )
    assert_same_rows(
        summary, [(*dataset_stats, best_row.model, best_row.auc, n_rows, n_flagged)]
    )


def test_live_run_matches_batch_scoring_and_is_idempotent(spark, small_dir, tmp_path):
    for _ in range(2):
        streamed_df = live_scoring_run(
            spark, small_dir, str(tmp_path), settings=SMALL_MODEL_SETTINGS
        )
    ledger_df = read_ledger(spark, small_dir)
    bundle = load_bundle(spark, str(tmp_path / "training/bundle"))
    batch_df = score_transactions(ledger_df, bundle).withColumn(
        "model_name", F.lit(bundle.name)
    )
    assert_same_rows(
        collect_rows(streamed_df), collect_rows(batch_df.select(streamed_df.columns))
    )
    labelled_df = ledger_df.join(streamed_df.drop("is_fraud"), "transaction_id")
    mean_prob_by_label = dict(
        labelled_df.groupBy("is_fraud").avg("fraud_prob").collect()
    )
    assert mean_prob_by_label[1] > mean_prob_by_label[0]


def test_live_run_scores_each_row_exactly_once_after_publish_failure(
    spark, tmp_path, monkeypatch
):
    generate_synthetic_ledger(spark, 3000).repartition(3).write.parquet(
        str(tmp_path / f"{LEDGER}.parquet")
    )
    topic = topics.FolderTopic(str(tmp_path / "run/transactions"))
    move_into = topics.move_into

    def move_and_fail(*args):
        move_into(*args)
        raise OSError("simulated stop")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated stop"):
        patch.setattr(topics, "move_into", move_and_fail)
        live_scoring_run(
            spark, str(tmp_path), str(tmp_path / "run"), settings=SMALL_MODEL_SETTINGS
        )
    assert 0 < topic.read(spark).count() < 3000
    scored_df = live_scoring_run(
        spark, str(tmp_path), str(tmp_path / "run"), settings=SMALL_MODEL_SETTINGS
    )
    assert sorted(collect_rows(scored_df.select("transaction_id"))) == [
        (f"T{n:07}",) for n in range(3000)
    ]


def test_cli_runs_pipeline_stages_individually(spark, tmp_path, capsys, caplog):
    workdir_args = ["--workdir", str(tmp_path)]
    write_dataset(generate_synthetic_ledger(spark, 1000), str(tmp_path / "dataset"))
    assert main(["features", *workdir_args]) == 0
    assert capsys.readouterr().out.splitlines()[-24:] == list(MODEL_FEATURES)
    assert main(["train", *workdir_args, "--trees", "3", "--stages", "2"]) == 0
    for n_scored in (30, 60):
        assert main(["publish", *workdir_args, "--limit", "30"]) == 0
        assert main(["score", *workdir_args]) == 0
        assert spark.read.parquet(str(tmp_path / "scorer/scored")).count() == n_scored
    assert re.findall(r"Processed (\d+) messages", caplog.text) == ["20", "40", "60"]


def test_cli_run_without_input_reuses_existing_dataset(spark, tmp_path):
    write_dataset(generate_synthetic_ledger(spark, 200), str(tmp_path / "dataset"))
    assert (
        main(["run", "--workdir", str(tmp_path), "--trees", "2", "--stages", "1"]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "summary")).first().n_scored == 200


def test_cli_score_falls_back_to_batch_without_topic(spark, small_dir, tmp_path):
    LogisticBundle("by amount", -10.0, [Term("amount", 0.01)]).save(
        spark, str(tmp_path / "model")
    )
    options = [
        "--workdir",
        str(tmp_path),
        "--model",
        str(tmp_path / "model"),
        "--threshold",
        "0.5",
    ]
    assert main(["score", *options, "--input", f"{small_dir}/{LEDGER}.parquet"]) == 0
    flagged_df = spark.read.parquet(str(tmp_path / "scored")).filter("is_fraud = 1")
    assert (
        flagged_df.count()
        == read_ledger(spark, small_dir).filter("amount >= 1000").count()
    )


def test_cli_fails_with_clear_message_on_missing_inputs(spark, tmp_path, caplog):
    for command in ("profile", "features", "train", "publish", "run", "score"):
        assert main([command, "--workdir", str(tmp_path)]) == 1
    assert (
        caplog.text.count("dataset is missing") == 5
        and "train one first" in caplog.text
    )
    assert not list(tmp_path.iterdir())


def test_cli_ingest_loads_valid_lines_and_rejects_malformed_lines(
    spark, tmp_path, caplog
):
    # The truncated last line is synthetic test data.
    (tmp_path / "drop.csv").write_text(
        f"{HEADER}\nT1,C1,2024-01-01 00:00:00,5,,,,,,,\nT2,C1,2024-01"
    )
    assert main(["ingest", str(tmp_path / "drop.csv"), "--workdir", str(tmp_path)]) == 0
    assert "Loaded 1 lines and rejected 1" in caplog.text


def test_cli_watch_ingests_each_file_once_with_increasing_line_ids(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    for file_name, amounts in {"b.csv": [1, 2], "a.csv": [3]}.items():
        lines = (f"T1,C1,2024-01-01 00:00:00,{amount},,,,,,," for amount in amounts)
        (landing_dir / file_name).write_text("\n".join([HEADER, *lines]))
        assert main(["watch", str(landing_dir), "--workdir", str(tmp_path)]) == 0
    ingested_df = spark.read.parquet(str(tmp_path / "deliveries/transactions")).orderBy(
        "line_id"
    )
    assert collect_rows(ingested_df.select("file_name", "amount")) == [
        ("b.csv", 1),
        ("b.csv", 2),
        ("a.csv", 3),
    ]


def test_cli_lists_and_runs_jobs_by_name(spark, small_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )
    command = [
        "job",
        "class_counts",
        "--data",
        small_dir,
        "--save",
        str(tmp_path / "result"),
    ]
    assert main(command) == 0
    assert main(command) == 1, "an existing folder is not replaced"
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


def test_docs_list_all_jobs():
    jobs_doc = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    assert re.findall(r"^### `(\w+)`$", jobs_doc, re.MULTILINE) == list(discover_jobs())
