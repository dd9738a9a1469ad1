"""Tests for append and upsert tables, key lookups, overwrite protection and the shared checkpoint directory."""

from unittest.mock import Mock

import pytest

from ledgerwatch.sources.batch_tables import AppendTable, UpsertTable
from ledgerwatch.sources.lookups import (
    build_key_range_filter,
    lookup_by_keys,
    write_sorted_if_absent,
)
from ledgerwatch.sources.storage import shared_folder, write_table
from tests.comparison import collect_rows
from tests.support import create_df, count_input_rows


def entries(spark, values):
    rows = ({"key": key, "value": value} for key, value in values.items())
    return create_df(spark, rows, {"key": "string", "value": "int"})


def make_cluster_session(checkpoint_dir):
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_replayed_batch_is_overwritten_and_uncommitted_batch_is_ignored(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    for batch_id, values in [
        (0, {"a": 1}),
        (1, {"b": 2}),
        (1, {"b": 3}),
        (10, {"c": 4}),
    ]:
        table.append(entries(spark, values), batch_id)
    uncommitted_writer = entries(spark, {"d": 5}).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(str(tmp_path / "batch_id=11"))
    assert dict(collect_rows(table.read())) == {"a": 1, "b": 3, "c": 4}
    assert dict(collect_rows(table.read(before=10))) == {"a": 1, "b": 3}
    assert collect_rows(table.latest()) == [("c", 4)]


def test_old_batches_are_read_from_compacted_blocks(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), sort_by="key", merge_every=3)
    for batch_id in [*range(1, 13), 12, 13]:
        table.append(entries(spark, {f"k{batch_id}": batch_id}), batch_id)
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "0_9",
        "9_12",
        "batch_id=12",
        "batch_id=13",
    }
    assert sorted(row.value for row in table.read().collect()) == list(range(1, 14))
    assert sorted(collect_rows(table.read_range(5, 11).drop("key"))) == [
        (n, n) for n in range(5, 11)
    ]
    assert spark.read.parquet(str(tmp_path)).count() == 13


@pytest.mark.parametrize("n_recent", [0, 5, 5000])
def test_lookup_of_recent_and_sparse_keys_skips_most_of_sorted_table(
    spark, tmp_path, n_recent
):
    keys_df = spark.range(1_000_000).selectExpr(
        "format_string('K%07d', id) AS key", "id"
    )
    table = write_sorted_if_absent(keys_df, "key", str(tmp_path / "table"))
    lookup_keys = [
        f"K{n:07}" for n in (3, 400_000, *range(1_000_000 - n_recent, 1_000_000))
    ]
    spark.sparkContext.setJobGroup(str(tmp_path), "lookup")
    matched_rows = lookup_by_keys(
        table, entries(spark, dict.fromkeys([*lookup_keys, "absent", "", None])), "key"
    ).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(row.key for row in matched_rows) == lookup_keys
    assert 0 < count_input_rows(spark, str(tmp_path)) < 100_000


def test_key_range_count_stays_bounded_with_one_long_key(spark):
    keys_df = entries(
        spark,
        dict.fromkeys([*map(str, range(5000)), "a key that is longer than the others"]),
    )
    range_filter = build_key_range_filter(keys_df, "key")
    assert (
        str(range_filter).count(">=") <= 100
        and keys_df.filter(range_filter).count() == 5001
    )


def test_upserts_and_deletes_match_dict_semantics_across_snapshots(spark, tmp_path):
    table, expected = UpsertTable(spark, str(tmp_path), ["key"], max_changes=2), {}
    batches = [
        ({"a": 1, "b": 1}, ""),
        ({"b": 2, "c": 2}, "ab"),
        ({"a": 3}, "c"),
        ({"d": None}, "b"),
        ({}, ""),
        ({"a": 6}, ""),
    ]
    for batch_id, (values, deleted_keys) in enumerate(batches):
        table.upsert(
            entries(spark, values),
            batch_id,
            removed=entries(spark, dict.fromkeys(deleted_keys)),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | values
        assert sorted(collect_rows(table.read())) == sorted(expected.items())
    assert sorted(collect_rows(table.read(before=3))) == [("a", 3), ("b", 2)]
    assert collect_rows(table.rows_for(entries(spark, {"a": 0, "b": 0}))) == [("a", 6)]
    assert not any("batch_id=2" in path for path in table.read().inputFiles())


def test_upsert_replaces_all_rows_for_key_even_when_snapshot_batch_is_replayed(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), ["key"], max_changes=0)
    table.upsert(
        entries(spark, {"a": 1, "b": 1}).union(entries(spark, {"a": 2, "b": 2})),
        table.next_batch_id(),
    )
    batch_id = table.next_batch_id()
    for _ in range(2):
        table.upsert(entries(spark, {"a": 3}), batch_id)
        assert sorted(collect_rows(table.read())) == [("a", 3), ("b", 1), ("b", 2)]


@pytest.mark.parametrize("target", ["", "notes.txt"], ids=["folder", "file"])
def test_write_table_does_not_overwrite_non_table_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(entries(spark, {"a": 1}), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_write_table_does_not_overwrite_its_own_input(spark, tmp_path):
    path = str(tmp_path / "my table")
    stored_df = write_table(entries(spark, {"a": 1}), path)
    with pytest.raises(FileExistsError, match="is an input"):
        write_table(stored_df.distinct(), path)
    assert collect_rows(stored_df) == [("a", 1)]


def test_cluster_session_uses_configured_checkpoint_dir_without_local_fallback():
    session = make_cluster_session("hdfs:///checkpoints")
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///checkpoints")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session(None))
