"""Parquet tables written incrementally in numbered batches.

Each batch has its own partition folder, which a rewrite overwrites. Writes are therefore idempotent: a restarted job
neither loses nor duplicates rows. Readers only see committed batches.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.sources.lookups import build_key_range_filter, split_by_bloom_filter
from ledgerwatch.sources.storage import is_complete, glob_paths, stage, write_table

# Batch id of a table's initial load, which precedes a stream's batch 0.
INITIAL_BATCH = -1

_MAX_BROADCAST_KEYS = 200_000


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by batch id and readable by any Parquet reader.

    Every ``merge_every`` batches are compacted into a block, that many blocks into a larger one, and so on; the
    originals are retained. ``read`` and ``read_range`` use the blocks, so a year of batches is a few hundred folders.
    With ``sort_by``, files are sorted for lookups by that column.
    """

    spark: SparkSession
    path: str
    sort_by: str | None = None
    merge_every: int | None = 64

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and read it back, so the result is cheap to reuse and has size statistics for the optimiser."""
        output_df = rows.sortWithinPartitions(self.sort_by) if self.sort_by else rows
        written_df = write_table(output_df, self._folder(batch_id))
        if self.merge_every and batch_id > 0 and batch_id % self.merge_every == 0:
            self._merge_up_to(batch_id)
        return written_df

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return list(filter(self._is_complete, self._begun(before)))

    def last_batch_id(self, before: int | None = None) -> int | None:
        """Return the latest committed batch id, if any, without checking earlier batches."""
        return next(filter(self._is_complete, reversed(self._begun(before))), None)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` column."""
        if not batch_ids:
            raise FileNotFoundError(f"No batch has been written to {self.path} yet.")
        return self.spark.read.option("basePath", self.path).parquet(
            *map(self._folder, batch_ids)
        )

    def read_range(
        self, first: int = INITIAL_BATCH, before: int | None = None
    ) -> DataFrame:
        """Read the batches in ``[first, before)``, including the ``batch_id`` column."""
        blocks = [block for block in self._blocks(before) if block.stop > first]
        uncompacted_ids = (
            i
            for i in self._begun(before)
            if i >= first and not any(i in block for block in blocks)
        )
        uncompacted_ids = list(filter(self._is_complete, uncompacted_ids))
        if not blocks:
            return self.read_batches(uncompacted_ids)
        compacted_df = self.spark.read.parquet(*map(self._block_folder, blocks)).filter(
            F.col("batch_id") >= first
        )
        return (
            compacted_df.unionByName(self.read_batches(uncompacted_ids))
            if uncompacted_ids
            else compacted_df
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        return self.read_range(before=before).drop("batch_id")

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest committed batch."""
        last_id = self.last_batch_id(before)
        return self.read_batches([] if last_id is None else [last_id]).drop("batch_id")

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def _is_complete(self, batch_id: int) -> bool:
        return is_complete(self.spark, self._folder(batch_id))

    def _block_folder(self, block: range) -> str:
        return f"{self.path}/_merged/{block.start}_{block.stop}"

    def _begun(self, before: int | None) -> list[int]:
        batch_ids = (
            int(path.rpartition("=")[2])
            for path in glob_paths(self.spark, f"{self.path}/batch_id=*")
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def _blocks(self, before: int | None) -> list[range]:
        """Return the committed blocks that are not contained in a larger block."""
        markers = glob_paths(self.spark, f"{self.path}/_merged/*/_SUCCESS")
        committed_blocks = (
            range(*map(int, marker.split("/")[-2].split("_"))) for marker in markers
        )
        blocks = []
        for block in sorted(
            committed_blocks, key=lambda block: (block.start, -block.stop)
        ):
            if (before is None or block.stop <= before) and (
                not blocks or block.start >= blocks[-1].stop
            ):
                blocks.append(block)
        return blocks

    def _merge_up_to(self, stop: int) -> None:
        """Compact batches up to but excluding ``stop``, because the current batch may still be rewritten."""
        block_size = self.merge_every
        while stop % (block_size * self.merge_every) == 0:
            block_size *= self.merge_every
        block = range(stop - block_size, stop)
        last_id = self.last_batch_id(stop)
        if (
            last_id is not None
            and last_id in block
            and not is_complete(self.spark, self._block_folder(block))
        ):
            df = self.read_range(block.start, stop)
            compacted_df = (
                df.orderBy(self.sort_by, *df.columns)
                if self.sort_by
                else df.hint("rebalance")
            )
            write_table(compacted_df, self._block_folder(block))


class UpsertTable:
    """A merge-on-read table in which each batch replaces all rows for its keys and writes only those changes.

    A batch writes its ``rows`` and then the ``keys`` they replace, and is committed once both exist. Readers apply
    the changes to the latest of the ``snapshots``. After ``max_changes`` batches, the next one also writes a new
    snapshot, which supersedes the older folders. Key columns must not be null.

    Set ``for_lookups`` when there are few rows per key: the table is kept sorted so ``rows_for`` can skip most data.
    With ``many_rows_per_key``, readers compare keys first so that replaced rows are dropped without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_changes: int = 50,
        *,
        for_lookups: bool = False,
        many_rows_per_key: bool = False,
    ) -> None:
        self._spark, self._path = spark, path
        self._snapshots = AppendTable(spark, f"{path}/snapshots", merge_every=None)
        self._sort_by = keys[0] if for_lookups else None
        self._keys = list(keys)
        self._max_changes = max_changes
        self._many_rows_per_key = many_rows_per_key

    def is_empty(self, before: int | None = None) -> bool:
        """Return True if no batch has been committed yet."""
        return self._snapshots.last_batch_id(before) is None

    def next_batch_id(self) -> int:
        """Return the next batch id for a non-streaming write."""
        return max(self._current_batches(), default=INITIAL_BATCH - 1) + 1

    def upsert(
        self, rows: DataFrame, batch_id: int, *, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by key, and delete existing rows whose keys appear in ``removed``."""
        previous_ids = self._current_batches(batch_id)
        if not previous_ids:
            self._write_snapshot(rows, batch_id)
            return
        rows_table, keys_table = self._changes_after(previous_ids[0])
        changed_keys = rows_table.append(rows, batch_id).select(self._keys)
        if removed is not None:
            changed_keys = changed_keys.union(removed.select(self._keys))
        keys_table.append(changed_keys.distinct(), batch_id)
        if len(previous_ids) > self._max_changes:
            self._write_snapshot(self._merge([*previous_ids, batch_id]), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        return self._merge(self._current_batches(before))

    def rows_for(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read only the rows that match ``keys_df`` on whichever key columns it contains."""
        join_keys = [key for key in self._keys if key in keys_df.columns]
        return self._merge(
            self._current_batches(before), keys_df.select(join_keys).distinct()
        )

    def _write_snapshot(self, rows: DataFrame, batch_id: int) -> None:
        self._snapshots.append(
            rows.orderBy(self._keys) if self._sort_by else rows, batch_id
        )

    def _changes_after(self, snapshot_id: int) -> list[AppendTable]:
        folder = f"{self._path}/changes/after_{snapshot_id}"
        return [
            AppendTable(self._spark, f"{folder}/{name}", self._sort_by, None)
            for name in ("rows", "keys")
        ]

    def _current_batches(self, before: int | None = None) -> list[int]:
        """Return the latest snapshot id followed by later batch ids, or an empty list if there is no snapshot."""
        snapshot_id = self._snapshots.last_batch_id(before)
        if snapshot_id is None:
            return []
        _, keys_table = self._changes_after(snapshot_id)
        return [snapshot_id, *keys_table.batch_ids(before)]

    def _merge(
        self, batch_ids: Sequence[int], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Merge a snapshot with its change batches, dropping rows that a later batch replaces or deletes."""
        in_range = (
            build_key_range_filter(keys_df, self._sort_by)
            if keys_df is not None and self._sort_by
            else F.lit(True)
        )

        def read_filtered(table: AppendTable, ids: Sequence[int]) -> DataFrame:
            df = table.read_batches(ids).filter(in_range)
            return (
                df
                if keys_df is None
                else df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)
            )

        base_df = read_filtered(self._snapshots, batch_ids[:1])
        change_ids = batch_ids[1:]
        if not change_ids:
            return base_df.drop("batch_id")
        rows_table, keys_table = self._changes_after(batch_ids[0])
        if len(change_ids) > 1:
            base_df = base_df.unionByName(read_filtered(rows_table, change_ids[:-1]))
        is_stale = [F.expr(f"old.{key} = new.{key}") for key in self._keys] + [
            F.expr("old.batch_id < new.batch_id")
        ]
        changed_keys = read_filtered(keys_table, change_ids).alias("new")
        if self._many_rows_per_key and changed_keys.count() <= _MAX_BROADCAST_KEYS:
            changed_keys = F.broadcast(changed_keys)
        elif self._many_rows_per_key:
            live_keys = (
                base_df.select(*self._keys, "batch_id")
                .distinct()
                .alias("old")
                .join(changed_keys, is_stale, "left_anti")
            )
            base_df, _ = split_by_bloom_filter(
                base_df, stage(live_keys, "kept-keys"), *self._keys
            )
        unchanged_df = base_df.alias("old").join(changed_keys, is_stale, "left_anti")
        return unchanged_df.unionByName(
            read_filtered(rows_table, change_ids[-1:])
        ).drop("batch_id")
