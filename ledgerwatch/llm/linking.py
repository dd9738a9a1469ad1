"""Tile candidate buckets and find connected components without loading a whole bucket or component into one task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.staging import materialize_lookup, materialize

EDGE_SCHEMA = "node bigint, parent bigint"

_LINKS_IN_MEMORY = 1 << 19


def tile_buckets(
    members: DataFrame, tile_size: int, weight: Column | int = 1
) -> DataFrame:
    """Split each bucket's probe-by-member comparison matrix into tiles of about ``tile_size`` by ``tile_size``.

    ``members`` has the columns ``bucket``, ``item`` and ``is_probe``, and is scanned twice. Each output row holds two
    arrays of items, ``probes`` and ``others``. Every probe-member pair in a bucket appears in exactly one row, so
    skewed buckets are spread across tasks without dropping pairs. A large item counts as ``weight`` ordinary items.
    """

    def count_blocks(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, weight)) / tile_size), F.count_if(condition)
        )

    grid_shapes = (
        members.groupBy("bucket")
        .agg(
            count_blocks(F.col("is_probe")).alias("height"),
            count_blocks(F.lit(True)).alias("width"),
            F.count("*").alias("n"),
        )
        .filter("height > 0 and n > 1")
        .drop("n")
    )
    height, width = F.col("height"), F.col("width")
    tile_row = F.pmod(F.xxhash64("item"), height)
    tile_column = F.pmod(F.xxhash64("item"), width)

    def assign_tile(tile_id: Column, is_probe: bool) -> Column:
        return F.struct(tile_id.alias("tile"), F.lit(is_probe).alias("probing"))

    member_tiles = F.transform(
        F.sequence(F.lit(0), height - 1),
        lambda i: assign_tile(i * width + tile_column, False),
    )
    probe_tiles = F.transform(
        F.sequence(F.lit(0), width - 1),
        lambda j: assign_tile(tile_row * width + j, True),
    )
    tile_assignments = F.when(
        F.col("is_probe"), F.concat(member_tiles, probe_tiles)
    ).otherwise(member_tiles)
    return (
        members.join(materialize_lookup(grid_shapes, "bucket-shapes"), "bucket")
        .select("bucket", "item", F.inline(tile_assignments))
        .repartition("bucket", "tile")
        .groupBy("bucket", "tile")
        .agg(
            F.collect_list(F.when(F.col("probing"), F.col("item"))).alias("probes"),
            F.collect_list(F.when(~F.col("probing"), F.col("item"))).alias("others"),
        )
        .filter("size(probes) > 0")
        .select("probes", "others")
    )


def reduce_edges(
    edges: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Reduce a task's edge stream to fewer ``EDGE_SCHEMA`` rows with the same connectivity, using bounded memory."""
    buffer, n_buffered = [], 0
    for src_nodes, dst_nodes in edges:
        buffer.append(np.stack([src_nodes, dst_nodes]))
        n_buffered += len(src_nodes)
        if n_buffered >= _LINKS_IN_MEMORY:
            yield _contract_to_stars(np.hstack(buffer))
            # Carry over the last edge so that a node whose edges span the flush still connects both batches.
            buffer, n_buffered = [buffer[-1][:, -1:]], 0
    if n_buffered:
        yield _contract_to_stars(np.hstack(buffer))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``root``, the smallest node in its connected component.

    ``edges`` must follow ``EDGE_SCHEMA``. Each iteration contracts each partition's edges into stars, then points
    every node at its grandparent (pointer jumping), so the iteration count is logarithmic in the component size.
    Edges are partitioned by their larger endpoint to limit skew: the centre of a huge star is only used as a key in
    a partially aggregated minimum and in a join that adaptive query execution can split.
    """
    # A retried task may emit different but equivalent edges. Materialize them to avoid mixing output across attempts.
    edges = materialize(edges, "links")
    while True:
        partitioned_edges = edges.repartition("node").sortWithinPartitions("node")
        edges = materialize(partitioned_edges.mapInArrow(_merge, EDGE_SCHEMA), "links")
        edges_with_self_loops = edges.union(edges.select("parent", "parent"))
        roots = edges_with_self_loops.groupBy("node").agg(
            F.min("parent").alias("root"), F.max("parent").alias("rival")
        )
        roots = materialize(roots, "roots")
        if roots.filter("root != rival").count() == 0:
            return roots.drop("rival")
        parent_roots = roots.select(F.col("node").alias("parent"), "root")
        edges = edges.join(parent_roots, "parent").select(
            "node", F.col("root").alias("parent")
        )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return reduce_edges(
        (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
    )


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Connect each node directly to the smallest node in its component. ``edges`` has shape (2, n_edges)."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[root] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "parent": nodes[root[is_non_root]]}
    )
