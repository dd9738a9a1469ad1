"""Cache training data as columnar blocks, so that all fits share one scan and one JVM-to-Python transfer.

Each block holds a mask of the features that fit in int8, those features as int8, the remaining features as float64,
the labels and the seeded row hashes.
"""

import sys
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row

# Pickle this module by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_FIELDS = ["is_small", "small", "wide", "labels", "draws"]


@contextmanager
def cached_columns(rows: DataFrame) -> Iterator[RDD]:
    """Cache ``label``, ``draw`` and the ``features`` array on the executors, as one block per Arrow batch."""
    serialized = rows.mapInArrow(
        lambda batches: map(_serialize_block, batches),
        ", ".join(f"{field} binary" for field in _BLOCK_FIELDS),
    )
    blocks = serialized.rdd.map(_deserialize_block).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        # Materialize the cache up front, so that concurrent fits do not each compute the uncached blocks.
        blocks.count()
        yield blocks
    finally:
        blocks.unpersist()


def get_block_features(
    block: tuple, rows: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Return a block's selected ``rows`` (all by default) as a float64 array of shape (n_features, n_rows)."""
    is_int8, int8_features, float_features, labels, _ = block
    features = np.empty((len(is_int8), len(labels[rows])))
    features[is_int8], features[~is_int8] = (
        int8_features[:, rows],
        float_features[:, rows],
    )
    return features


def _serialize_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    features = (
        batch["features"]
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(batch), -1)
    )
    with np.errstate(invalid="ignore"):
        int8_features = features.astype(np.int8)
    is_int8 = (int8_features == features).all(axis=0)
    float_features = features.T[~is_int8]
    if not np.isfinite(float_features).all():
        raise ValueError(
            "Models cannot be fitted on features that are null, NaN or infinite."
        )
    arrays = (
        is_int8,
        int8_features.T[is_int8],
        float_features,
        batch["label"].to_numpy().astype(np.uint8),
        batch["draw"].to_numpy(),
    )
    return pa.record_batch([[array.tobytes()] for array in arrays], names=_BLOCK_FIELDS)


def _deserialize_block(row: Row) -> tuple[np.ndarray, ...]:
    labels = np.frombuffer(row.labels, np.uint8)
    row_hashes = np.frombuffer(row.draws, np.int64)
    int8_features = np.frombuffer(row.small, np.int8).reshape(-1, len(labels))
    float_features = np.frombuffer(row.wide, float).reshape(-1, len(labels))
    return (
        np.frombuffer(row.is_small, bool),
        int8_features,
        float_features,
        labels,
        row_hashes,
    )
