"""Intermediate tables for the corpus operators, staged in shared storage so executor loss recomputes only one step."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.sources.storage import stage

BROADCAST_BYTES_SETTING = "spark.ledgerwatch.llm.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 16 << 20
_ROW_BYTES = 64
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` to shared storage and let Spark clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return stage(rows, name)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_lookup(
    rows: DataFrame, name: str, variable_bytes: Column | int = 0
) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if its size is within the broadcast threshold.

    ``variable_bytes`` is the size of a row's strings and arrays. A table over the threshold is shuffled instead.
    Because it is materialized, it gets its own exchange, which lets adaptive query execution split skewed join keys.
    """
    table = materialize(rows, name)
    size_bytes = table.agg(F.sum(F.lit(_ROW_BYTES) + variable_bytes)).first()[0] or 0
    threshold = int(
        rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
    )
    return F.broadcast(table) if size_bytes <= threshold else table


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a 16-byte key that works for null or duplicate ids. Identical rows share it."""
    return F.unhex(
        F.md5(
            F.concat_ws(
                ":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text"
            )
        )
    )


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return ``row_key`` and the input columns, nested in a ``row`` struct to avoid clashes with internal columns."""
    return docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
