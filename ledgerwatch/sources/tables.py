"""Readers for the input tables in a data folder, each a Parquet file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch import schemas
from ledgerwatch.sources.storage import exists, get_size_bytes

LEDGER = "bank_transactions"
MESSAGES = "txn_messages"
CSV_LINES = "txn_csv_lines"
LOGGED_SCORES = "logged_scores"
MERCHANT_RATINGS = "merchant_ratings"
MODEL_BUNDLES = "model_bundles"
EVENTS = "events"

TABLE_SCHEMAS = {
    LEDGER: schemas.TRANSACTION_SCHEMA,
    MESSAGES: schemas.ENVELOPE_SCHEMA,
    CSV_LINES: schemas.CSV_LINE_SCHEMA,
    LOGGED_SCORES: schemas.LOGGED_SCORE_SCHEMA,
    MERCHANT_RATINGS: schemas.MERCHANT_RATING_SCHEMA,
    MODEL_BUNDLES: schemas.MODEL_BUNDLE_SCHEMA,
    EVENTS: schemas.EVENT_SCHEMA,
}

_MIN_TASK_BYTES = 256 << 10
_MAX_REPARTITION_BYTES = 16 << 20
_BATCH_BYTES_PER_CORE = 128 << 20


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of an input table, raising ``FileNotFoundError`` if it is missing."""
    path = f"{data_dir}/{name}.parquet"
    if not exists(spark, path):
        raise FileNotFoundError(
            f"The table {name} is missing: there is nothing at {path}."
        )
    return path


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read an input table with its schema. Set ``spread`` to repartition a small table for expensive per-row work."""
    path = table_path(spark, data_dir, name)
    df = spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[name])).parquet(path)
    return _repartition_small_table(df, path) if spread else df


def read_ledger(
    spark: SparkSession, data_dir: str, *, spread: bool = False
) -> DataFrame:
    """Read the booked transactions, including fraud labels where known."""
    return read_table(spark, data_dir, LEDGER, spread=spread)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, whole_backlog: bool = False
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files.

    A large backlog is split into micro-batches by file, which does not preserve row order. Order-sensitive jobs
    should set ``whole_backlog`` to process it in a single micro-batch.
    """
    path = table_path(spark, data_dir, name)
    reader = spark.readStream.schema(schemas.to_ddl(TABLE_SCHEMAS[name]))
    if not whole_backlog:
        reader = reader.option(
            "maxBytesPerTrigger",
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # The file source requires a folder or a glob; a single-name glob also works for single-file tables.
    return _repartition_small_table(
        reader.parquet(f"{data_dir}/{{{name}.parquet}}"), path
    )


def _repartition_small_table(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small table whose few row groups would leave most cores idle. Larger tables are never shuffled."""
    size_bytes = get_size_bytes(df.sparkSession, path)
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return (
        df.repartition(n_partitions, df.columns[0])
        if n_partitions > 1 and size_bytes < _MAX_REPARTITION_BYTES
        else df
    )
