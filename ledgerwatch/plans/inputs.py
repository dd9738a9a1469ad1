"""Input readers shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.models.bundles import LogisticBundle, get_bundle_by_name
from ledgerwatch.sources import tables
from ledgerwatch.sources.csv_lines import validate_lines
from ledgerwatch.sources.messages import decode_messages


def read_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the valid messages from the archived topic."""
    return decode_messages(
        tables.read_table(spark, data_dir, tables.MESSAGES, spread=True)
    )


def read_topic_stream(
    spark: SparkSession, data_dir: str, *, whole_backlog: bool = False
) -> DataFrame:
    """Read the archived topic as a stream of raw messages."""
    return tables.stream_table(
        spark, data_dir, tables.MESSAGES, whole_backlog=whole_backlog
    )


def read_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate the incoming CSV lines."""
    return validate_lines(
        tables.read_table(spark, data_dir, tables.CSV_LINES, spread=True)
    )


def load_live_bundle(spark: SparkSession, data_dir: str) -> LogisticBundle:
    """Load the bundle for the live model."""
    return get_bundle_by_name(tables.read_table(spark, data_dir, tables.MODEL_BUNDLES))
