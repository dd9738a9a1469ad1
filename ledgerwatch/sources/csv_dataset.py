"""Read and write the transaction dataset as CSV files with headers, using options that round-trip the data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.functions.temporal import TIME_FORMAT
from ledgerwatch.operators.ordering import with_row_number
from ledgerwatch.schemas import TRANSACTION_SCHEMA, to_ddl
from ledgerwatch.sources.storage import check_replaceable, exists, is_complete

# RFC 4180: a quote is escaped by doubling it, and there is no other escape character.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "header": True,
    "timestampNTZFormat": TIME_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Quoted fields may contain newlines, so files are not splittable. Cap the rows per file to keep tasks small.
_MAX_FILE_ROWS = 1_000_000


def write_dataset(transactions: DataFrame, path: str) -> None:
    """Overwrite the dataset at ``path``. Nulls and empty strings are both written as empty fields."""
    check_replaceable(transactions, path)
    writer = transactions.select(*TRANSACTION_SCHEMA).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_MAX_FILE_ROWS
    )
    writer.csv(path, mode="overwrite", emptyValue="")


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder with the declared schema. A header mismatch or malformed row fails the job."""
    if not exists(spark, path):
        raise FileNotFoundError(f"The dataset is missing: there is nothing at {path}.")
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        to_ddl(TRANSACTION_SCHEMA),
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def load_or_build(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the dataset, first creating it with ``build()`` only if it is missing or its write was interrupted."""
    is_partial_write = exists(spark, f"{path}/_temporary") and not is_complete(
        spark, path
    )
    if is_partial_write or not exists(spark, path):
        write_dataset(build(), path)
    return read_dataset(spark, path)


def with_file_row_number(dataset: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number in file order, without shuffling the dataset."""
    return with_row_number(
        dataset.select("*", "_metadata.file_path"), output_col, blocks=["file_path"]
    ).drop("file_path")
