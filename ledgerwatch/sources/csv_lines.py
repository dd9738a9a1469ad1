"""Strict, line-by-line validation of delivered CSV files.

Spark's CSV reader repairs or nulls out values it cannot parse. Senders need to know which line is invalid and why, so
files are read as text and each line is validated separately.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.temporal import parse_time
from ledgerwatch.operators.ordering import with_row_number
from ledgerwatch.schemas import CSV_LINE_SCHEMA, TRANSACTION_SCHEMA

HEADER = ",".join(TRANSACTION_SCHEMA)

# An RFC 4180 field, quoted or unquoted. Possessive quantifiers keep matching linear on very long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_LINE_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(TRANSACTION_SCHEMA) - 1}}}\z"
)

_REQUIRED_FIELDS = ("transaction_id", "customer_id", "transaction_dt")
_NUMBER_PATTERNS = {
    "amount": r"-?[0-9]{1,12}(?:\.[0-9]{1,2})?",
    "hour_of_day": r"-?[0-9]{1,9}",
    "day_of_week": r"-?[0-9]{1,9}",
    "is_online": "[01]",
    "is_foreign": "[01]",
    "is_fraud": "[01]",
}


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as numbered lines of text."""
    return number_lines(with_file_metadata(spark.read.text(path)))


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file path, file name and block offset to each line of a batch or streaming text source."""
    metadata_cols = (
        f"_metadata.{name}" for name in ("file_path", "file_name", "file_block_start")
    )
    return text_df.selectExpr(*metadata_cols, "value AS line_text")


def number_lines(lines: DataFrame, after: int = 0) -> DataFrame:
    """Assign line ids from ``after + 1`` to ``with_file_metadata`` output, ordered by file path and position."""
    numbered_df = with_row_number(
        lines, "position", blocks=["file_path", "file_block_start"]
    )
    return numbered_df.withColumn("line_id", F.col("position") + after).select(
        *CSV_LINE_SCHEMA
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the typed fields, a ``status`` and a ``reason`` to each line of a batch or streaming DataFrame.

    The status is 'skipped' (empty or header), 'valid' or 'rejected'. A rejected line's reason is 'layout' or the
    name of its first invalid field.
    """
    line = F.col("line_text")
    fields = F.when(line.rlike(_LINE_PATTERN), _split_fields(line))
    # The generator blocks predicate pushdown, so each line is split only once regardless of downstream filters.
    typed_df = lines.select(
        *CSV_LINE_SCHEMA, F.explode(F.array(fields)).alias("text")
    ).withColumns({name: _typed_field(name) for name in TRANSACTION_SCHEMA})
    is_skipped = line.isin("", HEADER)
    status = (
        F.when(is_skipped, "skipped")
        .when(F.col("reason").isNull(), "valid")
        .otherwise("rejected")
    )
    return (
        typed_df.withColumn("reason", F.when(~is_skipped, _first_validation_error()))
        .withColumn("status", status)
        .drop("text")
    )


def valid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the valid lines as typed transactions, with their source line id and file name."""
    return validated_df.filter("status = 'valid'").select(
        "line_id", "file_name", *TRANSACTION_SCHEMA
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their original text and rejection reason."""
    return validated_df.filter("status = 'rejected'").select(*CSV_LINE_SCHEMA, "reason")


def _split_fields(line: Column) -> Column:
    """Split a well-formed line into unquoted fields. Avoids ``from_csv``, which treats U+FFFF as end of line."""

    def unquote(field: Column) -> Column:
        content = F.substring(field, 2, F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def _field_text(name: str) -> Column:
    """Return the field's raw text, or null if it is empty."""
    return F.expr(f"nullif(text[{list(TRANSACTION_SCHEMA).index(name)}], '')")


def _typed_field(name: str) -> Column:
    """Cast the field to its schema type, returning null if it is empty or invalid."""
    text = _field_text(name)
    if name == "transaction_dt":
        return parse_time(text)
    if name in _NUMBER_PATTERNS:
        return F.when(
            text.rlike(rf"\A{_NUMBER_PATTERNS[name]}\z"),
            text.try_cast(TRANSACTION_SCHEMA[name]),
        )
    return text


def _first_validation_error() -> Column:
    """Return 'layout' for a malformed line, the name of the first missing or invalid field, or null if valid."""
    error = F.when(F.col("text").isNull(), "layout")
    for name in _REQUIRED_FIELDS:
        error = error.when(F.expr(f"{name} IS NULL"), name)
    for name in _NUMBER_PATTERNS:
        error = error.when(F.isnull(name) & _field_text(name).isNotNull(), name)
    return error
