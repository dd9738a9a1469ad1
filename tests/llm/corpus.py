"""Small test corpora and assertion helpers. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.staging import BROADCAST_BYTES_SETTING

# Force the query plan of a large corpus by disabling broadcasts and shuffle partition coalescing.
FORCE_SHUFFLE_CONF = {
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "words",
    "kind",
    "count",
    "position",
    "content",
    "host",
    "size",
    "_slice",
    "a.b",
)

Document = tuple[int | None, str | None]


def generate_text(seed: object, n_words: int) -> str:
    """Generate words from random syllables, so that texts with different seeds share no word sequences."""
    rng = random.Random(str(seed))
    syllables = "ka to mi ren sul ba or the un ing es lo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Return documents with null, empty, blank and very long texts, a duplicate row, a shared ID and null IDs."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "Ünï ÇODE é 漢字 🙂 \x00 İ",
        generate_text("long", 120_000),
    ]
    duplicate_row = (first_id + 10, generate_text("repeated", 70))
    shared_id_rows = [
        (first_id + 11, generate_text("one", 60)),
        (first_id + 11, generate_text("other", 60)),
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *shared_id_rows,
        (None, generate_text("no id", 60)),
        (None, None),
    ]


def create_df_with_extra_columns(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from ``rows``, with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows],
        pa.schema(column_types),
    )
    return (
        spark.createDataFrame(table)
        .select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))
        .coalesce(3)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return create_df_with_extra_columns(
        spark, rows, doc_id=pa.int64(), text=pa.string()
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def assert_extra_columns_preserved(df: DataFrame) -> None:
    assert set(to_multiset(df, *(f"`{name}`" for name in CONFLICTING_COLUMNS))) == {
        CONFLICTING_COLUMNS
    }


def assert_columns_match_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` matches the query result, comparing only the columns the query returns."""
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(query)
        assert to_multiset(df, *expected.columns) == Counter(expected.fetchall())
