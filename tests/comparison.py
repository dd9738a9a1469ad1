"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from ledgerwatch.sources.tables import TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table in ``data_dir``."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return conn


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    with connect(data_dir) as conn:
        return conn.execute(query).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def compute_pairwise_auc(scores_df: DataFrame) -> float:
    """Compute ROC AUC by brute force, as the fraction of (fraud, legitimate) pairs ranked correctly."""
    scores_pdf = scores_df.select("label", "score").toPandas()
    fraud_scores, legit_scores = (
        scores_pdf.score[scores_pdf.label == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(np.subtract.outer(fraud_scores, legit_scores)).mean() + 1) / 2


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` matches the query result. Column order matters; row order does not."""
    with connect(data_dir) as conn:
        cursor = conn.execute(query)
        assert df.columns == [column[0] for column in cursor.description]
        assert_same_rows(collect_rows(df), cursor.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    actual, expected = sorted(map(tuple, actual), key=_sort_key), sorted(
        map(tuple, expected), key=_sort_key
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    mismatches = [
        (got, wanted)
        for got, wanted in zip(actual, expected)
        if not _is_close(got, wanted)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first as (actual, expected): {mismatches[0]}"


def _sort_key(row: tuple) -> tuple:
    """Sort on exact values first, so floating-point error cannot reorder rows that have a key."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return (
            got == wanted
            or len(got) == len(wanted)
            and all(map(_is_close, got, wanted))
        )
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
