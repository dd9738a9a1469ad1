"""Pipeline that converts raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages except
the last preserve the input columns, regardless of their names. Every stage accepts texts of any length and nulls in any
column, treats duplicate rows identically unless documented otherwise, and returns an empty result for empty input.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.decontamination import drop_contaminated
from ledgerwatch.llm.packing import assemble_sequences, pack_chunks
from ledgerwatch.llm.pii import replace_personal_data
from ledgerwatch.llm.quality import filter_by_quality
from ledgerwatch.llm.queries import (
    N_SHARDS,
    build_packing_manifest,
    read_corpus_table,
    get_surrogate_key,
    build_training_chunks,
)
from ledgerwatch.llm.sharding import assign_shards, write_shards
from ledgerwatch.llm.simhash import drop_near_duplicates
from ledgerwatch.llm.staging import materialize
from ledgerwatch.session import build_session
from ledgerwatch.sources.storage import exists


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, repetitive or incompressible."""
    return filter_by_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts without words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values, keeping all rows and recomputing ``n_chars`` if present."""
    masked = replace_personal_data(docs, get_surrogate_key(spark), kinds_column=None)
    return (
        masked.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else masked
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its sequence position. A text without words yields only the EOS token."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality", quality),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("pii", pii),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output to shared storage."""
    return _run_stages(spark, sf_dir, STAGES)


def export(
    spark: SparkSession, sf_dir: str, path: str, n_shards: int = N_SHARDS
) -> None:
    """Clean the documents as ``run`` does, and write their packed token ids in shuffled shards to a new ``path``."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already, and is not replaced.")
    chunks = build_training_chunks(_run_stages(spark, sf_dir, STAGES[:-1]))
    sequences = materialize(assemble_sequences(pack_chunks(chunks)), "corpus-sequences")
    write_shards(assign_shards(sequences, n_shards, key="sequence_id"), path)


def main() -> None:
    """Run ``export`` from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shards of packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    parser.add_argument(
        "--shards",
        type=int,
        default=N_SHARDS,
        help="how many shards to write (default: %(default)s)",
    )
    args = parser.parse_args()
    export(build_session(), args.data, args.output, args.shards)


def _run_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]]
) -> DataFrame:
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage_fn in stages:
        docs = materialize(stage_fn(spark, docs, sf_dir), f"corpus-{name}")
    return docs


if __name__ == "__main__":
    main()
