import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerwatch.llm.queries import END_OF_DOCUMENT_ID, TOKENIZER_FILE
from ledgerwatch.llm.staging import materialize
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    benchmark_text = max(
        (text for (text,) in read_stored_rows(small_dir, "benchmark", "text")), key=len
    )
    # The email address is synthetic test data.
    pii_text = f"{generate_text(4, 80)} ann@example.org"
    texts = [
        generate_text(0, 4000),
        "spam " * 200,
        generate_text(0, 4001),
        f"{generate_text(3, 80)} {benchmark_text}",
        pii_text,
    ]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), *make_edge_case_documents()]
    ).withColumn("n_chars", F.lit(0).cast("bigint"))

    rows_by_stage, input_dtypes = {}, docs_df.dtypes
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(run_stage(spark, docs_df, small_dir), name)
        rows_by_stage[name] = sorted(
            docs_df.collect(), key=lambda row: (row.doc_id is None, row.doc_id)
        )
    ids_by_stage = {
        name: [row.doc_id for row in rows] for name, rows in rows_by_stage.items()
    }

    assert ids_by_stage["quality"] == [0, 2, 3, 4, 9004, 9010, 9010, 9011, 9011, None]
    assert ids_by_stage["near_dedup"] == [0, 3, 4, 9004, 9010, 9011, 9011, None]
    assert (
        ids_by_stage["decontamination"]
        == ids_by_stage["pii"]
        == [0, 4, 9004, 9010, 9011, 9011, None]
    )
    assert [
        new.doc_id
        for old, new in zip(rows_by_stage["decontamination"], rows_by_stage["pii"])
        if old.text != new.text
    ] == [4]
    assert all(row.n_chars == len(row.text) for row in rows_by_stage["pii"])
    assert [
        row.doc_id for row in rows_by_stage["packing"] if row.piece == 0
    ] == ids_by_stage["pii"]


def test_export_writes_clean_document_tokens_and_refuses_to_overwrite(spark, tmp_path):
    clean_docs = {n: generate_text(n, 150) for n in range(40)}
    benchmark_text = generate_text("item", 30)
    rejected_docs = {
        100: clean_docs[0],
        101: "spam " * 200,
        102: benchmark_text,
        103: None,
    }
    create_documents_df(spark, (clean_docs | rejected_docs).items()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_documents_df(spark, [(1, benchmark_text)]).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    corpus_pipeline.export(spark, str(tmp_path), f"{tmp_path}/train", n_shards=2)

    sequences = spark.read.parquet(f"{tmp_path}/train").collect()
    unpacked = sorted(
        (doc_id, token_ids.tolist())
        for row in sequences
        for doc_id, token_ids in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:]),
            strict=True,
        )
    )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    encodings = tokenizer.encode_batch(
        list(clean_docs.values()), add_special_tokens=False
    )
    assert unpacked == [
        (doc_id, [*encoding.ids, END_OF_DOCUMENT_ID])
        for doc_id, encoding in zip(clean_docs, encodings)
    ]
    assert sorted(2 * row.slot + row.shard for row in sequences) == list(
        range(len(sequences))
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.export(spark, str(tmp_path), f"{tmp_path}/train")


def test_run_accepts_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents", "benchmark"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
