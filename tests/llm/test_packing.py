import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerwatch.llm import queries, tokenizing
from ledgerwatch.llm.packing import (
    LARGE_PIECE_FRACTION,
    N_GROUPS,
    assemble_sequences,
    pack_chunks,
)
from ledgerwatch.llm.packing_plan import plan_packing
from ledgerwatch.llm.tokenizing import tokenize_and_chunk
from tests.llm.corpus import (
    FORCE_SHUFFLE_CONF,
    assert_extra_columns_preserved,
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    read_stored_rows,
    create_df_with_extra_columns,
)
from tests.support import configured


def get_tokenizer_path(file_name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def reference_chunks(rows, tokenizer_path, chunk_size):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), chunk_size)):
            chunk = token_ids[start : start + chunk_size]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def count_sequences(placements, capacity):
    """Count sequences, asserting that the (sequence, offset, length) placements have no gaps or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def count_planned_sequences(counts, capacity=4096, large_share=LARGE_PIECE_FRACTION):
    plan = plan_packing(counts, capacity, large_share, N_GROUPS)
    assert len(plan) < 10 * capacity
    return max(
        step.first_sequence + step.n_pieces // step.per_sequence for step in plan
    )


def test_job_matches_reference_tokenizer_and_packs_near_optimally(spark, medium_dir):
    chunks = list(
        reference_chunks(
            read_stored_rows(medium_dir, "documents", "doc_id", "text"),
            get_tokenizer_path(),
            4096,
        )
    )
    result_df = queries.packed_pieces(spark, medium_dir)
    expected = Counter((*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks)
    assert (
        to_multiset(result_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    n_sequences = count_sequences(
        to_multiset(result_df, "sequence_id", "offset", "length").elements(), 4096
    )
    assert n_sequences <= sum(chunk[3] for chunk in chunks) / 4096 * 1.005 + 1


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_documents_round_trip_through_packing(spark, name):
    rows = [
        *make_edge_case_documents(),
        (1, "It's ΟΔΟΣ é ́ J̌ <|endoftext|>x\x1c  12"),
        (2, "a " * 511),
    ]
    rows.append((3, "a^b ^ c"))
    with configured(spark, FORCE_SHUFFLE_CONF):
        packed_df = pack_chunks(
            tokenize_and_chunk(
                create_documents_df(spark, rows), get_tokenizer_path(name), 512, 1
            ),
            512,
        )
        sequences = assemble_sequences(packed_df).collect()
    unpacked = Counter(
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in sequences
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.length]
        )
    )
    assert unpacked == Counter(
        (chunk[0], chunk[4])
        for chunk in reference_chunks(rows, get_tokenizer_path(name), 512)
    )


def test_word_cache_is_bounded_and_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_KNOWN_BYTES", 10_000)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoder = tokenizing._Encoder(tokenizer.to_str())
    for text in [f"the {'漢字' * 100}{n % 30}" for n in range(60)]:
        (token_ids,) = encoder.encode(pa.array([text.encode()]))
        assert (
            np.frombuffer(token_ids, "<u4").tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
    assert (
        sum(words.nbytes + token_ids.nbytes for words, token_ids in encoder._known)
        < 15_000
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40)),
    st.integers(1, 12),
    st.floats(0, 1),
)
def test_plan_assigns_every_chunk_exactly_once(counts, n_groups, large_share):
    ranks, placements = [], []
    for (
        length,
        first_rank,
        n_chunks,
        first_sequence,
        per_sequence,
        offset,
    ) in plan_packing(counts, 60, large_share, n_groups):
        ranks += [(length, first_rank + n) for n in range(n_chunks)]
        placements += [
            (
                first_sequence + n // per_sequence,
                offset + n % per_sequence * length,
                length,
            )
            for n in range(n_chunks)
        ]
    assert sorted(ranks) == sorted(
        (length, rank) for length, n in counts.items() for rank in range(n)
    )
    assert {sequence_id for sequence_id, _, _ in placements} == set(
        range(count_sequences(placements, 60))
    )


def test_configuration_packing_solves_best_fit_worst_case():
    counts = {510: 6000, 270: 6000, 260: 6000, 230: 12_000}
    n_best_fit, n_hybrid, n_configuration_only = (
        count_planned_sequences(counts, 1000, share)
        for share in (1, LARGE_PIECE_FRACTION, 0.2)
    )
    assert (
        n_best_fit == 11_000 and n_hybrid < 9600 and n_configuration_only <= 9000 * 1.01
    )


def test_plan_for_billions_of_chunks_is_compact_and_near_optimal():
    rng = random.Random(1)
    sample_counts = Counter(
        min(int(rng.lognormvariate(6.4, 1.0)) + 1, 4096) for _ in range(200_000)
    )
    counts = {length: n * 100_003 for length, n in sample_counts.items()}
    assert (
        count_planned_sequences(counts)
        <= sum(length * n for length, n in counts.items()) / 4096 * 1.005
    )


def test_length_rounding_does_not_waste_capacity_without_tiny_chunks():
    rng = random.Random(2)
    counts = Counter(
        min(int(rng.lognormvariate(6.4, 1.0)) + 40, 4096) for _ in range(100_000)
    )
    assert (
        count_planned_sequences(counts)
        <= count_planned_sequences(counts, large_share=1) * 1.0005
    )


def test_packing_is_deterministic_regardless_of_partitioning_and_ties(spark):
    rows = [(n % 50 or None, 10 if n % 3 else n % 9 + 1) for n in range(300)]
    baseline_df = pack_chunks(
        create_df_with_extra_columns(spark, rows, doc_id=pa.int64(), length=pa.int64()),
        25,
    )
    count_sequences(
        to_multiset(baseline_df, "sequence_id", "offset", "length").elements(), 25
    )
    assert_extra_columns_preserved(baseline_df)
    with configured(spark, FORCE_SHUFFLE_CONF):
        assert to_multiset(
            pack_chunks(
                create_df_with_extra_columns(
                    spark, rows[::-1], doc_id=pa.int64(), length=pa.int64()
                ),
                25,
            )
        ) == to_multiset(baseline_df)


def test_accepts_empty_table_and_rejects_invalid_lengths(spark):
    assert (
        queries.build_packing_manifest(create_documents_df(spark, [])).collect() == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            create_df_with_extra_columns(
                spark, [(None,), (0,), (11,), (10,)], length=pa.int64()
            ),
            10,
        )
