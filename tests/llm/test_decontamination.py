import random
import re
from collections import Counter

import pyarrow as pa

from ledgerwatch.llm import queries, sql
from ledgerwatch.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    FORCE_SHUFFLE_CONF,
    assert_columns_match_sql,
    assert_extra_columns_preserved,
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    create_df_with_extra_columns,
)
from tests.support import configured


def create_benchmark_df(spark, rows):
    return create_df_with_extra_columns(
        spark, rows, item_id=pa.int64(), text=pa.string()
    )


def tokenize(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_contamination(text, items):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        ngram_size = min(13, len(item_words))
        ngrams = {
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            matched_ids.add(item_id)
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(matched_ids - {None})),
        frozenset(hit_positions),
        contaminated,
    )


def test_job_matches_reference_sql(spark, small_dir):
    result_df = queries.benchmark_contamination(spark, small_dir)
    assert_columns_match_sql(result_df, small_dir, sql.BENCHMARK_CONTAMINATION)
    assert result_df.filter("contaminated").count() > 0


def test_matches_brute_force_across_item_lengths(spark):
    rng = random.Random(1)
    items = [(n, " ".join(rng.choices("xy", k=n))) for n in range(3, 20)]
    items += [
        (1, "ÇODE é"),
        (2, "漢字, 🙂"),
        (30, None),
        (31, "?!"),
        (None, generate_text("no id", 20)),
        items[9],
        items[9],
    ]
    items += [
        (40, generate_text("one", 30)),
        (41, generate_text("one", 14)),
        (42, generate_text("repeated", 13)),
    ]
    texts = [
        " ".join(rng.choices(["x", "Y,"], k=rng.randint(1, 200))) for _ in range(60)
    ]
    rows = [
        *enumerate(texts + [text for _, text in items]),
        *make_edge_case_documents(),
    ]
    with configured(spark, FORCE_SHUFFLE_CONF):
        actual = find_contamination(
            create_documents_df(spark, rows), create_benchmark_df(spark, items)
        ).collect()

    def normalize_row(row):
        hit_positions = frozenset(
            position for span in row.spans for position in range(*span)
        )
        return (
            row.doc_id,
            row.n_words,
            row.n_hit,
            tuple(row.item_ids),
            hit_positions,
            row.contaminated,
        )

    assert Counter(map(normalize_row, actual)) == Counter(
        (doc_id, *reference_contamination(text, items)) for doc_id, text in rows
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item_text = generate_text("item", 13)
    rows = [
        (1, f"{generate_text(1, 247)} {item_text}"),
        (2, f"{item_text} {generate_text(2, 248)}"),
        (3, generate_text("item", 12)),
    ]
    rows += [(None, item_text), (4, None)]
    clean_df = drop_contaminated(
        create_documents_df(spark, rows), create_benchmark_df(spark, [(1, item_text)])
    )
    assert to_multiset(clean_df, "doc_id") == Counter(zip([2, 3, 4]))
    assert_extra_columns_preserved(clean_df)


def test_empty_tables(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    actual = find_contamination(
        create_documents_df(spark, [(1, "a b")]), create_benchmark_df(spark, [])
    ).collect()
    assert actual == [(1, 2, 0, [], [], False)]
