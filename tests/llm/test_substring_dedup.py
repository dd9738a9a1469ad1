import random
from collections import Counter
from itertools import combinations

from ledgerwatch.llm import queries, substring_dedup
from ledgerwatch.llm.paragraphs import ParagraphSettings, split_paragraphs
from ledgerwatch.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    FORCE_SHUFFLE_CONF,
    assert_extra_columns_preserved,
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import configured


def get_word_ngrams(text, n):
    words = text.encode().lower().split()
    return {tuple(words[start : start + n]) for start in range(len(words) - n + 1)}


def meets_jaccard_threshold(left, right):
    return 5 * len(left & right) >= 4 * len(left | right)


def test_job_removes_long_duplicate_passages_and_preserves_unique_documents(
    spark, medium_dir
):
    result_by_id = {
        row.doc_id: row for row in queries.substring_dedup(spark, medium_dir).collect()
    }
    seen_long_ngrams, seen_short_ngrams = set(), set()
    for doc_id, text in sorted(
        read_stored_rows(medium_dir, "documents", "doc_id", "text")
    ):
        row, short_ngrams = result_by_id[doc_id], get_word_ngrams(text, 15)
        assert seen_long_ngrams.isdisjoint(get_word_ngrams(row.text, 50))
        assert row.text == text or not seen_short_ngrams.isdisjoint(short_ngrams)
        assert row.n_removed_words == len(text.split()) - len(row.text.split())
        assert all(source_id < doc_id for source_id in row.source_doc_ids)
        seen_long_ngrams |= get_word_ngrams(text, 50)
        seen_short_ngrams |= short_ngrams
    assert any(row.has_duplicates for row in result_by_id.values())


def test_removes_entire_duplicate_passages_and_handles_edge_cases(spark):
    rows = make_edge_case_documents()
    expected = make_edge_case_documents()
    for n in range(40):
        words = generate_text(("passage", n), 50 + n).split()
        prefix = generate_text((n, 1), n)
        suffix = generate_text((n, 2), 40 - n)
        rewrapped = f"{' '.join(words[:25])}\n{' '.join(words[25:]).upper()}"
        rows += [
            (n, f"first {' '.join(words)} last"),
            (100 + n, f"{prefix} {rewrapped} {suffix}"),
        ]
        expected += [rows[-2], (100 + n, f"{prefix} {suffix}".strip())]
    single_doc_text = generate_text("own", 60)
    hot_text = generate_text("hot", 60)
    unchanged_rows = [
        (200, f"{single_doc_text}\n{single_doc_text}"),
        (201, hot_text),
        (None, hot_text),
        (202, generate_text("hot", 31)),
        (9999, generate_text("one", 60)),
    ]
    rows += [
        *unchanged_rows,
        *((n, f"top\n{hot_text}\n\nend") for n in (300, *range(300, 340))),
        (400, hot_text),
    ]
    expected += [
        *unchanged_rows,
        *((n, "top\n\nend") for n in (300, *range(300, 340))),
        (400, ""),
    ]
    with configured(spark, FORCE_SHUFFLE_CONF):
        result_df = remove_repeated_passages(create_documents_df(spark, rows))
        assert to_multiset(result_df, "doc_id", "text") == Counter(expected)
        assert_extra_columns_preserved(result_df)


def test_near_duplicate_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_TILE_SIDE", 8)
    rng, lines = random.Random(1), [generate_text(n, 60) for n in range(6)]
    for n in range(150):
        words = rng.choice(lines).split()
        for position in rng.sample(range(60), rng.choice([1, 1, 2])):
            words[position] = f"edit{n}"
        lines.append(" ".join(words))
    lines += [
        f"{generate_text('quoted', 45)} {generate_text((n, 'rest'), 20)}"
        for n in range(60)
    ]
    rng.shuffle(lines)

    components = {n: {n} for n in range(len(lines))}
    shingles = [get_word_ngrams(line, 5) for line in lines]
    for left, right in combinations(components, 2):
        if meets_jaccard_threshold(shingles[left], shingles[right]):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    # Every text is shorter than sure_words, so only whole lines are compared.
    result_df = remove_repeated_passages(
        create_documents_df(spark, enumerate(lines)), ParagraphSettings(sure_words=100)
    )
    actual = {
        row.doc_id: row.removed[0].source_id
        for row in result_df.filter("text = ''").collect()
    }
    assert actual == {
        doc_id: min(members)
        for doc_id, members in components.items()
        if doc_id > min(members)
    }


def test_lsh_bands_meet_target_recall_at_similarity_threshold(spark):
    texts = [generate_text(n, 104) for n in range(2000)]
    rows = [
        *enumerate(texts),
        *((doc_id, " ".join(text.split()[:84])) for doc_id, text in enumerate(texts)),
    ]
    buckets_df = split_paragraphs(
        create_documents_df(spark, rows), ParagraphSettings()
    ).selectExpr("doc_id", "explode(bands) AS bucket")
    colliding_ids = {
        doc_id for (doc_id, _), count in to_multiset(buckets_df).items() if count == 2
    }
    assert len(colliding_ids) >= 0.99 * len(texts)


def test_empty_table(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
