import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from ledgerwatch.llm import queries, sql
from ledgerwatch.llm.license_templates import TEMPLATES
from ledgerwatch.llm.licenses import scan_licenses
from tests.llm.corpus import (
    FORCE_SHUFFLE_CONF,
    assert_columns_match_sql,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import configured


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_license_matches(text, min_containment):
    bigrams, matches = list(pairwise(tokenize(text))), set()
    templates = [
        (label, set(pairwise(tokenize(template_text))))
        for label, template_text in TEMPLATES
    ]
    for start in range(0, len(bigrams), 64):
        block = set(bigrams[start : start + 128])
        matches |= {
            (start, label, len(block & template_bigrams) / len(template_bigrams))
            for label, template_bigrams in templates
        }
    return tuple(sorted(match for match in matches if match[2] >= min_containment))


def test_job_matches_sql_phrase_counts_and_adds_template_labels(spark, medium_dir):
    result_df = queries.license_scan(spark, medium_dir)
    assert_columns_match_sql(result_df, medium_dir, sql.LICENSE_PHRASES)
    texts = dict(read_stored_rows(medium_dir, "documents", "doc_id", "text"))
    for row in result_df.collect():
        assert ("mit" in row.labels.split(",")) == (
            "under the MIT License" in texts[row.doc_id]
        )
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == 0 or 0.8 <= row.score <= 1


@pytest.mark.parametrize("min_containment", [0.3, 0.8, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, min_containment):
    rng = random.Random(1)

    def make_noisy_notice(seed):
        sampled_words = [
            word for word in rng.choice(TEMPLATES)[1].split() if rng.random() > 0.08
        ]
        return f"{generate_text(seed, rng.randint(0, 150))} {' '.join(sampled_words)}"

    rows = [
        *((n, f"{make_noisy_notice(n)}\n{make_noisy_notice(-n)}") for n in range(200)),
        *make_edge_case_documents(),
    ]
    with configured(spark, FORCE_SHUFFLE_CONF):
        actual = scan_licenses(
            create_documents_df(spark, rows), min_containment=min_containment
        ).collect()
    expected = Counter(
        (doc_id, len(tokenize(text)), reference_license_matches(text, min_containment))
        for doc_id, text in rows
    )
    assert (
        Counter(
            (row.doc_id, row.n_words, tuple(map(tuple, row.matches))) for row in actual
        )
        == expected
    )


def test_wrapped_notices_match_and_phrases_do_not_span_documents(spark):
    header = textwrap.indent(textwrap.fill(dict(TEMPLATES)["bsd"].upper(), 30), " * ")
    rows = [
        (1, f"{generate_text(1, 60)}\n{header}"),
        (2, "all rights"),
        (3, "reserved; cc"),
        (4, "by CC-BY cc, by"),
    ]
    actual = sorted(
        scan_licenses(create_documents_df(spark, rows).coalesce(1)).collect()
    )
    assert {match.label for match in actual[0].matches} == {"bsd"}
    assert [row.phrases for row in actual] == [[], [], [], [(1, "cc-by"), (3, "cc-by")]]


def test_empty_table_and_no_templates(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    assert scan_licenses(
        create_documents_df(spark, [(1, "CC BY")]), templates=()
    ).collect() == [(1, 2, [(0, "cc-by")], [])]
