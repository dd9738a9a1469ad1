import base64
import random
import re
from collections import Counter

from ledgerwatch.llm import queries, sql
from ledgerwatch.llm.quality import assess_quality, filter_by_quality
from tests.llm.corpus import (
    assert_columns_match_sql,
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import configured

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 5 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_sql(spark, small_dir):
    assert_columns_match_sql(
        queries.quality_verdicts(spark, small_dir), small_dir, sql.QUALITY_MEASURES
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "é", "<", "\n", "\r\n", "A "], k=n))
        for n in range(120)
    ]
    rows = [*enumerate(random_texts), *make_edge_case_documents()]
    assert to_multiset(
        assess_quality(create_documents_df(spark, rows)), *METRIC_COLUMNS
    ) == Counter(reference_quality_metrics(*row) for row in rows)


def test_reports_rejection_reasons_with_inclusive_thresholds(spark):
    ngram = "v w x y z"
    base64_text = base64.encodebytes(random.Random(3).randbytes(6000)).decode()
    cases = {
        generate_text(1, 9): "too_short",
        generate_text(1, 10): None,
        f"{ngram} {generate_text(2, 40)} {ngram}": None,
        f"{ngram} {generate_text(2, 39)} {ngram}": "repeated_words",
        " ".join(
            f"unchanging-prefix-of-some-length-{n}" for n in range(60)
        ): "repetitive",
        base64_text: "incompressible",
        f"{generate_text(4, 1500)} {base64_text}": "bad_chunks",
        f"{base64_text} {'=' * 8000}": "bad_chunks",
        f"{generate_text(4, 1500)} {base64_text[:2500]}": None,
        generate_text(5, 50_000): None,
    }
    verdicts = (
        assess_quality(create_documents_df(spark, enumerate(cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.reason, row.kept) for row in verdicts] == [
        (reason, reason is None) for reason in cases.values()
    ]


def test_rejects_filler_between_words_but_keeps_dialogue_and_code(spark):
    rng = random.Random(1)
    words = generate_text(6, 400).split()
    code_templates = (
        "{} = {}({}, {})",
        "if ({} < {}[{}]) {};",
        "{}.{} += '{}' * {}",
        "# {}: {} / {} - {}",
        "{}|!{}_{}?{}",
    )
    lines = [words[start : start + 4] for start in range(0, len(words), 4)]
    # The texts with filler symbols are synthetic test data.
    cases = {
        " ".join(word + rng.choice(["~~", "!!!", "++"]) for word in words): "filler",
        " :: ".join(words): "filler",
        " / ".join(
            word + rng.choice(["", "", ",", "."]) for word in words[:40]
        ): "filler",
        " :: ".join(words[:6]): None,
        "\n".join(
            f'"{first}, {second}?" {third} {fourth}.'
            for first, second, third, fourth in lines
        ): None,
        "\n".join(rng.choice(code_templates).format(*line) for line in lines): None,
        "\n".join(
            f'"{generate_text((n, 1), 5)}," {generate_text((n, 2), 3)}.'
            for n in range(80)
        ): None,
    }
    verdicts = (
        assess_quality(create_documents_df(spark, enumerate(cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.reason for row in verdicts] == list(cases.values())


def test_thresholds_keep_documents_labelled_good_and_reject_most_others(
    spark, medium_dir
):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, medium_dir).collect()
    }
    labels = read_stored_rows(medium_dir, "labels", "doc_id", "quality")
    assert all(
        verdicts[doc_id].kept
        for doc_id, is_good in labels
        if is_good and not verdicts[doc_id].base_failed
    )
    assert not any(row.kept for row in verdicts.values() if row.base_failed)
    false_positive_flags = [
        verdicts[doc_id].kept
        for doc_id, is_good in labels
        if not is_good and not verdicts[doc_id].base_failed
    ]
    assert sum(false_positive_flags) < len(false_positive_flags) / 2


def test_limits_arrow_batch_size_unless_set_in_session(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    assess_quality(create_documents_df(spark, []))
    assert spark.conf.get(conf_key) == str(4 << 20)
    with configured(spark, {conf_key: "1000"}):
        assess_quality(create_documents_df(spark, []))
        assert spark.conf.get(conf_key) == "1000"


def test_filter_preserves_columns_and_accepts_empty_table(spark):
    docs_df = create_documents_df(spark, make_edge_case_documents())
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df, "doc_id") == {
        (9004,): 1,
        (9010,): 2,
        (9011,): 2,
        (None,): 1,
    }
    assert assess_quality(create_documents_df(spark, [])).collect() == []
