"""Tests for incoming CSV line validation and CSV dataset round trips."""

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators.ledger import filter_labelled
from ledgerwatch.plans.ledger import build_dataset_files, upsert_csv_drops
from ledgerwatch.schemas import CSV_LINE_SCHEMA, TRANSACTION_SCHEMA
from ledgerwatch.sources import csv_dataset
from ledgerwatch.sources.csv_lines import (
    HEADER,
    read_delivered_files,
    valid_lines,
    validate_lines,
)
from ledgerwatch.sources.tables import read_ledger
from tests.comparison import assert_same_rows, collect_rows
from tests.support import configured, create_df, create_ledger_df

VALID_ROW = dict(
    zip(
        TRANSACTION_SCHEMA,
        [
            "T1",
            "C1",
            "2024-02-29 10:00:00",
            "12.5",
            "Pharmacy",
            "IN",
            "10",
            "3",
            "0",
            "1",
            "",
        ],
    )
)


def make_csv_line(**overrides):
    return ",".join((VALID_ROW | overrides).values())


def create_csv_lines_df(spark, lines):
    return create_df(
        spark,
        (
            {"line_id": n, "file_name": "a.csv", "line_text": line}
            for n, line in enumerate(lines)
        ),
        CSV_LINE_SCHEMA,
    )


def generate_random_strings(alphabet, n):
    rng = random.Random(5)
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(n)]


def test_validation_reports_status_or_first_error_per_line(spark):
    # The malformed lines are synthetic test data.
    lines_by_outcome = {
        "skipped": ["", HEADER],
        "valid": [
            make_csv_line(),
            make_csv_line(
                amount='"-999999999999.99"', hour_of_day="-000000001", is_fraud='""'
            ),
            make_csv_line(transaction_id="#1", customer_id=" "),
            make_csv_line(merchant_type='"' + 'x"",' * 50_000 + '"'),
        ],
        "layout": [
            " ",
            make_csv_line() + ",",
            make_csv_line()[:-1],
            make_csv_line().replace(",", ";"),
            *(
                make_csv_line(country=text)
                for text in ['"IN', 'I"N', '"IN" ', ' "IN"', '"I"N"']
            ),
        ],
        "transaction_id": [
            make_csv_line(transaction_id=""),
            make_csv_line(transaction_id='""', amount="?"),
        ],
        "customer_id": [make_csv_line(customer_id="")],
        "transaction_dt": [
            HEADER.upper(),
            *(
                make_csv_line(transaction_dt=text)
                for text in [
                    "",
                    "2023-02-29 10:00:00",
                    "2024/02/29 10:00:00",
                    "2024-02-29",
                ]
            ),
        ],
        "amount": [
            make_csv_line(amount=text)
            for text in [
                "1.234",
                "1.",
                ".5",
                "+1",
                " 1",
                "1e3",
                "NaN",
                "1" * 13,
                "\u0661",
                '"1,5"',
            ]
        ],
        "hour_of_day": [
            make_csv_line(hour_of_day=text) for text in ["noon", "1.0", "1" * 10]
        ],
        "day_of_week": [
            make_csv_line(day_of_week="-"),
            make_csv_line(merchant_type="a\uffffb", day_of_week="x"),
        ],
        "is_online": [make_csv_line(is_online="yes")],
        "is_foreign": [make_csv_line(is_foreign="01")],
        "is_fraud": [make_csv_line(is_fraud="2"), make_csv_line(is_fraud="1 ")],
    }
    expected = {
        line: outcome for outcome, lines in lines_by_outcome.items() for line in lines
    }
    validated_df = validate_lines(create_csv_lines_df(spark, expected))
    assert (
        dict(
            collect_rows(
                validated_df.select("line_text", F.coalesce("reason", "status"))
            )
        )
        == expected
    )


def test_csv_writer_output_round_trips_special_characters(spark):
    names = generate_random_strings("\", \t\\'#a\u00e9\U0001f6d2\ufeff\uffff\x00", 2000)
    buffer = io.StringIO()
    csv.DictWriter(buffer, TRANSACTION_SCHEMA).writerows(
        VALID_ROW | {"transaction_id": name + "1", "merchant_type": name}
        for name in names
    )
    parsed_df = valid_lines(
        validate_lines(create_csv_lines_df(spark, buffer.getvalue().split("\r\n")))
    ).orderBy("line_id")
    assert collect_rows(parsed_df.select("transaction_id", "merchant_type")) == [
        (name + "1", name or None) for name in names
    ]


def test_line_ids_follow_file_name_and_line_order(spark, tmp_path):
    lines_by_file = {
        name: [
            HEADER,
            *(make_csv_line(transaction_id=f"{name}{n}") for n in range(1500)),
        ]
        for name in ("b.csv", "a.csv")
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        numbered_lines = sorted(
            collect_rows(read_delivered_files(spark, str(tmp_path)))
        )
    assert [text for _, _, text in numbered_lines] == lines_by_file[
        "a.csv"
    ] + lines_by_file["b.csv"]


def test_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = collect_rows(upsert_csv_drops(spark, awkward_dir, str(tmp_path)))
    assert_same_rows(
        collect_rows(upsert_csv_drops(spark, awkward_dir, str(tmp_path))),
        first_run_rows,
    )


def test_dataset_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    names = generate_random_strings(
        [
            '"',
            ",",
            " ",
            "\t",
            "\\",
            "\n",
            "\r",
            "#",
            "a",
            "\u00e9",
            "\U0001f6d2",
            "null",
        ],
        2000,
    )
    amounts = [0.1, -0.01, 12_345_678.9, 999_999_999_999.99, None]
    ledger_df = create_ledger_df(
        spark,
        (
            {"merchant_type": name, "amount": amounts[n % 5]}
            for n, name in enumerate(names)
        ),
    )
    csv_dataset.write_dataset(ledger_df, str(tmp_path))
    expected_df = ledger_df.withColumn(
        "merchant_type", F.expr("nullif(merchant_type, '')")
    )
    assert sorted(
        collect_rows(csv_dataset.read_dataset(spark, str(tmp_path)))
    ) == sorted(collect_rows(expected_df))


def test_dataset_files_contain_labelled_rows_in_shuffled_order(
    spark, medium_dir, tmp_path
):
    dataset_df = build_dataset_files(spark, medium_dir, str(tmp_path))
    expected_df = filter_labelled(read_ledger(spark, medium_dir)).replace("", None)
    assert_same_rows(
        collect_rows(dataset_df.drop("shuffle_pos")), collect_rows(expected_df)
    )

    written_ids = []
    for part_file in sorted(Path(tmp_path, "dataset").glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            written_ids += [row["transaction_id"] for row in csv.DictReader(file)]
    assert sorted(
        collect_rows(dataset_df.select("shuffle_pos", "transaction_id"))
    ) == list(enumerate(written_ids, start=1))
    correlations_df = dataset_df.selectExpr(
        "corr(shuffle_pos, unix_date(date(transaction_dt)))",
        "corr(shuffle_pos, is_fraud)",
    )
    assert all(abs(r) < 0.05 for r in correlations_df.first())


def test_loader_builds_dataset_only_when_missing(spark, tmp_path):
    path = str(tmp_path / "dataset")
    with pytest.raises(FileNotFoundError, match="dataset is missing"):
        csv_dataset.read_dataset(spark, path)
    assert (
        csv_dataset.load_or_build(
            spark, path, lambda: create_ledger_df(spark, [{}])
        ).count()
        == 1
    )
    assert (
        csv_dataset.load_or_build(
            spark, path, lambda: pytest.fail("built again")
        ).count()
        == 1
    )
    csv_dataset.write_dataset(create_ledger_df(spark, [{}, {}]), path)
    assert csv_dataset.read_dataset(spark, path).count() == 2
