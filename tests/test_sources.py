"""Tests for reading customers from files, tables and dicts. All files, including malformed ones, are synthetic."""

from itertools import product
from pathlib import Path

import pytest

from holdfast.errors import InvalidInputError, MissingColumnsError, NotFoundError
from holdfast.operators.profiling import dataset_summary
from holdfast.plans.ingestion import ingest_path
from holdfast.schema import REQUIRED_NAMES
from holdfast.session import create_local_dataframe
from holdfast.sources import datasets
from holdfast.sources.csv_files import (
    read_csv,
    read_deliveries,
    read_written_csv,
    write_csv,
)
from holdfast.sources.outputs import get_latest_committed_folder
from holdfast.sources.tables import read_table

HEADER = ",".join(REQUIRED_NAMES)
TWO_CUSTOMERS_CSV = f"""{HEADER}
007,Female,0,No,Yes,5,Yes,Yes,DSL,No,Yes,No,No,Yes,No,One year,No,Mailed check,61.25,301.4,No
012,Male,1,Yes,No,0,No,No phone service,DSL,No,No,No,No,No,No,Month-to-month,Yes,Electronic check,24.5, ,Yes
"""


@pytest.fixture
def csv_file(tmp_path):
    """Return a helper that writes text to a file in the ``in`` folder and returns its path."""

    def write(text: str, name: str = "customers.csv") -> str:
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_bytes(text.encode())
        return str(tmp_path / "in" / name)

    return write


def test_ingest_infers_types_but_keeps_ids_and_blank_totals_as_strings(spark, csv_file):
    df = datasets.ingest(spark, csv_file(TWO_CUSTOMERS_CSV))
    assert df.select(
        "customerID", "tenure", "MonthlyCharges", "TotalCharges"
    ).collect() == [
        ("007", 5, 61.25, "301.4"),
        ("012", 0, 24.5, " "),
    ]
    assert dataset_summary(df).first() == (2, 21, 0, 50.0, list(REQUIRED_NAMES))


def test_read_csv_parses_multiline_fields_and_missing_value_tokens(spark, csv_file):
    df = read_csv(spark, csv_file('a.b,note\n1,NA\nnull,"x, ""y""\nz"\n'))
    assert df.dtypes == [("a.b", "double"), ("note", "string")]
    assert df.collect() == [(1.0, None), (None, 'x, "y"\nz')]
    assert dataset_summary(df).first()[2:4] == (2, None)


@pytest.mark.parametrize("read", [datasets.ingest, ingest_path])
def test_single_file_ingest_raises_on_missing_or_invalid_file(
    spark, csv_file, tmp_path, read
):
    with pytest.raises(NotFoundError, match="not found"):
        read(spark, str(tmp_path / "absent.csv"))
    for name, text in {"empty.csv": "", "header.csv": HEADER}.items():
        with pytest.raises(InvalidInputError, match="zero rows"):
            read(spark, csv_file(text, name))
    with pytest.raises(MissingColumnsError, match="tenure, Churn"):
        read(
            spark,
            csv_file(
                TWO_CUSTOMERS_CSV.replace("tenure", "Tenure").replace("Churn", "left")
            ),
        )


@pytest.mark.parametrize("read", [datasets.ingest, ingest_path])
@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        ({10: '10,"unclosed'}, "Line 11 of .*customers.csv has bad quoting"),
        (
            {10: '10,"unclosed', 900: '900,"again'},
            "Line 11 of .*customers.csv has bad quoting",
        ),
        (
            {500: "500,1,204.50"},
            "Line 501 of .*customers.csv has 3 fields, but its header has 2",
        ),
    ],
)
def test_malformed_line_error_includes_file_and_line_number(
    spark, csv_file, read, damage, complaint
):
    lines = (
        {0: "id,total"}
        | {number: f"{number},9.5" for number in range(1, 1001)}
        | damage
    )
    with pytest.raises(InvalidInputError, match=complaint):
        read(spark, Path(csv_file("\n".join(lines.values()))), required=())


def test_ingest_preserves_long_multiline_fields_and_large_integers(spark, csv_file):
    note = "line\r\n" * 10_001
    df = datasets.ingest(
        spark,
        Path(csv_file(f'a,b,note\r\n{10**19 + 1},{10**40 + 1},"{note}"\r\n1,2')),
        required=(),
    )
    assert df.orderBy("a").collect() == [
        (1, "2", None),
        (10**19 + 1, str(10**40 + 1), note),
    ]


def test_multiline_csv_is_parsed_in_parallel(spark, csv_file):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    expected = [
        (number, 'two\n"lines"' if number % 3 == 0 else "plain")
        for number in range(300)
    ]
    records = (f'''{number},"{note.replace('"', '""')}"''' for number, note in expected)
    df = read_csv(session, csv_file("\n".join(["number,note", *records])))
    assert df.orderBy("number").collect() == expected and len(df.inputFiles()) > 3


def test_read_csv_rejects_files_with_different_headers(spark, csv_file, tmp_path):
    csv_file("a,b\n1,2\n", "one.csv")
    csv_file("b,a\n1,2\n", "two.csv")
    with pytest.raises(InvalidInputError, match="different headers"):
        read_csv(spark, str(tmp_path / "in"))


def test_required_columns_can_be_overridden_or_disabled(spark, csv_file):
    path = csv_file("left,right\n1,2\n3,\n")
    assert datasets.ingest(spark, path, required=()).count() == 2
    audit = ingest_path(spark, path, required=["right"]).first()
    assert (audit.outcome, audit.n_rows, audit.n_missing, audit.churn_rate_pct) == (
        "ok",
        2,
        1,
        None,
    )


def test_folder_ingest_validates_each_file_independently(spark, csv_file, tmp_path):
    files = {
        "windows file.csv": "﻿" + TWO_CUSTOMERS_CSV.replace("\n", "\r\n"),
        "breaks.csv": TWO_CUSTOMERS_CSV.replace(
            "Mailed check", '"Mailed\n\n""check"""'
        ),
        "quotes.csv": TWO_CUSTOMERS_CSV.replace("Male", 'Ma"le'),
        "narrow.csv": "a\n1\n",
        "header.csv": HEADER,
        "nothing.csv": "",
    }
    for name, text in files.items():
        csv_file(text, name)
    audit_df = ingest_path(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert {
        row.file_path.rpartition("/")[2]: (row.outcome, row.n_rows)
        for row in audit_df.collect()
    } == {
        "windows%20file.csv": ("ok", 2),
        "breaks.csv": ("ok", 2),
        "quotes.csv": ("malformed", None),
        "narrow.csv": ("missing_columns", None),
        "header.csv": ("empty", None),
        "nothing.csv": ("not_found", None),
    }
    assert (
        spark.read.parquet(
            f"{get_latest_committed_folder(spark, str(tmp_path / 'out'))}/refused_files"
        ).count()
        == 4
    )


def test_record_order_is_preserved_across_input_splits(spark, csv_file):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "256")
    records = [
        f'{number},"two\nlines"' if number % 3 == 0 else f"{number},plain"
        for number in range(300)
    ]
    _, lines_df = read_deliveries(session, csv_file("\n".join(records)))
    assert [line.line_text for line in lines_df.orderBy("line_no").collect()] == records


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "".join(characters)
        for length in range(1, 5)
        for characters in product('a,"\\\n\r \0#', repeat=length)
    ]
    df = create_local_dataframe(
        spark,
        [(text, number, text) for number, text in enumerate(texts)],
        "a string, n int, b string",
    )
    write_csv(df, str(tmp_path / "out"))
    assert (
        read_written_csv(spark, str(tmp_path / "out"), df.schema).orderBy("n").collect()
        == df.collect()
    )


@pytest.mark.parametrize("suffix", ["json", "parquet", "orc"])
def test_read_dataset_infers_format_from_file_extension(spark, tmp_path, suffix):
    spark.range(3).write.format(suffix).save(str(tmp_path / f"rows.{suffix}"))
    assert sorted(
        datasets.read_dataset(spark, str(tmp_path / f"rows.{suffix}")).collect()
    ) == [(0,), (1,), (2,)]


def test_read_dataset_supports_catalog_tables(spark):
    spark.range(3).createOrReplaceTempView("three_rows")
    assert datasets.read_dataset(spark, "three_rows", "table").count() == 3
    with pytest.raises(NotFoundError):
        datasets.read_dataset(spark, "no_such_table", "table")


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(NotFoundError, match="subscribers.parquet"):
        read_table(spark, str(tmp_path), "subscribers")


def test_from_records_requires_one_or_more_dicts(spark):
    assert datasets.from_records(spark, [{"a": 1}, {"b": True}]).collect() == [
        ("1", None),
        (None, "1"),
    ]
    with pytest.raises(InvalidInputError):
        datasets.from_records(spark, [])
    with pytest.raises(TypeError):
        datasets.from_records(spark, "a customer")
