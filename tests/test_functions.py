"""Tests for column expressions, using edge cases and pure Python reference implementations."""

import math
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, struct

from holdfast.functions import features
from holdfast.functions.csv_fields import null_if_missing, split_record
from holdfast.functions.decisions import apply_threshold
from holdfast.functions.numbers import (
    decimal_value,
    finite,
    round_half_even,
    whole_number,
)
from holdfast.functions.text import (
    matches_ignore_case,
    standardise_column_name,
    standard_name,
)
from holdfast.operators.evaluation import predicts_churn
from holdfast.session import create_local_dataframe


@pytest.fixture
def results(spark):
    """Return a helper that evaluates a column expression and maps each input value to its result."""

    def evaluate_expression(expression, values, data_type="string"):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return dict(
            zip(
                values,
                (row[0] for row in df.select(expression(col("value"))).collect()),
            )
        )

    return evaluate_expression


def parse_csv_record(line: str) -> list[str] | None:
    """Parse a CSV record one character at a time, returning ``None`` if its quoting is invalid."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted" and character == '"':
            state = "closed"
        elif state != "quoted" and character == ",":
            fields, state = [*fields, ""], "start"
        elif state == "start" and character == '"':
            state = "quoted"
        elif state == "quoted" or (state == "closed") == (character == '"'):
            fields[-1] += character
            state = "quoted" if state in ("quoted", "closed") else "plain"
        else:
            return None
    return None if state == "quoted" else fields


def test_decimal_value_parses_only_finite_decimal_strings(results):
    valid_cases = {
        "12": 12.0,
        " 12.5\t": 12.5,
        " -3\n": -3.0,
        "5.": 5.0,
        ".5": 0.5,
        "+1E3": 1000.0,
        "1e-999": 0.0,
    }
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            " ",
            ".",
            "1,204.50",
            "12d",
            "1f",
            "nan",
            "Infinity",
            "1e999",
            "0x10",
            "1 2",
            "٣",
        ]
    )
    assert (
        results(decimal_value, valid_cases | invalid_cases)
        == valid_cases | invalid_cases
    )


def test_finite_replaces_only_nan_and_infinity_with_null(results):
    expected = {
        1.7e308: 1.7e308,
        -2.5: -2.5,
        5e-324: 5e-324,
        math.inf: None,
        -math.inf: None,
        math.nan: None,
    }
    assert results(finite, expected, "double") == expected


def test_whole_number_accepts_only_32_bit_integers(results):
    expected = {
        9.0: 9,
        -1.0: -1,
        1.5: None,
        2.0**31 - 1: 2**31 - 1,
        2.0**31: None,
        1e300: None,
    }
    assert results(whole_number, expected, "double") == expected


def test_round_half_even_tolerates_floating_point_error(results):
    expected = {
        0.03125: 0.0312,
        0.09375: 0.0938,
        math.nextafter(0.03125, 1): 0.0312,
        0.031251: 0.0313,
    }
    assert (
        results(lambda value: round_half_even(value, 4), expected, "double") == expected
    )


def test_matches_ignore_case_agrees_with_python_strip_and_lower(results):
    texts = [
        "check",
        " CHECK ",
        "　checK\n",
        "che ck",
        "checks",
        "ｃheck",
        "yeſ",
        "YES",
        "​yes",
        "",
    ]
    matches = results(lambda text: matches_ignore_case(text, "check", "yes"), texts)
    assert matches == {text: text.strip().lower() in ("check", "yes") for text in texts}


def test_column_names_are_standardised_consistently_in_headers_and_schemas(results):
    expected = {
        "customerID": "customerid",
        "Monthly Charges": "monthly_charges",
        "some - feature": "some_feature",
        " tenure ": "tenure",
        "-Ä": "_ä",
        "": "",
    }
    assert (
        results(standard_name, expected)
        == expected
        == {name: standardise_column_name(name) for name in expected}
    )


def test_split_record_matches_reference_parser_on_short_records(results):
    lines = [
        "".join(characters)
        for length in range(7)
        for characters in product('a,"\n', repeat=length)
    ]
    assert results(split_record, lines) == {
        line: parse_csv_record(line) for line in lines
    }


def test_split_record_does_not_truncate_large_quoted_field(results):
    line = '"' + 'a,""' * 200_000 + '",b'
    assert results(split_record, [line])[line] == ['a,"' * 200_000, "b"]


def test_missing_value_tokens_require_exact_match(results):
    expected = {
        "": None,
        "NA": None,
        "#N/A N/A": None,
        " NA": " NA",
        "na": "na",
        " ": " ",
    }
    assert results(null_if_missing, expected) == expected


def test_tenure_groups_include_lower_bound(results):
    expected = {
        None: "nan",
        -0.5: "nan",
        0.0: "0-1yr",
        11.9: "0-1yr",
        12.0: "1-2yr",
        24.0: "2-4yr",
        72.0: "6yr+",
    }
    assert results(features.tenure_group, expected, "double") == expected


def test_avg_monthly_spend_includes_current_month(results):
    expected = {9: 45.0, 0: 450.0, -1: None, None: None, 2**31 - 1: 450 / 2**31}
    assert (
        results(
            lambda tenure: features.avg_monthly_spend(lit(450.0), tenure),
            expected,
            "int",
        )
        == expected
    )


def test_unknown_contracts_have_medium_risk(results):
    expected = {
        " Month-to-Month": 3,
        "One year": 2,
        "TWO YEAR": 1,
        "two  year": 2,
        "Unknown plan": 2,
        None: 2,
    }
    assert results(features.contract_risk_score, expected) == expected


def test_apply_threshold_uses_unrounded_probability(results):
    expected = {
        0.349996: (0.35, 0, "No Churn"),
        0.35: (0.35, 1, "Churn"),
        None: (None, None, None),
    }
    assert (
        results(
            lambda probability: struct(*apply_threshold(probability, 0.35)),
            expected,
            "double",
        )
        == expected
    )


def test_threshold_is_inclusive_in_serving_and_exclusive_in_evaluation(results):
    assert results(
        lambda score: struct(apply_threshold(score, 0.5).churn, predicts_churn(score)),
        [0.5],
        "double",
    ) == {0.5: (1, False)}
