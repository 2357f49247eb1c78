"""Fuzz request validation against a pure Python reference, using randomly mutated synthetic payloads."""

import json
import math
import re
from random import Random

from holdfast.operators import requests
from holdfast.schema import FEATURE_TYPES, FEATURES
from holdfast.session import checkpoint, create_local_dataframe
from tests.made_up import CUSTOMER

DECIMAL_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
JSON_FRAGMENTS = (
    *"{}[]\":,\\/'.-+eE019 \t\n\f\0\u00a0\ufeff",
    "null",
    "true",
    "NaN",
    "\\u0041",
    "\\x",
    "//",
    "",
)
JSON_VALUES = (
    "0",
    "1",
    "-0.0",
    "0.1e1",
    "1e-400",
    "7" * 45,
    "0.1234567890123456789",
    '"1"',
    '"x"',
    "null",
    "false",
    "[{}]",
)


def refuse(constant: str) -> None:
    raise ValueError(constant)


def validate_number(
    value: object, maximum: float = math.inf, require_integer: bool = False
) -> float | str:
    if not (
        isinstance(value, int | float)
        or isinstance(value, str)
        and DECIMAL_PATTERN.fullmatch(value.strip())
    ):
        return "wrong_type"
    number = float(value)
    if (
        not math.isfinite(number)
        or require_integer
        and not (number.is_integer() and -(2**31) <= number < 2**31)
    ):
        return "wrong_type"
    return (
        "greater_than_equal"
        if number < 0
        else "less_than_equal" if number > maximum else number
    )


def validate_record(record: object, record_path: str, errors: dict[str, str]) -> list:
    if not isinstance(record, dict):
        errors[record_path] = "wrong_type"
        return []
    values = []
    for name, data_type in FEATURE_TYPES.items():
        value = record.get(name)
        if data_type == "string":
            error = None if isinstance(value, str) else "wrong_type"
        else:
            value = validate_number(
                value, 1 if name == "seniorcitizen" else math.inf, data_type == "int"
            )
            error = value if isinstance(value, str) else None
        if error:
            errors[f"{record_path} → {name}"] = error if name in record else "missing"
        values.append(value)
    return values


def read_batch(payload: str) -> tuple[list[list], dict[str, str]]:
    """Parse and validate a batch request, returning its records and its error types keyed by field."""
    try:
        body = json.loads(payload, parse_constant=refuse)
    except ValueError:
        return [], {"body": "json_invalid"}
    errors, customers = {}, body.get("customers")
    threshold = validate_number(body.get("threshold", 0.5), maximum=1)
    if isinstance(threshold, str):
        errors["body → threshold"] = threshold
    if not isinstance(customers, list):
        return [], errors | {
            "body → customers": "wrong_type" if "customers" in body else "missing"
        }
    records = [
        validate_record(record, f"body → customers → {index}", errors)
        for index, record in enumerate(customers)
    ]
    return [[threshold, *record] for record in records], errors


def generate_fuzzed_batch(rng: Random) -> str:
    def append_random_fields(text: str, field_names: list[str]) -> str:
        fields = (
            f', "{rng.choice(field_names)}": {rng.choice(JSON_VALUES)}'
            for _ in range(rng.choice([0, 0, 1, 40]))
        )
        return text[:-1] + "".join(fields) + "}"

    unknown_fields = [
        f"{prefix}{number}" for prefix in "zé\U0001f600" for number in range(60)
    ]
    records = ", ".join(
        append_random_fields(json.dumps(CUSTOMER), [*FEATURES, *unknown_fields])
        for _ in range(2)
    )
    text = append_random_fields(
        f'{{"threshold": 0.25, "customers": [{records}]}}',
        ["threshold", "customers", *unknown_fields],
    )
    for _ in range(rng.randrange(3)):
        offset = rng.choice(
            [0, len(text), *(match.start() for match in re.finditer(r"[^a-z]", text))]
        )
        text = (
            text[:offset]
            + rng.choice(JSON_FRAGMENTS)
            + text[offset + rng.randrange(2) :]
        )
    return text


def test_fuzzed_batch_validation_matches_python_reference(spark):
    rng = Random(11)
    payloads = [generate_fuzzed_batch(rng) for _ in range(3000)]
    expected_records, expected_errors = [], []
    for request_id, (records, errors) in enumerate(map(read_batch, payloads)):
        expected_errors += [(request_id, *error) for error in errors.items()]
        expected_records += [
            (request_id, item_no, *record)
            for item_no, record in enumerate(records)
            if not errors
        ]
    assert (
        len(expected_records) > 1000
        and len({error_type for *_, error_type in expected_errors}) == 5
    )

    rows = [
        (request_id, requests.BATCH, None, payload)
        for request_id, payload in enumerate(payloads)
    ]
    requests_df = create_local_dataframe(
        spark,
        rows,
        "request_id int, endpoint string, threshold_param string, payload string",
    )
    validated_df = checkpoint(requests.validate(checkpoint(requests_df)))
    assert sorted(
        requests.explode_field_errors(validated_df).drop("message").collect()
    ) == sorted(expected_errors)
    records = requests.records(validated_df).select(
        "request_id", "item_no", "threshold", *FEATURES
    )
    assert sorted(records.collect()) == expected_records
