"""Small input tables covering edge cases. All customers, files and requests are synthetic test data."""

import json
import math
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.schema import (
    ENCODED_INPUTS,
    FEATURES,
    REQUIRED_NAMES,
    SCALED_INPUTS,
    TEXT_FEATURES,
)
from holdfast.sources.tables import SCHEMAS, table_path

CUSTOMER = dict.fromkeys(FEATURES, "No") | {
    "gender": "Female",
    "seniorcitizen": 0,
    "tenure": 7,
    "internetservice": "DSL",
    "contract": "Month-to-month",
    "paymentmethod": "Mailed check",
    "monthlycharges": 41.5,
    "totalcharges": 290.25,
}

_EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t",
    "NA",
    "nan",
    "null",
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    'mixed \\"',
    "two\nlines",
    "lone\rreturn",
    "both\r\n",
    "#hash",
    "it's ${home}",
    "\U0001f600",
    "￮",
    "Ｙes",
    "yeſ",
)
_TYPICAL_TEXTS = {
    "gender": ("Female", "Male"),
    "contract": (
        "Month-to-month",
        " MONTH-TO-MONTH\n",
        "One year",
        "Two year",
        "two  year",
    ),
    "paymentmethod": ("Electronic check", " electronic CHECK", "Mailed check"),
    "tenure_group": ("0-1yr", "1-2yr", "2-4yr", "4-6yr", "6yr+", "nan"),
}
_YES_OR_NO = ("Yes", "No", " yes ", "YES")
_NUMERIC_VALUES = {
    "seniorcitizen": (0, 0, 0, 1, 1, 2, -1, None),
    "tenure": (None, -5, -1, 0, 1, 11, 12, 23, 24, 47, 48, 71, 72, 400),
    "monthlycharges": (
        None,
        math.nan,
        math.inf,
        -math.inf,
        -3.5,
        -0.0,
        0.0,
        0.1,
        19.95,
        55.0,
        70.35,
        118.75,
        900.0,
    ),
}
_TOTAL_CHARGES_VALUES = (
    None,
    "",
    " ",
    "1,204.50",
    "12d",
    "nan",
    "inf",
    "1e999",
    "0x10",
    "٣",
    " 12.5\n",
    "5.",
    ".5",
    "+1e3",
)
_LABEL_VALUES = (
    "Yes",
    "No",
    "No",
    "No",
    " YES　",
    "no",
    "1",
    " 0 ",
    "1.0",
    "maybe",
    "",
    None,
)
_START_TIME = datetime(2026, 1, 30, 22, 30)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Append a Parquet file to each table's directory and return the data directory."""
    for name, rows in tables.items():
        table_dir = Path(table_path(str(data_dir), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


def edge_case_tables() -> dict[str, list[dict]]:
    """Generate all tables with edge-case values, ties, orphaned foreign keys and a hot key on a third of the rows."""
    rng = Random(7)
    files = generate_csv_files(rng)
    model_names = ("best_model", "challenger", "best_model", "best_model", "Best_Model")
    return {
        "subscribers": _generate_subscribers(rng),
        "extract_files": [
            {
                "file_id": file_id,
                "file_path": f"delivery-{file_id}.csv",
                "feed": rng.choice(["crm", "CRM"]),
                "exported_at": _random_timestamp(rng),
                "landed_at": _random_timestamp(rng),
            }
            for file_id in range(1, len(files))
        ],
        "extract_lines": [
            {"file_id": file_id, "line_no": 3 * position - 2, "line_text": line}
            for file_id, lines in enumerate(files)
            for position, line in reversed(list(enumerate(lines)))
        ],
        "saved_models": [
            make_saved_model(
                model_id,
                name,
                _START_TIME + timedelta(days=min(model_id, 3), microseconds=1),
            )
            for model_id, name in enumerate(model_names, 1)
        ],
        "campaigns": _generate_campaigns(),
        "campaign_rows": _generate_campaign_rows(rng),
        "score_requests": _generate_requests(rng),
        "tracked_runs": _generate_runs(rng),
        "holdout_scores": _generate_scores(rng),
    }


def degenerate_tables() -> dict[str, list[dict]]:
    """Return the edge-case tables with no served model, a single class, constant charges and mostly null features."""
    tables = edge_case_tables()
    tables["saved_models"] = [
        model for model in tables["saved_models"] if model["model_name"] != "best_model"
    ]
    for row in tables["subscribers"]:
        row.update(churn="No", monthlycharges=0.1, seniorcitizen=None)
        if not row["customerid"].endswith("1"):
            row.update(tenure=None, contract=None)
    for row in tables["holdout_scores"]:
        row.update(churned=0)
    return tables


def make_request(
    request_id: int,
    endpoint: str,
    payload: object,
    timestamp: datetime = _START_TIME,
    **columns: object,
) -> dict:
    """Build a request log row, serializing non-string payloads as JSON."""
    body = payload if isinstance(payload, str) else json.dumps(payload)
    return dict(
        request_id=request_id,
        received_at=timestamp,
        logged_at=timestamp,
        endpoint=endpoint,
        payload=body,
        **columns,
    )


def make_saved_model(model_id: int, name: str, saved_at: datetime) -> dict:
    """Build a complete saved model row with random categories and weights seeded by its ID."""
    rng = Random(model_id)
    scalers = [
        {
            "feature": feature,
            "fill_number": rng.choice([-1.0, 2.5]),
            "center": rng.random(),
            "spread": 90.0,
        }
        for feature in SCALED_INPUTS
    ]
    encoders = []
    for feature in ENCODED_INPUTS:
        known_values = {
            *_TYPICAL_TEXTS.get(feature, _YES_OR_NO),
            *rng.sample(_EDGE_CASE_TEXTS[1:], 4),
        }
        categories = sorted(known_values) if feature != "gender" else ["Female"]
        encoders.append(
            {
                "feature": feature,
                "fill_text": rng.choice(categories),
                "categories": categories,
            }
        )
    vector_size = len(scalers) + sum(
        len(encoder["categories"]) - 1 for encoder in encoders
    )
    return {
        "model_id": model_id,
        "model_name": name,
        "saved_at": saved_at,
        "scalers": scalers,
        "encoders": encoders,
        "weights": [rng.gauss(0, 0.3) for _ in range(vector_size)],
        "intercept": rng.gauss(0, 0.3),
    }


def generate_csv_files(rng: Random) -> list[list[str]]:
    """Generate valid and deliberately malformed CSV files, each as a list of lines."""

    def make_csv(
        columns: Sequence[str], n_rows: int, labels: Sequence = _LABEL_VALUES
    ) -> list[str]:
        lines = [",".join(map(_format_csv_field, columns))]
        for _ in range(n_rows):
            row = _generate_subscriber(
                rng, rng.choice(["", "001", "001", "002", "new-1", "new-2"])
            )
            row |= {
                "churn": rng.choice(labels),
                "tenure": rng.choice([3, 30, "12.0", " 1e1", 2.5, 2**31, -1]),
            }
            values = (row.pop(name.strip().lower(), "other") for name in columns)
            lines.append(",".join(map(_format_csv_field, values)))
        return lines

    required_columns = REQUIRED_NAMES
    return [
        make_csv(required_columns, 3),
        make_csv(required_columns, 45),
        [],
        ["", "  "],
        make_csv(required_columns, 0),
        make_csv(["a", "b"], 0),
        ["\t", *make_csv(required_columns[::-1], 4), "", "Yes,12.5", ",,,", "Yes,12.5"],
        make_csv([*required_columns, "Churn", "note, long", ""], 5),
        make_csv(required_columns, 8, labels=[0, 1, "1.0", "NA"]),
        make_csv(required_columns, 2, labels=[None]),
        make_csv(
            [f" {name.upper()} " for name in required_columns[1:-1]] + ["tenure"], 6
        ),
        make_csv(
            [
                "tenure",
                "Monthly Charges",
                "monthly-\tcharges",
                "TechSupport",
                "ÄRGER",
                " Churn",
            ],
            4,
        ),
        make_csv(["Contract", "TotalCharges", "PaymentMethod"], 3),
        [*make_csv(required_columns, 2), "," * len(required_columns)],
        [*make_csv(required_columns, 2), 'stray"quote,x'],
        [*make_csv(required_columns, 2), '"closed"early,x'],
        [*make_csv(required_columns, 2), '"never closed,x'],
        ['bad"header,x', "1,2"],
        [
            "whole,padded,gappy,blank,none",
            '1," -2 ",3, ,NA',
            "99999999999999999999,+4,,5,#N/A N/A",
        ],
    ]


def generate_request_payloads() -> list[str | None]:
    """Generate valid and deliberately malformed request bodies for a single customer."""
    record = json.dumps(CUSTOMER)
    numbers = [
        None,
        True,
        False,
        "true",
        "9",
        " 9.0\t",
        9.0,
        1.5,
        -1,
        -1.5,
        2,
        2**31 - 1,
        2**31,
        "12d",
        "",
        [],
        {},
    ]
    texts = [
        None,
        12,
        True,
        "",
        "12",
        "null",
        " ÿes\n\U0001f600",
        ["x"],
        {"gender": "Male"},
    ]
    overrides = [
        {name: value}
        for name in ("seniorcitizen", "tenure", "totalcharges")
        for value in numbers
    ]
    overrides += [{"gender": value} for value in texts]
    overrides += [
        {"extra": {"tenure": -1}, "threshold": 7, "customers": 1, "Tenure": "x"}
    ]
    return [
        *(json.dumps(CUSTOMER | override) for override in overrides),
        *(
            record[:-1] + suffix
            for suffix in (
                ",}",
                "",
                "}}",
                "} junk",
                "},1",
                "}]",
                "}{}",
                "/* c */}",
                "}\n ",
            )
        ),
        *(
            record[:-1] + f', "tenure": {value}}}'
            for value in ("3", "null", "NaN", "1e999", "03", "2E1", "-0", "+1")
        ),
        '{"tenure": "bad",' + record[1:].replace("gender", "\\u0067ender"),
        json.dumps(dict(reversed(CUSTOMER.items())), indent=2),
        record.replace('"', "'"),
        record.replace("Female", "Fe\nmale"),
        record.upper(),
        *(None, "", " ", "null", "3", '"text"', "[]", f"[{record}]", "{}"),
    ]


def _random_timestamp(rng: Random) -> datetime:
    return _START_TIME + timedelta(
        days=rng.randrange(5), hours=rng.randrange(3), microseconds=rng.randrange(3)
    )


def _random_features(rng: Random) -> dict:
    text_features = {
        name: rng.choice(
            _TYPICAL_TEXTS.get(name, _YES_OR_NO)
            if rng.random() < 0.8
            else _EDGE_CASE_TEXTS
        )
        for name in TEXT_FEATURES
    }
    text_features |= {
        "gender": rng.choice(["Female", "Male", None]),
        "partner": rng.choice(["Yes", None, None]),
    }
    return text_features | {
        name: rng.choice(values) for name, values in _NUMERIC_VALUES.items()
    }


def _generate_subscriber(rng: Random, customer_id: str) -> dict:
    total = (
        rng.choice(_TOTAL_CHARGES_VALUES)
        if rng.random() < 0.4
        else f"{rng.uniform(0, 900):.2f}"
    )
    note = rng.choice([*_EDGE_CASE_TEXTS, 'very, "long"\n' * 2000])
    label = rng.choice(_LABEL_VALUES)
    return {
        "customerid": customer_id,
        **_random_features(rng),
        "totalcharges": total,
        "churn": label,
        "agent_note": note,
    }


def _generate_subscribers(rng: Random) -> list[dict]:
    ids = [
        *(f"{number:03d}" for number in range(110)),
        "",
        " 001",
        "#1",
        "\U0001f600",
        "￮",
    ]
    rows = [_generate_subscriber(rng, customer_id) for customer_id in ids]
    return rows + rows[:8] + [rows[1]] * 60


def _format_csv_field(value: object) -> str:
    text = "" if value is None else str(value)
    return (
        '"' + text.replace('"', '""') + '"'
        if set(text) & set(',"\n\r') or text == "NA"
        else text
    )


def _generate_campaigns() -> list[dict]:
    settings = [
        (None, None),
        ("best_model", 0.35),
        ("challenger", 0.0),
        ("challenger", 1.0),
        ("never saved", 0.5),
        ("never saved", 1.5),
        (None, math.nan),
        (None, -0.1),
        ("best_model", 0.5),
    ]
    return [
        {
            "campaign_id": campaign_id,
            "campaign_name": None,
            "model_name": model_name,
            "threshold": threshold,
        }
        for campaign_id, (model_name, threshold) in enumerate(settings)
    ]


def _generate_campaign_rows(rng: Random) -> list[dict]:
    rows = [
        {
            "campaign_id": rng.choice([1] * 5 + [*range(8), 99, None]),
            "customerid": rng.choice(
                ["001"] * 15 + [None, "", "unknown", *(f"{n:03d}" for n in range(30))]
            ),
            "snapshot_at": rng.choice([None, _START_TIME, _random_timestamp(rng)]),
            **_random_features(rng),
            "totalcharges": rng.choice(_NUMERIC_VALUES["monthlycharges"]),
        }
        for _ in range(220)
    ]
    return [
        row | {"row_id": row_id, "loaded_at": _random_timestamp(rng)}
        for row_id, row in enumerate(rows + rows[:20])
    ]


def _generate_requests(rng: Random) -> list[dict]:
    record = json.dumps(CUSTOMER)
    customers = [
        CUSTOMER | {"tenure": tenure, "monthlycharges": 7.0 * tenure}
        for tenure in range(40)
    ]
    batches = [
        {"customers": value}
        for value in (customers, [CUSTOMER] * 3, [], None, {}, "[]", [None, 1, [], {}])
    ]
    batches += [
        {"customers": customers[:3], "threshold": value}
        for value in (0, 1, True, "0.35", None, -1, 2, "x", [])
    ]
    requests = [
        *(("/predict", None, payload) for payload in generate_request_payloads()),
        *(
            ("/predict", value, record)
            for value in ("0", "1", " .35", "", "nan", "1.01", "-0.1", "true")
        ),
        ("/predict", "2", "{"),
        *(
            ("/predict-batch", None, f'{{"customers": [{record}, {payload}]}}')
            for payload in generate_request_payloads()
        ),
        *(("/predict-batch", "junk", json.dumps(batch)) for batch in batches),
        *(
            ("/predict-batch", None, payload)
            for payload in (None, "", "[]", record, '{"threshold": 3}')
        ),
        *(
            (endpoint, None, record)
            for endpoint in ("/health", "/model-info", "/PREDICT", "/predict/") * 4
        ),
    ]
    rows = [
        {
            "request_id": request_id,
            "caller_id": rng.choice([None, 1, 1, 2, 3, request_id]),
            "received_at": _random_timestamp(rng),
            "logged_at": _random_timestamp(rng),
            **dict(zip(("endpoint", "threshold_param", "payload"), request)),
        }
        for request_id, request in enumerate(requests)
    ]
    return rows + rows[::9] + [rows[1]] * 90


def _generate_runs(rng: Random) -> list[dict]:
    def generate_params() -> list[dict] | None:
        names = rng.sample(["C", "depth", "Z", "é"], rng.randrange(4))
        entries = [
            {"param_name": name, "param_value": rng.choice([None, "1", "1.0"])}
            for name in names
        ]
        return entries or rng.choice([None, []])

    return [
        {
            "run_id": run_id,
            "parent_run_id": (
                None if run_id < 20 else rng.choice([0] * 10 + [*range(20), 25, 999])
            ),
            "experiment": rng.choice(["churn", "churn", "churn", "Churn"]),
            "run_name": rng.choice(["logistic_regression", "random_forest"]),
            "run_state": rng.choice(["FINISHED"] * 12 + ["FAILED", "finished"]),
            "started_at": _START_TIME + timedelta(microseconds=rng.randrange(20)),
            "ended_at": rng.choice([None, _START_TIME, _random_timestamp(rng)]),
            "params": generate_params(),
        }
        for run_id in range(100)
    ]


def _generate_scores(rng: Random) -> list[dict]:
    edge_case_scores = (
        None,
        math.nan,
        -0.1,
        1.1,
        0.0,
        1.0,
        0.35,
        0.5,
        0.5,
        0.15,
        math.nextafter(0.35, 0),
        5e-324,
    )
    rows = []
    for run_id in [*range(15, 102)] * 8 + [30] * 350:
        churned = rng.choice([0] * 8 + [1] * 6 + [-1, None])
        score = (
            rng.choice(edge_case_scores)
            if rng.random() < 0.3
            else (rng.random() + (churned == 1) * 0.6) / 1.6
        )
        customer_id = rng.choice(
            ["001"] * 20 + [None, "unknown", *(f"{number:03d}" for number in range(40))]
        )
        rows.append(
            {
                "run_id": run_id,
                "customerid": customer_id,
                "churned": churned,
                "score": score,
            }
        )
    overrides_by_run = {
        31: {"churned": 1},
        32: {"churned": 0},
        33: {"score": 0.5},
        34: {"score": None},
    }
    return [row | overrides_by_run.get(row["run_id"], {}) for row in rows + rows[:30]]
