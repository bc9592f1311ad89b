"""Builders for small test tables. All people, sites and payloads are synthetic."""

import csv
import io
import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stayscope.schema import (
    EMPLOYEE_COLUMNS,
    NUMERIC_COLUMNS,
    PROFILE_COLUMNS,
    TABLE_TYPES,
    EXPECTED_RANGES,
)

PARAMETER_TABLES = ("model_configs", "saved_models", "model_terms", "scenarios")
START = datetime(2025, 3, 3, tzinfo=UTC)
HEADER = ",".join(EMPLOYEE_COLUMNS)

CATEGORIES = {
    "gender": ["Female", "Male"],
    "marital_status": ["Divorced", "Married", "Single"],
    "department": ["Finance", "HR", "IT", "Marketing", "Sales"],
    "job_role": ["Analyst", "Assistant", "Executive", "Manager"],
    "overtime": ["No", "Yes"],
}
# Covers quoting, escapes, variable substitution, NFC and NFD forms, and non-BMP code points.
EDGE_CASE_STRINGS = [
    "",
    " Sales ",
    "sales",
    'R&D, "Labs"',
    "O'Neil\\Team",
    "${env:HOME}",
    "Qualité",
    "Qualité",
    "Ａ",
    "\U0001d400",
    "x" * 400,
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _write_parquet(path, name, rows):
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in TABLE_TYPES[name].items()]
    )
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir, **tables):
    """Write each list of dicts or tuples as a single Parquet file and return the data directory."""
    for name, rows in tables.items():
        _write_parquet(Path(data_dir, f"{name}.parquet"), name, rows)
    return str(data_dir)


def append_file(data_dir, name, rows):
    """Append a part file to a table directory, simulating an upstream write."""
    table_dir = Path(data_dir, f"{name}.parquet")
    _write_parquet(
        table_dir / f"part-{len(list(table_dir.glob('*.parquet')))}.parquet", name, rows
    )


def read_rows(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def make_employee(employee_id, **overrides):
    """Build a realistic record seeded by its ID. Overtime and low satisfaction raise attrition."""
    rng = random.Random(employee_id)
    row = {name: rng.randint(*bounds) for name, bounds in EXPECTED_RANGES.items()}
    row |= {name: rng.choice(values) for name, values in CATEGORIES.items()}
    log_odds = 1.5 * (row["overtime"] == "Yes") - 0.7 * row["job_satisfaction"]
    row["attrition"] = "Yes" if rng.random() < 1 / (1 + math.exp(-log_odds)) else "No"
    row |= {"employee_id": employee_id, **overrides}
    return {name: row[name] for name in (*EMPLOYEE_COLUMNS, *overrides)}


def csv_line(record, header=EMPLOYEE_COLUMNS, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
        record[name] for name in header
    )
    return buffer.getvalue()


def make_manifest_row(file_id, day=0, header=HEADER, site="north", expected_rows=None):
    exported_at = START + timedelta(days=day)
    return (
        file_id,
        site,
        header,
        expected_rows,
        exported_at,
        START + timedelta(days=30 - file_id),
    )


def payload(record):
    return json.dumps({name: record[name] for name in record if name != "employee_id"})


def make_edge_case_employees():
    rows = [make_employee(i) for i in range(1, 241)]
    edge_cases = [
        *({name: None} for name in EMPLOYEE_COLUMNS[1:]),
        *(
            {name: text}
            for name in ("department", "job_role")
            for text in EDGE_CASE_STRINGS * 2
        ),
        *(
            {name: text}
            for name in ("gender", "overtime", "attrition")
            for text in ("", "yes")
        ),
        dict.fromkeys(EMPLOYEE_COLUMNS[1:]),
        {"department": "Unlabelled", "job_role": "Unlabelled", "attrition": None},
        {"department": "two\nlines\r\n"},
        {"gender": "Yes", "overtime": "Male"},
        {"job_level": 0},
        {"job_level": 10},
        {"years_since_last_promotion": -1},
        {"years_at_company": 0, "project_count": 0},
        {"absenteeism": -3, "age": 99, "monthly_income": 900_000},
    ]
    rows += [
        make_employee(300 + i, **overrides) for i, overrides in enumerate(edge_cases)
    ]
    duplicates = [rows[0]] * 3 + [rows[240], rows[-9]]
    rows += [{**row, "employee_id": 900 + i} for i, row in enumerate(duplicates)]
    return [*rows, make_employee(-5), make_employee(2**62)]


def make_edge_case_extracts():
    """Return manifest rows and their extract lines, some of which are intentionally malformed."""
    notes_header = ("notes", *reversed(EMPLOYEE_COLUMNS))
    duplicate_age_header = (*EMPLOYEE_COLUMNS, "age")
    positive = make_employee(1001, attrition="Yes")
    negative = make_employee(1002, attrition="No")
    age_strings = [
        "+5",
        " 5",
        "5 ",
        "5.0",
        "1e3",
        "-",
        "1-2",
        "1,2",
        "٥",
        "007",
        "-0",
        "five",
    ]
    files = {
        make_manifest_row(1, expected_rows=2): [
            csv_line(positive),
            "",
            csv_line(negative),
        ],
        make_manifest_row(2, day=2): [
            csv_line(make_employee(1)),
            csv_line(make_employee(2, department="Legal")),
            csv_line(make_employee(2, department="Audit")),
            csv_line(make_employee(3, job_level=0)),
            csv_line(make_employee(300)),
            csv_line(make_employee(4), quoting=csv.QUOTE_ALL),
        ],
        make_manifest_row(3, day=1, site=None): [
            csv_line(make_employee(2, department="Older")),
            csv_line(make_employee(3)),
            *(
                csv_line(make_employee(1100 + i, age=text))
                for i, text in enumerate(age_strings)
            ),
            csv_line(make_employee(1200, hourly_rate=2**63)),
            csv_line(make_employee(-(2**63))),
            *(
                csv_line(make_employee(1300 + i, department=t))
                for i, t in enumerate(EDGE_CASE_STRINGS)
            ),
            csv_line(make_employee(1400, attrition="yes")),
            csv_line(make_employee(1401, age="x", gender="", attrition="?")),
            csv_line(positive) + ",",
            csv_line(positive)[:40],
            csv_line(positive).removesuffix("Yes") + '"Yes',
            csv_line(make_employee(1402, department="?")).replace("?", 'R&D "Labs"'),
            csv_line(make_employee(1403, department="?")).replace(
                "?", '"Night, late" Desk "B"'
            ),
            HEADER,
            " ",
        ],
        make_manifest_row(4, day=2, header=",".join(notes_header), site="south"): [
            csv_line(make_employee(2, notes='a, ""b"" \\' * 2000), notes_header),
            csv_line(make_employee(5, notes="", department="Solo"), notes_header),
        ],
        make_manifest_row(5, day=3, header=",".join(duplicate_age_header)): [
            csv_line(make_employee(5)) + ",not a number"
        ],
        make_manifest_row(6, header=HEADER.replace("age,", "AGE,", 1)): [
            csv_line(positive)
        ],
        make_manifest_row(7, header=None, site="(unknown)"): [csv_line(positive)],
        make_manifest_row(8, header=None): [],
        make_manifest_row(9): [],
        make_manifest_row(10): [csv_line(negative), csv_line(negative)],
        make_manifest_row(11, expected_rows=3): [
            csv_line(positive),
            csv_line(negative),
        ],
        make_manifest_row(12): [
            csv_line(positive),
            csv_line({**negative, "age": None}),
        ],
        make_manifest_row(13): [
            csv_line(positive),
            csv_line(negative),
            csv_line({**negative, "attrition": "No "}),
        ],
        make_manifest_row(14, header='"' + HEADER.replace(",", '","') + '"'): [
            csv_line({**positive, "age": "old"}),
            csv_line(negative),
        ],
    }
    lines = [
        (row[0], line_no, text)
        for row, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return list(files), [*lines, (99, 1, csv_line(positive))]


def make_edge_case_predictions():
    rng = random.Random(7)
    score_generators = {
        1: lambda y: min(1.0, 0.15 * y + 0.9 * rng.random()),
        2: lambda y: round(0.1 * y + 0.9 * rng.random(), 1),
        3: lambda y: 0.5 + (y + 3 * rng.random()) * 1e-9,
        4: lambda y: rng.choice([0.0, 0.15, 0.35, 0.5, 1.0]),
        5: lambda y: 0.25,
        6: lambda y: rng.random(),
        7: lambda y: rng.random(),
    }
    rows = []
    for config_id, generate_score in score_generators.items():
        for i in range(240):
            y_true = {6: 0, 7: 1}.get(config_id, int(rng.random() < 0.3))
            stage, fold = ("test", None) if i % 4 == 0 else ("cv", i % 5)
            scored_at = START + timedelta(minutes=rng.randrange(4000))
            employee_id = rng.randrange(400)
            rows.append(
                (
                    config_id,
                    employee_id,
                    stage,
                    fold,
                    y_true,
                    generate_score(y_true),
                    scored_at,
                )
            )
    invalid_pairs = [
        (None, 0.5),
        (-1, 0.5),
        (2, 0.5),
        (1, None),
        (1, math.nan),
        (0, -1.0),
        (0, 1.5),
    ]
    rows += [
        (1, 1, stage, 0, *values, START)
        for stage in ("cv", "test")
        for values in invalid_pairs
    ]
    rows += [(1, 1, "cv", None, 1, 0.9, START), (1, 1, "CV", 0, 1, 0.9, START)]
    rows += [(2, 1, "cv", 9, 0, 0.2, START - timedelta(microseconds=1))]
    return rows + rows[:20]


def make_edge_case_requests():
    """Return requests with a mix of valid and intentionally malformed payloads."""
    valid_record = make_employee(1)
    payloads = [
        *(payload(make_employee(i)) for i in range(40)),
        *(payload({**valid_record, "department": text}) for text in EDGE_CASE_STRINGS),
        *(
            payload({**valid_record, "age": value})
            for value in (None, "41", 41.5, True, [41], 2**63)
        ),
        *(
            payload({**valid_record, "gender": value})
            for value in (None, 1, {"a": 1}, "unknown")
        ),
        *(
            payload({k: v for k, v in valid_record.items() if k != name})
            for name in PROFILE_COLUMNS[:3]
        ),
        payload({**valid_record, "job_level": 0}),
        payload({**valid_record, "years_since_last_promotion": -1}),
        payload(
            dict(reversed(valid_record.items())) | {"comment": "}" * 5000, "AGE": "x"}
        ),
        payload({**valid_record, "comment": "cut off here"})[:-5],
        payload(valid_record)[:-1],
        payload(valid_record) + " trailing",
        payload(valid_record) + ",null] junk",
        payload(valid_record) * 2,
        f"[{payload(valid_record)}]",
        f" {payload(valid_record)}\n",
        *("", "null", "{}", None),
    ]
    tags = ["live", "cautious", "unset"]
    rows = [
        (i, i % 3 or None, tags[i % 3], START + timedelta(hours=5 * i), text)
        for i, text in enumerate(payloads)
    ]
    rows += [
        (500 + i, 1, tag, START, payload(valid_record))
        for i, tag in enumerate([None, "LIVE", "orphan"])
    ]
    return [*rows, (510, 1, None, START, None), *rows[::7]]


def model_terms(tag):
    """Return synthetic model terms in reverse order, with a zero coefficient and a magnitude tie."""
    rng = random.Random(tag)
    indicators = [
        ("department", text) for text in ["Sales", "IT", *EDGE_CASE_STRINGS[3:6]]
    ]
    terms = [
        (f"{column}_{value}", column, "indicator", value, 0.0, 1.0)
        for column, value in indicators
    ]
    terms += [
        (column, column, "binary", None, 0.0, 1.0) for column in ("gender", "overtime")
    ]
    for column in NUMERIC_COLUMNS:
        low, high = EXPECTED_RANGES[column]
        terms.append(
            (column, column, "number", None, (low + high) / 2, (high - low) / 3)
        )
    terms += [
        (column, column, "number", None, center, scale)
        for column, center, scale in [
            ("role_tenure_anomaly", 0.0, 1.0),
            ("satisfaction_composite", 2.6, 0.6),
            ("tenure_promotion_ratio", 3.4, 3.6),
            ("hours_overload", -3.5, 6.0),
            ("income_to_role_ratio", 3700.0, 4000.0),
            ("years_in_current_role_clamped", 5.2, 3.8),
        ]
    ]
    coefficients = [0.3, -0.3, 0.0, *(rng.uniform(-0.4, 0.4) for _ in terms[3:])]
    indexed_terms = enumerate(zip(terms, coefficients, strict=True), start=1)
    return [(tag, term_no, *term, value) for term_no, (term, value) in indexed_terms][
        ::-1
    ]


def make_edge_case_tables():
    files, lines = make_edge_case_extracts()
    return {
        "employees": make_edge_case_employees(),
        "extract_files": files,
        "extract_lines": lines,
        "predictions": make_edge_case_predictions(),
        "profile_requests": make_edge_case_requests(),
        "model_configs": [
            (1, "XGB_balanced", "flag_only"),
            (2, "RF_SMOTE", "flag_only"),
            (3, "LR_balanced", "exclude"),
            (4, "Other", "flag_only"),
            (5, "GB", "clamp_and_flag"),
            (6, "LR", "flag_only"),
            (8, "RF", "flag_only"),
        ],
        "saved_models": [
            ("live", "LR_balanced", "clamp_and_flag", -0.5, 0.45),
            ("cautious", "LR", "flag_only", -1.5, 0.15),
            ("unset", "LR", "exclude", -0.8, None),
        ],
        "model_terms": [
            row
            for tag in ("live", "cautious", "unset", "orphan")
            for row in model_terms(tag)
        ],
        "scenarios": [
            {"scenario_id": 1, "scenario_name": "nothing"},
            {
                "scenario_id": 2,
                "scenario_name": "it's new",
                "department": "O'Neil\\Team",
            },
            {"scenario_id": 3, "scenario_name": "stay", "years_in_current_role": 12},
            {"scenario_id": 4, "scenario_name": "unscorable", "job_level": 0},
            {
                "scenario_id": 5,
                "scenario_name": "rest",
                "overtime": "No",
                "monthly_income": 9000,
            },
        ],
    }
