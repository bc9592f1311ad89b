"""Parser tests for edge-case CSV lines and JSON payloads, with hand-written expected results."""

import pytest

from stayscope.jobs import JOBS
from tests import sample_data
from tests.helpers import collect_by_key, records
from tests.sample_data import (
    HEADER,
    START,
    csv_line,
    make_employee,
    make_manifest_row,
    payload,
)

VALID_PAYLOAD = payload(make_employee(1))

# (raw department field, raw notes field, expected status, expected department)
LINES = [
    ('R&D "Labs"', "plain", "ok", 'R&D "Labs"'),
    ("Sales", 'said "hi" today', "ok", "Sales"),
    ('5" disks', "one quote", "ok", '5" disks'),
    ('"Night, late" Desk', '""', "ok", "Night, late Desk"),
    ('R&D "Labs, North"', "a comma outside quotes", "bad_shape", None),
    ("Sales", '"cut off', "bad_shape", None),
    ("Sales", '"cut off""', "bad_shape", None),
]
PAYLOADS = {
    VALID_PAYLOAD: "ok",
    f" {VALID_PAYLOAD}\n": "ok",
    VALID_PAYLOAD + ",null] junk": "bad_profile",
    VALID_PAYLOAD + ",{}]": "bad_profile",
    VALID_PAYLOAD + f",{VALID_PAYLOAD}]": "bad_profile",
    VALID_PAYLOAD + "]": "bad_profile",
    VALID_PAYLOAD + ",": "bad_profile",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    line_template = csv_line(make_employee(1, department="{}")) + ",{}"
    tables = sample_data.make_edge_case_tables() | {
        "extract_files": [make_manifest_row(1, header=HEADER + ",notes")],
        "extract_lines": [
            (1, i, line_template.format(*case)) for i, case in enumerate(LINES)
        ],
        "profile_requests": [
            (i, 1, "live", START, text) for i, text in enumerate(PAYLOADS)
        ],
    }
    return sample_data.write_tables(tmp_path_factory.mktemp("misleading"), **tables)


def test_only_leading_quote_starts_quoted_field(spark, data_dir):
    loaded_df = JOBS["load_employee_extracts"](spark, data_dir).orderBy("line_no")
    assert loaded_df.select("status", "department").collect() == [
        case[2:] for case in LINES
    ]
    (site_stats,) = records(JOBS["stream_extract_quality"](spark, data_dir))
    assert (site_stats["n_accepted"], site_stats["n_rejected"]) == (4, 3)


@pytest.mark.parametrize("name", ["explain_profile_requests", "stream_score_profiles"])
def test_payload_must_be_exactly_one_json_object(spark, data_dir, name):
    results = collect_by_key(JOBS[name](spark, data_dir), "request_id")
    assert [results[i]["status"] for i in range(len(PAYLOADS))] == list(
        PAYLOADS.values()
    )
