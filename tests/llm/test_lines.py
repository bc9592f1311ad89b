"""Test line deduplication against brute-force pairwise edit distances."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count

from stayscope.errors import ConfigurationError
from stayscope.llm.edit_distance import banded_edit_distance
from stayscope.llm.lines import (
    BLOCK_ROWS,
    MAX_EDITS,
    remove_duplicate_lines,
    split_hot_keys,
)
from stayscope.settings import BROADCAST_BYTES
from stayscope.sources.workspace import scratch
from tests.helpers import collect_by_key, records
from tests.llm.samples import (
    assert_columns_passed_through,
    documents,
    generate_text,
    with_clashing_columns,
)

LETTERS = "abé中\U0001d400"


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(rng, line, n_edits):
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = line[:pos] + rng.choice(["", *LETTERS]) + line[pos + rng.randint(0, 1) :]
    return line


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.text(LETTERS, max_size=25), st.randoms(), st.integers(0, 7), st.integers(0, 5)
)
def test_banded_edit_distance_is_exact_up_to_limit(line, rng, n_edits, limit):
    edited_line = apply_random_edits(rng, line, n_edits)
    assert banded_edit_distance(line, edited_line, limit) == min(
        levenshtein(line, edited_line), limit + 1
    )


@pytest.mark.parametrize(
    ("max_edits", "broadcast_bytes"), [(0, 10**6), (2, 0), (3, 10**6)]
)
def test_line_deduplication_matches_brute_force(
    spark, set_limit, max_edits, broadcast_bytes
):
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    rng = random.Random(max_edits)
    lines = [
        "a" * 12,
        *("".join(rng.choices(LETTERS, k=rng.randint(4, 20))) for _ in range(30)),
    ]
    lines += ["abababab" + "".join(rng.choices(LETTERS, k=7)) for _ in range(49)]
    for _ in range(220):
        lines.append(
            apply_random_edits(rng, rng.choice(lines), rng.randint(0, max_edits + 2))
            or "a"
        )
    rng.shuffle(lines)

    def find_earlier_match(i):
        if lines.index(lines[i]) < i:
            return lines.index(lines[i]), 0
        candidates = (
            j for j in range(i) if abs(len(lines[i]) - len(lines[j])) <= max_edits
        )
        eligible = (j for j in candidates if min(len(lines[i]), len(lines[j])) >= 5)
        distances = ((j, levenshtein(lines[i], lines[j])) for j in eligible)
        return next((pair for pair in distances if pair[1] <= max_edits), None)

    docs_df = documents(spark, ["\n".join(lines[i : i + 5]) for i in range(0, 300, 5)])
    actual = collect_by_key(
        remove_duplicate_lines(docs_df, max_edits, min_chars=5, block_rows=8), "doc_id"
    )
    for doc_id, row in actual.items():
        matches = {
            line_no: find_earlier_match(5 * doc_id + line_no) for line_no in range(5)
        }
        expected = [
            (line_no, *divmod(match[0], 5), match[1])
            for line_no, match in matches.items()
            if match
        ]
        assert [tuple(removal.values()) for removal in row["removed"]] == expected
        assert row["text"] == "\n".join(
            lines[5 * doc_id + line_no] for line_no in matches if not matches[line_no]
        )


@pytest.mark.parametrize(("max_edits", "broadcast_bytes"), [(1, 0), (2, 10**6)])
def test_templated_line_deduplication_matches_brute_force(
    spark, set_limit, max_edits, broadcast_bytes
):
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    rng = random.Random(max_edits)
    templates = (
        "all rights reserved by {}{}",
        "{} was last seen here with {}",
        "{}{} ends the page",
    )
    fields = ["".join(rng.choices(LETTERS, k=rng.randint(4, 5))) for _ in range(300)]
    lines = [rng.choice(templates).format(*rng.sample(fields, 2)) for _ in range(450)]
    lines += [
        apply_random_edits(rng, rng.choice(lines), rng.randint(1, 3))
        for _ in range(250)
    ]
    lines = list(dict.fromkeys(rng.sample(lines, len(lines))))

    deduped_df = remove_duplicate_lines(
        documents(spark, lines), max_edits, block_rows=4
    )
    actual = collect_by_key(deduped_df, "doc_id")
    for i, line in enumerate(lines):
        match_ids = [
            j
            for j in range(i)
            if banded_edit_distance(line, lines[j], max_edits) <= max_edits
        ]
        assert [
            removal["match_doc_id"] for removal in actual[i]["removed"]
        ] == match_ids[:1]


def test_split_hot_keys_prunes_candidates_sharing_only_a_template(spark):
    line_expr = "concat('this page was served for the request ', md5(STRING(id)), ' today') AS line"
    columns = (
        "id AS place",
        line_expr,
        "0L AS key",
        "true AS indexed",
        "length(line) AS length",
    )
    postings_df = spark.range(20_000).selectExpr(*columns)
    key_counts_df = postings_df.groupBy("key").agg(count("*").alias("n_rows"))
    with scratch(spark) as materialize:
        candidates_df, _ = split_hot_keys(
            postings_df, key_counts_df, MAX_EDITS, BLOCK_ROWS, materialize
        )
        assert candidates_df.count() < 10


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 20_000, "south")
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_text}\n\nok"),
        (4, f"x{long_text[:-1]}\n\n ok\r\nno"),
    ]
    rows += [(5, "twice\nok"), (5, "twice\nok"), (None, "twice\nlast")]
    actual = records(
        remove_duplicate_lines(with_clashing_columns(documents(spark, rows)))
    )
    assert len(actual) == len(rows)
    assert {(row["doc_id"], row["text"], row["removed_lines"]) for row in actual} == {
        *((1, None, 0), (2, "", 0), (*rows[2], 0)),
        *((4, "\nno", 2), (5, "twice", 1), (None, "last", 1)),
    }
    assert_columns_passed_through(actual)


def test_priority_determines_which_duplicate_is_kept(spark):
    docs_df = documents(spark, ["a made-up line", "a made-up lime"])
    deduped_df = remove_duplicate_lines(docs_df, priority=-col("doc_id"))
    assert deduped_df.filter("text != ''").select("doc_id").collect() == [(1,)]


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert remove_duplicate_lines(documents(spark, [])).collect() == []
    with pytest.raises(ConfigurationError):
        remove_duplicate_lines(documents(spark, []), max_edits=3, min_chars=3)
