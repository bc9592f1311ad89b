"""Tests for readers, writers and shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from stayscope.errors import (
    ConfigurationError,
    MissingInputError,
    SchemaError,
    TooLargeError,
)
from stayscope.settings import PARAMETER_ROWS
from stayscope.sources import artifacts, tables, workspace
from tests.helpers import assert_same_rows, records, stop
from tests.sample_data import EDGE_CASE_STRINGS

# Values that CSV writers and readers are likely to mishandle.
CSV_EDGE_CASE_STRINGS = [
    None,
    " ",
    '"',
    '""',
    "a\nb",
    "a\r\nb",
    "\r",
    "end\\",
    '\\"',
    "null",
    "\ufeff",
    '\0"',
]


@pytest.mark.parametrize("kind", ["csv", "json"])
def test_file_round_trip_preserves_strings_and_numbers(spark, out, kind):
    strings = [*CSV_EDGE_CASE_STRINGS, *EDGE_CASE_STRINGS]
    rows = [
        (i, text, 0.1**i / 3 if i else None, text) for i, text in enumerate(strings)
    ]
    source_df = tables.create_small_df(
        spark, rows, "id bigint, first string, x double, last string"
    )
    getattr(artifacts, f"write_{kind}")(source_df, out)
    loaded_df = getattr(artifacts, f"read_{kind}")(spark, out, source_df.schema)
    assert sorted(map(tuple, loaded_df.collect())) == rows


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("b,a\n1,2\n", "header does not conform"),
        ("a,b\n1,x\n", "MALFORMED"),
        ("a,b\n1\n", "MALFORMED"),
    ],
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content, complaint):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        artifacts.read_csv(spark, str(tmp_path), "a bigint, b bigint").collect()


def test_missing_directory_raises_missing_input_error(spark, out):
    with pytest.raises(MissingInputError, match="CSV data not found"):
        artifacts.read_csv(spark, out, "a bigint")


def test_conform_to_schema_widens_integers_and_rejects_incompatible_types(spark):
    source_df = tables.create_small_df(
        spark, [("x", 1, 2)], "extra string, b int, a int"
    )
    conformed_df = tables.conform_to_schema(
        source_df, {"a": "bigint", "b": "int"}, "pairs"
    )
    assert conformed_df.dtypes == [("a", "bigint"), ("b", "int")]
    assert_same_rows(records(conformed_df), [{"a": 2, "b": 1}])
    with pytest.raises(SchemaError, match="extra is string, not bigint"):
        tables.conform_to_schema(source_df, {"extra": "bigint"}, "pairs")


def test_oversized_parameter_table_is_rejected_not_truncated(spark, set_limit):
    set_limit(PARAMETER_ROWS, 3)
    assert len(tables.collect_parameters(spark.range(3), "things")) == 3
    with pytest.raises(TooLargeError, match="More than 3 things"):
        tables.collect_parameters(spark.range(4), "things")


def test_intermediate_results_are_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = workspace.checkpoint(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert all(
        checkpoint_dir in path
        for path in workspace.stage(checkpointed_df, "numbers").inputFiles()
    )


def test_scratch_tables_are_cleaned_up_even_on_failure(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with pytest.raises(OSError, match="stopped"), workspace.scratch(
        spark
    ) as materialize:
        assert materialize(spark.range(3)).count() == 3 and list(
            checkpoint_dir.glob("*/scratch-*/*")
        )
        stop()
    assert not list(checkpoint_dir.glob("*/scratch-*"))


def session_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, chosen=[])
    context.setCheckpointDir = context.chosen.append
    return SimpleNamespace(sparkContext=context, conf={})


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_session = session_without_checkpoint_dir("local[2]")
    assert [
        workspace.get_checkpoint_dir(local_session)
    ] == local_session.sparkContext.chosen
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(session_without_checkpoint_dir("yarn"))


@pytest.mark.parametrize("output", ["data", "data/", "data/../data", "."])
def test_output_dir_must_not_contain_input_dir(spark, tmp_path, output):
    with pytest.raises(ConfigurationError, match="must not hold the input"):
        workspace.resolve_output_dir(
            spark, f"{tmp_path}/data", f"{tmp_path}/{output}", "job"
        )
