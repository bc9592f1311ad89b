"""Test the command-line interface."""

import pytest

from stayscope import cli
from stayscope.jobs import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_report_is_printed_and_saved(spark, small_dir, out, capsys):
    assert cli.main(["department_summary", "--data", small_dir, "--output", out]) == 0
    assert "Sales" in capsys.readouterr().out
    assert "attrition_rate" in spark.read.parquet(f"{out}/department_summary").columns


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            ["validate_employee_table", "--option", "strict=true"],
            "Check 'shape' failed",
        ),
        (["range_check", "--option", "strict=true"], "does not take ['strict']"),
        (["leakage_sensitivity", "--option", "model=SVM"], "Unknown model 'SVM'"),
    ],
)
def test_expected_failures_exit_with_error_message(
    small_dir, capsys, arguments, message
):
    assert cli.main([*arguments, "--data", small_dir]) == 1
    assert message in capsys.readouterr().err
