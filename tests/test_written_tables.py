"""Tests for the output tables written by the dashboard, profiling and report jobs."""

from pathlib import Path

import pytest

from stayscope.jobs import JOBS
from stayscope.plans.evaluation_sql import (
    CLASSIFICATION_REPORT_SQL,
    MODEL_COMPARISON_SQL,
)
from tests.helpers import (
    assert_same_rows,
    read_csv_folder,
    records,
    run_sql,
    get_job_sql,
)

# Job name -> (main output table, table count). Other tables are named after the job computing them.
MAIN_TABLES = {
    "profile_dataset": ("column_profile", 6),
    "executive_dashboard": ("kpis", 3),
    "workforce_dashboard": ("headcounts", 4),
    "attrition_dashboard": ("segment_rates", 4),
}


@pytest.mark.parametrize("name", MAIN_TABLES)
def test_output_tables_match_reference_sql(spark, odd_dir, out, name):
    JOBS[name](spark, odd_dir, out)
    main_table, n_tables = MAIN_TABLES[name]
    table_paths = list(Path(out).iterdir())
    assert len(table_paths) == n_tables
    for table_path in table_paths:
        sql = get_job_sql(name if table_path.name == main_table else table_path.name)
        assert_same_rows(
            records(spark.read.parquet(str(table_path))), run_sql(odd_dir, sql)
        )


def test_performance_report_writes_expected_files(spark, odd_dir, out):
    report_df = JOBS["model_performance_report"](spark, odd_dir, out)
    written_df = spark.read.schema(report_df.schema).json(f"{out}/performance")
    assert_same_rows(records(written_df), records(report_df))

    ranked = sorted(
        run_sql(odd_dir, MODEL_COMPARISON_SQL), key=lambda row: row["pr_auc_rank"]
    )
    comparison = read_csv_folder(f"{out}/model_comparison")
    assert list(comparison.config_id) == [row["config_id"] for row in ranked]

    per_class = read_csv_folder(f"{out}/classification_report").query(
        "operating_point == 'default'"
    )
    best_model_sql = f"FROM ({CLASSIFICATION_REPORT_SQL}) WHERE config_id = {report_df.first().config_id}"
    expected = {
        row["report_row"]: row["f1"] for row in run_sql(odd_dir, best_model_sql)
    }
    assert dict(zip(per_class.report_row, per_class.f1, strict=True)) == pytest.approx(
        expected
    )
