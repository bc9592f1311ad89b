"""Tests for query plan properties that only matter at scale, checked on small datasets."""

import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from stayscope import settings
from stayscope.jobs import JOBS
from stayscope.models import explainer, linear, preprocessing
from stayscope.operators import extracts, joins, metrics, ordering, profiling
from stayscope.operators.features import scorable_rows
from stayscope.sources.tables import read_employees, read_table
from tests.helpers import records

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000


@pytest.fixture
def static_plans(set_conf):
    """Mimic large-scale plans: many input splits; no coalescing, auto-broadcast or codegen fallback."""
    set_conf("spark.sql.files.maxPartitionBytes", 256)
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.codegen.hugeMethodLimit", 65535)


@pytest.fixture
def plan_of(capsys, static_plans):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in records(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def assert_compiled(codegen_output):
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(-?\d+)", codegen_output)
    ]
    assert method_sizes and all(0 < size < JIT_LIMIT for size in method_sizes)


@pytest.mark.parametrize(
    "name",
    [
        "candidate_features",
        "stratified_split",
        "stable_split",
        "anomaly_treatments",
        "linear_attributions",
        "local_top_attributions",
        "explanation_reports",
    ],
)
def test_row_level_jobs_use_single_scan_within_jit_limit(
    spark, small_dir, plan_of, name
):
    result_df = JOBS[name](spark, small_dir)
    plan = plan_of(result_df)
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|Join|Python|Arrow", plan)
    assert_compiled(plan_of(result_df, "codegen"))


def test_parsing_and_explanation_codegen_stays_within_jit_limit(
    spark, small_dir, plan_of
):
    models = linear.load_models(spark, small_dir)
    model = linear.load_model(spark, small_dir)
    scored_employees_df = model.score(scorable_rows(read_employees(spark, small_dir)))
    background = explainer.fit_explainers(
        scored_employees_df, {model.tag: model.terms}
    )[model.tag]
    top_terms_df = explainer.select_top_terms(
        scored_employees_df, background, 3, ["attrition_probability", "risk_label"]
    )
    assert_compiled(plan_of(top_terms_df, "codegen"))

    scored_requests_df = linear.score_requests(
        read_table(spark, small_dir, "profile_requests"), models
    )
    accepted_df = scored_requests_df.filter("status = 'ok'").select(
        "attrition_probability", "risk_label"
    )
    assert plan_of(accepted_df).count("from_json(ArrayType") == 1
    assert_compiled(plan_of(accepted_df, "codegen"))


def test_moments_are_aggregated_before_explode(spark, small_dir, plan_of):
    employees_df = scorable_rows(read_employees(spark, small_dir))
    summary_df = profiling.numeric_summary(employees_df, ["age", "job_level"])
    for moments_df in (
        summary_df,
        preprocessing.compute_partial_moments(employees_df, ["department"]),
    ):
        assert "Generate" not in plan_of(moments_df).rpartition("HashAggregate")[2]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, plan_of):
    plan = plan_of(JOBS["threshold_table"](spark, small_dir), "formatted")
    assert "struct<config_id:bigint,stage:string,y_true:int,y_prob:double>" in plan
    assert "EqualTo(stage,cv)" in plan


def test_running_totals_for_skewed_group_are_distributed_and_exact(
    spark, static_plans, set_limit
):
    set_limit(settings.GROUP_ROWS, 50)
    skewed_df = spark.range(3000).selectExpr(
        "IF(id % 10 = 0, 'cold', NULL) AS k", "id", "id % 7 AS m"
    )
    totals_df = ordering.running_totals(skewed_df, ["k"], [desc("id")], ["m"])
    assert largest_task_share(totals_df.filter("running_m >= 0")) < 0.3
    for key in ("cold", None):
        group = sorted(
            (r for r in records(totals_df) if r["k"] == key), key=lambda r: -r["id"]
        )
        assert [row["running_m"] for row in group] == list(
            accumulate(row["m"] for row in group)
        )
        assert {row["total_m"] for row in group} == {group[-1]["running_m"]}


def test_score_curve_avoids_skew_on_clustered_scores(spark, static_plans, set_limit):
    set_limit(settings.GROUP_ROWS, 100)
    scores_df = spark.range(6000).selectExpr(
        "INT(id % 2) AS y_true", "IF(id % 3 = 0, 0.5D, 0.5D + id * 1e-12) AS y_prob"
    )
    assert (
        largest_task_share(metrics.score_curve(scores_df, []).filter("tp >= 0")) < 0.3
    )


def test_non_broadcast_manifest_join_avoids_skew_on_large_file(
    spark, plan_of, set_limit
):
    set_limit(settings.BROADCAST_BYTES, 0)
    lines_df = (
        spark.range(2_000_000).selectExpr("1L AS file_id", "id AS line_no").checkpoint()
    )
    joined_df = extracts.join_manifest(
        lines_df, spark.range(5).selectExpr("id AS file_id"), "inner"
    )
    assert "Broadcast" not in plan_of(joined_df)
    assert largest_task_share(joined_df) < 0.3


def test_skewed_join_distributes_hot_key_with_duplicate_rows(
    spark, static_plans, set_limit
):
    set_limit(settings.GROUP_ROWS, 500)
    facts_df = spark.range(0, 40_000, 1, 40).selectExpr("IF(id % 4 = 0, id, 1) AS k")
    joined_df = joins.join_skewed(
        facts_df, spark.range(20_000).selectExpr("id AS k", "-id AS v"), "k"
    )
    assert joined_df.filter("v = -k").count() == joined_df.count() == 35_000
    assert largest_task_share(joined_df) < 0.3


def test_small_upsert_does_not_shuffle_target_table(spark, plan_of):
    target_df, updates_df = (
        spark.range(n).selectExpr("id", f"{n} AS value") for n in (1000, 3)
    )
    merged_df = joins.merge_rows(
        target_df, updates_df, 3, "id", {"value": "update.value"}
    )
    assert re.search(r"BroadcastHashJoin.*LeftAnti", plan_of(merged_df))
    assert sorted(row["value"] for row in records(merged_df)) == [3] * 3 + [1000] * 997
