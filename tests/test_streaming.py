"""Tests that streaming results are independent of batching, input order and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stayscope.jobs import JOBS
from stayscope.sources.versioned import VersionStore
from stayscope.streaming.runner import StreamOptions, deduplicate_by_key
from tests import sample_data
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    records,
    run_sql,
    get_job_sql,
)

STREAMED_TABLES = {
    "stream_score_profiles": "profile_requests",
    "stream_daily_risk_tiers": "profile_requests",
    "stream_daily_confusion": "predictions",
    "stream_extract_quality": "extract_lines",
    "stream_department_attrition": "extract_lines",
}
ONE_FILE_PER_BATCH = StreamOptions(max_files_per_batch=1)


def split_table_randomly(data_dir, table, n_parts):
    """Write all tables except ``table``; return the directory and that table's random splits."""
    tables = sample_data.make_edge_case_tables()
    rows = tables.pop(table)
    random.Random(1).shuffle(rows)
    return sample_data.write_tables(data_dir, **tables), [
        rows[i::n_parts] for i in range(n_parts)
    ]


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_restarts_do_not_drop_or_duplicate_rows(
    spark, odd_dir, tmp_path, out, name, table
):
    data_dir, (first, *remaining) = split_table_randomly(tmp_path / "data", table, 3)
    sample_data.append_file(data_dir, table, first)
    assert_same_rows(
        records(JOBS[name](spark, data_dir, out)), run_sql(data_dir, get_job_sql(name))
    )

    for part in remaining:
        sample_data.append_file(data_dir, table, part)
    expected = run_sql(odd_dir, get_job_sql(name))
    assert_same_rows(
        records(JOBS[name](spark, data_dir, out, pace=ONE_FILE_PER_BATCH)), expected
    )
    assert_same_rows(records(JOBS[name](spark, data_dir, out)), expected)


@pytest.mark.parametrize(("name", "table"), list(STREAMED_TABLES.items())[1:])
def test_batch_replay_after_commit_is_idempotent(
    spark, odd_dir, tmp_path, out, monkeypatch, name, table
):
    data_dir, parts = split_table_randomly(tmp_path / "data", table, 3)
    for part in parts:
        sample_data.append_file(data_dir, table, part)
    original_seal = VersionStore.seal
    failed_paths = set()

    def commit_and_fail_once(self, version):
        original_seal(self, version)
        if version == 1 and self.path not in failed_paths:
            failed_paths.add(self.path)
            raise OSError("stopped after the commit")

    monkeypatch.setattr(VersionStore, "seal", commit_and_fail_once)
    for _ in range(2 if table == "extract_lines" else 1):
        with pytest.raises(StreamingQueryException, match="stopped after"):
            JOBS[name](spark, data_dir, out, pace=ONE_FILE_PER_BATCH)
    resumed_df = JOBS[name](spark, data_dir, out, pace=ONE_FILE_PER_BATCH)
    assert_same_rows(records(resumed_df), run_sql(odd_dir, get_job_sql(name)))


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_stream_starts_with_empty_source_directory(spark, tmp_path, out, name, table):
    data_dir, _ = split_table_randomly(tmp_path / "data", table, 1)
    (tmp_path / "data" / f"{table}.parquet").mkdir()
    result = records(JOBS[name](spark, data_dir, out))
    sample_data.append_file(data_dir, table, [])
    assert_same_rows(result, run_sql(data_dir, get_job_sql(name)))


def test_rejected_requests_are_quarantined_with_their_payload(spark, odd_dir, out):
    results = collect_by_key(
        JOBS["stream_score_profiles"](spark, odd_dir, out), "request_id"
    )
    quarantined = collect_by_key(
        spark.read.parquet(f"{out}/requests").filter("outcome = 'quarantined'"),
        "request_id",
    )
    assert {key: row["payload"] for key, row in quarantined.items()} == {
        row["request_id"]: row["payload"]
        for row in sample_data.read_rows(odd_dir, "profile_requests")
        if results[row["request_id"]]["status"] != "ok"
    }


def test_heavily_duplicated_keys_are_deduplicated_before_shuffle(
    spark, tmp_path, capsys
):
    skewed_df = spark.range(0, 30_000, 1, 2).selectExpr("IF(id % 2 = 0, 0, id) AS id")
    skewed_df.write.parquet(f"{tmp_path}/flood")
    stream_df = spark.readStream.schema(skewed_df.schema).parquet(f"{tmp_path}/flood")
    deduplicate_by_key(stream_df, "id", StreamOptions()).explain()
    assert "Arrow" not in capsys.readouterr().out
    deduped_df = deduplicate_by_key(stream_df, "id", StreamOptions(expect_floods=True))
    writer = deduped_df.writeStream.option("checkpointLocation", f"{tmp_path}/progress")
    query = writer.trigger(availableNow=True).start(f"{tmp_path}/unique")
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/unique").count() == 15_001
    (state,) = query.recentProgress[0]["stateOperators"]
    assert state["customMetrics"]["numDroppedDuplicateRows"] < 10


def test_late_prediction_rewrites_only_its_date_partition(spark, tmp_path, out):
    data_dir, (predictions,) = split_table_randomly(tmp_path / "data", "predictions", 1)
    for part in (predictions, [(1, 1, "cv", 0, 1, 0.9, sample_data.START)]):
        sample_data.append_file(data_dir, "predictions", part)
        result = records(JOBS["stream_daily_confusion"](spark, data_dir, out))
    assert_same_rows(result, run_sql(data_dir, get_job_sql("stream_daily_confusion")))
    versions = sorted(Path(out, "daily_confusion").glob("version=*"))
    assert [len([*version.glob("rows/part=*")]) for version in versions] == [4, 1]


def test_rejected_lines_are_quarantined_with_their_status(spark, odd_dir, out):
    quality_metrics = records(JOBS["stream_extract_quality"](spark, odd_dir, out))
    quarantined = collect_by_key(
        spark.read.parquet(f"{out}/quarantine"), "file_id", "line_no"
    )
    assert len(quarantined) == sum(row["n_rejected"] for row in quality_metrics)
    assert quarantined[99, 1]["status"] == "missing_columns"


def test_request_deduplication_uses_rocksdb_without_changing_session_config(
    spark, odd_dir, out
):
    JOBS["stream_score_profiles"](spark, odd_dir, out)
    assert "RocksDBStateStoreProvider" in Path(out, "checkpoint/offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
