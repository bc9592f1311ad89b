"""Streaming jobs over incoming CSV extract lines.

Both jobs store running totals in a versioned table: version ``n`` is version ``n - 1`` plus the
deltas from micro-batch ``n``, so replaying a batch after a restart is idempotent. The manifest is
reloaded for every batch, so a file only has to be listed before its lines arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.features import HAS_LEFT, IS_TENURE_INVALID
from stayscope.functions.sql import to_aliased_columns
from stayscope.operators import extracts
from stayscope.operators.joins import KEY_ROW_BYTES, broadcast_if_small, merge_rows
from stayscope.operators.segments import ATTRITION_RATE
from stayscope.schema import ID, TARGET
from stayscope.sources.partitioned import RangePartitionedTable
from stayscope.sources.tables import read_employees, read_table
from stayscope.sources.versioned import VersionedTable
from stayscope.sources.workspace import cached, resolve_output_dir, scratch
from stayscope.streaming.runner import StreamOptions, read_stream, run

UNKNOWN_SITE = "(unknown)"

_QUARANTINE_TYPES = {
    "file_id": "bigint",
    "line_no": "bigint",
    "status": "string",
    "line_text": "string",
}
_SITE_TYPES = {
    "site": "string",
    "n_lines": "bigint",
    "n_accepted": "bigint",
    "n_rejected": "bigint",
    "reject_rate": "double",
    "n_tenure_anomalies": "bigint",
}
_RECORD_TYPES = {
    ID: "bigint",
    "record_version": extracts.RECORD_VERSION_TYPE,
    "department": "string",
    TARGET: "string",
}
# headcount includes unlabelled records and is used to detect departments with no employees left.
_DEPARTMENT_TYPES = {
    "department": "string",
    "headcount": "bigint",
    "total": "bigint",
    "attrited": "bigint",
    "attrition_rate": "double",
}


def _sum_counts_by_key(count_dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Union the DataFrames and sum their counts by ``key``, using the first one's columns."""
    df, *other_dfs = count_dfs
    for other_df in other_dfs:
        df = df.unionByName(other_df.select(*df.columns))
    return df.groupBy(key).agg(
        *to_aliased_columns({c: f"sum({c})" for c in df.columns if c != key})
    )


def stream_extract_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain ``site_quality``: counts of rejected lines and tenure anomalies per source site.

    Each batch's rejected lines are appended to ``quarantine`` with their status.
    """
    folder = resolve_output_dir(spark, data_dir, output_dir, "extract_quality")
    quality_table = VersionedTable(spark, f"{folder}/site_quality", _SITE_TYPES)
    quarantine_table = VersionedTable(spark, f"{folder}/quarantine", _QUARANTINE_TYPES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        manifest_df = read_table(batch_df.sparkSession, data_dir, "extract_files")
        parsed_df = extracts.parse_lines(batch_df, manifest_df, ["site"]).selectExpr(
            *_QUARANTINE_TYPES, "site", f"({IS_TENURE_INVALID}) IS TRUE AS is_anomaly"
        )
        with cached(parsed_df):
            counts_df = parsed_df.selectExpr(
                f"coalesce(site, '{UNKNOWN_SITE}') AS site",
                "1 AS n_lines",
                "INT(status = 'ok') AS n_accepted",
                "INT(status <> 'ok') AS n_rejected",
                "INT(is_anomaly) AS n_tenure_anomalies",
            )
            previous_totals = [quality_table.read(batch_id - 1)] if batch_id else []
            totals_df = _sum_counts_by_key([counts_df, *previous_totals], "site")
            quarantine_table.commit(extracts.get_rejected_lines(parsed_df), batch_id)
            quality_table.commit(
                totals_df.selectExpr("*", "n_rejected / n_lines AS reject_rate"),
                batch_id,
            )

    lines_df = read_stream(spark, data_dir, "extract_lines", pace)
    run(lines_df.writeStream.foreachBatch(process_batch), folder, pace)
    return quality_table.read_latest()


def stream_department_attrition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain ``department_attrition`` as employees join, transfer or leave.

    ``records`` holds the latest record per employee, range-partitioned by ID. Each batch reads and
    rewrites only the affected partitions and applies deltas to the counts, so its cost does not
    grow with the number of previous batches.
    """
    folder = resolve_output_dir(spark, data_dir, output_dir, "department_attrition")
    rates_table = VersionedTable(
        spark, f"{folder}/department_attrition", _DEPARTMENT_TYPES
    )
    records_table = RangePartitionedTable(spark, f"{folder}/records", _RECORD_TYPES)
    null_version_expr = (
        f"CAST(NULL AS {extracts.RECORD_VERSION_TYPE}) AS record_version"
    )
    snapshot_df = read_employees(spark, data_dir).selectExpr(
        ID, null_version_expr, "department", TARGET
    )
    records_table.create(snapshot_df)
    update_exprs = {name: f"update.{name}" for name in _RECORD_TYPES}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        manifest_df = read_table(batch_df.sparkSession, data_dir, "extract_files")
        parsed_df = extracts.parse_lines(batch_df, manifest_df, ["exported_at"])
        with scratch(batch_df.sparkSession) as materialize:
            incoming_df = materialize(
                extracts.get_latest_records(parsed_df, ["department", TARGET])
            )
            existing_df = records_table.read(batch_id, near=incoming_df)
            updates_df = materialize(
                extracts.filter_newer_records(incoming_df, existing_df)
            )
            n_updates = updates_df.count()
            updated_ids_df = broadcast_if_small(
                updates_df.select(ID), n_updates * KEY_ROW_BYTES
            )
            replaced_df = existing_df.join(updated_ids_df, ID, "semi")
            previous_df = (
                rates_table.read(batch_id - 1)
                if batch_id
                else _department_counts(snapshot_df)
            )
            deltas = [
                _department_counts(updates_df),
                _department_counts(replaced_df, sign=-1),
            ]
            records_table.commit(
                merge_rows(existing_df, updates_df, n_updates, ID, update_exprs),
                batch_id + 1,
            )
            rates_table.commit(_department_rates([*deltas, previous_df]), batch_id)

    lines_df = read_stream(spark, data_dir, "extract_lines", pace)
    run(lines_df.writeStream.foreachBatch(process_batch), folder, pace)
    if rates_table.latest_version() is None:
        return _department_rates([_department_counts(snapshot_df)]).drop("headcount")
    return rates_table.read_latest().drop("headcount")


def _department_counts(records_df: DataFrame, sign: int = 1) -> DataFrame:
    return records_df.filter("department IS NOT NULL").selectExpr(
        "department",
        f"{sign} AS headcount",
        f"IF({TARGET} IS NULL, 0, {sign}) AS total",
        f"IF({HAS_LEFT}, {sign}, 0) AS attrited",
    )


def _department_rates(count_dfs: Sequence[DataFrame]) -> DataFrame:
    totals_df = _sum_counts_by_key(count_dfs, "department").filter("headcount > 0")
    return totals_df.selectExpr("*", f"{ATTRITION_RATE} AS attrition_rate")
