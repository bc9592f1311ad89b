"""Incrementally upsert delivered extracts into a table, at a cost proportional to the new data."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from stayscope.functions.sql import to_aliased_columns
from stayscope.operators import extracts
from stayscope.operators.joins import merge_rows
from stayscope.schema import ID
from stayscope.sources.artifacts import write_table
from stayscope.sources.partitioned import RangePartitionedTable
from stayscope.sources.workspace import scratch

# Join keys that identify a file already merged with the same manifest entry and lines.
_FILE_DIGEST_COLUMNS = ["file_id", "digest"]


def merge_deliveries(
    table: RangePartitionedTable,
    lines_df: DataFrame,
    manifest_df: DataFrame,
    build_records: Callable[[DataFrame], DataFrame],
    merge_exprs: Mapping[str, str],
) -> None:
    """Upsert unprocessed files into a new version of ``table``. Do nothing if there are none.

    Only new files are parsed, and only the affected ID ranges are read and rewritten.
    ``build_records`` converts parsed lines to one row per employee with a ``record_version``, and
    ``merge_exprs`` is passed to ``merge_rows``. A record never overwrites a newer one.
    """
    spark = table.spark
    version = table.latest_version()
    digests_df = _compute_file_digests(lines_df, manifest_df)
    receipt_paths = [f"{table.folder(version)}/receipts"] if version else []
    processed_df = spark.read.schema(digests_df.schema).parquet(*receipt_paths)
    with scratch(spark) as materialize:
        new_files_df = materialize(
            digests_df.join(processed_df, _FILE_DIGEST_COLUMNS, "anti")
        )
        if new_files_df.isEmpty():
            return
        new_manifest_df = new_files_df.select("file_id").join(
            manifest_df, "file_id", "left"
        )
        parsed_df = materialize(
            extracts.parse_lines(
                lines_df, new_manifest_df, ["exported_at"], only_listed=True
            )
        )
        records_df = materialize(build_records(parsed_df))
        existing_df = table.read(version, near=records_df)
        updates_df = materialize(extracts.filter_newer_records(records_df, existing_df))
        merged_df = merge_rows(
            existing_df, updates_df, updates_df.count(), ID, merge_exprs
        )
        write_table(
            new_files_df.union(processed_df), f"{table.folder(version + 1)}/receipts"
        )
        table.commit(merged_df, version + 1)


def _compute_file_digests(lines_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Compute a digest for each delivered file from its line numbers and manifest entry.

    A line number uniquely identifies its text within a file, so the line text is not read.
    """
    hashes_df = lines_df.groupBy("file_id").agg(
        *to_aliased_columns({"numbers": "sum(hash(line_no))"})
    )
    files_df = hashes_df.join(manifest_df, "file_id", "left")
    return files_df.selectExpr(
        "file_id", "xxhash64(numbers, header_line, exported_at) AS digest"
    )
