"""Batch jobs and reports.

Each public function takes a SparkSession and the input table directory, and returns its main result.
Jobs that write output also take an ``output_dir``, defaulting to a new directory in shared storage.
Each module has a ``<module>_sql.py`` with DuckDB reference queries that tests use for exact results.
"""
