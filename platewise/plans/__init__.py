"""End-to-end jobs. Each `*_job(spark, tables_dir)` reads the collection's tables
from a folder, runs one job and returns its result DataFrame; jobs that write
tables write them under the shared checkpoint folder (see `session.work_dir`).
SQL constants beside a job state the same result for DuckDB over the same
tables and are used by the test suite."""
