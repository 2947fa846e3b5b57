"""Jobs: operators composed over a warehouse folder of Parquet tables.

Each ``*_job(spark, tables_dir)`` reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns the result DataFrame.  Jobs that
store a table write it under the session's shared storage folder and return
the table as read back.  Expected-result SQL (DuckDB dialect, tables as views under
their names) sits beside a job wherever the result can be stated in SQL.
"""
