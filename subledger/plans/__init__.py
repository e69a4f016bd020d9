"""End-to-end jobs: read tables from a data folder, run operators, return or write results.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the tables as
``<name>.parquet``.  Jobs that write put their output in a fresh folder
under the session's shared checkpoint folder.
"""
