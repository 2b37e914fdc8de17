"""Runnable jobs.

Each job takes a ``SparkSession`` and the folder holding the chat database's
tables (one ``<table>.parquet`` dataset per table), reads what it needs with
declared schemas, and returns the result as a lazy DataFrame. Jobs that also
write (ingest, catalog versions, compaction) put their output in a fresh run
folder under the shared ``spark.checkpoint.dir`` and return what they wrote.

Where a job's result can be stated in SQL, the module carries that statement
as a ``*_SQL`` constant (DuckDB dialect, tables as views under their names);
the tests compare the Spark job with it.
"""
