"""Jobs: ingest, incremental builds, large-print queries, reports.

Each job takes a SparkSession and the folder of input tables (Parquet, one
``<name>.parquet`` per table) and returns a DataFrame.  Jobs that write take
their output folder from the session's shared work folder (see
``orderflow.session``) and return what they read back.
"""
