"""Runnable jobs.

Most take ``(spark, data_dir)``, where ``data_dir`` holds the raw tables as Parquet, and return
their main result. Jobs that publish tables or reports also take ``output_dir``; if it is omitted,
they write to a temporary directory under ``spark.checkpoint.dir`` that lasts until the application ends.
"""
