"""End-to-end jobs over a folder of input tables, one function per report.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the input tables
as ``<name>.parquet``. Jobs that write (quarantines, split files, saved models)
put their output under the session's shared work folder
(``spark.checkpoint.dir`` or ``factorlab.work.dir``).
"""
