"""End-to-end jobs over a directory of landed tables. Each is called as ``job(spark, data_dir)``.

Jobs that write take an ``out_dir`` for their tables and checkpoints, and return the stored output.
Pass the same directory to rerun or resume a job; if omitted, the job starts from scratch in a new
directory under ``spark.checkpoint.dir``. Streaming jobs process the available data and stop, or
keep running if ``every`` sets a trigger interval.
"""
