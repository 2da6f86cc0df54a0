"""Batch jobs.  Each public job is a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` is a folder holding one Parquet file per input table (``viirs_feed.parquet``,
``meetings.parquet``, ...).  Jobs that write put their output in a fresh folder below the
session's shared checkpoint folder (see :mod:`spillway.session`).
"""
