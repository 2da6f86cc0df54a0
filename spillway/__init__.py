"""spillway: ingest, clean, summarise and export tabular feeds with PySpark.

The library is a set of plain functions over Spark DataFrames:

* ``spillway.functions`` - column expressions (dates, codes, lenient numbers, labels).
* ``spillway.sources``   - readers for CSV, JSON Lines, stored tables and landing folders.
* ``spillway.operators`` - DataFrame transforms (unions, distributions, dedup, audits,
  clustering, spatial matching, similarity) and sinks (Parquet, CSV, tables, JDBC,
  search documents).
* ``spillway.plans``     - the batch jobs for fire feeds, meetings, population and scores,
  each a function of ``(spark, tables_dir)``.
* ``spillway.streaming`` - Structured Streaming versions of the incremental jobs.

Nothing here changes the caller's session settings; every job reads its inputs by path.
"""

__version__ = "0.1.0"
