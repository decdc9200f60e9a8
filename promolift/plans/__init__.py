"""Job entry points, grouped by topic.

A job is a function of ``(spark, data_dir)`` that reads the input tables, runs an analysis and returns the result.
Jobs that depend on dates or prices take a ``campaign``. Jobs that write tables take an ``output_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``.

Most jobs have a ``.sql`` file of the same name alongside them. It is a simple, unoptimized DuckDB reference
implementation for the default campaign, and the tests compare the job's output against it.
"""
