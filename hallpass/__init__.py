"""hallpass: event-operations analytics for research conferences on Apache Spark.

Operators are functions from DataFrames to DataFrames (``hallpass.operators``),
table jobs that read a folder of Parquet tables live in ``hallpass.plans``, and
Structured Streaming jobs in ``hallpass.streaming``.
"""

__version__ = "0.1.0"
