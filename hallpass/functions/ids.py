"""Consecutive ids in a global order, computed without a single-task window.

New accounts, slots, check-ins and joins get ``existing maximum + 1, 2, ...`` in a
defined order (usually the request log position ``seq``). A global ``row_number``
would run in one task; instead rows are numbered inside fixed-width buckets of a
bigint key that grows with the order, and each bucket's offset is the running total
of the bucket counts before it. Only that per-bucket count table (one row per
bucket) passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16


def number_rows(df: DataFrame, order: list[Column | str], bucket: Column, name: str,
                start: Column | int = 0) -> DataFrame:
    """Add ``name`` = start + 1, 2, ... following ``order``.

    ``bucket`` must be a bigint expression that never decreases along ``order``
    (for example ``seq`` divided by a width), so bucket offsets keep the global order.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    b = df.withColumn("_bucket", bucket)
    b = b.withColumn("_in_bucket", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (b.join(offsets, "_bucket")
            .withColumn(name, (start_col + F.col("_before") + F.col("_in_bucket")).cast("bigint"))
            .drop("_bucket", "_in_bucket", "_before"))


def seq_bucket(col: str = "seq", width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """Integer bucket of a bigint key: ``key div width``."""
    return F.expr(f"`{col}` div {int(width)}").cast("bigint")


def max_id(df: DataFrame, col: str) -> Column:
    """The table's greatest id (0 when empty) as a scalar subquery column."""
    return F.coalesce(df.agg(F.max(col)).scalar(), F.lit(0)).cast("bigint")
