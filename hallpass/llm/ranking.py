"""Places of rows in an order, without a window over a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .worktables import saved


def ranked(rows: DataFrame, group: str, order: list[Column | str], label: str) -> DataFrame:
    """Add ``place``, from 0 in ``order`` among the rows of a group, and ``number``, the group's size.

    Rows are dealt out by ranges of group and order and sorted in each range, so a group of any
    size is spread over tasks. Only the number of rows in each range and group passes through a
    window. Null groups are a group of their own.
    """
    spread = saved(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                   .withColumn("_at", F.monotonically_increasing_id()), label)  # the range in the high bits, then the row
    spread = spread.withColumn("_range", F.shiftright("_at", 33))
    ranges = spread.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_own")).agg(
        F.min("_at").alias("_first"), F.count("*").alias("_n"))
    same = Window.partitionBy("_group")
    before = same.orderBy("_own").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumns({"_before": F.coalesce(F.sum("_n").over(before), F.lit(0)), "number": F.sum("_n").over(same)})
    return (spread.join(ranges, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_own")))
            .select(*rows.columns, (F.col("_at") - F.col("_first") + F.col("_before")).alias("place"), "number"))
