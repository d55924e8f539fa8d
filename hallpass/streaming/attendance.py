"""Streaming attendance counters: the per-day report kept current as joins and
check-ins arrive.

Online joins are reduced to one row per (user, day), however late they arrive (the state
is one key per user and day), joined to the static per-user dimension, unioned with the walk-ins and
summed per day. The per-day state is one row per conference day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import local_timestamp
from ..operators import attendance as att
from ..plans.common import DEFAULT_AS_OF, output_folder, tables
from .sources import latest_version, read_stream
from .versions import Versions


def attendance_counts(joins: DataFrame, walk_ins: DataFrame, user_first_group: DataFrame,
                      as_of: str) -> DataFrame:
    """Streaming per-day counters from a join stream and a check-in stream."""
    online = (joins.select("userid", "jointime")
              .withColumn("day", F.to_date("jointime"))
              .dropDuplicates(["userid", "day"])
              .join(user_first_group, "userid")
              .select("day", "user_role", "gender", "department",
                      F.lit(None).cast("string").alias("major"), "grad_date", "n"))
    walk = walk_ins.select(F.col("live_date").alias("day"), "user_role", "gender", "department",
                           "major", "grad_date", F.lit(1).cast("bigint").alias("n"))
    union = online.unionByName(walk)
    return union.groupBy("day").agg(*att.counter_columns(F.year(local_timestamp(as_of))))


def start_attendance_stream(spark: SparkSession, joins: DataFrame, walk_ins: DataFrame,
                            user_first_group: DataFrame, as_of: str, report_dir: str,
                            checkpoint_dir: str, available_now: bool = True):
    counts = attendance_counts(joins, walk_ins, user_first_group, as_of)

    reports = Versions(spark, report_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        reports.write(batch, batch_id)

    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_attendance_stats(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF,
                            out_dir: str | None = None, joins_path: str | None = None,
                            walk_ins_path: str | None = None) -> DataFrame:
    """Run the counters stream over everything available and return the report.

    By default the streams read the tables' files in ``base``; ``joins_path`` and
    ``walk_ins_path`` point at landing folders instead. Re-running with the same
    ``out_dir`` resumes from its checkpoint.
    """
    t = tables(spark, base)
    folder = output_folder(spark, "stream_attendance_stats", out_dir)
    dim = att.first_group_per_user(t.users, t.student_researchers, t.company_representatives,
                                   t.advisors)
    joins = read_stream(spark, joins_path or base, "meethistory",
                        None if joins_path else "meethistory.parquet")
    walk_ins = read_stream(spark, walk_ins_path or base, "inperson_users",
                           None if walk_ins_path else "inperson_users.parquet")
    query = start_attendance_stream(spark, joins, walk_ins, dim, as_of, f"{folder}/report",
                                    f"{folder}/checkpoint")
    query.awaitTermination()
    return latest_version(spark, f"{folder}/report").select("day", *att.COUNTER_COLUMNS)
