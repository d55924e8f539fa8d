"""Joins of one very active account are spread over tasks. All rows are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from hallpass.plans import attendance
from hallpass.sources.schemas import SCHEMAS

# Sizes at which the few rows of this test count as a large table with a skewed key.
SMALL_SIZES = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.shuffle.partitions": "16",
}


def test_joins_of_one_account_are_split(spark, tmp_path):
    def table(name, rows):
        rows.select(*[F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                      for f in SCHEMAS[name]]).write.parquet(os.path.join(str(tmp_path), f"{name}.parquet"))

    start = F.lit(dt.datetime(2026, 4, 15)).cast("timestamp_ntz")
    joins = spark.range(200_000, numPartitions=8).select(
        F.col("id").alias("meethistoryid"), F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 5000).alias("userid"), start.alias("jointime"))
    table("meethistory", joins)
    table("users", spark.range(5000).select(F.col("id").alias("userid"), F.lit("Advisor").alias("user_role")))
    table("student_researchers", spark.createDataFrame([(1, 7, "A"), (2, 7, "B"), (3, 9, "A")], "studentid long, userid long, department string"))
    table("company_representatives", spark.createDataFrame([(1, 7)], "representativeid long, userid long"))
    table("advisors", spark.createDataFrame([(1, 7), (2, 7)], "advisorid long, userid long"))
    before = {key: spark.conf.get(key, None) for key in SMALL_SIZES}
    try:
        for key, value in SMALL_SIZES.items():
            spark.conf.set(key, value)
        found = attendance.online_attendance(spark, str(tmp_path))
        rows = found.select("meethistoryid", "userid", "n").collect()
        plan = found.select("meethistoryid", "userid", "n")
        plan.collect()
        assert "SortMergeJoin(skew=true)" in plan._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    # Account 7 has 100,020 joins (one odd id in 5000 too), each in two student groups.
    own = [r for r in rows if r.userid == 7]
    assert len(rows) == 200_000 + len(own) // 2 and len(own) == 2 * (100_000 + 40) and {r.n for r in own} == {2}
