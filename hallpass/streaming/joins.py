"""Streaming join recording: every authorized room or stage join request in the
request stream becomes a join-history row.

The request stream is labelled with the session state of the audit stream;
each micro-batch numbers its accepted joins after the highest id handed out so far
(kept as a one-row version per batch), writes them as its own folder (``batch=<id>``,
then by day), so a retried batch rewrites exactly its own rows and a restart resumes
from the checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.ids import number_rows, seq_bucket
from ..operators import links
from ..plans.common import output_folder, tables
from .access import SessionLabeller, deduplicated, each_batch
from .sources import read_stream
from .versions import Versions

LAST_ID = StructType().add("last_id", "long")
HISTORY_COLUMNS = ("meethistoryid", "userid", "projectid", "jointime")


def start_join_recorder(spark: SparkSession, requests: DataFrame, admins: DataFrame,
                        projects: DataFrame, existing_max: int, folder: str,
                        available_now: bool = True):
    labeller = SessionLabeller(spark, admins, f"{folder}/state")
    joins_dir, ids = f"{folder}/joins", Versions(spark, f"{folder}/ids")

    def append(batch: DataFrame, batch_id: int) -> None:
        labelled = labeller.label(batch, batch_id)
        asks = links.room_requests(labelled, projects)
        ok = asks.filter(F.col("status") == "ok").select(
            "seq", "userid", "projectid", F.col("ts").alias("jointime"))
        earlier = ids.before(batch_id, LAST_ID)
        start = earlier.first()[0] if earlier else existing_max
        rows = number_rows(ok, ["seq"], seq_bucket("seq"), "meethistoryid", start)
        target = f"{joins_dir}/batch={batch_id}"
        (rows.select(*HISTORY_COLUMNS).withColumn("day", F.to_date("jointime"))
         .write.mode("overwrite").partitionBy("day").parquet(target))
        written = spark.read.schema("meethistoryid bigint").parquet(target).agg(F.max("meethistoryid")).first()[0]
        ids.write(spark.createDataFrame([(int(written) if written is not None else start,)], LAST_ID), batch_id)

    writer = (deduplicated(requests).writeStream
              .option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(each_batch(append)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def record_joins(spark: SparkSession, base: str, out_dir: str | None = None,
                 requests_path: str | None = None) -> DataFrame:
    """Run the recorder over everything available; return the whole join history."""
    t = tables(spark, base)
    folder = output_folder(spark, "record_joins", out_dir)
    existing = t.meethistory.dropDuplicates(["meethistoryid"]).select(*HISTORY_COLUMNS)
    existing_max = int(existing.agg(F.max("meethistoryid")).first()[0] or 0)
    requests = read_stream(spark, requests_path or base, "requests",
                           None if requests_path else "requests.parquet")
    query = start_join_recorder(spark, requests, t.admins, t.projects, existing_max, folder)
    query.awaitTermination()
    try:
        added = spark.read.schema(existing.schema).parquet(f"{folder}/joins").select(*HISTORY_COLUMNS)
    except AnalysisException:
        return existing
    return existing.unionByName(added)
