"""Streaming access audit: sign-ins and logouts carried between micro-batches.

Each micro-batch is labelled by the batch audit (``operators.access.label_requests``)
over its own requests and the earlier sign-ins and logouts of their sessions. All of
these are kept for some days, not only the latest of each session, so a request that
arrives late is judged by who was signed in when it was made. A batch writes only the
sign-ins and logouts that it brought. A retried batch finds what earlier batches wrote,
and so does a restarted stream. Everything stays on the JVM side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.access import LOGIN, LOGIN_HOURS, LOGOUT, REGISTER, label_requests
from ..plans.common import output_folder, tables
from ..sources.schemas import SCHEMAS
from .sources import read_stream
from .versions import RowLog

REQUEST_COLUMNS = [f.name for f in SCHEMAS["requests"].fields]
# How late a request may arrive and still be judged by the sign-ins of its time.
LATE_DAYS = 7


class SessionLabeller:
    """Labels micro-batches of requests, keeping sign-ins and logouts in ``state_dir``."""

    def __init__(self, spark: SparkSession, admins: DataFrame, state_dir: str, late_days: int = LATE_DAYS,
                 merge_after: int = 20):
        self.admins = admins
        self.late_hours = 24 * late_days + LOGIN_HOURS
        self.events = RowLog(spark, state_dir, SCHEMAS["requests"], merge_after)

    def label(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's requests with live_userid, live_admin, level and status; keeps its sign-ins."""
        rows = batch.select(*REQUEST_COLUMNS)
        known = self.events.before(batch_id)
        earliest, latest = rows.agg(F.min("ts"), F.max("ts")).first()
        hours = lambda n: F.make_dt_interval(F.lit(0), F.lit(n))
        # A sign-in ends after some hours, so older ones decide about no request of this batch.
        needed = (known.filter(F.col("ts").between(F.lit(earliest).cast("timestamp_ntz") - hours(LOGIN_HOURS), F.lit(latest).cast("timestamp_ntz")))
                  .join(rows.select("sid").distinct(), "sid", "left_semi").select(*REQUEST_COLUMNS))

        is_event = (F.col("route").isin(LOGIN, REGISTER) & F.col("userid").isNotNull()) | (F.col("route") == LOGOUT)
        # Bodies hold passwords, and no label needs them.
        added = rows.filter(F.col("sid").isNotNull() & is_event).withColumn("body", F.lit(None).cast("string"))
        still_needed = known.filter(F.col("ts") > F.lit(latest).cast("timestamp_ntz") - hours(self.late_hours))
        self.events.add(still_needed, added, batch_id)

        combined = rows.withColumn("_carried", F.lit(False)).unionByName(needed.withColumn("_carried", F.lit(True)))
        return label_requests(combined, self.admins).filter(~F.col("_carried")).drop("_carried")


def each_batch(work):
    """Wrap a micro-batch function: cache the batch (it is read more than once, and
    re-reading would re-run the stream's stateful steps), skip empty batches."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                work(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def deduplicated(requests: DataFrame) -> DataFrame:
    """Lines shipped twice (same seq) give one row, however late the copy arrives."""
    return requests.dropDuplicates(["seq"])


def start_audit_stream(spark: SparkSession, requests: DataFrame, admins: DataFrame, folder: str,
                       available_now: bool = True):
    labeller = SessionLabeller(spark, admins, f"{folder}/state")

    def publish(batch: DataFrame, batch_id: int) -> None:
        labelled = labeller.label(batch, batch_id)
        (labelled.select("seq", "sid", F.col("live_userid").alias("userid"), "status")
         .write.mode("overwrite").parquet(f"{folder}/audit/batch={batch_id}"))

    writer = (deduplicated(requests).writeStream
              .option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(each_batch(publish)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_access_audit(spark: SparkSession, base: str, out_dir: str | None = None,
                        requests_path: str | None = None) -> DataFrame:
    """Run the audit stream over everything available and return the audit table."""
    t = tables(spark, base)
    folder = output_folder(spark, "stream_access_audit", out_dir)
    requests = read_stream(spark, requests_path or base, "requests",
                           None if requests_path else "requests.parquet")
    start_audit_stream(spark, requests, t.admins, folder).awaitTermination()
    return spark.read.parquet(f"{folder}/audit").select("seq", "sid", "userid", "status")
