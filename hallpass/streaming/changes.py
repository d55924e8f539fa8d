"""Messages for clients, as the schedule and the announcements change.

The stream carries the schedule between micro-batches. Each batch of requests is replayed on it in
log order, so a change is judged by the schedule that all earlier changes have left, and a slot made in
one batch can be updated, moved or deleted in a later one. Messages are appended in a folder for each
batch: a retried batch writes its own again, and a restarted stream repeats none.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import announcements as ann
from ..operators import schedule as sch
from ..operators.replay import replay_schedule_changes
from ..plans.common import output_folder, tables, write_and_reload
from ..sources.schemas import SCHEMAS
from .access import SessionLabeller, deduplicated, each_batch
from .sources import read_stream
from .versions import Versions, remove_folder

CHANGING_ROUTES = (sch.EVENTS_ROUTE, sch.EVENT_ROUTE, sch.BULK_ROUTE, ann.POST_ROUTE, ann.DELETE_ROUTE)


def start_change_feed(spark: SparkSession, requests: DataFrame, admins: DataFrame, schedule: DataFrame, folder: str,
                      available_now: bool = True):
    """Append (seq, topic) to ``folder``/messages for every accepted change in the request stream."""
    labeller = SessionLabeller(spark, admins, f"{folder}/state")
    schedules = Versions(spark, f"{folder}/schedule")

    def publish(batch: DataFrame, batch_id: int) -> None:
        steps = f"{folder}/steps/{batch_id}-{uuid.uuid4().hex}"
        save = lambda df, name: write_and_reload(spark, df, f"{steps}/{name}")
        labelled = save(labeller.label(batch, batch_id).filter(F.col("route").isin(*CHANGING_ROUTES)), "labelled")
        before = schedules.before(batch_id, SCHEMAS["schedule"])
        after, _, messages = replay_schedule_changes(schedule if before is None else before, labelled, sch.event_items(labelled), save)
        messages = messages.unionByName(ann.announcement_messages(ann.announcement_requests(labelled, admins)))
        schedules.write(after, batch_id)
        messages.write.mode("overwrite").parquet(f"{folder}/messages/batch={batch_id}")
        remove_folder(spark, steps)

    writer = (deduplicated(requests).writeStream
              .option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(each_batch(publish)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def change_feed(spark: SparkSession, base: str, out_dir: str | None = None, requests_path: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the feed over everything available; return all messages.

    An accepted schedule change gives ``progressbar`` and ``upcomingevents``, an announcement that is
    posted or deleted gives ``announcement``. One row for each request (``seq``) and ``topic``.
    """
    t = tables(spark, base)
    folder = output_folder(spark, "change_feed", out_dir)
    requests = read_stream(spark, requests_path or base, "requests", None if requests_path else "requests.parquet", max_files_per_trigger)
    start_change_feed(spark, requests, t.admins, t.schedule, folder).awaitTermination()
    try:
        return spark.read.schema("seq bigint, topic string").parquet(f"{folder}/messages").select("seq", "topic")
    except AnalysisException:  # no request ever came
        return spark.createDataFrame([], "seq bigint, topic string")
