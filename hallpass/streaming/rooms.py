"""Streaming occupancy board: kept current as video-server replies are stored.

Two restartable queries: the join stream maintains the distinct (room, user) visitor
pairs; the reply stream keeps each room's latest meeting-information reply (greatest
polled_at, then snapshot_id, whatever the arrival order) and, after every micro-batch,
publishes the board of the day from those two tables and the static schedule. A
micro-batch stores only the replies of rooms it has news of.
"""

from __future__ import annotations

import sys

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import rooms
from ..operators.schedule import project_slots_for_day
from ..plans.common import DEFAULT_DAY, output_folder, tables
from ..sources.schemas import SCHEMAS
from ..sources.snapshots import MEETING_INFO
from .access import each_batch
from .sources import read_stream
from .versions import RowLog, Versions

REPLY_SCHEMA = T.StructType([SCHEMAS["meeting_snapshots"][c]
                             for c in ("projectid", "snapshot_id", "call", "polled_at", "xml")])


def start_visitor_stream(joins: DataFrame, visitors_dir: str, checkpoint_dir: str,
                         available_now: bool = True):
    pairs = (joins.filter(F.col("projectid").isNotNull()).select("projectid", "userid")
             .dropDuplicates(["projectid", "userid"]))
    writer = (pairs.writeStream.outputMode("append").format("parquet")
              .option("path", visitors_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _visitors(spark: SparkSession, visitors_dir: str, users: DataFrame) -> DataFrame:
    try:
        pairs = spark.read.parquet(visitors_dir).select("projectid", "userid")
    except AnalysisException:
        pairs = spark.createDataFrame([], "projectid bigint, userid bigint")
    return pairs.join(users.select("userid", "user_role"), "userid").select(
        "projectid", "userid", "user_role")


def _newest(replies: DataFrame) -> DataFrame:
    """The latest reply of each room."""
    return (replies.groupBy("projectid")
            .agg(F.max(F.struct("polled_at", "snapshot_id", "call", "xml")).alias("r"))
            .select("projectid", "r.snapshot_id", "r.call", "r.polled_at", "r.xml"))


def start_board_stream(spark: SparkSession, snapshots: DataFrame, slots: DataFrame,
                       users: DataFrame, participates: DataFrame, visitors_dir: str,
                       latest_dir: str, board_dir: str, checkpoint_dir: str,
                       available_now: bool = True):
    replies = snapshots.filter(F.col("call") == MEETING_INFO).select(*REPLY_SCHEMA.names)
    stored, boards = RowLog(spark, latest_dir, REPLY_SCHEMA), Versions(spark, board_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        earlier = _newest(stored.before(batch_id))
        stored.add(earlier, _newest(batch), batch_id)
        latest = _newest(earlier.unionByName(batch))
        counts = rooms.room_presence(latest, _visitors(spark, visitors_dir, users), participates)
        boards.write(rooms.board(slots, counts), batch_id)

    writer = (replies.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(each_batch(publish)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_room_status(spark: SparkSession, base: str, day: str = DEFAULT_DAY,
                       out_dir: str | None = None, joins_path: str | None = None,
                       snapshots_path: str | None = None) -> DataFrame:
    """Run both streams over everything available and return the day's board."""
    t = tables(spark, base)
    folder = output_folder(spark, "stream_room_status", out_dir)
    joins = read_stream(spark, joins_path or base, "meethistory",
                        None if joins_path else "meethistory.parquet")
    snaps = read_stream(spark, snapshots_path or base, "meeting_snapshots",
                        None if snapshots_path else "meeting_snapshots.parquet")
    slots = project_slots_for_day(t.schedule, F.lit(day).cast("date"))
    start_visitor_stream(joins, f"{folder}/visitors", f"{folder}/checkpoints/visitors").awaitTermination()
    start_board_stream(spark, snaps, slots, t.users, t.participates, f"{folder}/visitors",
                       f"{folder}/latest", f"{folder}/board",
                       f"{folder}/checkpoints/board").awaitTermination()
    # Publish once more so the board reflects visitors recorded after the last reply.
    replies = _newest(RowLog(spark, f"{folder}/latest", REPLY_SCHEMA).before(sys.maxsize))
    counts = rooms.room_presence(replies, _visitors(spark, f"{folder}/visitors", t.users),
                                 t.participates)
    return rooms.board(slots, counts)
