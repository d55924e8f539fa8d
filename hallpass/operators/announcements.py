"""Announcements rebuilt from the request log: admin posts and deletes, the feed, and
the change messages that clients receive.

Posts accepted by the access rules and the announcement field rules get ids
1, 2, ... (after any existing announcements) in log order. With the stored announcements at
hand, deletes are matched too; without them they can only be reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import body as B
from ..functions.ids import max_id, number_rows, seq_bucket
from .validation import request_reason

POST_ROUTE = "/api/conf/announcement"
DELETE_ROUTE = "/api/conf/announcement/:announcementID"
ANNOUNCEMENT_COLUMNS = ("announcementid", "adminid", "a_content", "a_date")


def announcement_time(text: F.Column) -> F.Column:
    """The posted date as local wall-clock time: date, date-time or ISO form."""
    clean = F.regexp_replace(F.substring(text, 1, 19), "T", " ")
    return F.coalesce(F.try_to_timestamp(clean, F.lit("yyyy-MM-dd HH:mm:ss")),
                      F.try_to_timestamp(F.substring(clean, 1, 16), F.lit("yyyy-MM-dd HH:mm")),
                      F.try_to_timestamp(F.substring(clean, 1, 10), F.lit("yyyy-MM-dd")),
                      F.try_to_timestamp(text, F.lit("MM-dd-yy")),
                      F.try_to_timestamp(text, F.lit("MM/dd/yyyy"))).cast("timestamp_ntz")


def announcement_requests(labelled: DataFrame, admins: DataFrame) -> DataFrame:
    """Post and delete requests with status: the access status, invalid, or ok."""
    asks = B.with_body(labelled.filter(
        ((F.col("method") == "POST") & (F.col("route") == POST_ROUTE))
        | ((F.col("method") == "DELETE") & (F.col("route") == DELETE_ROUTE))))
    v = B.parsed()
    admin_ids = admins.groupBy("userid").agg(F.min("adminid").alias("adminid"))
    asks = asks.join(admin_ids, asks["live_userid"] == admin_ids["userid"], "left").drop(admin_ids["userid"])
    status = (F.when(F.col("status") != 200, F.col("status").cast("string"))
              .when(request_reason(routes=(POST_ROUTE, DELETE_ROUTE)).isNotNull(), F.lit("invalid"))
              .otherwise(F.lit("ok")))
    return asks.select(
        "seq", F.when(F.col("route") == POST_ROUTE, F.lit("post")).otherwise(F.lit("delete")).alias("action"),
        status.alias("status"), "adminid",
        B.string(v, "message").alias("a_content"),
        announcement_time(B.string(v, "date")).alias("a_date"),
        B.whole_number(v, "announcement_id").alias("announcementid"))


def post_announcements(asks: DataFrame, start: F.Column | int = 0) -> DataFrame:
    """Accepted posts as announcement rows, ids numbered in seq order."""
    posts = asks.filter((F.col("action") == "post") & (F.col("status") == "ok")).drop("announcementid")
    numbered = number_rows(posts, ["seq"], seq_bucket("seq"), "announcementid", start)
    return numbered.select("seq", *ANNOUNCEMENT_COLUMNS)


def delete_announcements(asks: DataFrame) -> DataFrame:
    """Outcome of every delete request: accepted, invalid or the access status."""
    status = F.when(F.col("status") == "ok", F.lit("accepted")).otherwise(F.col("status"))
    return asks.filter(F.col("action") == "delete").select("seq", "announcementid", status.alias("status"))


def apply_announcement_changes(announcements: DataFrame, asks: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The next announcements table, deletes that find nothing (seq, reason), and change messages.

    A delete acts on an announcement that is there at its log position: a stored one, or one that
    an earlier request posted. Of several deletes of one announcement the first acts.
    """
    posts = post_announcements(asks, max_id(announcements, "announcementid"))
    every = (announcements.select(F.lit(None).cast("bigint").alias("posted"), *ANNOUNCEMENT_COLUMNS)
             .unionByName(posts.withColumnRenamed("seq", "posted")))
    deletes = (asks.filter((F.col("action") == "delete") & (F.col("status") == "ok")).select("seq", "announcementid")
               .join(every.select("announcementid", "posted", F.lit(True).alias("_known")), "announcementid", "left"))
    there = F.coalesce(F.col("_known") & (F.col("posted").isNull() | (F.col("posted") < F.col("seq"))), F.lit(False))
    acting = deletes.filter(there).groupBy("announcementid").agg(F.min("seq").alias("seq"))
    following = every.join(acting.select("announcementid"), "announcementid", "left_anti").select(*ANNOUNCEMENT_COLUMNS)
    rejects = deletes.select("seq").join(acting.select("seq"), "seq", "left_anti").withColumn("reason", F.lit("not_found"))
    applied = posts.select("seq").unionByName(acting.select("seq"))
    return following, rejects, applied.withColumn("topic", F.lit("announcement"))


def announcement_feed(current: DataFrame) -> DataFrame:
    """All announcements, newest id first, with pos = 1, 2, ... in that order."""
    order = current.withColumn("_neg", -F.col("announcementid"))
    numbered = number_rows(order, ["_neg"], F.expr("_neg div 65536").cast("bigint"), "pos")
    return numbered.select(*ANNOUNCEMENT_COLUMNS, "pos")


def announcement_messages(asks: DataFrame) -> DataFrame:
    """One message for every accepted post or delete."""
    return asks.filter(F.col("status") == "ok").select("seq", F.lit("announcement").alias("topic"))
