"""Announcement jobs, rebuilt from the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import announcements as ann
from ..operators.access import label_requests
from .common import output_folder, tables, write_and_reload, write_parquet


def _asks(t) -> DataFrame:
    labelled = label_requests(t.requests, t.admins,
                              keep=F.col("route").isin(ann.POST_ROUTE, ann.DELETE_ROUTE))
    return ann.announcement_requests(labelled, t.admins)


def post_announcements(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every accepted post as an announcement row (id, admin, content, date)."""
    t = tables(spark, base)
    asks = _asks(t).persist()
    posted = ann.post_announcements(asks)
    folder = output_folder(spark, "post_announcements", out_dir)
    write_parquet(asks.filter(F.col("action") == "post").filter(F.col("status") != "ok")
                  .select("seq", F.col("status").alias("reason")), f"{folder}/rejects")
    out = write_and_reload(spark, posted.select(*ann.ANNOUNCEMENT_COLUMNS), f"{folder}/announcements")
    asks.unpersist()
    return out


def apply_announcement_changes(spark: SparkSession, base: str, announcements: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write the ``announcements`` after all posts and deletes in the log, the deletes that found
    nothing, and one message for each change; return the next table."""
    folder = output_folder(spark, "apply_announcement_changes", out_dir)
    asks = write_and_reload(spark, _asks(tables(spark, base)), f"{folder}/changes")
    following, rejects, messages = ann.apply_announcement_changes(announcements, asks)
    write_parquet(rejects, f"{folder}/rejects")
    write_parquet(messages, f"{folder}/messages")
    return write_and_reload(spark, following, f"{folder}/announcements")


def delete_announcements(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every delete request."""
    return ann.delete_announcements(_asks(tables(spark, base)))


def announcement_feed(spark: SparkSession, base: str) -> DataFrame:
    """All posted announcements, newest first."""
    return ann.announcement_feed(ann.post_announcements(_asks(tables(spark, base))))
