"""Video-room jobs: roles, signed links, join and end requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import links, registry
from ..operators.access import label_requests
from ..operators.validation import request_reason
from .common import (DEFAULT_ATTENDEE_PW, DEFAULT_MODERATOR_PW, DEFAULT_PREFIX, DEFAULT_SECRET,
                     output_folder, tables, write_and_reload, write_parquet)


def room_roles(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return links.room_roles(t.meethistory, t.participates, t.admins)


def signed_links(spark: SparkSession, base: str, prefix: str = DEFAULT_PREFIX,
                 secret: str = DEFAULT_SECRET, moderator_pw: str = DEFAULT_MODERATOR_PW,
                 attendee_pw: str = DEFAULT_ATTENDEE_PW) -> DataFrame:
    t = tables(spark, base)
    roles = links.room_roles(t.meethistory, t.participates, t.admins)
    return links.signed_links(roles, t.users, prefix, secret, moderator_pw, attendee_pw)


def room_admin_links(spark: SparkSession, base: str, prefix: str = DEFAULT_PREFIX,
                     secret: str = DEFAULT_SECRET, moderator_pw: str = DEFAULT_MODERATOR_PW,
                     attendee_pw: str = DEFAULT_ATTENDEE_PW) -> DataFrame:
    return links.room_admin_links(tables(spark, base).projects, prefix, secret, moderator_pw,
                                  attendee_pw)


def _room_asks(t) -> DataFrame:
    labelled = label_requests(t.requests, t.admins,
                              keep=F.col("route").isin(links.JOIN_ROUTE, links.STAGE_ROUTE))
    return links.room_requests(labelled, t.projects)


def room_join(spark: SparkSession, base: str, prefix: str = DEFAULT_PREFIX,
              secret: str = DEFAULT_SECRET, moderator_pw: str = DEFAULT_MODERATOR_PW,
              attendee_pw: str = DEFAULT_ATTENDEE_PW, out_dir: str | None = None) -> DataFrame:
    """Answer join requests; accepted joins also get join-history rows, written by day."""
    t = tables(spark, base)
    asks = _room_asks(t).persist()
    folder = output_folder(spark, "room_join", out_dir)
    answers = write_and_reload(spark, links.room_join(asks, t.users, t.participates, t.admins,
                                                      prefix, secret, moderator_pw, attendee_pw),
                               f"{folder}/answers")
    history = links.new_join_rows(asks, t.meethistory).withColumn("day", F.to_date("jointime"))
    write_parquet(history, f"{folder}/new_joins", partition_by=["day"])
    asks.unpersist()
    return answers


def end_room(spark: SparkSession, base: str, prefix: str = DEFAULT_PREFIX,
             secret: str = DEFAULT_SECRET, moderator_pw: str = DEFAULT_MODERATOR_PW,
             attendee_pw: str = DEFAULT_ATTENDEE_PW) -> DataFrame:
    t = tables(spark, base)
    labelled = label_requests(t.requests, t.admins, keep=F.col("route") == links.END_ROUTE)
    return links.end_room(labelled, t.projects, request_reason(), prefix, secret,
                          moderator_pw, attendee_pw)


def room_info(spark: SparkSession, base: str, prefix: str = DEFAULT_PREFIX,
              secret: str = DEFAULT_SECRET, moderator_pw: str = DEFAULT_MODERATOR_PW,
              attendee_pw: str = DEFAULT_ATTENDEE_PW, out_dir: str | None = None) -> DataFrame:
    """Answer room information requests; those that also join get join-history rows, written by day."""
    t = tables(spark, base)
    labelled = label_requests(t.requests, t.admins, keep=F.col("route") == links.INFO_ROUTE)
    teams = registry.project_team(t.projects, t.up_users, t.up_entries)
    folder = output_folder(spark, "room_info", out_dir)
    asks = write_and_reload(spark, links.room_info_requests(labelled, t.projects, teams, request_reason()),
                            f"{folder}/requests")
    history = links.new_join_rows(asks.filter("joins"), t.meethistory).withColumn("day", F.to_date("jointime"))
    write_parquet(history, f"{folder}/new_joins", partition_by=["day"])
    return links.room_info(asks, t.users, t.participates, t.admins, prefix, secret, moderator_pw, attendee_pw)
