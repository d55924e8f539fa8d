"""Room occupancy: visitors of each project room and the occupancy board of a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.snapshots import MEETING_INFO, meeting_attendees
from .schedule import project_slots_for_day

STUDENT = "Student Researcher"
COMPANY = "Company Representative"


def room_visitors(meethistory: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (project room, registered user) pairs ever joined, with the user's role.

    The pairs are made distinct first (map-side combine collapses a hot room's repeat
    joins), then joined to the one-row-per-user table.
    """
    pairs = (meethistory.filter(F.col("projectid").isNotNull())
             .select("projectid", "userid").distinct())
    return pairs.join(users.select("userid", "user_role"), "userid").select(
        "projectid", "userid", "user_role")


def latest_replies(snapshots: DataFrame) -> DataFrame:
    """Each room's latest meeting-information reply (greatest polled_at, then snapshot_id)."""
    info = snapshots.filter(F.col("call") == MEETING_INFO)
    best = (info.groupBy("projectid")
            .agg(F.max(F.struct("polled_at", "snapshot_id")).alias("k")))
    return info.join(best.select("projectid", F.col("k.snapshot_id").alias("snapshot_id")),
                     ["projectid", "snapshot_id"])


def room_presence(latest: DataFrame, visitors: DataFrame, participates: DataFrame) -> DataFrame:
    """Counts per project room from its latest reply: company representatives, general
    users, and whether a team student is present."""
    present = (meeting_attendees(latest)
               .filter(F.col("active") & F.col("userid").isNotNull() & F.col("projectid").isNotNull())
               .select("projectid", "userid").distinct())
    known = present.join(visitors, ["projectid", "userid"])
    members = participates.select("projectid", "userid").distinct().withColumn("member", F.lit(True))
    classified = known.join(members, ["projectid", "userid"], "left")
    role = F.col("user_role")
    company = F.coalesce(role == COMPANY, F.lit(False))
    team_student = F.coalesce(role == STUDENT, F.lit(False)) & F.coalesce(F.col("member"), F.lit(False))
    return classified.groupBy("projectid").agg(
        F.count_if(company).alias("company_representatives"),
        F.count_if(~company & ~team_student).alias("general_users"),
        F.bool_or(team_student).alias("student_researcher"))


def room_status(schedule: DataFrame, meethistory: DataFrame, users: DataFrame,
                participates: DataFrame, snapshots: DataFrame, day: Column) -> DataFrame:
    """One board row per project slot of ``day``."""
    slots = project_slots_for_day(schedule, day)
    counts = room_presence(latest_replies(snapshots), room_visitors(meethistory, users), participates)
    return board(slots, counts)


def board(slots: DataFrame, counts: DataFrame) -> DataFrame:
    return (slots.join(counts, "projectid", "left")
            .select("meetid", F.col("projectid").alias("project_id"), "title",
                    F.coalesce("company_representatives", F.lit(0)).cast("bigint")
                    .alias("company_representatives"),
                    F.coalesce("general_users", F.lit(0)).cast("bigint").alias("general_users"),
                    F.coalesce("student_researcher", F.lit(False)).alias("student_researcher")))
