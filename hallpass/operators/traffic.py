"""Room traffic: clean join history, per-slot and per-room counts, hourly load, sketches.

Every count here is a distinct count over the join feed, where delivered-twice rows
are identical copies sharing a meethistoryid. Distinct counts are planned by Spark as
a two-level aggregate keyed by (group, distinct value), which spreads the main stage
and the hot project room over all tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import plus_minutes

# Time buckets used to turn the slot-window condition into an equi-join on
# (projectid, bucket): a join only meets the few slots active in its bucket.
SLOT_BUCKET_MINUTES = 30
# About how many joins one task counts.
JOINS_AT_ONCE = 500_000


def compact_meethistory(meethistory: DataFrame) -> DataFrame:
    """One row per meethistoryid with its day; late rows keep their own jointime."""
    return (meethistory.dropDuplicates(["meethistoryid"])
            .select("meethistoryid", "userid", "projectid", "jointime",
                    F.to_date("jointime").alias("day")))


def approx_daily_unique_attendees(meethistory: DataFrame, method: str = "exact",
                                  rsd: float = 0.01) -> DataFrame:
    """Distinct users per (day, room); the stage is projectid NULL.

    ``exact`` (default) counts distinct (day, room, user) triples with a two-level
    aggregate: repeats collapse map-side and the shuffle carries at most one row per
    triple and map task. A dense HyperLogLog++ buffer per (day, room) group
    (``sketch``) is cheaper only when there are few groups, since every map task
    ships a 2^p-register buffer for each group it saw.
    """
    keyed = meethistory.select(F.to_date("jointime").alias("day"), "projectid", "userid")
    if method == "sketch":
        return keyed.groupBy("day", "projectid").agg(
            F.approx_count_distinct("userid", rsd).cast("double").alias("approx_users"))
    return (keyed.distinct().groupBy("day", "projectid")
            .agg(F.count(F.lit(1)).cast("double").alias("approx_users")))


def approx_top_rooms(meethistory: DataFrame, k: int = 20, method: str = "exact",
                     rsd: float = 0.01) -> DataFrame:
    """The k project rooms with the most distinct visitors, ranked 1..k.

    Visitor counts are exact by default (distinct (room, user) pairs, then a count
    per room); ``sketch`` uses HyperLogLog++ with relative error ``rsd``. The top k
    is a per-partition top-k merged by Spark (no global sort of all rooms).
    """
    joined = meethistory.filter(F.col("projectid").isNotNull()).select("projectid", "userid")
    if method == "sketch":
        estimates = joined.groupBy("projectid").agg(
            F.approx_count_distinct("userid", rsd).cast("double").alias("approx_visitors"))
    else:
        estimates = (joined.distinct().groupBy("projectid")
                     .agg(F.count(F.lit(1)).cast("double").alias("approx_visitors")))
    top = estimates.orderBy(F.desc("approx_visitors"), F.asc("projectid")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("approx_visitors"), F.asc("projectid")))
    return top.select(rank.cast("int").alias("rank"), "projectid", "approx_visitors")


def live_project_slots(schedule: DataFrame) -> DataFrame:
    return schedule.filter((F.col("isdeleted") == F.lit(False)) & F.col("projectid").isNotNull())


def _bucket_of(ts_col) -> F.Column:
    return F.expr(f"unix_micros(cast({ts_col} as timestamp)) div {SLOT_BUCKET_MINUTES * 60 * 1000000}")


def slot_attendance(schedule: DataFrame, meethistory: DataFrame) -> DataFrame:
    """Distinct visitors and joins of each live project slot while it runs.

    A join counts when its room is the slot's and starttime <= jointime < end. Slots
    are expanded to the time buckets they cover and joined on (projectid, bucket),
    a range join that never pairs a join with slots of other times.
    """
    slots = live_project_slots(schedule).select(
        "meetid", "projectid", "e_date", "starttime",
        plus_minutes(F.col("starttime"), F.col("duration")).alias("endtime"))
    spans = (slots.filter(F.col("endtime") > F.col("starttime"))
             .withColumn("bucket", F.explode(F.sequence(
                 _bucket_of("starttime"),
                 F.expr(f"(unix_micros(cast(endtime as timestamp)) - 1) div {SLOT_BUCKET_MINUTES * 60 * 1000000}")))))
    joins = (meethistory.filter(F.col("projectid").isNotNull())
             .select("meethistoryid", "userid", "projectid", "jointime",
                     _bucket_of("jointime").alias("bucket")))
    hits = (spans.join(joins, ["projectid", "bucket"])
            .filter((F.col("jointime") >= F.col("starttime")) & (F.col("jointime") < F.col("endtime")))
            .groupBy("meetid")
            .agg(F.countDistinct("userid").alias("visitors"),
                 F.countDistinct("meethistoryid").alias("joins")))
    return (slots.join(hits, "meetid", "left")
            .select("meetid", "projectid", "e_date",
                    F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors"),
                    F.coalesce("joins", F.lit(0)).cast("bigint").alias("joins")))


def daily_room_summary(meethistory: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per (day, room): live slots scheduled, distinct joins and distinct visitors."""
    traffic = (meethistory.groupBy(F.to_date("jointime").alias("day"), "projectid")
               .agg(F.countDistinct("meethistoryid").alias("joins"),
                    F.countDistinct("userid").alias("visitors")))
    planned = (schedule.filter(F.col("isdeleted") == F.lit(False))
               .groupBy(F.col("e_date").alias("day"), "projectid")
               .agg(F.count(F.lit(1)).alias("slots")))
    t, p = traffic.alias("t"), planned.alias("p")
    cond = (F.col("t.day") == F.col("p.day")) & F.col("t.projectid").eqNullSafe(F.col("p.projectid"))
    return (t.join(p, cond, "full")
            .select(F.coalesce("t.day", "p.day").alias("day"),
                    F.when(F.col("t.day").isNotNull(), F.col("t.projectid"))
                    .otherwise(F.col("p.projectid")).alias("projectid"),
                    F.coalesce("p.slots", F.lit(0)).cast("bigint").alias("slots"),
                    F.coalesce("t.joins", F.lit(0)).cast("bigint").alias("joins"),
                    F.coalesce("t.visitors", F.lit(0)).cast("bigint").alias("visitors")))


def hourly_join_load(meethistory: DataFrame) -> DataFrame:
    """Per (day, hour): distinct joins, users, stage joins and the busiest project room."""
    joins = meethistory.dropDuplicates(["meethistoryid"]).select(
        F.to_date("jointime").alias("day"), F.hour("jointime").cast("int").alias("hour"),
        "meethistoryid", "userid", "projectid")
    overall = joins.groupBy("day", "hour").agg(
        F.count(F.lit(1)).alias("joins"),
        F.countDistinct("userid").alias("users"),
        F.count_if(F.col("projectid").isNull()).alias("stage_joins"))
    per_room = (joins.filter(F.col("projectid").isNotNull())
                .groupBy("day", "hour", "projectid").agg(F.count(F.lit(1)).alias("room_joins")))
    top = (per_room.groupBy("day", "hour")
           .agg(F.max(F.struct("room_joins", (-F.col("projectid")).alias("neg_id"))).alias("best"))
           .select("day", "hour", (-F.col("best.neg_id")).alias("top_projectid")))
    return (overall.join(top, ["day", "hour"], "left")
            .select("day", "hour", F.col("joins").cast("bigint").alias("joins"),
                    F.col("users").cast("bigint").alias("users"),
                    F.col("stage_joins").cast("bigint").alias("stage_joins"),
                    F.col("top_projectid").cast("bigint").alias("top_projectid")))


def project_engagement(projects: DataFrame, participates: DataFrame, schedule: DataFrame,
                       meethistory: DataFrame, users: DataFrame) -> DataFrame:
    """Per catalog project: team size, live slots, room joins and visitors, company
    representatives among the visitors, and team members who joined their own room.

    Each fact table is reduced to one row per project (or per project and user) before
    the joins; visitor pairs are distinct (room, user) pairs, so the busiest room never
    meets the user table with more than one row per visitor.
    """
    team = participates.select("projectid", "userid").distinct()
    members = team.groupBy("projectid").agg(F.count(F.lit(1)).alias("members"))
    slots = (live_project_slots(schedule).groupBy("projectid")
             .agg(F.count(F.lit(1)).alias("live_slots")))
    joins = (meethistory.filter(F.col("projectid").isNotNull())
             .groupBy("projectid").agg(F.countDistinct("meethistoryid").alias("joins")))
    pairs = meethistory.filter(F.col("projectid").isNotNull()).select("projectid", "userid").distinct()
    roles = users.select("userid", "user_role")
    visitor_rows = (pairs.join(roles, "userid", "left")
                    .join(team.withColumn("_member", F.lit(True)), ["projectid", "userid"], "left"))
    visitors = visitor_rows.groupBy("projectid").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.col("user_role") == "Company Representative").alias("company_visitors"),
        F.count_if(F.coalesce(F.col("_member"), F.lit(False))).alias("team_visitors"))
    out = (projects.select("projectid", "project_title", "islatest")
           .join(members, "projectid", "left").join(slots, "projectid", "left")
           .join(joins, "projectid", "left").join(visitors, "projectid", "left"))
    counts = ("members", "live_slots", "joins", "visitors", "company_visitors", "team_visitors")
    return out.select("projectid", "project_title", "islatest",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def attendee_activity(meethistory: DataFrame, users: DataFrame) -> DataFrame:
    """Per registered user with joins: days online, rooms, stage joins, joins, first and
    last join.

    A task keeps every id or visit that it counts, so all steps run in parts of a fixed size. Joins
    are reduced to one row per user, room and day before anything is counted by user.
    """
    parts = meethistory.count() // JOINS_AT_ONCE + 1
    joins = meethistory.repartition(parts, "meethistoryid").dropDuplicates(["meethistoryid"])
    visits = joins.withColumn("day", F.to_date("jointime")).repartition(parts, "userid", "projectid", "day")
    visits = visits.groupBy("userid", "projectid", "day").agg(
        F.count(F.lit(1)).alias("joins"), F.min("jointime").alias("first_join"), F.max("jointime").alias("last_join"))
    per_user = visits.repartition(parts, "userid").groupBy("userid").agg(
        F.size(F.collect_set("day")).alias("online_days"),
        F.size(F.collect_set("projectid")).alias("rooms"),
        F.sum(F.when(F.col("projectid").isNull(), F.col("joins")).otherwise(0)).alias("stage_joins"),
        F.sum("joins").alias("joins"),
        F.min("first_join").alias("first_join"), F.max("last_join").alias("last_join"))
    return (per_user.join(users.select("userid", "user_role"), "userid")
            .select("userid", "user_role",
                    *[F.col(c).cast("bigint").alias(c) for c in ("online_days", "rooms", "stage_joins", "joins")],
                    "first_join", "last_join"))
