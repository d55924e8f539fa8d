"""Access audit of the request log: who was signed in on each session cookie.

A login (or a registration) with a non-NULL userid signs its session in from its
own row on; a later one replaces it; a logout ends it; so does reaching the sign-in
time plus twelve hours. The state of a request is the latest sign-in or logout at or
before it in (ts, seq) order within its sid.

Plan: rows are keyed by (sid, hour bucket). Inside a bucket a running ``last`` window
carries the latest event forward; across buckets the latest event of every earlier
bucket comes from a window over the per-bucket summary (one row per sid and hour).
A single busy session is therefore split over its hours instead of landing in one
task, and rows without a sid never enter a window at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOGIN = "/api/auth/login"
REGISTER = "/api/auth/register"
LOGOUT = "/api/auth/logout"
LOGIN_HOURS = 12
BUCKET_MINUTES = 60

# Routes anyone may call.
PUBLIC_ROUTES = (
    "/api/auth/register", "/api/auth/login", "/api/auth/logout",
    "/api/auth/verify/:userID/:euuid", "/api/auth/forgot-pass",
    "/api/conf/validate-member", "/api/conf/schedule/projects", "/api/conf/sponsors",
    "/api/conf/live-attendance",
)
# Routes that need an admin login, with the method when only one method is admin-only.
ADMIN_ROUTES = (
    ("POST", "/api/conf/announcement"),
    ("DELETE", "/api/conf/announcement/:announcementID"),
    (None, "/api/conf/validateResearchMember"),
    ("POST", "/api/conf/schedule/events"),
    ("PUT", "/api/conf/schedule/events/:eventID"),
    ("DELETE", "/api/conf/schedule/events/:eventID"),
    (None, "/api/conf/schedule/events/bulk/:time"),
    (None, "/api/conf/sessions"),
    (None, "/api/video/end"),
)


def access_level(method: Column, route: Column) -> Column:
    """'public', 'admin' or 'user' (a live login of anyone)."""
    admin = F.lit(False)
    for m, r in ADMIN_ROUTES:
        cond = route == r if m is None else (route == r) & (method == m)
        admin = admin | F.coalesce(cond, F.lit(False))
    return (F.when(route.isin(*PUBLIC_ROUTES), F.lit("public"))
            .when(admin, F.lit("admin")).otherwise(F.lit("user")))


def status(level: Column, live: Column, admin: Column) -> Column:
    return (F.when(level == "public", F.lit(200))
            .when(~live, F.lit(401))
            .when((level == "admin") & ~admin, F.lit(403))
            .otherwise(F.lit(200))).cast("int")


def _hour_bucket(ts: str = "ts", minutes: int = BUCKET_MINUTES) -> Column:
    return F.expr(f"unix_micros(cast({ts} as timestamp)) div {int(minutes) * 60 * 1000000}")


def sign_in_events(requests: DataFrame, admins: DataFrame) -> DataFrame:
    """Requests marked as sign-in ('in'), logout ('out') or neither (NULL), with admin flag."""
    admin_users = admins.select("userid").distinct().withColumn("_admin", F.lit(True))
    signs_in = F.col("route").isin(LOGIN, REGISTER) & F.col("userid").isNotNull()
    marked = requests.withColumn(
        "event", F.when(signs_in, F.lit("in")).when(F.col("route") == LOGOUT, F.lit("out")))
    # Only sign-ins name a user; the rest of the log stays out of the join.
    is_admin = (F.col("route") == LOGIN) & F.coalesce(F.col("_admin"), F.lit(False))
    entered = (marked.filter(F.col("event") == "in").join(admin_users, "userid", "left")
               .withColumn("event_admin", is_admin).drop("_admin"))
    others = marked.filter(~F.col("event").eqNullSafe("in"))
    return entered.unionByName(others.withColumn("event_admin", F.lit(None).cast("boolean")))


def _event_struct() -> Column:
    return F.when(F.col("event").isNotNull(),
                  F.struct(F.col("ts").alias("e_ts"), F.col("seq").alias("e_seq"),
                           F.col("event").alias("e_kind"),
                           F.when(F.col("event") == "in", F.col("userid")).alias("e_user"),
                           F.col("event_admin").alias("e_admin")))


def label_requests(requests: DataFrame, admins: DataFrame, keep: Column | None = None,
                   bucket_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Every distinct request (optionally only those matching ``keep``) with the
    session's live user, admin flag and the access status.

    Output keeps the request columns and adds live_userid, live_admin, level, status.
    ``bucket_minutes`` sets how finely one session's rows are split across tasks.
    """
    cols = requests.columns
    base = requests
    if keep is not None:
        needed = keep | F.col("route").isin(LOGIN, REGISTER, LOGOUT)
        base = base.filter(needed)
    marked = sign_in_events(base, admins)
    with_sid = (marked.filter(F.col("sid").isNotNull())
                .withColumn("bucket", _hour_bucket(minutes=bucket_minutes))
                .repartition("sid", "bucket")
                .dropDuplicates(["sid", "bucket", "seq"])
                .withColumn("ev", _event_struct()))
    in_bucket = Window.partitionBy("sid", "bucket").orderBy("ts", "seq") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_sid = with_sid.withColumn("last_in_bucket", F.last("ev", ignorenulls=True).over(in_bucket))
    # One summary row per (sid, bucket) that has any request; quiet buckets carry NULL,
    # so the running ``last`` over earlier buckets reaches back past them.
    per_bucket = with_sid.groupBy("sid", "bucket").agg(F.max("ev").alias("bucket_last"))
    earlier = Window.partitionBy("sid").orderBy("bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("sid", "bucket",
                              F.last("bucket_last", ignorenulls=True).over(earlier).alias("carry"))
    state_rows = (with_sid.join(carry, ["sid", "bucket"], "left")
                  .withColumn("state", F.coalesce("last_in_bucket", "carry")))
    live = (F.col("state.e_kind") == "in") & \
        (F.col("ts") < F.col("state.e_ts") + F.make_dt_interval(F.lit(0), F.lit(LOGIN_HOURS)))
    live = F.coalesce(live, F.lit(False))
    keyed = state_rows.select(*cols, live.alias("live"), F.col("state.e_user").alias("_user"),
                              F.col("state.e_admin").alias("_admin"))
    keyed = keyed.select(*cols, "live", F.when(F.col("live"), F.col("_user")).alias("live_userid"),
                         (F.col("live") & F.coalesce(F.col("_admin"), F.lit(False))).alias("live_admin"))
    no_sid = (marked.filter(F.col("sid").isNull()).select(*cols).dropDuplicates(["seq"])
              .select(*cols, F.lit(False).alias("live"), F.lit(None).cast("bigint").alias("live_userid"),
                      F.lit(False).alias("live_admin")))
    out = keyed.unionByName(no_sid)
    if keep is not None:
        out = out.filter(keep)
    level = access_level(F.col("method"), F.col("route"))
    return out.withColumn("level", level).withColumn(
        "status", status(F.col("level"), F.col("live"), F.col("live_admin")))


def access_audit(requests: DataFrame, admins: DataFrame) -> DataFrame:
    labelled = label_requests(requests, admins)
    return labelled.select("seq", "sid", F.col("live_userid").alias("userid"), "status")


def session_intervals(requests: DataFrame, admins: DataFrame) -> DataFrame:
    """One row per sign-in with its end: expiry, the next logout or the next sign-in."""
    events = (sign_in_events(requests.filter(F.col("route").isin(LOGIN, REGISTER, LOGOUT)
                                             & F.col("sid").isNotNull()), admins)
              .filter(F.col("event").isNotNull())
              .withColumn("bucket", _hour_bucket())
              .repartition("sid", "bucket")
              .dropDuplicates(["sid", "bucket", "seq"]))
    after = Window.partitionBy("sid", "bucket").orderBy("ts", "seq") \
        .rowsBetween(1, Window.unboundedFollowing)
    events = (events
              .withColumn("next_out", F.first(F.when(F.col("event") == "out", F.col("ts")),
                                              ignorenulls=True).over(after))
              .withColumn("next_in", F.first(F.when(F.col("event") == "in", F.col("ts")),
                                             ignorenulls=True).over(after)))
    per_bucket = events.groupBy("sid", "bucket").agg(
        F.min(F.when(F.col("event") == "out", F.col("ts"))).alias("b_out"),
        F.min(F.when(F.col("event") == "in", F.col("ts"))).alias("b_in"))
    later = Window.partitionBy("sid").orderBy("bucket").rowsBetween(1, Window.unboundedFollowing)
    carry = per_bucket.select("sid", "bucket", F.min("b_out").over(later).alias("c_out"),
                              F.min("b_in").over(later).alias("c_in"))
    joined = events.filter(F.col("event") == "in").join(carry, ["sid", "bucket"], "left")
    next_out = F.coalesce(F.col("next_out"), F.col("c_out"))
    next_in = F.coalesce(F.col("next_in"), F.col("c_in"))
    expiry = F.col("ts") + F.make_dt_interval(F.lit(0), F.lit(LOGIN_HOURS))
    joined = joined.select("seq", "sid", "userid", F.coalesce("event_admin", F.lit(False)).alias("is_admin"),
                           F.col("ts").alias("start_ts"), expiry.alias("expiry"),
                           next_out.alias("n_out"), next_in.alias("n_in"))
    end = F.least(F.col("expiry"), F.col("n_out"), F.col("n_in"))
    ended_by = (F.when(F.coalesce(F.col("n_in") == F.col("end_ts"), F.lit(False)), F.lit("replaced"))
                .when(F.coalesce(F.col("n_out") == F.col("end_ts"), F.lit(False)), F.lit("logout"))
                .otherwise(F.lit("expiry")))
    return (joined.withColumn("end_ts", end).withColumn("ended_by", ended_by)
            .select("seq", "sid", "userid", "is_admin", "start_ts", "end_ts", "ended_by"))


def hourly_live_sessions(intervals: DataFrame) -> DataFrame:
    """Per (day, hour): sessions signed in at some moment of that hour, and admin ones.

    Each sign-in interval [start_ts, end_ts) is expanded to the (at most thirteen)
    hours it touches, then counted per hour: no ordering over the whole log.
    """
    hour_us = 3600 * 1000000
    first = F.expr(f"unix_micros(cast(start_ts as timestamp)) div {hour_us}")
    last = F.expr(f"(unix_micros(cast(end_ts as timestamp)) - 1) div {hour_us}")
    hours = (intervals.filter(F.col("end_ts") > F.col("start_ts"))
             .select("seq", "is_admin", F.explode(F.sequence(first, last)).alias("h")))
    stamp = F.timestamp_micros(F.col("h") * hour_us).cast("timestamp_ntz")
    return (hours.groupBy("h").agg(F.count(F.lit(1)).alias("sessions"),
                                   F.count_if("is_admin").alias("admin_sessions"))
            .select(F.to_date(stamp).alias("day"), F.hour(stamp).cast("int").alias("hour"),
                    F.col("sessions").cast("bigint").alias("sessions"),
                    F.col("admin_sessions").cast("bigint").alias("admin_sessions")))


def route_health(labelled: DataFrame, reasons: DataFrame) -> DataFrame:
    """Per (day, method, route): requests, access outcomes, invalid bodies, sessions.

    ``labelled`` is ``label_requests`` of the log; ``reasons`` holds (seq, reason) of the
    routes that have body rules.
    """
    rows = labelled.join(reasons.select("seq", "reason"), "seq", "left")
    return (rows.groupBy(F.to_date("ts").alias("day"), "method", "route")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("status") == 200).alias("allowed"),
                 F.count_if(F.col("status") == 401).alias("unauthorized"),
                 F.count_if(F.col("status") == 403).alias("forbidden"),
                 F.count_if(F.col("reason").isNotNull()).alias("invalid_bodies"),
                 F.countDistinct("sid").alias("sessions"))
            .select("day", "method", "route",
                    *[F.col(c).cast("bigint").alias(c) for c in
                      ("requests", "allowed", "unauthorized", "forbidden", "invalid_bodies", "sessions")]))
