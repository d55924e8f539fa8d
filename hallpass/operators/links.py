"""Video-room roles and signed video-server links; nothing is sent to the server.

A link is ``prefix/call?query&checksum=sha1(call + query + secret)`` with the query
form-encoded in a fixed key order. The secret can be passed as a Column so that it
does not appear as a literal in query plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import body as B
from ..functions.signing import meeting_id, query, signed_url
from ..functions.text import full_name

JOIN_ROUTE = "/api/video/join"
STAGE_ROUTE = "/api/video/join-stage"
END_ROUTE = "/api/video/end"
INFO_ROUTE = "/api/conf/qna/info"
ROOM_CALLS = ("create", "getMeetingInfo", "isMeetingRunning", "end")
STAGE_NAME = "Main Stage"


def video_role(projectid: Column, is_member: Column, is_admin: Column) -> Column:
    """Moderator for admins, and in project rooms for team members; else viewer."""
    moderator = is_admin | (projectid.isNotNull() & is_member)
    return F.when(moderator, F.lit("moderator")).otherwise(F.lit("viewer"))


def with_room_role(pairs: DataFrame, participates: DataFrame, admins: DataFrame) -> DataFrame:
    """Add is_member, is_admin and role to (userid, projectid) pairs."""
    members = participates.select("userid", "projectid").distinct().withColumn("_m", F.lit(True))
    admin_users = admins.select("userid").distinct().withColumn("_a", F.lit(True))
    out = pairs.join(members, ["userid", "projectid"], "left").join(admin_users, "userid", "left")
    is_member = F.coalesce(F.col("_m"), F.lit(False)) & F.col("projectid").isNotNull()
    is_admin = F.coalesce(F.col("_a"), F.lit(False))
    return (out.withColumn("is_member", is_member).withColumn("is_admin", is_admin)
            .withColumn("role", video_role(F.col("projectid"), F.col("is_member"), F.col("is_admin")))
            .drop("_m", "_a"))


def room_roles(meethistory: DataFrame, participates: DataFrame, admins: DataFrame) -> DataFrame:
    pairs = meethistory.select("userid", "projectid").distinct()
    return with_room_role(pairs, participates, admins).select(
        "userid", "projectid", "is_member", "is_admin", "role")


def join_url(prefix, secret, moderator_pw: str, attendee_pw: str) -> Column:
    """Join link for rows with userid, projectid, role, first_name, last_name."""
    password = F.when(F.col("role") == "moderator", F.lit(moderator_pw)).otherwise(F.lit(attendee_pw))
    q = query(("meetingID", meeting_id(F.col("projectid"))),
              ("fullName", full_name(F.col("first_name"), F.col("last_name"))),
              ("userID", F.col("userid")), ("role", F.col("role")), ("password", password))
    return signed_url(prefix, "join", q, secret)


def signed_links(roles: DataFrame, users: DataFrame, prefix, secret, moderator_pw: str,
                 attendee_pw: str) -> DataFrame:
    named = roles.join(users.select("userid", "first_name", "last_name"), "userid")
    return named.select("userid", "projectid", "role",
                        join_url(prefix, secret, moderator_pw, attendee_pw).alias("url"))


def admin_url(call: Column, name: Column, projectid: Column, prefix, secret,
              moderator_pw: str, attendee_pw: str) -> Column:
    mid = meeting_id(projectid)
    create_q = query(("name", name), ("meetingID", mid), ("moderatorPW", F.lit(moderator_pw)),
                     ("attendeePW", F.lit(attendee_pw)))
    end_q = query(("meetingID", mid), ("password", F.lit(moderator_pw)))
    info_q = query(("meetingID", mid))
    q = (F.when(call == "create", create_q).when(call == "end", end_q).otherwise(info_q))
    return signed_url(prefix, call, q, secret)


def room_admin_links(projects: DataFrame, prefix, secret, moderator_pw: str,
                     attendee_pw: str) -> DataFrame:
    """Create, getMeetingInfo, isMeetingRunning and end links for every current project
    room and the main stage."""
    rooms = projects.filter(F.col("islatest") == F.lit(True)).select(
        "projectid", F.coalesce("project_title", F.lit("")).alias("name"))
    stage = projects.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("projectid"),
                                                  F.lit(STAGE_NAME).alias("name"))
    calls = F.explode(F.array(*[F.lit(c) for c in ROOM_CALLS]))
    everything = rooms.unionByName(stage).select("projectid", "name", calls.alias("call"))
    return everything.select("projectid", "call",
                             admin_url(F.col("call"), F.col("name"), F.col("projectid"), prefix,
                                       secret, moderator_pw, attendee_pw).alias("url"))


def room_requests(labelled: DataFrame, projects: DataFrame) -> DataFrame:
    """Join and join-stage requests with status and target room."""
    v = F.col("v")
    asks = labelled.filter(F.col("route").isin(JOIN_ROUTE, STAGE_ROUTE)).withColumn("v", B.parse("body"))
    asks = asks.withColumn("room", F.when(B.is_object(v), B.json_whole_number(v, "meeting_id")))
    numeric = B.is_object(v) & B.is_json_number(v, "meeting_id")
    known = projects.select(F.col("projectid").alias("room")).distinct().withColumn("_known", F.lit(True))
    asks = asks.join(known, "room", "left")
    is_join = F.col("route") == JOIN_ROUTE
    status = (F.when(F.col("status") != 200, F.col("status").cast("string"))
              .when(~is_join, F.lit("ok"))
              .when(~numeric, F.lit("invalid"))
              .when(F.col("_known").isNull(), F.lit("unknown_room"))
              .otherwise(F.lit("ok")))
    return asks.select("seq", "ts", "route", F.col("live_userid").alias("userid"),
                       status.alias("status"),
                       F.when(is_join, F.col("room")).alias("projectid"))


def room_join(asks: DataFrame, users: DataFrame, participates: DataFrame, admins: DataFrame,
              prefix, secret, moderator_pw: str, attendee_pw: str) -> DataFrame:
    ok = asks.filter(F.col("status") == "ok").select("seq", "userid", "projectid")
    roled = with_room_role(ok, participates, admins).join(
        users.select("userid", "first_name", "last_name"), "userid", "left")
    linked = roled.select("seq", "role", join_url(prefix, secret, moderator_pw, attendee_pw).alias("url"))
    out = asks.join(linked, "seq", "left")
    is_ok = F.col("status") == "ok"
    return out.select("seq", "userid", "status", F.when(is_ok, F.col("projectid")).alias("projectid"),
                      F.when(is_ok, F.col("role")).alias("role"), F.when(is_ok, F.col("url")).alias("url"))


def room_info_requests(labelled: DataFrame, projects: DataFrame, teams: DataFrame, reason: Column) -> DataFrame:
    """Room information requests with status, room, title, team and whether they also join (``joins``).

    ``teams`` is ``registry.project_team``; ``reason`` as in ``end_room``.
    """
    v = B.parsed()
    asks = B.with_body(labelled.filter(F.col("route") == INFO_ROUTE)).withColumn("reason", reason).select(
        "seq", "ts", F.col("live_userid").alias("userid"), "status", "reason",
        B.whole_number(v, "meeting_id").alias("projectid"), B.is_true(v, "bbb").alias("joins"))
    # A team is small, so it travels as one array.
    rooms = projects.select("projectid").distinct().join(
        teams.groupBy("projectid").agg(F.max("title").alias("title"), F.sort_array(F.collect_set("user_id")).alias("team")),
        "projectid", "left").withColumn("_known", F.lit(True))
    status = (F.when(F.col("status") != 200, F.col("status").cast("string"))
              .when(F.col("reason").isNotNull(), F.lit("invalid"))
              .when(F.col("_known").isNull(), F.lit("unknown_room"))
              .when(F.col("team").isNull(), F.lit("no_team")).otherwise(F.lit("ok")))
    judged = asks.join(rooms, "projectid", "left").withColumn("status", status)
    ok = F.col("status") == "ok"
    return judged.select("seq", "ts", "userid", "status", *(F.when(ok, F.col(c)).alias(c) for c in ("projectid", "title", "team")),
                         (ok & F.col("joins")).alias("joins"))


def room_info(asks: DataFrame, users: DataFrame, participates: DataFrame, admins: DataFrame,
              prefix, secret, moderator_pw: str, attendee_pw: str) -> DataFrame:
    """Answers to ``room_info_requests``, with role and signed link for those that also join."""
    joins = asks.filter("joins").select("seq", "userid", "projectid")
    names = users.select("userid", "first_name", "last_name", F.lit(True).alias("_user"))
    linked = with_room_role(joins, participates, admins).join(names, "userid", "left").select(
        "seq", "role", F.when(F.col("_user"), join_url(prefix, secret, moderator_pw, attendee_pw)).alias("url"))
    return asks.join(linked, "seq", "left").select("seq", "userid", "status", "projectid", "title", "team", "role", "url")


def end_room(labelled: DataFrame, projects: DataFrame, reason: Column, prefix, secret,
             moderator_pw: str, attendee_pw: str) -> DataFrame:
    """Admin requests to end a room: status, room and its signed end link.

    ``reason`` is the request-rule failure over a frame prepared with ``with_body``.
    """
    v = B.parsed()
    asks = (B.with_body(labelled.filter((F.col("method") == "POST") & (F.col("route") == END_ROUTE)))
            .withColumn("room", B.whole_number(v, "meeting_id"))
            .withColumn("reason", reason))
    known = projects.select(F.col("projectid").alias("room")).distinct().withColumn("_known", F.lit(True))
    asks = asks.join(known, "room", "left")
    status = (F.when(F.col("status") != 200, F.col("status").cast("string"))
              .when(F.col("reason").isNotNull(), F.lit("invalid"))
              .when(F.col("_known").isNull(), F.lit("unknown_room"))
              .otherwise(F.lit("ok")))
    asks = asks.withColumn("status", status)
    ok = F.col("status") == "ok"
    url = admin_url(F.lit("end"), F.lit(""), F.col("room"), prefix, secret, moderator_pw, attendee_pw)
    return asks.select("seq", "status", F.when(ok, F.col("room")).alias("projectid"),
                       F.when(ok, url).alias("url"))


def new_join_rows(asks: DataFrame, meethistory: DataFrame) -> DataFrame:
    """Join-history rows for the accepted room and stage joins, with meethistoryid the
    existing maximum plus 1, 2, ... in seq order."""
    from ..functions.ids import max_id, number_rows, seq_bucket
    ok = asks.filter(F.col("status") == "ok").select("seq", "userid", "projectid",
                                                     F.col("ts").alias("jointime"))
    numbered = number_rows(ok, ["seq"], seq_bucket("seq"), "meethistoryid",
                           max_id(meethistory, "meethistoryid"))
    return numbered.select("meethistoryid", "userid", "projectid", "jointime")
