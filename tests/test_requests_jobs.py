"""Jobs answering logged requests: room joins, room ends, announcements, change feed."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from hallpass.operators import announcements as ann
from hallpass.operators import links
from hallpass.operators.access import label_requests
from hallpass.operators.validation import request_reason
from hallpass.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 4, 15, 9, 0)


def _log(spark, rows):
    data = [(seq, T0 + dt.timedelta(minutes=seq), sid, uid, method, route,
             None if body is None else json.dumps(body)) for seq, sid, uid, method, route, body in rows]
    return spark.createDataFrame(data, SCHEMAS["requests"])


def _tables(spark):
    admins = spark.createDataFrame([(1, 50)], SCHEMAS["admins"])
    projects = spark.createDataFrame([(4, 104, 3, "Four", None, True), (5, 105, 3, "Five", None, False)],
                                     SCHEMAS["projects"])
    users = spark.createDataFrame([(50, "Ad", "Min", "a@x.edu", "h", "Guest", "male", True),
                                   (60, "Stu", "Dent", "s@x.edu", "h", "Student Researcher", "male", True)],
                                  SCHEMAS["users"])
    participates = spark.createDataFrame([(60, 4)], SCHEMAS["participates"])
    return admins, projects, users, participates


def test_room_join_and_end(spark):
    # Made-up sessions for the test: "a" is an admin, "u" a student.
    rows = [(1, "a", 50, "POST", "/api/auth/login", {}), (2, "u", 60, "POST", "/api/auth/login", {}),
            (3, "u", None, "POST", links.JOIN_ROUTE, {"meeting_id": 4}),
            (4, "u", None, "POST", links.JOIN_ROUTE, {"meeting_id": "4"}),
            (5, "u", None, "POST", links.JOIN_ROUTE, {"meeting_id": 9}),
            (6, "u", None, "GET", links.STAGE_ROUTE, {}),
            (7, None, None, "POST", links.JOIN_ROUTE, {"meeting_id": 4}),
            (8, "a", None, "POST", links.END_ROUTE, {"meeting_id": "5"}),
            (9, "a", None, "POST", links.END_ROUTE, {"meeting_id": 9}),
            (10, "u", None, "POST", links.END_ROUTE, {"meeting_id": 4}),
            (11, "a", None, "POST", links.END_ROUTE, {"meeting_id": 4, "x": 1})]
    admins, projects, users, participates = _tables(spark)
    requests = _log(spark, rows)
    asks = links.room_requests(label_requests(requests, admins), projects)
    answers = {r.seq: (r.status, r.projectid, r.role) for r in
               links.room_join(asks, users, participates, admins, "https://v", "s", "m", "a").collect()}
    assert answers == {3: ("ok", 4, "moderator"), 4: ("invalid", None, None),
                       5: ("unknown_room", None, None), 6: ("ok", None, "viewer"),
                       7: ("401", None, None)}
    new = links.new_join_rows(asks, spark.createDataFrame([(30, 60, 4, T0)], SCHEMAS["meethistory"]))
    assert sorted((r.meethistoryid, r.projectid) for r in new.collect()) == [(31, 4), (32, None)]
    ends = {r.seq: (r.status, r.projectid, r.url is not None) for r in links.end_room(
        label_requests(requests, admins), projects, request_reason(), "https://v", "s", "m", "a").collect()}
    assert ends == {8: ("ok", 5, True), 9: ("unknown_room", None, False), 10: ("403", None, False),
                    11: ("invalid", None, False)}


def test_announcements(spark):
    rows = [(1, "a", 50, "POST", "/api/auth/login", {}),
            (2, "a", None, "POST", ann.POST_ROUTE, {"message": "Welcome", "date": "2026-04-15 09:00:00"}),
            (3, "a", None, "POST", ann.POST_ROUTE, {"message": "", "date": "2026-04-15"}),
            (4, "u", None, "POST", ann.POST_ROUTE, {"message": "Hi", "date": "2026-04-15"}),
            (5, "a", None, "POST", ann.POST_ROUTE, {"message": "Lunch", "date": "2026-04-15T12:00:00Z"}),
            (6, "a", None, "DELETE", ann.DELETE_ROUTE, {"announcement_id": 1}),
            (7, "a", None, "DELETE", ann.DELETE_ROUTE, {"announcement_id": 1}),
            (8, "a", None, "DELETE", ann.DELETE_ROUTE, {"announcement_id": 7}),
            (9, "u", None, "DELETE", ann.DELETE_ROUTE, {"announcement_id": 2})]
    admins = _tables(spark)[0]
    asks = ann.announcement_requests(label_requests(_log(spark, rows), admins), admins)
    posted = ann.post_announcements(asks)
    assert [(r.announcementid, r.adminid, r.a_content, r.a_date) for r in posted.orderBy("seq").collect()] == [
        (1, 1, "Welcome", dt.datetime(2026, 4, 15, 9, 0)), (2, 1, "Lunch", dt.datetime(2026, 4, 15, 12, 0))]
    assert {r.seq: r.status for r in ann.delete_announcements(asks).collect()} == {6: "accepted", 7: "accepted", 8: "accepted", 9: "401"}
    # A delete's id belongs to another table; all posts stay.
    assert [(r.announcementid, r.pos) for r in ann.announcement_feed(posted).orderBy("pos").collect()] == [(2, 1), (1, 2)]
    topics = sorted((r.seq, r.topic) for r in ann.announcement_messages(asks).collect())
    assert topics == [(seq, "announcement") for seq in (2, 5, 6, 7, 8)]


def test_announcement_changes_meet_the_stored_table(spark):
    """Made-up requests: deletes act on what is there at their place in the log."""
    asks = spark.createDataFrame(
        [(1, "delete", "ok", None, None, None, 4), (2, "delete", "ok", None, None, None, 4), (3, "delete", "ok", None, None, None, 10),
         (4, "post", "ok", 1, "A", None, None), (5, "post", "403", 1, "B", None, None), (6, "post", "ok", 1, "C", None, None),
         (7, "delete", "ok", None, None, None, 10), (8, "delete", "401", None, None, None, 5), (9, "delete", "ok", None, None, None, None)],
        "seq bigint, action string, status string, adminid bigint, a_content string, a_date timestamp_ntz, announcementid bigint")
    stored = spark.createDataFrame([(4, 2, "old", None), (5, 2, "kept", None), (9, None, "last", None)],
                                   "announcementid bigint, adminid bigint, a_content string, a_date timestamp_ntz")
    following, rejects, messages = ann.apply_announcement_changes(stored, asks)
    assert {(r.announcementid, r.a_content) for r in following.collect()} == {(5, "kept"), (9, "last"), (11, "C")}
    assert sorted(map(tuple, rejects.collect())) == [(2, "not_found"), (3, "not_found"), (9, "not_found")]
    assert sorted(r.seq for r in messages.collect()) == [1, 4, 6, 7]
