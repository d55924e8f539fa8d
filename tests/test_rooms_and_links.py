"""Stored video-server replies, the occupancy board and signed links on small cases."""

from __future__ import annotations

import datetime as dt
import hashlib
from urllib.parse import urlencode

from pyspark.sql import functions as F

from hallpass.operators import links, rooms
from hallpass.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 4, 15, 10, 0)


def _attendee(uid, name="A B", listen="false", voice="false", video="false"):
    return (f"<attendee><userID>{uid}</userID><fullName>{name}</fullName><role>VIEWER</role>"
            f"<isListeningOnly>{listen}</isListeningOnly><hasJoinedVoice>{voice}</hasJoinedVoice>"
            f"<hasVideo>{video}</hasVideo></attendee>")


def _reply(*attendees, code="SUCCESS"):
    inner = "".join(attendees)
    people = f"<attendees>{inner}</attendees>" if inner else "<attendees/>"
    return (f"<response><returncode>{code}</returncode><meetingID>04</meetingID>"
            f"<running>true</running>{people}</response>")


def _snaps(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["meeting_snapshots"])


def test_board_counts(spark):
    users = spark.createDataFrame([
        (1, "S", "One", "s1@x.edu", "h", "Student Researcher", "male", True),
        (2, "S", "Two", "s2@x.edu", "h", "Student Researcher", "male", True),
        (3, "A", "Adv", "a@x.edu", "h", "Advisor", "female", True),
        (4, "C", "Rep", "c@x.edu", "h", "Company Representative", "male", True),
        (5, "G", "Idle", "g@x.edu", "h", "Guest", "other", True),
        (6, "G", "New", "n@x.edu", "h", "Guest", "other", True)], SCHEMAS["users"])
    participates = spark.createDataFrame([(1, 4), (2, 9)], SCHEMAS["participates"])
    history = spark.createDataFrame([(i, u, 4, T0) for i, u in enumerate([1, 2, 3, 4, 5])],
                                    SCHEMAS["meethistory"])
    reply = _reply(_attendee(1, listen="true"), _attendee(2, voice="true"), _attendee(3, video="true"),
                   _attendee(4, listen="true"), _attendee(4, listen="true"), _attendee(5),
                   _attendee(6, listen="true"))
    snaps = _snaps(spark, [(1, 4, "getMeetingInfo", T0, _reply()),
                           (2, 4, "getMeetingInfo", T0 + dt.timedelta(hours=1), reply)])
    schedule = spark.createDataFrame([
        (10, 1, 4, T0, 20, "Room four", dt.date(2026, 4, 15), False),
        (11, 1, 4, T0, 20, "Room four again", dt.date(2026, 4, 15), False),
        (12, 1, 9, T0, 20, "Room nine", dt.date(2026, 4, 15), False)], SCHEMAS["schedule"])
    board = {r.meetid: r for r in rooms.room_status(schedule, history, users, participates, snaps,
                                                    F.lit(dt.date(2026, 4, 15))).collect()}
    assert (board[10].company_representatives, board[10].general_users, board[10].student_researcher) == (1, 2, True)
    assert (board[11].company_representatives, board[11].general_users) == (1, 2)
    assert (board[12].company_representatives, board[12].general_users, board[12].student_researcher) == (0, 0, False)


def test_join_links_are_signed(spark):
    users = spark.createDataFrame([(7, "Ana María", None, "a@x.edu", "h", "Advisor", "f", True)],
                                  SCHEMAS["users"])
    roles = spark.createDataFrame([(7, 12, True, False, "moderator"), (7, None, False, False, "viewer")],
                                  "userid bigint, projectid bigint, is_member boolean, is_admin boolean, role string")
    got = {r.projectid: r.url for r in links.signed_links(roles, users, "https://v.example.org/api",
                                                           "k3y", "modpw", "attpw").collect()}
    for projectid, meeting, role, pw in ((12, "012", "moderator", "modpw"), (None, "stage", "viewer", "attpw")):
        q = urlencode([("meetingID", meeting), ("fullName", "Ana María "), ("userID", "7"),
                       ("role", role), ("password", pw)])
        checksum = hashlib.sha1(("join" + q + "k3y").encode()).hexdigest()
        assert got[projectid] == f"https://v.example.org/api/join?{q}&checksum={checksum}"


def test_room_roles_rule(spark):
    history = spark.createDataFrame([(1, 1, 4, T0), (2, 1, None, T0), (3, 2, 4, T0), (4, 2, None, T0),
                                     (5, 3, 5, T0)], SCHEMAS["meethistory"])
    participates = spark.createDataFrame([(1, 4), (3, 9)], SCHEMAS["participates"])
    admins = spark.createDataFrame([(1, 2)], SCHEMAS["admins"])
    got = {(r.userid, r.projectid): (r.is_member, r.is_admin, r.role)
           for r in links.room_roles(history, participates, admins).collect()}
    assert got == {(1, 4): (True, False, "moderator"), (1, None): (False, False, "viewer"),
                   (2, 4): (False, True, "moderator"), (2, None): (False, True, "moderator"),
                   (3, 5): (False, False, "viewer")}
