"""Login state of the request log: live sessions, logout, twelve-hour expiry, admins."""

from __future__ import annotations

import datetime as dt

from hallpass.operators import access
from hallpass.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 4, 14, 8, 0)


def _at(hours, minutes=0):
    return T0 + dt.timedelta(hours=hours, minutes=minutes)


def test_session_states(spark):
    # Made-up session cookies and accounts for the test.
    rows = [
        (1, _at(0), "s1", 7, "POST", access.LOGIN, "{}"),
        (2, _at(1), "s1", None, "GET", "/api/conf/stats", "{}"),
        (3, _at(2), "s1", None, "POST", "/api/conf/announcement", "{}"),
        (4, _at(5), "s1", None, "POST", access.LOGOUT, "{}"),
        (5, _at(5), "s1", None, "GET", "/api/conf/stats", "{}"),
        (6, _at(6), "s2", 9, "POST", access.LOGIN, "{}"),
        (7, _at(7, 30), "s2", None, "POST", "/api/video/end", "{}"),
        (8, _at(17, 59), "s2", None, "GET", "/api/conf/stats", "{}"),
        (9, _at(18), "s2", None, "GET", "/api/conf/stats", "{}"),
        (10, _at(3), None, None, "GET", "/api/conf/stats", "{}"),
        (11, _at(3), None, None, "GET", "/api/conf/sponsors", "{}"),
        (12, _at(9), "s2", None, "POST", access.LOGIN, "{}"),
        (12, _at(9), "s2", None, "POST", access.LOGIN, "{}"),
        (13, _at(40), "s3", 7, "POST", access.LOGIN, "{}"),
        (14, _at(41), "s3", 9, "POST", access.LOGIN, "{}"),
        (15, _at(41, 1), "s3", None, "DELETE", "/api/conf/schedule/events/:eventID", "{}"),
    ]
    requests = spark.createDataFrame(rows, SCHEMAS["requests"])
    admins = spark.createDataFrame([(1, 9)], SCHEMAS["admins"])
    got = {r.seq: (r.userid, r.status) for r in access.access_audit(requests, admins).collect()}
    assert got == {1: (7, 200), 2: (7, 200), 3: (7, 403), 4: (None, 200), 5: (None, 401),
                   6: (9, 200), 7: (9, 200), 8: (9, 200), 9: (None, 401), 10: (None, 401),
                   11: (None, 200), 12: (9, 200), 13: (7, 200), 14: (9, 200), 15: (9, 200)}
    spans = {r.seq: (r.end_ts, r.ended_by, r.is_admin)
             for r in access.session_intervals(requests, admins).collect()}
    assert spans == {1: (_at(5), "logout", False), 6: (_at(18), "expiry", True),
                     13: (_at(41), "replaced", False), 14: (_at(53), "expiry", True)}
