"""Field rules of registrations, other requests and schedule events, case by case."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from hallpass.operators import schedule as sch
from hallpass.operators import validation as val
from hallpass.sources.schemas import SCHEMAS

BASE = {"email": "ana.ruiz@example.edu", "password": "pw1", "first_name": "Ana",
        "last_name": "Ruiz", "gender": "female", "user_role": "Guest"}
STUDENT = {**BASE, "user_role": "Student Researcher", "projectids": [1, "2"],
           "department": "Computer Science", "grad_date": "05-15-27", "ispm": "true"}


def _requests(spark, rows):
    ts = dt.datetime(2026, 4, 14, 9, 0)
    data = [(i, ts, "s1", None, method, route, body) for i, (method, route, body) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["requests"])


def _reasons(df):
    return {r.seq: r.reason for r in df.collect()}


REGISTRATIONS = [
    (BASE, None),
    (STUDENT, None),
    ({**BASE, "email": "ana@@example.edu"}, "email"),
    ({**BASE, "email": "ana@example.io"}, "email"),
    ({**BASE, "email": "ana@example"}, "email"),
    ({**BASE, "password": ""}, "password"),
    ({**BASE, "first_name": "x" * 31}, "first_name"),
    ({**BASE, "first_name": "\U0001F600" * 15}, None),
    ({**BASE, "first_name": "\U0001F600" * 16}, "first_name"),
    ({**BASE, "gender": "Prefer not"}, "gender"),
    ({**BASE, "nickname": "a"}, "unknown_key"),
    ({**STUDENT, "projectids": []}, "projectids"),
    ({**STUDENT, "projectids": [1, "x"]}, "projectids"),
    ({**STUDENT, "grad_date": "soon"}, "grad_date"),
    ({**STUDENT, "ispm": "yes"}, "ispm"),
    ({**STUDENT, "user_role": "student researcher"}, "unknown_key"),
    ({**BASE, "user_role": "Advisor", "projectids": [3]}, None),
    ({**BASE, "user_role": "Company Representative"}, "company_name"),
    ({**BASE, "user_role": "Company Representative", "company_name": "Acme"}, None),
]


def test_registration_reasons(spark):
    rows = [("POST", val.REGISTER_ROUTE, json.dumps(body)) for body, _ in REGISTRATIONS]
    rows += [("POST", val.REGISTER_ROUTE, None), ("POST", val.REGISTER_ROUTE, "null"),
             ("POST", val.REGISTER_ROUTE, '{"email": "a@b.edu"')]
    got = _reasons(val.validate_registrations(_requests(spark, rows)))
    for i, (_, want) in enumerate(REGISTRATIONS):
        assert got[i] == want, (i, REGISTRATIONS[i])
    n = len(REGISTRATIONS)
    assert [got[n], got[n + 1], got[n + 2]] == ["body", "body", "body"]


REQUESTS = [
    ("POST", "/api/auth/login", {"email": "a@b.com", "password": "x"}, None),
    ("POST", "/api/auth/login", {"email": "a@b.com"}, "password"),
    ("POST", "/api/video/join", {"meeting_id": "12"}, None),
    ("POST", "/api/video/join", {"meeting_id": "abc"}, "meeting_id"),
    ("GET", "/api/video/join-stage", {}, None),
    ("GET", "/api/video/join-stage", {"meeting_id": "stage"}, "unknown_key"),
    ("GET", "/api/conf/qna/info", {"meeting_id": 3, "bbb": "maybe"}, "bbb"),
    ("POST", "/api/auth/forgot-pass", {"user_id": 4, "euuid": "t1", "new_password": "ab"}, "new_password"),
    ("POST", "/api/auth/forgot-pass", {"user_id": 4, "euuid": "t1", "new_password": "abc!"}, None),
    ("POST", "/api/auth/forgot-pass", {"email": "a@b.com"}, "user_id"),
    ("GET", "/api/conf/schedule/events", {"upcoming": True, "date": "2026-04-15"}, "time"),
    ("GET", "/api/conf/schedule/events", {"upcoming": True, "time": "10:00", "date": "2026-04-15"}, None),
    ("GET", "/api/conf/schedule/events", {"all": "true"}, None),
    ("GET", "/api/conf/rooms/status", {"date": "next week"}, "date"),
    ("GET", "/api/conf/rooms/status", {"date": "04-15-26"}, None),
    ("GET", "/api/conf/schedule/projects", {"session_id": 2, "update": True}, None),
    ("POST", "/api/conf/validateResearchMember", {"userid": 5, "user_role": ""}, "user_role"),
    ("DELETE", "/api/conf/announcement/:announcementID", {"announcement_id": "7"}, None),
    ("GET", "/api/conf/schedule/events/:eventID", {"eventID": 2.5}, None),
]


def test_request_reasons(spark):
    rows = [(m, r, json.dumps(b)) for m, r, b, _ in REQUESTS] + [("GET", "/api/conf/stats", "{}")]
    got = _reasons(val.validate_requests(_requests(spark, rows)))
    assert len(got) == len(REQUESTS)
    for i, (*_, want) in enumerate(REQUESTS):
        assert got[i] == want, REQUESTS[i]


EVENT = {"adminid": 1, "starttime": "2026-04-15 11:00", "duration": 20, "title": "Demo",
         "e_date": "2026-04-15", "projectid": 4}


@pytest.mark.parametrize("event,want", [
    (EVENT, None),
    ({**EVENT, "adminid": "1"}, "adminid"),
    ({**EVENT, "starttime": "11:00 AM"}, "starttime"),
    ({**EVENT, "starttime": "2026-04-15 11:00:30"}, None),
    ({**EVENT, "duration": "20"}, "duration"),
    ({**EVENT, "title": ""}, "title"),
    ({**EVENT, "e_date": "04-15-26"}, None),
    ({**EVENT, "e_date": "04/15/2026"}, "e_date"),
    ({**EVENT, "room": 3}, "unknown_key"),
    ({k: v for k, v in EVENT.items() if k != "projectid"}, None),
])
def test_event_rules(spark, event, want):
    rows = [("POST", sch.EVENTS_ROUTE, json.dumps({"eventList": [event]})),
            ("PUT", sch.EVENT_ROUTE, json.dumps({**event, "eventID": 9}))]
    got = {(r.kind): r.reason for r in sch.validate_events(_requests(spark, rows)).collect()}
    assert got == {"create": want, "update": want}


def test_event_bodies(spark):
    rows = [("POST", sch.EVENTS_ROUTE, json.dumps({"events": []})),
            ("PUT", sch.EVENT_ROUTE, "{"),
            ("POST", sch.EVENTS_ROUTE, json.dumps({"eventList": [EVENT, {**EVENT, "title": 5}]}))]
    got = sorted((r.seq, r.item, r.reason) for r in sch.validate_events(_requests(spark, rows)).collect())
    assert got == [(0, None, "body"), (1, None, "body"), (2, 0, None), (2, 1, "title")]
