"""Registrations, role rows, team links, check-ins and approvals on small cases."""

from __future__ import annotations

import datetime as dt
import json

from hallpass.operators import ingest as ing
from hallpass.operators.access import label_requests
from hallpass.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 4, 13, 9, 0)


def _user(uid, email, role="Guest"):
    return (uid, "F", "L", email, "h", role, "male", True)


def _reg(seq, email, role="Guest", gender="male", **extra):
    # Made-up registration bodies for the test.
    body = {"email": email, "password": "pw9", "first_name": "Ana", "last_name": "Ruiz",
            "gender": gender, "user_role": role, **extra}
    return (seq, T0, f"s{seq}", None, "POST", ing.REGISTER_ROUTE, json.dumps(body))


def test_register_users_and_details(spark):
    users = spark.createDataFrame([_user(10, "taken@x.edu"), _user(3, "b@x.edu")], SCHEMAS["users"])
    rows = [_reg(1, "taken@x.edu"),
            _reg(2, "new@x.edu", gender="Undisclosed"),
            _reg(3, "new@x.edu"),
            _reg(4, "New@x.edu", role="Student Researcher", gender="Male", projectids=[5, "6", 5, 99],
                 department="Other", grad_date="2027-05-15", ispm="false"),
            _reg(5, "adv@x.edu", role="Advisor", projectids=[6]),
            _reg(6, "rep@x.edu", role="Company Representative", company_name="Acme"),
            _reg(7, "bad-email", role="Guest")]
    requests = spark.createDataFrame(rows, SCHEMAS["requests"])
    nxt, rejects, added = ing.register_users(users, ing.registrations(requests))
    new = {r.userid: r for r in nxt.filter("userid > 10").collect()}
    assert [(u, r.email, r.gender, r.verifiedemail) for u, r in sorted(new.items())] == [
        (11, "new@x.edu", "other", False), (12, "New@x.edu", "male", False),
        (13, "adv@x.edu", "male", False), (14, "rep@x.edu", "male", False)]
    assert all(len(r.password) == 64 and r.password != "pw9" for r in new.values())
    assert sorted((r.seq, r.reason) for r in rejects.collect()) == [
        (1, "email_taken"), (3, "email_taken"), (7, "email")]
    students = spark.createDataFrame([(20, 1, "x", "2026", None, None)], SCHEMAS["student_researchers"])
    advisors = spark.createDataFrame([], SCHEMAS["advisors"])
    reps = spark.createDataFrame([(5, 2, "Old")], SCHEMAS["company_representatives"])
    details = sorted(tuple(r) for r in ing.register_role_details(added, students, advisors, reps).collect())
    assert details == [
        ("advisors", 1, 13, None, None, None, None, None),
        ("company_representatives", 6, 14, None, None, None, "Acme", None),
        ("student_researchers", 21, 12, "Other", "2027-05-15", False, None, None)]
    projects = spark.createDataFrame([(5, 105, 3, "P5", None, True), (6, 106, 3, "P6", None, True)],
                                     SCHEMAS["projects"])
    participates = spark.createDataFrame([(13, 6)], SCHEMAS["participates"])
    links, bad = ing.link_projects(added, projects, participates)
    assert sorted(tuple(r) for r in links.collect()) == [(12, 5), (12, 6), (13, 6)]
    assert [(r.userid, r.projectid) for r in bad.collect()] == [(12, 99)]


def test_check_ins_are_kept_as_typed(spark):
    existing = spark.createDataFrame([(4, "A", "B", "", "male", "Guest", None, None, None, None,
                                       dt.date(2026, 4, 13))], SCHEMAS["inperson_users"])
    bodies = [{"first_name": "Li", "gender": "F", "email": "", "user_role": "student", "major": 3},
              {"first_name": "Li", "gender": "F", "email": "", "user_role": "student"}]
    rows = [(i + 1, T0 + dt.timedelta(days=1), None, None, "POST", ing.CHECK_IN_ROUTE, json.dumps(b))
            for i, b in enumerate(bodies)] + [(9, T0, None, None, "POST", ing.CHECK_IN_ROUTE, "{")]
    out = sorted(tuple(r) for r in ing.record_check_ins(
        spark.createDataFrame(rows, SCHEMAS["requests"]), existing).collect())
    assert [r[0] for r in out] == [4, 5, 6]
    assert out[1][1:] == ("Li", None, "", "F", "student", None, None, None, None, dt.date(2026, 4, 14))


def test_approvals(spark):
    # Made-up admin session for the test.
    rows = [(1, T0, "adm", 50, "POST", "/api/auth/login", "{}")]
    bodies = [{"userid": 1, "user_role": "Student Researcher"}, {"userid": 2, "user_role": "Advisor"},
              {"userid": 3, "user_role": "Guest"}, {"userid": 1, "user_role": "Advisor"},
              {"userid": "x", "user_role": "Advisor"}]
    rows += [(i + 2, T0 + dt.timedelta(minutes=i + 1), "adm", None, "POST", ing.APPROVAL_ROUTE,
              json.dumps(b)) for i, b in enumerate(bodies)]
    rows += [(9, T0, "other", None, "POST", ing.APPROVAL_ROUTE, json.dumps(bodies[0]))]
    requests = spark.createDataFrame(rows, SCHEMAS["requests"])
    admins = spark.createDataFrame([(1, 50)], SCHEMAS["admins"])
    students = spark.createDataFrame([(1, 1, "x", None, None, None), (2, 1, "y", None, None, False)],
                                     SCHEMAS["student_researchers"])
    advisors = spark.createDataFrame([(1, 2, None)], SCHEMAS["advisors"])
    labelled = label_requests(requests, admins)
    outcomes = ing.approvals(labelled, students, advisors)
    got = {r.seq: r.status for r in outcomes.collect()}
    assert got == {2: "ok", 3: "ok", 4: "bad_role", 5: "not_found", 6: "invalid", 9: "401"}
    assert [r.validatedmember for r in ing.approve(students, outcomes, ing.STUDENT).collect()] == [True, True]
    assert [r.validatedmember for r in ing.approve(advisors, outcomes, ing.ADVISOR).collect()] == [True]
