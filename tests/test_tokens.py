"""Token jobs, claims and stage states on a few made-up rows."""

import datetime as dt
import json

from hallpass.functions import body as B
from hallpass.operators import registry, tokens
from hallpass.operators import schedule as sch
from hallpass.sources.schemas import SCHEMAS
from hallpass.streaming.stages import stage_state

T0 = dt.datetime(2026, 4, 15, 9, 0)


def _log(spark, rows):
    data = [(seq, T0 + dt.timedelta(minutes=seq), None, None, method, route, json.dumps(body)) for seq, method, route, body in rows]
    return spark.createDataFrame(data, SCHEMAS["requests"])


def _users(spark):
    # Invented accounts; 1 and 3 share an address.
    rows = [(1, "A", "A", "a@x.edu", "old", "Guest", "other", False), (2, "B", "B", "b@x.edu", "old", "Guest", "other", False),
            (3, "C", "C", "a@x.edu", "old", "Guest", "other", True)]
    return spark.createDataFrame(rows, SCHEMAS["users"])


def _tokens(spark):
    late = T0 + dt.timedelta(hours=1)
    rows = [(1, 1, "stale", late, "verify"), (2, 1, "v1", late, "verify"), (3, 1, "p1", late, "password"),
            (4, 2, "v2", T0 + dt.timedelta(minutes=4), "verify"), (5, 2, "n", late, None)]
    return spark.createDataFrame(rows, SCHEMAS["tokens"])


def test_links_are_checked_and_redeemed(spark):
    # Invented link values and passwords.
    change = {"user_id": "1", "euuid": "p1", "email": "a@x.edu"}
    log = _log(spark, [
        (1, "GET", tokens.VERIFY_ROUTE, {"userID": "1", "euuid": "v1"}), (2, "GET", tokens.VERIFY_ROUTE, {"userID": 1, "euuid": "stale"}),
        (4, "GET", tokens.VERIFY_ROUTE, {"userID": 2, "euuid": "v2"}), (5, "GET", tokens.VERIFY_ROUTE, {"userID": 9, "euuid": "v2"}),
        (6, "POST", tokens.FORGOT_ROUTE, change | {"new_password": "Invented1word"}),
        (7, "POST", tokens.FORGOT_ROUTE, change | {"new_password": "Invented2words"}), (8, "POST", tokens.FORGOT_ROUTE, change),
        (9, "GET", tokens.VERIFY_ROUTE, {"userID": 1, "euuid": "v1"})])
    attempts = tokens.check_tokens(log, _tokens(spark))
    assert {r.seq: r.status for r in attempts.collect()} == {
        1: "valid", 2: "mismatch", 4: "expired", 5: "missing", 6: "valid", 7: "valid", 8: "valid", 9: "valid"}
    # An account that was verified before the log began.
    attempts = attempts.union(spark.createDataFrame([(10, T0, 3, "verify", None, None, "valid")], attempts.schema))
    following, rejects = tokens.redeem_tokens(_users(spark), attempts)
    after = {r.userid: r for r in following.collect()}
    assert {u: (r.verifiedemail, r.password_changed) for u, r in after.items()} == {1: (True, True), 2: (False, False), 3: (True, True)}
    assert after[1].password == after[3].password != "Invented2words" and after[2].password == "old"
    assert {tuple(r) for r in rejects.collect()} == {
        (2, "mismatch"), (4, "expired"), (5, "missing"), (6, "superseded"), (8, "no_password"),
        (9, "already_verified"), (10, "already_verified")}


def test_called_for_tokens_are_renewed_or_added(spark):
    log = _log(spark, [(1, "POST", tokens.FORGOT_ROUTE, {"email": "a@x.edu"}), (3, "POST", tokens.FORGOT_ROUTE, {"email": "a@x.edu"}),
                       (4, "POST", tokens.FORGOT_ROUTE, {"email": "b@x.edu"}), (5, "POST", tokens.FORGOT_ROUTE, {"email": "no@x.edu"}),
                       (6, "POST", tokens.FORGOT_ROUTE, {"email": "b@x.edu", "euuid": None})])
    added = spark.createDataFrame([(10, 2, T0)], "userid bigint, seq bigint, ts timestamp_ntz")
    rows = tokens.issue_tokens(_tokens(spark), tokens.token_calls(log, _users(spark), added)).collect()
    got = {(r.userid, r.type): r for r in rows}
    assert {k: (r.emailid, r.issued) for k, r in got.items()} == {
        (1, "verify"): (2, False), (1, "password"): (3, True), (2, "verify"): (4, False), (2, None): (5, False),
        (10, "verify"): (6, True), (2, "password"): (7, True)}
    assert got[1, "password"].expiration == T0 + dt.timedelta(minutes=13) and got[10, "verify"].expiration == T0 + dt.timedelta(days=1)
    assert len({r.euuid for r in rows}) == len(rows)


def test_claims_need_every_room(spark):
    entries = spark.createDataFrame(
        [(1, "session", 7, None, None, None, None, None, None, T0.date(), None)]
        + [(i, "member", 7, p, u, None, None, None, None, None, None) for i, p, u in ((2, 20, 1), (3, 21, 1), (4, 99, 2))], SCHEMAS["up_entries"])
    people = spark.createDataFrame([(1, "a@x.edu", None, None, None, True), (2, "b@x.edu", None, None, None, False)], SCHEMAS["up_users"])
    projects = spark.createDataFrame([(4, 20, 6, None, None, False), (5, 21, 7, None, None, True)], SCHEMAS["projects"])
    claims = [([4, 5, 5], "a@x.edu"), ([], "a@x.edu"), (["4"], "a@x.edu"), ([4, 6], "a@x.edu"), ([], "b@x.edu"), ([4], "A@x.edu"), (4, "a@x.edu")]
    log = _log(spark, [(i, "POST", registry.CLAIM_ROUTE, {"meeting_ids": ids, "email": mail}) for i, (ids, mail) in enumerate(claims)])
    found = registry.verify_project_claims(log, projects, people, entries)
    assert [r.status for r in found.orderBy("seq").collect()] == [
        "valid", "valid", "rejected", "rejected", "rejected", "not_found", "invalid"]


def test_stage_state_continues_from_its_checkpoint(spark, tmp_path):
    on, off = ('{"type": "stageupdate", "value": %s}' % v for v in ("true", "false"))
    folder = tmp_path / "stage_messages.parquet"
    spark.createDataFrame([(5, "main", on), (5, "main", on), (6, "main", '{"type": "stageupdate", "value": "false"}'), (1, "side", "{cut")],
                          SCHEMAS["stage_messages"]).write.parquet(str(folder))
    first = {tuple(r) for r in stage_state(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert first == {("main", True, 5, 1), ("side", False, None, 0)}
    spark.createDataFrame([(2, "main", off), (9, "side", on)], SCHEMAS["stage_messages"]).write.mode("append").parquet(str(folder))
    second = {tuple(r) for r in stage_state(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert second == {("main", True, 5, 2), ("side", True, 9, 1)}


def test_large_numbers_stay_exact_or_are_rejected(spark):
    big = 9007199254740993
    event = {"adminid": big, "starttime": "2026-04-15 10:00", "duration": 30, "title": "T", "e_date": "2026-04-15"}
    log = _log(spark, [(1, "POST", sch.EVENTS_ROUTE, {"eventList": [event, event | {"duration": 3000000000}, event | {"adminid": 1e30}]}),
                       (2, "GET", "/", {"n": big}), (3, "GET", "/", {"n": f" {big} "}), (4, "GET", "/", {"n": 1.5}), (5, "GET", "/", {"n": 1e3})])
    numbers = B.with_body(log.filter("route = '/'")).select("seq", B.whole_number(B.parsed(), "n").alias("n")).collect()
    assert {r.seq: r.n for r in numbers} == {2: big, 3: big, 4: None, 5: 1000}
    allowed = spark.createDataFrame([(1,)], "seq bigint")
    following, rejects = sch.create_events(spark.createDataFrame([], SCHEMAS["schedule"]), sch.event_items(log), allowed)
    assert [(r.meetid, r.adminid) for r in following.collect()] == [(1, big)]
    assert {(r.item, r.reason) for r in rejects.collect()} == {(1, "out_of_range"), (2, "out_of_range")}
