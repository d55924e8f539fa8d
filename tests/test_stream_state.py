"""What streams keep between micro-batches. All requests are made up."""

import datetime as dt
import json
import os

from hallpass.operators import links
from hallpass.operators import schedule as sch
from hallpass.operators.access import LOGIN, LOGOUT, access_audit
from hallpass.sources.schemas import SCHEMAS
from hallpass.streaming import changes
from hallpass.streaming.access import SessionLabeller
from hallpass.streaming.changes import change_feed
from hallpass.streaming.joins import record_joins
from hallpass.streaming.versions import Versions

T0 = dt.datetime(2026, 4, 15, 10)
ASK = "/api/conf/stats"


def frame(spark, table, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[table]) for r in rows], SCHEMAS[table])


def request(seq, route, minute, userid=None, sid="s", method="GET", body=None):
    return dict(seq=seq, ts=T0 + dt.timedelta(minutes=minute), sid=sid, userid=userid, method=method, route=route,
                body=None if body is None else json.dumps(body))


# Batches in which requests arrive after newer sign-ins and logouts of their session.
LATE = [
    [request(1, LOGIN, 0, 7), request(2, ASK, 1)],
    [request(3, LOGOUT, 10), request(4, LOGIN, 20, 8), request(5, ASK, 21)],
    [request(6, ASK, 5), request(7, ASK, 15), request(8, ASK, 25), request(9, ASK, -5), request(10, ASK, 5, sid="other")],
    [request(11, LOGIN, 2000, 9)],
    [request(12, ASK, 9), request(13, ASK, 20 + 12 * 60), request(14, ASK, 19 + 12 * 60)],
]


def test_late_requests_are_judged_by_the_sign_ins_of_their_time(spark, tmp_path):
    admins = frame(spark, "admins", [])
    found, labeller = [], SessionLabeller(spark, admins, str(tmp_path / "state"))
    for number, rows in enumerate(LATE):
        if number == 3:  # a restart
            labeller = SessionLabeller(spark, admins, str(tmp_path / "state"))
        found += [(r.seq, r.sid, r.live_userid, r.status) for r in labeller.label(frame(spark, "requests", rows), number).collect()]
    whole = access_audit(frame(spark, "requests", [r for rows in LATE for r in rows]), admins)
    assert sorted(found) == sorted(map(tuple, whole.collect()))
    assert {seq: user for seq, _, user, _ in found if seq in (6, 7, 8, 12)} == {6: 7, 7: None, 8: 8, 12: 7}


def test_late_joins_are_recorded(spark, tmp_path):
    landing = str(tmp_path / "landing")
    base = str(tmp_path / "tables")
    frame(spark, "admins", []).write.parquet(f"{base}/admins.parquet")
    frame(spark, "meethistory", []).write.parquet(f"{base}/meethistory.parquet")
    frame(spark, "projects", []).write.parquet(f"{base}/projects.parquet")
    for rows in ([request(1, LOGIN, 0, 7)], [request(2, LOGIN, 20, 8)], [request(3, links.STAGE_ROUTE, 5, body={})]):
        frame(spark, "requests", rows).coalesce(1).write.mode("append").parquet(landing)
        joined = record_joins(spark, base, str(tmp_path / "out"), landing)
    assert [(r.userid, r.projectid, r.jointime) for r in joined.collect()] == [(7, None, T0 + dt.timedelta(minutes=5))]


def test_state_does_not_grow_with_the_number_of_batches(spark, tmp_path):
    admins, state = frame(spark, "admins", []), str(tmp_path / "state")
    labeller, reports = SessionLabeller(spark, admins, state, late_days=0, merge_after=4), Versions(spark, str(tmp_path / "report"))
    folders = []
    for number in range(14):
        # A sign-in every two hours; each is needed for twelve.
        rows = [request(2 * number, LOGIN, 120 * number, number, sid=f"s{number}"), request(2 * number + 1, ASK, 120 * number, sid=f"s{number - 3}")]
        answers = {r.seq: r.live_userid for r in labeller.label(frame(spark, "requests", rows), number).collect()}
        assert answers[2 * number + 1] == (number - 3 if number > 2 else None)
        reports.write(spark.range(number + 1), number)
        folders.append(sum(d.startswith("v=") for _, names, _ in os.walk(state) for d in names))
    assert max(folders[5:]) <= 8 and sorted(os.listdir(tmp_path / "report")) == ["v=11", "v=12", "v=13"]
    assert labeller.events.before(14).count() <= 12
    assert reports.before(13, spark.range(1).schema).count() == 13


def test_messages_follow_the_schedule_as_it_changes(spark, tmp_path):
    base, landing, out = (str(tmp_path / x) for x in ("tables", "landing", "out"))
    slot = dict(meetid=4, adminid=1, starttime=T0, duration=20, title="Old", e_date=T0.date(), isdeleted=False)
    frame(spark, "schedule", [slot]).write.parquet(f"{base}/schedule.parquet")
    frame(spark, "admins", [dict(adminid=1, userid=7)]).write.parquet(f"{base}/admins.parquet")
    event = {"adminid": 1, "starttime": "2026-04-15 15:00", "duration": 20, "title": "New", "e_date": "2026-04-15"}
    parts = [
        [request(1, LOGIN, 0, 7), request(2, sch.EVENTS_ROUTE, 1, method="POST", body={"eventList": [event]})],
        # Slot 5 was made by request 2; there is no slot 6 yet.
        [request(3, sch.EVENT_ROUTE, 2, method="PUT", body={**event, "eventID": 5}), request(4, sch.EVENT_ROUTE, 3, method="DELETE", body={"eventID": 6})],
        [request(5, "/api/conf/announcement", 4, method="POST", body={"message": "Lunch", "date": "2026-04-15"}),
         request(6, sch.EVENTS_ROUTE, 5, method="POST", body={"eventList": [event]}), request(7, sch.EVENT_ROUTE, 6, method="DELETE", body={"eventID": 6}),
         request(3, sch.EVENT_ROUTE, 2, method="PUT", body={**event, "eventID": 5})],  # delivered again
    ]
    expected = []
    for rows, changed in zip(parts, ([2], [3], [6, 7])):
        frame(spark, "requests", rows).coalesce(1).write.mode("append").parquet(landing)
        found = change_feed(spark, base, out, landing)  # goes on from its checkpoint
        expected += [(seq, topic) for seq in changed for topic in ("progressbar", "upcomingevents")]
        assert sorted(map(tuple, found.collect())) == sorted(expected + ([(5, "announcement")] if 7 in changed else []))
    assert os.listdir(f"{out}/steps") == []


def test_feed_writes_no_more_tables_for_more_bulk_edits(spark, tmp_path, monkeypatch):
    base, written, write = str(tmp_path / "tables"), [], changes.write_and_reload
    monkeypatch.setattr(changes, "write_and_reload", lambda spark, df, path: (written.append(path), write(spark, df, path))[1])
    slot = dict(meetid=4, adminid=1, starttime=T0, duration=20, title="Old", e_date=T0.date(), isdeleted=False)
    frame(spark, "schedule", [slot]).write.parquet(f"{base}/schedule.parquet")
    frame(spark, "admins", [dict(adminid=1, userid=7)]).write.parquet(f"{base}/admins.parquet")
    edit = {"adminid": 1, "starttime": "2026-04-15 15:00", "duration": 20, "title": "New", "e_date": "2026-04-15", "meetid": 4,
            "time": int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)}
    rows = [request(1, LOGIN, 0, 7), *[request(n, sch.BULK_ROUTE, n, method="PUT", body=edit) for n in range(2, 10)]]
    frame(spark, "requests", rows).coalesce(1).write.parquet(f"{base}/requests.parquet")
    found = change_feed(spark, base, str(tmp_path / "out"))
    assert sorted(map(tuple, found.collect())) == [(n, topic) for n in range(2, 10) for topic in ("progressbar", "upcomingevents")]
    assert len(written) < 10
