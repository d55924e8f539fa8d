"""Upcoming slots, bulk reschedule and the log-order replay, against hand-worked cases
and a sequential re-implementation."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

import pandas as pd
from pyspark.sql import functions as F

from hallpass.operators import schedule as sch
from hallpass.operators.replay import replay_schedule_changes
from hallpass.plans import access as access_plan
from hallpass.plans import schedule as plan
from hallpass.plans.common import write_and_reload
from hallpass.sources.schemas import SCHEMAS

DAY = dt.date(2022, 4, 25)


def _slots(spark):
    rows = [(i + 1, 1, 4 + i, dt.datetime(2022, 4, 25, 11, 0) + dt.timedelta(minutes=30 * i), 20,
             f"Project {4 + i}", DAY, False) for i in range(4)]
    return spark.createDataFrame(rows, SCHEMAS["schedule"])


def _at(h, m):
    return F.lit(dt.datetime(2022, 4, 25, h, m)).cast("timestamp_ntz")


def test_upcoming_counts_running_slots(spark):
    slots = _slots(spark)
    first = sch.upcoming_events(slots, F.lit(DAY), _at(11, 40)).orderBy("pos").collect()
    assert [r.projectid for r in first] == [5, 6, 7]
    later = sch.upcoming_events(slots, F.lit(DAY), _at(11, 50)).orderBy("pos").collect()
    assert [r.projectid for r in later] == [6, 7]
    assert [r.pos for r in later] == [1, 2]


def _edits(spark, rows):
    schema = ("seq bigint, valid boolean, edit_meetid bigint, cutoff timestamp_ntz, adminid bigint, "
              "projectid bigint, starttime timestamp_ntz, duration int, title string, e_date date")
    return spark.createDataFrame(rows, schema)


def test_cascade_shifts_later_slots(spark):
    cutoff = dt.datetime(2022, 4, 25, 11, 40)
    edit = (1, True, 2, cutoff, 1, 5, dt.datetime(2022, 4, 25, 11, 35), 30, "Project 5", DAY)
    nxt, rejects, messages = sch.cascade_reschedule(_slots(spark), _edits(spark, [edit]))
    starts = [r.starttime.strftime("%H:%M") for r in nxt.orderBy("meetid").collect()]
    assert starts == ["11:00", "11:35", "12:15", "12:45"]
    assert [r.duration for r in nxt.orderBy("meetid").collect()] == [20, 30, 20, 20]
    assert rejects.count() == 0
    assert sorted(r.topic for r in messages.collect()) == ["progressbar", "upcomingevents"]


def test_cascade_rejects(spark):
    cutoff = dt.datetime(2022, 4, 25, 11, 40)
    late = dt.datetime(2022, 4, 25, 23, 0)
    rows = [(1, True, 3, cutoff, 1, 6, dt.datetime(2022, 4, 25, 12, 5), 20, "x", DAY),
            (2, True, 2, cutoff, 1, 5, dt.datetime(2022, 4, 25, 11, 35), 30, "y", DAY),
            (3, False, None, None, None, None, None, None, None, None),
            (4, True, 1, late, 1, 4, dt.datetime(2022, 4, 26, 9, 0), 20, "z", dt.date(2022, 4, 26))]
    nxt, rejects, _ = sch.cascade_reschedule(_slots(spark), _edits(spark, rows))
    got = sorted((r.seq, r.reason) for r in rejects.collect())
    assert got == [(1, "not_anchor"), (2, "superseded"), (3, "invalid"), (4, "no_anchor")]
    assert nxt.exceptAll(_slots(spark)).count() == 0


def test_clients_hear_of_every_accepted_change(spark, tmp_path):
    event = {"adminid": 1, "starttime": "2022-04-25 15:00", "duration": 20, "title": "New", "e_date": "2022-04-25"}
    noon = int(dt.datetime(2022, 4, 25, 14, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)
    changes = [  # made-up requests; slot 1 is the day's first unfinished one, slot 9 does not exist
        (1, "POST", sch.EVENTS_ROUTE, 200, {"eventList": [event, event, {}]}),
        (2, "POST", sch.EVENTS_ROUTE, 403, {"eventList": [event]}),
        (3, "POST", sch.EVENTS_ROUTE, 200, {"eventList": [{}]}),
        (4, "PUT", sch.EVENT_ROUTE, 200, {**event, "eventID": 2}),
        (5, "PUT", sch.EVENT_ROUTE, 200, {**event, "eventID": 9}),
        (6, "DELETE", sch.EVENT_ROUTE, 200, {"eventID": 3}),
        (7, "DELETE", sch.EVENT_ROUTE, 200, {"eventID": 9}),
        (8, "PUT", sch.BULK_ROUTE, 200, {**event, "meetid": 1, "time": noon}),
        (9, "PUT", sch.BULK_ROUTE, 200, {**event, "meetid": 1, "time": noon}),
    ]
    labelled = spark.createDataFrame([(*c[:4], json.dumps(c[4])) for c in changes],
                                     "seq bigint, method string, route string, status int, body string")
    save = lambda df, name: write_and_reload(spark, df, str(tmp_path / name))
    _, rejects, messages = replay_schedule_changes(_slots(spark), labelled, sch.event_items(labelled), save)
    # The second bulk edit finds slot 1 where the first one has put it, still ahead of all others.
    assert sorted(map(tuple, messages.collect())) == [(seq, topic) for seq in (1, 4, 6, 8, 9) for topic in ("progressbar", "upcomingevents")]
    assert sorted(map(tuple, rejects.collect())) == [(1, "adminid"), (2, "unauthorized"), (3, "adminid"), (5, "not_found"), (7, "not_found")]


def _sequential_replay(schedule: pd.DataFrame, audit: pd.DataFrame, items: pd.DataFrame,
                       requests: pd.DataFrame) -> dict:
    """Straightforward replay: one change after another over a dict of slots."""
    state = {int(r.meetid): dict(r._asdict()) for r in schedule.itertuples(index=False)}
    allowed = set(audit.loc[audit.status == 200, "seq"])
    next_id = max(state) if state else 0
    reqs = requests.drop_duplicates("seq").set_index("seq")
    by_seq = {s: g for s, g in items.groupby("seq")}

    def fields(ev):
        return {k: ev[k] for k in ("adminid", "projectid", "starttime", "duration", "title", "e_date")}

    for seq in sorted(reqs.index):
        if seq not in allowed:
            continue
        method, route, body = reqs.loc[seq, ["method", "route", "body"]]
        if route == sch.EVENTS_ROUTE and method == "POST" and seq in by_seq:
            for ev in by_seq[seq].sort_values("item").to_dict("records"):
                if ev["reason"] is None:
                    next_id += 1
                    state[next_id] = {"meetid": next_id, **fields(ev), "isdeleted": False}
        elif route == sch.EVENT_ROUTE and method == "PUT" and seq in by_seq:
            ev = by_seq[seq].iloc[0].to_dict()
            if ev["reason"] is None and ev["target"] in state:
                state[ev["target"]].update(fields(ev))
        elif route == sch.EVENT_ROUTE and method == "DELETE":
            target = ev_target(body)
            if target in state:
                state[target]["isdeleted"] = True
        elif route == sch.BULK_ROUTE and method == "PUT":
            ev = bulk_fields(body)
            if ev is None:
                continue
            cands = [s for s in state.values() if s["e_date"] == ev["e_date"] and s["isdeleted"] is False
                     and pd.notna(s["duration"])
                     and s["starttime"] + pd.Timedelta(minutes=int(s["duration"])) > ev["cutoff"]]
            if not cands:
                continue
            anchor = min(cands, key=lambda s: (s["starttime"], s["meetid"]))
            if anchor["meetid"] != ev["meetid"]:
                continue
            delta = (ev["starttime"] - anchor["starttime"]) + pd.Timedelta(
                minutes=ev["duration"] - int(anchor["duration"]))
            for s in cands:
                if s["meetid"] != anchor["meetid"]:
                    s["starttime"] = s["starttime"] + delta
            anchor.update({k: ev[k] for k in ("adminid", "projectid", "starttime", "duration",
                                              "title", "e_date")})
    return state


def ev_target(body):
    try:
        value = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(value, dict):
        return None
    x = value.get("eventID")
    if isinstance(x, bool):
        return None
    if isinstance(x, str):
        try:
            x = float(x.strip())
        except ValueError:
            return None
    if isinstance(x, (int, float)) and float(x).is_integer():
        return int(x)
    return None


_BULK = None


def bulk_fields(body):
    return _BULK.get(body)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_matches_sequential_replay(spark, scale):
    global _BULK
    mid_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    requests = spark.read.parquet(f"{mid_dir}/requests.parquet")
    schedule = spark.read.parquet(f"{mid_dir}/schedule.parquet")
    audit = access_plan.access_audit(spark, mid_dir).toPandas()
    items = sch.event_items(requests)
    ev = F.col("event")
    items_pd = items.select("seq", "item", "kind", "reason",
                            sch.B.whole_number(ev, "eventID").alias("target"),
                            *sch.event_fields(ev)).toPandas()
    items_pd["reason"] = items_pd["reason"].where(items_pd["reason"].notna(), None)
    labelled = requests.withColumn("status", F.lit(200))
    edits = sch.bulk_edits(labelled).filter("valid").toPandas()
    bodies = requests.dropDuplicates(["seq"]).select("seq", "body").toPandas().set_index("seq")["body"]
    _BULK = {bodies[r.seq]: {"meetid": r.edit_meetid, "cutoff": r.cutoff, "adminid": r.adminid,
                             "projectid": None if pd.isna(r.projectid) else int(r.projectid),
                             "starttime": r.starttime, "duration": int(r.duration), "title": r.title,
                             "e_date": r.e_date} for r in edits.itertuples()}
    want = _sequential_replay(schedule.toPandas(), audit, items_pd,
                              requests.select("seq", "method", "route", "body").toPandas())
    got = {r.meetid: r.asDict() for r in plan.replay_schedule_changes(spark, mid_dir).collect()}
    assert set(got) == set(want)
    for mid, row in want.items():
        g = got[mid]
        for key in ("adminid", "projectid", "duration", "title", "e_date", "isdeleted"):
            w = row[key]
            w = None if (w is not None and not isinstance(w, str) and pd.isna(w)) else w
            assert g[key] == (int(w) if isinstance(w, float) else w), (mid, key, g, row)
        assert pd.Timestamp(g["starttime"]) == pd.Timestamp(row["starttime"]), (mid, g, row)
