"""Streams over several arriving files, with a restart, equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow.parquet as pq

from hallpass.operators.access import LOGIN
from hallpass.plans import access as access_plan
from hallpass.plans import attendance as attendance_plan
from hallpass.plans import links as links_plan
from hallpass.sources.schemas import SCHEMAS
from hallpass.streaming import access as stream_access
from hallpass.streaming import attendance as stream_attendance
from hallpass.streaming import joins as stream_joins


def _land(base: str, table: str, folder: str, parts: int) -> list[str]:
    """Split a table into ``parts`` files in arrival order; return their paths."""
    data = pq.read_table(os.path.join(base, f"{table}.parquet"))
    os.makedirs(folder, exist_ok=True)
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    return paths


def _hide(paths):
    """Park files outside the landing folder, to land them later."""
    parked = []
    for p in paths:
        folder = os.path.dirname(p) + "-later"
        os.makedirs(folder, exist_ok=True)
        target = os.path.join(folder, os.path.basename(p))
        os.rename(p, target)
        parked.append((target, p))
    return parked


def _arrive(parked):
    for src, dst in parked:
        os.rename(src, dst)
        now = time.time()
        os.utime(dst, (now, now))


def _same(a, b):
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_attendance_stream_restarts(spark, mid_dir, tmp_path):
    joins = str(tmp_path / "joins")
    walk = str(tmp_path / "walk")
    later = _hide(_land(mid_dir, "meethistory", joins, 3)[2:]) + _hide(_land(mid_dir, "inperson_users", walk, 2)[1:])
    out = str(tmp_path / "run")
    stream_attendance.stream_attendance_stats(spark, mid_dir, out_dir=out, joins_path=joins,
                                              walk_ins_path=walk)
    _arrive(later)
    final = stream_attendance.stream_attendance_stats(spark, mid_dir, out_dir=out, joins_path=joins,
                                                      walk_ins_path=walk)
    assert _same(final, attendance_plan.attendance_stats(spark, mid_dir))


def test_audit_stream_restarts(spark, mid_dir, tmp_path):
    landing = str(tmp_path / "requests")
    later = _hide(_land(mid_dir, "requests", landing, 3)[1:])
    out = str(tmp_path / "run")
    stream_access.stream_access_audit(spark, mid_dir, out_dir=out, requests_path=landing)
    _arrive(later)
    final = stream_access.stream_access_audit(spark, mid_dir, out_dir=out, requests_path=landing)
    assert final.count() == final.select("seq").distinct().count()
    assert _same(final, access_plan.access_audit(spark, mid_dir))


def test_join_recorder_restarts(spark, small_dir, tmp_path):
    landing = str(tmp_path / "requests")
    later = _hide(_land(small_dir, "requests", landing, 2)[1:])
    out = str(tmp_path / "run")
    stream_joins.record_joins(spark, small_dir, out_dir=out, requests_path=landing)
    _arrive(later)
    history = stream_joins.record_joins(spark, small_dir, out_dir=out, requests_path=landing)
    base = spark.read.parquet(f"{small_dir}/meethistory.parquet").dropDuplicates(["meethistoryid"])
    answers = links_plan.room_join(spark, small_dir, out_dir=str(tmp_path / "answers"))
    accepted = answers.filter("status = 'ok'").count()
    assert history.count() == base.count() + accepted
    assert history.select("meethistoryid").distinct().count() == history.count()
    top = base.agg({"meethistoryid": "max"}).first()[0]
    new_ids = sorted(r.meethistoryid for r in history.filter(f"meethistoryid > {top}").collect())
    assert new_ids == list(range(top + 1, top + 1 + accepted))


def test_streams_read_tables_of_several_files_and_late_rows(spark, mid_dir, tmp_path):
    base = str(tmp_path / "tables")
    os.makedirs(base)
    for name in os.listdir(mid_dir):
        table = name.removesuffix(".parquet")
        if table in ("meethistory", "inperson_users", "requests"):
            _land(mid_dir, table, os.path.join(base, name), 3)
        else:
            os.symlink(os.path.join(mid_dir, name), os.path.join(base, name))
    # The newest joins come in the first file, so the others are days late.
    first = os.path.join(base, "meethistory.parquet", "part-000.parquet")
    data = pq.read_table(os.path.join(mid_dir, "meethistory.parquet")).sort_by([("jointime", "descending")])
    third = -(-data.num_rows // 3)
    for i in range(3):
        pq.write_table(data.slice(i * third, third), first.replace("000", f"00{i}"))
        os.utime(first.replace("000", f"00{i}"), (1000 + i, 1000 + i))
    assert _same(stream_attendance.stream_attendance_stats(spark, base), attendance_plan.attendance_stats(spark, mid_dir))
    audit = stream_access.stream_access_audit(spark, base)
    assert audit.count() == access_plan.access_audit(spark, mid_dir).count()


def test_join_recorder_survives_a_batch_without_joins(spark, mid_dir, tmp_path):
    quiet = spark.read.parquet(f"{mid_dir}/requests.parquet").where("route not like '/api/video/%'")
    quiet.write.parquet(str(tmp_path / "quiet"))
    got = stream_joins.record_joins(spark, mid_dir, requests_path=str(tmp_path / "quiet"))
    assert got.count() == spark.read.parquet(f"{mid_dir}/meethistory.parquet").select("meethistoryid").distinct().count()


def test_login_state_passes_from_batch_to_batch(spark, tmp_path):
    """Made-up requests: one session signs in first and asks in two later batches."""
    def batch(seq, route, userid=None):
        at = dt.datetime(2026, 4, 15, 10, seq)
        row = {"seq": seq, "ts": at, "sid": "s", "userid": userid, "method": "GET", "route": route, "body": None}
        schema = SCHEMAS["requests"]
        return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields)], schema)

    admins = spark.createDataFrame([], SCHEMAS["admins"])
    first, restarted = (stream_access.SessionLabeller(spark, admins, str(tmp_path / "state")) for _ in range(2))
    first.label(batch(0, LOGIN, 7), 0).collect()
    for labeller, number in ((first, 1), (first, 3), (restarted, 4)):  # batch 2 was empty
        answer = labeller.label(batch(number, "/api/conf/schedule/events"), number).collect()
        assert [(r.live_userid, r.status) for r in answer] == [(7, 200)]
