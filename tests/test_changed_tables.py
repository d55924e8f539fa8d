"""Changes stored as small files give the same table as a full rewrite."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq

from hallpass.operators import tokens as token_rules
from hallpass.plans import ingest, schedule, tokens
from hallpass.plans.common import tables
from hallpass.sources.changes import ChangedTable
from hallpass.sources.schemas import SCHEMAS
from hallpass.streaming import rooms as stream_rooms


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_newest_change_of_a_key_wins(spark, tmp_path):
    def frame(*rows):
        return spark.createDataFrame(list(rows), "id bigint, word string")

    folder = str(tmp_path / "changes")
    table = ChangedTable(frame((1, "a"), (2, "b"), (2, "b"), (3, None), (None, "n")), "id", folder)
    assert _rows(table.read()) == _rows(table.base)
    table.change(frame((2, "c"), (2, "d")))
    assert len(glob.glob(f"{folder}/v=1/*.parquet")) == 1
    # The remains of a writer that was stopped.
    os.makedirs(f"{folder}/v=2")
    frame((1, "lost")).toPandas().to_parquet(f"{folder}/v=2/part-0.parquet")
    table.change(frame())
    table.change(frame((2, "e"), (None, "m")))
    expected = _rows(frame((1, "a"), (2, "e"), (3, None), (None, "m")))
    assert _rows(table.read()) == expected
    assert _rows(ChangedTable(table.base, "id", folder).read()) == expected
    assert _rows(table.compact(str(tmp_path / "next"))) == expected


def test_jobs_write_only_changed_rows(spark, mid_dir, tmp_path):
    t = tables(spark, mid_dir)
    for job, name in ((schedule.update_events, "update"), (schedule.soft_delete_events, "delete")):
        after = job(spark, mid_dir, out_dir=str(tmp_path / name))
        changed = spark.read.parquet(str(tmp_path / name / "schedule_changes"))
        assert 0 < changed.count() < after.count() == t.schedule.count()
    ingest.approve_members(spark, mid_dir, out_dir=str(tmp_path / "approve"))
    for name in ("student_researchers", "advisors"):
        changed = ChangedTable(t[name], "userid", str(tmp_path / "approve" / f"{name}_changes"))
        approved = {r.userid for r in spark.read.parquet(changed.folder).collect()}
        expected = [r.asDict() | ({"validatedmember": True} if r.userid in approved else {}) for r in t[name].collect()]
        assert sorted(map(repr, expected)) == sorted(repr(r.asDict()) for r in changed.read().collect())


def test_accounts_after_redeemed_links(spark, mid_dir, tmp_path):
    for base in (mid_dir, os.path.join(os.environ["TEST_DATA_DIR"], "odd")):
        t = tables(spark, base)
        out = str(tmp_path / os.path.basename(base))
        whole, _ = token_rules.redeem_tokens(t.users, token_rules.check_tokens(t.requests, t.tokens))
        assert _rows(tokens.redeem_tokens(spark, base, out_dir=out)) == _rows(whole)
        assert spark.read.parquet(f"{out}/users_changes").count() < t.users.count()


def test_a_batch_stores_the_replies_of_its_own_rooms(spark, mid_dir, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    replies = pq.read_table(os.path.join(mid_dir, "meeting_snapshots.parquet"))
    pq.write_table(replies, f"{landing}/first.parquet")
    stream_rooms.stream_room_status(spark, mid_dir, out_dir=out, snapshots_path=landing)
    room = spark.read.parquet(f"{out}/latest").filter("projectid IS NOT NULL").first()
    later = dict(snapshot_id=10 ** 9, call=room["call"], projectid=room.projectid, polled_at=room.polled_at + dt.timedelta(days=1), xml="<response/>")
    row = tuple(later.get(field) for field in SCHEMAS["meeting_snapshots"].names)
    spark.createDataFrame([row], SCHEMAS["meeting_snapshots"]).coalesce(1).write.mode("append").parquet(landing)
    stream_rooms.stream_room_status(spark, mid_dir, out_dir=out, snapshots_path=landing)
    stored = {r.v: r["count"] for r in spark.read.parquet(f"{out}/latest").groupBy("v").count().collect()}
    assert len(stored) == 2 and stored[1] == 1 < stored[0]
