"""Laws of the change jobs on the real tables: nothing is lost or invented."""

from __future__ import annotations

from pyspark.sql import functions as F

from hallpass.operators import ingest as ing
from hallpass.operators import schedule as sch
from hallpass.operators.access import label_requests
from hallpass.sources.tables import Tables


def test_registrations_are_taken_or_rejected(spark, mid_dir):
    t = Tables(spark, mid_dir)
    regs = ing.registrations(t.requests)
    nxt, rejects, added = ing.register_users(t.users, regs)
    assert added.count() + rejects.count() == regs.count()
    assert nxt.count() == t.users.count() + added.count()
    assert nxt.select("userid").distinct().count() == nxt.count()


def test_bulk_reschedule_keeps_gaps_between_shifted_slots(spark, mid_dir):
    t = Tables(spark, mid_dir)
    labelled = label_requests(t.requests, t.admins, keep=F.col("route") == sch.BULK_ROUTE)
    edits = sch.bulk_edits(labelled)
    nxt, _, _ = sch.cascade_reschedule(t.schedule, edits)
    before = {r.meetid: r for r in t.schedule.collect()}
    after = {r.meetid: r for r in nxt.collect()}
    assert set(before) == set(after)
    moved = [m for m in after if after[m].starttime != before[m].starttime]
    by_day: dict = {}
    for m in moved:
        by_day.setdefault(after[m].e_date, []).append(m)
    for day, ids in by_day.items():
        shifts = {after[m].starttime - before[m].starttime for m in ids}
        # The edited slot takes its new time; all others move by one common amount,
        # so the gaps between them are kept.
        assert len(shifts) <= 2, (day, shifts)
        kept_duration = [m for m in ids if after[m].duration == before[m].duration]
        assert len(kept_duration) >= len(ids) - 1
