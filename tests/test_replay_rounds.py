"""Bulk reschedules judged in rounds against one change after another. All slots are made up."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from hallpass.operators.replay import FOREVER, blocks_between, replay_bulk_edits

DAY = dt.date(2026, 4, 15)
T0 = dt.datetime(2026, 4, 15, 8)
VERSIONS = ("meetid long, born long, live_until long, until long, adminid long, projectid long, starttime timestamp_ntz, "
            "duration int, title string, e_date date")
EDITS = ("seq long, edit_meetid long, cutoff timestamp_ntz, adminid long, projectid long, starttime timestamp_ntz, duration int, "
         "title string, e_date date")


def minutes(n):
    return T0 + dt.timedelta(minutes=int(n))


def one_after_another(versions, edits):
    versions, outcomes = [dict(v) for v in versions], {}
    for edit in sorted(edits, key=lambda e: e["seq"]):
        live = [v for v in versions if v["e_date"] == edit["e_date"] and v["born"] < edit["seq"] < v["live_until"] and v["duration"] is not None
                and v["starttime"] + dt.timedelta(minutes=v["duration"]) > edit["cutoff"]]
        anchor = min(live, key=lambda v: (v["starttime"], v["meetid"]), default=None)
        outcomes[edit["seq"]] = "no_anchor" if anchor is None else "not_anchor" if anchor["meetid"] != edit["edit_meetid"] else None
        if outcomes[edit["seq"]] is None:
            shift = edit["starttime"] - anchor["starttime"] + dt.timedelta(minutes=edit["duration"] - anchor["duration"])
            for v in live:
                v["starttime"] += shift
            anchor.update({k: edit[k] for k in ("adminid", "projectid", "starttime", "duration", "title")})
    return versions, outcomes


def test_rounds_equal_one_change_after_another(spark, tmp_path):
    rng = np.random.default_rng(8)
    versions, edits = [], []
    for meetid in range(60):
        # Up to three versions of a slot, one after another in the log; the last may be deleted.
        cuts = [-1, *sorted(rng.choice(np.arange(100, 900), rng.integers(0, 3), replace=False).tolist()), FOREVER]
        for born, until in zip(cuts, cuts[1:]):
            live_until = min(until, int(rng.integers(0, 1500))) if rng.random() < 0.2 else until
            versions.append(dict(meetid=meetid, born=born, live_until=live_until, until=until, adminid=1, projectid=meetid, starttime=minutes(15 * rng.integers(0, 30)),
                                 duration=None if rng.random() < 0.05 else int(rng.choice([15, 30, 90])), title="t", e_date=DAY + dt.timedelta(days=int(rng.integers(0, 3)))))
    for seq in range(105, 905, 4):
        # Mostly edits of one of the first slots, so that many are accepted.
        day = DAY + dt.timedelta(days=int(rng.integers(0, 4)))
        cutoff = minutes(15 * rng.integers(0, 30))
        later = sorted((v["starttime"], v["meetid"]) for v in versions if v["e_date"] == day and v["starttime"] >= cutoff)
        edits.append(dict(seq=seq, edit_meetid=later[int(rng.integers(0, min(2, len(later))))][1] if later else 5, cutoff=cutoff, adminid=2, projectid=None,
                          starttime=cutoff + dt.timedelta(minutes=int(rng.integers(0, 40))), duration=int(rng.choice([20, 45])), title=f"edit {seq}", e_date=day))
    frame = lambda rows, schema: spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows], schema)

    def save(df, name):
        df.write.parquet(str(tmp_path / name))
        return spark.read.schema(df.schema).parquet(str(tmp_path / name))

    after, outcomes = replay_bulk_edits(frame(versions, VERSIONS), frame(edits, EDITS), save)
    expected, reasons = one_after_another(versions, edits)
    assert {r.seq: r.reason for r in outcomes.collect()} == reasons and list(reasons.values()).count(None) > 5
    key = lambda v: (v["meetid"], v["born"])
    assert sorted((r.asDict() for r in after.collect()), key=key) == sorted(expected, key=key)


@pytest.mark.parametrize("stretch, most", [(1000, 2), (12, 14)])
def test_accepted_edits_of_a_day_are_replayed_together(spark, tmp_path, stretch, most):
    # Two slots with the same times, of which one is deleted halfway, and a later one; every edit is of slot 1.
    slot = dict(born=-1, live_until=FOREVER, until=FOREVER, adminid=1, projectid=1, starttime=minutes(0), duration=30, title="t", e_date=DAY)
    versions = [dict(slot, meetid=1), dict(slot, meetid=2, live_until=55), dict(slot, meetid=3, starttime=minutes(60)), dict(slot, meetid=4, born=33)]
    edits = [dict(seq=seq, edit_meetid=1, cutoff=minutes(-60), adminid=seq, projectid=None, starttime=minutes(seq % 7 - 9), duration=20 + seq % 3,
                  title=f"edit {seq}", e_date=DAY) for seq in range(10, 100, 2)]
    frame = lambda rows, schema: spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows], schema)
    saved = []

    def save(df, name):
        saved.append(name)
        df.write.parquet(str(tmp_path / name))
        return spark.read.schema(df.schema).parquet(str(tmp_path / name))

    after, outcomes = replay_bulk_edits(frame(versions, VERSIONS), frame(edits, EDITS), save, stretch)
    expected, reasons = one_after_another(versions, edits)
    assert {r.seq: r.reason for r in outcomes.collect()} == reasons and list(reasons.values()).count(None) > 10
    assert sorted((r.asDict() for r in after.collect()), key=lambda v: v["meetid"]) == sorted(expected, key=lambda v: v["meetid"])
    assert len(saved) <= most


def test_blocks_cover_a_stretch_once(spark):
    stretches = [(0, 16), (0, 1), (3, 3), (5, 6), (1, 15), (6, 11), (15, 16)]
    found = spark.createDataFrame(stretches, "a long, b long").select("a", "b", blocks_between(F.col("a"), F.col("b"), 4).alias("blocks")).collect()
    assert len(found) == len(stretches)
    for r in found:
        positions = [p for x in r.blocks for p in range(int(x.block) << x.level, int(x.block + 1) << x.level)]
        assert sorted(positions) == list(range(r.a, r.b))
