"""Activity per user, counted in several parts. All joins are made up."""

import datetime as dt

from hallpass.operators import traffic
from hallpass.sources.schemas import SCHEMAS


def test_activity_is_counted_in_parts(spark, monkeypatch):
    monkeypatch.setattr(traffic, "JOINS_AT_ONCE", 10)
    start = dt.datetime(2026, 4, 13, 9)
    joins = [(n, 1 + n % 2, None if n % 3 == 0 else n % 5, start + dt.timedelta(hours=n)) for n in range(60)]
    users = spark.createDataFrame([(1, *[None] * 7), (2, *[None] * 7)], SCHEMAS["users"])
    found = traffic.attendee_activity(spark.createDataFrame(joins + joins[:20], SCHEMAS["meethistory"]), users)
    own = {u: [j for j in joins if j[1] == u] for u in (1, 2)}
    assert {r.userid: tuple(r)[2:] for r in found.collect()} == {
        u: (len({j[3].date() for j in rows}), len({j[2] for j in rows} - {None}), sum(j[2] is None for j in rows), len(rows), rows[0][3], rows[-1][3])
        for u, rows in own.items()}
