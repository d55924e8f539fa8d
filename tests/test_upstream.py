"""Upstream registry jobs on a few made-up entries."""

from datetime import date

from hallpass.plans import upstream
from hallpass.sources.schemas import SCHEMAS


def test_editions_sponsors_and_projects(spark, tmp_path):
    day = date(2026, 4, 1)
    entries = [
        dict(kind="session", session_id=4, start_date=day), dict(kind="session", session_id=5, start_date=day), dict(kind="session", session_id=3),
        dict(kind="upload", session_id=3, link="logo.png"), dict(kind="sponsor", session_id=5, title="Acme", logo_id=4),
        dict(kind="sponsor", session_id=5, title="Bolt", logo_id=99), dict(kind="sponsor", session_id=4, title="Old", logo_id=4),
        dict(kind="member", session_id=5, project_id=20, user_id=1), dict(kind="member", session_id=5, project_id=10, user_id=2),
        dict(kind="member", session_id=4, project_id=30, user_id=1)]
    people = [dict(user_id=1, email="a@x.edu"), dict(user_id=2, email="a@x.edu"), dict(user_id=3)]
    for name, rows in (("up_entries", [dict(entry_id=i, **e) for i, e in enumerate(entries, 1)]), ("up_users", people)):
        rows = [tuple(row.get(f.name) for f in SCHEMAS[name]) for row in rows]
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    base = str(tmp_path)
    assert {r.session_id for r in upstream.list_sessions(spark, base).collect()} == {3, 4, 5}
    assert {r.session_id for r in upstream.latest_session(spark, base).collect()} == {4, 5}
    assert {tuple(r) for r in upstream.current_sponsors(spark, base).collect()} == {(5, "Acme", "logo.png"), (6, "Bolt", None)}
    assert [tuple(r) for r in upstream.projects_for_email(spark, base).collect()] == [("a@x.edu", [10, 20])]
