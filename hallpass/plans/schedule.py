"""Schedule jobs: slot listings, slot lookups, validation and the change jobs.

Change jobs write to a new run folder, never over their input, and return the next
schedule. Updates and deletes write only the slots they change; the others, which add or
move many slots, write the whole next schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import local_timestamp
from ..operators import schedule as sch
from ..operators.access import label_requests
from ..sources.changes import ChangedTable
from .common import DEFAULT_AS_OF, DEFAULT_DAY, output_folder, tables, write_and_reload, write_parquet


def schedule_all(spark: SparkSession, base: str) -> DataFrame:
    return sch.schedule_all(tables(spark, base).schedule)


def schedule_for_day(spark: SparkSession, base: str, day: str = DEFAULT_DAY) -> DataFrame:
    return sch.schedule_for_day(tables(spark, base).schedule, F.lit(day).cast("date"))


def project_slots_for_day(spark: SparkSession, base: str, day: str = DEFAULT_DAY) -> DataFrame:
    return sch.project_slots_for_day(tables(spark, base).schedule, F.lit(day).cast("date"))


def upcoming_events(spark: SparkSession, base: str, day: str = DEFAULT_DAY,
                    time: str = DEFAULT_AS_OF) -> DataFrame:
    return sch.upcoming_events(tables(spark, base).schedule, F.lit(day).cast("date"),
                               local_timestamp(time))


def lookup_events(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return sch.lookup_events(t.requests, t.schedule)


def validate_events(spark: SparkSession, base: str) -> DataFrame:
    return sch.validate_events(tables(spark, base).requests)


def _labelled(t, routes: list[str]) -> DataFrame:
    return label_requests(t.requests, t.admins, keep=F.col("route").isin(*routes))


def _finish(spark, label, out_dir, next_schedule, rejects, messages=None) -> DataFrame:
    """Write the next schedule, then rejects and change messages, under one run folder."""
    folder = output_folder(spark, label, out_dir)
    out = write_and_reload(spark, next_schedule, f"{folder}/schedule")
    write_parquet(rejects, f"{folder}/rejects")
    if messages is not None:
        write_parquet(messages, f"{folder}/messages")
    return out


def _finish_changes(spark, label, out_dir, schedule, changed, rejects) -> DataFrame:
    """Write the changed slots and the rejects; the next schedule is merged from them when read."""
    folder = output_folder(spark, label, out_dir)
    table = ChangedTable(schedule.select(*sch.SCHEDULE_COLUMNS), "meetid", f"{folder}/schedule_changes")
    table.change(changed)
    write_parquet(rejects, f"{folder}/rejects")
    return table.read()


def create_events(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    t = tables(spark, base)
    allowed = sch.authorized(_labelled(t, [sch.EVENTS_ROUTE]).filter(F.col("method") == "POST")).persist()
    items = sch.event_items(t.requests).persist()
    nxt, rejects = sch.create_events(t.schedule, items, allowed)
    out = _finish(spark, "create_events", out_dir, nxt, rejects)
    allowed.unpersist()
    items.unpersist()
    return out


def update_events(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    t = tables(spark, base)
    allowed = sch.authorized(_labelled(t, [sch.EVENT_ROUTE]).filter(F.col("method") == "PUT")).persist()
    changed, rejects = sch.update_events(t.schedule, sch.event_items(t.requests), allowed)
    out = _finish_changes(spark, "update_events", out_dir, t.schedule, changed, rejects)
    allowed.unpersist()
    return out


def soft_delete_events(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    t = tables(spark, base)
    deletes = sch.delete_requests(_labelled(t, [sch.EVENT_ROUTE])).persist()
    changed, rejects = sch.soft_delete_events(t.schedule, deletes)
    out = _finish_changes(spark, "soft_delete_events", out_dir, t.schedule, changed, rejects)
    deletes.unpersist()
    return out


def cascade_reschedule(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    t = tables(spark, base)
    edits = sch.bulk_edits(_labelled(t, [sch.BULK_ROUTE])).persist()
    nxt, rejects, messages = sch.cascade_reschedule(t.schedule, edits)
    out = _finish(spark, "cascade_reschedule", out_dir, nxt, rejects, messages)
    edits.unpersist()
    return out


def replay_schedule_changes(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the schedule after the whole request log, every accepted change in order."""
    from ..operators.replay import replay_schedule_changes as replay
    t = tables(spark, base)
    folder = output_folder(spark, "replay_schedule_changes", out_dir)
    save = lambda df, name: write_and_reload(spark, df, f"{folder}/steps/{name}")
    labelled = save(_labelled(t, [sch.EVENTS_ROUTE, sch.EVENT_ROUTE, sch.BULK_ROUTE]).select("seq", "method", "route", "status", "body"), "requests")
    final, rejects, messages = replay(t.schedule, labelled, sch.event_items(labelled), save)
    return _finish(spark, "replay_schedule_changes", folder, final, rejects, messages)


def presenter_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Team members who present in two slots at the same time."""
    t = tables(spark, base)
    return sch.presenter_conflicts(t.schedule, t.participates)
