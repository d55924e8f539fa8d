"""Schedule: live slots, slot lookups, event validation and keyed schedule changes.

Each change job takes the current schedule snapshot and the request log and returns
the next snapshot plus the rejected changes. Changes are keyed by meetid (updates,
deletes) or by e_date (bulk reschedules), so they are joins against small per-key
change tables, never per-row loops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import body as B
from ..functions.dates import (is_short_date, is_slot_time, local_from_epoch_ms, plus_minutes,
                               short_date, slot_time)
from ..functions.ids import max_id, number_rows, seq_bucket
from .validation import first_failure

SCHEDULE_COLUMNS = ("meetid", "adminid", "projectid", "starttime", "duration", "title", "e_date",
                    "isdeleted")
EVENTS_ROUTE = "/api/conf/schedule/events"
EVENT_ROUTE = "/api/conf/schedule/events/:eventID"
BULK_ROUTE = "/api/conf/schedule/events/bulk/:time"
EVENT_KEYS = ("adminid", "starttime", "duration", "title", "e_date", "projectid")
# Hour buckets that order slots for numbering without a single-task window.
_HOUR_MICROS = 3600 * 1000000
# Epoch milliseconds of the years 1 to 9999.
EPOCH_MS = (-62135596800000, 253402300799999)


def live(schedule: DataFrame) -> DataFrame:
    """Slots whose isdeleted is false (NULL is not false)."""
    return schedule.filter(F.col("isdeleted") == F.lit(False))


def with_position(slots: DataFrame) -> DataFrame:
    """pos = 1, 2, ... by starttime then meetid."""
    bucket = F.expr(f"unix_micros(cast(starttime as timestamp)) div {_HOUR_MICROS}")
    numbered = number_rows(slots, ["starttime", "meetid"], bucket, "pos")
    return numbered.select(*SCHEDULE_COLUMNS, "pos")


def schedule_all(schedule: DataFrame) -> DataFrame:
    return with_position(live(schedule))


def slots_for_day(schedule: DataFrame, day: Column) -> DataFrame:
    return live(schedule).filter(F.col("e_date") == day)


def schedule_for_day(schedule: DataFrame, day: Column) -> DataFrame:
    return with_position(slots_for_day(schedule, day))


def project_slots_for_day(schedule: DataFrame, day: Column) -> DataFrame:
    return with_position(slots_for_day(schedule, day).filter(F.col("projectid").isNotNull()))


def end_time() -> Column:
    return plus_minutes(F.col("starttime"), F.col("duration"))


def upcoming(schedule: DataFrame, day: Column, time: Column) -> DataFrame:
    """A day's live slots that end strictly after ``time`` (running ones included)."""
    return slots_for_day(schedule, day).filter(F.coalesce(end_time() > time, F.lit(False)))


def upcoming_events(schedule: DataFrame, day: Column, time: Column) -> DataFrame:
    return with_position(upcoming(schedule, day, time))


def lookup_events(requests: DataFrame, schedule: DataFrame) -> DataFrame:
    """Answer slot-by-id requests with the live slot they name, or not found."""
    v = B.parsed()
    asks = (B.with_body(requests.filter((F.col("method") == "GET") & (F.col("route") == EVENT_ROUTE))
                        .dropDuplicates(["seq"]))
            .select("seq", F.when(B.is_object(v), B.json_whole_number(v, "eventID")).alias("eventid")))
    slots = live(schedule).select(F.col("meetid").alias("eventid"), "title", "starttime",
                                  "duration", "e_date", "projectid",
                                  F.lit(True).alias("found"))
    return (asks.join(slots, "eventid", "left")
            .select("seq", "eventid", F.coalesce("found", F.lit(False)).alias("found"), "title",
                    "starttime", "duration", "e_date", "projectid"))


def presenter_conflicts(schedule: DataFrame, participates: DataFrame) -> DataFrame:
    """Pairs of overlapping slots that one team member presents in.

    Slots meet by member and stretch of hours. The later slot stands only in the stretch it starts
    in, the earlier one in all that it touches, so a pair is found once and busy members are split.
    """
    def stretch(time: Column) -> Column:
        return F.floor(F.unix_micros(time.cast("timestamp")) / F.lit(4 * _HOUR_MICROS))

    slots = (live(schedule).filter(F.col("projectid").isNotNull() & (F.col("duration") > 0))
             .select("meetid", "projectid", "starttime", end_time().alias("endtime")).distinct()
             .join(participates.select("userid", "projectid").distinct(), "projectid"))
    a = slots.select("userid", F.col("meetid").alias("a_id"), F.col("starttime").alias("a_start"), F.col("endtime").alias("a_end"),
                     F.explode(F.sequence(stretch(F.col("starttime")), stretch(F.col("endtime")))).alias("stretch"))
    b = slots.select("userid", F.col("meetid").alias("b_id"), F.col("starttime").alias("b_start"), F.col("endtime").alias("b_end"),
                     stretch(F.col("starttime")).alias("stretch"))
    first = (F.col("a_start") < F.col("b_start")) | ((F.col("a_start") == F.col("b_start")) & (F.col("a_id") < F.col("b_id")))
    return (a.join(b, ["userid", "stretch"]).filter(first & (F.col("b_start") < F.col("a_end")) & (F.col("a_id") != F.col("b_id")))
            .select("userid", F.least("a_id", "b_id").alias("first_meetid"), F.greatest("a_id", "b_id").alias("second_meetid"),
                    F.col("b_start").alias("overlap_start"), F.least("a_end", "b_end").alias("overlap_end")))


# ---------------------------------------------------------------- event rules

def _variant_text(e: Column) -> Column:
    return F.to_json(e)


def event_rules(e: Column, update: bool = False) -> list[tuple[str, Column]]:
    """Strict event rules, in reporting order; ``e`` is the event as a VARIANT."""
    rules = [
        ("adminid", B.is_json_number(e, "adminid")),
        ("starttime", B.is_string(e, "starttime") & is_slot_time(B.string(e, "starttime"))),
        ("duration", B.is_json_number(e, "duration")),
        ("title", B.nonempty_string(e, "title")),
        ("e_date", B.is_string(e, "e_date") & is_short_date(B.string(e, "e_date"))),
    ]
    if update:
        rules.append(("eventID", B.is_number(e, "eventID")))
    return rules


def event_reason(e: Column, update: bool = False, extra_keys: tuple[str, ...] = (),
                 extra_rules: list[tuple[str, Column]] | None = None) -> Column:
    rules = event_rules(e, update) + (extra_rules or [])
    allowed = list(EVENT_KEYS) + (["eventID"] if update else []) + list(extra_keys)
    unknown = F.when(B.unknown_keys(B.keys(_variant_text(e)), allowed), F.lit("unknown_key"))
    return F.coalesce(first_failure(rules), unknown)


def event_items(requests: DataFrame) -> DataFrame:
    """Create and update items: (seq, item, kind, event VARIANT, reason)."""
    creates = (requests.filter((F.col("method") == "POST") & (F.col("route") == EVENTS_ROUTE))
               .dropDuplicates(["seq"]).withColumn("v", B.parse("body")))
    ok_body = B.is_object(F.col("v")) & B.is_array(F.col("v"), "eventList")
    bad_creates = creates.filter(~ok_body).select(
        "seq", F.lit(None).cast("int").alias("item"), F.lit("create").alias("kind"),
        F.lit(None).cast("variant").alias("event"), F.lit("body").alias("reason"))
    items = (creates.filter(ok_body)
             .select("seq", F.posexplode(B.array(F.col("v"), "eventList")).alias("item", "event"))
             .select("seq", F.col("item").cast("int").alias("item"), F.lit("create").alias("kind"),
                     "event"))
    items = items.withColumn("reason", event_reason(F.col("event")))
    updates = (requests.filter((F.col("method") == "PUT") & (F.col("route") == EVENT_ROUTE))
               .dropDuplicates(["seq"]).withColumn("v", B.parse("body")))
    updates = updates.select(
        "seq", F.lit(0).cast("int").alias("item"), F.lit("update").alias("kind"),
        F.col("v").alias("event"),
        F.when(~B.is_object(F.col("v")), F.lit("body"))
        .otherwise(event_reason(F.col("v"), update=True)).alias("reason"))
    return items.unionByName(bad_creates).unionByName(updates)


def validate_events(requests: DataFrame) -> DataFrame:
    return event_items(requests).select(
        "seq", F.when(F.col("reason") == "body", F.lit(None).cast("int"))
        .otherwise(F.col("item")).alias("item"), "kind",
        F.col("reason").isNull().alias("valid"), "reason")


def event_fields(e: Column) -> list[Column]:
    """The six slot fields of a valid event VARIANT, typed as in the schedule."""
    return [
        B.json_number_as(e, "adminid", "bigint").alias("adminid"),
        B.json_whole_number(e, "projectid").alias("projectid"),
        slot_time(B.string(e, "starttime")).alias("starttime"),
        B.json_number_as(e, "duration", "int").alias("duration"),
        B.string(e, "title").alias("title"),
        short_date(B.string(e, "e_date")).alias("e_date"),
    ]


def out_of_range(e: Column) -> Column:
    """True when a valid event holds a number that its slot column cannot."""
    return (B.json_number_as(e, "adminid", "bigint").isNull()
            | B.json_number_as(e, "duration", "int").isNull())


def storable(items: DataFrame) -> DataFrame:
    """Event items in which valid events with out-of-range numbers get that as their reason."""
    unfit = F.when(out_of_range(F.col("event")), F.lit("out_of_range"))
    return items.withColumn("reason", F.coalesce("reason", unfit))


def authorized(labelled: DataFrame) -> DataFrame:
    return labelled.filter(F.col("status") == 200).select("seq")


def create_events(schedule: DataFrame, items: DataFrame, allowed_seqs: DataFrame
                  ) -> tuple[DataFrame, DataFrame]:
    """Append valid, authorized create items under meetids max + 1, 2, ... by (seq, item)."""
    creates = storable(items.filter(F.col("kind") == "create"))
    ok = creates.filter(F.col("reason").isNull()).join(allowed_seqs, "seq", "left_semi")
    new = number_rows(ok, ["seq", "item"], seq_bucket("seq"), "meetid", max_id(schedule, "meetid"))
    new = new.select("meetid", *event_fields(F.col("event")),
                     F.lit(False).alias("isdeleted")).select(*SCHEDULE_COLUMNS)
    rejected = (creates.join(allowed_seqs.withColumn("_ok", F.lit(True)), "seq", "left")
                .filter(F.col("reason").isNotNull() | F.col("_ok").isNull())
                .select("seq", "item", F.coalesce("reason", F.lit("unauthorized")).alias("reason")))
    return schedule.select(*SCHEDULE_COLUMNS).unionByName(new), rejected


def update_events(schedule: DataFrame, items: DataFrame, allowed_seqs: DataFrame
                  ) -> tuple[DataFrame, DataFrame]:
    """Apply the highest-seq valid, authorized update per eventID (six fields, NULLs included).

    Returns the updated slots alone, with their new values, and the rejects.
    """
    valid = storable(items.filter((F.col("kind") == "update") & F.col("reason").isNull())
                     .join(allowed_seqs, "seq", "left_semi"))
    unfit = valid.filter(F.col("reason").isNotNull()).select("seq", "reason")
    ups = (valid.filter(F.col("reason").isNull())
           .withColumn("meetid", B.whole_number(F.col("event"), "eventID"))
           .filter(F.col("meetid").isNotNull()))
    last = (ups.groupBy("meetid").agg(F.max(F.struct("seq", F.to_json("event").alias("ev"))).alias("u"))
            .select("meetid", F.col("u.seq").alias("useq"), F.parse_json("u.ev").alias("event")))
    changes = last.select("meetid", "useq", *event_fields(F.col("event")))
    out = schedule.select("meetid", "isdeleted").join(changes.drop("useq"), "meetid")
    unknown = changes.join(schedule.select("meetid"), "meetid", "left_anti") \
        .select(F.col("useq").alias("seq"), F.lit("not_found").alias("reason"))
    return out.select(*SCHEDULE_COLUMNS), unknown.unionByName(unfit)


def delete_requests(labelled: DataFrame) -> DataFrame:
    v = F.col("v")
    return (labelled.filter((F.col("method") == "DELETE") & (F.col("route") == EVENT_ROUTE)
                            & (F.col("status") == 200))
            .withColumn("v", B.parse("body"))
            .filter(B.is_object(v) & B.is_number(v, "eventID"))
            .select("seq", B.whole_number(v, "eventID").alias("meetid")))


def soft_delete_events(schedule: DataFrame, deletes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Set isdeleted on every slot named by a delete; unknown ids become not_found rejects.

    Returns the deleted slots alone, and the rejects.
    """
    out = (schedule.join(deletes.select("meetid"), "meetid", "left_semi")
           .withColumn("isdeleted", F.lit(True)).select(*SCHEDULE_COLUMNS))
    rejected = (deletes.join(schedule.select("meetid"), "meetid", "left_anti")
                .select("seq", F.lit("not_found").alias("reason")))
    return out, rejected


# ---------------------------------------------------------------- bulk reschedule

def bulk_reason(v: Column) -> Column:
    """Why a bulk edit breaks the event rules, or NULL."""
    extra = [("meetid", B.is_json_number(v, "meetid")), ("time", B.is_json_number(v, "time"))]
    return F.when(~B.is_object(v), F.lit("body")).otherwise(
        event_reason(v, extra_keys=("meetid", "time"), extra_rules=extra))


def invalid_changes(requests: DataFrame) -> DataFrame:
    """Per create, update or bulk edit, one reason why an event of it is invalid, or NULL."""
    bulk = requests.filter((F.col("method") == "PUT") & (F.col("route") == BULK_ROUTE)).withColumn("v", B.parse("body"))
    reasons = event_items(requests).select("seq", "reason").unionByName(
        bulk.select("seq", bulk_reason(F.col("v")).alias("reason")))
    return reasons.groupBy("seq").agg(F.min("reason").alias("reason"))


def bulk_edits(labelled: DataFrame) -> DataFrame:
    """Authorized bulk edits with validity, new fields, cutoff and the edit's meetid."""
    edits = labelled.filter((F.col("method") == "PUT") & (F.col("route") == BULK_ROUTE)
                            & (F.col("status") == 200)).withColumn("v", B.parse("body"))
    reason = bulk_reason(F.col("v"))
    meetid, time = (B.json_number_as(F.col("v"), key, "bigint") for key in ("meetid", "time"))
    fits = ~out_of_range(F.col("v")) & meetid.isNotNull() & F.coalesce(time.between(*EPOCH_MS), F.lit(False))
    return edits.select(
        "seq", (reason.isNull() & fits).alias("valid"), meetid.alias("edit_meetid"),
        local_from_epoch_ms(F.when(fits, time)).alias("cutoff"), *event_fields(F.col("v")))


def cascade_reschedule(schedule: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply the lowest-seq valid bulk edit of each e_date.

    Returns (next schedule, rejects with seq and reason, change messages).
    """
    invalid = edits.filter(~F.col("valid")).select("seq", F.lit("invalid").alias("reason"))
    valid = edits.filter(F.col("valid"))
    first = valid.groupBy("e_date").agg(F.min("seq").alias("seq"))
    chosen = valid.join(first, ["e_date", "seq"])
    superseded = valid.join(first, ["e_date", "seq"], "left_anti") \
        .select("seq", F.lit("superseded").alias("reason"))
    day_edits = chosen.select("seq", "e_date", "cutoff", "edit_meetid",
                              *[F.col(c).alias(f"new_{c}") for c in
                                ("adminid", "projectid", "starttime", "duration", "title")])
    cands = (live(schedule).join(day_edits, "e_date")
             .filter(F.coalesce(end_time() > F.col("cutoff"), F.lit(False))))
    anchors = cands.groupBy("e_date").agg(
        F.min(F.struct("starttime", "meetid", "duration")).alias("a"))
    judged = (day_edits.join(anchors, "e_date", "left")
              .withColumn("reason", F.when(F.col("a").isNull(), F.lit("no_anchor"))
                          .when(F.col("a.meetid") != F.col("edit_meetid"), F.lit("not_anchor"))))
    rejected_days = judged.filter(F.col("reason").isNotNull()).select("seq", "reason")
    applied = judged.filter(F.col("reason").isNull())
    delta_us = ((F.unix_micros(F.col("new_starttime").cast("timestamp"))
                 - F.unix_micros(F.col("a.starttime").cast("timestamp")))
                + (F.col("new_duration") - F.col("a.duration")).cast("bigint") * 60 * 1000000)
    shifts = applied.select("e_date", "cutoff", F.col("a.meetid").alias("anchor"),
                            delta_us.alias("delta_us"),
                            *[f"new_{c}" for c in ("adminid", "projectid", "starttime", "duration",
                                                   "title")])
    s = schedule.join(shifts, "e_date", "left")
    moved = (F.col("delta_us").isNotNull() & (F.col("isdeleted") == F.lit(False))
             & F.coalesce(end_time() > F.col("cutoff"), F.lit(False)))
    is_anchor = F.coalesce(F.col("meetid") == F.col("anchor"), F.lit(False))
    shifted_start = (F.col("starttime")
                     + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                          (F.col("delta_us") / F.lit(1000000)).cast("decimal(18,6)")))
    out = s.select(
        "meetid",
        F.when(is_anchor, F.col("new_adminid")).otherwise(F.col("adminid")).alias("adminid"),
        F.when(is_anchor, F.col("new_projectid")).otherwise(F.col("projectid")).alias("projectid"),
        F.when(is_anchor, F.col("new_starttime")).when(F.coalesce(moved, F.lit(False)), shifted_start)
        .otherwise(F.col("starttime")).alias("starttime"),
        F.when(is_anchor, F.col("new_duration")).otherwise(F.col("duration")).alias("duration"),
        F.when(is_anchor, F.col("new_title")).otherwise(F.col("title")).alias("title"),
        "e_date", "isdeleted").select(*SCHEDULE_COLUMNS)
    rejects = invalid.unionByName(superseded).unionByName(rejected_days)
    return out, rejects, change_messages(applied)


# ---------------------------------------------------------------- client messages

def change_messages(applied: DataFrame) -> DataFrame:
    """The messages that tell clients about each applied change: (seq, topic)."""
    topics = F.array(F.lit("progressbar"), F.lit("upcomingevents"))
    return applied.select("seq", F.explode(topics).alias("topic"))
