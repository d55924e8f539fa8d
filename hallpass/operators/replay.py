"""Replay of every accepted schedule change in log order.

Keyed changes (creates, updates, deletes) do not depend on the schedule's state, so
their effect is worked out with joins and windows per meetid: which versions each slot
has, from which log position to which, and since when it is deleted. A bulk reschedule
does depend on the state of its day, and changes it for the later ones.

What a bulk edit does depends on where its day's slots end and on which of them starts first.
Slots that end at one time and live for one stretch of the log move together until an edit names
one of them. So each day is reduced to such groups, each with its earliest slot, and the slots that
edits name. Their number is bounded by the clock and the changes of the log, not by the number of
slots. The edits of a day are judged on these one after another, and the moves that come out are
joined to the slots. A long log is cut into stretches of so many changes, replayed in turn.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import body as B
from ..functions.dates import plus_micros
from ..functions.ids import max_id, number_rows, seq_bucket
from . import schedule as sch

FIELDS = ("adminid", "projectid", "starttime", "duration", "title")
EDITED = ("adminid", "projectid", "duration", "title")
FOREVER = 1 << 62
# Changes of the log that are replayed at once.
STRETCH = 200_000
# Slot versions that are equal in these move together: day, end, log positions between which they are live, and the slot if an edit names it.
GROUP = ["e_date", "ends", "since", "till", "alone"]
JUDGED = "e_date date, ends long, since long, till long, alone long, shift long, edited_by long, seq long, reason string"


def blocks_between(start: Column, stop: Column, levels: int) -> Column:
    """The blocks (level, block) of 2^level positions that make up ``start`` up to ``stop``.

    No two of them overlap, and there are at most two of each level. Positions count from 0, and
    none is at or above 2^levels.
    """
    def of_level(level: Column) -> Column:
        size = F.pow(F.lit(2.0), level)
        low, high = F.ceil(start / size), F.floor(stop / size)
        after = low + low % 2  # an odd block does not fit into one of the next level
        return F.array(F.when((low < high) & (low % 2 == 1), F.struct(level.alias("level"), low.alias("block"))),
                       F.when((after < high) & (high % 2 == 1), F.struct(level.alias("level"), (high - 1).alias("block"))))
    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), of_level)))


def with_groups(versions: DataFrame, edits: DataFrame, after: int, upto: int) -> DataFrame:
    """``versions`` with the columns of ``GROUP``, for the ``edits`` above ``after`` up to ``upto``.

    ``versions`` are live for log positions above ``born`` and below ``live_until``. A slot that an
    edit names is a group of its own.
    """
    named = edits.select("e_date", F.col("edit_meetid").alias("meetid"), F.col("edit_meetid").alias("alone")).distinct()
    return (versions.join(named, ["e_date", "meetid"], "left")
            .withColumn("ends", F.unix_micros(sch.end_time().cast("timestamp")))
            .withColumn("since", F.greatest("born", F.lit(after)))
            .withColumn("till", F.least("live_until", F.lit(upto) + 1)))


def edit_judge() -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The function that judges a day's edits. As an inner one it is sent whole to workers without this package."""
    def judge(groups: pa.Table, edits: pa.Table) -> pa.Table:
        """One day's edits in log order: the outcome of each (seq, reason), and how each group moved."""
        columns = lambda table, *names: [table[c].to_numpy().copy() for c in names]
        starts, ends, meetid, since, till = columns(groups, "starts", "ends", "meetid", "since", "till")
        before, edited_by, reasons = starts.copy(), np.full(len(starts), -1), []
        edits = edits.sort_by("seq")
        for seq, target, cutoff, new_start, new_end in zip(*columns(edits, "seq", "edit_meetid", "cutoff", "starts", "ends")):
            later = np.flatnonzero((since < seq) & (seq < till) & (ends > cutoff))
            first = later[starts[later] == starts[later].min(initial=FOREVER)]
            if not len(first):
                reasons.append("no_anchor")
                continue
            anchor = first[meetid[first].argmin()]
            if meetid[anchor] != target:
                reasons.append("not_anchor")
                continue
            reasons.append(None)
            shift = new_end - ends[anchor]
            starts[later] += shift
            ends[later] += shift
            starts[anchor], edited_by[anchor] = new_start, seq
        moves = groups.select(GROUP).append_column("shift", pa.array(starts - before)).append_column("edited_by", pa.array(edited_by))
        outcomes = pa.table({"seq": edits["seq"], "reason": pa.array(reasons, pa.string())})
        moved = moves.filter(pa.array((starts != before) | (edited_by >= 0)))
        return pa.concat_tables([moved, outcomes], promote_options="default").select([*GROUP, "shift", "edited_by", "seq", "reason"])
    return judge


def apply_moves(versions: DataFrame, moves: DataFrame, edits: DataFrame) -> DataFrame:
    """``versions``, with the columns of ``GROUP``, after the accepted edits."""
    moves = moves.select(*[F.col(c).alias(f"_{c}") for c in GROUP], "shift", "edited_by")
    edits = edits.select(F.col("seq").alias("edited_by"), *[F.col(c).alias(f"_new_{c}") for c in EDITED])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP]
    values = {c: F.when(F.col("edited_by") >= 0, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in EDITED}
    values["starttime"] = F.when(F.col("shift").isNull(), F.col("starttime")).otherwise(plus_micros(F.col("starttime"), F.col("shift")))
    return versions.join(moves.join(edits, "edited_by", "left"), same, "left").withColumns(values)


def replay_bulk_edits(versions: DataFrame, edits: DataFrame, save: Callable[[DataFrame, str], DataFrame],
                      stretch: int = STRETCH) -> tuple[DataFrame, DataFrame]:
    """The slot versions after all valid bulk ``edits``, and (seq, reason) of each edit, NULL if accepted.

    ``save`` writes a table under a name and returns it as read back. About ``stretch`` changes of
    the log are replayed at once.
    """
    columns = versions.columns
    outcomes = edits.select("seq", F.lit(None).cast("string").alias("reason")).limit(0)
    versions = save(versions, "versions-0")
    changes = (versions.select(F.explode(F.array("born", "live_until")).alias("seq"), F.lit(0).alias("edit"))
               .filter(F.col("seq").between(0, FOREVER - 1)).unionByName(edits.select("seq", F.lit(1).alias("edit"))))
    count, edit_count = changes.agg(F.count("seq"), F.sum("edit")).first()
    if not edit_count:
        return versions, outcomes
    parts = -(-count // stretch)
    cuts = changes.agg(F.percentile_approx("seq", [n / parts for n in range(1, parts)])).first()[0] if parts > 1 else []
    bounds = [-1, *sorted(set(cuts)), FOREVER]
    for turn, (after, upto) in enumerate(zip(bounds, bounds[1:]), 1):
        if turn > 1:
            versions = save(versions, f"versions-{turn - 1}")
        some = edits.filter((F.col("seq") > after) & (F.col("seq") <= upto))
        grouped = with_groups(versions, some, after, upto)
        micros = lambda time: F.unix_micros(time.cast("timestamp"))
        groups = (grouped.filter((F.col("since") + 1 < F.col("till")) & F.col("ends").isNotNull())
                  .join(some.select("e_date").distinct(), "e_date", "left_semi")
                  .groupBy(*GROUP).agg(F.min(F.struct(micros(F.col("starttime")).alias("starts"), "meetid")).alias("first"))
                  .select(*GROUP, "first.*"))
        asked = some.select("seq", "e_date", "edit_meetid", micros(F.col("cutoff")).alias("cutoff"),
                            micros(F.col("starttime")).alias("starts"), micros(sch.end_time()).alias("ends"))
        judged = save(groups.groupBy("e_date").cogroup(asked.groupBy("e_date")).applyInArrow(edit_judge(), JUDGED), f"judged-{turn}")
        outcomes = outcomes.unionByName(judged.filter(F.col("seq").isNotNull()).select("seq", "reason"))
        versions = apply_moves(grouped, judged.filter(F.col("seq").isNull()), some).select(*columns)
    return versions, outcomes


def replay_schedule_changes(schedule: DataFrame, labelled: DataFrame, items: DataFrame,
                            save: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Final schedule, rejected changes (seq, reason) and change messages (seq, topic).

    ``labelled``: the schedule requests with their access status, read several times; ``items``: the
    create and update items with their validation reason; ``save`` writes a table under a name and
    returns it as read back.
    """
    # Request bodies are read here, and only typed columns go on.
    allowed = sch.authorized(labelled)
    event = F.col("event")
    items = save(sch.storable(items).select("seq", "item", "kind", "reason", B.whole_number(event, "eventID").alias("target"),
                                            *sch.event_fields(event)).join(allowed.withColumn("allowed", F.lit(True)), "seq", "left"), "items")
    accepted = items.filter(F.col("reason").isNull() & F.col("allowed"))
    # Creates: ids in (seq, item) order, independent of everything else.
    creates = save(number_rows(accepted.filter(F.col("kind") == "create"), ["seq", "item"], seq_bucket("seq"), "meetid", max_id(schedule, "meetid"))
                   .select("seq", "meetid", *FIELDS, "e_date"), "creates")
    initial = schedule.select(F.lit(-1).cast("bigint").alias("seq"), "meetid", *FIELDS, "e_date")
    born = (schedule.select("meetid", F.lit(-1).cast("bigint").alias("born"), F.col("isdeleted").alias("init_deleted"))
            .unionByName(creates.select("meetid", F.col("seq").alias("born"), F.lit(False).alias("init_deleted"))))
    # Updates and deletes act only on slots that exist at their seq.
    named = (accepted.filter(F.col("kind") == "update").select("seq", F.col("target").alias("meetid"), *FIELDS, "e_date", F.lit(False).alias("is_delete"))
             .unionByName(sch.delete_requests(labelled).withColumn("is_delete", F.lit(True)), allowMissingColumns=True))
    named = save(named.join(born.select("meetid", "born"), "meetid", "left")
                 .withColumn("known", F.coalesce(F.col("born") < F.col("seq"), F.lit(False))).drop("born"), "updates-and-deletes")
    acting = named.filter("known")
    deleted_since = acting.filter("is_delete").groupBy("meetid").agg(F.min("seq").alias("deleted_since"))
    following = Window.partitionBy("meetid").orderBy("seq")
    forever = F.lit(FOREVER)
    versions = (initial.unionByName(creates)
                .unionByName(acting.filter("not is_delete").select("seq", "meetid", *FIELDS, "e_date"))
                .withColumn("until", F.coalesce(F.lead("seq").over(following), forever))
                .join(born.select("meetid", "init_deleted"), "meetid")
                .join(deleted_since, "meetid", "left")
                .withColumn("deleted_since", F.coalesce("deleted_since", forever)))
    versions = versions.withColumnRenamed("seq", "born").withColumn(
        "live_until", F.when(F.col("init_deleted") == F.lit(False), F.least("until", "deleted_since")).otherwise(F.lit(-1)))
    edits = save(sch.bulk_edits(labelled), "bulk-edits")
    versions, outcomes = replay_bulk_edits(versions, edits.filter("valid").drop("valid"), save)
    deleted = F.when(F.col("deleted_since") < forever, F.lit(True)).otherwise(F.col("init_deleted"))
    final = versions.filter(F.col("until") == forever).withColumn("isdeleted", deleted).select(*sch.SCHEDULE_COLUMNS)

    # An invalid update is reported by the validation job; here only one that can't be stored.
    reported = (F.col("kind") == "create") | ((F.col("reason") == "out_of_range") & F.col("allowed"))
    failed = items.filter((F.col("reason").isNotNull() | F.col("allowed").isNull()) & reported)
    rejects = (failed.select("seq", F.coalesce("reason", F.lit("unauthorized")).alias("reason"))
               .unionByName(named.filter("not known").select("seq", F.lit("not_found").alias("reason")))
               .unionByName(edits.filter("not valid").select("seq", F.lit("invalid").alias("reason")))
               .unionByName(outcomes.filter(F.col("reason").isNotNull())))
    applied = (creates.select("seq").unionByName(acting.select("seq"))
               .unionByName(outcomes.filter(F.col("reason").isNull()).select("seq")).distinct())
    return final, rejects, sch.change_messages(applied)
