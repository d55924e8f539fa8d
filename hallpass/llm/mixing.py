"""Mix sources to target weights by Sainte-Laguë apportionment.

The words of the mix are cut into blocks of equal size. Sources get whole blocks by highest quotients
of their targets, and the shards of a source get its blocks by highest quotients of their words, so
all quotas are whole numbers with an exact sum. In a shard, documents stand in an order drawn from a
seed, repeated without end, and the quota is that many blocks from its beginning. Blocks go on across
documents, so of a shard only one document is taken in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ranking import ranked
from .worktables import saved

BLOCK_WORDS = 8
SHARD_DOCUMENTS = 1000


def apportion(parties: DataFrame, group: str, votes: str, seats: str, order: list[str], label: str) -> DataFrame:
    """Add ``won``: how many of the group's ``seats`` each party gets by its ``votes``.

    Seats go to the highest quotients votes / 1, votes / 3, votes / 5 and so on; equal ones by
    ``order``, which tells the parties of a group apart. All parties of a group name the same
    ``seats``. A divisor near the average votes of a seat settles all but a few of them, at most
    two for each party on average; only the quotients of those are ranked.
    """
    whole = parties.groupBy(F.col(group).alias("_group")).agg(
        F.sum(F.col(votes).cast("double")).alias("_votes"), (F.count("*") / 2 + 1).alias("_half"))
    held = parties.join(whole, F.col(group).eqNullSafe(F.col("_group")))

    def at(total: Column) -> Column:
        """Seats of a party when quotients count from the average votes of ``total`` seats on."""
        share = F.col(votes) * total / F.nullif("_votes", F.lit(0.0))
        return F.coalesce(F.floor(share + 0.5), F.lit(0)).cast("bigint")

    held = saved(held.withColumns({"_sure": at(F.greatest(F.col(seats) - F.col("_half"), F.lit(0.0))),
                                   "_most": at(F.col(seats) + F.col("_half"))}), f"{label}-parties")
    settled = held.groupBy(F.col(group).alias("_own")).agg((F.first(seats) - F.sum("_sure")).alias("_left"))
    open_seats = held.where("_most > _sure").select(
        group, *order, votes, F.explode(F.sequence("_sure", F.col("_most") - 1)).alias("_seat"))
    quotients = ranked(open_seats.withColumn("_less", -F.col(votes) / (2 * F.col("_seat") + 1)), group, ["_less", *order], f"{label}-quotients")
    further = (quotients.join(settled, F.col(group).eqNullSafe(F.col("_own"))).where("place < _left")
               .groupBy(F.struct(group, *order).alias("_party")).agg(F.count("*").alias("_further")))
    return (held.withColumn("_party", F.struct(group, *order)).join(further, "_party", "left")
            .select(*parties.columns, (F.col("_sure") + F.coalesce("_further", F.lit(0))).alias("won")))


def reshared_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to sources with a ``source_size`` and ``weight``.

    Targets share ``share`` times all sizes by weight. None is above ``most`` times its source's
    size; what is cut off goes to the others by weight, again until none is above.
    """
    cap = F.col("source_size") * most
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        above = cap <= F.col("weight") * level
        cut, weights = sources.agg(F.sum(F.when(above, cap)), F.sum(F.when(~above, F.col("weight")))).first()
        following = max(level, (total * share - (cut or 0)) / weights) if weights else level
        if following == level:
            return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(level)))
        level = following


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 17,
                block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words of each document a mix takes, repeats counted.

    Reads ``doc_id``, ``text`` and ``source``. The sources in code-point order, null last, weigh
    ``weights``, over and over; see ``reshared_targets`` for ``share`` and ``most``. Returns ``doc_id``,
    ``size`` (words between ASCII white space; a null text has none), ``source``, ``source_size``,
    ``target`` (of the source) and ``taken``. A source's taken words differ from its target by about
    a block, and no document is taken more than ``most`` times. The same rows and seed give the same
    mix. Repeated rows are documents of their own; an empty table gives an empty result.
    """
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("bigint")
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size"))
    sized = saved(sized.withColumn("drawn", F.xxhash64(F.lit(seed), "doc_id", "size")), "word-counts")
    shards = 1 + sized.count() // SHARD_DOCUMENTS
    sized = sized.withColumn("shard", F.pmod(F.xxhash64("drawn"), F.lit(shards)))
    pools = saved(sized.groupBy("source", "shard").agg(F.sum("size").alias("words")), "pools")

    sources = pools.groupBy("source").agg(F.sum("words").alias("source_size")).withColumns(
        {"all": F.lit(0), "unnamed": F.col("source").isNull()})
    sources = ranked(sources, "all", ["unnamed", "source"], "sources")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    sources = reshared_targets(saved(sources.withColumn("weight", weight).drop("place", "number"), "weights"), share, most)
    blocks = F.round(F.lit(sources.agg(F.sum("target")).first()[0] or 0.0) / block_words).cast("bigint")
    sources = apportion(sources.withColumn("blocks", blocks), "all", "target", "blocks", ["unnamed", "source"], "sources")

    given = sources.select(F.col("source").alias("named"), "source_size", "target", F.col("won").alias("blocks"))
    pools = pools.join(given, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    quota = F.least(F.col("won") * block_words, F.floor(F.col("words") * most))
    quotas = apportion(pools, "source", "words", "blocks", ["shard"], "pools").select(
        F.col("source").alias("named"), F.col("shard").alias("own"), "words", "source_size", "target", quota.alias("quota"))

    order = Window.partitionBy("source", "shard").orderBy("drawn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    end = sized.withColumn("end", F.sum("size").over(order))
    taken = (F.expr("quota div greatest(words, 1)") * F.col("size")
             + F.greatest(F.least("end", F.col("quota") % F.greatest("words", F.lit(1))) - F.col("end") + F.col("size"), F.lit(0)))
    return (end.join(quotas, F.col("source").eqNullSafe(F.col("named")) & (F.col("shard") == F.col("own")))
            .select("doc_id", "size", "source", "source_size", "target", taken.cast("bigint").alias("taken")))
