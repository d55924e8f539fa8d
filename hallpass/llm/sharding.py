"""Deal documents into shards of near equal size without splitting groups of equal texts.

Groups go by falling size into the shard with the tightest remaining room, and the room given
to every shard is the smallest for which they all fit. The driver places no group of its own:
each running total of small groups is bundled first, so that at most about a thousand items a
shard are placed, whatever the size of the corpus. A group larger than a bundle is an item alone.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .worktables import saved

ITEMS_PER_SHARD = 1000
BUCKETS = 1024
SLOT_BUCKETS = 256


def best_fit(sizes: list[int], capacity: int, most: int | None = None) -> list[int] | None:
    """The bin of each size (sizes fall), or None when more than ``most`` bins are needed.

    Open bins stand in an ordered index of their remaining room, searched by bisection.
    """
    rooms: list[tuple[int, int]] = []
    bins, opened = [], 0
    for size in sizes:
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, number = rooms.pop(at)
        elif opened == most or size > capacity:
            return None
        else:
            room, number, opened = capacity, opened, opened + 1
        insort(rooms, (room - size, number))
        bins.append(number)
    return bins


def even_bins(sizes: list[int], bins: int) -> list[int]:
    """Best-fit-decreasing into ``bins`` bins of the smallest capacity that works."""
    low = max([-(-sum(sizes) // bins), *sizes[:1]])
    high, placed = low, best_fit(sizes, low, bins)
    while placed is None:
        low, high = high + 1, high + max(1, high // 50)
        placed = best_fit(sizes, high, bins)
    while low < high:
        middle = (low + high) // 2
        if (tried := best_fit(sizes, middle, bins)) is None:
            low = middle + 1
        else:
            high, placed = middle, tried
    return placed


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Give each row of ``docs`` a ``shard`` from 0 and a ``slot``, gapless from 0 in the shard.

    Returns ``doc_id``, ``n_bytes`` (UTF-8 bytes of the text plus 8 for the id), ``text_crc32``,
    ``shard`` and ``slot``. Equal texts share a shard; a null text counts as an empty one. A group
    that is larger than an even share makes its shard larger by as much. Repeated rows are all
    placed, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    slim = saved(docs.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("bigint").alias("n_bytes"),
                             F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("h1"),
                             F.xxhash64(F.lit(1), text).alias("h2")), "sizes")
    total = slim.agg(F.sum("n_bytes")).first()[0] or 0
    unit = max(1, total // (shards * ITEMS_PER_SHARD))

    groups = slim.groupBy("h1", "h2").agg(F.sum("n_bytes").alias("size")).withColumn("bucket", F.expr(f"pmod(h1, {BUCKETS})"))
    before = (Window.partitionBy("bucket").orderBy(F.desc("size"), "h1", "h2")
              .rowsBetween(Window.unboundedPreceding, -1))
    groups = saved(groups.withColumn("part", F.floor(F.coalesce(F.sum("size").over(before), F.lit(0)) / unit).cast("bigint")), "groups")
    items = sorted(groups.groupBy("bucket", "part").agg(F.sum("size")).collect(), key=lambda r: (-r[2], r[0], r[1]))
    bins = even_bins([r[2] for r in items], shards)
    table = pa.table([pa.array([r[0] for r in items], pa.int64()), pa.array([r[1] for r in items], pa.int64()),
                      pa.array(bins, pa.int32())], names=["bucket", "part", "shard"])
    placed = groups.join(F.broadcast(docs.sparkSession.createDataFrame(table)), ["bucket", "part"])
    rows = saved(slim.join(placed.select("h1", "h2", "shard"), ["h1", "h2"])
                 .withColumn("bucket", F.expr(f"pmod(xxhash64(doc_id, text_crc32), {SLOT_BUCKETS})")), "shards")

    counts = rows.groupBy("shard", "bucket").count()
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "n_bytes"))
    return (rows.withColumn("number", number).join(F.broadcast(offsets), ["shard", "bucket"])
            .select("doc_id", "n_bytes", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).alias("slot")))
