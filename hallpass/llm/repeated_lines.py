"""Drop lines that several documents share, keeping them where they come first."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .worktables import saved

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without white space at its ends, with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


@F.pandas_udf(StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long"))
def _without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    rows = []
    for text, places in zip(texts, dropped):
        lines = (text or "").split("\n")
        if places is None:
            rows.append((text, len(lines), 0))
        else:
            gone = set(places.tolist())
            rows.append(("\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, least_chars: int = 10, most_documents: int = 1) -> DataFrame:
    """Remove every line that more than ``most_documents`` documents hold, but for the document
    with the smallest ``doc_id``.

    Lines compare by ``line_key``; keys under ``least_chars`` characters always stay. Returns the
    columns of ``docs`` with the new ``text``, plus ``n_lines`` (before) and ``n_dropped``, which
    replace columns of the same names. A null or empty text is one empty line and stays as it is.
    Rows without an id keep all lines and count for no line. Rows that repeat an id count as one
    document. A text that loses all its lines becomes empty.
    """
    identity = [F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text_hash")]
    every = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    lines = every.select(*identity, F.posexplode(F.split("text", "\n")).alias("_place", "_line"))
    keyed = lines.select("_id", "_text_hash", "_place", line_key(F.col("_line")).alias("_key")).where(F.length("_key") >= least_chars)
    # Two independent 64-bit hashes stand for the line from here on.
    hashed = saved(keyed.select("_id", "_text_hash", "_place", F.xxhash64("_key").alias("_h1"),
                                F.xxhash64(F.lit(1), "_key").alias("_h2")), "lines")
    if most_documents == 1:
        spread = hashed.groupBy("_h1", "_h2").agg(F.min("_id").alias("_first"), F.max("_id").alias("_last")).where("_first < _last")
    else:
        spread = (hashed.select("_h1", "_h2", "_id").distinct().groupBy("_h1", "_h2")
                  .agg(F.min("_id").alias("_first"), F.count("*").alias("_n")).where(F.col("_n") > most_documents))
    # Written first, since a join splits the places of a hot line only beside a finished table.
    spread = saved(spread.select("_h1", "_h2", "_first"), "repeated-lines")
    gone = (hashed.join(spread, ["_h1", "_h2"]).where("_id <> _first")
            .groupBy("_id", "_text_hash").agg(F.collect_set("_place").alias("_gone")))
    rows = docs.select(F.struct("*").alias("_row"), *identity)
    made = rows.join(gone, ["_id", "_text_hash"], "left").select("_row", _without("_row.text", "_gone").alias("_new"))
    kept = [F.col("_new.text").alias(c) if c == "text" else F.col("_row").getField(c).alias(c)
            for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return made.select(*kept, "_new.n_lines", "_new.n_dropped")
