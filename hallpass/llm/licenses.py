"""Find licence statements in documents by phrases and by similarity to known notices.

A document matches a notice if a stretch of its words, not much longer than the notice, holds enough
of the notice's distinct words, and those that tell it from similar notices. Line breaks only separate words. Such stretches are found by an exact
set-similarity join. Words are ordered from rare to frequent over all documents, and a match must
hold one of the first few words of the notice. Only the words near such a place are compared, and only
with the words of the notice from there on in that order; places with too few of them are left out
before the full comparison.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .repeated_lines import LOWER, UPPER
from .worktables import saved

# Phrases that name a licence, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
NARROWER = {"cc-by": ["nc", "nd", "sa"]}  # words that make it a narrower licence

# Opening or typical sentences of common licence notices, in lower case without punctuation, and the
# words without which a similar text is another licence.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ""),
    ("cc-by", "licensed under cc by 4 0", "by"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "nc"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike license", "sharealike"),
    ("gpl", "licensed under the gnu general public license version 3", "gnu"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gnu"),
    ("mit", "released under the mit license", "mit"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ""),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license", "mozilla"),
    ("reserved", "all rights reserved", ""),
]

STRETCH = 1.6  # length of a stretch of text compared with a notice, in lengths of the notice
BITS = 10  # for the number of a word among those of the notices

_GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"  # ASCII but for letters and digits


def _n_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[^{_GAP}]+")).cast("bigint")


def _matches(texts: DataFrame, vocabulary: list[str], least: float) -> DataFrame:
    """(doc_id, text_hash, label, share) of the texts that match a notice.

    ``hits`` of a text are the places of words of the ``vocabulary``, each with the word's number in
    the lowest ``BITS`` bits.
    """
    number = lambda hit: hit.bitwiseAND(F.lit((1 << BITS) - 1)).cast("int")
    at = lambda hit: F.shiftright(hit, BITS)
    # At most one row for each word of the notices.
    frequent = dict(texts.select(F.explode("hits").alias("hit")).groupBy(number(F.col("hit"))).count().collect())
    first = []
    for label, notice, telling in NOTICES:
        words = sorted({vocabulary.index(w) for w in notice.split()}, key=lambda w: (frequent.get(w, 0), w))
        need = ceil(len(words) * least)
        must, width = [vocabulary.index(w) for w in telling.split()], int(len(notice.split()) * STRETCH)
        barred = [vocabulary.index(w) for w in NARROWER.get(label, [])]
        first += [(words[i], label, words[i:], must, barred, len(words), need, width) for i in range(len(words) - need + 1)]
    widest = max(x[-1] for x in first)
    near = F.transform("hits", lambda hit, i: F.when(number(hit).isin(sorted({x[0] for x in first})), F.struct(
        hit.alias("hit"), F.slice("hits", F.greatest(i - widest + 2, F.lit(1)), F.lit(2 * widest - 1)).alias("near"))))
    places = texts.select("doc_id", "text_hash", F.explode(F.array_compact(near)).alias("x")).select(
        "doc_id", "text_hash", number(F.col("x.hit")).alias("word"), at(F.col("x.hit")).alias("place"), "x.near")
    notices = texts.sparkSession.createDataFrame(first, "word int, label string, words array<int>, must array<int>, barred array<int>, size int, need int, width int")
    pairs = places.join(F.broadcast(notices), "word").withColumn("near", F.filter("near", lambda hit: (
        F.abs(at(hit) - F.col("place")) < F.col("width")) & (F.array_contains("words", number(hit)) | F.array_contains("barred", number(hit))))).where("size(near) >= need")
    stretches = F.transform(F.filter("near", lambda hit: at(hit) <= F.col("place")), lambda begin: F.array_distinct(F.transform(
        F.filter("near", lambda hit: (at(hit) >= at(begin)) & (at(hit) < at(begin) + F.col("width"))), number)))
    shared = F.array_max(F.transform(F.filter(stretches, lambda words: (
        F.size(F.array_except("must", words)) == 0) & ~F.arrays_overlap("barred", words)), F.size))
    return pairs.withColumn("shared", shared).where("shared >= need").select(
        "doc_id", "text_hash", "label", (F.col("shared") / F.col("size")).alias("share"))


def license_statements(docs: DataFrame, least: float = 0.85) -> DataFrame:
    """Licence phrases and notices of every document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the phrases), ``first_word`` and
    ``last_word`` (where the first and last of them start, null without any), ``base_labels`` (of
    the phrases), ``labels`` (also of notices of which a stretch of words holds ``least`` or
    more of the words) and ``score`` (the best share, 1 for a phrase, 0 without a match). Words are runs of
    letters, digits and non-ASCII characters. A null text is empty. Repeated rows are all returned,
    as are rows without an id, with their own statements.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    found, total = [], _n_words(F.col("text"))
    for phrase, label in PHRASES.items():
        words = phrase.split()
        pattern = f"(?i)(?<![^{_GAP}])" + f"[{_GAP}]+".join(words) + f"(?![^{_GAP}])"
        parts = F.split("text", pattern)
        found.append(F.when(F.col("text").rlike(pattern), F.struct(
            F.lit(label).alias("label"), (F.size(parts) - 1).cast("bigint").alias("n"), _n_words(parts[0]).alias("first"),
            (total - _n_words(F.element_at(parts, -1)) - len(words)).alias("last"))))
    vocabulary = sorted({w for label, notice, _ in NOTICES for w in [*notice.split(), *NARROWER.get(label, [])]})
    known = F.array(*map(F.lit, vocabulary))
    hits = F.array_compact(F.transform(F.split(F.translate("text", UPPER, LOWER), f"[{_GAP}]+"), lambda word, i: F.when(
        word.isin(vocabulary), F.shiftleft(i.cast("bigint"), BITS) + F.array_position(known, word) - 1)))
    scanned = saved(base.select("doc_id", "text_hash", total.alias("n_words"), F.array_compact(F.array(*found)).alias("found"),
                                hits.alias("hits")), "licenses")
    matched = _matches(scanned, vocabulary, least).groupBy("doc_id", "text_hash").agg(F.collect_set("label").alias("noticed"), F.max("share").alias("share"))
    matched = matched.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    labels, noticed = F.col("found.label"), F.coalesce("noticed", F.array().cast("array<string>"))
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    return scanned.join(matched, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left").select(
        "doc_id", "n_words", F.aggregate("found", F.lit(0).cast("bigint"), lambda n, x: n + x.n).alias("n_base"),
        F.array_min("found.first").alias("first_word"), F.array_max("found.last").alias("last_word"),
        joined(labels).alias("base_labels"), joined(F.concat(labels, noticed)).alias("labels"),
        F.when(F.size("found") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
