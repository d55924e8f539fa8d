"""Find personal data by weak supervision.

Patterns propose spans. Labelers then vote on each span: its form, lists of known prefixes and
suffixes, the words before it, and its neighbouring characters. Expectation-maximisation estimates
how reliable each labeler is from how often the votes agree, without labelled data. A logistic
classifier trained on the resulting probabilities decides about the spans that the strict patterns
alone don't settle. Votes are counted by pattern, so that the fit sees all spans but only a few
hundred rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .worktables import saved

# Strict kinds, in the order of results. Possessive repeats keep long runs linear.
_LOCAL = "[A-Za-z0-9._%+-]"
STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser kinds that stand only if the classifier accepts them.
LOOSE = {
    "local_phone": r"(?<![0-9+-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])",
    "secret": r"(?i)(?<![a-z0-9])(?:token|secret|password|passwd|api[_ -]?key)[\"']?\s{0,3}[:=]\s{0,3}[\"']?[a-z0-9+/_-]{16,}+",
    "social_security": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
KINDS = [*STRICT, *LOOSE]
# Words that announce personal data, and beginnings and ends that real values have.
CONTEXT = r"(?i)\b(call|phone|tel|mobile|fax|mail|contact|reach|write|card|visa|account|ip|address|host|login|user|ssn|token|secret|password|key)\b"
KNOWN = {
    "email": r"(?i)\.(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^(?!0|127\.|255\.)",
    "card": r"^[3-6]",
    "phone": r"^\+[1-9]",
    "local_phone": r"^\(?[2-9]",
    "secret": r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]",
    "social_security": r"^(?!000|666|9)",
}
LABELERS = ["form", "known", "context", "alone"]
AROUND = 40


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _well_formed(kind: Column, span: Column) -> Column:
    """What a strict kind asks of a match beyond its pattern."""
    digits, part = _digits(span), "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    places = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * (2 - i % 2))
    luhn = F.aggregate(places, F.lit(0), lambda total, x: total + x - F.when(x > 9, 9).otherwise(0)) % 10 == 0
    return (F.when(kind == "ip", span.rlike(f"^(?:{part}\\.){{3}}{part}$"))
            .when(kind == "card", F.when(F.length(digits).between(13, 19), luhn).otherwise(False))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True))


def _proposed(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, kind, start, end, span, before, after) of all matches, in code points."""
    kinds = {**STRICT, **LOOSE}
    quick = {"email": F.col("text").contains("@"), "phone": F.col("text").contains("+")}
    pieces = F.array_compact(F.array(*(F.when(
        quick.get(k, F.lit(True)) & F.col("text").rlike(p), F.struct(
            F.lit(k).alias("kind"), F.split("text", p).alias("gaps"), F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias("spans")))
        for k, p in kinds.items())))
    hits = docs.select("doc_id", "text_hash", F.explode(pieces).alias("hit")).select(
        "doc_id", "text_hash", "hit.kind", F.posexplode(F.arrays_zip(
            F.transform("hit.gaps", lambda g: F.struct(F.length(g).alias("size"), F.right(g, F.lit(AROUND)).alias("tail"), F.left(g, F.lit(1)).alias("head"))).alias("gap"),
            F.col("hit.spans").alias("span"))).alias("place", "x")).select("doc_id", "text_hash", "kind", "place", "x.gap", "x.span")
    order = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("place")
    through = F.sum(F.col("gap.size") + F.coalesce(F.length("span"), F.lit(0))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (hits.withColumn("end", through).withColumn("after", F.lead("gap.head").over(order)).where("span is not null")
            .select("doc_id", "text_hash", "kind", (F.col("end") - F.length("span")).alias("start"), "end", "span",
                    F.col("gap.tail").alias("before"), F.coalesce("after", F.lit("")).alias("after")))


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Weights of a logistic classifier (labelers, then offset) from votes of -1, 0 or 1.

    Two hidden classes vote independently, each labeler with its own rates. The rates start from
    the belief that labelers are right more often than wrong.
    """
    if not len(votes):
        return np.zeros(votes.shape[1] + 1)
    one_hot = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    truth = 1 / (1 + np.exp(-votes.sum(axis=1)))
    for _ in range(rounds):
        logs = []
        for share in (1 - truth, truth):
            rates = np.einsum("n,nlv->lv", counts * share, one_hot) + 1
            logs.append(np.log(rates / rates.sum(axis=1, keepdims=True)).reshape(-1) @ one_hot.reshape(len(votes), -1).T
                        + np.log((counts * share).sum() + 1))
        truth = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))
    features, weights = np.column_stack([votes, np.ones(len(votes))]), np.zeros(votes.shape[1] + 1)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (counts * (truth - p)) - weights
        curve = (features * (counts * p * (1 - p))[:, None]).T @ features + np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``spans`` of every document.

    ``spans`` holds (kind, start, end, strict, probability), by kind in the order of ``KINDS``,
    then by start. Positions are in code points, ends exclusive. Strict matches always stay; other
    spans need a probability of a half and no overlap with a strict one. A null text is empty and
    has no spans. Repeated rows are all returned, as are rows without an id, with their own spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    likely = F.col("text").rlike(r"[0-9@]|(?i)token|secret|passw|api[_ -]?key")
    proposed = saved(_proposed(base.where(likely).distinct()), "proposed-spans")
    kind, span = F.col("kind"), F.col("span")
    vote = lambda condition, otherwise: F.when(condition, 1).otherwise(otherwise)
    known = F.coalesce(*(F.when(kind == k, span.rlike(p)) for k, p in KNOWN.items()))
    voted = saved(proposed.select(
        "doc_id", "text_hash", "kind", "start", "end", kind.isin(*STRICT).alias("strict"), _well_formed(kind, span).alias("fine"),
        vote(_well_formed(kind, span), -1).alias("form"), vote(known, -1).alias("known"),
        vote(F.col("before").rlike(CONTEXT), 0).alias("context"),
        vote(~F.right("before", F.lit(1)).rlike("[A-Za-z0-9]") & ~F.col("after").rlike("[A-Za-z0-9]"), -1).alias("alone"))
        .where("fine or not strict"), "voted-spans")
    patterns = voted.groupBy(*LABELERS).count().collect()  # at most one row for each pattern of votes
    weights = fit_votes(np.array([r[:len(LABELERS)] for r in patterns]).reshape(-1, len(LABELERS)), np.array([r[-1] for r in patterns], float))
    lean = sum((F.col(c) * float(w) for c, w in zip(LABELERS, weights)), F.lit(float(weights[-1])))
    order = F.coalesce(*(F.when(kind == k, i) for i, k in enumerate(KINDS)))
    scored = voted.where("fine").select("doc_id", "text_hash", F.struct(
        order.alias("order"), "start", "end", "kind", "strict", (1 / (1 + F.exp(-lean))).alias("probability")).alias("span"))
    # The furthest end of strict spans that start before a span's end shows whether they overlap.
    ahead = Window.partitionBy("doc_id", "text_hash").orderBy("span.start", F.desc("span.strict")).rowsBetween(Window.unboundedPreceding, 0)
    behind = Window.partitionBy("doc_id", "text_hash").orderBy(F.desc("span.start"), "span.strict").rowsBetween(Window.unboundedPreceding, 0)
    strict = F.col("span.strict")
    apart = ((F.coalesce(F.max(F.when(strict, F.col("span.end"))).over(ahead), F.lit(-1)) <= F.col("span.start"))
             & (F.coalesce(F.min(F.when(strict, F.col("span.start"))).over(behind), F.col("span.end")) >= F.col("span.end")))
    kept = (scored.withColumn("apart", apart).where(strict | (F.col("apart") & (F.col("span.probability") >= 0.5)))
            .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list("span")).alias("spans")))
    kept = kept.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return base.select("doc_id", "text_hash").join(kept, same, "left").drop("_id", "_hash")
