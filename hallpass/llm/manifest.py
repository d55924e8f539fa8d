"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

The rows of a group are the leaves of a tree. Every run of three nodes in a row becomes the digest
of their digests, up to one root; the roots of the groups are the leaves of a last tree. The
manifest stores digest-to-children records, several levels of a subtree together on a page that its
top digest names. The requests of all leaves descend from the root, page by page: the digits of a
leaf's rank say which child to follow, and the children not taken are what its proof needs. A path is
collected from the top, and turned round at the end.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from .ranking import ranked
from .worktables import saved

RUN = 3  # nodes under one digest
LEVELS = 6  # of a page
PAGE = RUN ** LEVELS
PATH = ArrayType(StructType().add("before", "string").add("after", "string"))
OWN = ("subroot", "root", "proof", "tree", "place", "number", "page", "above", "top")
_STEP_FIELDS = StructType().add("above", PATH).add("top", "string").fields
_PAGES = "tree string, place bigint, number bigint, digest string, height int, records array<struct<digest:string,children:array<string>>>"
_RECORDS = pa.list_(pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))]))
_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value; ``-`` for null."""
    def part(column: Column) -> Column:
        value = column.cast("string")
        return F.when(value.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))
    return F.sha2(F.concat(*map(part, columns)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf has together with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256))


def siblings_digest(proof: Column) -> Column:
    """Digest of all siblings of ``proof``, from leaf to root and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)


def _page(nodes: pa.Table) -> pa.Table:
    """The subtree over up to ``PAGE`` neighbouring nodes. One that is not its whole tree has all levels."""
    nodes = nodes.sort_by("place")
    tree, number, first = (nodes.column(c)[0].as_py() for c in ("tree", "number", "place"))
    level, records, height = nodes.column("digest").to_pylist(), {}, 0
    while len(level) > 1 or (number > PAGE and height < LEVELS):
        runs = [level[i:i + RUN] for i in range(0, len(level), RUN)]
        level = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
        records.update(zip(level, runs))
        height += 1
    stored = pa.array([[{"digest": d, "children": c} for d, c in records.items()]], _RECORDS)
    return pa.table([pa.array([tree]), pa.array([first // PAGE]), pa.array([-(-number // PAGE)]), pa.array(level),
                     pa.array([height], pa.int32()), stored], names=["tree", "place", "number", "digest", "height", "records"])


def _grow(nodes: DataFrame, label: str) -> list[DataFrame]:
    """Pages over ``nodes`` (tree, place, number, digest), then pages over those, until each tree has one."""
    pages = []
    while True:
        nodes = saved(nodes.select("tree", "place", "number", "digest", F.floor(F.col("place") / PAGE).alias("page"))
                      .groupBy("tree", "page").applyInArrow(_page, _PAGES), f"{label}-pages")
        pages.append(nodes)
        nodes = nodes.where("number > 1")
        if nodes.isEmpty():
            return pages


def _descend(names: list[str]):
    def run(requests: pa.Table, page: pa.Table) -> pa.Table:
        """Follow each request through the page that holds it; ``above`` is the path from there to the top."""
        digest_of_page, height, above, top = (page.column(c)[0].as_py() for c in ("digest", "height", "above", "top"))
        records = {r["digest"]: r["children"] for r in page.column("records")[0].as_py()}
        paths = []
        for place in requests.column("place").to_pylist():
            digest, path = digest_of_page, []
            for level in reversed(range(height)):
                children, digit = records[digest], place // RUN ** level % RUN
                path.append({"before": "".join(children[:digit]), "after": "".join(children[digit + 1:])})
                digest = children[digit]
            paths.append(path[::-1] + above)
        return (requests.select(names).append_column("above", pa.array(paths, _STEPS))
                .append_column("top", pa.array([top] * len(paths), pa.string())))
    return run


def _paths(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Add to each request the path ``above`` it and the digest at the ``top`` of its tree."""
    return (requests.withColumn("page", F.floor(F.col("place") / PAGE)).groupBy("tree", "page")
            .cogroup(pages.withColumnRenamed("place", "page").groupBy("tree", "page"))
            .applyInArrow(_descend(requests.columns), StructType([*requests.schema.fields, *_STEP_FIELDS])))


def _proofs(requests: DataFrame, pages: list[DataFrame], above: DataFrame, label: str) -> DataFrame:
    """Descend from the top page of each tree to ``requests``; ``above`` (tree, above) goes on from there."""
    found = None
    for level in reversed(pages):
        reached = level.where("number = 1").join(above, "tree").withColumn("top", F.col("digest"))
        if found is not None:
            reached = reached.unionByName(_paths(level.where("number > 1"), found))
        found = saved(reached, f"{label}-paths")
    return _paths(requests, found)


def merkle_manifest(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to the rows of ``leaves``.

    Reads ``leaf``, a row's digest. Leaves of a group stand in ``order``, groups in their own order
    with null first. ``proof`` has a step for each level from the leaf to the root: the digests
    ``before`` and ``after`` it in its run, each joined into one text and perhaps empty. Rows with
    equal order go by their digest, so repeated rows are leaves of their own. Further columns pass
    through, but for those that the method uses itself (``OWN``). An empty table gives an empty result.
    """
    names = [c for c in leaves.columns if c not in OWN]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = saved(leaves.select(*names, tree.alias("tree")), "leaves")  # so that digests are taken once
    placed = saved(ranked(leaves, "tree", [*order, "leaf"], "sorted-leaves"), "placed-leaves")
    pages = _grow(placed.withColumnRenamed("leaf", "digest"), "group")
    tops = [level.where("number = 1").select(F.lit("").alias("tree"), F.col("tree").alias("own"), "digest") for level in pages]
    groups = saved(ranked(reduce(DataFrame.union, tops), "tree", ["own"], "subroots"), "placed-subroots")
    start = groups.sparkSession.range(1).select(F.lit("").alias("tree"), F.array().cast(PATH).alias("above"))
    top = saved(_proofs(groups, _grow(groups, "top"), start, "top"), "group-paths")
    root = (top.select("top").first() or [None])[0]
    found = _proofs(placed, pages, top.select(F.col("own").alias("tree"), "above"), "group")
    return found.select(*names, F.col("top").alias("subroot"), F.lit(root).cast("string").alias("root"), F.col("above").alias("proof"))
