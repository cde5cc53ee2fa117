"""A Merkle manifest of a document table: one root digest, and for each document a proof against it.

Documents are the leaves of one tree per source; the trees' roots are the leaves of a last tree. The
digests are passed on forward in time: nodes are handled in the order of their labels (height, then
place), and a priority queue hands each node the digests of its children. Inside a block of 4096 leaves
the queue is a heap; between blocks it is a stored table that Spark sorts and deals out by node. A sweep
in the reverse order then hands every node the siblings met on the way from it to the root.
"""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tickscope.functions.ordering import with_position
from tickscope.llm.scratch import Scratch

FAN = 16
HEIGHT = 3
BLOCK = FAN ** HEIGHT
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOP_TREE = 0


def digest_of(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 over a document's fields, each as its length in bytes, a colon and its text, or ``-`` for null.

    ``changed`` replaces fields, to digest a copy of the row that differs in them.
    """
    fields = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-"))
                             for f in fields]), 256)


def sweep_up(digests: list[str], whole: bool) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The top digest over a block's digests, and the children of each node by its label (height, place).

    A ``whole`` tree ends where one node is left; a block of a larger tree always rises ``HEIGHT`` steps.
    """
    queue = [(0, place, digest) for place, digest in enumerate(digests)]
    runs: dict[tuple[int, int], list[str]] = {}
    while True:
        height, place, digest = heapq.heappop(queue)
        if height == HEIGHT or (whole and not queue and place == 0):
            return digest, runs
        parent = (height + 1, place // FAN)
        run = [digest]
        while queue and queue[0][0] == height and queue[0][1] // FAN == parent[1]:
            run.append(heapq.heappop(queue)[2])
        runs[parent] = run
        heapq.heappush(queue, (*parent, digest_of(run)))


def sweep_down(runs: dict[tuple[int, int], list[str]], path: list[str], n: int) -> list[list[str]]:
    """For each of a block's ``n`` digests the siblings from it to the root, given those of the block's top.

    A path holds two texts per step: the digests before the node in its run, and those after it.
    """
    paths = {max(runs, default=(0, 0)): path}
    for (height, parent), run in reversed(runs.items()):
        above = paths.pop((height, parent))
        for k in range(len(run)):
            paths[height - 1, parent * FAN + k] = ["".join(run[:k]), "".join(run[k + 1:]), *above]
    return [paths[0, k] for k in range(n)]


def fold(digest: str, path: list[str]) -> str:
    """The root that follows from a leaf's digest and its path."""
    for before, after in zip(path[::2], path[1::2]):
        digest = digest_of([before, digest, after])
    return digest


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def _climb(nodes: DataFrame) -> DataFrame:
    """The tops of all blocks of (tree, place, nodes, digest), as the nodes of the next round."""
    def top(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        count = rows.column("nodes")[0].as_py()
        digest, _ = sweep_up(rows.column("digest").to_pylist(), count <= BLOCK)
        return pa.table({"tree": rows.column("tree")[:1], "place": rows.column("block")[:1],
                         "nodes": pa.array([-(-count // BLOCK)]), "digest": pa.array([digest])})

    return (_blocks(nodes).select("tree", "block", "place", "nodes", "digest").groupBy("tree", "block")
            .applyInArrow(top, "tree bigint, place bigint, nodes bigint, digest string"))


def _climb_all(nodes: DataFrame, most: int, work: Scratch) -> list[DataFrame]:
    """``nodes`` and the rounds above them, up to one node for each tree. ``most`` is the size of the largest tree."""
    rounds = [nodes]
    while len(rounds) == 1 or most > 1:
        rounds.append(work.store(_climb(rounds[-1]), "nodes"))
        most = -(-most // BLOCK)
    return rounds


def _descend(nodes: DataFrame, tops: DataFrame, finish=None, shape: str = "") -> DataFrame:
    """Hand the path and subroot of each block's top down to the nodes of the block.

    Returns (tree, place, path, subroot), or what ``finish`` makes of a block's rows and their paths.
    """
    def down(rows: pa.Table, top: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        digests = rows.column("digest").to_pylist()
        _, runs = sweep_up(digests, rows.column("nodes")[0].as_py() <= BLOCK)
        paths = sweep_down(runs, top.column("path")[0].as_py(), len(digests))
        subroot = top.column("subroot")[0].as_py()
        if finish:
            return finish(rows, paths, subroot)
        return pa.table({"tree": rows.column("tree"), "place": rows.column("place"),
                         "path": pa.array(paths, pa.list_(pa.string())), "subroot": pa.array([subroot] * len(rows), pa.string())})

    keyed = tops.select("tree", F.col("place").alias("block"), "path", "subroot")
    return (_blocks(nodes).groupBy("tree", "block").cogroup(keyed.groupBy("tree", "block"))
            .applyInArrow(down, shape or "tree bigint, place bigint, path array<string>, subroot string"))


def _check_leaves(root: str, proofs: bool):
    """What the manifest says of each leaf of a block."""
    def finish(rows: pa.Table, paths: list[list[str]], subroot: str) -> pa.Table:
        folded = [fold(digest, path) for digest, path in zip(rows.column("received").to_pylist(), paths)]
        return pa.table({
            "doc_id": rows.column("doc_id"), "leaf": rows.column("digest"), "subroot": pa.array([subroot] * len(rows)),
            "root": pa.array([root] * len(rows)), "proof_sha256": pa.array([digest_of(path) for path in paths]),
            "folded_root": pa.array(folded), "verified": pa.array([x == root for x in folded]),
            "proof": pa.array(paths if proofs else [None] * len(rows), pa.list_(pa.string()))})
    return finish


def merkle_manifest(docs: DataFrame, received: str = "text", proofs: bool = False) -> DataFrame:
    """Digest every document into one root, and check its received text against the root by its proof.

    ``docs`` has doc_id, source, lang, n_chars and text; ``received`` names the column with the text to check. A
    source's documents stand by ascending doc_id (null first, ties by digest), the sources by their UTF-8 bytes
    (null first). Every 16 neighbours give one node, until one is left.

    Returns (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified), one row per input row, repeated
    ones included; ``proof_sha256`` digests the siblings on the way to the root, ``folded_root`` is the root that
    follows from the received text. With ``proofs`` the column ``proof`` lists, step by step, the digests before
    and after the node. An empty table gives no rows. Other columns are left out.
    """
    spark = docs.sparkSession
    work = Scratch(spark)
    leaves = docs.select("source", F.col("doc_id").cast("bigint").alias("doc_id"), leaf_digest().alias("digest"),
                         leaf_digest(text=F.col(received)).alias("received"))
    ranked = with_position(leaves, [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("digest"),
                                    F.col("received")], "_rank")
    sources = ranked.groupBy(F.col("source").alias("_source")).agg(F.min("_rank").alias("_first"), F.count("*").alias("nodes"))
    trees = work.store(with_position(sources, [F.col("_source").asc_nulls_first()], "tree"), "trees")
    size = trees.agg(F.count("*").alias("trees"), F.coalesce(F.max("nodes"), F.lit(0)).alias("most")).first()
    shape = ("doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
             "verified boolean, proof array<string>")
    if not size["trees"]:
        return spark.createDataFrame([], shape).drop(*[] if proofs else ["proof"])
    leaves = work.store(ranked.join(trees, F.col("source").eqNullSafe(F.col("_source"))).select(
        "tree", (F.col("_rank") - F.col("_first")).alias("place"), "nodes", "digest", "doc_id", "received"), "leaves")

    below = _climb_all(leaves, size["most"], work)
    subroots = below[-1].select(F.lit(TOP_TREE).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("place"),
                                F.lit(size["trees"]).cast("bigint").alias("nodes"), "digest")
    above = _climb_all(subroots, size["trees"], work)
    root = above[-1].first()["digest"]

    paths = above[-1].select("tree", "place", F.array().cast("array<string>").alias("path"), F.lit("").alias("subroot"))
    for nodes in reversed(above[:-1]):
        paths = work.store(_descend(nodes, paths), "paths")
    paths = paths.join(subroots.select("place", "digest"), "place").select(
        (F.col("place") + 1).alias("tree"), F.lit(0).cast("bigint").alias("place"), "path", F.col("digest").alias("subroot"))
    for nodes in reversed(below[1:-1]):
        paths = work.store(_descend(nodes, paths), "paths")
    checked = _descend(leaves, paths, _check_leaves(root, proofs), shape)
    return work.finish(checked.drop(*[] if proofs else ["proof"]), "manifest")
