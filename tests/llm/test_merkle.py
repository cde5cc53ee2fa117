import hashlib
import random

import pytest

from pyspark.sql import functions as F

from tickscope.llm.merkle import fold, merkle_manifest
from tests.llm.helpers import ODD_TEXTS, SHAPE


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def leaf(row, text):
    doc_id, _, lang, source, n_chars = row
    return sha("".join(map(field, (doc_id, source, lang, n_chars, text))))


def climb(nodes):
    """The root over ``nodes`` and, for each of them, its siblings step by step."""
    steps = [[] for _ in nodes]
    members = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for m in members[k]:
                    steps[m].append(([nodes[j] for j in run if j < k],
                                     [nodes[j] for j in run if j > k]))
        members = [[m for k in run for m in members[k]] for run in runs]
        nodes = [sha("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], steps


def brute(rows, received):
    order = lambda s: (s is not None, (s or "").encode())
    sources = sorted({r[3] for r in rows}, key=order)
    trees = {}
    for source in sources:
        own = sorted([(r[0], leaf(r, r[1]), leaf(r, received(r))) for r in rows if r[3] == source])
        trees[source] = own, *climb([x[1] for x in own])
    root, top = climb([trees[s][1] for s in sources])
    out = []
    for k, source in enumerate(sources):
        own, subroot, steps = trees[source]
        for (doc_id, digest, given), path in zip(own, steps):
            path = path + top[k]
            siblings = "".join("".join(before + after) for before, after in path)
            for before, after in path:
                given = sha("".join([*before, given, *after]))
            out.append((doc_id, digest, subroot, root, sha(siblings), given, given == root))
    return sorted(out)


def table(sizes, seed=1):
    draw = random.Random(seed)
    rows, ids = [], random.Random(seed).sample(range(10 ** 6), sum(sizes.values()))
    for source, n in sizes.items():
        for _ in range(n):
            text = draw.choice(["Some Text ", "é", "x\n"]) * draw.randrange(1, 4)
            rows.append((ids.pop(), text, draw.choice(["en", None]), source, draw.choice([None, len(text)])))
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 16}, {None: 17, "": 3, "é": 1, "z": 257, "B": 33}, {f"s{k}": 1 for k in range(40)}, {"a": 4097, "b": 2}])
def test_manifest_matches_a_plain_tree(spark, sizes):
    rows = table(sizes)
    docs = spark.createDataFrame(rows, SHAPE).withColumn("tree", F.lit("clashing name")).withColumn(
        "came_back", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    found = merkle_manifest(docs, "came_back")
    expected = brute(rows, lambda r: r[1].lower() if r[0] % 3 == 0 else r[1])
    assert sorted(map(tuple, found.collect())) == expected


def test_odd_rows_and_proofs(spark):
    rows = [(k, t, "en", "a", 1) for k, t in enumerate(ODD_TEXTS)] + [(3, "one", "en", "a", 1), (None, None, None, None, None)]
    found = merkle_manifest(spark.createDataFrame(rows, SHAPE), proofs=True).collect()
    assert len(found) == len(rows) and all(r.verified for r in found)
    assert all(fold(r.leaf, r.proof) == r.root and sha("".join(r.proof)) == r.proof_sha256 for r in found)
    assert merkle_manifest(spark.createDataFrame([], SHAPE)).collect() == []
