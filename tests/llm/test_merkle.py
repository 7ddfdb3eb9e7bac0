"""Merkle proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from marketpanel.llm import merkle


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of the leaves, and each leaf's siblings by level."""
    paths, nodes, owners = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        for i, members in enumerate(owners):
            first = i - i % 8
            for member in members:
                paths[member].append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 8])))
        owners = [sum(owners[i : i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 9, "a": 1, "b": 513, "é": 64, "z": 1100}, {f"g{i:02}": i for i in range(1, 12)}])
def test_proofs_equal_a_plain_tree(spark, tmp_path, sizes):
    rows = [(g, k, digest(f"{g}{k}"), "x") for g, size in sizes.items() for k in range(size)]
    frame = spark.createDataFrame(rows, "`group` string, key long, leaf string, tree_name string").repartition(6)
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    built = {g: tree([digest(f"{g}{k}") for k in range(sizes[g])]) for g in groups}
    root, upper = tree([built[g][0] for g in groups])
    want = {}
    for g, above in zip(groups, upper):
        for k, path in enumerate(built[g][1]):
            want[digest(f"{g}{k}")] = (k, built[g][0], root, path + above)
    got = merkle.merkle_proofs(frame, str(tmp_path / "m")).withColumn("back", merkle.folded(F.col("leaf"), F.col("path"))).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r.key, r.subroot, r.root, [tuple(step) for step in r.path]) == want[r.leaf]
        assert r.back == root and r.tree_name == "x"


def test_repeated_and_null_keys_and_no_rows(spark, tmp_path):
    schema = "`group` string, key long, leaf string"
    rows = [("a", None, digest("1")), ("a", 1, digest("3")), ("a", 1, digest("2")), ("a", 1, digest("2"))]
    got = merkle.merkle_proofs(spark.createDataFrame(rows, schema), str(tmp_path / "m"))
    root, _ = tree([digest("1"), *sorted([digest("3"), digest("2"), digest("2")])])
    assert [r.root for r in got.collect()] == [root] * 4
    assert merkle.merkle_proofs(spark.createDataFrame([], schema), str(tmp_path / "none")).collect() == []


def test_row_digests_tell_values_apart(spark):
    frame = spark.createDataFrame([(1, "é"), (1, None), (1, "-"), (11, ":")], "a long, b string")
    got = [r[0] for r in frame.select(merkle.row_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [digest("1:12:é"), digest("1:1-"), digest("1:11:-"), digest("2:111::")]
