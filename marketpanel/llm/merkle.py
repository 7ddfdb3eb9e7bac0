"""Merkle trees over tables: a digest per row, one root for all, and a proof for each row.

Rows form one tree per group, in order of a key, and the groups' roots form the tree above them. Every
run of eight neighbours becomes the digest of its digests. Trees are built in aligned blocks of 512
nodes. A block keeps each of its levels as one string of hex digests: parents are hashes of fixed-width
substrings, and what flanks a node within its run are its siblings. Roots of blocks are the nodes of
the next round, so a billion rows take four rounds, and every round is a five hundredth of the last.

Null values have a mark of their own in a row's digest, and null groups and keys come first. Rows of
equal key are ordered by digest. An empty table gives no rows. Further columns ride along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.joins import broadcast_if_small
from marketpanel.session import keep_table

RUN, LEVELS, HEX = 8, 3, 64
BLOCK = RUN**LEVELS
# Paths have up to 450 characters a level, so this many fit a broadcast of some 60 MB.
PATHS = 20_000


def row_digest(*values: Column) -> Column:
    """SHA-256 over the values as text, each with its length in bytes before it, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_text(path: Column) -> Column:
    """The sibling digests of a path, level by level."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _numbered(rows: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` with their tree and their place ``n`` in it, and the trees ``(group, tree, size)``.

    Rows are sorted over range partitions. A partition's first place in a tree follows from the sizes
    of the partitions before it, so no task sees a whole tree.
    """
    ordered = rows.repartitionByRange("group", "key").sortWithinPartitions("group", "key", "leaf")
    ordered = ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id())
    kept = keep_table(ordered, f"{folder}/ordered")
    parts = kept.groupBy("group", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    trees = parts.groupBy("group").agg(F.sum("rows").alias("size"))
    trees = keep_table(trees.withColumn("tree", F.row_number().over(Window.orderBy("group")) - 1), f"{folder}/trees")
    before = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    parts = parts.join(F.broadcast(trees), parts["group"].eqNullSafe(trees["group"])).select(
        F.col("part").alias("_part"), parts["group"].alias("_group"), "tree", "size", (F.col("before") - F.col("first")).alias("shift")
    )
    here = (F.col("part") == F.col("_part")) & F.col("group").eqNullSafe(F.col("_group"))
    placed = kept.join(broadcast_if_small(parts), here)
    return placed.withColumn("n", F.col("at") + F.col("shift")).drop("at", "part", "_part", "_group", "shift", "group"), trees


def _parents(level: Column) -> Column:
    """The level above: digests of each run of eight."""
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (RUN * HEX)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substr(level, i * (RUN * HEX) + 1, F.lit(RUN * HEX)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes(tree, size, n, leaf, ...)`` with their levels as strings, their depth and their root."""
    members = F.array_sort(F.collect_list(F.struct("n", *[c for c in nodes.columns if c not in ("tree", "size", "n")])))
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("n") / BLOCK).alias("block")).agg(members.alias("members"))
    blocks = blocks.withColumn("level0", F.array_join("members.leaf", ""))
    depth = F.lit(0)
    for level in range(LEVELS):
        more = F.col("size") > RUN**level  # the whole tree has several nodes left
        blocks = blocks.withColumn(f"level{level + 1}", F.when(more, _parents(F.col(f"level{level}"))))
        depth = depth + more.cast("int")
    root = F.coalesce(*[F.col(f"level{level}") for level in range(LEVELS, -1, -1)])
    return blocks.withColumn("depth", depth).withColumn("root", root)


def _members(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Every member of the blocks with its path to the top; ``above(tree, n, path)`` has those of the blocks."""

    def path(at: Column) -> Column:
        steps = []
        for level in range(LEVELS):
            text, node = F.col(f"level{level}"), F.floor(at / RUN**level).cast("int")
            first = node - node % RUN
            left = F.substr(text, first * HEX + 1, (node - first) * HEX)
            right = F.substr(text, (node + 1) * HEX + 1, (first + RUN - 1 - node) * HEX)
            steps.append(F.struct(left.alias("left"), right.alias("right")))
        return F.concat(F.slice(F.array(*steps), F.lit(1), F.col("depth")), F.col("path"))

    tops = broadcast_if_small(above.select(F.col("tree").alias("_tree"), F.col("n").alias("_n"), "path"), PATHS)
    joined = blocks.join(tops, (F.col("tree") == F.col("_tree")) & (F.col("block") == F.col("_n")))
    found = F.transform("members", lambda member, at: F.struct(member.alias("member"), path(at).alias("path")))
    return joined.select("tree", F.explode(found).alias("found")).select("tree", "found.member.*", "found.path")


def _rounds(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The stored blocks of every round, up to the one that leaves one root for each tree."""
    rounds = []
    while True:
        rounds.append(keep_table(_blocks(nodes), f"{folder}/round{len(rounds)}"))
        nodes = rounds[-1].select(
            "tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("n"), F.col("root").alias("leaf")
        )
        if (rounds[-1].agg(F.max("size")).first()[0] or 0) <= BLOCK:
            return rounds


def _paths(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    for blocks in reversed(rounds):
        above = _members(blocks, above)
    return above


def merkle_proofs(rows: DataFrame, folder: str) -> DataFrame:
    """``rows(group, key, leaf, ...)`` with ``subroot``, ``root`` and ``path`` instead of the group.

    ``path`` lists, from the leaf to the root, the digests left and right of the row's node in its run.
    Intermediate tables go to ``folder``, which all executors must see.
    """
    nodes, trees = _numbered(rows, folder)
    rounds = _rounds(nodes, f"{folder}/trees-of-groups")
    subroots = rounds[-1].select("tree", F.col("root").alias("leaf"))
    count = trees.agg(F.count(F.lit(1))).first()[0]
    tops = subroots.select(F.lit(0).alias("tree"), F.lit(count).alias("size"), F.col("tree").cast("long").alias("n"), "leaf")
    upper = _rounds(tops, f"{folder}/tree-of-roots")
    start = upper[-1].select("tree", F.lit(0).alias("n"), F.expr("cast(array() as array<struct<left string, right string>>)").alias("path"))
    of_trees = _paths(upper, start)
    paths = _paths(rounds, of_trees.select(F.col("n").alias("tree"), F.lit(0).alias("n"), "path"))
    roots = broadcast_if_small(subroots.select(F.col("tree").alias("_tree"), F.col("leaf").alias("subroot")))
    root = upper[-1].select("root")
    return paths.join(roots, F.col("tree") == F.col("_tree")).crossJoin(F.broadcast(root)).drop("tree", "_tree", "n")
