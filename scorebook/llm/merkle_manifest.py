"""A manifest of a table: one root digest for all rows, and for each row a short proof that it belongs to it.

Rows are the leaves of hash trees, one for each group (a source, say). Every three neighbours become one node, level by
level, until one is left; the groups' roots become one root in the same way. Who holds the root can check a single row
with its proof, the digests of the nodes beside its path.

The trees are worked through by time-forward processing. Nodes are labelled so that children come before their parent,
and every finished node sends its digest to its parent's label through a priority queue. A second sweep goes backwards:
every node sends its own proof, with the digests of the siblings, to its children. Blocks of ``3 ** LEVELS`` neighbouring
leaves are whole subtrees, so only their roots leave a task; Spark's sorted shuffle takes these to the task of the next
block above, and on the way back the proofs of block roots to the blocks below. Tasks hold one block at a time, and the
number of passes grows with the logarithm of the largest group.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.inputs import stored
from scorebook.operators.numbering import grouped_running_sums

#: Neighbours that become one node, and levels of a tree within a block.
ARITY, LEVELS = 3, 7
BLOCK = ARITY**LEVELS


def row_digest(columns: Sequence[Column]) -> Column:
    """The digest of a row's values: each as its number of UTF-8 bytes, a colon and itself, or ``-`` for NULL."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _joined(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _levels(place: int, leaves: int) -> int:
    """Levels that a block with this first place combines: all of them, unless it is its tree's only block."""
    levels = 0
    while ARITY**levels < leaves:
        levels += 1
    return LEVELS if place >= BLOCK else levels


def forward(digests: Sequence[str], levels: int) -> dict[tuple[int, int], list[str]]:
    """The digests of the children of every node above the leaves, by the node's label (level, place)."""
    queue = [((1, place // ARITY), place, digest) for place, digest in enumerate(digests)] if levels else []
    children: dict[tuple[int, int], list[str]] = {}
    while queue:
        label = queue[0][0]
        children[label] = []
        while queue and queue[0][0] == label:
            children[label].append(heapq.heappop(queue)[2])
        level, place = label
        if level < levels:
            heapq.heappush(queue, ((level + 1, place // ARITY), place, _joined(children[label])))
    return children


def backward(children: dict[tuple[int, int], list[str]], levels: int, proof: str, turns: str) -> list[tuple[str, str]]:
    """The proof of every leaf, from the one of the topmost node: sibling digests, and for each level how many come before and after."""
    queue = [((-levels, 0), proof, turns)]
    leaves = []
    while queue:
        (level, place), proof, turns = heapq.heappop(queue)
        if not level:
            leaves.append((proof, turns))
            continue
        below = children[-level, -place]
        for k in range(len(below)):
            child = (level + 1, place * ARITY - k)
            heapq.heappush(queue, (child, "".join(below[:k] + below[k + 1:]) + proof, f"{k}{len(below) - 1 - k}{turns}"))
    return leaves[::-1]


def _collapse(block: pd.DataFrame) -> pd.DataFrame:
    """A block's root, at its place among the blocks of its tree."""
    block = block.sort_values("place")
    first = int(block["place"].iloc[0])
    levels = _levels(first, len(block))
    children = forward(block["digest"].tolist(), levels)
    digest = _joined(children[levels, 0]) if levels else block["digest"].iloc[0]
    return pd.DataFrame({"tree": block["tree"].iloc[:1].tolist(), "place": [first // BLOCK], "digest": [digest]})


def _deliver(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """A block's leaves with their proofs, continued by the proof of the block's root."""
    block = block.sort_values("place")
    levels = _levels(int(block["place"].iloc[0]), len(block))
    top = above.iloc[0]
    proofs = backward(forward(block["digest"].tolist(), levels), levels, top["proof"], top["turns"])
    return block.assign(subroot=top["subroot"], proof=[p for p, _ in proofs], turns=[t for _, t in proofs])


def _layers(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, the roots of their blocks, the roots of blocks of those, and so on until every tree has one node."""
    layers = [leaves]
    while len(layers) == 1 or (layers[-1].agg(F.max("place")).first()[0] or 0) > 0:
        blocks = layers[-1].select("tree", "place", "digest").groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
        layers.append(stored(blocks.applyInPandas(_collapse, "tree string, place bigint, digest string"), "manifest-blocks"))
    return layers


def _proofs(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their proofs. ``tops`` has ``tree, place, subroot, proof, turns`` of each tree's last node."""
    for layer in reversed(layers[:-1]):
        nodes = layer.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
        above = tops.select("tree", "place", "subroot", "proof", "turns").groupBy("tree", F.col("place").alias("block"))
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in layer.schema)
        tops = nodes.cogroup(above).applyInPandas(_deliver, f"{fields}, subroot string, proof string, turns string")
    return tops


def _placed(leaves: DataFrame, order: Sequence[str], label: str) -> DataFrame:
    """The leaves with their ``place`` in their ``tree``, from 0; a large tree is numbered by many tasks."""
    numbered = grouped_running_sums(leaves, ["tree"], [F.col(c) for c in order], {"place": F.lit(1)})
    return stored(numbered.withColumn("place", F.col("place").cast("bigint") - 1), label)


def manifest(rows: DataFrame, leaf: Column, tree: Column, order: Column, keep: dict[str, Column]) -> DataFrame:
    """The columns of ``keep`` with each row's ``leaf``, ``subroot``, ``root``, ``proof`` and ``turns``.

    ``leaf`` is the row's digest, ``tree`` its group and ``order`` its place there; rows at equal places follow the digest.
    Groups are ordered by their UTF-8 bytes, NULL first. ``proof`` is the digests of the siblings from the leaf up to the
    root, and ``turns`` has two digits for each level: how many siblings come before the node, and after. A repeated row is
    a leaf each time. Without rows there is no root and the result is empty.
    """
    named = {f"_kept_{k}": value.alias(f"_kept_{k}") for k, value in enumerate(keep.values())}
    # A prefix tells NULL from every text, and sorts it first.
    key = F.coalesce(F.concat(F.lit("1"), tree.cast("string")), F.lit("0"))
    leaves = rows.select(key.alias("tree"), order.alias("order"), leaf.alias("digest"), *named.values())
    trees = _layers(_placed(leaves, ["order", "digest"], "manifest-leaves"))
    groups = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    whole = _layers(_placed(groups, ["name"], "manifest-groups"))
    top = whole[-1].select("tree", "place", F.col("digest").alias("subroot"), F.lit("").alias("proof"), F.lit("").alias("turns"))
    subroots = _proofs(whole, top).select(F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("place"),
                                          F.col("digest").alias("subroot"), "proof", "turns")
    root = top.first()
    return _proofs(trees, subroots).select(
        *[F.col(hidden).alias(name) for hidden, name in zip(named, keep)], F.col("digest").alias("leaf"), "subroot",
        F.lit(root and root["subroot"]).cast("string").alias("root"), "proof", "turns")


def folded_root(leaf: Column, proof: Column, turns: Column) -> Column:
    """The root that a leaf's digest leads to with a proof; any other row than the manifest's leads elsewhere."""
    def fold(leaf: pd.Series, proof: pd.Series, turns: pd.Series) -> pd.Series:
        roots = []
        for digest, siblings, sides in zip(leaf, proof, turns):
            at = 0
            for before, after in zip(sides[::2], sides[1::2]):
                mid, end = at + 64 * int(before), at + 64 * (int(before) + int(after))
                digest, at = _joined((siblings[at:mid], digest, siblings[mid:end])), end
            roots.append(digest)
        return pd.Series(roots, dtype=object)
    return F.pandas_udf(fold, "string")(leaf, proof, turns)
