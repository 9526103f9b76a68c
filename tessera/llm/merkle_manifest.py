"""A Merkle manifest of a dataset, and proofs that records belong to it.

Every record is a leaf of its source's tree, in the order of ids, and the sources' roots are
the leaves of one last tree. A node is the hash of up to ``ARITY`` consecutive ones below it.

Trees are built and proved in blocks of consecutive leaves. For its proofs, a block works out
which nodes it lacks: the siblings on the way up that it cannot derive from its own leaves
(an octopus multiproof). These few coordinates are fetched in one join, the nodes that its
leaves share are computed once, and each record's own proof is read off them.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.tables import stored

ARITY = 3
#: Levels that are computed in one block; it has up to ARITY ** DEPTH leaves.
DEPTH = 8
BLOCK = ARITY**DEPTH
#: The tree over the sources' roots. A source's tree is named "+" and the source, or "".
TOP = "-"


def record_hash(*values: Column) -> Column:
    """SHA-256 of the values in order, each as its length in bytes, a colon and its text; NULL is ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)) for text in texts]), 256)


def tree_name(source: Column) -> Column:
    """Names sort like the sources: NULL first, the rest by their bytes."""
    return F.when(source.isNull(), F.lit("")).otherwise(F.concat(F.lit("+"), source.cast("string")))


def join_hashes(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``position``, their place in their ``tree`` in the given order, and ``size``, its leaves.

    Rows are sorted in ranges over the whole table, so a tree of any size is spread out."""
    ranges = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = stored(ranges.select("*", F.monotonically_increasing_id().alias("row")), "manifest-ranges").withColumn("part", F.shiftright("row", 33))
    parts = ranges.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (F.col("first") - before).alias("shift"), F.sum("n").over(tree).alias("size"))
    found = ranges.join(parts, ["tree", "part"]).withColumn("position", F.col("row") - F.col("shift"))
    return stored(found.drop("row", "part", "shift"), "manifest-leaves")


def _fold(block: pd.DataFrame) -> pd.DataFrame:
    """The nodes over one block's nodes, up to the block's own top."""
    tree, level, size = block["tree"].iloc[0], int(block["level"].iloc[0]), int(block["size"].iloc[0])
    block = block.sort_values("position")
    first, nodes, out = int(block["position"].iloc[0]), block["hash"].tolist(), []
    for up in range(1, DEPTH + 1):
        if size == 1:
            break
        nodes = [join_hashes(nodes[i : i + ARITY]) for i in range(0, len(nodes), ARITY)]
        first, size = first // ARITY, -(-size // ARITY)
        out += [(tree, level + up, first + i, size, node) for i, node in enumerate(nodes)]
    return pd.DataFrame(out, columns=["tree", "level", "position", "size", "hash"])


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes (tree, level, position, size, hash) of the trees over numbered ``leaves``,
    these being level 0; size is the number of nodes on that level."""
    nodes = leaves.select("tree", F.lit(0).alias("level"), "position", "size", "hash")
    all_nodes, largest, level = nodes, leaves.agg(F.max("size")).first()[0] or 0, 0
    while largest > 1:
        folded = nodes.filter("size > 1").groupBy("tree", (F.col("position") / BLOCK).cast("long")).applyInPandas(_fold, nodes.schema)
        folded, level, largest = stored(folded, "manifest-nodes"), level + DEPTH, -(-largest // BLOCK)
        all_nodes, nodes = all_nodes.union(folded), folded.filter(F.col("level") == level)
    return all_nodes


def missing_nodes(positions: Iterable[int], size: int) -> list[tuple[int, int]]:
    """The fewest nodes (level, position) that must be known besides the leaves at
    ``positions`` to compute the root of a tree of ``size`` leaves."""
    known, level, missing = set(positions), 0, []
    while size > 1:
        above = {i // ARITY for i in known}
        missing += [(level, i) for up in sorted(above) for i in range(up * ARITY, min((up + 1) * ARITY, size)) if i not in known]
        known, size, level = above, -(-size // ARITY), level + 1
    return missing


def _missing(block: pd.DataFrame) -> pd.DataFrame:
    found = missing_nodes(block["position"].tolist(), int(block["size"].iloc[0]))
    # The first row stands for the tree's root, which is compared with what comes out.
    return pd.DataFrame([(block["tree"].iloc[0], block["block"].iloc[0], level, i) for level, i in [(-1, 0), *found]], columns=["tree", "block", "level", "position"])


def _expand(block: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
    """Each leaf's siblings, level by level, as the texts before and after it."""
    size = int(block["size"].iloc[0])
    known: dict[tuple[int, int], str] = dict(zip(zip(fetched["level"], fetched["position"]), fetched["hash"]))
    here = block["position"].tolist()
    known |= zip(((0, i) for i in here), block["hash"])
    around, level = {}, 0
    places = sorted(set(here))
    while size > 1:
        above = []
        for i in places:
            up = i // ARITY
            run = [known[level, k] for k in range(up * ARITY, min((up + 1) * ARITY, size))]
            around[level, i] = ("".join(run[: i % ARITY]), "".join(run[i % ARITY + 1 :]))
            if not above or above[-1] != up:
                above.append(up)
                known[level + 1, up] = join_hashes(run)
        places, size, level = above, -(-size // ARITY), level + 1
    before, after = [], []
    for i in here:
        path = []
        for up in range(level):
            path.append(around[up, i])
            i //= ARITY
        before.append([a for a, _ in path])
        after.append([b for _, b in path])
    return block.drop(columns=["hash", "position", "size", "block"]).assign(before=before, after=after, tree_root=known[-1, 0])


def siblings(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """The proofs of numbered ``leaves``, which may be some of a tree's or all: their other
    columns, ``before`` and ``after`` (the texts of hashes to put around the leaf's on each
    level) and ``tree_root``."""
    leaves = leaves.withColumn("block", (F.col("position") / BLOCK).cast("long"))
    lacking = leaves.select("tree", "block", "position", "size").groupBy("tree", "block").applyInPandas(_missing, "tree string, block long, level int, position long")
    lacking = stored(lacking, "manifest-missing")
    # A root is the one node on its level.
    roots = nodes.filter("size = 1").select("tree", F.lit(-1).alias("level"), F.lit(0).cast("long").alias("position"), "hash")
    fetched = stored(lacking.join(nodes.select("tree", "level", "position", "hash").union(roots), ["tree", "level", "position"]), "manifest-fetched")
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in leaves.dtypes if name not in ("hash", "position", "size", "block"))
    return leaves.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInPandas(_expand, f"{kinds}, before array<string>, after array<string>, tree_root string")


@F.pandas_udf(T.StructType().add("proof", "string").add("folded", "string"))
def _folded(claimed: pd.Series, before: pd.Series, after: pd.Series, top_before: pd.Series, top_after: pd.Series) -> pd.DataFrame:
    proofs, roots = [], []
    for node, *sides in zip(claimed, before, after, top_before, top_after):
        pairs = [*zip(sides[0], sides[1]), *zip(sides[2], sides[3])]
        proofs.append(join_hashes(text for pair in pairs for text in pair))
        for left, right in pairs:
            node = join_hashes((left, node, right))
        roots.append(node)
    return pd.DataFrame({"proof": proofs, "folded": roots})


def prove(records: DataFrame) -> DataFrame:
    """Build the manifest of ``records`` and check what is now claimed of each against it.

    ``records`` has id, source, leaf (the record's hash when the manifest was made) and
    claimed (its hash now), both of ``record_hash``. Returns per record: id, leaf, subroot
    (its source's root), root, proof_sha256 (hash of all its siblings, from its own level to
    the root's), folded_root (what the claimed hash and the siblings amount to) and verified.

    In a source, records are ordered by id, NULL first, then by hash; repeated records are
    leaves of their own. NULL is a source like any other. No records, no rows. Other columns
    are ignored."""
    leaves = records.select(tree_name(records["source"]).alias("tree"), "id", F.col("leaf").alias("hash"), "claimed")
    leaves = numbered(stored(leaves, "manifest-records"), ["id", "hash"])
    nodes = tree_nodes(leaves)
    roots = nodes.filter("size = 1").select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "hash")
    tops = numbered(roots, ["name"])
    top_nodes = tree_nodes(tops)
    paths = siblings(tops, top_nodes).select(F.col("name").alias("tree"), F.col("before").alias("top_before"), F.col("after").alias("top_after"), F.col("tree_root").alias("root"))
    found = siblings(leaves.withColumn("leaf", F.col("hash")), nodes)
    # Sources are joined to stored rows, so a source of very many records is split.
    found = stored(found, "manifest-proofs").join(stored(paths, "manifest-sources"), "tree")
    found = found.withColumn("now", _folded("claimed", "before", "after", "top_before", "top_after"))
    return found.select("id", "leaf", F.col("tree_root").alias("subroot"), "root", F.col("now.proof").alias("proof_sha256"), F.col("now.folded").alias("folded_root"), (F.col("now.folded") == F.col("root")).alias("verified"))
