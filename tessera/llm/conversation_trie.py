"""A prefix trie of conversations: what they share from their first turn on.

Every distinct sequence of first turns is a node. A turn is known by a hash of its role and
text, and a conversation is laid out in rows of ``BLOCK`` turn-id columns. One ROLLUP over
these columns aggregates all prefixes together, grouping_id telling their lengths. A longer
conversation goes on in further rows, keyed by the node that the row before has ended at, so
the number of columns puts no limit on its length.

Of all conversations through a node, the one with the least id owns it. Owning a node means
owning all that follow on one's path, so two numbers per conversation (what it shares with
earlier owners, and whether it ends in a childless node) are enough to sum over subtrees in
the same ROLLUP.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored
from tessera.operators.skew import hot_keys, salted_join

#: Turn-id columns in a row.
BLOCK = 8
TURNS = [f"turn_{i}" for i in range(1, BLOCK + 1)]
#: Ids are written out in groups of at most 2 ** CHUNK_BITS before they are hashed in order.
CHUNK_BITS = 14

#: All prefixes that end within a row, with the aggregates of the conversations that have them.
PREFIXES_SQL = f"""
SELECT block, key, {", ".join(TURNS)}, {BLOCK} - bit_count(grouping_id()) AS used, {{measures}}
FROM {{rows}} GROUP BY block, key, ROLLUP ({", ".join(TURNS)})
"""


def gather_turns(turns: DataFrame, id_column: str = "conv_id", order_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: conv_id and ``turns``, an array of (role, text).

    Turns are ordered by ``order_column``, NULL first; those with the same place by role and
    text. Repeated rows stay, NULL roles and texts become empty."""
    turn = F.struct(F.col(order_column).alias("at"), F.coalesce(F.col(role_column).cast("string"), F.lit("")).alias("role"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    gathered = turns.groupBy(F.col(id_column).alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return gathered.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))


def _digest(*parts: Column) -> Column:
    """The first 128 bits of the parts' SHA-256."""
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def _rows(conversations: DataFrame) -> DataFrame:
    """(conv_id, length, total, block, key, turn_1, ...): each conversation's turn ids with
    their texts' bytes, ``BLOCK`` in a row. ``key`` is the node before the row and the bytes up to it."""
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    ids = F.transform("turns", lambda t: F.struct(_digest(F.octet_length(role(t)).cast("string").cast("binary"), F.lit(b":"), role(t).cast("binary"), text(t).cast("binary")).alias("id"), F.octet_length(text(t)).cast("long").alias("bytes")))
    known = conversations.filter("conv_id IS NOT NULL").select("conv_id", F.coalesce(ids, F.array().cast("array<struct<id:binary,bytes:bigint>>")).alias("ids"))
    known = known.groupBy("conv_id").agg(F.min("ids").alias("ids"))

    def following(keys: Column, block: Column) -> Column:
        last, turns = F.element_at(keys, -1), [F.get("ids", (block - 1) * BLOCK + i) for i in range(BLOCK)]
        return F.concat(keys, F.array(F.struct(_digest(last["id"], *[t["id"] for t in turns]).alias("id"), sum((t["bytes"] for t in turns), last["bytes"]).alias("bytes"))))

    root = F.array(F.struct(F.lit(bytes(16)).alias("id"), F.lit(0).cast("long").alias("bytes")))
    more = F.floor((F.size("ids") - 1) / BLOCK).cast("int")
    keys = F.aggregate(F.when(more > 0, F.sequence(F.lit(1), F.greatest(more, F.lit(1)))).otherwise(F.array().cast("array<int>")), root, following)
    total = F.aggregate("ids", F.lit(0).cast("long"), lambda n, t: n + t["bytes"])
    rows = known.select("conv_id", "ids", F.size("ids").alias("length"), total.alias("total"), F.posexplode(keys).alias("block", "key"))
    return rows.select("conv_id", "length", "total", "block", "key", *[F.get("ids", F.col("block") * BLOCK + i).alias(name) for i, name in enumerate(TURNS)])


def _prefixes(rows: DataFrame, measures: str) -> DataFrame:
    """The nodes of all rows: node, parent, depth, ``before`` (bytes of the turns up to the
    parent) and the measures."""
    found = rows.sparkSession.sql(PREFIXES_SQL.replace("{measures}", measures), rows=rows)
    # A row's start is the node that the row before ended at; a missing turn is no prefix.
    last = F.coalesce(*[F.when(F.col("used") == i + 1, F.col(name)) for i, name in enumerate(TURNS)])
    found = found.filter(last.isNotNull() | ((F.col("used") == 0) & (F.col("block") == 0)))

    def path(upto: Column) -> Column:
        turns = [F.when(upto > i, F.col(name)["id"]).otherwise(F.lit(b"")) for i, name in enumerate(TURNS)]
        return F.when(upto > 0, _digest(F.col("key")["id"], *turns)).otherwise(F.col("key")["id"])

    before = sum((F.when(F.col("used") > i + 1, F.col(name)["bytes"]).otherwise(0) for i, name in enumerate(TURNS)), F.col("key")["bytes"])
    names = [measure.rsplit(" ", 1)[1] for measure in measures.split(", ")]
    return found.select(
        path(F.col("used")).alias("node"), F.when(F.col("used") > 0, path(F.col("used") - 1)).alias("parent"),
        (F.col("block") * BLOCK + F.col("used")).cast("long").alias("depth"), before.alias("before"), *names,
    )


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts of ids, which arrive in order."""
    node, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for at, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if at != node:
                if node is not None:
                    nodes.append(node)
                    digests.append(digest.hexdigest())
                node, digest = at, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def _ends(rows: DataFrame) -> DataFrame:
    """(node, ends_sha256): the ids of the conversations that end at a node, in order.

    Ids are sorted and joined in groups of bounded size; only their texts are then read one
    after the other, as the hash demands."""
    last = rows.filter(F.col("length") <= (F.col("block") + 1) * BLOCK)
    node = F.when(F.col("length") > 0, _digest(F.col("key")["id"], *[F.coalesce(F.col(name)["id"], F.lit(b"")) for name in TURNS])).otherwise(F.col("key")["id"])
    chunks = last.groupBy(node.alias("node"), F.shiftright("conv_id", CHUNK_BITS).alias("chunk")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    chunks = chunks.select("node", "chunk", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    return chunks.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids").mapInArrow(_hash_members, "node binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The trie's nodes, from ``conversations`` (conv_id, an integer; turns, an array of role and text).

    Returns per node: conv_id (the least of the conversations that start with it), depth,
    parent_conv_id (that of its parent; NULL for the root, which has depth 0), n_convs,
    n_children, n_leaves (childless nodes in its subtree, itself included), saved_tokens (in
    its subtree, the bytes of each turn's text times the conversations that need not repeat
    it) and ends_sha256 (hash of the ids, in order and joined by commas, of the conversations
    that end there).

    A conversation without turns, or with NULL for them, belongs to the root only. NULL
    roles and texts count as empty. Conversations without an id are left out; of several
    with the same id the first in the order of their turns' hashes counts. No conversations,
    no nodes. Other columns are ignored."""
    rows = stored(_rows(conversations), "conversation-turns")
    owned = _prefixes(rows, "min(conv_id) AS conv_id, max(length) AS deepest").groupBy("conv_id")
    owned = owned.agg(F.min_by(F.struct("depth", "before"), "depth").alias("first"), F.max((F.col("deepest") == F.col("depth")).cast("long")).alias("leaf"))
    # What precedes a conversation's first own node was there before: shared bytes.
    owned = stored(owned.select("conv_id", "first.depth", F.col("first.before").alias("before"), "leaf"), "conversation-owners")
    facts = rows.join(owned.select("conv_id", "before", F.col("leaf")), "conv_id", "left")
    facts = facts.withColumn("shared", F.coalesce("before", "total")).withColumn("leaf", F.coalesce("leaf", F.lit(0))).drop("before")
    nodes = stored(_prefixes(facts, "min(conv_id) AS conv_id, count(*) AS n_convs, sum(shared) AS shared, sum(leaf) AS n_leaves"), "conversation-nodes")

    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    own = owned.select("conv_id", F.col("depth").alias("own_depth"), F.col("before").alias("own_before"))
    found = nodes.join(own, "conv_id").join(children, "node", "left").join(_ends(rows), "node", "left")
    # Only the first node that a conversation owns has a parent that another one owns.
    tops = stored(nodes.join(own, "conv_id").filter("depth = own_depth AND parent IS NOT NULL").select("conv_id", F.col("parent").alias("node")), "conversation-branches")
    parents = salted_join(tops, nodes.select("node", F.col("conv_id").alias("parent_conv_id")), "node", hot_keys(tops, "node"), 64, ["conv_id"])
    found = found.join(parents.select("conv_id", "parent_conv_id"), "conv_id", "left")
    return found.select(
        "conv_id", "depth",
        F.when(F.col("depth") > F.col("own_depth"), F.col("conv_id")).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
        (F.col("shared") - F.col("own_before") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
