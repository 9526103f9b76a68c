"""Near duplicates by a set similarity join over chosen paths of minwise tokens.

A text is the set of its word shingles. For each of ``TREES`` independent trees it starts in
the node of its minwise shingle. Small nodes are compared exhaustively; in a large one every
text branches by ``BRANCHES`` more minwise tokens, which the node chooses for all of its texts,
so similar texts meet again and others part. A node that keeps most of its parent's texts is
full of texts that are alike. More tokens would not part them, so they are compared in blocks,
with some of them, the hubs, in every block to connect the rest.

Within nodes, short sketches tell which texts may be similar enough. What they connect is a
rough group. Trees, hubs and sketches can each miss a pair, so texts of different rough groups
are looked up once more, without chance: in any order of all shingles, two sets that are similar
enough share one among the first few of each. Rare shingles come first, so few texts meet that
way. Many of these share a passage only. Parity marks, a bit or two for each shingle, tell in how
many shingles two sets differ at least, so most of them part before their texts are fetched.
Within the rough groups and among the texts that are left, the whole shingle sets decide. Equal
sets are compared as one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.tables import read_documents, row_id, stored
from tessera.llm.text import Words, blocks, hashes_of_runs, mixed

TREES, BRANCHES = 8, 2
#: Larger nodes are branched, as long as that parts their texts.
NODE = 256
#: Texts of a dense node that are compared with all others there.
HUBS = 32
#: Bytes of a sketch, each of one minwise shingle.
SKETCH = 256
#: Texts that are compared in one group at most, and shingles of their sets.
BLOCK, BLOCK_SHINGLES = 1024, 2_000_000
#: Texts, about, in which shingles are counted to order them, and how many common ones are told apart.
COUNTED, COMMON = 8192, 1 << 16
#: Bits of a set's parity mark, at least and at most. Marks of larger sets part fewer of them.
MARK_BITS = 64, 1 << 16

_FACTORS = np.random.default_rng(12).integers(1, 1 << 63, TREES + SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def rare_first(values: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Other names for shingles, by which the ``common`` ones (in order, with levels) come last, by level."""
    known, levels = common
    names = values >> np.uint64(1)
    if len(known):
        maybe = np.zeros(1 << 20, bool)
        maybe[known >> np.uint64(44)] = True
        some = np.flatnonzero(maybe[values >> np.uint64(44)])
        at = np.minimum(np.searchsorted(known, values[some]), len(known) - 1)
        same = known[at] == values[some]
        at, some = at[same], some[same]
        names[some] = (levels[at] + np.uint64(128)) << np.uint64(56) | values[some] & np.uint64((1 << 56) - 1)
    return names


class ShingleSets:
    """The sets of some texts' shingles: text ``i`` has ``values[first[i]:first[i + 1]]``, in order,
    with ``common`` shingles last."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, width: int, common: tuple[np.ndarray, np.ndarray] | None = None):
        words = Words(np.where((data >= 65) & (data <= 90), data | 32, data).astype(np.uint8), offsets)
        hashes, texts, counts = words.hashes(), words.texts(), np.diff(words.first)
        start = words.room() >= width
        found, of = [hashes_of_runs(hashes, width)[start]], [texts[start]]
        for n in range(1, width):  # a short text is one shingle
            short = words.first[:-1][counts == n]
            found.append(hashes_of_runs(hashes, n)[short])
            of.append(np.flatnonzero(counts == n))
        values, texts = np.concatenate(found), np.concatenate(of)
        values = rare_first(values, common) if common else values
        order = np.lexsort((values, texts))
        values, texts = values[order], texts[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (texts[1:] != texts[:-1])
        self.values, self.texts = values[new], texts[new]
        self.first = np.searchsorted(self.texts, np.arange(len(offsets)))

    def minwise(self) -> tuple[np.ndarray, np.ndarray]:
        """For each text with a shingle: a token for each tree, and the sketch."""
        starts = self.first[:-1][np.diff(self.first) > 0]
        least = np.empty((len(starts), len(_FACTORS)), np.uint64)
        for i, factor in enumerate(_FACTORS):
            least[:, i] = np.minimum.reduceat(self.values * factor, starts) if len(starts) else 0
        least = mixed(least)
        return least[:, :TREES], least[:, TREES:].astype(np.uint8)

    def parities(self) -> list[bytes]:
        """For each text a bit for every remainder of shingles: whether an odd number of them leave it."""
        sizes = np.clip(np.diff(self.first), *MARK_BITS)
        bits = 1 << np.ceil(np.log2(sizes)).astype(np.int64)
        ends = np.cumsum(bits)
        at = (ends - bits)[self.texts] + (self.values & (bits - 1).astype(np.uint64)[self.texts]).astype(np.int64)
        marks = np.packbits((np.bincount(at, minlength=bits.sum()) & 1).astype(bool)).tobytes()
        return [marks[end - size : end] for end, size in zip((ends // 8).tolist(), (bits // 8).tolist())]


def common_shingles(rows: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles of about COUNTED texts, in order, and levels that grow with their number.

    They only decide which shingles texts are looked up by, never which links are found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array(ShingleSets(data, offsets, width).values.view(np.int64))], ["shingle"])

    some = rows.filter(F.pmod(F.xxhash64("row"), F.lit(rows.count() // COUNTED + 1)) == 0).select("text")
    counts = some.mapInArrow(run, "shingle long").groupBy("shingle").count().filter("count > 2")
    level = F.floor(F.log2("count")).cast("long").alias("level")
    found = counts.orderBy(F.desc("count")).limit(COMMON).select("shingle", level).toArrow()
    known, levels = (found.column(name).to_numpy().view(np.uint64) for name in ("shingle", "level"))
    order = np.argsort(known)
    return known[order], levels[order]


def sketches(documents: DataFrame, width: int, percent: int, common: tuple[np.ndarray, np.ndarray], text_column: str = "text") -> DataFrame:
    """(row, shingles, n_shingles, tokens, sketch, parity, rare) of every document. ``shingles`` names the set;
    it is NULL, like the columns after n_shingles, for a text without words. ``rare`` are the set's first
    shingles, as many as must hold one of any set that is similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column("text")):
                sets = ShingleSets(data, offsets, width, common)
                sizes, (tokens, marks) = np.diff(sets.first), sets.minwise()
                names, token_lists, texts, odd, rare = ([None] * (end - row) for _ in range(5))
                parities = sets.parities()
                ends = sets.first[:-1] + sizes + 1 + -percent * sizes // 100
                for k, i in enumerate(np.flatnonzero(sizes).tolist()):
                    names[i] = hashlib.blake2b(sets.values[sets.first[i] : sets.first[i + 1]].tobytes(), digest_size=16).digest()
                    token_lists[i], texts[i], odd[i] = tokens[k].view(np.int64), marks[k].tobytes(), parities[i]
                    rare[i] = sets.values[sets.first[i] : min(ends[i], sets.first[i + 1])].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(row, end - row), pa.array(names, pa.binary()), pa.array(sizes.astype(np.int64)), pa.array(token_lists, pa.list_(pa.int64())), pa.array(texts, pa.binary()), pa.array(odd, pa.binary()), pa.array(rare, pa.list_(pa.int64()))],
                    ["row", "shingles", "n_shingles", "tokens", "sketch", "parity", "rare"],
                )

    kind = documents.schema["row"].dataType.simpleString()
    return documents.select("row", F.col(text_column).cast("string").alias("text")).mapInArrow(run, f"row {kind}, shingles binary, n_shingles long, tokens array<long>, sketch binary, parity binary, rare array<long>")


def _spanning(keys: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Among neighbours with equal keys, links that connect all that are near each other
    in steps, not every pair, and for each place the first one connected with it. Those
    already connected are not compared."""
    root, froms, tos = np.arange(len(keys)), [np.array([], int)], [np.array([], int)]
    ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)) if len(keys) else np.array([], int)
    room = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(keys))
    left, step = np.flatnonzero(room > 1), 1
    while len(left):
        apart = left[root[left] != root[left + step]]
        a = apart[near(apart, apart + step)]
        b = a + step
        froms.append(a)
        tos.append(b)
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root = root[root]
            open_ = root[a] != root[b]
            a, b = a[open_], b[open_]
        step += 1
        left = left[room[left] > step]
    return np.concatenate(froms), np.concatenate(tos), root


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole groups, from batches sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("key").to_numpy()
        start = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
        if held and (start or held[-1].column("key")[-1].as_py() != keys[0]):
            cut = start if start else 0
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        elif start:
            yield pa.Table.from_batches([batch.slice(0, start)])
            held = [batch.slice(start)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _in_blocks(rows: DataFrame, blocks: str) -> DataFrame:
    """Rows of groups that are too large are dealt into blocks; each two blocks meet in a
    group of their own. Adds the final ``key``."""
    own = F.pmod(F.xxhash64("shingles"), F.col(blocks))
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)))
    rows = rows.withColumn("key", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))).drop("own", "other", blocks)
    return rows.repartition("key").sortWithinPartitions("key")


def rough_links(sets: DataFrame, least_matches: int) -> DataFrame:
    """Links (a, b) between names of ``sets`` that connect all whose sketches agree in so
    many places, for those that meet in a node of a tree."""
    token = F.posexplode("tokens").alias("tree", "token")
    nodes = sets.select("shingles", token).select(F.xxhash64("tree", "token").alias("key"), "shingles", F.lit(1 << 62).alias("parent"))
    parts = []
    while True:
        sizes = stored(nodes.groupBy("key", "parent").count().filter("count > 1"), "minhash-nodes")
        met = stored(nodes.join(sizes, ["key", "parent"]).join(sets.select("shingles", "sketch").hint("merge"), "shingles"), "minhash-members")
        # Each level at least halves a node, or is its last.
        done = (F.col("count") <= NODE) | (2 * F.col("count") > F.col("parent"))
        parts.append(met.filter(done))
        large = met.filter(~done)
        if large.isEmpty():
            break
        # The node's own key chooses the tokens by which all of its texts branch.
        places = [F.pmod(F.xxhash64("key", F.lit(i)), F.lit(SKETCH)) for i in range(BRANCHES)]
        keys = [F.xxhash64("key", place, F.substring("sketch", place.cast("int") + 1, F.lit(1))) for place in places]
        nodes = large.select(F.explode(F.array_distinct(F.array(*keys))).alias("key"), "shingles", F.col("count").alias("parent"))
    met = parts[0]
    for part in parts[1:]:
        met = met.union(part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            names = group.column("shingles").combine_chunks()
            marks = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)

            def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                found = np.zeros(len(a), bool)
                for at in range(0, len(a), 1 << 14):
                    part = slice(at, at + (1 << 14))
                    found[part] = np.count_nonzero(marks[a[part]] == marks[b[part]], axis=1) >= least_matches
                return found

            a, b, _ = _spanning(group.column("key").to_numpy(), near)
            yield pa.RecordBatch.from_arrays([names.take(pa.array(a)), names.take(pa.array(b))], ["a", "b"])

    mixed_up, blocks_ = F.xxhash64("key", "shingles"), F.ceil(F.col("count") / BLOCK)
    hub = (blocks_ > 1) & (F.pmod(mixed_up, F.col("count")) < HUBS)
    block = F.explode(F.when(hub, F.sequence(F.lit(0).cast("long"), blocks_ - 1)).otherwise(F.array(F.pmod(F.shiftright(mixed_up, 20), blocks_))))
    met = met.select("key", "shingles", "sketch", block.alias("block")).select(F.xxhash64("key", "block").alias("key"), "shingles", "sketch")
    return met.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a binary, b binary")


def least_differences(parities: pa.Array) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """For pairs of places in ``parities``, the number of shingles at least that only one of the two sets has."""
    widths, folded, wider = pc.binary_length(parities).to_numpy(), {}, np.empty((0, 0), np.uint64)
    for width in np.unique(widths)[::-1].tolist():
        own = widths[widths >= width] == width
        marks = np.empty((len(own), width // 8), np.uint64)
        marks[own] = np.frombuffer(b"".join(parities.filter(pa.array(widths == width)).to_pylist()), np.uint64).reshape(-1, width // 8)
        if len(wider):  # halves of a mark, put together, are the mark of half the width
            marks[~own] = np.bitwise_xor.reduce(wider.reshape(len(wider), -1, width // 8), axis=1)
        folded[width], wider = (np.cumsum(widths >= width) - 1, marks), marks

    def least(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found, common = np.zeros(len(a), np.int64), np.minimum(widths[a], widths[b])
        for width in np.unique(common).tolist():
            (place, marks), pairs = folded[width], np.flatnonzero(common == width)
            step = max(1, (1 << 22) // width)
            for at in range(0, len(pairs), step):
                part = pairs[at : at + step]
                found[part] = np.bitwise_count(marks[place[a[part]]] ^ marks[place[b[part]]]).sum(axis=1)
        return found

    return least


def _connected(group: pa.Table, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> pa.RecordBatch:
    """Smaller groups (key, shingles) of what is connected by ``near`` within the keys of ``group``."""
    first = _spanning(group.column("key").to_numpy(), near)[2]
    names = group.column("shingles").combine_chunks()
    # Texts often meet at many shingles; a group is named by its sets, so that it is compared once.
    keys = np.zeros(len(first), np.uint64)
    np.bitwise_xor.at(keys, first, np.frombuffer(b"".join(names.to_pylist()), np.uint64)[::2])
    several = np.flatnonzero(np.bincount(first, minlength=len(first))[first] > 1)
    return pa.RecordBatch.from_arrays([pa.array(keys[first[several]].view(np.int64)), names.take(pa.array(several))], ["key", "shingles"])


def unmet_groups(found: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Groups (key, shingles) that hold every similar pair of sets with different roots in ``members``
    (shingles, n, root). ``found`` (shingles, rare) has the first shingles of each set."""
    same = Window.partitionBy("key")
    places = found.filter("shingles IS NOT NULL").select(F.xxhash64("shingles").alias("set"), F.posexplode("rare").alias("place", "key"))
    shared = places.select("*", F.min("set").over(same).alias("least"), F.max("set").over(same).alias("most")).filter("least <> most")
    shared = shared.select("key", "set", "place").distinct()
    sets = members.select(F.xxhash64("shingles").alias("set"), "shingles", "n", F.coalesce("root", "shingles").alias("root"))
    met = shared.join(sets.hint("merge"), "set").select("key", "shingles", "place", "n", "root")
    met = met.select("*", F.min("root").over(same).alias("least"), F.max("root").over(same).alias("most"), F.ceil(F.count("*").over(same) / BLOCK).alias("blocks"))
    met = stored(met.filter("least <> most").drop("least", "most"), "minhash-unmet")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            roots = group.column("root").combine_chunks().dictionary_encode().indices.to_numpy()
            sizes = group.column("n").to_numpy()
            left = sizes - group.column("place").to_numpy()

            def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                # At the first shingle that two sets share, what is left of each bounds what they share.
                return (roots[a] != roots[b]) & ((100 + percent) * np.minimum(left[a], left[b]) >= percent * (sizes[a] + sizes[b]))

            yield _connected(group, near)

    return _in_blocks(met, "blocks").mapInArrow(run, "key long, shingles binary").distinct()


def parted_groups(groups: DataFrame, percent: int) -> DataFrame:
    """What is left of ``groups`` (key, shingles, n, root, parity) without the sets that differ in too
    many shingles from all others there. Pairs with one root are not looked at."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            roots = group.column("root").combine_chunks().dictionary_encode().indices.to_numpy()
            sizes, least = group.column("n").to_numpy(), least_differences(group.column("parity").combine_chunks())

            def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                most = (100 - percent) * (sizes[a] + sizes[b])
                found = (roots[a] != roots[b]) & ((100 + percent) * np.abs(sizes[a] - sizes[b]) <= most)
                found[found] = (100 + percent) * least(a[found], b[found]) <= most[found]
                return found

            yield _connected(group, near)

    return groups.repartition("key").sortWithinPartitions("key").mapInArrow(run, "key long, shingles binary").distinct()


def similar_pairs(sets: ShingleSets, percent: int) -> tuple[list[int], list[int]]:
    """Links that connect all texts whose sets' intersection is ``percent`` of their union or more."""
    n, sizes = len(sets.first) - 1, np.diff(sets.first)
    order = np.argsort(sets.values, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = sets.values[order][1:] != sets.values[order][:-1]
    starts = np.flatnonzero(new)
    run = np.empty(len(order), np.int64)  # for each shingle of a text, its place among the distinct ones
    run[order] = np.cumsum(new) - 1
    lengths, holders = np.diff(starts, append=len(order)), sets.texts[order]
    root, froms, tos = np.arange(n), [], []
    for i in range(n):
        if (root[i:] == root[i]).all():
            continue
        runs = run[sets.first[i] : sets.first[i + 1]]
        many = lengths[runs]
        at = np.repeat(starts[runs] - np.cumsum(many) + many, many) + np.arange(many.sum())
        shared = np.bincount(holders[at], minlength=n)[i + 1 :]
        for j in (np.flatnonzero((shared > 0) & (100 * shared >= percent * (sizes[i] + sizes[i + 1 :] - shared))) + i + 1).tolist():
            if root[j] != root[i]:
                froms.append(i)
                tos.append(j)
                root[root == root[j]] = root[i]
    return froms, tos


def exact_links(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) within the groups ``key`` of ``texts`` (key, shingles, text, blocks) by their whole sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            keys = table.column("key").to_numpy()
            edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            froms, tos = [], []
            for start, end in zip(edges, edges[1:]):
                if end - start > 1:
                    text = table.column("text").slice(start, end - start).combine_chunks().cast(pa.large_binary())
                    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
                    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
                    a, b = similar_pairs(ShingleSets(data, offsets - offsets[0], width), percent)
                    froms += [start + i for i in a]
                    tos += [start + i for i in b]
            names = table.column("shingles").combine_chunks()
            yield pa.RecordBatch.from_arrays([names.take(pa.array(froms, pa.int64())), names.take(pa.array(tos, pa.int64()))], ["a", "b"])

    return _in_blocks(texts, "blocks").mapInArrow(run, "a binary, b binary")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents linked by steps of shingle sets whose intersection is at least
    ``percent`` of their union.

    Words are lower-cased (A-Z) runs of non-space characters. A text of fewer than ``width``
    words is one shingle; one without words, or NULL, is linked with nothing. Returns one row
    per input row: id, n_shingles (distinct ones) and component_id, the least id of the group.
    Repeated rows are in one group; a group whose ids are all NULL has a NULL component_id.
    No documents, no rows. Other columns are ignored."""
    rows = documents.select(row_id(documents, id_column, text_column).alias("row"), F.col(text_column).cast("string").alias("text"))
    found = stored(sketches(rows, width, percent, common_shingles(rows, width)), "minhash-sketches")
    sets = stored(found.filter("shingles IS NOT NULL").select("shingles", "tokens", "sketch", "parity").dropDuplicates(["shingles"]), "minhash-sets")
    share = percent / 100
    least_matches = int(SKETCH * share - 4.5 * np.sqrt(SKETCH * share * (1 - share)))
    rough = components(rough_links(sets, least_matches))

    # One text of each set.
    members = found.filter("shingles IS NOT NULL").groupBy("shingles").agg(F.min("row").alias("row"), F.min("n_shingles").alias("n"), F.min("row.id").alias("least_id"))
    members = stored(members.join(rough.withColumnRenamed("node", "shingles"), "shingles", "left"), "minhash-groups")
    groups = members.filter("root IS NOT NULL").select(F.xxhash64("root").alias("key"), "shingles", "row", "n")
    marked = members.select("shingles", "n", F.coalesce("root", "shingles").alias("root")).join(sets.select("shingles", "parity").hint("merge"), "shingles")
    unmet = parted_groups(unmet_groups(found, members, percent).join(marked.hint("merge"), "shingles"), percent)
    unmet = unmet.join(members.hint("merge"), "shingles").select("key", "shingles", "row", "n")
    groups = stored(groups.union(unmet), "minhash-compared")
    sizes = groups.groupBy("key").agg(F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n") / BLOCK_SHINGLES)).alias("blocks"))
    chosen = stored(groups.join(stored(sizes, "minhash-group-sizes"), "key").select("row", "shingles", "key", "blocks"), "minhash-chosen")
    # Near copies grow with the corpus, so they are not sent to every task.
    linked = components(exact_links(rows.join(chosen.hint("merge"), "row").select("key", "shingles", "text", "blocks"), width, percent))

    classes = members.select("shingles", "least_id").join(linked.withColumnRenamed("node", "shingles"), "shingles", "left")
    classes = classes.withColumn("root", F.coalesce("root", "shingles"))
    least = classes.groupBy("root").agg(F.min("least_id").alias("component_id"))
    classes = stored(classes.join(least, "root").select("shingles", "component_id"), "minhash-classes")
    found = found.select(F.col("row.id").alias("id"), "n_shingles", "shingles").join(classes, "shingles", "left")
    return found.select("id", "n_shingles", F.when(F.col("shingles").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group by 4-word shingles, and whether it is the one to keep."""
    found = near_duplicates(read_documents(spark, tables_dir), width=4)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
