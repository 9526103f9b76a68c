"""Near duplicates by SimHash, found with the generalised pigeonhole principle.

A text's fingerprint has 64 bits, each the majority over its word shingles' hashes. To
find all fingerprints within ``distance`` bits, the bits are put into parts. If the parts'
thresholds sum to distance - parts + 1, two such fingerprints must differ within the
threshold of some part, so only those that do are compared. Bits that are correlated go
into one part, which leaves the other parts selective, and thresholds are dealt out by
dynamic programming so that the estimated number of comparisons is least; -1 skips a part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.tables import apart, read_documents, row_id, stored, together

BITS = 64
#: Fingerprints of one part that are compared in one group; larger groups are split.
BLOCK = 1024


def fingerprint(text: bytes, width: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = np.frombuffer(b" ".join(words), np.uint8)
    gaps = np.flatnonzero(joined == 32)
    width = min(width, len(words))
    starts = np.concatenate(([0], gaps + 1))[: len(words) - width + 1].tolist()
    ends = np.concatenate((gaps, [len(joined)]))[width - 1 :].tolist()
    joined = joined.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, width: int = 3, text_column: str = "text") -> DataFrame:
    """The documents' other columns and their ``fingerprint``, a 64-bit number.

    Words are lower-cased (A-Z) runs of non-space characters. A text of fewer than
    ``width`` words is one shingle, and one without words, or NULL, has fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for at in range(0, batch.num_rows, 256):
                found += [fingerprint(text or b"", width) for text in batch.column(text_column).slice(at, 256).cast(pa.large_binary()).to_pylist()]
            names = [name for name in batch.schema.names if name != text_column]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(found, pa.int64())], [*names, "fingerprint"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in documents.dtypes if name != text_column)
    return documents.withColumn(text_column, F.col(text_column).cast("string")).mapInArrow(run, f"{schema}, fingerprint long")


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and for every two bits how many have both set.

    Each task sends one such table, whatever its number of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy())
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            n, both = n + len(bits), both + bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS + 1), pa.int32()), pa.array([n, *both.ravel().astype(np.int64)], pa.int64())], ["cell", "n"])

    cells = dict(prints.select("fingerprint").mapInArrow(run, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect())
    return cells.get(0, 0), np.array([cells.get(i + 1, 0) for i in range(BITS * BITS)], float).reshape(BITS, BITS)


def plan_parts(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The parts' bits and thresholds for which the fewest comparisons are expected."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs((both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread))
    differ = 2 * share * (1 - share)
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for parts in range(1, distance + 2):
        free, groups = set(range(BITS)), []
        for k in range(parts):
            group = [min(free)]
            free -= {group[0]}
            while len(group) < (BITS * (k + 1)) // parts - (BITS * k) // parts:
                nearest = max(free, key=lambda bit: (correlation[bit, group].mean(), -bit))
                group.append(nearest)
                free -= {nearest}
            groups.append(sorted(group))
        # costs[t + 1]: pairs expected within t bits of each other, and the keys that are looked up
        total = distance - parts + 1
        table: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            within = np.array([1.0])
            for bit in group:
                within = np.convolve(within, [1 - differ[bit], differ[bit]])
            lookups = {t: sum(comb(len(group), i) for i in range(t + 1)) for t in range(distance + 1)}
            # A lookup costs about as much as 20 comparisons, and planning one as 100,000.
            costs = {-1: 0.0} | {t: n * n / 2 * float(within[: t + 1].sum()) + (20.0 * n + 1e5) * keys for t, keys in lookups.items()}
            step: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, chosen) in table.items():
                for t, more in costs.items():
                    if cost + more < step.get(spent + t, (np.inf,))[0]:
                        step[spent + t] = (cost + more, [*chosen, t])
            table = step
        if total in table and table[total][0] < best[0]:
            best = (table[total][0], list(zip(groups, table[total][1])))
    return best[1]


def _near(keys: np.ndarray, prints: np.ndarray, flipped: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of fingerprints within ``distance`` in the same run of equal keys: enough
    links to connect all that are linked, not every pair."""
    root, froms, tos = np.arange(len(keys)), [], []
    ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)) if len(keys) else np.array([], int)
    room = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(keys))
    left, step = np.flatnonzero(room > 1), 1
    while len(left):
        right = left + step
        near = (np.bitwise_count(prints[left] ^ prints[right]) <= distance) & ~(flipped[left] & flipped[right])
        a, b = left[near], right[near]
        new = root[a] != root[b]
        a, b = a[new], b[new]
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
    return (np.concatenate(froms), np.concatenate(tos)) if froms else (np.array([], int), np.array([], int))


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits."""
    n, both = bit_counts(prints)
    probes = []
    for part, (bits, threshold) in enumerate(plan_parts(n, both, distance)):
        mask = sum(1 << bit for bit in bits)
        for flips in range(threshold + 1):
            probes += [(part, mask, sum(1 << bit for bit in chosen)) for chosen in combinations(bits, flips)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    probe = F.explode(F.array(*[F.struct(F.lit(p).alias("part"), F.lit(signed(m)).cast("long").alias("mask"), F.lit(signed(f)).cast("long").alias("flip")) for p, m, f in probes]))
    rows = prints.select("fingerprint", probe.alias("p")).select(
        "fingerprint", (F.col("p.flip") != 0).alias("flipped"), F.xxhash64("p.part", F.col("fingerprint").bitwiseAND(F.col("p.mask")).bitwiseXOR(F.col("p.flip"))).alias("key")
    )
    # Keys that two or more share; those of very many are split into blocks, and each two
    # blocks meet in a group of their own.
    shared = rows.groupBy("key").count().filter("count > 1").select("key", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint", "flipped"), F.col("blocks"))
    rows = rows.join(shared, "key").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "fingerprint", "flipped")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            if batch is not None:
                columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
                held = columns if held is None else [np.concatenate(pair) for pair in zip(held, columns)]
                whole = int(np.searchsorted(held[0], held[0][-1]))  # the last key may go on
            else:
                whole = 0 if held is None else len(held[0])
            if whole:
                a, b = _near(*(column[:whole] for column in held), distance)
                yield pa.RecordBatch.from_arrays([pa.array(held[1][a]), pa.array(held[1][b])], ["a", "b"])
                held = [column[whole:] for column in held]

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches that have rows, then None."""
    yield from (batch for batch in batches if batch.num_rows)
    yield None


def near_duplicates(documents: DataFrame, width: int = 3, distance: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns one row per input row: row (what tells rows apart), id, fingerprint, group (a
    number) and component_id, the least id of the group. Texts without words share fingerprint 0.
    Repeated rows are in one group; a group whose ids are all NULL has a NULL
    component_id. Other columns are ignored."""
    rows = documents.select(row_id(documents, id_column, text_column).alias("row"), F.col(text_column).alias("text"))
    prints = stored(fingerprints(rows, width), "fingerprints").withColumn("id", F.col("row.id"))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("least_id")), "distinct-fingerprints")
    roots = components(links(distinct, distance))
    linked = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = linked.withColumn("group", F.coalesce("root", "fingerprint"))
    least = linked.groupBy("group").agg(F.min("least_id").alias("component_id"))
    return prints.join(linked.join(least, "group").select("fingerprint", "group", "component_id"), "fingerprint")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and group, at 3-word shingles and up to 3 bits."""
    found = near_duplicates(read_documents(spark, tables_dir))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of every group of near duplicates, the document with the least id."""
    found = near_duplicates(docs)
    first = found.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "row"))["row"].alias("row")).select("row")
    rows = docs.select(row_id(docs).alias("row"), apart(docs).alias("doc"), "text")
    return together(docs, rows.join(first, "row", "left_semi").dropDuplicates(["row"]))
