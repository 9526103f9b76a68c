"""Best-fit packing of tokenised documents into sequences of a fixed length.

Best-fit decreasing puts each piece, longest first, into the fullest sequence that still
has room for it. Which sequence a piece gets depends on lengths alone, so the corpus is
first reduced to how many pieces have each length: a table no longer than a sequence.
The packing is worked out on those counts, moving runs of equal pieces into runs of
equally full sequences, and gives exactly what piece-by-piece best fit gives. Every
piece then finds its own place from its number among the pieces of its length.
"""

from __future__ import annotations

import functools
import os
import sys
import unicodedata
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.tables import read_documents, stored
from tessera.llm.text import byte_letters

#: Chunks of text that a Python worker remembers the ids of before it starts anew.
REMEMBERED = 400_000


class Ids(dict):
    """Maps a chunk of text without white space to its ids, as little-endian 32-bit numbers.

    For vocabularies that drop white space, whose tokens never reach across it."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Words skip the normaliser and the splitter, which must be those of such vocabularies.
        if self.tokenizer.encode("a b", add_special_tokens=False).ids != self.tokenizer.encode("a \n b", add_special_tokens=False).ids:
            raise ValueError("the vocabulary must drop white space")

        self.model = self.tokenizer.model
        self.letters = byte_letters()

    def __missing__(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        word = text.rstrip(".,")
        simple = word.isalpha() and word.lower().isalpha() and (word.isascii() or unicodedata.is_normalized("NFC", word) and "Σ" not in word)
        if simple and word != text:  # a word and the marks after it are apart
            ids = self[word.encode()] + self[text[len(word) :].encode()]
        elif simple:
            ids = _packed([token.id for token in self.model.tokenize("".join([self.letters[b] for b in word.lower().encode()]))])
        else:
            ids = _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[chunk] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes() if sys.byteorder == "little" else np.array(ids, "<u4").tobytes()


@functools.cache
def ids_of(path: str) -> Ids:
    """A Python worker's table of ids, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Ids(path)


def cut(documents: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenised pieces (id, piece, start, length, ids_crc32, ids), in document order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end = ids_of(vocabulary), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                rows, piece, start, ids = [], [], [], []
                for row, text in enumerate(part.column(1).cast(pa.large_binary()).to_pylist()):
                    found = table.of(text or b"") + end
                    for k, first in enumerate(range(0, len(found), 4 * capacity)):
                        rows.append(row)
                        piece.append(k)
                        start.append(k * capacity)
                        ids.append(found[first : first + 4 * capacity])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["id", "piece", "start", "length", "ids_crc32", "ids"],
                )

    kind = documents.schema["id"].dataType.simpleString()
    return documents.select("id", "text").mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long, ids binary")


class Capacities:
    """A segment tree over the room that is left, 0 to ``capacity``: which amounts some
    open sequence has. Finding the tightest one that fits takes logarithmic time."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.size)

    def set(self, room: int, value: bool) -> None:
        at = room + self.size
        self.any[at] = value
        while at > 1:
            at //= 2
            self.any[at] = self.any[2 * at] or self.any[2 * at + 1]

    def tightest(self, length: int) -> int | None:
        """The least room of ``length`` or more."""
        at = length + self.size
        while not self.any[at]:
            while at & 1:
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.any[2 * at] else 2 * at + 1
        return at - self.size


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over ``counts`` pieces of each length.

    Returns runs (length, first, sequence, each, offset): from piece number ``first`` of
    its length on, ``each`` pieces in a row go to ``sequence``, the next ``each`` to the
    sequence after it, and so on, beginning at ``offset``."""
    tree, open_runs, runs, made = Capacities(capacity), defaultdict(list), [], 0
    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, sequence, n = capacity, made, -(-left // (capacity // length))
                made += n
            else:
                sequence, n = open_runs[room].pop()
                if not open_runs[room]:
                    tree.set(room, False)
            each = min(room // length, left)
            used = min(n, left // each)
            runs.append((length, first, sequence, each, capacity - room))
            first, left = first + used * each, left - used * each
            for rest, start, size in ((room - each * length, sequence, used), (room, sequence + used, n - used)):
                if size and rest:
                    open_runs[rest].append((start, size))
                    tree.set(rest, True)
    return np.array(runs, np.int64).reshape(-1, 5)


def pack(documents: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = True) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    A document is its ids by ``vocabulary`` (a ``tokenizers`` file that every executor
    can read) and ``end_id``; one longer than a sequence is cut into full ones and a rest.
    Returns one row per piece: id, piece, start, length, ids_crc32, sequence_id, offset
    and, with ``keep_ids``, its ids as little-endian 32-bit numbers. A NULL or empty text
    is its end id alone. Repeated rows and NULL ids are packed like any others, an empty
    table gives none, and other columns are ignored. Of equally long pieces any may come
    first; all else is the same at every run."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    pieces = cut(rows, vocabulary, capacity, end_id)
    # Numbered in groups by the file part that holds them, so a common length is no single task.
    pieces = stored(pieces if keep_ids else pieces.drop("ids"), "pieces").withColumn("part", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(512)))
    sizes = stored(pieces.groupBy("length", "part").count(), "piece-sizes")
    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece")) - 1
    numbered = pieces.withColumn("number", number).join(sizes.select("length", "part", before.alias("before")), ["length", "part"])
    runs = best_fit(counts, capacity)
    # Runs sort by length, then by first piece; both fit one number.
    order = np.lexsort((runs[:, 1], runs[:, 0]))
    runs = runs[order]
    keys = runs[:, 0] * (1 << 50) + runs[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("length", "number"))
            run = np.searchsorted(keys, length * (1 << 50) + number, "right") - 1
            _, first, sequence, each, offset = runs[run].T
            at = number - first
            names = [name for name in batch.schema.names if name != "number"]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), pa.array(sequence + at // each), pa.array(offset + at % each * length)], [*names, "sequence_id", "offset"])

    numbered = numbered.withColumn("number", (F.col("before") + F.col("number")).cast("long")).drop("before", "part")
    schema = ", ".join(f"{name} {kind}" for name, kind in numbered.dtypes if name != "number")
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def run_pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens."""
    packed = pack(read_documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=False)
    return packed.select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens, each piece with its place in a training sequence."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
