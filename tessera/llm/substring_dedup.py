"""Removing passages that occur more than once, by doubling window lengths.

A long window can only be repeated if the shorter ones inside it are. So short windows
are counted first, and only where one is repeated are windows of twice its length looked
at. Of the short windows it is enough to count one per long window: the one with the
least hash, which both copies of a repeated passage choose alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import apart, read_documents, stored, together
from tessera.llm.text import Words, blocks, hashes_of_runs, mixed


def _over_next(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """For each place, the best of the ``width`` values from there on."""
    values, have = values.copy(), 1
    while have < min(width, len(values)):
        step = min(have, width - have)
        values[:-step] = best(values[:-step], values[step:])
        have += step
    return values


class Windows:
    """Hashes of the windows of some texts' words, and their chosen half windows."""

    def __init__(self, words: Words, width: int):
        self.words, self.width, half = words, width, (width + 1) // 2
        hashes, room = words.hashes(), words.room()
        self.hashes, self.whole = hashes, room >= width
        self.hash = np.zeros(len(hashes), np.uint64)
        self.hash[self.whole] = hashes_of_runs(hashes, width)[self.whole]
        self.half = np.full(len(hashes), np.iinfo(np.uint64).max)
        fits = room >= half
        self.half[fits] = hashes_of_runs(hashes, half)[fits] >> np.uint64(1)
        #: For each window, the least hash of a half window inside it.
        self.least = np.where(self.whole, _over_next(np.minimum, self.half, width - half + 1), 0)
        reach = _over_next(np.maximum, self.least[::-1], width - half + 1)[::-1]
        self.chosen = fits & (reach == self.half)

    def check(self) -> np.ndarray:
        """A second hash of each window, so that different ones can't be taken for equal."""
        return hashes_of_runs(mixed(self.hashes ^ np.uint64(1)), self.width)


def _counted(key: np.ndarray, hashes: np.ndarray, checks: np.ndarray) -> pa.RecordBatch:
    """One row for each text's key and hash, with the number of places."""
    order = np.lexsort((checks, hashes, key))
    columns = [column[order] for column in (key, hashes.view(np.int64), checks.view(np.int64))]
    new = np.ones(len(key), bool)
    new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    first = np.flatnonzero(new)
    return pa.RecordBatch.from_arrays([*(pa.array(column[first]) for column in columns), pa.array(np.diff(first, append=len(key)).astype(np.int32))], ["key", "hash", "check", "n"])


def _members(batch: pa.RecordBatch, column: str, row: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The lists of hashes of some rows, and the row of each."""
    lists = batch.column(column).slice(row, end - row).fill_null([])
    return lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.repeat(np.arange(end - row), lists.value_lengths().to_numpy(zero_copy_only=False))


def _among(rows: np.ndarray, hashes: np.ndarray, known_rows: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which (row, hash) are among the known ones."""
    salt = np.uint64(0x9E3779B97F4A7C15)
    return np.isin(hashes + rows.astype(np.uint64) * salt, known + known_rows.astype(np.uint64) * salt)


def _repeated(windows: DataFrame) -> DataFrame:
    """(key, hashes, firsts): each text's windows that occur at two or more places in all,
    and those of them that no text with a lesser key has."""
    often = windows.groupBy("hash", "check").agg(F.sum("n").alias("n"), F.min("key").alias("first")).filter("n > 1").drop("n")
    often = stored(often, "repeated-windows")  # joins split a hot key only between plain exchanges
    found = windows.select("key", "hash", "check").join(often, ["hash", "check"]).groupBy("key")
    return found.agg(F.collect_list("hash").alias("hashes"), F.collect_list(F.when(F.col("key") == F.col("first"), F.col("hash"))).alias("firsts"))


def remove_repeats(documents: DataFrame, width: int = 35, id_column: str = "doc_id", text_column: str = "text", finish: Callable[[bytes], bytes] | None = None) -> DataFrame:
    """Remove every word that lies in a window of ``width`` words found elsewhere too, in
    the same text or another one.

    Words are runs of non-space characters. All copies go, the first one included, and
    windows are judged on the texts as given. Returns one row per input row: id, n_words,
    n_removed and ``text``, without the removed words and the space after them. With
    ``finish``, ``text`` is what that function makes of the words that stay, joined by one
    space, as lower-case hexadecimal digits. A NULL
    text has no words. A repeated row counts as another text, so both lose what they
    share. Other columns are ignored."""
    found = _cleaned(documents.select(id_column, text_column), width, id_column, text_column, finish)
    return found.select(F.col("doc")[id_column].alias("id"), "n_words", "n_removed", "text")


def _cleaned(documents: DataFrame, width: int, id_column: str, text_column: str, finish: Callable[[bytes], bytes] | None = None, keep_first: bool = False) -> DataFrame:
    """(doc, n_words, n_removed, text): every input row with its new text. With
    ``keep_first``, each window's first copy stays: that in the text with the least id."""
    # Texts whose keys happen to be equal only share their lists of repeated windows.
    key = F.coalesce(documents[id_column].try_cast("long"), F.xxhash64(documents[id_column]))
    rows = documents.select(key.alias("key"), apart(documents, text_column).alias("doc"), documents[text_column].cast("string").alias("text"))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for row, end, data, offsets in blocks(batch.column("text")):
                words = Words(data, offsets)
                windows = Windows(words, width)
                yield _counted(keys[row:end][words.texts()[windows.chosen]], windows.half[windows.chosen], np.zeros(int(windows.chosen.sum()), np.uint64))

    def doubled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for row, end, data, offsets in blocks(batch.column("text")):
                words = Words(data, offsets)
                windows = Windows(words, width)
                known, of_row = _members(batch, "hashes", row, end)
                texts = words.texts()
                open_ = windows.whole & _among(texts, windows.least, of_row, known)
                yield _counted(keys[row:end][texts[open_]], windows.hash[open_], windows.check()[open_])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column("text")):
                words = Words(data, offsets)
                gone = np.zeros(len(words.starts) + 1, np.int64)
                known, of_row = _members(batch, "hashes", row, end)
                if len(known):
                    windows = Windows(words, width)
                    at = np.flatnonzero(windows.whole & _among(words.texts(), windows.hash, of_row, known))
                    if keep_first:
                        here, texts_at = windows.hash[at], words.texts()[at]
                        kept, kept_row = _members(batch, "firsts", row, end)
                        order = np.lexsort((at, here, texts_at))
                        again = np.zeros(len(at), bool)  # the text has had this window before
                        again[order[1:]] = (here[order][1:] == here[order][:-1]) & (texts_at[order][1:] == texts_at[order][:-1])
                        at = at[again | ~_among(texts_at, here, kept_row, kept)]
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + width, -1)
                gone = np.cumsum(gone)[:-1] > 0
                total = np.concatenate(([0], np.cumsum(gone)))
                removed, texts = np.diff(total[words.first]), []
                if not finish:
                    stays = np.ones(len(data), bool)
                    following = np.append(words.starts[1:], len(data))
                    following = np.minimum(following, offsets[1:][words.texts()])
                    for start, stop in zip(words.starts[gone].tolist(), following[gone].tolist()):
                        stays[start:stop] = False
                for i in range(end - row):
                    text = data[offsets[i] : offsets[i + 1]]
                    if not finish:
                        texts.append(text[stays[offsets[i] : offsets[i + 1]]].tobytes().decode())
                        continue
                    split = text.tobytes().split()
                    if removed[i]:
                        split = [split[k] for k in np.flatnonzero(~gone[words.first[i] : words.first[i + 1]]).tolist()]
                    texts.append(finish(b" ".join(split)).hex())
                yield pa.RecordBatch.from_arrays([batch.column("doc").slice(row, end - row), pa.array(np.diff(words.first).astype(np.int64)), pa.array(removed.astype(np.int64)), pa.array(texts, pa.string())], ["doc", "n_words", "n_removed", "text"])

    counted = "key long, hash long, check long, n int"
    kind = rows.schema["doc"].dataType.simpleString()
    halves = stored(_repeated(rows.mapInArrow(chosen, counted)).drop("firsts"), "repeated-half-windows")
    wholes = _repeated(rows.join(halves, "key").mapInArrow(doubled, counted))
    if not keep_first:
        wholes = wholes.drop("firsts")
    return rows.join(wholes, "key", "left").mapInArrow(cleaned, f"doc {kind}, n_words long, n_removed long, text string")


def sha256(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


def run_remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those in repeated 35-word windows, and a hash of the rest."""
    found = remove_repeats(read_documents(spark, tables_dir), finish=sha256)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.col("text").alias("kept_sha256"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every passage of 35 words or more stays in one place: in the document with the least
    doc_id, where it stands first. Further copies go, and documents that are left without a word.

    NULL and empty texts stay. Rows with equal ids count as one document between them, so
    each keeps a passage that they share. No documents, no rows."""
    found = _cleaned(docs, 35, "doc_id", "text", keep_first=True).filter("n_removed = 0 OR n_removed < n_words")
    return together(docs, found)
