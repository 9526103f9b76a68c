"""Which languages a text is a mixture of.

Every language is a distribution over byte trigrams, learned from labelled texts. A text's
trigrams are taken as drawn from a mixture of languages, whose shares are estimated by
expectation-maximisation. It starts with the one language that fits best; another joins as
long as the likelihood gains more than its penalty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import apart, read_documents, together

UNKNOWN = "und"
#: Trigrams are counted in so many cells.
CELLS = 4096
#: A text is in a known language if its trigrams are at most so much less likely there than by
#: chance, as a logarithm. One odd word may be a little so, other languages are by far.
LEAST_LIKENESS = -1.0
#: The labels of most texts that are learned. More than there are languages point to errors.
MOST_LANGUAGES = 1000

_LETTERS = np.arange(256, dtype=np.int64)
_LETTERS[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)]


def trigrams(text: bytes) -> np.ndarray:
    """How often each cell's trigrams occur. Letter case and marks don't count."""
    found = np.zeros(CELLS, np.int64)
    for at in range(0, len(text), 1 << 20):
        codes = _LETTERS[np.frombuffer(b" " + text[max(at - 2, 0) : at + (1 << 20)] + b" ", np.uint8)]
        cells = codes[:-2] * 7919 + codes[1:-1] * 263 + codes[2:] * 31
        blank = (codes[:-2] == 32) & (codes[1:-1] == 32)
        found += np.bincount((cells[~blank] ^ (cells[~blank] >> 11)) % CELLS, minlength=CELLS)
    return found


def learn(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``examples`` (text, lang), and each cell's probability in each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(CELLS, np.int64))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for text, lang in zip(part.column(0).cast(pa.large_binary()).to_pylist(), part.column(1).to_pylist()):
                    counts[lang] += trigrams(text)
        for lang, found in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * CELLS), pa.array(np.arange(CELLS, dtype=np.int32)), pa.array(found)], ["lang", "cell", "n"])

    rows = examples.filter("text IS NOT NULL AND lang IS NOT NULL").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    languages = sorted(row["lang"] for row in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect())
    counts = rows.filter(F.col("lang").isin(languages)).mapInArrow(run, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    table = np.full((len(languages), CELLS), 0.5)
    table[found["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(np.int64), found["cell"].to_numpy()] += found["n"].to_numpy()
    return languages, table / table.sum(1, keepdims=True)


def shares(counts: np.ndarray, chances: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, float]:
    """The mixture of ``chances`` (language by cell) most likely to give ``counts``, and
    its log-likelihood."""
    mix = np.full(len(chances), 1 / len(chances))
    for _ in range(rounds):
        parts = mix[:, None] * chances
        new = parts @ (counts / parts.sum(0)) / counts.sum()
        moved, mix = np.abs(new - mix).max(), new
        if moved < 1e-3:
            break
    return mix, float(counts @ np.log(mix @ chances))


def mixture(text: str, languages: list[str], chances: np.ndarray, logs: np.ndarray) -> tuple[dict[str, float], float]:
    """The text's languages and their shares, or nothing if it has no letter; and how much
    likelier a trigram is in them than by chance, as a logarithm."""
    if not languages or not any(map(str.isalpha, text)):
        return {}, 0.0
    counts = trigrams(text.encode())
    cells = np.flatnonzero(counts)
    counts = counts[cells]
    fits = logs[:, cells] @ counts
    chosen, mix, fit = [int(fits.argmax())], np.ones(1), float(fits.max())
    # Trigrams overlap, so three of them tell about as much as one alone would.
    penalty = 3 * (2 + np.log(counts.sum()))
    while len(chosen) < len(languages):
        now = mix @ chances[np.ix_(chosen, cells)]
        # How fast the likelihood would grow with a first share of each other language.
        growth = (chances[:, cells] / now) @ counts / counts.sum() - 1
        growth[chosen] = -1
        new = int(growth.argmax())
        if growth[new] <= 0:
            break
        more, better = shares(counts, chances[np.ix_([*chosen, new], cells)])
        if better - fit <= penalty:
            break
        chosen, mix, fit = [*chosen, new], more, better
    found = {languages[i]: float(share) for i, share in sorted(zip(chosen, mix), key=lambda pair: -pair[1])}
    return found, fit / float(counts.sum()) + float(np.log(CELLS))


def identify(documents: DataFrame, examples: DataFrame, text_column: str = "text", keep_text: bool = False) -> DataFrame:
    """The other columns of ``documents`` as a struct ``doc``, with ``keep_text`` the text, then lang_pred (the language with
    the largest share), score (that share), languages (all that were found) and likeness (how
    much likelier the text's trigrams are in them than by chance, as a logarithm).

    ``examples`` has text and lang. A text that is NULL or has no letter is ``und`` with
    score 0, as are all if there are no examples. Nothing but the text is looked at, so
    repeated rows get equal results. Between languages that fit equally well, the first in
    the alphabet wins."""
    languages, chances = learn(examples)
    logs = np.log(chances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for at in range(0, batch.num_rows, 256):
                found += [mixture(text or "", languages, chances, logs) for text in batch.column(1).slice(at, 256).to_pylist()]
            best = [next(iter(mix.items()), (UNKNOWN, 0.0)) for mix, _ in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: 1 + keep_text], pa.array([lang for lang, _ in best], pa.string()), pa.array([min(1.0, share) for _, share in best], pa.float64()), pa.array([list(mix) for mix, _ in found], pa.list_(pa.string())), pa.array([likeness for _, likeness in found], pa.float64())],
                [*["doc", "text"][: 1 + keep_text], "lang_pred", "score", "languages", "likeness"],
            )

    rows = documents.select(apart(documents, text_column).alias("doc"), documents[text_column].cast("string").alias("text"))
    text = "text string, " if keep_text else ""
    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, {text}lang_pred string, score double, languages array<string>, likeness double")


def held_out(documents: DataFrame):
    """A quarter of the documents, by their ids, that nothing is learned from."""
    return F.coalesce(F.crc32(documents["doc_id"].cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_identify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from those that are not held out."""
    documents = read_documents(spark, tables_dir)
    fold = held_out(documents)
    found = identify(documents.select("doc_id", fold.alias("held_out"), "text"), documents.filter(~fold))
    return found.select("doc.doc_id", "doc.held_out", "lang_pred", "score")


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in languages that the labelled ones teach: those whose likeness is
    LEAST_LIKENESS or more. NULL texts, those without a letter and those in other languages
    go. Repeated rows stay repeated; without a single label, nothing stays."""
    found = identify(docs, docs.filter(~held_out(docs)), keep_text=True)
    return together(docs, found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("likeness") >= LEAST_LIKENESS)))
