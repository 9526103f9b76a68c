"""A quality classifier that learns from heuristics instead of hand labels.

Several labellers vote good, bad or nothing on a text; they overlap and err. A latent class
model explains their votes: expectation-maximisation estimates how often each labeller votes
what on each kind of text. Votes have few patterns, so the estimate runs on how many texts
have each, over the whole corpus. Its posterior labels then train a linear scorer on hashed
features of the text, which judges texts that no labeller has an opinion on too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.quality_rules import COUNTS, text_counts
from tessera.llm.tables import read_documents, stored
from tessera.llm.text import blocks

#: Hashed features; also the length of the scorer.
WIDTH = 1 << 18
#: The scorer is fitted on about so many texts, chosen by a hash of their ids.
SAMPLE = 20_000
#: A hostile word occurs in so many texts marked as toxic, and in few others.
HOSTILE_TEXTS, HOSTILE_SHARE = 5, 0.9
#: So many labelled texts at most teach hostile words, chosen by a hash of their ids.
EXAMPLES = 50_000
#: A common word is in so many of a language's texts. A language has at least so many of all.
COMMON_SHARE, LANGUAGE_SHARE = 0.06, 0.001
#: Texts are good, junk or toxic.
KINDS = 3


def hostile_words(examples: DataFrame) -> list[str]:
    """All words that mark the toxic texts of ``examples`` (text, toxic)."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    counts = examples.filter("text IS NOT NULL AND toxic IS NOT NULL").select("toxic", F.explode(words).alias("word")).groupBy("word")
    counts = counts.agg(F.sum((F.col("toxic") == 1).cast("long")).alias("toxic"), F.count("*").alias("n"))
    marked = counts.filter((F.col("word") != "") & (F.col("toxic") >= HOSTILE_TEXTS) & (F.col("toxic") >= HOSTILE_SHARE * F.col("n")))
    return [row["word"] for row in marked.select("word").collect()]


def votes() -> dict[str, Column]:
    """Each labeller's vote: 1 good, 0 bad, NULL nothing."""
    per = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    vote = lambda value, good, bad: F.when(value <= good, 1).when(value >= bad, 0)
    few = F.col("n_words") < 20
    return {
        "marks": vote(per("n_symbols", "n_words"), 0.05, 0.3),
        "marks_by_letters": vote(per("n_symbols", "word_chars"), 0.01, 0.05),
        "capitals": vote(per("n_capitals", "word_chars"), 0.15, 0.4),
        "repeated": F.when(~few, vote(per("n_repeat_words", "n_words"), 0.2, 0.5)),
        "repeated_much": F.when(~few, vote(per("n_repeat_words", "n_words"), 0.1, 0.3)),
        "sentences": F.when(~few, F.when(per("n_stops", "n_words") >= 0.02, 1).otherwise(0)),
        "words": F.when(~few, F.when(per("n_common", "n_words") >= 0.1, 1).when(per("n_common", "n_words") < 0.03, 0)),
        "hostile": F.when(F.col("n_hostile") == 0, 1).when(2000 * F.col("n_hostile") >= F.col("n_words"), 0),
        "hostile_density": F.when(1000 * F.col("n_hostile") >= F.col("n_words"), 0).when(F.col("n_hostile") == 0, 1),
    }


def latent_classes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability of each kind for each pattern of votes (1, 0 or -1 for none).

    Starts from texts that no labeller calls bad, those that the hostility labellers (the
    last two) do, and the others."""
    bad = patterns == 0
    kind = np.where(bad[:, -2:].any(1), 2, np.where(bad.any(1), 1, 0))
    belief = np.full((len(patterns), KINDS), 0.05) + 0.85 * np.eye(KINDS)[kind]
    for _ in range(rounds):
        weight = belief * counts[:, None]
        logs = np.log((weight.sum(0) + 1) / (weight.sum() + KINDS)) + np.zeros_like(belief)
        for votes_ in patterns.T:
            good, vetoed = (weight[votes_ == value].sum(0) for value in (1, 0))
            accuracy = (good + 1) / (good + vetoed + 2)
            logs += np.where((votes_ == 1)[:, None], np.log(accuracy), 0) + np.where((votes_ == 0)[:, None], np.log(1 - accuracy), 0)
        new = np.exp(logs - logs.max(1, keepdims=True))
        new /= new.sum(1, keepdims=True)
        moved, belief = np.abs(new - belief).max(initial=0), new
        if moved < 1e-6:
            break
    return belief


def features(text: str, shape: dict[str, int]) -> np.ndarray:
    """The cells of a text's distinct words and of its coarse shape."""
    words = {word.strip(".,;:!?") for word in text.lower().split()}
    n = max(shape["n_words"], 1)
    for name in ("n_symbols", "n_capitals", "n_repeat_words", "n_dup_lines", "word_chars"):
        words.add(f"{name} {min(20, int(10 * shape[name] / n))}")
    words.add(f"n_words {n.bit_length()}")
    return np.array(sorted({xxhash.xxh32_intdigest(word) % WIDTH for word in words}), np.int32)


def fit(rows: list[np.ndarray], good: np.ndarray, rounds: int = 60) -> tuple[np.ndarray, float]:
    """Logistic regression on sets of cells, with posterior labels ``good`` from 0 to 1.

    Only cells of five texts or more get a weight."""
    weights, bias = np.zeros(WIDTH), 0.0
    if not rows:
        return weights, bias
    cells, of = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    common = np.bincount(cells, minlength=WIDTH)[cells] >= 5
    cells, of = cells[common], of[common]
    squares, balance = np.full(WIDTH, 1e-8), np.where(good < 0.5, 0.5 / max((good < 0.5).mean(), 0.01), 1.0)
    for _ in range(rounds):
        scores = np.bincount(of, weights[cells], minlength=len(rows)) + bias
        error = balance * (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - good)
        slope = np.bincount(cells, error[of], minlength=WIDTH) / len(rows) + 1e-6 * weights
        squares += slope**2
        weights -= 0.3 * slope / np.sqrt(squares)
        bias -= 0.3 * error.mean()
    return weights, bias


def classify(documents: DataFrame, examples: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Score every text: 1 for good, 0 for junk or toxic.

    ``examples`` has text and toxic (0 or 1); its toxic texts teach one of the labellers
    its words, and no other labels are used. There should be EXAMPLES at most, as their words
    are sent to every task. ``lang_column``, where there is one, tells whose common words
    running text is made of. Returns one row per input row: id, weak_label
    (the labellers' joint probability that it is good), score (the scorer's) and kept,
    which is whether both reach a half. A NULL or empty text scores like one without words.
    Without examples nothing counts as hostile. Repeated rows count each, and other columns
    are ignored."""
    hostile = frozenset(hostile_words(examples))
    common = frozenset(common_words(documents, text_column, lang_column))
    shape_names = [*COUNTS, "n_stops", "n_common", "n_hostile"]

    def shapes(batch: pa.RecordBatch, at: int) -> Iterator[tuple[int, str, dict[str, int]]]:
        texts = batch.column(at)
        for row, end, data, offsets in blocks(texts):
            counts = np.stack(text_counts(data, offsets), 1).tolist()
            for text, found in zip(texts.slice(row, end - row).to_pylist(), counts):
                text = text or ""
                words = [word.strip(".,;:!?") for word in text.lower().split()]
                stops = text.count(". ") + text.count(".\n") + text.endswith(".")
                yield row, text, dict(zip(shape_names, [*found, stops, sum(map(common.__contains__, words)), sum(map(hostile.__contains__, words))]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found, cells = [], []
                for _, text, shape in shapes(part, 1):
                    found.append([shape[name] for name in shape_names])
                    cells.append(features(text, shape))
                numbers = np.array(found, np.int64).reshape(-1, len(shape_names))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, numbers.T.copy()), pa.array(cells, pa.list_(pa.int32()))], ["id", *shape_names, "cells"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    described = stored(rows.mapInArrow(describe, f"id {kind}, {', '.join(f'{name} long' for name in shape_names)}, cells array<int>"), "text-features")
    voted = described.withColumn("pattern", F.concat_ws(",", *[F.coalesce(vote, F.lit(-1)).cast("string") for vote in votes().values()]))
    found = voted.groupBy("pattern").count().collect()  # at most three to the power of the labellers
    patterns = np.array([row["pattern"].split(",") for row in found], int).reshape(len(found), len(votes()))
    belief = latent_classes(patterns, np.array([row["count"] for row in found], float))[:, 0] if found else np.array([])
    labels = {row["pattern"]: float(good) for row, good in zip(found, belief)}

    share = SAMPLE / max(1, sum(row["count"] for row in found))
    chosen = voted.filter(F.pmod(F.xxhash64("id", "n_words", "word_chars"), F.lit(1_000_000)) < share * 1_000_000).select("pattern", "cells").limit(2 * SAMPLE)
    sample = chosen.toArrow()
    weights, bias = fit([np.array(x, np.int32) for x in sample["cells"].to_pylist()], np.array([labels[x] for x in sample["pattern"].to_pylist()]))
    weights = weights.astype(np.float32)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column(2)
            sums = np.concatenate(([0.0], np.cumsum(weights[cells.flatten().to_numpy()], dtype=np.float64)))
            ends = np.cumsum(cells.value_lengths().to_numpy())
            scores = sums[ends] - sums[np.concatenate(([0], ends[:-1]))] + bias if len(ends) else np.array([])
            weak = np.array([labels[x] for x in batch.column(1).to_pylist()])
            score = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weak), pa.array(score), pa.array((score >= 0.5) & (weak >= 0.5))], ["id", "weak_label", "score", "kept"])

    return voted.select("id", "pattern", "cells").mapInArrow(judge, f"id {kind}, weak_label double, score double, kept boolean")


def common_words(documents: DataFrame, text_column: str, lang_column: str = "lang") -> list[str]:
    """The words that running text of any language is held together by: those in COMMON_SHARE
    of its texts. The few labels on less than LANGUAGE_SHARE of all texts are no languages."""
    lang = F.col(lang_column).cast("string") if lang_column in documents.columns else F.lit(None).cast("string")
    texts = documents.select(F.coalesce(lang, F.lit("")).alias("lang"), F.col(text_column).cast("string").alias("text"))
    sizes = texts.groupBy("lang").count().orderBy(F.desc("count")).limit(int(1 / LANGUAGE_SHARE)).collect()
    total = sum(row["count"] for row in sizes)
    least = {row["lang"]: COMMON_SHARE * row["count"] for row in sizes if row["count"] >= LANGUAGE_SHARE * total}
    if not least:
        return []
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")
    counts = texts.filter(F.col("lang").isin(list(least))).select("lang", words).filter("word <> ''").groupBy("lang", "word").count()
    limit = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])[F.col("lang")]
    return [row["word"] for row in counts.filter(F.col("count") >= limit).select("word").distinct().collect()]


def some_examples(documents: DataFrame, labels: DataFrame, most: int = EXAMPLES) -> DataFrame:
    """(text, toxic) of ``most`` labelled documents at most. Their ids are few enough to be
    sent to the texts, which stay where they are."""
    marked = labels.select("doc_id", "toxic").filter("toxic IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return documents.select("doc_id", "text").join(F.broadcast(marked), "doc_id").select("text", "toxic")


def run_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score."""
    documents = read_documents(spark, tables_dir)
    examples = some_examples(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return classify(documents, examples).withColumnRenamed("id", "doc_id")
