"""Finding licence notices through their rarest words.

Each notice is a sequence of words. Its postings are its two rarest words in the corpus, by
inverse document frequency, with their places in the notice. Where a text has the rarest
one, the second must stand at the same distance as in the notice; only then are the key
phrase's other words compared. Common words never start a comparison.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_documents, stored

#: Base phrases and their labels.
BASE = [("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")]
#: Key phrases of other notices, in their licences' own words.
NOTICES = [
    ("cc by nc", "cc-by-nc"),
    ("cc by sa", "cc-by-sa"),
    ("gnu lesser general public license", "lgpl"),
    ("licensed under the apache license", "apache"),
    ("mozilla public license", "mpl"),
    ("permission is hereby granted free of charge", "mit"),
    ("redistribution and use in source and binary forms", "bsd"),
    ("permission to use copy modify and or distribute this software", "isc"),
    ("released into the public domain", "public-domain"),
    ("apache license version 2", "apache"),
    ("gnu gpl", "gpl"),
    *[(f"spdx license identifier {name}", name) for name in ("apache", "bsd", "gpl", "isc", "lgpl", "mit", "mpl")],
]
#: What separates words: ASCII other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words kept on each side of a rare word, enough for every notice.
REACH = 12


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def rarities(documents: DataFrame, phrases: list[str], text_column: str = "text") -> dict[str, float]:
    """The inverse document frequency of the phrases' words, over all documents, and
    under "" that of a word in one document. The result has an entry for each of them."""
    known = sorted({word for phrase in phrases for word in phrase.split()})
    present = F.array_intersect(words_of(F.col(text_column)), F.array(*map(F.lit, known)))
    rows = documents.select(F.explode(F.array_append(present, F.lit(""))).alias("word")).groupBy("word").count().collect()
    count = {row["word"]: row["count"] for row in rows}
    n = 1 + count.get("", 0)
    return {word: log(n / (1 + count.get(word, 0))) for word in known} | {"": log(n / 2) if n > 2 else 1.0}


def _places(phrase: str, rarity: dict[str, float]) -> Column:
    """Where ``phrase`` begins, among the column ``hits``."""
    words = phrase.split()
    first, *rest = sorted(range(len(words)), key=lambda i: (-rarity[words[i]], i))
    before, after = words[:first], words[first + 1 :]

    def fits(hit: Column) -> Column:
        tests = [hit["word"] == words[first]]
        for second in rest[:1]:
            away = second - first
            side, place = (hit["after"], away - 1) if away > 0 else (hit["before"], -away - 1)
            tests.append(F.get(side, F.lit(place)) == words[second])
        tests += [F.slice(hit[side], 1, len(part)) == F.array(*map(F.lit, part)) for side, part in (("before", before[::-1]), ("after", after)) if part]
        return F.coalesce(reduce(Column.__and__, tests), F.lit(False))

    return F.transform(F.filter("hits", fits), lambda hit: hit["at"] - first)


def scan(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find every place of the base phrases, and which other notices a text has.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case.
    Returns one row per input row: id, n_words, n_base, first_word and last_word (the first
    and last place where a base phrase begins, from 0), base_labels and labels, sorted and
    joined by commas, and score: how rare the rarest word of a found notice is, 1 being a
    word of one document alone and 0 that nothing was found. A NULL or empty text has no
    words. Repeated rows, NULL ids and other columns change nothing."""
    phrases = [phrase for phrase, _ in BASE + NOTICES]
    rarity = rarities(documents, phrases, text_column)
    rarest = sorted({max(phrase.split(), key=lambda word: (rarity[word], -phrase.split().index(word))) for phrase in phrases})
    texts = documents.select(F.col(id_column).alias("id"), words_of(F.col(text_column)).alias("words"))
    at = F.filter(F.transform("words", lambda word, i: F.when(word.isin(rarest), i).otherwise(-1)), lambda i: i >= 0)
    texts = texts.select("id", F.size("words").cast("long").alias("n_words"), "words", at.alias("at"))

    def around(i: Column) -> Column:
        start = F.greatest(i - REACH, F.lit(0))
        return F.struct(i.alias("at"), F.get("words", i).alias("word"), F.reverse(F.slice("words", start + 1, i - start)).alias("before"), F.slice("words", i + 2, REACH).alias("after"))

    hits = stored(texts.select("id", "n_words", F.transform("at", around).alias("hits")), "licence-words")
    places = {phrase: _places(phrase, rarity) for phrase in phrases}
    found = hits.select("id", "n_words", *[places[phrase].alias(f"p{i}") for i, phrase in enumerate(phrases)])
    top = max(rarity[""], 1e-9)
    labels = lambda pairs: F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*[F.when(F.size(f"p{i}") > 0, label) for i, (_, label) in pairs])))), ",")
    numbered = list(enumerate(BASE + NOTICES))
    base = F.flatten(F.array(*[F.col(f"p{i}") for i in range(len(BASE))]))
    score = F.greatest(F.lit(0.0), F.lit(0.0), *[F.when(F.size(f"p{i}") > 0, min(1.0, max(map(rarity.get, phrase.split())) / top)).otherwise(0.0) for i, (phrase, _) in numbered])
    return found.select(
        "id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base).cast("long").alias("first_word"),
        F.array_max(base).cast("long").alias("last_word"),
        labels(numbered[: len(BASE)]).alias("base_labels"),
        labels(numbered).alias("labels"),
        score.alias("score"),
    )


def run_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's licence phrases and labels."""
    return scan(read_documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")
