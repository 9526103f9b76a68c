"""From raw documents to packed training sequences, in stages that each read what the
one before has written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import language_id, line_dedup, packing, simhash_dedup, substring_dedup
from tessera.llm.tables import read_documents, stored

#: Each stage takes (spark, docs, folder of tables); all but the last return documents.
STAGES = [
    ("language", language_id.keep_identified),
    ("lines", line_dedup.drop_repeated_lines),
    ("near duplicates", simhash_dedup.keep_one_of_each),
    ("passages", substring_dedup.drop_repeated_passages),
    ("packing", packing.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents in an identified language, without repeated lines, near duplicates and
    repeated passages, packed into sequences."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"documents-after-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
