"""Reading documents and keeping intermediate tables in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.scratch import new_folder


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """The same rows, written as Parquet to the session's shared folder and read back.

    Later steps read the files, so a lost executor costs only its own tasks."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_id(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"):
    """What tells rows apart: the id together with a hash of the text.

    A struct compares equal when both fields do, NULLs included, so rows with a NULL
    id and rows that repeat an id with another text stay apart."""
    return F.struct(documents[id_column].alias("id"), F.xxhash64(documents[text_column]).alias("text"))


def apart(documents: DataFrame, text_column: str = "text"):
    """All columns but the text as one struct, so that no name can clash with others."""
    return F.struct(*[documents[name] for name in documents.columns if name != text_column] or [F.lit(None).cast("int").alias("none")])


def together(documents: DataFrame, parts: DataFrame) -> DataFrame:
    """The columns of ``documents`` from ``parts`` (doc, text), a struct made by ``apart``
    and a text. A column n_chars, where there is one, is the text's new length."""
    kinds = dict(documents.dtypes)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(kinds.get("n_chars", "long"))}
    return parts.select(*[new.get(name, F.col("doc")[name]).alias(name) for name in documents.columns])
