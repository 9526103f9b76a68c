"""Header CSV landing and loading that round-trips any text exactly.

Spark's CSV writer trims leading and trailing blanks by default and writes a
backslash escape that a later reader can misread; these options keep every value
as written: quotes are doubled (RFC 4180), blanks are kept, NULL is an unquoted
empty field and the empty string a quoted one. ``multiLine`` lets quoted values
span lines, so texts with line breaks also come back whole.

On reading, Spark turns every parsed value equal to ``nullValue`` into NULL, the
quoted empty string included when ``nullValue`` is empty. So the reader names a
sentinel as its null value: an unquoted empty field parses to the sentinel and
becomes NULL, while a quoted empty field parses to ``""`` and stays a string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

# What an unquoted empty field parses to on reading; no written value equals it.
NULL_SENTINEL = "\u0000null\u0000"

READ_OPTIONS = {
    **CSV_OPTIONS,
    "nullValue": NULL_SENTINEL,
    "emptyValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
    "maxCharsPerColumn": "-1",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write header CSV files to a new folder; fails if it exists."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read header CSV files. With a schema, no inference pass runs over the data;
    without one, types are inferred from the files (an extra pass)."""
    reader = spark.read.options(**READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def round_trip_csv(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Land ``df`` as header CSV under ``path`` and load it back with ``schema``."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, schema)
