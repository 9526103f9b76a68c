"""The raw tables the jobs read, with their declared schemas.

Each table is one Parquet dataset named ``<name>.parquet`` inside a tables folder.
Declaring the schema fixes the column types the jobs rely on and lets Spark skip
schema discovery; the Parquet scan still prunes columns and pushes filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Sales star schema: fact table and its two dimensions.
    "piece_sales": _schema(
        ("order_id", _L), ("product_id", _L), ("seller_id", _L), ("date", _D),
        ("num_pieces_sold", _I), ("bill_raw_text", _S),
    ),
    "products": _schema(("product_id", _L), ("product_name", _S), ("price", _I)),
    "sellers": _schema(("seller_id", _L), ("seller_name", _S), ("daily_target", _I)),
    # Access-log lines as they landed.
    "log_lines": _schema(
        ("line_id", _L), ("file_name", _S), ("arrived_at", T.TimestampType()), ("message", _S),
    ),
    # Lines of enveloped, pipe-delimited feed files.
    "feed_lines": _schema(("file_name", _S), ("value", _S)),
    # Ordered change batches of the versioned product catalog.
    "catalog_updates": _schema(
        ("update_id", _L), ("batch", _L), ("action", _S), ("product_id", _L),
        ("product_name", _S), ("price", _I),
    ),
    # Inputs of the analytic patterns.
    "readings": _schema(("id", _L), ("record_date", _S), ("temperature", _I)),
    "marks": _schema(("stud_id", _L), ("sub_id", _S), ("marks", _I)),
    "purchases": _schema(("item", _S), ("purchases", _I), ("category", _S)),
    "regional_sales": _schema(
        ("entry_id", _L), ("date", _S), ("region", _S), ("product", _S), ("sales_amount", _I),
    ),
    "employees": _schema(("id", _L), ("name", _S), ("salary", _I), ("department_id", _L)),
    "departments": _schema(("id", _L), ("name", _S)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table; known tables get their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
