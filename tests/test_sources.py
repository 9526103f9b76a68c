"""CSV landing round trip and inferred reading."""

import datetime as dt

from pyspark.sql import types as T

from tessera.sources.csv import read_csv, round_trip_csv, write_csv

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("n", T.IntegerType()), T.StructField("text", T.StringType()),
])

# Made-up bill texts with the characters CSV writers mishandle.
TEXTS = ['plain', 'a, b, "quoted"', 'back\\slash\\', 'line\nbreak\r\nand more', '  padded  ', '', None,
         'ünïcødé ✓', '"', '\\"', 'x' * 20000]


def test_round_trip_keeps_every_value(spark, workdir):
    rows = [(i, dt.date(2020, 1, 1 + i % 28) if i % 5 else None, None if i % 4 == 0 else i, t)
            for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows + rows[:3], SCHEMA).repartition(3)
    back = round_trip_csv(df, f"{workdir}/csv", SCHEMA)
    assert back.schema == SCHEMA
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows + rows[:3], key=repr)


def test_inferred_types(spark, workdir):
    df = spark.createDataFrame([(1, dt.date(2020, 7, 1), 5, "a"), (2, dt.date(2020, 7, 2), None, "b")], SCHEMA)
    write_csv(df, f"{workdir}/csv")
    inferred = read_csv(spark, f"{workdir}/csv")
    types = {f.name: f.dataType for f in inferred.schema.fields}
    assert types["id"] == T.IntegerType() and types["day"] == T.DateType() and types["text"] == T.StringType()
    assert inferred.count() == 2


def test_scratch_folders_live_under_the_checkpoint_folder(spark):
    import os

    from tessera.sources.scratch import new_folder, path_exists, shared_root

    root = shared_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
    first, second = new_folder(spark, "probe"), new_folder(spark, "probe")
    assert first != second and first.startswith(root) and not path_exists(spark, first)
    os.makedirs(first.replace("file:", ""), exist_ok=True)
    assert path_exists(spark, first)
