"""Randomized checks: versioned tables against a list model, split windows against
single windows, salted joins against plain joins."""

from collections import Counter

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.lag import lag_across_buckets
from tessera.operators.moving import moving_mean
from tessera.operators.skew import salted_join
from tessera.sources import versioned
from tests.conftest import assert_rows_match

# Few examples (each runs Spark jobs), drawn the same way on every run so the suite
# is reproducible; no example database is written.
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck),
                phases=(Phase.explicit, Phase.generate), derandomize=True, database=None)
SCHEMA = "product_id long, product_name string, price int"

rows = st.tuples(st.sampled_from([1, 2, 3, None]), st.sampled_from(["a", "b", None]), st.sampled_from([1, 5, None]))
operations = st.lists(
    st.one_of(
        st.tuples(st.just("append"), st.lists(rows, max_size=4)),
        st.tuples(st.just("delete"), st.sampled_from([1, 2, 3])),
    ),
    min_size=1, max_size=4,
)


@SLOW
@given(base=st.lists(rows, min_size=1, max_size=6), ops=operations)
def test_versioned_table_matches_list_model(spark, base, ops):
    import tempfile

    path = tempfile.mkdtemp(prefix="tessera-prop-") + "/t"
    versioned.create(spark, spark.createDataFrame(base, SCHEMA), path)
    model = [list(base)]
    for kind, arg in ops:
        current = list(model[-1])
        if kind == "append":
            made = versioned.append(spark, path, spark.createDataFrame(arg, SCHEMA))
            after = current + list(arg)
        else:
            made = versioned.delete(spark, path, F.col("product_id") == arg)
            after = [r for r in current if r[0] != arg]
        changed = Counter(after) != Counter(current) or (kind == "append" and len(arg) > 0)
        assert (made is not None) == changed
        if made is not None:
            model.append(after)
    for version, expected in enumerate(model):
        got = [tuple(r) for r in versioned.snapshot(spark, path, version).collect()]
        assert Counter(got) == Counter(expected), version
    sizes = {r.version: r.row_count for r in versioned.version_stats(spark, path).collect()}
    assert sizes == {v: len(m) for v, m in enumerate(model)}


series = st.lists(st.tuples(st.sampled_from(["2020-01-01", "2020-01-02", "2020-01–03", None]),
                            st.one_of(st.none(), st.integers(-20, 20))), min_size=1, max_size=40)


@SLOW
@given(points=series, width=st.sampled_from([1, 2, 7]), preceding=st.sampled_from([1, 2, 4]))
def test_split_windows_match_single_windows(spark, points, width, preceding):
    data = [(i, "g" if i % 3 else "h", day, v) for i, (day, v) in enumerate(points)]
    df = spark.createDataFrame(data, "id long, grp string, day string, v int")
    buckets = [F.col("day"), F.floor(F.col("id") / width)]
    w = Window.partitionBy("grp").orderBy(F.col("day").asc_nulls_first(), "id")
    want_lag = df.select("id", F.lag("v").over(w).alias("p"), (F.row_number().over(w) > 1).alias("h"))
    got_lag = lag_across_buckets(df, "v", ["day", "id"], buckets, "p", "h", partition_by=["grp"]).select("id", "p", "h")
    assert_rows_match([tuple(r) for r in got_lag.collect()], [tuple(r) for r in want_lag.collect()])
    want_avg = df.select("id", F.avg("v").over(w.rowsBetween(-preceding, 0)).alias("m"))
    got_avg = moving_mean(df, "v", ["grp"], [F.col("day"), F.col("id")], buckets, preceding, "m").select("id", "m")
    assert_rows_match([tuple(r) for r in got_avg.collect()], [tuple(r) for r in want_avg.collect()])


@SLOW
@given(keys=st.lists(st.sampled_from([0, 0, 0, 1, 2, None]), min_size=1, max_size=60),
       hot=st.lists(st.sampled_from([0, 1, 5]), max_size=2), buckets=st.integers(1, 6))
def test_salted_join_matches_plain_join(spark, keys, hot, buckets):
    left = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, i long")
    right = spark.createDataFrame([(k, j) for k in [0, 1, 3, None] for j in range(2)], "k long, j long")
    plain = [tuple(r) for r in left.join(right, "k").select("k", "i", "j").collect()]
    salted = [tuple(r) for r in salted_join(left, right, "k", hot, buckets, salt_by=["i"]).select("k", "i", "j").collect()]
    assert Counter(salted) == Counter(plain)


totals = st.lists(st.tuples(st.sampled_from([1, 2, None]), st.one_of(st.none(), st.integers(-3000, 3000))),
                  min_size=1, max_size=50)


@SLOW
@given(points=totals)
def test_bucketed_dense_ranks_match_window(spark, points):
    from tessera.operators.ranking import dense_ranks, magnitude_buckets

    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(points)], "g long, v long, i long")
    got = dense_ranks(df, ["g"], "v", "a", "d", buckets=magnitude_buckets(F.col("v"))).select("i", "a", "d")
    w = Window.partitionBy("g")
    want = df.select("i", F.dense_rank().over(w.orderBy(F.col("v").asc_nulls_first())).alias("a"),
                     F.dense_rank().over(w.orderBy(F.col("v").desc_nulls_last())).alias("d"))
    assert_rows_match([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
