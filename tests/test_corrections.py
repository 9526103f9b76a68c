"""Corrected deliveries, on small records made up for the test."""

from collections import Counter

from tessera.plans.corrections import match_corrections

FIELDS = ["account", "holder", "amount"]
SCHEMA = "account string, holder string, amount string, day int"


def _match(spark, first, second):
    found = match_corrections(spark.createDataFrame(first, SCHEMA), spark.createDataFrame(second, SCHEMA), FIELDS, ["account", "amount"], "day")
    return Counter((tuple(r.row), r.replaces and (*r.replaces[1:], r.replaces[0])) for r in found.collect())


def test_one_character_apart(spark):
    first = [("a1", "Ann", "10", 1), ("b1", "Bob", "20", 1), ("c1", "Cy", "", 1), ("d1", "Di", None, 1), ("e1", "Ed", "50", 1), ("f1", "Flo", "60", 2)]
    second = [("a1", "Ann", "100", 1), ("b", "Bob", "20", 1), ("c1", "Cy", "7", 1), ("d1", "Di", None, 1), ("e1", "Ed.", "50", 1), ("f1", "Flo", "61", 1)]
    # Holders are not corrected, and the last record is of another day.
    want = [*zip(second[:4], first[:4]), (second[4], None), (second[5], None)]
    assert _match(spark, first, second) == Counter(want)


def test_each_record_is_used_once(spark):
    same, near = ("a1", "Ann", "10", 1), ("a1", "Ann", "11", 1)
    found = _match(spark, [same] * 5, [same] * 3 + [near] * 4)
    assert found == Counter({(same, same): 3, (near, same): 2, (near, None): 2})


def test_records_with_one_partner_come_first(spark):
    # 12 could replace either, 2 only the second.
    second = [("a", "Ann", "12", 1), ("a", "Ann", "2", 1)]
    first = [("a", "Ann", "13", 1), ("a", "Ann", "22", 1)]
    assert _match(spark, first, second) == Counter(zip(second, first))


def test_empty_deliveries(spark):
    row = ("a1", "Ann", "10", 1)
    assert _match(spark, [], [row]) == Counter({(row, None): 1})
    assert not _match(spark, [row], [])
