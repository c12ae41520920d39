"""Sets of numbers that are stored, united and counted."""

from ledgerline.operators.distinct import distinct_sets, set_size, union_sets


def test_united_sets_count_every_number_once(spark):
    rows = spark.createDataFrame(
        [("a", 1, n) for n in (0, 63, 64, 64, 10**12, -1, None)] + [("a", 2, n) for n in (63, 65)] + [("b", 1, 5)],
        "name string, day int, number bigint")
    days = distinct_sets(rows, ["name", "day"], "number")
    counted = union_sets(days, ["name"]).select("name", set_size().alias("n")).groupBy("name").sum("n").collect()
    assert {r[0]: r[1] for r in counted} == {"a": 6, "b": 1}


def test_a_thinly_spread_set_takes_no_more_room_than_its_members(spark):
    rows = spark.range(1000).selectExpr("'a' AS name", "id * 40000 AS number")
    stored = distinct_sets(rows, ["name"], "number")
    assert stored.count() == 1000
    assert stored.schema["members"].dataType.simpleString() == "bigint"   # eight bytes a row
