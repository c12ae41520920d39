import datetime as dt

from helpers import frame, money, ts
from ledgerline.functions.latest import current_as_of
from ledgerline.operators.history import history_over_batches, history_schema, history_step
from ledgerline.operators.upsert import empty_frame
from ledgerline.plans.history import product_history
from ledgerline.plans.restatement import Versions
from ledgerline.schemas import MONEY


def _calendar(spark, days):
    return spark.createDataFrame([(i + 1, dt.date(2024, 7, x), f"s{x}") for i, x in enumerate(days)],
                                 "etl_batch_no int, etl_batch_date date, source_snapshot string")


def _customers(spark):
    rows = []
    for n, seq in ((1, [(1, 100), (2, 200), (3, 200)]), (2, [(1, 50)]),
                   (3, [(1, None), (2, 100)]), (4, [(2, 70), (3, None), (4, 90)])):
        for day, limit in seq:
            rows.append({"customernumber": n, "creditlimit": money(limit),
                         "create_timestamp": ts(1), "update_timestamp": ts(day, 9)})
    return frame(spark, "customers", rows)


def _replay(spark, images, days):
    hist = empty_frame(spark, history_schema("customernumber", images.schema["customernumber"]
                                             .dataType, "creditlimit", MONEY))
    for i, x in enumerate(days):
        day = dt.date(2024, 7, x)
        cur = current_as_of(images, ["customernumber"], day)
        hist = history_step(hist, cur, "customernumber", "creditlimit", i + 1, day,
                            dt.datetime.combine(day, dt.time()))
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    return hist


def test_close_and_open_in_the_same_batch(spark):
    images = _customers(spark)
    out = history_over_batches(images, "customernumber", "creditlimit",
                               _calendar(spark, [1, 2, 3, 4]), dt.date(2024, 7, 4))
    first = sorted((r["effective_from_date"].day, r["effective_to_date"], r["creditlimit"])
                   for r in out.where("customernumber = 1").collect())
    assert first == [(1, dt.date(2024, 7, 2), money(100)), (2, None, money(200))]
    # A version starting from NULL never closes: NULL to 100 is no change.
    assert out.where("customernumber = 3").count() == 1
    # A NULL current value closes nothing; the later 90 closes 70.
    fourth = sorted((r["effective_from_date"].day, r["creditlimit"])
                    for r in out.where("customernumber = 4").collect())
    assert fourth == [(2, money(70)), (4, money(90))]


def test_one_pass_equals_replaying_each_batch(spark):
    images = _customers(spark)
    days = [1, 2, 3, 4]
    once = history_over_batches(images, "customernumber", "creditlimit", _calendar(spark, days),
                                dt.date(2024, 7, 4))
    replay = _replay(spark, images, days)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, replay.select(*once.columns)
                                                             .collect()))


def test_each_key_has_one_active_version(spark):
    out = history_over_batches(_customers(spark), "customernumber", "creditlimit",
                               _calendar(spark, [1, 2, 3, 4]), dt.date(2024, 7, 4))
    active = out.where("dw_active_record_ind = 1").groupBy("customernumber").count().collect()
    assert sorted(r["customernumber"] for r in active) == [1, 2, 3, 4]
    assert all(r["count"] == 1 for r in active)


def test_product_loads_once_its_line_has_arrived(spark, tmp_path):
    """Made-up rows: a line that arrives late, a product that changes to a known line, and one
    whose line never comes."""
    rows = {"products": [dict(productcode="A", productline="Late", msrp=money(5), update_timestamp=ts(1)),
                         dict(productcode="B", productline="None", msrp=money(1), update_timestamp=ts(1)),
                         dict(productcode="B", productline="Cars", msrp=money(2), update_timestamp=ts(3)),
                         dict(productcode="C", productline="None", msrp=money(3), update_timestamp=ts(1)),
                         dict(productcode="D", productline="Cars", msrp=money(4), update_timestamp=ts(1)),
                         dict(productcode="D", productline="None", msrp=money(6), update_timestamp=ts(2))],
            "productlines": [dict(productline="Cars", update_timestamp=ts(1)),
                             dict(productline="Late", update_timestamp=ts(2))]}
    for table, made in rows.items():
        frame(spark, table, made).write.parquet(f"{tmp_path}/src_{table}.parquet")
    spark.createDataFrame([(n, ts(n).date(), "s") for n in (1, 2, 3)],
                          "etl_batch_no int, etl_batch_date date, source_snapshot string"
                          ).write.parquet(f"{tmp_path}/batch_calendar.parquet")
    found = [(r["productcode"], r["msrp"], r["create_etl_batch_no"], r["update_etl_batch_no"])
             for r in product_history(spark, str(tmp_path)).orderBy("productcode", "effective_from_date").collect()]
    assert found == [("A", money(5), 2, None), ("B", money(2), 3, None),
                     ("D", money(4), 1, 2), ("D", money(6), 2, None)]


def test_versions_shuffle_the_images_once(spark, small_dir):
    versions = Versions(spark, small_dir, dt.date(2024, 12, 31)).of("orders", "status")
    plan = versions._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
