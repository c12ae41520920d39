from helpers import frame, ts
from ledgerline.functions.latest import current_as_of, earliest_per_key, latest_per_key


def test_latest_image_breaks_ties_by_greatest_row_with_null_lowest(spark):
    rows = [
        {"productline": "Cars", "create_timestamp": ts(1), "update_timestamp": ts(2)},
        {"productline": "Cars", "create_timestamp": None, "update_timestamp": ts(3)},
        {"productline": "Cars", "create_timestamp": ts(2), "update_timestamp": ts(3)},
        {"productline": "Cars", "create_timestamp": ts(2), "update_timestamp": ts(3)},
        {"productline": "Ships", "create_timestamp": None, "update_timestamp": ts(5)},
    ]
    out = {r["productline"]: r for r in
           latest_per_key(frame(spark, "productlines", rows), ["productline"]).collect()}
    assert out["Cars"]["update_timestamp"] == ts(3)
    assert out["Cars"]["create_timestamp"] == ts(2)
    assert out["Ships"]["create_timestamp"] is None


def test_as_of_cutoff_is_end_of_day(spark):
    import datetime as dt
    rows = [{"productline": "Cars", "create_timestamp": ts(1), "update_timestamp": ts(1, 23)},
            {"productline": "Cars", "create_timestamp": ts(9), "update_timestamp": ts(2, 0)}]
    out = current_as_of(frame(spark, "productlines", rows), ["productline"],
                        dt.date(2024, 7, 1)).collect()
    assert [r["create_timestamp"] for r in out] == [ts(1)]


def test_earliest_image_keeps_greatest_of_tied_rows(spark):
    rows = [{"productline": "Cars", "create_timestamp": ts(1), "update_timestamp": ts(4)},
            {"productline": "Cars", "create_timestamp": ts(3), "update_timestamp": ts(4)},
            {"productline": "Cars", "create_timestamp": ts(5), "update_timestamp": ts(6)}]
    out = earliest_per_key(frame(spark, "productlines", rows), ["productline"]).collect()
    assert [(r["create_timestamp"], r["update_timestamp"]) for r in out] == [(ts(3), ts(4))]


def test_batch_stamps_do_not_move_with_the_session_time_zone(spark):
    import datetime as dt
    from ledgerline.functions.columns import batch_stamps
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = spark.range(1).select(*batch_stamps(3, dt.date(2024, 11, 15),
                                                      dt.datetime(2024, 11, 15))).first()
            assert row["dw_create_timestamp"] == dt.datetime(2024, 11, 15)
            assert row["etl_batch_date"] == dt.date(2024, 11, 15)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
