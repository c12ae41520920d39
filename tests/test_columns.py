import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions.columns import exact_text, format_day


def test_days_and_times_as_text(spark):
    rows = spark.createDataFrame(
        [(dt.date(2024, 2, 29), dt.datetime(2024, 12, 30, 23, 59, 59, 500000)),
         (dt.date(999, 1, 1), dt.datetime(2025, 1, 1)), (None, None)],
        "day date, at timestamp_ntz")
    text = rows.select(exact_text("day", rows.schema["day"].dataType),
                       format_day(F.col("at")), exact_text("at", rows.schema["at"].dataType))
    assert [tuple(r) for r in text.collect()] == [
        ("2024-02-29", "2024-12-30", "2024-12-30 23:59:59.500000"),
        ("0999-01-01", "2025-01-01", "2025-01-01 00:00:00.000000"), (None, None, None)]
