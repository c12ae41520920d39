"""The fourteen tables row by row, and summaries that are only ever appended."""

from pyspark.sql import functions as F

from helpers import data_dir
from ledgerline.plans import daily, loads


def test_appended_summary_counts_every_day_twice(spark):
    twice = daily.daily_summary_append_mode(spark, data_dir("sf0.001")).cache()
    pairs = twice.groupBy("summary_date", "customernumber").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("dw_create_timestamp").alias("loads"),
        F.count_distinct(F.struct(*twice.columns[:-3], *twice.columns[-2:])).alias("kinds"))
    assert pairs.count() > 0 and pairs.where("n <> 2 OR loads <> 2 OR kinds <> 1").isEmpty()
