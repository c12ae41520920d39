from pyspark.sql import functions as F

from ledgerline.operators.keys import rank_by_key


def test_ranks_equal_a_global_row_number_whatever_the_partitioning(spark):
    keys = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("k"))
    expected = {k * 7 + 3: k + 1 + 10 for k in range(5000)}
    for parts in (1, 13):
        got = rank_by_key(keys.repartition(parts), "k", "rid", offset=10).collect()
        assert {r["k"]: r["rid"] for r in got} == expected


def test_text_keys_rank_in_binary_order(spark):
    words = ["b", "B", "a ", "a", "Zz", "ab", "S18_1000", "S99_0000"]
    df = spark.createDataFrame([(w,) for w in words], "k string")
    got = {r["k"]: r["rid"] for r in rank_by_key(df, "k", "rid").collect()}
    ordered = sorted(words, key=lambda w: w.encode())
    assert got == {w: i + 1 for i, w in enumerate(ordered)}


def test_far_off_keys_and_shared_prefixes_still_spread_over_tasks(spark):
    numbers = spark.range(20000).select(F.when(F.col("id") == 0, 10**15).otherwise(F.col("id")).alias("k"))
    texts = spark.range(20000).select(F.format_string("same prefix %06d", "id").alias("k"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    was = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")   # these few rows would share a task otherwise
    try:
        for keys in (numbers, texts):
            ranked = rank_by_key(keys, "k", "rid")
            per_task = [r["count"] for r in
                        ranked.groupBy(F.spark_partition_id().alias("task")).count().collect()]
            assert len(per_task) > 1 and max(per_task) < 20000 * 0.6
            assert [r["rid"] for r in ranked.orderBy("k").collect()] == list(range(1, 20001))
    finally:
        spark.conf.set(coalesce, was)
