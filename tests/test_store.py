import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from ledgerline.session import scratch_path
from ledgerline.sources.store import WarehouseStore


def test_the_version_committed_last_is_current_whatever_its_name(spark):
    store = WarehouseStore(spark, scratch_path(spark, uuid.uuid4().hex))
    schema = spark.range(0).schema
    read = lambda pending=None: [r["id"] for r in store.read("t", schema, pending).collect()]
    for value, version in ((1, "00000001-bbb"), (2, "00000001-aaa")):
        store.write_parts("t", spark.range(value, value + 1), F.lit(0), [0], version)
        assert read(version) == [value]
        store.commit(version)
        assert read() == [value]
    store.commit("00000001-bbb")   # committing again changes nothing
    assert read() == [2]


def test_a_partition_is_written_to_few_files(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path / "store"))
    rows = spark.range(0, 1000, 1, 8)
    store.write_parts("numbers", rows, F.col("id") % 3, [0, 1, 2, 3], "v1")
    store.commit("v1")
    leaves = store.current_leaves("numbers")
    assert len(leaves) == 3     # part 3 stayed empty
    for leaf in leaves:
        assert len([name for name in os.listdir(leaf) if name.endswith(".parquet")]) == 1
    assert store.read("numbers", rows.schema).agg(F.sum("id")).first()[0] == 499_500
