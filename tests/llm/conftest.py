import os

import pytest
from pyspark.sql import DataFrame

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

# Columns that carry the names operators use inside.
CLASHING = {name: "x" for name in ("node", "family", "hash", "size", "kept", "content", "rules",
                                   "found", "class", "part", "copies", "text_key", "copy", "n")}


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text[, lang, source]) rows, with columns of clashing names."""
    def make(rows: list[tuple], **extra) -> DataFrame:
        full = [tuple(r) + (None,) * (4 - len(r)) + tuple(CLASHING.values()) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, "
                                     + ", ".join(f"{c} string" for c in CLASHING))
    return make


@pytest.fixture(scope="session")
def documents(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet").cache()
