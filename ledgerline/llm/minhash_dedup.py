"""Near-duplicate documents by SuperMinHash signatures, banding and verified links.

SuperMinHash gives every shingle a random permutation of the signature's places and lets
round j offer ``j + random`` to the j-th of them.  The places of one shingle are thus
never hit twice in a round, which lowers the estimate's variance, and rounds stop as soon
as no later one can lower any place: after a round or two for a long text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.materialize import materialize
from ledgerline.llm.batches import parts, text_bytes
from ledgerline.llm.grouping import families, linked_items
from ledgerline.llm.words import scramble, window_hashes, word_hashes

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# A pair at 80% similarity shares none of the bands with a chance of 0.02%.
BANDS, ROWS = 36, 7
CHUNK = 4096   # shingles whose permutations are held at a time
_STEP = np.uint64(0x9E3779B97F4A7C15)
_TURNS = np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * _STEP
_ROUND_BITS = np.uint64(40)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a text of fewer words is one shingle."""
    words = word_hashes(text.lower())
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(size, len(words))))


def super_minhash(shingles: np.ndarray, places: int = BANDS * ROWS) -> np.ndarray:
    """Signature of a non-empty set: round in the high bits, random value below."""
    signature = np.full(places, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), CHUNK):
        seeds = shingles[start:start + CHUNK]
        row, order = np.arange(len(seeds)), None
        for turn in range(places):
            floor = np.uint64(turn) << _ROUND_BITS
            if (signature < floor).all():
                break
            drawn = scramble(seeds + _TURNS[turn])
            pick = turn + ((drawn & np.uint64(0xFFFFFF)) % np.uint64(places - turn)).astype(np.int64)
            if turn == 0:
                place, first = pick, pick
            else:
                if order is None:
                    order = np.tile(np.arange(places, dtype=np.int16), (len(seeds), 1))
                    order[row, first] = 0
                    order[:, 0] = first
                place = order[row, pick].astype(np.int64)
                order[row, pick] = order[:, turn]
            np.minimum.at(signature, place, floor | (drawn >> np.uint64(24)))
    return signature


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit bucket per band of the signature."""
    rows = signature.reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64) * _STEP
    for i in range(ROWS):
        key = scramble((key ^ rows[:, i]) * _STEP + np.uint64(i))
    return key


def _text_key(text: Column) -> Column:
    """Stands for a text, so that exact copies are hashed into buckets as one."""
    return F.unhex(F.md5(F.coalesce(text.cast("binary"), F.lit(b""))))


def _signed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in parts(whole):
            sets = [shingle_set(t, size) for t in text_bytes(batch.column("text"))]
            keys = [band_keys(super_minhash(s)).view(np.int64) if len(s) else s for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("node"),
                 pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "node", "n_shingles", "buckets"])


def _with_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in parts(whole):
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("family"),
                 pa.array([shingle_set(t, size).tobytes()
                           for t in text_bytes(batch.column("text"))], pa.binary())],
                names=["node", "family", "item"])


def similar(lefts: Sequence[bytes], rights: Sequence[bytes], min_percent: int) -> np.ndarray:
    """Which sets have 100 * intersection >= min_percent * union."""
    right = [np.frombuffer(r, np.uint64) for r in rights]
    sizes = np.array([len(r) for r in right])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values, where = np.unique(np.concatenate(right), return_inverse=True)
    out = np.zeros((len(lefts), len(rights)), dtype=bool)
    for i, item in enumerate(lefts):
        left = np.frombuffer(item, np.uint64)
        at = np.minimum(np.searchsorted(values, left), len(values) - 1)
        marked = np.zeros(len(values), dtype=np.int64)
        marked[at[values[at] == left]] = 1
        common = np.add.reduceat(marked[where], starts)
        out[i] = 100 * common >= min_percent * (len(left) + sizes - common)
    return out


def _grouped(docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Per row doc_id, node (stands for its text), n_shingles and root (node naming its group)."""
    keyed = docs.select("doc_id", "text", _text_key(F.col("text")).alias("node"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = materialize(keyed.mapInArrow(
        lambda batches: _signed(batches, shingle_words),
        f"doc_id {kind}, node binary, n_shingles long, buckets array<bigint>"))
    family = families(signed.select(F.explode("buckets").alias("bucket"), "node"))

    # One document stands for each text; joining on both columns spreads the copies.
    chosen = signed.groupBy("node").agg(F.min("doc_id").alias("id")).join(family, "node")
    texts = keyed.join(chosen.withColumnRenamed("node", "key"),
                       (F.col("node") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")))
    members = texts.select("node", "family", "text").mapInArrow(
        lambda batches: _with_sets(batches, shingle_words),
        "node binary, family binary, item binary").withColumn("weight", F.lit(1).cast("long"))
    groups = linked_items(members, lambda a, b: similar(a, b, min_percent)).select("node", "root")

    return signed.select("doc_id", "node", "n_shingles").join(groups, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          min_percent: int = MIN_PERCENT) -> DataFrame:
    """Group the documents (doc_id, text) whose shingle sets are similar enough.

    Returns per row doc_id, text_key (of the text), n_shingles, component_id (smallest
    doc_id reachable over links) and kept (is it that document).  Letters A-Z count as
    a-z.  Texts that are null or have no words are linked with nothing.  A null doc_id
    never names a component unless all its members have none; repeated rows and repeated
    ids are judged by each row's own text.  Candidate texts are those that chains of
    shared bands connect; every link is confirmed on full sets.
    """
    placed = _grouped(docs, shingle_words, min_percent)
    names = placed.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    component = F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("doc_id"))
    return (placed.join(names, "root", "left")
            .select("doc_id", F.col("node").alias("text_key"), "n_shingles",
                    component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         min_percent: int = MIN_PERCENT) -> DataFrame:
    """One document of each group, that of the smallest doc_id, with all its columns.

    Rows that repeat both doc_id and text are one document, also where the text has no words.
    """
    placed = _grouped(docs, shingle_words, min_percent)
    first = placed.where("n_shingles > 0").groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node")).alias("first"))
    kept = first.select("first.doc_id", "first.node").unionByName(
        placed.where("n_shingles = 0").select("doc_id", "node"))
    # Compared as structs, in which nulls are equal.
    rows = docs.select(F.struct("*").alias("doc"),
                       F.struct("doc_id", _text_key(F.col("text")).alias("node")).alias("row"))
    return (rows.join(kept.select(F.struct("doc_id", "node").alias("row")), "row", "left_semi")
            .dropDuplicates(["row"]).select("doc.*"))
