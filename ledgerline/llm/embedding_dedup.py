"""Near-duplicate embeddings by cross-polytope hashing with several probes per table.

Vectors are rotated by random signs and fast Hadamard transforms.  The coordinate that
is largest in size, with its sign, names the nearest corner of the cross-polytope; four
such corners name a bucket, so that unrelated vectors hardly ever meet.  Each vector also goes to the bucket of its next-best corner,
so near pairs that a boundary parts still meet.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.materialize import materialize
from ledgerline.llm.batches import parts
from ledgerline.llm.grouping import families, linked_items
from ledgerline.llm.words import scramble

MIN_COSINE = 0.98
TABLES = 12
CORNERS = 4    # corners of independent rotations that name a bucket
TURNS = 3      # random signs and Hadamard transforms of one rotation


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    width, step = x.shape[1], 1
    while step < width:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]],
                     axis=2).reshape(len(x), width)
        step *= 2
    return x


def buckets(vectors: np.ndarray) -> np.ndarray:
    """Bucket keys of each row: for every table the nearest corners and the next-best ones."""
    width = max(2, 1 << max(0, vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(width).choice([-1.0, 1.0], (TABLES, CORNERS, TURNS, width))
    row, keys = np.arange(len(vectors)), []
    for table in range(TABLES):
        best, second, loss = [], [], []
        for corner in range(CORNERS):
            turned = padded
            for turn in range(TURNS):
                turned = hadamard(turned * signs[table, corner, turn])
            size = np.abs(turned)
            top = size.argmax(1)
            best.append(2 * top + (turned[row, top] < 0))
            height = size[row, top]
            size[row, top] = -1
            top = size.argmax(1)
            second.append(2 * top + (turned[row, top] < 0))
            loss.append((height - size[row, top]) / np.maximum(height, 1e-300))
        weakest = np.argmin(loss, axis=0)
        for probe in range(2):
            key = np.full(len(vectors), table, dtype=np.uint64)
            for corner in range(CORNERS):
                code = np.where((weakest == corner) & (probe == 1), second[corner], best[corner])
                key = scramble(key * np.uint64(4 * width + 1) + code.astype(np.uint64) + np.uint64(1))
            keys.append(key)
    return np.stack(keys, axis=1)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in parts(whole):
            vectors = [np.frombuffer(v) for v in batch.column("item").to_pylist()]
            widths = np.array([len(v) for v in vectors])
            for width in np.unique(widths):   # vectors of other lengths are never compared
                at = np.flatnonzero(widths == width)
                keys = buckets(np.stack([vectors[i] for i in at]))
                label = batch.column("label").take(pa.array(at)).cast(pa.int64()).to_numpy()
                keys = scramble(keys ^ scramble(label.astype(np.uint64) * np.uint64(2654435761)
                                                + np.uint64(width))[:, None])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)),
                     batch.column("node").take(pa.array(np.repeat(at, keys.shape[1])))],
                    names=["bucket", "node"])


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors in double precision, packed; leaves out those without a direction."""
    for whole in batches:
        for batch in parts(whole):
            packed = []
            for values in batch.column("embedding").to_pylist():
                x = np.array([np.nan if v is None else v for v in values or ()], dtype=np.float64)
                top = np.abs(x).max(initial=0)
                if top > 0 and np.isfinite(top):
                    x = x / top
                    packed.append((x / np.sqrt(x @ x)).tobytes())
                else:
                    packed.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(packed, pa.binary())],
                names=["vec_id", "label", "item"])


def near_vectors(lefts: Sequence[bytes], rights: Sequence[bytes], min_cosine: float) -> np.ndarray:
    """Which unit vectors have a cosine of at least ``min_cosine``."""
    out = np.zeros((len(lefts), len(rights)), dtype=bool)
    for width in {len(v) for v in lefts} & {len(v) for v in rights}:
        a = [i for i, v in enumerate(lefts) if len(v) == width]
        b = [i for i, v in enumerate(rights) if len(v) == width]
        left = np.stack([np.frombuffer(lefts[i]) for i in a])
        right = np.stack([np.frombuffer(rights[i]) for i in b])
        out[np.ix_(a, b)] = left @ right.T >= min_cosine
    return out


def near_duplicate_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors (vec_id, embedding, label) of one label that point the same way.

    Returns per row vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reachable) and kept (is it that vector).  Vectors that are null,
    empty, zero or hold null or non-finite components, and rows without a label or id,
    link with nothing; neither do vectors of different lengths.  Copies are compared as
    one and counted as many, a repeated row as one more copy.
    """
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    label = embeddings.schema["label"].dataType.simpleString()
    rows = embeddings.select("vec_id", "embedding", "label")
    units = materialize(rows.mapInArrow(_units, f"vec_id {kind}, label {label}, item binary"))
    usable = F.col("item").isNotNull() & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    classes = materialize(units.where(usable).groupBy("label", "item").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("weight")))
    family = families(classes.select("node", "label", "item").mapInArrow(
        _hashed, f"bucket long, node {kind}"))
    members = classes.join(family, "node").select("node", "family", "item", "weight")
    linked = linked_items(members, lambda a, b: near_vectors(a, b, min_cosine))
    of_class = classes.join(linked, "node", "left").select(
        "label", "item", (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("root"))
    lone = units.where(~usable).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    joined = units.where(usable).join(of_class, ["label", "item"]).select(
        "vec_id", "n_links", F.col("root").alias("component_id"))
    return joined.unionByName(lone).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
