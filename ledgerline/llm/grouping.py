"""Connected components, and groups of linked items found through shared buckets.

Nothing here is collected to the driver, and no task gets more than two tiles of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.materialize import materialize

TILE_ITEMS = 128          # items of a family compared in one block
TILE_BYTES = 4 << 20      # and about how many bytes of them

Link = Callable[[Sequence[bytes], Sequence[bytes]], np.ndarray]


def components(edges: DataFrame) -> DataFrame:
    """(node, root) of every node in ``edges`` (a, b): root is the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its larger neighbours
    to its smallest one, then its smaller neighbours.  The number of rounds grows with
    the logarithm of the longest chain.  Edges from a node to itself or to null count for
    nothing.
    """
    edges = materialize(_falling(edges.select("a", "b")))
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
        now = tuple(state.first())
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
            "a", F.least("a", "low").alias("low"))
        edges = _falling(both.where("b > a").join(lowest, "a").select(
            F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        handed = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(_falling(handed.unionByName(lowest.withColumnRenamed("low", "b"))))


def _falling(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, from the larger node to the smaller."""
    return (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where("a > b").distinct())


def families(hashed: DataFrame) -> DataFrame:
    """(node, family) of nodes that chains of shared buckets connect; hashed: (bucket, node).

    Each bucket only ties its nodes to its smallest one, so a bucket gives as many edges
    as it has nodes.  Nodes that share no bucket with another node are left out.
    """
    hubs = (hashed.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("top"))
            .where("hub < top").select("bucket", "hub"))
    ties = hashed.join(hubs, "bucket").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    return components(ties).withColumnRenamed("root", "family")


def roots(linked: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each index over a symmetric matrix of links."""
    root = np.arange(len(linked))
    parent = np.where(linked.any(1), np.minimum(linked.argmax(1), root), root)
    root = parent
    while True:
        reach = np.where(linked, root[None, :], len(root)).min(1, initial=len(root))
        new = np.minimum(root, reach)
        new = np.minimum(new, new[new])
        if (new == root).all():
            return root
        root = new


def linked_items(members: DataFrame, link: Link) -> DataFrame:
    """Compare the items of each family in blocks; returns (node, root, n_links).

    members: (node, family, item binary, weight long).  ``link(lefts, rights)`` gives a
    matrix of who is linked.  root is the smallest node reachable over links, n_links the
    weight of the other nodes linked directly.  A family is cut into tiles and each pair of
    tiles is one task's block, so every pair of items is compared exactly once and only
    sums and spanning links leave the block.
    """
    sizes = members.groupBy("family").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / TILE_ITEMS),
                   F.ceil(F.sum(F.length("item")) / TILE_BYTES)).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    placed = (members.join(sizes, "family").withColumn("tile", tile)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .select("family", F.least("tile", "other").alias("low"),
                      F.greatest("tile", "other").alias("high"), "tile", "node", "item", "weight"))
    kind = members.schema["node"].dataType
    out = T.StructType([T.StructField("node", kind), T.StructField("root", kind),
                        T.StructField("n_links", T.LongType())])

    def compare(block: pa.Table) -> pa.Table:
        tiles, node = block["tile"].to_numpy(), block["node"].combine_chunks()
        weight, items = block["weight"].to_numpy(), block["item"].to_pylist()
        left = np.flatnonzero(tiles == block["low"][0].as_py())
        right = np.flatnonzero(tiles == block["high"][0].as_py())
        linked = np.zeros((len(tiles), len(tiles)), dtype=bool)
        if len(left) and len(right):
            found = link([items[i] for i in left], [items[i] for i in right])
            linked[np.ix_(left, right)] = found
            linked |= linked.T
        np.fill_diagonal(linked, False)
        return pa.table({"node": node, "root": node.take(pa.array(roots(linked))),
                         "n_links": pa.array(linked @ weight, pa.int64())})

    found = materialize(placed.groupBy("family", "low", "high").applyInArrow(compare, out)
                        .where("n_links > 0"))
    joined = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    return found.groupBy("node").agg(F.sum("n_links").alias("n_links")).join(joined, "node")
