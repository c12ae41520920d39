"""Mixing sources to target sizes by entropy balancing.

The mix that stays closest to the corpus in relative entropy, word by word, while every
source gives its target number of words, weighs a document by exp(multiplier of its
source).  The multipliers minimise the convex dual

    sum over sources of  size * exp(multiplier) - target * multiplier

by Newton's method.  Only source totals enter it, so one distributed aggregation over the
documents serves every iteration.  The rates are then rounded into whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.materialize import materialize

WEIGHTS = (3, 1, 2)       # of the sources by name, repeating
TOTAL_PERCENT = 150       # size of the mix, in percent of the corpus
MAX_REPEATS = 2
NEWTON_STEPS = 60         # enough for targets down to e**-50 of a source's size
PARTS = 64                # groups that one size class of a source is ranked in


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and 0x09-0x0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixing_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS,
                   total_percent: int = TOTAL_PERCENT, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source from (source, source_size).

    Sources in code-point order, null last, share the total by their weights.  None gets
    more than ``max_repeats`` times its size; what is over is shared again by weight.  That
    ends where sources are full up to some level of size per weight, which running sums in
    the order of that level find directly.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights)))
    full = Window.orderBy("level", F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    limit = F.col("source_size") * F.lit(max_repeats)
    offered = (F.sum("source_size").over(everything) * F.lit(total_percent / 100)
               - F.coalesce(F.sum("most").over(before), F.lit(0)))
    shared = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1))
            .withColumn("most", limit).withColumn("level", F.col("most") / F.col("weight"))
            .withColumn("share", offered / shared)
            # From the first source that does not fill up, all get the same per weight.
            .withColumn("share", F.first(F.when(F.col("share") <= F.col("level"), F.col("share")),
                                          ignorenulls=True)
                        .over(full.rowsBetween(Window.unboundedPreceding, 0)))
            .select("source", "source_size",
                    F.coalesce(F.least(F.col("share") * F.col("weight"), F.col("most").cast("double")),
                               F.col("most").cast("double")).alias("target")))


def newton_rate(size: Column, target: Column, max_repeats: int) -> Column:
    """exp(multiplier) where the dual of one source is smallest."""
    def step(multiplier: Column, _: Column) -> Column:
        value = size * F.exp(multiplier)
        return multiplier - (value - target) / value

    solved = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), step)
    return F.when((size > 0) & (target > 0),
                  F.least(F.exp(solved), F.lit(float(max_repeats)))).otherwise(0.0)


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS,
                total_percent: int = TOTAL_PERCENT, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document of (doc_id, source, text).

    Returns per row doc_id, source, size (words), source_size, target (of its source, in
    words), rate and copies.  Null or empty texts have size 0 and are never taken; null is
    a source of its own.  Copies are the rate rounded up or down: in each source, classes
    of similar size in turn, largest first, take as many copies as their rate asks plus what
    rounding left over before, evenly over the class.  Reruns give the same result, except
    that equal (doc_id, source, size) rows may trade places.
    """
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = mixing_targets(totals, weights, total_percent, max_repeats).withColumn(
        "rate", newton_rate(F.col("source_size"), F.col("target"), max_repeats))

    # Size classes 8% wide keep the number of classes small whatever the number of rows.
    group = F.floor(F.log(F.greatest("size", F.lit(1))) / F.log(F.lit(1.08))).cast("int")
    classed = sized.withColumns({"class": group, "part": F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))})
    cells = classed.groupBy("source", "class", "part").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    per_class = (cells.groupBy("source", "class")
                 .agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
                 .join(rates.withColumnRenamed("source", "_source"),
                       F.col("source").eqNullSafe(F.col("_source")))
                 .groupBy("source", "source_size", "target", "rate")
                 .agg(F.sort_array(F.collect_list(F.struct("class", "n", "words")), False)
                      .alias("classes")))

    def take(state: Column, c: Column) -> Column:
        wanted = state["left"] + c["words"] * F.col("rate")
        copies = F.when(c["words"] > 0, F.least(
            F.greatest(F.round(wanted * c["n"] / F.greatest(c["words"], F.lit(1))), F.lit(0.0)),
            (c["n"] * max_repeats).cast("double"))).otherwise(0.0)
        return F.struct(
            (wanted - copies * c["words"] / c["n"]).alias("left"),
            F.concat(state["taken"], F.array(F.struct(
                c["class"].alias("class"), c["n"].alias("class_n"),
                copies.cast("long").alias("class_copies")))).alias("taken"))

    start = F.struct(F.lit(0.0).alias("left"), F.array().cast(
        "array<struct<class:int,class_n:bigint,class_copies:bigint>>").alias("taken"))
    counts = per_class.select("source", "source_size", "target", "rate",
                              F.inline(F.aggregate("classes", start, take)["taken"]))
    earlier = Window.partitionBy("source", "class").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    plan = cells.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).select(
        F.col("source").alias("_source"), F.col("class").alias("_class"),
        F.col("part").alias("_part"), "earlier").join(
            counts, F.col("_source").eqNullSafe(F.col("source")) & (F.col("_class") == F.col("class"))
        ).drop("source", "class")

    inside = Window.partitionBy("source", "class", "part").orderBy("size", "doc_id")
    rank = F.col("earlier") + F.col("in_part")
    upto = lambda r: F.floor(r * F.col("class_copies") / F.col("class_n"))
    return (classed.withColumn("in_part", F.row_number().over(inside))
            .join(plan, F.col("source").eqNullSafe(F.col("_source"))
                  & (F.col("class") == F.col("_class")) & (F.col("part") == F.col("_part")))
            .select("doc_id", "source", "size", "source_size", "target", "rate",
                    F.when(F.col("size") > 0, upto(rank) - upto(rank - 1)).otherwise(0)
                    .cast("int").alias("copies")))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with all its columns."""
    mark = "_" * (1 + max(map(len, docs.columns)))   # longer than any name it could clash with
    taken = (mix_sources(docs, **options).where("copies > 0").groupBy("doc_id", "source", "size")
             .agg(F.max("copies")).toDF(*[mark + c for c in ("id", "source", "size", "copies")]))
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col(mark + "id"))
                      & F.col("source").eqNullSafe(F.col(mark + "source"))
                      & (word_count(F.col("text")) == F.col(mark + "size")))
            .withColumn(mark, F.explode(F.array_repeat(F.lit(1), F.col(mark + "copies"))))
            .select(docs.columns))
