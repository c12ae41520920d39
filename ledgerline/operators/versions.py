"""Validity intervals of change-record images and as-of lookups against them.

An as-of lookup ("the customer's latest image at or before the order's entry
time") is an equi-join on the entity key plus an interval test.  Images are
first folded into versions ``[valid_from, valid_to)`` with a small window per
entity, so each probe row matches at most one version.  The equi-join keeps
the probe side's hot keys splittable by adaptive skew handling (the version
side of a key is a handful of rows), unlike a union-and-carry-forward window,
which would put all probes of a hot key into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def image_versions(images: DataFrame, keys: Sequence[str], ts_col: str = "update_timestamp"
                   ) -> DataFrame:
    """One row per (key, image time): the image in force from that time until the next.

    Repeated rows count once and unequal rows sharing a time keep the greatest.
    Adds ``valid_from`` (the image time) and ``valid_to`` (the next image's time,
    NULL for the last).
    """
    keys = list(keys)
    dedup = _dedupe_by_time(images, keys, ts_col)
    w = Window.partitionBy(*keys).orderBy(ts_col)
    return (dedup.withColumn("valid_from", F.col(ts_col))
            .withColumn("valid_to", F.lead(ts_col).over(w)))


def _dedupe_by_time(images: DataFrame, keys: list[str], ts_col: str) -> DataFrame:
    """Per (key, time), the greatest row in column order (NULL lowest)."""
    rest = [c for c in images.columns if c not in keys and c != ts_col]
    packed = F.max(F.struct(*[F.col(c) for c in rest])).alias("_img") if rest else None
    if packed is None:
        return images.select(*keys, ts_col).distinct()
    return (images.groupBy(*keys, ts_col).agg(packed)
            .select(*keys, ts_col, *[F.col("_img")[c].alias(c) for c in rest])
            .select(*images.columns))


def as_of_lookup(probe: DataFrame, versions: DataFrame, keys: Sequence[str],
                 probe_time: Column, inclusive: bool = True) -> DataFrame:
    """Left-join each probe row to the version in force at ``probe_time``.

    With ``inclusive`` the version starts at or before the probe time; otherwise
    strictly before it.  Version columns are NULL when no version applies.
    """
    keys = list(keys)
    p = probe.withColumn("_probe_time", probe_time)
    v = versions.select(*[F.col(k).alias(f"_v_{k}") for k in keys],
                        *[F.col(c) for c in versions.columns if c not in keys])
    starts = (F.col("valid_from") <= F.col("_probe_time")) if inclusive \
        else (F.col("valid_from") < F.col("_probe_time"))
    ends = F.col("valid_to").isNull() | ((F.col("valid_to") > F.col("_probe_time")) if inclusive
                                         else (F.col("valid_to") >= F.col("_probe_time")))
    cond = [p[k] == F.col(f"_v_{k}") for k in keys]
    joined = p.join(v, [*cond, starts, ends], "left")
    return joined.drop("_probe_time", *[f"_v_{k}" for k in keys])
