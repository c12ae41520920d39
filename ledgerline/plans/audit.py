"""What changed in the source tables between two days, value by value."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import exact_text
from ledgerline.functions.latest import UPDATE_TS, as_of, next_midnight
from ledgerline.schemas import SPECS
from ledgerline.sources.tables import read_source


def changed_values(source: DataFrame, table: str, earlier: dt.date, later: dt.date) -> DataFrame:
    """Per key of one change record, the columns that differ between its images of two days.

    Both images come from one aggregation, so the records are shuffled once.  A key that
    only the later day has gives one ``added`` row; one that changed back gives none.
    """
    spec = SPECS[table]
    values = [c for c in spec.columns if c not in spec.key and c != UPDATE_TS]
    image = F.struct(UPDATE_TS, *values)

    def image_of(day: dt.date) -> Column:
        return F.max(F.when(F.col(UPDATE_TS) < next_midnight(day), image))

    types = {f.name: f.dataType for f in spec.schema.fields}

    def difference(column: str) -> Column:
        old, new = F.col("old")[column], F.col("new")[column]
        return F.when(~old.eqNullSafe(new), F.struct(
            F.lit(column).alias("column_name"), F.lit("changed").alias("change"),
            exact_text(old, types[column]).alias("old_value"),
            exact_text(new, types[column]).alias("new_value")))

    nothing = F.lit(None).cast(T.StringType())
    added = F.array(F.struct(F.lit("").alias("column_name"), F.lit("added").alias("change"),
                             nothing.alias("old_value"), nothing.alias("new_value")))
    images = (as_of(source, max(earlier, later)).dropna(subset=list(spec.key))
              .groupBy(*spec.key).agg(image_of(earlier).alias("old"), image_of(later).alias("new"))
              .where(F.col("new").isNotNull()))
    changes = F.when(F.col("old").isNull(), added).otherwise(
        F.array_compact(F.array(*[difference(c) for c in values])))
    return (images.select(F.lit(spec.source_table).alias("table_name"),
                          F.concat_ws("|", *[F.col(k).cast("string") for k in spec.key])
                          .alias("row_key"),
                          F.explode(changes).alias("c"))
            .select("table_name", "row_key", "c.column_name", "c.change", "c.old_value",
                    "c.new_value"))


def source_change_audit(spark: SparkSession, source_dir: str,
                        earlier: dt.date = dt.date(2024, 7, 1),
                        later: dt.date = dt.date(2024, 11, 15)) -> DataFrame:
    """Every value that differs between two days' snapshots of the eight source tables."""
    return reduce(DataFrame.unionByName, [
        changed_values(read_source(spark, source_dir, t), t, earlier, later) for t in SPECS])
