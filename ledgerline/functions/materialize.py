"""Cutting lineage between steps that reuse a result many times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it in the session's checkpoint folder.

    The folder is shared on a cluster, so a lost executor costs only its running tasks.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
