"""Running a function over Arrow batches of one column while keeping the other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MAX_BATCH_BYTES = 16 << 20


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [v or b"" for v in column.cast(pa.large_binary()).to_pylist()]


def parts(batch: pa.RecordBatch, limit: int = MAX_BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``limit`` bytes, one row at least."""
    rows = max(1, int(batch.num_rows * limit / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def append_columns(df: DataFrame, source: str, added: T.StructType,
                   compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """Add the columns that ``compute`` makes from column ``source``.

    Every other column stays; one whose name an added column takes is replaced.
    """
    new = {f.name.lower() for f in added}
    kept = [f for f in df.schema if f.name.lower() not in new]
    names = [f.name for f in kept] + added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in parts(whole):
                columns = [batch.column(f.name) for f in kept]
                yield pa.RecordBatch.from_arrays(
                    columns + compute(batch.column(source)), names=names)

    return df.mapInArrow(run, T.StructType(kept + list(added)))
