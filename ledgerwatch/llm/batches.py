"""Add columns to a DataFrame from a function over its Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Bytes of rows that are computed and handed on together, about.
PART_BYTES = 1 << 22


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows, so that memory does not grow with the length of its texts."""
    rows = max(1, batch.num_rows * PART_BYTES // max(batch.nbytes, 1))
    for first in range(0, batch.num_rows, rows):
        yield batch.slice(first, rows)


def add_columns(
    df: DataFrame, fields: list[StructField], start: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]]
) -> DataFrame:
    """Append ``fields`` to ``df``; input columns with the same names are replaced.

    ``start`` runs once per task and returns the function that computes the new
    arrays of a batch, so models and caches are built once and live as long as
    the task. Batches of long rows are computed in parts.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    positions = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in new]
    names = [f.name for f in [*kept, *fields]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in _parts(batch):
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in positions), *compute(part)], names)

    return df.mapInArrow(run, StructType([*kept, *fields]))


def keep_rows(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The rows of ``docs`` for which ``condition`` holds on the columns that ``judge`` adds.

    All columns but ``text`` go under other names meanwhile, so the columns of
    ``docs`` come back as they were even if some share a name with added ones.
    """
    names = {c: "text" if c == "text" else f"own_column_{i}" for i, c in enumerate(docs.columns)}
    judged = judge(docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items())))
    return judged.where(condition).select(*(F.col(n).alias(c) for c, n in names.items()))
