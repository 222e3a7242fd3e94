"""Sums of vectors over all rows: each task adds up one vector, and Spark adds up the tasks'."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that are turned into vectors at once.
TOGETHER = 2048


def vector_sum(rows: DataFrame, columns: list[str], size: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of`` over all rows: ``size`` numbers, whatever the number of rows.

    ``of`` takes a matrix of some rows' ``columns`` as doubles, nulls as NaN, and returns
    the sum of their vectors. Without rows the sum is 0.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            matrix = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
            for first in range(0, len(matrix), TOGETHER):
                total += of(matrix[first : first + TOGETHER])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "value"])

    doubles = rows.select(*(F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)))
    sums = doubles.mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    out = np.zeros(size)
    for row in sums.collect():
        out[row.place] = row.value
    return out
