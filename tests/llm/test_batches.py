import pyarrow as pa
from pyspark.sql.types import LongType, StructField

from ledgerwatch.llm.batches import PART_BYTES, add_columns


def test_long_rows_are_computed_in_parts(spark):
    def start():
        return lambda batch: [pa.array([batch.nbytes] * batch.num_rows, pa.int64())]

    docs = spark.range(0, 24, 1, 1).selectExpr("id", "repeat('x', 1000000) AS text")
    found = add_columns(docs, [StructField("together", LongType())], start).select("id", "together").collect()
    assert sorted(r.id for r in found) == list(range(24))
    assert max(r.together for r in found) <= PART_BYTES
