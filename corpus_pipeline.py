"""Turn a raw corpus into piece ids ready for training, in five stored stages.

``run(spark, tables)`` reads the tables ``documents``, ``labels`` and ``benchmark``
in a folder. Each stage works on all documents that the one before it kept, and
is written under ``spark.checkpoint.dir`` before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.llm.decontamination import without_benchmark_documents
from ledgerwatch.llm.language import documents_with_language
from ledgerwatch.llm.near_duplicates import without_near_duplicates
from ledgerwatch.llm.piece_encoding import encoded_documents
from ledgerwatch.llm.quality import good_documents
from ledgerwatch.session import materialize

STAGES = [
    ("quality rules", good_documents),
    ("language", documents_with_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_documents),
    ("piece encoding", encoded_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table and return the encoded documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
