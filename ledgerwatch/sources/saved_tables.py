"""Named results that outlive a session: saved as a whole, loaded by name alone.

A name stands for a set of tables that belong together, such as the parts of a fitted
model. Saving writes all of them into a new folder and commits them with one marker
file, so readers see either the earlier set or the new one, and never a part of it.
"""

from __future__ import annotations

import hashlib
import os
import time

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.session import shared_root
from ledgerwatch.streaming.files import SharedFiles, new_attempt


class NothingSavedError(LookupError):
    """Nothing was saved under a name that a job needs."""

    def __init__(self, name: str):
        self.name = name
        super().__init__(f"nothing is saved under the name {name!r}")


def _folder(spark: SparkSession, name: str) -> str:
    return f"{shared_root(spark)}/ledgerwatch-saved/{name.strip('/')}"


def save_tables(spark: SparkSession, name: str, tables: dict[str, DataFrame]) -> None:
    """Save ``tables`` under ``name`` in place of what was saved there before.

    Earlier sets stay on disk until the folder's retention removes them, so a reader that
    has already loaded one can finish.
    """
    folder = _folder(spark, name)
    version = new_attempt(f"v{time.time_ns():020d}")
    for part, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{folder}/{version}/{part}")
    SharedFiles(spark).touch(f"{folder}/_saved/{version}")


def load_tables(spark: SparkSession, name: str, parts: list[str]) -> dict[str, DataFrame]:
    """The named parts of what was last saved under ``name``, all from one set."""
    folder = _folder(spark, name)
    versions = SharedFiles(spark).list_names(f"{folder}/_saved")
    if not versions:
        raise NothingSavedError(name)
    return {part: spark.read.parquet(f"{folder}/{versions[-1]}/{part}") for part in parts}


def name_for(tables_dir: str, what: str) -> str:
    """The name under which jobs over one folder of tables save ``what``."""
    path = os.path.normpath(tables_dir)
    return f"{os.path.basename(path)}-{hashlib.md5(path.encode()).hexdigest()[:10]}/{what}"
