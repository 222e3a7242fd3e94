"""Small file operations through Hadoop's FileSystem, so any shared store works."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedFiles:
    def __init__(self, spark: SparkSession):
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self.jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return fs.exists(p)

    def touch(self, path: str) -> None:
        """Create an empty marker file; an existing one is left as it is."""
        p, fs = self._fs(path)
        if not fs.exists(p):
            fs.create(p, False).close()

    def list_names(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p))

    def stamps(self, path: str) -> list[tuple[str, int, int]]:
        """(path, size, time of change) of every file under ``path``; none if it does not exist."""
        p, fs = self._fs(path)
        found = []
        files = fs.listFiles(p, True) if fs.exists(p) else None
        while files and files.hasNext():
            status = files.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
        return sorted(found)


def new_attempt(prefix: str) -> str:
    """A fresh, never reused folder name."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"
