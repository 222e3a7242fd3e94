"""Reuse of stored stages across jobs in one session.

Many reports read the same scored result set. Within a session, the stages of
one input (identified by its path, file sizes and modification times) and one
set of settings are computed once and shared by every job that needs them.
Stages are stored tables (see ``ledgerwatch.session.materialize``), so sharing
them is safe across jobs.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from ledgerwatch.streaming.files import SharedFiles

_lock = threading.Lock()
_entries: dict[tuple, Any] = {}


def shared_identity(spark: SparkSession, path: str) -> tuple:
    """``input_identity`` of a path that only Spark's own file systems can open."""
    files = SharedFiles(spark).stamps(path)
    return (path, tuple(files))


def input_identity(spark: SparkSession, path: str) -> tuple:
    """Path plus the size and modification time of every file under it."""
    local = path[5:] if path.startswith("file:") else path
    if "://" in local:
        return shared_identity(spark, path)
    if not os.path.exists(local):
        return (path,)
    if os.path.isfile(local):
        st = os.stat(local)
        return (os.path.abspath(local), ((os.path.basename(local), st.st_size, st.st_mtime_ns),))
    files = []
    for root, _, names in os.walk(local):
        for n in sorted(names):
            st = os.stat(os.path.join(root, n))
            files.append((n, st.st_size, st.st_mtime_ns))
    return (os.path.abspath(local), tuple(files))


def cached(spark: SparkSession, kind: str, inputs: list[str], params: tuple, build: Callable[[], Any]) -> Any:
    """The stage ``kind`` of ``inputs`` under ``params``, built once per session."""
    key = (spark.sparkContext.applicationId, kind, tuple(input_identity(spark, p) for p in inputs), params)
    with _lock:
        if key in _entries:
            return _entries[key]
    value = build()
    with _lock:
        _entries.setdefault(key, value)
        return _entries[key]


def clear() -> None:
    """Forget every cached stage (the stored tables stay where they are)."""
    with _lock:
        _entries.clear()
