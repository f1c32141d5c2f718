"""Run folders: every run of a job writes to a folder of its own, and readers take the newest finished one."""

from __future__ import annotations

import os
import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def run_folder(base: str) -> str:
    """A new folder below ``base`` for one run's tables; names sort by start time (UTC)."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return os.path.join(base, f"run-{stamp}-{uuid.uuid4().hex[:8]}")


def _files(spark: SparkSession, path: str):
    """Hadoop's view of a path, which knows every kind of storage that Spark reads."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), where


def last_change(spark: SparkSession, path: str) -> datetime:
    """When a file, or the newest file of a folder, was last written."""
    system, where = _files(spark, path)
    newest = max(status.getModificationTime() for status in [system.getFileStatus(where), *system.listStatus(where)])
    return datetime.fromtimestamp(newest / 1000, timezone.utc)


def newest_run(spark: SparkSession, base: str, table: str = "", since: datetime | None = None) -> str | None:
    """Path of ``table`` in the newest run below ``base`` that was written completely; None if there is none.

    With ``since``, runs that started earlier do not count.
    """
    system, where = _files(spark, base)
    if not system.exists(where):
        return None
    for name in sorted((status.getPath().getName() for status in system.listStatus(where)), reverse=True):
        stamp = re.fullmatch(r"run-(\d{8}T\d{12})Z-\w+", name)
        if stamp is None:
            continue
        started = datetime.strptime(stamp[1] + "+0000", "%Y%m%dT%H%M%S%f%z")
        if since is not None and started <= since:
            return None
        path = os.path.join(base, name, table) if table else os.path.join(base, name)
        if system.exists(_files(spark, os.path.join(path, "_SUCCESS"))[1]):
            return path
    return None


def finished_runs(spark: SparkSession, base: str) -> list[str]:
    """Names of all runs below ``base`` that were written completely, oldest first."""
    system, where = _files(spark, base)
    if not system.exists(where):
        return []
    names = sorted(status.getPath().getName() for status in system.listStatus(where))
    return [name for name in names if system.exists(_files(spark, os.path.join(base, name, "_SUCCESS"))[1])]
