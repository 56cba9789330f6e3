"""A table published as immutable versions.

Plain Parquet tables cannot be updated in place, and overwriting a path that
the same job reads deletes its input before failing. A ``VersionedTable``
writes every change to a new directory ``v<number>[-<label>]`` under its root
and treats the highest version whose write committed (``_SUCCESS`` present)
as current. A failed or interrupted write never commits, so the previous
version stays readable; readers never see a half-written table. One writer
at a time is assumed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{8})(?:-(.+))?$")


@dataclass(frozen=True)
class Version:
    number: int
    label: str | None
    path: str


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._root_path = jvm.org.apache.hadoop.fs.Path(self.root)
        self._fs = self._root_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[Version]:
        """Committed versions, oldest first."""
        if not self._fs.exists(self._root_path):
            return []
        out = []
        for status in self._fs.listStatus(self._root_path):
            if not status.isDirectory():
                continue
            name = status.getPath().getName()
            m = _VERSION.match(name)
            if not m:
                continue
            success = self._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if self._fs.exists(success):
                out.append(Version(int(m.group(1)), m.group(2), f"{self.root}/{name}"))
        return sorted(out, key=lambda v: v.number)

    def current(self) -> Version | None:
        vs = self.versions()
        return vs[-1] if vs else None

    def read(self) -> DataFrame | None:
        """The current version, or None before the first publish."""
        v = self.current()
        return None if v is None else self.spark.read.parquet(v.path)

    def find(self, label: str) -> Version | None:
        for v in self.versions():
            if v.label == label:
                return v
        return None

    def publish(self, df: DataFrame, label: str | None = None) -> Version:
        """Write ``df`` as the next version and return it once committed.

        The number is one above the highest existing directory, committed or
        not, so an interrupted attempt is never overwritten or reused.
        """
        highest = 0
        if self._fs.exists(self._root_path):
            for status in self._fs.listStatus(self._root_path):
                m = _VERSION.match(status.getPath().getName())
                if m:
                    highest = max(highest, int(m.group(1)))
        name = f"v{highest + 1:08d}" + (f"-{label}" if label else "")
        path = f"{self.root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return Version(highest + 1, label, path)
