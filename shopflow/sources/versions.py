"""Results written as whole versions: a rerun replaces, and readers never see half of one.

A version is a folder of its own below the result's folder. It counts once its
name is entered in `_versions`, which one atomic create does after everything
is written. Nothing is changed or deleted later, so whoever reads an older
version can finish; old folders may be removed when nobody uses them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shopflow.session import new_work_dir


@dataclass(frozen=True, order=True)
class Version:
    number: int
    kind: str
    name: str


class Versions:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._entries = path(f"{self.folder}/_versions")
        self._path, self._fs = path, self._entries.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def all(self) -> list[Version]:
        """The versions entered so far, in order."""
        if not self._fs.exists(self._entries):
            return []
        names = [status.getPath().getName().split(".") for status in self._fs.listStatus(self._entries)]
        return sorted(Version(int(n[0]), n[1], n[2]) for n in names if len(n) == 3 and n[0].isdigit())

    def path(self, version: Version) -> str:
        return f"{self.folder}/{version.name}"

    def begin(self) -> str:
        """The path of a new folder to write into."""
        return f"{self.folder}/{uuid.uuid4().hex}"

    def commit(self, path: str, number: int | None = None, kind: str = "whole") -> None:
        """Enter a written folder, as the newest unless a number is given."""
        if number is None:
            number = max((v.number for v in self.all()), default=0) + 1
        self._fs.create(self._path(self._entries, f"{number:012d}.{kind}.{path.rsplit('/', 1)[-1]}"), False).close()


def current_path(spark: SparkSession, folder: str) -> str:
    """Where the newest version of a result lies; the folder itself if it has no versions."""
    versions = Versions(spark, folder)
    found = versions.all()
    return versions.path(found[-1]) if found else versions.folder


def read_written(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the newest version of a written result."""
    return spark.read.parquet(f"{current_path(spark, folder)}/{name}")


def result_versions(spark: SparkSession, out_dir: str | None, job: str) -> Versions:
    """The versions below `out_dir`, or below a new folder of the job's own."""
    return Versions(spark, out_dir or new_work_dir(spark, job))
