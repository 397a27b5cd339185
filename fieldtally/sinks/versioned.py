"""Versioned Parquet tables: write a new version, then switch readers to it.

Parquet files cannot be updated in place, and overwriting a table that the same
job reads fails. A table is therefore a folder of immutable versions
(``v000001``, ``v000002``, ...). A version becomes visible only when its
``_PUBLISHED`` marker exists, which is created after the write has committed
(and after any check on the written files), so readers see either the old
version or the complete new one, never a mix. File-system calls go through the
Hadoop ``FileSystem`` API, so the same code works on HDFS or object stores.

One writer per table at a time is assumed, as with any pointer switch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PREFIX = "v"
_WIDTH = 6
_MARKER = "_PUBLISHED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def touch(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; raises when the file system refuses."""
    fs, old = _fs(spark, source)
    if not fs.rename(old, _fs(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def written_rows(spark: SparkSession, path: str) -> int:
    """Rows in the Parquet files under ``path``.

    Spark answers a bare count of a Parquet folder from the file footers, so no
    data is read. (The ``Observation`` API would count during the write, but once
    used it leaves session state that later tasks cannot serialize.)
    """
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return 0
    files = fs.listFiles(jpath, True)
    has_data = False
    while files.hasNext():
        name = files.next().getPath().getName()
        if name.endswith(".parquet") and not name.startswith((".", "_")):
            has_data = True
            break
    return spark.read.parquet(path).count() if has_data else 0


class VersionedTable:
    """A table whose every write is a new, atomically visible version."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _version_dirs(self) -> list[str]:
        return [d for d in list_dirs(self.spark, self.path) if d.startswith(_PREFIX) and d[1:].isdigit()]

    def committed_versions(self) -> list[int]:
        out = []
        for d in self._version_dirs():
            if path_exists(self.spark, f"{self.path}/{d}/{_MARKER}"):
                out.append(int(d[1:]))
        return sorted(out)

    def current_version(self) -> int | None:
        v = self.committed_versions()
        return v[-1] if v else None

    def version_path(self, version: int) -> str:
        return f"{self.path}/{_PREFIX}{version:0{_WIDTH}d}"

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given or current version; None when nothing has been published."""
        v = self.current_version() if version is None else version
        if v is None:
            return None
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.version_path(v))

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version without making it visible."""
        existing = [int(d[1:]) for d in self._version_dirs()]
        version = (max(existing) + 1) if existing else 1
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(version))
        return version

    def read_unpublished(self, version: int) -> DataFrame:
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.version_path(version))

    def commit(self, version: int) -> None:
        """Switch readers to ``version``."""
        touch(self.spark, f"{self.version_path(version)}/{_MARKER}")

    def publish(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and switch readers to it once the write is complete."""
        version = self.write(df, partition_by)
        self.commit(version)
        return version
