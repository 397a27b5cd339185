"""Keyed tables stored in hash buckets, where an upsert writes about as much as its batch holds.

Rows are placed in ``B`` buckets by a hash of the key. Each version folder
holds only what that version wrote: whole buckets (``v000007/key_bucket=12/...``)
or a set of changed rows (``v000008/changes/...``). A manifest per version maps
every bucket to the version that holds it and lists the change sets that apply on top.

An upsert rewrites the buckets it touches if they hold at most ``REWRITE_AT_MOST``
times the changed rows. Otherwise, as with few ids scattered over all buckets, it
only adds a change set, which readers merge in. Once enough changes have gathered,
the next upsert folds them into their buckets. A new change set takes in the
preceding ones that are no larger, so their number grows with the logarithm of the changes.

The manifest (``_manifests/m000007.json``) is written after the data and is
what readers look up, so a version is visible completely or not at all. The
manifest also records the schema, so an empty table reads with its columns.

:meth:`KeyedTable.keep_newest` ends the life of old versions.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldtally.operators.observations import latest_per_key
from fieldtally.session import shuffle_partitions
from fieldtally.sinks.keyed import merge
from fieldtally.sinks.versioned import _fs, list_dirs, path_exists

BUCKET = "key_bucket"
_MANIFESTS = "_manifests"
_CHANGES = "changes"
# Stored rows that an upsert may rewrite for each row it changes.
REWRITE_AT_MOST = 16
_OLDEST = "oldest-"  # the file name ends with the oldest version that can be read
# Tasks (and files) per bucket when rewriting whole groups, which may be skewed.
WRITE_SPLIT = 16


def _list_files(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isFile())


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _delete(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def _read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


class KeyedTable:
    """A table with a unique key, upserted bucket by bucket."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        buckets: int | None = None,
        bucket_by: Sequence[str] | None = None,
    ):
        """``buckets`` is fixed when the table is first written (default: the session's shuffle
        partitions, so a bucket is about one shuffle partition of the table); an existing
        table keeps the count recorded in its manifest. ``bucket_by`` (default: the key)
        names the columns that place a row in its bucket; grouping rows of one observer
        into one bucket lets :meth:`replace_groups` rewrite only those observers' buckets."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.bucket_by = list(bucket_by or key)
        self.buckets = buckets or shuffle_partitions(spark)
        self.last_written = 0
        self._made: set[int] = set()  # versions written through this object

    # ------------------------------------------------------------ layout

    def bucket_of(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.bucket_by]), F.lit(self.buckets)).cast("int")

    def _manifest_versions(self) -> list[int]:
        names = _list_files(self.spark, f"{self.path}/{_MANIFESTS}")
        oldest = max((int(n.removeprefix(_OLDEST)) for n in names if n.startswith(_OLDEST)), default=0)
        found = (int(n[1:-5]) for n in names if n.startswith("m") and n.endswith(".json") and n[1:-5].isdigit())
        return sorted(v for v in found if v >= oldest)

    def versions(self) -> list[int]:
        """Versions that can be read, oldest first."""
        return self._manifest_versions()

    def current_version(self) -> int | None:
        v = self._manifest_versions()
        return v[-1] if v else None

    def manifest(self, version: int | None = None) -> dict | None:
        v = self.current_version() if version is None else version
        if v is None:
            return None
        if version is not None and version not in self._manifest_versions():
            raise LookupError(f"{self.path} has no version {version}")
        return json.loads(_read_text(self.spark, f"{self.path}/{_MANIFESTS}/m{v:06d}.json"))

    def _bucket_path(self, version: int, bucket: int) -> str:
        return f"{self.path}/v{version:06d}/{BUCKET}={bucket}"

    def _changes_path(self, version: int) -> str:
        return f"{self.path}/v{version:06d}/{_CHANGES}"

    def read(self, buckets: Sequence[int] | None = None, version: int | None = None) -> DataFrame | None:
        """The current rows (of the given buckets only, if named); None before the first upsert."""
        m = self.manifest(version)
        if m is None:
            return None
        schema = T.StructType.fromJson(json.loads(m["schema"]))
        held = {int(b): v for b, v in m["buckets"].items()}
        changes = m.get("changes", [])
        changed = {b for c in changes for b in c["buckets"]}
        if buckets is not None:
            held = {b: held[b] for b in buckets if b in held}
            changed &= set(buckets)
        parts = []
        if settled := {b: v for b, v in held.items() if b not in changed}:
            parts.append(self._read_buckets(settled, schema))
        if changed:
            newer = self._read_changes(changes, schema, changed).drop(BUCKET)
            parts.append(newer)
            if behind := {b: v for b, v in held.items() if b in changed}:
                parts.append(self._read_buckets(behind, schema).join(newer.select(*self.key), self.key, "left_anti"))
        if not parts:
            return self.spark.createDataFrame([], schema)
        return reduce(DataFrame.unionByName, parts).select(*schema.names)

    def _read_buckets(self, held: dict[int, int], schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*[self._bucket_path(v, b) for b, v in sorted(held.items())])

    def _read_changes(self, changes: Sequence[dict], schema: T.StructType, buckets: set[int]) -> DataFrame:
        """The newest changed row of each key in the given buckets, with its bucket."""
        stored = T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])
        sets = []
        for c in changes:
            if wanted := buckets.intersection(c["buckets"]):
                rows = self.spark.read.schema(stored).parquet(self._changes_path(c["version"]))
                sets.append(rows.where(F.col(BUCKET).isin(sorted(wanted))).withColumn("_set", F.lit(c["version"])))
        rows = reduce(DataFrame.unionByName, sets)
        return (rows if len(sets) == 1 else latest_per_key(rows, self.key, [F.desc("_set")])).drop("_set")

    def _buckets_of(self, values: DataFrame, cols: Sequence[str]) -> list[int]:
        """Bucket ids holding the given values (at most ``buckets`` integers reach the driver)."""
        keyed = values.select(*cols).withColumn(BUCKET, F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(self.buckets)).cast("int"))
        return sorted(r[0] for r in keyed.select(BUCKET).distinct().collect())

    def _sync_buckets(self) -> None:
        m = self.manifest()
        if m is not None:
            self.buckets = int(m["buckets_total"])

    def read_keys(self, keys: DataFrame) -> DataFrame | None:
        """Stored rows whose key is in ``keys``, reading only the buckets of those keys.

        Needs a table bucketed by its key.
        """
        if self.bucket_by != self.key:
            raise ValueError("read_keys needs a table bucketed by its key")
        self._sync_buckets()
        part = self.read(self._buckets_of(keys, self.key))
        return None if part is None else part.join(keys.select(*self.key).distinct(), self.key, "left_semi")

    def read_groups(self, groups: DataFrame) -> DataFrame | None:
        """Stored rows of the given ``bucket_by`` groups, reading only their buckets."""
        self._sync_buckets()
        part = self.read(self._buckets_of(groups, self.bucket_by))
        return None if part is None else part.join(groups.select(*self.bucket_by).distinct(), self.bucket_by, "left_semi")

    # ------------------------------------------------------------ writes

    def upsert(
        self,
        batch: DataFrame,
        batch_order: Sequence[Column],
        replace_when: Callable[[DataFrame, DataFrame], Column] | None = None,
        keep: Sequence[str] = (),
    ) -> int | None:
        """Merge ``batch`` into the table; returns the new version, or None for an empty batch.

        ``replace_when`` and ``keep`` are as in :func:`fieldtally.sinks.keyed.merge`.

        Rows without a key are left out; the others are reduced to one row per key by ``batch_order``. The
        number of rows per touched bucket (at most ``buckets`` integers) is all that is
        brought to the driver.
        """
        old = self.manifest()
        if old is not None:
            self.buckets = int(old["buckets_total"])
        # A row without a key could never be matched again: every repeat would insert it once more.
        batch = batch.dropna(subset=list(self.key))
        reduced = latest_per_key(batch, self.key, batch_order).withColumn(BUCKET, self.bucket_of())
        version = (max(self._all_versions() or [0])) + 1
        if old is None:
            # First load: every bucket is new, so nothing needs to be known before writing.
            # An empty first batch still creates the (empty) table.
            written = self._write_buckets(version, reduced.repartition(self.buckets, BUCKET))
            self.last_written = sum(written.values())
            return self._commit(version, reduced.drop(BUCKET).schema, None, written)
        # The batch is used twice (touched buckets, then the merge): keep it for the second use.
        reduced = reduced.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            per_bucket = reduced.groupBy(BUCKET).count().collect()
            touched = {r[0] for r in per_bucket}
            self.last_written = sum(r["count"] for r in per_bucket)
            if not touched:
                return None
            waiting = old.get("changes", [])
            due = sorted(touched.union(*[c["buckets"] for c in waiting]))
            # A bucket without a row count (written before counts were kept) is rewritten, which counts it.
            stored = sum(old.get("rows", {}).get(str(b), 0) for b in due)
            if stored > REWRITE_AT_MOST * (self.last_written + sum(c["rows"] for c in waiting)):
                return self._add_changes(version, old, reduced, touched, replace_when, keep)
            n = len(due)
            target = self.read(due).withColumn(BUCKET, self.bucket_of()).repartition(n, BUCKET)
            merged = merge(target, reduced.repartition(n, BUCKET), [BUCKET, *self.key], replace_when, keep)
            written = self._write_buckets(version, merged)
            return self._commit(version, merged.drop(BUCKET).schema, old, written, due)
        finally:
            reduced.unpersist()

    def _add_changes(
        self,
        version: int,
        old: dict,
        reduced: DataFrame,
        touched: set[int],
        replace_when: Callable[[DataFrame, DataFrame], Column] | None,
        keep: Sequence[str],
    ) -> int:
        """Write the batch's rows as they are after the merge, and leave the buckets as they are."""
        schema = T.StructType.fromJson(json.loads(old["schema"]))
        rows, keys = reduced.drop(BUCKET), reduced.select(*self.key)
        types = {f.name: f.dataType for f in schema}
        if replace_when is None and not keep and {f.name: f.dataType for f in rows.schema} == types:
            rows = rows.select(*schema.names)
        else:
            # What is stored has a say, so look up the rows of the batch's keys.
            rows = merge(self.read(sorted(touched)).join(keys, self.key, "left_semi"), rows, self.key, replace_when, keep)
        changes, taken, size = list(old.get("changes", [])), [], self.last_written
        while changes and changes[-1]["rows"] <= size:
            taken.append(changes.pop())
            size += taken[-1]["rows"]
        if taken:
            touched = touched.union(*[c["buckets"] for c in taken])
            earlier = self._read_changes(taken, schema, touched).drop(BUCKET).join(keys, self.key, "left_anti")
            rows = rows.unionByName(earlier, allowMissingColumns=True)
        # Ordered by bucket, so that a reader of some buckets can skip the others' rows.
        placed = rows.withColumn(BUCKET, self.bucket_of()).hint("rebalance", BUCKET).sortWithinPartitions(BUCKET)
        placed.write.mode("errorifexists").parquet(self._changes_path(version))
        changes.append({"version": version, "rows": size, "buckets": sorted(touched)})
        return self._commit(version, rows.schema, old, {}, changes=changes)

    def _write_buckets(self, version: int, rows: DataFrame) -> dict[int, int]:
        """Write rows with their bucket column; returns how many rows each bucket now has."""
        out = f"{self.path}/v{version:06d}"
        rows.write.mode("errorifexists").partitionBy(BUCKET).parquet(out)
        if not any(d.startswith(f"{BUCKET}=") for d in list_dirs(self.spark, out)):
            return {}
        # Counts per partition folder come from the file footers.
        layout = T.StructType([T.StructField(BUCKET, T.IntegerType())])
        return dict(map(tuple, self.spark.read.schema(layout).parquet(out).groupBy(BUCKET).count().collect()))

    def _commit(
        self,
        version: int,
        schema: T.StructType,
        old: dict | None,
        written: dict[int, int],
        replaced: Sequence[int] = (),
        changes: list[dict] | None = None,
        covers: int | None = None,
    ) -> int:
        """Publish a manifest in which ``written`` takes the place of the ``replaced`` buckets and their changes."""
        old = old or {"buckets": {}}
        gone = set(replaced)
        held = {int(b): v for b, v in old["buckets"].items() if int(b) not in gone} | dict.fromkeys(written, version)
        left = old.get("changes", []) if changes is None else changes
        left = [c | {"buckets": [b for b in c["buckets"] if b not in gone]} for c in left]
        manifest = {
            "schema": schema.json(),
            "key": self.key,
            "bucket_by": self.bucket_by,
            "buckets_total": self.buckets,
            "buckets": {str(b): v for b, v in sorted(held.items())},
            "rows": {b: n for b, n in old.get("rows", {}).items() if int(b) not in gone} | {str(b): n for b, n in written.items()},
            "changes": [c for c in left if c["buckets"]],
            "covers": covers,
        }
        _write_text(self.spark, f"{self.path}/{_MANIFESTS}/m{version:06d}.json", json.dumps(manifest))
        self._made.add(version)
        return version

    def keep_newest(self, count: int) -> list[str]:
        """End all versions but the newest ``count``: they can't be read any more, and files that only they used go.

        Files are deleted only where this object wrote them. Returns the folders that earlier runs wrote and no
        remaining version needs, for the owner of the storage to remove.
        """
        if count < 1:
            raise ValueError("at least one version must stay")
        versions = self._manifest_versions()
        kept = versions[-count:]
        if not kept:
            return []
        needed = set()
        for m in map(self.manifest, kept):
            needed.update(self._bucket_path(v, int(b)) for b, v in m["buckets"].items())
            needed.update(self._changes_path(c["version"]) for c in m.get("changes", []))
        if len(kept) < len(versions):
            # Readers stop seeing the old versions before any of their files goes.
            _write_text(self.spark, f"{self.path}/{_MANIFESTS}/{_OLDEST}{kept[0]:06d}", "")
        left = []
        for v in (v for v in self._all_versions() if v < kept[0]):
            folder = f"{self.path}/v{v:06d}"
            held = [f"{folder}/{d}" for d in list_dirs(self.spark, folder) if d == _CHANGES or d.startswith(f"{BUCKET}=")]
            unused = [path for path in held if path not in needed]
            if v not in self._made:
                left += unused
                continue
            for path in unused if len(unused) < len(held) else [folder]:
                _delete(self.spark, path)
            _delete(self.spark, f"{self.path}/{_MANIFESTS}/m{v:06d}.json")
        return left

    def replace_groups(self, groups: DataFrame, rows: DataFrame, covers: int | None = None) -> int | None:
        """Replace every stored row of the given groups (``bucket_by`` values) with ``rows``.

        ``rows`` must belong to those groups. Only the buckets of the groups are
        rewritten; a bucket left with no rows is dropped from the manifest. ``covers``
        is kept in the manifest: the version of another table that the rows were made from.
        """
        old = self.manifest()
        if old is not None:
            self.buckets = int(old["buckets_total"])
        keyed = groups.select(*self.bucket_by).distinct().withColumn(BUCKET, self.bucket_of())
        touched = sorted(r[0] for r in keyed.select(BUCKET).distinct().collect())
        if not touched:
            return None
        version = (max(self._all_versions() or [0])) + 1
        fresh = rows.withColumn(BUCKET, self.bucket_of())
        if old is not None:
            kept = self.read(touched).withColumn(BUCKET, self.bucket_of()).join(
                keyed, [BUCKET, *self.bucket_by], "left_anti"
            )
            fresh = kept.unionByName(fresh, allowMissingColumns=True)
        # Groups can be very uneven (one observer may hold a large share of the rows), so each
        # bucket is written by up to WRITE_SPLIT tasks, split by a hash of the row key.
        salt = F.pmod(F.xxhash64(*[F.col(k) for k in self.key]), F.lit(WRITE_SPLIT))
        fresh = fresh.repartition(len(touched) * WRITE_SPLIT, BUCKET, salt)
        written = self._write_buckets(version, fresh)
        self.last_written = sum(written.values())
        return self._commit(version, fresh.drop(BUCKET).schema, old, written, touched, covers=covers)

    def _all_versions(self) -> list[int]:
        return [int(d[1:]) for d in list_dirs(self.spark, self.path) if d.startswith("v") and d[1:].isdigit()]

    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.path}/{_MANIFESTS}")
