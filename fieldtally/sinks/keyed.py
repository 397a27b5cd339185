"""Keyed upserts into versioned tables.

An upsert inserts new keys and overwrites the supplied columns of existing
ones; columns the batch does not supply keep their stored values, and a
supplied NULL overwrites. Inside one batch a key may repeat, so the batch is
first reduced to one row per key by the caller's order.

The merge is one full outer join on the key: both sides shuffle once on the
key, and neither side is broadcast, because both grow with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.observations import latest_per_key
from fieldtally.sinks.versioned import VersionedTable


def merge(
    target: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    replace_when: Callable[[DataFrame, DataFrame], Column] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The table after upserting ``batch`` (already one row per key) into ``target``.

    ``replace_when(t, b)`` decides, for a key present on both sides, whether the
    batch row wins; by default it always does (the last write wins). Columns in
    ``keep`` are only set when a key is inserted: an existing row keeps its value
    (a creation time, for example).
    """
    if target is None:
        return batch
    t = target.withColumn("_t", F.lit(True)).alias("t")
    b = batch.withColumn("_b", F.lit(True)).alias("b")
    cond = F.lit(True)
    for k in key:
        cond = cond & (F.col(f"t.{k}") == F.col(f"b.{k}"))
    joined = t.join(b, cond, "full_outer")
    in_batch = F.coalesce(F.col("b._b"), F.lit(False))
    in_target = F.coalesce(F.col("t._t"), F.lit(False))
    wins = in_batch & ~in_target
    if replace_when is None:
        wins = in_batch
    else:
        wins = wins | (in_batch & in_target & F.coalesce(replace_when(t, b), F.lit(False)))
    out = []
    batch_cols = set(batch.columns)
    for c in target.columns:
        if c in key:
            out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"b.{c}")).alias(c))
        elif c in batch_cols and c in keep:
            out.append(F.when(in_target, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
        elif c in batch_cols:
            out.append(F.when(wins, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    for c in batch.columns:
        if c not in target.columns:
            out.append(F.when(wins, F.col(f"b.{c}")).alias(c))
    return joined.select(*out)


def upsert(
    table: VersionedTable,
    batch: DataFrame,
    key: Sequence[str],
    batch_order: Sequence[Column],
    replace_when: Callable[[DataFrame, DataFrame], Column] | None = None,
) -> DataFrame:
    """Reduce ``batch`` to one row per key, merge it into ``table`` and publish a new version.

    Returns the new current version as read back from storage.
    """
    reduced = latest_per_key(batch, key, batch_order)
    merged = merge(table.read(), reduced, key, replace_when)
    table.publish(merged)
    return table.read()
