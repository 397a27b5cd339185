"""Row numbers and dense ranks that do not put a hot group into one task.

``Window.partitionBy(g)`` sends every row of a group to one task, and an
unpartitioned window sends the whole table to one task. Boards rank inside
groups that can be very uneven (one observer, one day or one score value may
hold a large share of the rows), and some ranks are global.

The primitives here number rows in a total order instead:

1. ``repartitionByRange`` on the full sort key splits the data into balanced,
   ordered ranges. A hot group simply spans several ranges.
2. Rows are sorted inside each range and numbered locally with
   ``monotonically_increasing_id`` (its low bits count rows within a task).
3. The rows with their range and local number are checkpointed. Range
   boundaries are sampled anew whenever a plan runs, so counts and rows must
   come from the same run to agree.
4. Per-range row counts (one row per range, so a bounded and tiny table) give
   each range its global offset, broadcast back to the ranges.

Ranks within a group subtract the group's first global index, found with an
aggregate that combines map-side before it shuffles, and joined back on
(range, group), so even the join spreads a hot group over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.session import ensure_checkpoint_dir, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the task index above bit 33


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def global_index(
    df: DataFrame, order: Sequence[Column], name: str = "_idx", partitions: int | None = None, keep_range: bool = False
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) so the numbering
    is repeatable across task retries. ``keep_range`` keeps the range id
    ``_pid`` of each row.
    """
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_pid", F.spark_partition_id())
    ranged = materialized(
        ordered.withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS))
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    # One row per range partition: bounded by the partition count, safe to broadcast.
    out = (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_local") + 1).cast("long"))
        .drop("_local", "_off")
    )
    return out if keep_range else out.drop("_pid")


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so plans that read it several
    times do not recompute its upstream, and a lost executor does not replay that upstream."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def row_number_within(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "seq"
) -> DataFrame:
    """Add ``name``: 1, 2, ... inside each ``partition`` group in ``order``.

    Same result as ``row_number().over(Window.partitionBy(partition).orderBy(order))``
    when ``order`` breaks every tie.
    """
    keys = [F.asc_nulls_first(c) for c in partition]
    if not partition:
        return global_index(df, [*keys, *order], name=name)
    indexed = global_index(df, [*keys, *order], name="_gidx", keep_range=True)
    # Group starts per (range, group): a hot group spans many ranges, so joining
    # on both keys spreads it over many tasks. The table has at most one row per
    # group and range boundary.
    per_range = indexed.groupBy("_pid", *partition).agg(F.min("_gidx").alias("_pmin"))
    first = per_range.groupBy(*partition).agg(F.min("_pmin").alias("_gstart"))
    starts = per_range.alias("a").join(first.alias("b"), _null_safe_on(per_range.alias("a"), first.alias("b"), partition))
    starts = starts.select("a._pid", *[F.col(f"a.{c}").alias(c) for c in partition], "b._gstart")
    left, right = indexed.alias("l"), starts.alias("r")
    joined = left.join(right, _null_safe_on(left, right, ["_pid", *partition]))
    return joined.select("l.*", (F.col("l._gidx") - F.col("r._gstart") + 1).cast("long").alias(name)).drop(
        "_gidx", "_pid"
    )


def dense_rank_within(
    df: DataFrame, partition: Sequence[str], order: Sequence[tuple[str, Column]], name: str = "rank"
) -> DataFrame:
    """Add ``name``: the dense rank of each row's ``order`` values inside its ``partition`` group.

    ``order`` pairs each column name with its sort expression. Equal values (NULLs equal to NULLs) share a rank, as SQL
    ``dense_rank`` does. The rows are split into sorted ranges and stored once; a group or a tied value may span several
    ranges. Ranks are counted inside each range. Where a group runs on from the range before, its values so far are
    added, less those that go on across a border. At most one group runs on into each range, so that table is tiny.
    """
    groups = [F.asc_nulls_first(c) for c in partition]
    # Rows with equal values may be most of the table: a hash of the whole row spreads them over ranges.
    keys = [*groups, *(e for _, e in order), F.xxhash64(*df.columns)]
    ranged = df.repartitionByRange(shuffle_partitions(df.sparkSession), *keys)
    ranged = materialized(ranged.withColumn("_pid", F.spark_partition_id()))
    inside = Window.partitionBy("_pid", *partition).orderBy(*(e for _, e in order))
    ranked = ranged.withColumn("_local", F.dense_rank().over(inside))

    values = F.struct(*(F.col(c) for c, _ in order))
    spans = ranked.groupBy("_pid", *partition).agg(
        F.max("_local").alias("_n"), F.min_by(values, "_local").alias("_first"), F.max_by(values, "_local").alias("_last")
    )
    across = Window.partitionBy(*partition).orderBy("_pid")
    goes_on = F.coalesce(F.lead("_first").over(across).eqNullSafe(F.col("_last")), F.lit(False)).cast("int")
    spans = spans.withColumn("_new", F.col("_n") - goes_on)
    spans = spans.withColumn("_off", F.sum("_new").over(across.rowsBetween(Window.unboundedPreceding, -1)))
    carried = spans.where("_off is not null").select("_pid", *partition, "_off")
    left, right = ranked.alias("l"), F.broadcast(carried).alias("r")
    joined = left.join(right, _null_safe_on(left, right, ["_pid", *partition]), "left")
    rank = (F.col("l._local") + F.coalesce(F.col("r._off"), F.lit(0))).cast("long").alias(name)
    return joined.select(*(F.col(f"l.{c}") for c in df.columns), rank)
