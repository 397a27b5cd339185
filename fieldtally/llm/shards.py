"""Shards of near-equal size by k-d tree partitioning over document metadata.

Documents are points whose dimensions are metadata columns. A node of the tree is split at the weighted median of its
widest dimension, where the weights are bytes, until its leaves reach the target size. Copies of one text are one
point, so they stay in one shard. Medians come from distributed histograms: each pass sums the bytes of equal
intervals and the next pass refines the interval that holds the median, so the driver sees only these sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldtally.llm.storage import stored
from fieldtally.operators.ranking import row_number_within

_SCALE = 31  # bits for the value of a dimension; as many again order documents with equal values
_BINS = 1024


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus one; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _coordinate(groups: DataFrame, name: str) -> Column:
    """A dimension as an integer: numbers keep their order, other values are placed by their hash. Null comes first."""
    if isinstance(groups.schema[name].dataType, T.NumericType):
        share = F.log2(F.greatest(F.col(name).cast("double"), F.lit(0.0)) + 1) / 64
    else:
        share = (F.xxhash64(name).bitwiseAND(F.lit((1 << _SCALE) - 1))) / float(1 << _SCALE)
    high = F.floor(F.coalesce(share, F.lit(0.0)) * ((1 << _SCALE) - 1)).cast("long")
    return F.shiftleft(high, _SCALE) + F.col("k1").bitwiseAND(F.lit((1 << _SCALE) - 1))


def _own_shards(groups: DataFrame, total: int, shards: int) -> list:
    """Groups of copies that alone fill more than an equal share of what is left, largest first."""
    rest, out = total, []
    for g in groups.orderBy(F.desc("bytes"), "k1", "k2").limit(shards - 1).collect() if shards > 1 else []:
        if g["bytes"] * (shards - len(out)) <= rest:
            break
        out.append(g)
        rest -= g["bytes"]
    return out


def _placed(groups: DataFrame, splits: list[tuple]) -> DataFrame:
    """Rows with the tree node they have come to; ``splits`` holds a level's (node, dimension, cut) at each place."""
    for level in splits:
        cuts = groups.sparkSession.createDataFrame(level, "node long, dim int, cut long")
        below = F.element_at("at", F.col("dim")) >= F.col("cut")
        groups = groups.join(F.broadcast(cuts), "node", "left").withColumn(
            "node", F.col("node") * 2 + F.coalesce(below.cast("int"), F.lit(0))
        ).drop("dim", "cut")
    return groups


def _cut(groups: DataFrame, nodes: dict[int, tuple[int, float, int, int]], tolerance: float) -> dict[int, int]:
    """For each node (dimension, bytes wanted below the cut, low, high) the cut that comes nearest."""
    spark, open_nodes, found = groups.sparkSession, dict(nodes), {}
    while open_nodes:
        rows = [(n, d, low, max(1, -(-(high - low + 1) // _BINS))) for n, (d, _, low, high) in open_nodes.items()]
        ranges = F.broadcast(spark.createDataFrame(rows, "node long, dim int, low long, step long"))
        bins = (
            groups.join(ranges, "node")
            .withColumn("bin", F.floor((F.element_at("at", F.col("dim")) - F.col("low")) / F.col("step")))
            .where((F.col("bin") >= 0) & (F.col("bin") < _BINS))
            .groupBy("node", "bin", "low", "step")
            .agg(F.sum("bytes").alias("bytes"))
            .orderBy("node", "bin")
            .collect()
        )
        for node, (dim, want, _, _) in list(open_nodes.items()):
            below = 0
            for b in (b for b in bins if b["node"] == node):
                start = b["low"] + int(b["bin"]) * b["step"]
                if below + b["bytes"] >= want:
                    if b["step"] == 1 or b["bytes"] <= tolerance * nodes[node][1]:
                        found[node] = start if want - below < b["bytes"] / 2 else start + b["step"]
                        del open_nodes[node]
                    else:
                        open_nodes[node] = (dim, want - below, start, start + b["step"] - 1)
                    break
                below += b["bytes"]
            else:
                found[node] = nodes[node][3]
                del open_nodes[node]
    return found


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str] = ("source", "lang", "n_chars"),
    shards: int | None = None,
    target_bytes: int | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one, ``slot`` numbers a shard's rows from 0 by doc_id. The number of shards
    is given, or follows from ``target_bytes``. All copies of a text share a shard; where they alone exceed an equal
    share, they get a shard to themselves and the rest is divided evenly. Null texts count as copies of each other.
    Missing metadata is a value of its own. Empty input gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(
        "doc_id",
        text_bytes(F.col("text")).alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.xxhash64("text").alias("k1"),
        F.xxhash64(F.lit(1), "text").alias("k2"),
        *[F.col(d).alias(f"d{i}") for i, d in enumerate(dimensions)],
    )
    rows = stored(rows, "shard-rows")
    kinds = [f"d{i}" for i in range(len(dimensions))]
    groups = rows.groupBy("k1", "k2").agg(F.sum("size").alias("bytes"), *[F.min(d).alias(d) for d in kinds])
    groups = groups.select("k1", "k2", "bytes", F.array(*[_coordinate(groups, d) for d in kinds]).alias("at"))
    groups = stored(groups, "shard-groups").withColumn("node", F.lit(1).cast("long"))
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    shards = shards or max(1, -(-total // (target_bytes or total or 1)))
    own = _own_shards(groups, total, shards)
    alone = spark.createDataFrame([(g["k1"], g["k2"], i) for i, g in enumerate(own)], "k1 long, k2 long, alone int")
    if own:
        groups = groups.join(F.broadcast(alone), ["k1", "k2"], "left_anti")

    # A node owns a run of shard numbers; one with several is split further.
    runs, leaves, splits = {1: (len(own), shards)}, {}, []
    while runs:
        leaves |= {n: a for n, (a, b) in runs.items() if b - a == 1}
        runs = {n: r for n, r in runs.items() if r[1] - r[0] > 1}
        if not runs:
            break
        at = _placed(groups, splits)
        ends = at.groupBy("node").agg(
            F.sum("bytes").alias("bytes"),
            *[f(F.element_at("at", i + 1)).alias(f"{n}{i}") for i in range(len(kinds)) for n, f in (("low", F.min), ("high", F.max))],
        )
        wanted = {}
        for e in ends.collect():
            if e["node"] in runs:
                a, b = runs[e["node"]]
                dim = max(range(len(kinds)), key=lambda i: e[f"high{i}"] - e[f"low{i}"])
                wanted[e["node"]] = (dim + 1, e["bytes"] * ((b - a) // 2) / (b - a), e[f"low{dim}"], e[f"high{dim}"])
        cuts = _cut(at, wanted, tolerance)
        splits.append([(n, wanted[n][0], cut) for n, cut in cuts.items()] or [(0, 1, 0)])
        leaves = {2 * n: s for n, s in leaves.items()}
        runs = {2 * n + k: r for n, (a, b) in runs.items() for k, r in enumerate(((a, a + (b - a) // 2), (a + (b - a) // 2, b)))}
    numbers = F.broadcast(spark.createDataFrame(list(leaves.items()), "node long, shard int"))
    homes = _placed(groups, splits).join(numbers, "node").select("k1", "k2", "shard")
    if own:
        homes = homes.union(alone)
    placed = rows.join(homes, ["k1", "k2"]).select("doc_id", "size", "text_crc32", "shard")
    numbered = row_number_within(placed, ["shard"], [F.asc_nulls_first("doc_id"), F.col("text_crc32"), F.col("size")], name="slot")
    return numbered.withColumn("slot", F.col("slot") - 1)
