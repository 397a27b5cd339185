"""Near-duplicate documents by an exact n-gram Jaccard join with grouped prefixes.

A document is its set of word shingles. If two sets are similar enough, the rarest shingles of both (their prefixes, in
one common order) have a member in common, so only documents that meet in a prefix are compared:

1. Shingles that many documents of a partition share are counted over all documents and come last in that order, so
   common passages hardly ever make candidates. Where a prefix still holds a shingle that very many groups share, such
   shingles are moved to the end as well and the prefixes are taken again. Any order gives the same links.
2. Documents with the same set are one. Sets of the same size and prefix form a group, and only groups are joined.
3. Group pairs are filtered by size, by the place of a shared shingle and by how many they share, then expanded to their members, whose
   whole texts are compared.

Components need not see every link. First each set is compared with one pivot per shared shingle, the one with the
fewest rarer shingles. Then only pairs whose ends are still in different components are compared, until no candidate is
left unchecked. So a large group of near copies costs about one comparison per member, and no link between different
components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.llm.storage import looked_up, most_frequent, stored
from fieldtally.llm.text import chunks, mixed, shingles, words
from fieldtally.operators.components import connected

_COUNTED_AT_ONCE = 1 << 21
_COMMON_SHINGLES = 1 << 18
_FILTER_BITS = 24
_MEMBERS_PER_TASK = 64
_CROWDED = 400  # groups that share one shingle of their prefixes
_REORDERED = 3


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for a, b in chunks(texts, 1 << 17):
        w = words(texts[a:b])
        found, at = shingles(w, size)
        ends = np.searchsorted(w.text[at], np.arange(b - a), "right").tolist()
        start = 0
        for end in ends:
            yield np.unique(found[start:end])
            start = end


def _common(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that occur in many documents, with counts summed over all partitions (single finds are left out)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, n = [], 0

        def summed() -> pd.DataFrame:
            keys, counts = np.unique(np.concatenate(kept), return_counts=True)
            many = counts >= 3
            return pd.DataFrame({"key": keys[many].view(np.int64), "n": counts[many]})

        for batch in batches:
            for s in shingle_sets(batch["text"].tolist(), size):
                kept.append(s)
                n += len(s)
                if n >= _COUNTED_AT_ONCE:
                    yield summed()
                    kept, n = [], 0
        if kept:
            yield summed()

    counts = docs.select("text").mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return most_frequent(stored(counts, "common-shingles"), _COMMON_SHINGLES)


def _prefixes(docs: DataFrame, size: int, percent: int, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """doc_id, n (set size), digests of the set (k1, k2) and of its prefix (p), and the prefix, rarest first."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, counts = shared.value
        for batch in batches:
            rows = []
            for s in shingle_sets(batch["text"].tolist(), size):
                at, known = looked_up(s, keys)
                order = np.argsort(np.where(known, counts[at] if len(counts) else 0, 0), kind="stable")
                prefix = s[order[: len(s) + percent * len(s) // -100 + 1]] if len(s) else s
                digests = (s.sum(), mixed(s).sum(), mixed(prefix).sum())
                rows.append((len(s), *(int(np.uint64(d).view(np.int64)) for d in digests), prefix.view(np.int64)))
            yield pd.DataFrame(rows, columns=["n", "k1", "k2", "p", "prefix"]).assign(doc_id=batch["doc_id"].to_numpy())[
                ["doc_id", "n", "k1", "k2", "p", "prefix"]
            ]

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n int, k1 long, k2 long, p long, prefix array<long>"
    return stored(docs.select("doc_id", "text").mapInPandas(describe, schema), "prefixes")


def _can_match(percent: int) -> Column:
    """Whether two sets whose first common shingle is at these places can be similar enough."""
    most = F.least(F.col("a.n") - F.col("a.pos"), F.col("b.n") - F.col("b.pos"))
    return most * (100 + percent) >= percent * (F.col("a.n") + F.col("b.n"))


def _promising(pairs: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """The group pairs (a, b) that share enough of their prefixes (gid, n, keys).

    A common shingle outside one of the prefixes lies behind the shorter-reaching one, so two sets have at most the
    shared prefix shingles and the rest of the larger remainder in common.
    """
    # The arrays grow with the data: merged joins keep them out of the driver, which would build a broadcast table of them.
    mine, other = (prefixes.select(F.col("gid").alias(x), F.struct("n", "keys").alias(f"of_{x}")).hint("merge") for x in "ab")
    shared = pairs.join(mine, "a").join(other, "b")
    both = F.size(F.array_intersect("of_a.keys", "of_b.keys"))
    behind = F.ceil(F.greatest("of_a.n", "of_b.n") * percent / 100) - 1
    return shared.where((both + behind) * (100 + percent) >= percent * (F.col("of_a.n") + F.col("of_b.n"))).select("a", "b")


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with ``maybe``: false only if a row's doc_id is not in ``ids``, told by a bitmap of fixed size.

    It saves shuffling wide rows that a join with ``ids`` would drop.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << _FILTER_BITS))
    bits = ids.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
    bits = bits.agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits"))
    near = docs.withColumn("slot", slot).withColumn("word", F.shiftright("slot", 6)).join(F.broadcast(bits), "word", "left")
    set_bit = F.expr("coalesce((shiftright(bits, cast(slot % 64 as int)) & 1L) = 1, false)")
    return near.withColumn("maybe", set_bit).drop("slot", "word", "bits")


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``ids``; only rows that may be dropped are shuffled."""
    rows = _marked(docs.select("doc_id", F.struct(*docs.columns).alias("row")), ids)
    kept = rows.where("not maybe").union(rows.where("maybe").join(ids.distinct(), "doc_id", "left_anti"))
    return kept.select("row.*")


def _similar(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose whole texts have similar shingle sets."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pivot, mine = None, np.empty(0, np.uint64)
        for batch in batches:
            out = []
            sets = shingle_sets(batch["text"].tolist(), size)
            for a, doc, first, s in zip(batch["a"], batch["doc_id"], batch["first"], sets, strict=True):
                if first:
                    pivot, mine = a, s
                elif a == pivot:
                    both = len(np.intersect1d(mine, s, assume_unique=True))
                    if 100 * both >= percent * (len(mine) + len(s) - both):
                        out.append((a, doc))
            yield pd.DataFrame(out, columns=["a", "b"])

    # A pivot with many partners is handed to several tasks.
    parts = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / _MEMBERS_PER_TASK).cast("int").alias("parts"))
    members = pairs.join(parts, "a").select(
        "a", F.pmod(F.hash("b"), "parts").alias("part"), F.col("b").alias("doc_id"), F.lit(False).alias("first")
    )
    pivots = parts.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("a").alias("doc_id"), F.lit(True))
    wanted = members.union(pivots)
    rows = _marked(docs, wanted.select("doc_id")).where("maybe").join(wanted, "doc_id")
    rows = rows.repartition("a", "part").sortWithinPartitions("a", "part", F.desc("first"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(rows.select("a", "doc_id", "first", "text").mapInPandas(compare, f"a {kind}, b {kind}"), "links")


def _joined(one: tuple[np.ndarray, np.ndarray], more: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two tables of shingles and counts as one."""
    keys, at = np.unique(np.concatenate([one[0], more[0]]), return_inverse=True)
    counts = np.zeros(len(keys), np.int64)
    np.maximum.at(counts, at, np.concatenate([one[1], more[1]]))
    return keys, counts


def _groups(described: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct sets with their group, and the prefix shingles that at least two groups share.

    Each of those comes with the number of groups and the pivot among them, the one with the fewest rarer shingles.
    """
    known = described.where((F.col("n") > 0) & F.col("doc_id").isNotNull())
    sets = known.groupBy("n", "p", "k1", "k2").agg(F.min("doc_id").alias("leader"))
    groups = sets.groupBy("n", "p").agg(F.min("leader").alias("gid"))
    sets = stored(sets.join(groups, ["n", "p"]), "distinct-sets")

    first = sets.select("n", "k1", "k2", "p", "leader", "gid")
    copies = known.select("doc_id", "n", "p", "k1", "k2").join(first, ["n", "p", "k1", "k2"]).where("doc_id != gid")
    copies = stored(copies.select("doc_id"), "group-copies")
    marked = _marked(known.select("doc_id", "n", "prefix"), copies)
    single = marked.where("not maybe").union(marked.where("maybe").join(copies, "doc_id", "left_anti"))
    postings = single.select(F.col("doc_id").alias("gid"), "n", F.posexplode("prefix").alias("pos", "key"))
    same_key = Window.partitionBy("key")
    postings = postings.withColumn("groups", F.count(F.lit(1)).over(same_key))
    postings = postings.withColumn("pivot", F.min(F.struct("pos", "n", "gid")).over(same_key))
    return sets, stored(postings.where("groups > 1"), "shared-shingles")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (doc_id, text).

    Two documents link when they share at least ``percent`` of the shingles of both; a text with fewer than ``size``
    words is one shingle. component_id is the smallest doc_id reachable over links. Null texts and texts without words
    have no shingles and link with nothing, as do rows without a doc_id. doc_id identifies a document: rows that repeat
    one belong to one component.
    """
    docs = docs.select("doc_id", "text")
    common = _common(docs, size)
    for turn in range(_REORDERED):
        described = _prefixes(docs, size, percent, common)
        sets, postings = _groups(described)
        crowded = postings.where(F.col("groups") > _CROWDED).groupBy("key").agg(F.first("groups").alias("n"))
        crowded = most_frequent(crowded, _COMMON_SHINGLES)
        # Near copies share all their shingles in any order, so those that are last already stay where they are.
        if turn == _REORDERED - 1 or looked_up(crowded[0], common[0])[1].all():
            break
        common = _joined(common, crowded)

    prefixes = stored(postings.groupBy("gid").agg(F.first("n").alias("n"), F.collect_list("key").alias("keys")), "shared-prefixes")
    met = postings.select(F.struct("gid", "n", "pos").alias("b"), F.col("pivot").alias("a"))
    met = met.where((F.col("a.gid") != F.col("b.gid")) & _can_match(percent))
    met = _promising(met.select(F.col("a.gid").alias("a"), F.col("b.gid").alias("b")).distinct(), prefixes, percent)
    pairs = met.join(sets, met["b"] == sets["gid"]).select("a", F.col("leader").alias("b"))
    pairs = stored(pairs.union(sets.where("leader != gid").select("gid", "leader")).distinct(), "pivot-pairs")
    labels = stored(connected(_similar(docs, pairs, size, percent)), "labels")

    # Candidates between components that the pivots did not join.
    placed = sets.join(labels, sets["leader"] == labels["node"], "left")
    placed = stored(placed.select("gid", "leader", F.coalesce("label", "leader").alias("label")), "placed-sets")
    same_key = Window.partitionBy("key")
    open_keys = postings.select("key", "gid", "n", "pos").join(placed, "gid")
    open_keys = open_keys.withColumn("low", F.min("label").over(same_key)).withColumn("high", F.max("label").over(same_key))
    open_keys = open_keys.where("low < high").drop("low", "high")
    apart = F.col("a.label") < F.col("b.label")
    across = open_keys.alias("a").join(open_keys.alias("b"), "key").where(apart & _can_match(percent))
    across = across.select(F.col("a.gid").alias("a"), F.col("b.gid").alias("b"), F.col("a.leader").alias("x"), F.col("b.leader").alias("y"))
    across = stored(across.distinct(), "open-groups")
    good = _promising(across.select("a", "b").distinct(), prefixes, percent)
    across = across.join(good, ["a", "b"]).select(F.col("x").alias("a"), F.col("y").alias("b"))
    split = placed.groupBy("gid").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    split = placed.join(split.select("gid"), "gid", "left_semi")
    within = split.alias("a").join(split.alias("b"), "gid").where(apart)
    within = within.select(F.col("a.leader").alias("a"), F.col("b.leader").alias("b"))
    tried = pairs.union(pairs.select("b", "a"))
    rest = stored(across.union(within).distinct().join(tried, ["a", "b"], "left_anti"), "open-pairs")
    if not rest.isEmpty():
        later = _similar(docs, rest, size, percent)
        if not later.isEmpty():
            labels = stored(connected(labels.toDF("a", "b").union(later)), "labels")

    homes = sets.join(labels, sets["leader"] == labels["node"], "left")
    homes = homes.select("n", "p", "k1", "k2", F.coalesce("label", "leader").alias("component_id"))
    found = described.drop("prefix").join(homes, ["n", "p", "k1", "k2"], "left")
    alone = F.col("doc_id").isNull() | F.col("component_id").isNull()
    return found.select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
