"""Hard negatives for contrastive training: rows of another label that an anchor scores almost as high as its positives.

Anchors in like directions form clusters. Each cluster sorts the candidates once by an upper bound on their inner product
with any member (by their angle to the cluster's centre, less the cluster's reach), and all members walk down that shared
list. A member stops as soon as the bound certifies that no later candidate can enter its result, so results are exact.

Anchors are handled in blocks of bounded size, each against all rows; a row never travels to the anchors. The answers of
the tasks are merged by anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.llm.storage import stored
from fieldtally.session import new_workspace

_VALUES_AT_ONCE = 1 << 22
_CLUSTER = 128
_FIRST_STEP, _LONGEST_STEP = 256, 4096
_LARGEST = float(1 << 26)
_NONE = np.iinfo(np.int64).min


class Rows(NamedTuple):
    """Ids, labels and whole-number vectors (one per row, as doubles)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class Search(NamedTuple):
    """What a block of anchors looks for: per query its anchor and the scores allowed; queries and angles by cluster."""

    anchors: Rows
    owner: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    keep: int
    centres: np.ndarray
    reach: np.ndarray
    members: list[np.ndarray]


def _read(table: pa.Table | pa.RecordBatch, scale: int) -> Rows:
    """Vectors of unequal length are filled up with zeros."""
    column = table["embedding"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    vectors = np.zeros((len(sizes), int(sizes.max(initial=0))))
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return Rows(table["vec_id"].to_numpy(), table["label"].to_numpy(), np.floor(scale * vectors))


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _clusters(vectors: np.ndarray, rounds: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's cluster, the unit centres, and the widest angle between a centre and its members."""
    units = vectors / np.maximum(_lengths(vectors), 1e-300)[:, None]
    centres = units[:: _CLUSTER].copy()
    for turn in range(rounds):
        home = np.argmax(units @ centres.T, axis=1)
        if turn < rounds - 1:
            np.add.at(centres := np.zeros_like(centres), home, units)
            centres /= np.maximum(_lengths(centres), 1e-300)[:, None]
    # A zero vector scores zero with everything, so its angle does not matter.
    angles = np.where(units.any(axis=1), np.arccos(np.clip(np.einsum("ij,ij->i", units, centres[home]), -1, 1)), 0)
    reach = np.zeros(len(centres))
    np.maximum.at(reach, home, angles)
    return home, centres, reach


def _search(anchors: Rows, owner: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, keep: int) -> Search:
    home, centres, reach = _clusters(anchors.vectors)
    members = [np.flatnonzero(home[owner] == c) for c in range(len(centres))]
    return Search(anchors, owner, low, high, same_label, keep, centres, reach, members)


class Best:
    """The best rows found so far for every query: highest score first, then smallest id."""

    def __init__(self, queries: int, keep: int):
        self.scores = np.full((queries, keep), _NONE)
        self.ids = np.zeros((queries, keep), np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        touched = np.unique(query)
        keep = self.scores.shape[1]
        query = np.concatenate([np.repeat(touched, keep), query])
        score = np.concatenate([self.scores[touched].ravel(), score])
        row = np.concatenate([self.ids[touched].ravel(), row])
        order = np.lexsort((row, -1 - score, query))
        query, score, row = query[order], score[order], row[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        first = place < keep
        self.scores[query[first], place[first]] = score[first]
        self.ids[query[first], place[first]] = row[first]


def _walk(rows: Rows, s: Search, best: Best) -> None:
    """Take the rows into the results of all queries that they can enter."""
    width = min(rows.vectors.shape[1], s.anchors.vectors.shape[1])
    vectors, lengths = rows.vectors[:, :width], _lengths(rows.vectors)
    theirs, reaching = s.anchors.vectors[:, :width], _lengths(s.anchors.vectors)
    whole = lengths.max(initial=0) * reaching.max(initial=0) < 1 << 52
    if not whole:
        vectors, theirs = vectors.astype(np.int64), theirs.astype(np.int64)
    angles = np.arccos(np.clip(rows.vectors[:, :width] @ s.centres[:, :width].T / np.maximum(lengths, 1)[:, None], -1, 1))
    for cluster, queries in enumerate(s.members):
        # A small allowance covers rounding, so that equal scores are always seen.
        bound = lengths * (np.cos(np.maximum(angles[:, cluster] - s.reach[cluster], 0)) + 1e-6)
        order = np.argsort(-bound, kind="stable")
        at, step = 0, _FIRST_STEP
        while at < len(order):
            least = np.maximum(best.scores[queries, -1], s.low[queries])
            open_ones = bound[order[at]] * reaching[s.owner[queries]] >= least
            queries, least = queries[open_ones], least[open_ones]
            if not len(queries):
                break
            part = order[at : at + step]
            own, which = np.unique(s.owner[queries], return_inverse=True)
            scores = (theirs[own] @ vectors[part].T).astype(np.int64)
            fits = (s.anchors.labels[own][:, None] == rows.labels[part]) == s.same_label
            fits &= s.anchors.ids[own][:, None] != rows.ids[part]
            scores = scores[which]
            query, row = np.nonzero(fits[which] & (scores >= least[:, None]) & (scores <= s.high[queries][:, None]))
            if len(query):
                best.add(queries[query], scores[query, row], rows.ids[part][row])
            at, step = at + step, min(2 * step, _LONGEST_STEP)


def _found(rows: DataFrame, search: Search, scale: int) -> DataFrame:
    """``query, rank, score, found_id``: the best rows for every query, over all of ``rows``."""
    shared = rows.sparkSession.sparkContext.broadcast(search)
    schema = pa.schema([("query", pa.int32()), ("score", pa.int64()), ("found_id", pa.int64())])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = shared.value
        best, kept, n = Best(len(s.owner), s.keep), [], 0
        for batch in batches:
            kept.append(batch)
            n += len(batch["embedding"].flatten())
            if n >= _VALUES_AT_ONCE:
                _walk(_read(pa.Table.from_batches(kept), scale), s, best)
                kept, n = [], 0
        if kept:
            _walk(_read(pa.Table.from_batches(kept), scale), s, best)
        query, place = np.nonzero(best.scores != _NONE)
        columns = [query.astype(np.int32), best.scores[query, place], best.ids[query, place]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=schema)

    found = rows.mapInArrow(walk, "query int, score long, found_id long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.keep)


def usable(scale: int) -> Column:
    """Whether a row has an id, a label and a vector of finite numbers that scale to at most 26 bits."""
    good = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * scale < _LARGEST, F.lit(False)) & ~F.isnan(x))
    return F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(good, F.lit(False))


def hard_negatives(
    rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows where ``anchor`` holds.

    ``rows`` has vec_id, embedding and label. A score is the inner product of two vectors whose components were multiplied
    by ``scale`` and rounded down. An anchor's positives are the ``positives`` best-scored other rows of its label; each
    gets the ``negatives`` best-scored rows of other labels with ``least`` to ``most`` percent of its score. Higher scores
    come first, then smaller ids. Rows that :func:`usable` rejects take no part. Shorter vectors count as filled up with
    zeros. A repeated id is one more row, but never a partner of its own anchor; of repeated anchors one counts.
    """
    spark = rows.sparkSession
    kept = rows.withColumn("_anchor", F.coalesce(anchor, F.lit(False))).where(usable(scale))
    kept = stored(kept.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", "_anchor"), "labelled-vectors")
    asking = kept.where("_anchor")
    n, width = asking.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    blocks = -(-n * max(width or 1, 1) // _VALUES_AT_ONCE)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    out = new_workspace(spark, "hard-negatives")
    spark.createDataFrame([], schema).write.parquet(out)
    for block in range(blocks):
        mine = asking.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).dropDuplicates(["vec_id"])
        anchors = _read(mine.orderBy("vec_id").toArrow(), scale)
        if not len(anchors.ids):
            continue
        every = np.arange(len(anchors.ids))
        anything = np.full(len(every), _NONE), np.full(len(every), np.iinfo(np.int64).max)
        found = _found(kept, _search(anchors, every, *anything, True, positives), scale).toArrow()
        owner, score = found["query"].to_numpy(), found["score"].to_numpy()
        # Positives of one anchor with equal scores share a query.
        asked, query = np.unique(np.stack([owner, score], axis=1), axis=0, return_inverse=True)
        low, high = -(-asked[:, 1] * least // 100), asked[:, 1] * most // 100
        pairs = pa.table(
            {"query": query.ravel().astype(np.int32), "anchor_id": anchors.ids[owner], "positive_id": found["found_id"], "positive_score": score}
        )
        near = _found(kept, _search(anchors, asked[:, 0], low, high, False, negatives), scale)
        near = near.withColumnsRenamed({"found_id": "negative_id", "score": "negative_score"})
        result = near.join(spark.createDataFrame(pairs), "query")
        result = result.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
        result.write.mode("append").parquet(out)
    return spark.read.schema(schema).parquet(out)
