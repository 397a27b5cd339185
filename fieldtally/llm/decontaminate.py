"""Benchmark items inside training documents, exact, edited or paraphrased.

The n-grams of an item that occur in any document are its seeds; most are rare, and those in no document are left out.
Around every seed found in a document, the passage that a copy could take up is aligned with the item word by word
(Smith-Waterman), if it holds enough of the item's words at all. The alignment's score as a share of a perfect one decides.
So a copy above the limit that still shares one n-gram is found, whatever other items and copies there are. Benchmark
items are handled in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.storage import looked_up
from fieldtally.llm.text import Words, chunks, mixed, shingles, words

GRAM = 3
_BLOCK_ITEMS = 20_000
_MISMATCH = _GAP = 0.5
_ALIGNED_AT_ONCE = 1 << 20
_HITS_AT_ONCE = 1 << 19


class Items(NamedTuple):
    """A block of benchmark items: ids, word hashes, words per item, and seeds sorted by hash with their item and place."""

    ids: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray
    item: np.ndarray
    place: np.ndarray


def _plain_words(texts: Sequence[str | None]) -> Words:
    """Words without case, accented and non-Latin letters too, and without punctuation."""
    return words([t.casefold() if isinstance(t, str) else None for t in texts], signs=False)


def _read_items(rows: list) -> Items:
    """All n-grams of the items; rows are (item_id, text). Items without words are left out."""
    w = _plain_words([text for _, text in rows])
    keys, at = shingles(w, GRAM)
    order = np.argsort(keys, kind="stable")
    first = np.cumsum(w.per_text) - w.per_text
    item = w.text[at[order]]
    return Items(np.array([i for i, _ in rows]), w.hashes, w.per_text, keys[order], item, at[order] - first[item])


def _runs(w: Words, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of all n-grams of the texts, and of all runs as long as an item that is shorter than those."""
    found = []
    for size in [*(n for n in range(1, GRAM) if (items.sizes == n).any()), GRAM]:
        keys, at = shingles(w, size)
        whole = w.per_text[w.text[at]] >= size
        found.append((keys[whole], at[whole]))
    return np.concatenate([keys for keys, _ in found]), np.concatenate([at for _, at in found])


def _live(items: Items, counts: np.ndarray) -> Items:
    """Keep the n-grams that occur in documents."""
    live = np.flatnonzero(counts)
    return items._replace(keys=items.keys[live], item=items.item[live], place=items.place[live])


def _gram_counts(docs: DataFrame, items: Items) -> np.ndarray:
    """How often each n-gram of the items occurs in all documents."""
    keys, where = np.unique(items.keys, return_inverse=True)
    shared = docs.sparkSession.sparkContext.broadcast((keys, items))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, items = shared.value
        total = np.zeros(len(table), np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in chunks(texts, 1 << 17):
                at, known = looked_up(_runs(_plain_words(texts[a:b]), items)[0], table)
                total += np.bincount(at[known], minlength=len(table))
        some = np.flatnonzero(total)
        yield pd.DataFrame({"at": some, "n": total[some]})

    rows = docs.select("text").mapInPandas(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(keys), np.int64)
    out[rows["at"].to_numpy()] = rows["n"].to_numpy()
    return out[where]


def _ranges(hits: np.ndarray, at: np.ndarray, longest: int) -> Iterator[slice]:
    """Ranges of seed positions (ascending ``at``) with a bounded number of hits.

    Neighbours overlap by more than a copy of the longest item takes up, so every copy lies whole in one of them.
    """
    total = np.cumsum(hits)
    start = 0
    while start < len(at):
        before = int(total[start - 1]) if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + _HITS_AT_ONCE, "right")))
        last = int(np.searchsorted(at, at[end - 1] + 3 * longest, "right"))
        yield slice(start, last)
        start = end if last < len(at) else last


def _passages(w: Words, items: Items, least: float) -> Iterator[np.ndarray]:
    """Candidate rows (text, item, first word, end): where copies with a seed could lie."""
    keys, at = _runs(w, items)
    low, high = np.searchsorted(items.keys, keys, "left"), np.searchsorted(items.keys, keys, "right")
    found = np.flatnonzero(high > low)
    found = found[np.argsort(at[found], kind="stable")]
    at, low, n = at[found], low[found], (high - low)[found]
    first = np.cumsum(w.per_text) - w.per_text
    for part in _ranges(n, at, int(items.sizes.max(initial=0))):
        m = n[part]
        hit = np.repeat(at[part], m)
        seed = np.arange(m.sum()) - np.repeat(np.cumsum(m) - m, m) + np.repeat(low[part], m)
        text, item, diagonal = w.text[hit], items.item[seed], hit - items.place[seed]
        order = np.lexsort((diagonal, item, text))
        text, item, diagonal = text[order], item[order], diagonal[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (np.diff(diagonal) > np.maximum(3, items.sizes // 4)[item[1:]])
        start = np.flatnonzero(new)
        end = np.append(start[1:], len(text))
        # More words than these between matching ones cost more than the whole item can score above the limit.
        size = items.sizes[item[start]]
        slack = np.floor((1 - least) / _GAP * size).astype(np.int64)
        begin = np.maximum(diagonal[start] - slack, first[text[start]])
        stop = np.minimum(diagonal[end - 1] + size + slack, (first + w.per_text)[text[start]])
        yield _with_common_words(np.stack([text[start], item[start], begin, stop], axis=1), w, items, least)


def _spread(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the given stretches, and the stretch of each."""
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(start, size), owner


def _with_common_words(rows: np.ndarray, w: Words, items: Items, least: float) -> np.ndarray:
    """The candidates whose passage holds as many of the item's words as the limit needs, in any order."""
    first, kept = np.cumsum(items.sizes) - items.sizes, []
    length = rows[:, 3] - rows[:, 2] + items.sizes[rows[:, 1]]
    cuts = np.flatnonzero(np.diff(np.cumsum(length) // _ALIGNED_AT_ONCE, prepend=-1))
    for part in np.split(rows, cuts[1:]):
        at, owner = _spread(part[:, 2], part[:, 3] - part[:, 2])
        mine, of = _spread(first[part[:, 1]], items.sizes[part[:, 1]])
        salt = mixed(np.arange(1, len(part) + 1, dtype=np.uint64))
        there = np.isin(items.hashes[mine] ^ salt[of], w.hashes[at] ^ salt[owner])
        kept.append(part[np.bincount(of[there], minlength=len(part)) >= least * items.sizes[part[:, 1]]])
    return np.concatenate(kept)


def alignment_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Best local alignment of each row of ``a`` with the same row of ``b``; zeros fill up short rows and match nothing.

    A matching word counts 1; a differing, missing or added one costs one half.
    """
    steps = np.arange(1, b.shape[1] + 1, dtype=np.float32) * _GAP
    row = np.zeros((len(a), b.shape[1] + 1), np.float32)
    best = np.zeros(len(a), np.float32)
    for i in range(a.shape[1]):
        word = a[:, i : i + 1]
        score = row[:, :-1] + np.where((b == word) & (word != 0), np.float32(1), np.float32(-_MISMATCH))
        score = np.maximum(np.maximum(score, row[:, 1:] - np.float32(_GAP)), 0)
        # Words added in b: the best score to the left, less the gap's length.
        row[:, 1:] = np.maximum.accumulate(score + steps, axis=1) - steps
        best = np.maximum(best, row.max(axis=1))
    return best


def _padded(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    at = np.arange(size.max())[None, :]
    inside = at < size[:, None]
    return np.where(inside, values[np.where(inside, start[:, None] + at, 0)], np.uint64(0))


def _matches(w: Words, items: Items, least: float) -> list[tuple[int, int, float, int, int]]:
    """(text, item, score, first word, end) of the passages that align well enough, the best of each text and item."""
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    for found in _passages(w, items, least):
        _align(found[np.argsort(found[:, 3] - found[:, 2], kind="stable")], w, items, least, best)
    return [(*key, *value) for key, value in sorted(best.items())]


def _align(found: np.ndarray, w: Words, items: Items, least: float, best: dict[tuple[int, int], tuple[float, int, int]]) -> None:
    """Align the candidates, sorted by length, and take those that score enough into ``best``."""
    first_word = np.cumsum(items.sizes) - items.sizes
    start_of = np.cumsum(w.per_text) - w.per_text
    at = 0
    while at < len(found):
        # Passages of like length go together, as many as fit the memory set aside for them.
        width = max(1, int(found[min(at + 1023, len(found) - 1), 3] - found[min(at + 1023, len(found) - 1), 2]))
        part = found[at : at + max(1, min(1024, _ALIGNED_AT_ONCE // width))]
        at += len(part)
        item = part[:, 1]
        scores = alignment_scores(
            _padded(items.hashes, first_word[item], items.sizes[item]), _padded(w.hashes, part[:, 2], part[:, 3] - part[:, 2])
        )
        scores /= items.sizes[item]
        for (text, i, a, b), s in zip(part[scores >= least].tolist(), scores[scores >= least].tolist(), strict=True):
            if (text, i) not in best or best[text, i][0] < s:
                best[text, i] = (s, a - int(start_of[text]), b - int(start_of[text]))


def contaminated(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5) -> DataFrame:
    """``doc_id, item_id, score, first_word, end_word`` for each document and the benchmark items found in it.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. score is 1 for a whole verbatim copy; the words span
    the passage searched. Words are compared without case and punctuation. Null and empty texts match nothing; repeated
    documents and items each give their own rows. An item of one or two words is found wherever they stand in a row.
    """
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, score double, first_word int, end_word int"
    docs, spark = docs.select("doc_id", "text"), docs.sparkSession
    benchmark = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    blocks = -(-benchmark.count() // _BLOCK_ITEMS)
    found = []
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = _read_items([tuple(r) for r in part.collect()])
        if not len(items.keys):
            continue
        shared = spark.sparkContext.broadcast(_live(items, _gram_counts(docs, items)))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            items = shared.value
            for batch in batches:
                texts, ids, rows = batch["text"].tolist(), batch["doc_id"].to_numpy(), []
                for a, b in chunks(texts, 1 << 17):
                    for text, item, *rest in _matches(_plain_words(texts[a:b]), items, least_score):
                        rows.append((ids[a + text], items.ids[item], *rest))
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "first_word", "end_word"])

        found.append(docs.mapInPandas(search, schema))
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], schema)
