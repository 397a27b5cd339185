"""Spelling variants of words: misspelt and alternative forms of a much commoner word.

A word is the set of its letters, each numbered where it repeats, so one typing error changes at most two members of the
set. The members are dealt to a few parts; two words with so few differences agree wholly on all parts but one or two.
Every choice of those parts gives a signature, and only words that share a signature, exactly, are compared letter by
letter. Words of equal length differ in two members (one letter replaced another), words of unequal length in one.

Every table here grows with the vocabulary and takes far more memory than its files, so all joins are merged ones: none
gathers a table in the driver to broadcast it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.storage import stored
from fieldtally.llm.text import chunks, mixed

_RUN = re.compile("[a-zÀ-ÿ]+")
_COUNTED_AT_ONCE = 300_000
_CROWDED = 16
_PARTS = {2: 7, 1: 4}  # parts by the number of differing members


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` for the runs of Latin letters in all whole texts (``text``), with only A-Z lowered."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in chunks(texts):
                joined = "\n".join(t for t in texts[a:b] if isinstance(t, str))
                counts.update(_RUN.findall(joined.encode("utf-8", "replace").lower().decode()))
                if len(counts) >= _COUNTED_AT_ONCE:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())}).astype({"word": str, "n": int})

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def signatures(words: list[str], differences: int) -> np.ndarray:
    """One row of signatures per word; words with at most so many differing letters share one of the same column."""
    parts = _PARTS[differences]
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    order = np.lexsort((letters, owner))
    letters = letters[order]
    new = np.ones(len(letters), bool)
    new[1:] = (letters[1:] != letters[:-1]) | (owner[1:] != owner[:-1])
    start = np.flatnonzero(new)
    repeat = np.arange(len(letters)) - np.repeat(start, np.diff(np.append(start, len(letters))))
    member = mixed(letters + (repeat.astype(np.uint64) << np.uint64(32)))
    sums = np.zeros((len(words), parts), np.uint64)
    np.add.at(sums, (owner, (member % np.uint64(parts)).astype(np.int64)), member)
    sums = mixed(sums + np.arange(1, parts + 1, dtype=np.uint64))
    chosen = combinations(range(parts), parts - differences)
    return np.stack([mixed(sums[:, list(c)].sum(axis=1) + np.uint64(i)) for i, c in enumerate(chosen)], axis=1)


def _signed(words: DataFrame, differences: int) -> DataFrame:
    """``key, word`` for every signature of every word."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = signatures(batch["word"].tolist(), differences)
            yield pd.DataFrame({"key": keys.ravel().view(np.int64), "word": batch["word"].repeat(keys.shape[1]).to_numpy()})

    return words.select("word").mapInPandas(sign, "key long, word string")


def _met(signed: DataFrame, longer: int) -> DataFrame:
    """Pairs (a, b) of words that share a signature and differ by one letter; b is longer by ``longer``.

    Signatures that many words share are made finer: with one letter changed, words keep their first or their second half.
    """
    length = F.char_length("word")
    sides = [F.lit(0), F.lit(1)] if longer else [F.lit(0)]
    # The length of the shorter word of a pair that may meet here.
    rows = signed.select("key", "word", F.explode(F.array(*sides)).alias("side")).withColumn("size", length - F.col("side"))
    rows = rows.select(F.xxhash64("key", "size").alias("key"), "word", "side", "size")
    crowded = rows.groupBy("key").count().where(F.col("count") > _CROWDED).select("key", F.lit(True).alias("crowded"))
    half = F.floor(F.col("size") / 2).cast("int")
    halves = F.array(
        F.xxhash64("key", F.lit(1), F.substr("word", F.lit(1), half)), F.xxhash64("key", F.lit(2), F.substr("word", half - F.col("size")))
    )
    keys = F.when(F.col("crowded"), halves).otherwise(F.array("key"))
    rows = rows.join(crowded.hint("merge"), "key", "left").select(F.explode(keys).alias("key"), "word", "side")
    a, b = rows.where("side = 0").alias("a"), rows.where(F.col("side") == longer).alias("b")
    apart = F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1
    pairs = a.join(b.hint("merge"), (F.col("a.key") == F.col("b.key")) & apart & (F.lit(bool(longer)) | (F.col("a.word") < F.col("b.word"))))
    return pairs.select(F.col("a.word").alias("a"), F.col("b.word").alias("b"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (a, b) of distinct words (``word``) that differ by one inserted, deleted or replaced letter, each once."""
    return _met(_signed(words, 2), 0).union(_met(_signed(words, 1), 1)).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms (word, form) that begins at each word ends."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = steps.join(further.hint("merge"), "root", "left")
        steps = stored(longer.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")


def spelling_variants(docs: DataFrame, shortest: int = 6, rarest: int = 5, factor: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the words of all texts with enough letters and occurrences.

    A word's form is the commonest word one letter away (the first in code-point order if several are), if it is at
    least ``factor`` times as common; root is where following forms ends. Null and empty texts hold no words.
    """
    counts = word_counts(docs).where((F.char_length("word") >= shortest) & (F.col("n") >= rarest))
    counts = stored(counts, "word-counts")
    pairs = stored(near_words(counts), "near-words")
    pairs = pairs.union(pairs.select("b", "a"))
    others = counts.select(F.col("word").alias("b"), F.col("n").alias("other_n"))
    near = pairs.join(others.hint("merge"), "b").groupBy(F.col("a").alias("word"))
    near = near.agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("other_n"), F.col("b"))).alias("best"))
    near = near.select("word", "n_near", F.col("best.b").alias("form"), (-F.col("best.col1")).alias("form_n"))
    found = counts.join(near.hint("merge"), "word", "left")
    good = F.col("form_n") >= factor * F.col("n")
    found = found.select("word", "n", "n_near", *[F.when(good, F.col(c)).alias(c) for c in ("form", "form_n")])
    found = stored(found, "spelling-variants")
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
