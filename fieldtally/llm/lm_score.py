"""Log-likelihood of whole documents under a recurrent language model learned from the corpus.

Word counts cover every training document and stay in Spark: frequent words go to all tasks in a table of bounded size,
and documents' rare words are joined with the counts. The network starts from a bounded sample of documents; then every
partition trains it on all its documents and the results are averaged by tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.recurrent import ENDINGS, RecurrentModel
from fieldtally.llm.storage import looked_up, most_frequent, stored
from fieldtally.llm.text import Words, chunks, words

FREQUENT = 2048
_COMMON_WORDS = 200_000
_COUNTED_AT_ONCE = 1 << 22
_TOKENS_AT_ONCE = 1 << 21
_SUMS = 4
_RATE = 0.0042
_END = np.uint64(0x5851F42D4C957F2D)

# Kind of ending by a word's last byte: letters, then bytes of other scripts, then signs and digits.
_ENDING = np.array([b - 97 if 97 <= b <= 122 else 26 + b % 16 if b > 127 else 42 + b % 22 for b in range(256)], np.int64)


@dataclass
class Vocabulary:
    """Common words (sorted hashes) with counts and token numbers, sums over rare words by ending, and totals."""

    keys: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    rare: np.ndarray
    tokens: int
    distinct: int

    def split(self, w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each word: token number, count (0 if not common), whether common, and kind of ending."""
        ending = _ENDING[w.data[w.end - 1]]
        at, common = looked_up(w.hashes, self.keys)
        if not len(self.keys):
            return FREQUENT + ending, np.zeros(len(at), np.int64), common, ending
        number = np.where(common, self.numbers[at], -1)
        return np.where(number < 0, FREQUENT + ending, number), np.where(common, self.counts[at], 0), common, ending


def _word_counts(docs: DataFrame) -> DataFrame:
    """``key, ending, n`` for every distinct token of the texts; the end of a document has ending -1."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, n, texts = [], 0, 0

        def summed() -> pd.DataFrame:
            both = np.concatenate([k for k, _ in kept]), np.concatenate([e for _, e in kept])
            keys, first, counts = np.unique(both[0], return_index=True, return_counts=True)
            return pd.DataFrame({"key": keys.view(np.int64), "ending": both[1][first], "n": counts})

        for batch in batches:
            column = batch["text"].tolist()
            texts += len(column)
            for a, b in chunks(column):
                w = words(column[a:b])
                kept.append((w.hashes, _ENDING[w.data[w.end - 1]]))
                n += len(w.hashes)
                if n >= _COUNTED_AT_ONCE:
                    yield summed()
                    kept, n = [], 0
        if kept:
            yield summed()
        yield pd.DataFrame({"key": [int(_END.view(np.int64))], "ending": [-1], "n": [texts]}).query("n > 0")

    rows = docs.select("text").mapInPandas(count, "key long, ending int, n long")
    return stored(rows.groupBy("key").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")


def _vocabulary(counts: DataFrame) -> Vocabulary:
    keys, n = most_frequent(counts.where("ending >= 0").select("key", "n"), _COMMON_WORDS)
    numbers = np.full(len(keys), -1)
    # Number 0 is the end of a document.
    top = np.lexsort((keys, -n))[: FREQUENT - 1]
    numbers[top] = np.arange(1, len(top) + 1)
    total = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    rare = np.ones(ENDINGS)
    for r in counts.where("ending >= 0").groupBy("ending").agg(F.sum(F.col("n") + 1).alias("s")).collect():
        rare[r["ending"]] += r["s"]
    vocabulary = Vocabulary(keys, n, numbers, rare, total[0] or 0, total[1])
    frequent = counts.sparkSession.createDataFrame(
        [(int(k), int(c)) for k, c in zip(keys[top].view(np.int64), n[top], strict=True)], "key long, c long"
    )
    for r in counts.join(F.broadcast(frequent), "key").groupBy("ending").agg(F.sum(F.col("n") + 1).alias("s")).collect():
        rare[r["ending"]] -= r["s"]
    return vocabulary


def _token_arrays(texts: list[str | None], v: Vocabulary) -> Iterator[tuple[np.ndarray, ...]]:
    """Per text: token numbers with the end, counts, whether common, endings and hashes of the words."""
    for a, b in chunks(texts):
        w = words(texts[a:b])
        split = v.split(w)
        start = 0
        for end in np.cumsum(w.per_text).tolist():
            number, *rest = (x[start:end] for x in split)
            yield np.append(number, 0).astype(np.int32), *rest, w.hashes[start:end]
            start = end


def _train(docs: DataFrame, v: Vocabulary, first_texts: int) -> RecurrentModel:
    spark = docs.sparkSession
    # The hashes are chosen first, so that only the texts of the sample travel, one of each group of copies.
    hashed = docs.where(F.col("text").isNotNull()).select("text", F.xxhash64("text").alias("h"))
    lowest = hashed.select("h").distinct().orderBy("h").limit(first_texts)
    sample = hashed.join(F.broadcast(lowest), "h").groupBy("h").agg(F.first("text").alias("text")).orderBy("h")
    model = RecurrentModel(FREQUENT)
    first = [t[0] for t in _token_arrays([r["text"] for r in sample.select("text").collect()], v)]
    for _ in range(3):
        model.train(first, 0, lanes=32)
    shared = spark.sparkContext.broadcast((v, model.flat()))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v, weights = shared.value
        mine, kept, n, seen = RecurrentModel(FREQUENT).load(weights), [], 0, 0
        for batch in batches:
            for tokens, *_ in _token_arrays(batch["text"].tolist(), v):
                kept.append(tokens)
                n += len(tokens)
                if n >= _TOKENS_AT_ONCE:
                    seen += mine.train(kept, 0, rate=_RATE)
                    kept, n = [], 0
        seen += mine.train(kept, 0, rate=_RATE)
        if seen:
            yield pd.DataFrame({"weights": [mine.flat()], "tokens": [seen]})

    parts = docs.select("text").mapInPandas(learn, "weights array<float>, tokens long")
    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, tokens = 0.0, 0
        for batch in batches:
            for weights, n in zip(batch["weights"], batch["tokens"], strict=True):
                total, tokens = total + weights.astype(np.float64) * n, tokens + n
        if tokens:
            yield pd.DataFrame({"total": [total], "tokens": [tokens]})

    # The partitions' weights are added up in a few tasks, so that the driver gets as many arrays whatever their number.
    sums = parts.repartition(_SUMS).mapInPandas(added, "total array<double>, tokens long").collect()
    if sums:
        model.load(np.sum([np.array(r["total"]) for r in sums], axis=0) / sum(r["tokens"] for r in sums))
    return model


def score_documents(docs: DataFrame, learn_from: Column, first_texts: int = 300) -> DataFrame:
    """Log10 probability of every whole text of ``docs`` (doc_id, text), learned from the rows where ``learn_from`` holds.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in training), train_tokens, base_score (smoothed
    word frequencies) and score (the recurrent model). Null and empty texts consist of their end. Words never seen
    share the probability of one more word of their ending.
    """
    spark = docs.sparkSession
    learned = docs.where(learn_from).select("text")
    counts = _word_counts(learned)
    v = _vocabulary(counts)
    ends = counts.where("ending < 0").agg(F.sum("n")).first()[0] or 0
    shared = spark.sparkContext.broadcast((v, _train(learned, v, first_texts).flat()))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v, weights = shared.value
        model, share = RecurrentModel(FREQUENT).load(weights), np.log10(v.rare)
        row = TaskContext.get().partitionId() << 33
        ids, rows, tokens, n = [], [], [], 0

        def scored() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=["row", "n_tokens", "n_known", "base", "score", "keys"])
            out["score"] += model.log_likelihoods(tokens, 0) / np.log(10)
            out.insert(1, "doc_id", ids)
            return out

        for batch in batches:
            texts = _token_arrays(batch["text"].tolist(), v)
            for doc, (numbers, n_seen, common, ending, keys) in zip(batch["doc_id"], texts, strict=True):
                logs = np.log10(n_seen + 1.0)
                tail = numbers[:-1] >= FREQUENT
                own = float(logs[tail].sum() - share[ending[tail]].sum())
                known = int(common.sum()) + (ends > 0)
                base = float(logs.sum() + np.log10(ends + 1.0))
                rows.append((row, len(numbers), known, base, own, keys[~common].view(np.int64)))
                ids.append(doc)
                tokens.append(numbers)
                row, n = row + 1, n + len(numbers)
                if n >= _TOKENS_AT_ONCE:
                    yield scored()
                    ids, rows, tokens, n = [], [], [], 0
        if rows:
            yield scored()

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, n_tokens long, n_known long, base double, score double, keys array<long>"
    found = stored(docs.select("doc_id", "text").mapInPandas(score, schema), "scored-texts")
    rare = found.select("row", F.explode("keys").alias("key")).join(counts, "key")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    found = found.drop("keys").join(rare, "row", "left").fillna({"more": 0, "logs": 0.0})
    return found.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.col("more")).alias("n_known"),
        F.lit(v.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("logs") - F.col("n_tokens") * F.lit(float(np.log10(v.tokens + v.distinct + 1)))).alias("base_score"),
        (F.col("score") + F.col("logs")).alias("score"),
    )
