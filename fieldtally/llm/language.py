"""Language identification: averaged subword embeddings with a softmax and calibrated rejection.

The model learns from at most ``rows_per_language`` documents of each language. A classifier must choose one of its
languages even for a text in none of them, so its probabilities say little about unknown languages. Therefore the model
also keeps how common each feature is in each language, and rejects a text whose features are much rarer in the
language found than those of documents that took no part in the counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm import subword
from fieldtally.llm.quality import BUCKETS, collected, text_features

UNKNOWN = "und"


# Share of a feature that a language has never shown.
_NEVER_SEEN = 1e-7
# A text of so many letters counts half as much as its features say; shorter ones get the benefit of the doubt.
_FEW_LETTERS = 50
# How much rarer than in the rarest accepted document held aside features may be, as a logarithm.
_MARGIN = 0.5
_PARTS = 5


@dataclass
class LanguageModel:
    """Languages, and what decides between them and against all of them.

    ``table`` has two columns per language: first all languages' classifier scores, then their log shares of the features.
    ``usual`` is the average log share of a typical text of each language. An answer is accepted from the probability
    ``accept`` and the familiarity ``familiar`` on.
    """

    languages: list
    table: subword.SubwordModel
    usual: np.ndarray
    accept: float
    familiar: float


def _letters(text: Column) -> Column:
    """Lower-case letters, with a blank for everything between them: figures and signs belong to no language."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")


def _familiarity(log_share: np.ndarray, usual: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """How much commoner (above 0) or rarer than usual a text's features are in a language."""
    return (log_share - usual) * letters / (letters + _FEW_LETTERS)


def _log_shares(features: list, letters: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """Log share of each feature in one language's documents, its usual average, and each document's familiarity.

    A document's average comes from the other parts of the documents, so it is that of a text not seen before.
    """
    parts = np.zeros((_PARTS, BUCKETS))
    for i, (ids, share) in enumerate(features):
        parts[i % _PARTS][ids] += share
    total, found = parts.sum(axis=0), np.empty(len(features))
    for part in range(_PARTS):
        others = total - parts[part]
        table = np.log(np.maximum(others / max(others.sum(), 1), 0) + _NEVER_SEEN)
        for i in range(part, len(features), _PARTS):
            found[i] = features[i][1] @ table[features[i][0]]
    usual = float(np.median(found))
    return np.log(total / len(features) + _NEVER_SEEN), usual, _familiarity(found, usual, letters)


def fit_language(docs: DataFrame, rows_per_language: int = 1000, rejected: float = 0.001) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang`` of ``docs``.

    An answer is accepted down to half the probability, and a little below the familiarity, that all but ``rejected`` of
    the documents held aside reach, so that short texts in a known language stay.
    """
    known = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], subword.SubwordModel([], np.zeros((BUCKETS, 0), np.float32)), np.empty(0), 0.0, 0.0)
    limits = F.create_map(
        *[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, rows_per_language / n) * 1e6)]
    )
    rows = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < limits[F.col("lang")])
    rows = rows.select("doc_id", "lang", _letters(F.col("text")).alias("text"))
    rows = rows.select("doc_id", "lang", F.length("text").alias("letters"), text_features(F.col("text")).alias("f"))
    features, langs, letters = collected(rows, "lang", "letters")
    model, sure = subword.train(features, langs, BUCKETS)
    columns, usual, familiar = [model.scores], [], []
    for lang in model.classes:
        own = [i for i, x in enumerate(langs) if x == lang]
        shares, average, found = _log_shares([features[i] for i in own], np.array([letters[i] for i in own]))
        columns.append(shares.astype(np.float32)[:, None])
        usual.append(average)
        familiar.append(found)
    table = subword.SubwordModel(model.classes * 2, np.hstack(columns), model.temperature)
    accept = float(np.quantile(sure, rejected)) / 2 if len(sure) else 0.0
    least = float(np.quantile(np.concatenate(familiar), rejected)) - _MARGIN if familiar else 0.0
    return LanguageModel(model.classes, table, np.array(usual), accept, least)


def identify(text: Column, model: LanguageModel, spark) -> Column:
    """Struct of ``lang`` (a learned language, or ``und``), ``score`` (0 to 1) and ``accepted``.

    A text in a language that was not learned gets the nearest one, and is rejected. A null text or one without any
    letter is ``und`` with score 0, and rejected.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        m = shared.value
        if not m.languages:
            return pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "accepted": False}, index=texts.index)
        found, n, row = m.table.logits(texts.tolist()), len(m.languages), np.arange(len(texts))
        p = subword.softmax(found[:, :n] / m.table.temperature)
        best = p.argmax(axis=1)
        top = p[row, best]
        familiar = _familiarity(found[row, n + best], m.usual[best], texts.str.len().fillna(0).to_numpy(float))
        accepted = (top >= m.accept) & (familiar >= m.familiar)
        return pd.DataFrame({"lang": np.array(m.languages, object)[best], "score": top, "accepted": accepted})

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(_letters(text))).otherwise(unknown)
