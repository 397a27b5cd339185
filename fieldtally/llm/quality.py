"""Quality classifier: supervised subword embeddings learned from labelled documents.

Training uses a bounded sample of labelled rows (``sample_rows``); scoring covers every document's whole text.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldtally.llm import subword

BUCKETS = 1 << 17
_FEATURES = T.StructType(
    [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("share", T.ArrayType(T.FloatType()))]
)


def text_features(text: Column, buckets: int = BUCKETS) -> Column:
    """Hashed features of a text: distinct buckets and the share of features in each."""

    @F.pandas_udf(_FEATURES)
    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([subword.feature_counts(t, buckets) for t in texts], columns=["ids", "share"])

    return features(text)


def collected(rows: DataFrame, *columns: str) -> tuple[list, ...]:
    """Features and ``columns`` of a bounded sample (doc_id, columns, f), in an order that does not depend on partitions."""
    # The arrays stay where they arrived: sorting or joining the table would copy all features.
    table = rows.select("doc_id", *columns, "f.ids", "f.share").toArrow()
    keys = list(zip(*(table[c].to_pylist() for c in ("doc_id", *columns)), strict=True))
    order = sorted(range(len(keys)), key=lambda i: [(k is None, k) for k in keys[i]])
    ids, share = ([x.values.to_numpy() for x in table[c]] for c in ("ids", "share"))
    return [(ids[i], share[i]) for i in order], *([keys[i][c] for i in order] for c in range(1, len(columns) + 1))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, label: str = "quality") -> subword.SubwordModel:
    """Learn P(label = 1) from ``labels`` (doc_id, label) and the texts of ``docs`` (doc_id, text).

    At most ``sample_rows`` labelled documents take part, chosen by a hash of their id. Null labels are left out.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(sample_rows)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.select("doc_id", "label", text_features(F.col("text")).alias("f"))
    model, _ = subword.train(*collected(rows, "label"), BUCKETS)
    return model


def quality_score(text: Column, model: subword.SubwordModel, spark) -> Column:
    """Probability (0 to 1) that a text is of good quality; null and empty texts are scored like any other.

    Without labels of both kinds the score is 1 or 0 after the only label seen, or 0.5 if there is none.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        m = shared.value
        if 1 not in m.classes:
            return pd.Series(0.0 if m.classes else 0.5, index=texts.index)
        return pd.Series(m.probabilities(texts.tolist())[:, m.classes.index(1)], index=texts.index)

    return score(text)
