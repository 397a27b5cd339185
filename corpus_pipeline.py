"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with all columns of its input; the last
one returns token ids. Documents without text or without letters are in no language, so the second stage drops them. ``run`` writes every stage's result to shared storage and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm import byte_bpe, decontaminate, jaccard, language, quality
from fieldtally.llm.storage import stored, text_session, tokenizer_file


# Python workers live through all stages beside a JVM that the duplicate search fills, so what they hold is kept small.
_BATCH_ROWS = 250
_KEPT_SLICES = 100_000


def _session(spark: SparkSession) -> SparkSession:
    return text_session(spark, _BATCH_ROWS)


def _flagged(docs: DataFrame, flag) -> DataFrame:
    """Rows where ``flag`` holds, with the columns of ``docs`` only."""
    name = "_keep"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, flag).where(F.col(name)).drop(name)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the quality labels rejects."""
    labels = _session(spark).read.parquet(f"{tables_dir}/labels.parquet")
    model = quality.fit_quality(docs, labels)
    return _flagged(docs, quality.quality_score(F.col("text"), model, spark) >= 0.3)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in none of the corpus's languages."""
    model = language.fit_language(docs)
    return _flagged(docs, language.identify(F.col("text"), model, spark)["accepted"])


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    _session(spark)
    groups = stored(jaccard.near_duplicates(docs), "duplicate-groups")
    return jaccard.without(docs, groups.where("component_id != doc_id").select("doc_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = _session(spark).read.parquet(f"{tables_dir}/benchmark.parquet")
    leaks = stored(decontaminate.contaminated(docs, benchmark), "leaks")
    return jaccard.without(docs, leaks.select("doc_id"))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the kept documents: doc_id, token ids and the byte at which each token begins."""
    _session(spark)
    ranks = byte_bpe.rank_bytes(tokenizer_file("byte_bpe_50k.tiktoken"))
    found = docs.select("doc_id", byte_bpe.encode(F.col("text"), ranks, spark, _KEPT_SLICES).alias("t"))
    return found.select("doc_id", "t.ids", "t.offsets")


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark leaks", without_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = _session(spark).read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
