"""Runnable jobs ``job(spark, tables_dir)`` over the text, page and vector tables."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm import byte_bpe, decontaminate, jaccard, language, lm_score, pages, quality, records, sentence_pieces, shards, vector_graph
from fieldtally.llm.storage import text_session, tokenizer_file


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return text_session(spark).read.parquet(f"{folder}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids as binary records, read them back and give each one's place and checksum."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    docs = _table(spark, folder, "documents")
    out = records.new_record_folder(spark)
    found = records.read_token_records(records.write_token_records(docs, out, definition, end_id=2), out)
    return found.select(
        "doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), records.ids_crc32(F.col("ids")).alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, also an edited one, with the item and how well it aligns."""
    return decontaminate.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return jaccard.near_duplicates(_table(spark, folder, "documents"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode the ids again and give digests of both."""
    ranks = byte_bpe.rank_bytes(tokenizer_file("byte_bpe_50k.tiktoken"))
    ids = byte_bpe.encode(F.col("text"), ranks, spark)["ids"]

    @F.pandas_udf("string")
    def sha256(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hashlib.sha256(v).hexdigest())

    docs = _table(spark, folder, "documents").select("doc_id", ids.alias("ids"))
    docs = docs.select("doc_id", byte_bpe.token_digests(F.col("ids")).alias("t"), sha256(byte_bpe.decode(F.col("ids"), ranks, spark)).alias("d"))
    return docs.select("doc_id", "t.n_tokens", "t.ids_sha256", F.col("d").alias("decoded_sha256"))


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a SentencePiece model, decode the ids again and give digests of both."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    docs = _table(spark, folder, "documents").select("doc_id", sentence_pieces.encode(F.col("text"), model, spark)["ids"].alias("ids"))
    digests, text = sentence_pieces.id_digests(F.col("ids")), sentence_pieces.decode(F.col("ids"), model, spark)
    return docs.select("doc_id", digests.alias("t"), F.sha2(F.encode(text, "UTF-8"), 256).alias("decoded_sha256")).select(
        "doc_id", "t.*", "decoded_sha256"
    )


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = _table(spark, folder, "pages").select("page_id", "url", pages.extract_main_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    model = language.fit_language(docs.where(~_held_out(4, 2)))
    found = docs.select("doc_id", _held_out(4, 2).alias("held_out"), language.identify(F.col("text"), model, spark).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a language model of six sevenths of them."""
    docs = _table(spark, folder, "documents")
    found = lm_score.score_documents(docs, ~_held_out(7, 2))
    return found.withColumn("held_out", _held_out(7, 2)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of eight shards of near-equal bytes, with copies of a text together."""
    found = shards.assign_shards(_table(spark, folder, "documents"), shards=8)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return vector_graph.nearest(vectors, F.col("vec_id") % 20 == 0, k=20)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from labels of four fifths of them."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.fit_quality(docs, labels.where(~_held_out(5, 0)))
    found = docs.select("doc_id", _held_out(5, 0).alias("held_out"), quality.quality_score(F.col("text"), model, spark).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
