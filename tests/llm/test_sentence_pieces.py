"""SentencePiece encoding against the public library, on texts that the tests make up."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from fieldtally.llm import jobs, sentence_pieces
from fieldtally.llm.storage import text_session, tokenizer_file

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

PARTS = ["a", "b", " ", "  ", "\n", "é", "字", "🙂", "▁", "the", " the", "\0", "\t", "1", "ing", "<s>", "<0x0A>", "́", "ﬁ", "①", "　", "カ", "ﾞ", "."]


def _texts(n: int) -> list[str]:
    rng = random.Random(7)
    return ["", " ", "word " * 3000, "a" * 3000, "字" * 500, *("".join(rng.choices(PARTS, k=rng.randrange(25))) for _ in range(n))]


def _size(n: int) -> bytes:
    return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + _size(n >> 7)


@pytest.mark.parametrize("rule, trimmed", [(None, False), (None, True), ("nmt_nfkc", False), ("nmt_nfkc_cf", True)])
def test_ids_spans_and_texts_equal_the_public_library(rule, trimmed):
    import sentencepiece

    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    if rule:
        spec = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec()
        model += b"\x1a" + _size(len(spec)) + spec
    model += bytes([26, 2, 32, trimmed])
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = sentence_pieces.SentencePieces(model)
    for text in _texts(1500):
        expected = [(p.id, p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
        found = pieces.encode(text)
        assert list(zip(*(x.tolist() for x in found), strict=True)) == expected
        assert pieces.decode(found[0]) == library.decode([i for i, _, _ in expected])


def test_new_slices_are_merged_together(monkeypatch):
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    texts = [None, *_texts(1500)]
    one_by_one = [sentence_pieces.SentencePieces(model, cached=50).encode(t) for t in texts[:5]]
    pieces, alone = sentence_pieces.SentencePieces(model, cached=50), []
    monkeypatch.setattr(pieces, "_merged_short", lambda part: alone.append(part) or type(pieces)._merged_short(pieces, part))
    found = pieces.encode_all(texts)
    assert [[x.tolist() for x in row] for row in found[:5]] == [[x.tolist() for x in row] for row in one_by_one]
    # Only slices with a character that is no piece are merged on their own.
    assert all(any(c not in pieces.ids for c in part) for part in alone)


def test_frequent_slices_are_merged_once(monkeypatch):
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        pieces, merged = sentence_pieces.SentencePieces(f.read(), cached=400), []
    monkeypatch.setattr(pieces, "_merge_alike", lambda parts: merged.extend(parts) or type(pieces)._merge_alike(pieces, parts))
    rng = random.Random(2)
    for _ in range(60):
        made_up = " ".join("".join(rng.choices("abcdefgh", k=9)) for _ in range(20))
        pieces.encode_all([f"the house {made_up}"])
    assert merged.count("▁house") == 1 and len(pieces._merged) <= 400


def test_job_digests_every_row(spark, tmp_path):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    texts = [None, *_texts(200)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    text_session(spark).createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in jobs.piece_tokens(spark, str(tmp_path)).collect():
        ids = library.encode(texts[r["doc_id"]] or "")
        back = library.decode(ids).encode()
        assert tuple(r)[1:] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(back).hexdigest())


def test_null_and_empty_texts_have_no_pieces(spark):
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    rows = text_session(spark).createDataFrame([(None,), ("",)], "text string")
    found = rows.select(sentence_pieces.encode(F.col("text"), model, spark).alias("t")).select("t.*").collect()
    assert [tuple(r) for r in found] == [([], [], [])] * 2
