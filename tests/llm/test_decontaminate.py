"""Benchmark leaks against aligning every document with every item, on texts that the tests make up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fieldtally.llm import decontaminate as D
from fieldtally.llm.storage import text_session


def _edited(words: list[str], rng: random.Random, share: float) -> list[str]:
    """Some words replaced, left out or followed by new ones."""
    out = []
    for w in words:
        kind = rng.random() / share if share else 1
        out += [w] if kind >= 1 else [f"new{rng.randrange(99)}"] if kind < 0.5 else [] if kind < 0.75 else [w, f"more{rng.randrange(99)}"]
    return out


def _every_pair(texts: list[str], items: list[str], least: float) -> dict[tuple[int, int], float]:
    """Scores of all pairs that share an n-gram, by alignment with the whole text."""
    docs, wanted = D._plain_words(texts), D._plain_words(items)
    of = [[w.hashes[w.text == i] for i in range(len(w.per_text))] for w in (docs, wanted)]
    grams = [[{tuple(h[i : i + D.GRAM]) for i in range(len(h) - D.GRAM + 1)} for h in side] for side in of]
    found = {}
    for i, text in enumerate(of[0]):
        for j, item in enumerate(of[1]):
            if grams[0][i] & grams[1][j]:
                score = float(D.alignment_scores(item[None, :], text[None, :])[0]) / len(item)
                if score >= least:
                    found[i, j] = round(score, 4)
    return found


@pytest.mark.parametrize("hits", [1 << 19, 50])
def test_equal_to_aligning_every_pair(spark, monkeypatch, hits):
    monkeypatch.setattr(D, "_HITS_AT_ONCE", hits)
    rng = random.Random(2)
    common = [f"c{i}" for i in range(12)]
    items = [" ".join(rng.choices([*common, *(f"i{j}w{k}" for k in range(30))], k=rng.randrange(6, 60))) for j in range(40)]
    texts = []
    for i in range(160):
        filler = rng.choices([*common, *(f"t{k}" for k in range(300))], k=rng.randrange(5, 150))
        at = rng.randrange(len(filler))
        copy = _edited(rng.choice(items).split(), rng, rng.choice([0, 0.1, 0.3, 0.5])) if i % 4 else []
        texts.append(" ".join([*filler[:at], *copy, *filler[at:]]))
    session = text_session(spark)
    docs = session.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = D.contaminated(docs, session.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    expected = _every_pair(texts, items, 0.5)
    assert len(expected) > 60
    assert {(r["doc_id"], r["item_id"]): round(r["score"], 4) for r in found} == expected


@pytest.mark.parametrize("others", [10, 99, 100, 300])
def test_a_copy_is_found_however_many_items_share_its_words(spark, others):
    item = [f"shared{i}" for i in range(24)]
    copy = [w if i % 6 else f"changed{i}" for i, w in enumerate(item)]
    items = [" ".join(item), *(" ".join([*item[1:], f"own{i}"]) for i in range(others))]
    session = text_session(spark)
    docs = session.createDataFrame([(7, "before " * 30 + " ".join(copy) + " after" * 30), (8, " ".join(f"x{i}" for i in range(90)))], "doc_id long, text string")
    found = D.contaminated(docs, session.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == {7} and len(found) == others + 1


def test_a_long_text_of_one_word_takes_bounded_memory():
    import tracemalloc

    items = D._read_items([(0, "same " * 102)])
    w = D._plain_words(["same " * 100_000])
    tracemalloc.start()
    found = D._matches(w, items, 0.5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [tuple(f[:3]) for f in found] == [(0, 0, 1.0)] and peak < 200e6
    assert not np.isnan(found[0][2])
