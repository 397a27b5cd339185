"""Spelling variants against a brute-force version, on words that the tests make up."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from fieldtally.llm import spelling
from fieldtally.llm.storage import text_session


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _words() -> list[str]:
    rng = random.Random(5)
    words = {"aaaaaa", "aaaaaaa", "aaaaab", "baaaaa", "a" * 300, "a" * 299 + "é"}
    while len(words) < 700:
        base = "".join(rng.choices("abé", k=rng.randrange(6, 9)))
        words |= {base, base[::-1], base[1:] + rng.choice("abcé")}
    return sorted(words)


@pytest.mark.parametrize("crowded", [2, 10_000])
def test_all_near_words_are_found_once(spark, monkeypatch, crowded):
    monkeypatch.setattr(spelling, "_CROWDED", crowded)
    words = _words()
    found = spelling.near_words(text_session(spark).createDataFrame([(w,) for w in words], "word string")).collect()
    expected = sorted((a, b) for a, b in combinations(words, 2) if _near(a, b))
    assert sorted(tuple(sorted(r)) for r in found) == expected


def test_forms_follow_the_commoner_word(spark):
    texts = ["Habitat! " * 200, "habitats " * 30, "habitatz,habitats " * 5, "hxbitatz " * 4, "ÉTANGS étangs " * 6, None, "", "short short"]
    rows = text_session(spark).createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(rows).collect()}
    assert found == {
        "habitat": (None, "habitat", 200, 2, None),
        "habitats": ("habitat", "habitat", 35, 2, 200),
        "habitatz": ("habitat", "habitat", 5, 2, 200),
        "Étangs": (None, "Étangs", 6, 1, None),
        "étangs": (None, "étangs", 6, 1, None),
    }


def test_no_table_is_broadcast(spark):
    text_session(spark)
    texts = spark.createDataFrame([("habitat " * 30 + "habitats " * 5,)], "text string")
    limit = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1b")
    try:
        found = {(r["word"], r["root"]) for r in spelling.spelling_variants(texts).collect()}
    finally:
        spark.conf.set(limit, before)
    assert found == {("habitat", "habitat"), ("habitats", "habitat")}


def test_chains_of_forms_end_at_one_root(spark):
    # Made-up words, each one letter from the next and five times as common.
    chain = ["aaaaaa", "aaaaab", "aaaabb", "aaabbb", "aabbbb"]
    rows = [(w + " ") * 5**i * 5 for i, w in enumerate(chain)]
    found = spelling.spelling_variants(text_session(spark).createDataFrame([(t,) for t in rows], "text string"))
    assert {(r["word"], r["form"], r["root"]) for r in found.collect()} == set(zip(chain, [*chain[1:], None], [chain[-1]] * 5, strict=True))
    assert spelling.spelling_variants(text_session(spark).createDataFrame([], "text string")).count() == 0
