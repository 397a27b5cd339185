"""Operators on texts, pages and vectors, on rows that the tests make up."""

from __future__ import annotations

import os
import random
import tracemalloc
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldtally.llm import byte_bpe, decontaminate, jaccard, language, lm_score, pages, quality, records, shards, subword, vector_graph
from fieldtally.llm.storage import text_session, tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def session(spark):
    return text_session(spark)


def _docs(session, texts):
    """Documents numbered from 0, with a column whose name an operator also uses."""
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return session.createDataFrame(rows, "doc_id long, text string, score string")


def _odd_texts(n: int = 300) -> list[str | None]:
    rng = random.Random(4)
    parts = ["'", "'s", "'re", "'LL", " ", "  ", "\n", "\t", "a", "Re", "S", "9", "12", "é", "É", "!", "　", "\0", "字", "🙂", "x."]
    return [None, "", " ", "word " * 5000, "a" * 3000, *["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(n)]]


# --- tokens ---


@needs_tokenizers
def test_byte_tokens_equal_the_public_library_and_decode_to_the_text(session):
    import tiktoken

    ranks = byte_bpe.rank_bytes(tokenizer_file("byte_bpe_50k.tiktoken"))
    expected = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.ByteBPE(ranks).ranks, special_tokens={})
    texts = _odd_texts()
    docs = _docs(session, texts).select("doc_id", byte_bpe.encode(F.col("text"), ranks, session).alias("t"))
    rows = docs.select("doc_id", "t.*", byte_bpe.decode(F.col("t.ids"), ranks, session).alias("back")).collect()
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == expected.encode_ordinary(text)
        assert bytes(r["back"]) == text.encode()
        assert len(r["offsets"]) == len(r["ids"]) and r["offsets"][:1] in ([], [0])


@needs_tokenizers
def test_records_hold_the_library_tokens_in_order(session):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = _odd_texts()
    folder = records.new_record_folder(session)
    with open(path, encoding="utf-8") as f:
        manifest = records.write_token_records(_docs(session, texts), folder, f.read(), end_id=2)
    found = sorted(records.read_token_records(manifest, folder).collect())
    start = 0
    for r, text in zip(found, texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r["start"], r["ids"]) == (start, ids)
        start += len(ids)
    empty = records.write_token_records(_docs(session, []), records.new_record_folder(session), "{}")
    assert records.read_token_records(empty, folder).count() == 0


@needs_tokenizers
def test_new_words_of_many_texts_go_to_the_library_together():
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        words = records.WordTokenizer(f.read())

    class Counted:
        calls = 0

        def encode_batch_fast(self, *args, model=words._model, **options):
            self.calls += 1
            return model.encode_batch_fast(*args, **options)

    words._model = Counted()
    # Made-up words; the last text holds a token that the vocabulary adds to its pieces.
    texts = [*_odd_texts(), *(f"wörd{i} It's{i}x" for i in range(500)), "end<|endoftext|> of"]
    found = [np.frombuffer(ids, "<u2").tolist() for ids in words.encode(texts)]
    assert found == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert words._model.calls == 1


def test_classifying_a_batch_takes_little_memory():
    model = subword.SubwordModel(["a", "b"], np.zeros((1 << 17, 2), np.float32))
    texts = ["some words of a text " * 150] * 500
    tracemalloc.start()
    model.logits(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 << 20


def test_checksums_have_their_published_value_and_catch_damage():
    crc = 0xE3069283  # of the digits 1 to 9
    masked = ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF
    long = bytes(range(256)) * 5
    assert records.masked_crc32c([b"123456789", long, b""])[0] == masked
    assert records.masked_crc32c([long])[0] == records.masked_crc32c([b"", long, b"x"])[1]
    payload = (7).to_bytes(8, "little") + b"\1\0"
    size = len(payload).to_bytes(8, "little")
    sums = [int(x).to_bytes(4, "little") for x in records.masked_crc32c([size, payload])]
    frame = size + sums[0] + payload + sums[1]
    assert [(k, ids.tolist()) for k, ids in records.parse_records(frame, np.array([0, len(frame)]), 2)] == [(7, [1])]
    with pytest.raises(ValueError, match="damaged"):
        records.parse_records(frame[:20] + b"\2" + frame[21:], np.array([0, len(frame)]), 2)


# --- duplicates and leaks ---


def _components(texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_near_duplicates_equal_a_comparison_of_all_pairs(session):
    rng = random.Random(2)
    base = [[f"w{rng.randrange(500)}" for _ in range(rng.randrange(6, 90))] for _ in range(12)]
    texts = [None, "", "  \n", "one two", "ONE two", "one two three", "one two", "longer " * 3000]
    for words in base:
        for _ in range(rng.randrange(1, 14)):
            copy = list(words)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(9)}"
            texts.append(" ".join(copy))
    found = jaccard.near_duplicates(_docs(session, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _components(texts)
    assert jaccard.near_duplicates(_docs(session, [])).count() == 0


def test_exact_and_edited_benchmark_items_are_found(session):
    rng = random.Random(6)

    def word():
        return f"w{rng.randrange(3000)}"

    item = [word() for _ in range(40)]
    edited = [word() if i % 7 == 3 else w for i, w in enumerate(item)]
    around = [" ".join(word() for _ in range(60)) for _ in range(5)]
    texts = [f"{around[0]} {' '.join(item).upper()}! {around[1]}", f"{around[2]} {' '.join(edited)}", around[3], None, "", " ".join(item[:8])]
    benchmark = session.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, around[4])], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in decontaminate.contaminated(_docs(session, texts), benchmark).collect()}
    assert set(found) == {(0, 1), (1, 1)}
    assert found[0, 1] == 1 and 0.5 < found[1, 1] < 1
    assert decontaminate.contaminated(_docs(session, texts), benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("whole_copies", [0, 1, 3])
def test_an_edited_copy_is_found_with_and_without_whole_copies(session, whole_copies):
    item = [f"w{i}" for i in range(40)]
    edited = [f"e{i}" if i % 6 == 2 else w for i, w in enumerate(item)]
    texts = [" ".join(edited), *[" ".join(item)] * whole_copies]
    benchmark = session.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r["doc_id"]: r["score"] for r in decontaminate.contaminated(_docs(session, texts), benchmark).collect()}
    assert found == {0: pytest.approx((33 - 7 * 0.5) / 40), **dict.fromkeys(range(1, whole_copies + 1), 1)}


def test_copies_in_capitals_are_whole_copies_in_any_alphabet(session):
    items = ["Été où élève çà né, île âgée même forêt", "Die Straße über große Flüsse führt südlich", "Это было очень давно, в том году"]
    benchmark = session.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontaminate.contaminated(_docs(session, [t.upper() for t in items]), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["score"]) for r in rows} == {(0, 0, 1), (1, 1, 1), (2, 2, 1)}


def test_items_of_one_or_two_words_are_found_inside_documents(session):
    texts = ["The answer was Paris, they said.", "Blue whale", "a whale, not a blue one", "Look: a BLUE whale!", "paris", None]
    benchmark = session.createDataFrame([(1, "Paris"), (2, "blue whale"), (3, "they said so")], "item_id long, text string")
    rows = decontaminate.contaminated(_docs(session, texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["score"]) for r in rows) == [(0, 1, 1), (1, 2, 1), (3, 2, 1), (4, 1, 1)]


def test_alignment_allows_for_missing_and_added_words():
    a = np.array([[1, 2, 3, 4, 5, 6]], np.uint64)
    assert decontaminate.alignment_scores(a, np.array([[9, 1, 2, 3, 8, 4, 5, 6]], np.uint64))[0] == 5.5
    assert decontaminate.alignment_scores(a, np.array([[1, 2, 4, 5, 6, 0]], np.uint64))[0] == 4.5


# --- pages ---


def test_page_text_is_the_article_without_its_surroundings(session):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href='/'>Home</a></nav>"
        "<article><header><h1>A &amp; B</h1></header><p>First, with <b>bold</b>\n text.<p>Second<br>line; and more text here."
        "<script>var x='<p>no</p>'</script><div class='share'>Share</div></article><div id=comments><p>Nice, really.</div>"
        "<form>Mail</form><footer>&copy; all</footer>"
    )
    frame = session.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in frame.select("page_id", pages.extract_main_text(F.col("html")).alias("text")).collect()}
    assert found == {1: "A & B\n\nFirst, with bold text.\n\nSecond line; and more text here.", 2: "", 3: ""}


def test_a_page_of_plain_divisions_keeps_what_stands_beside_the_longest_one():
    long = [f"Paragraph {i} of the main part, which says rather more than the others do, and ends here." for i in range(20)]
    parts = [["An introduction, in a division of its own, to what follows."], long, ["A closing section, also on its own; it ends the text."]]
    divisions = "".join("<div>" + "".join(f"<p>{t}</p>" for t in part) + "</div>" for part in parts)
    page = f"<body><nav>Home</nav><div><h1>A heading</h1>{divisions}</div><div><ul><li>Imprint<li>Help</ul></div></body>"
    assert pages.main_text(page) == "\n\n".join(["A heading", *(t for part in parts for t in part)])


@pytest.mark.parametrize("tag", ["div class='content has-sidebar'", "div class='no-comments'", "div id=layout-sidebar", "form action='/'"])
def test_an_article_stays_whole_inside_an_element_named_like_surroundings(tag):
    text = ["A heading", *[f"Paragraph {i}, which says a little more, and ends here." for i in range(4)]]
    article = f"<h1>{text[0]}</h1>" + "".join(f"<p>{t}</p>" for t in text[1:])
    replies = "<div id='comments'>" + "<p>A reply, longer than the article, by someone who read it.</p>" * 9 + "</div>"
    end = f"</{tag.split()[0]}>"
    for page in (f"<{tag}>{article}{end}", f"<{tag}>{article}{replies}{end}", f"<{tag}>{article}{end}<div class=share>Share</div>"):
        assert pages.main_text(f"<html><body><nav>Home</nav>{page}</body></html>") == "\n\n".join(text)
    assert pages.main_text(f"<body><div>{article}</div>{replies}<form>Your mail</form></body>") == "\n\n".join(text)


# --- models ---


def _two_kinds(n: int = 120) -> list[str]:
    """Made-up texts: even ones in one set of syllables, odd ones in another."""
    rng = random.Random(8)
    kinds = (["ka", "lo", "mi", "tu"], ["sch", "ung", "eit", "ber"])
    return [" ".join("".join(rng.choices(kinds[i % 2], k=3)) for _ in range(20)) for i in range(n)]


def test_classifiers_separate_texts_they_have_not_seen(session):
    texts = _two_kinds()
    docs = _docs(session, texts)
    labels = docs.where("doc_id < 80").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality.fit_quality(docs, labels)
    scored = _docs(session, [*texts, None, ""]).select("doc_id", quality.quality_score(F.col("text"), model, session).alias("p")).collect()
    assert all((r["p"] > 0.5) == (r["doc_id"] % 2 == 1) for r in scored if 80 <= r["doc_id"] < 120)
    assert all(0 <= r["p"] <= 1 for r in scored)

    known = docs.where("doc_id < 80").withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "de").otherwise("fi"))
    model = language.fit_language(known)
    found = _docs(session, [*texts, None, "", "123 !?"]).select("doc_id", language.identify(F.col("text"), model, session).alias("p")).collect()
    assert all(r["p"]["lang"] == ("de" if r["doc_id"] % 2 else "fi") and r["p"]["accepted"] for r in found if 80 <= r["doc_id"] < 120)
    assert [tuple(r["p"]) for r in found if r["doc_id"] >= 120] == [("und", 0.0, False)] * 3
    nothing = language.fit_language(known.limit(0))
    assert docs.limit(1).select(language.identify(F.col("text"), nothing, session)["lang"]).first()[0] == "und"


@pytest.mark.parametrize("learned", [["fi"], ["de", "fi"], ["de", "fi", "sw"]])
def test_texts_in_a_language_that_was_not_learned_are_rejected(session, learned):
    # Made-up languages, each with syllables of its own and some that all share.
    rng = random.Random(9)
    own = {"fi": ["ka", "lo", "mi", "tu"], "de": ["sch", "ung", "eit", "ber"], "sw": ["mba", "nge", "wa", "zi"], "left out": ["qué", "ñar", "ió", "dos"]}
    rows = [(lang, " ".join("".join(rng.choices([*parts, "na", "re"], k=3)) for _ in range(30))) for lang, parts in own.items() for _ in range(100)]
    docs = session.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string")
    model = language.fit_language(docs.where(F.col("lang").isin(learned) & (F.col("doc_id") % 2 == 0)))
    new = docs.where(F.col("lang").isin(*learned, "left out") & (F.col("doc_id") % 2 == 1))
    # Capitals and figures do not make a language unknown.
    for text in (F.col("text"), F.concat(F.upper("text"), F.lit(" 1,234.50 (67%)"))):
        found = new.select("lang", language.identify(text, model, session)["accepted"].alias("accepted")).collect()
        assert all(r["accepted"] == (r["lang"] in learned) for r in found)


def test_language_model_beats_word_frequencies_and_counts_every_word(session, monkeypatch):
    monkeypatch.setattr(lm_score, "_COMMON_WORDS", 20)  # so that most words are looked up in the stored counts
    texts = [*_two_kinds(400), None, "", "neverseen"]
    rows = lm_score.score_documents(_docs(session, texts), F.col("doc_id") < 300).collect()
    seen = [w for t in texts[:300] for w in t.split()] + [None] * 300
    distinct, counts = len(set(seen)), {}
    for w in seen:
        counts[w] = counts.get(w, 0) + 1
    for r in rows:
        tokens = [*(texts[r["doc_id"]] or "").split(), None]
        base = sum(np.log10((counts.get(t, 0) + 1) / (len(seen) + distinct + 1)) for t in tokens)
        assert r["base_score"] == pytest.approx(base)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), len(seen))
    held = [r for r in rows if 300 <= r["doc_id"] < 400]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


# --- shards and vectors ---


def test_shards_are_even_and_keep_copies_together(session):
    rng = random.Random(3)
    texts = [None, "", *["same text" * 40] * 300, *["x" * rng.randrange(1, 200) + str(i) for i in range(1500)]]
    docs = _docs(session, texts).withColumn("source", F.when(F.col("doc_id") % 3 > 0, "hot"))
    rows = shards.assign_shards(docs, dimensions=("source", "doc_id"), shards=4).collect()
    assert len(rows) == len(texts)
    sizes, slots, homes = {}, {}, {}
    for r in rows:
        text = texts[r["doc_id"]]
        assert r["size"] == len(text or "") + 1
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        homes.setdefault(text, set()).add(r["shard"])
    assert all(len(s) == 1 for s in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    rest = sorted(sizes.values())[:3]  # the copies alone fill one shard
    assert len(sizes) == 4 and rest[-1] - rest[0] < 0.02 * sum(rest)
    assert shards.assign_shards(docs.limit(0), dimensions=("source",), shards=4).count() == 0


def test_nearest_vectors_agree_with_brute_force(session):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 16)).astype(np.float32)
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16), (604, [])]
    frame = session.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in vector_graph.nearest(frame, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 600, 20))
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for q, got in found.items():
        order = [i for i in np.lexsort((np.arange(600), -np.round(exact[q], 9))) if i != q][:10]
        hits += len({i for i, _ in got} & set(order))
        assert [s for _, s in got] == pytest.approx([exact[q, i] for i, _ in got])
    assert hits >= 0.95 * 10 * len(found)
    # Longer vectors come first here; then the copies of the query, which tie, in the order of their ids.
    copies = [i for i, _ in found[0] if 100 <= i < 160]
    assert copies and copies == list(range(100, 100 + len(copies)))
    assert vector_graph.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_a_footer_that_many_documents_share_makes_few_candidates(session, monkeypatch):
    """Also where the table of common shingles does not know it at first."""
    monkeypatch.setattr(jaccard, "_common", lambda docs, size: (np.empty(0, np.uint64), np.empty(0, np.int64)))
    monkeypatch.setattr(jaccard, "_CROWDED", 50)
    compared, similar = [], jaccard._similar
    monkeypatch.setattr(jaccard, "_similar", lambda docs, pairs, *rest: compared.append(pairs.count()) or similar(docs, pairs, *rest))
    footer = " ".join(f"legal{i}" for i in range(12))
    texts = [" ".join(f"w{i}x{j}" for j in range(30)) + " " + footer for i in range(400)]
    found = jaccard.near_duplicates(_docs(session, [*texts, texts[0] + " end"])).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {**{i: i for i in range(400)}, 400: 0}
    assert sum(compared) < 400


def test_rows_are_dropped_by_id_whatever_their_columns(session):
    rows = session.createDataFrame([(1, "a", 0), (2, "b", 1), (None, "c", 2), (2, "d", 3)], "doc_id long, word string, maybe int")
    left = jaccard.without(rows, session.createDataFrame([(2,), (2,), (None,)], "doc_id long"))
    assert left.columns == rows.columns and {r["word"] for r in left.collect()} == {"a", "c"}


def test_a_stray_quote_in_a_tag_hides_no_text():
    text = [f"Paragraph {i} of the article, with some words." for i in range(6)]
    body = "".join(f"<p>{t}</p>" for t in text)
    page = f'<body><article><img alt="5" pipe">{body}<img alt="6" pipe"></article></body>'
    assert pages.main_text(page) == "\n\n".join(text)
    assert pages.main_text(page.replace('<img alt="6" pipe">', "")) == "\n\n".join(text)
    assert pages.main_text(f"<body><article>{body}<a title='a > b' x" + "='' " * 5000).startswith("\n\n".join(text))


def test_reader_comments_in_articles_of_their_own_are_left_out():
    text = "<h1>Title</h1><p>The article has a sentence, and another one.</p>"
    reply = '<article class="comment" id="c1"><p>I have read this, and I agree with all of it.</p></article>'
    for page in (f"<main><article>{text}</article>{reply}</main>", f"<main><article>{text}{reply}</article></main>"):
        assert pages.main_text(f"<body>{page}</body>") == "Title\n\nThe article has a sentence, and another one."
    # An article about comments, alone on its page, stays.
    assert "agree" in pages.main_text(f"<body><main>{reply}</main></body>")
