"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardtrail.llm import mixing, near_vectors, packing, page_text, perplexity, quality_rules, repeats, simhash, token_counts

DOCS = "doc_id long, text string, lang string, source string, size int, anchor string, component string, doc string"
WORD = r"[^\x20\x09-\x0D]+"


def made_up_texts(n=150, seed=3):
    rng = random.Random(seed)
    vocab = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    texts = [" ".join(rng.choice(vocab) for _ in range(rng.randint(0, 160))) for _ in range(n)]
    texts += [texts[5], texts[5], texts[7] + " more", "Ab cd " * 400, "é" * 130, "é" * 130, "a\n\n b \t c", "   ", "", "x<|endoftext|>y", "a" * 230, "日本 語 ÀÉ it's 12ab ..,"]
    return texts


@pytest.fixture(scope="module")
def rows():
    out = [(i, t, "en" if i % 3 else None, ["b", "a", None][i % 3], 1, "x", "y", "z") for i, t in enumerate(made_up_texts())]
    return [*out, (900, None, "en", "a", 1, "x", "y", "z")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def odd(spark, rows):
    """Rows without an id, and every row of a few twice."""
    return spark.createDataFrame([*rows[:20], *rows[:20], (None, rows[5][1], None, None, None, None, None, None), (None,) * 8], DOCS)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_mix_meets_targets(docs, rows):
    units = docs.select("doc_id", "source", F.size(F.expr("filter(split(coalesce(text, ''), '[ \\t\\n]+'), x -> x != '')")).alias("size"))
    got = mixing.with_copies(units, mixing.mix_copies(units)).collect()
    assert len(got) == len(rows)
    taken, target, total = Counter(), {}, 0
    for r in got:
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
        total += r["size"]
    assert [target[s] for s in ("a", "b", None)] == pytest.approx([total / 6, total / 3, total / 2])  # weights 1, 2, 3
    assert all(abs(taken[s] - t) <= 0.02 * t for s, t in target.items())
    again = mixing.with_copies(units.repartition(3), mixing.mix_copies(units.repartition(3))).collect()
    assert sorted((r["doc_id"], r["copies"]) for r in again) == sorted((r["doc_id"], r["copies"]) for r in got)


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((300, 24))
    x[200:280] = x[:80] + rng.standard_normal((80, 24)) * np.linspace(0, 0.6, 80)[:, None]
    x[280:] = x[3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, [0.0] * 24), (302, [float("nan")] * 24), (303, [None] * 24), (304, [1.0])]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    for i in range(300):
        reach, todo = {i}, [i]
        while todo:
            new = set(np.flatnonzero(near[todo.pop()]).tolist()) - reach
            reach |= new
            todo += new
        assert got[i] == (near[i].sum() - 1, min(reach))
    assert all(got[i] == (0, i) for i in range(300, 305))


def test_vectors_are_sent_to_few_tasks_and_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LEAST", 16)
    monkeypatch.setattr(near_vectors, "ROWS", 8)
    monkeypatch.setattr(near_vectors, "COLUMNS", 16)
    sent = {}
    keep = near_vectors.saved
    monkeypatch.setattr(near_vectors, "saved", lambda df, name: sent.setdefault(name, keep(df, name)))
    rng = np.random.default_rng(2)
    x = rng.standard_normal((1500, 8)).astype(np.float32)
    x[1400:] = x[:100] + rng.standard_normal((100, 8)) * 0.05
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = {r["vec_id"]: r["n_links"] for r in near_vectors.near_vectors(table).collect()}
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1)[:, None]
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert [got[i] for i in range(1500)] == want.tolist()
    # A vector leaves at most one row for each block it met; blocks do not multiply with the table.
    assert sent["links"].groupBy("vec_id").count().agg({"count": "max"}).first()[0] <= near_vectors.BLOCKS + 1


def test_packing_keeps_every_token(docs, rows):
    from tokenizers import Tokenizer
    file = tokenizer("word_bpe_49k.json")
    pieces = packing.pack(packing.token_pieces(docs, file, sequence=64), 64).collect()
    own = Tokenizer.from_file(file)
    for doc_id, text, *_ in rows:
        mine = sorted((p["start"], bytes(p["ids"])) for p in pieces if p["doc_id"] == doc_id)
        assert np.frombuffer(b"".join(x for _, x in mine), dtype="<u4").tolist() == own.encode(text or "", add_special_tokens=False).ids + [2]
    packs = {}
    for p in pieces:
        packs.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for pack in packs.values():
        at = 0
        for offset, length in sorted(pack):
            assert offset == at
            at += length
        assert at <= 64
    assert 64 * len(packs) < 1.05 * sum(p["length"] for p in pieces)


def test_fingerprints_and_groups(docs, rows, monkeypatch):
    import xxhash
    monkeypatch.setattr(simhash, "GROUP_CODES", 4)  # so that groups are dealt again
    got = {r["doc_id"]: (r["code"] % 2 ** 64, r["component_id"]) for r in simhash.simhash_groups(docs).collect()}
    codes = {}
    for doc_id, text, *_ in rows:
        w = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        h = [xxhash.xxh64_intdigest(" ".join(w[k:k + 3]), 42) for k in range(max(1, len(w) - 2))] if w else []
        codes[doc_id] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    for i in codes:
        reach, todo = {i}, [i]
        while todo:
            j = todo.pop()
            new = {k for k in codes if (codes[j] ^ codes[k]).bit_count() <= 2} - reach
            reach |= new
            todo += new
        assert got[i] == (codes[i], min(reach))


def test_token_counts_equal_the_library(docs, rows):
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.token_counts(docs, tokenizer("byte_bpe_50k.json")).collect()}
    assert got == {i: (len((t or "").encode()), len(own.encode(t or "", add_special_tokens=False))) for i, t, *_ in rows}


def test_classifier_tells_noise_from_prose(spark, rows):
    good = [(i, t, "en") for i, t, *_ in rows if t and len(t) > 100]
    noise = [(1000 + k, "#$%& !!9 @~" * 20, "en") for k in range(5)]
    docs = spark.createDataFrame([*good, *noise, (2000, "", "en"), (2001, None, None)], "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i, *_ in good if i % 2], "doc_id long")
    kept = {r["doc_id"]: r["kept"] for r in perplexity.classify(docs, trusted).collect()}
    assert not any(kept[i] for i, *_ in noise) and kept[2000] and kept[2001]
    assert sum(kept[i] for i, *_ in good) > 0.95 * len(good)


def test_bounds_come_from_all_trusted_texts(spark):
    docs = spark.range(40_000).selectExpr("id as doc_id", "sha2(string(id), 256) as text", "if(id < 200, string(id % 10), 'en') as lang")
    rare = perplexity.classify(docs, docs.select("doc_id")).join(docs.filter("lang != 'en'").select("doc_id", "lang"), "doc_id")
    bounds = rare.groupBy("lang").agg(F.max("score").alias("highest"), F.max("most").alias("most")).collect()
    assert len(bounds) == 10
    assert all(r["most"] == pytest.approx(r["highest"] + perplexity.MARGIN) for r in bounds)


def test_model_probabilities_sum_to_one(spark):
    """``q`` stands for every character that was never seen."""
    text = "abracadabra abra cadabra"
    counts = Counter(text[k:k + 3] for k in range(len(text) - 2))
    letters = sorted(set(text))
    grams = spark.createDataFrame([(h + c,) for h in ("ab", "zz") for c in [*letters, "q"]], "gram string")
    table = spark.createDataFrame(list(counts.items()), "gram string, c long")
    total = {r["h"]: r["p"] for r in perplexity.surprise(grams, table).groupBy(F.substring("gram", 1, 2).alias("h")).agg(
        F.sum(F.exp(-F.col("surprise")) * F.when(F.col("gram").endswith("q"), 1_114_112 - len(letters)).otherwise(1)).alias("p")).collect()}
    assert total == pytest.approx({"ab": 1, "zz": 1}, abs=1e-6)


def test_main_text_of_pages(spark):
    prose = "This is a long enough sentence about nothing in particular, made up for a test."
    page = ("<html><head><title>t</title></head><body><nav><a href=x>Home</a></nav><article><h1>Head &amp; line {0}</h1><p>{1}<br>{1}</p><script>var a='</p>'</script><p>{1}"
            "</article><footer>&copy; me</footer></body></html>")
    pages = [(i, page.format(i, prose)) for i in range(60)] + [(60, None), (61, ""), (62, "<p><b>")]
    got = {r["page_id"]: r["text"] for r in page_text.main_text(spark.createDataFrame(pages, "page_id long, html string")).collect()}
    assert all(got[i] == f"Head & line {i}\n{prose} {prose}\n{prose}" for i in range(60))
    assert got[60] == got[61] == got[62] == ""


def test_pages_without_an_end_of_head():
    for page in ("<html><head><title>t</title><body><p>One</p>", "<head><meta charset=x><title>t</title><p>One", "<head><title>t</title>One"):
        assert [text for _, text, _ in page_text.page_blocks(page)] == ["One"]


def test_short_blocks_beside_prose_are_article():
    prose = "This is a long enough sentence about nothing in particular, made up for a test of pages."
    page = (f"<html><body><div class=menu><p>Start</p></div><div class=x><h1>Head</h1><p>{prose}</p><p>Short.</p><ul><li>One</li><li>Two</li></ul><p>{prose}</p><ul><li>Three</li></ul><ol><li>Four</li></ol><p>End.</p></div>"
            "<div><p>Imprint</p></div></body>")
    assert page_text.markup_labels(page_text.page_blocks(page)).tolist() == [0, 1, 1, 1, 1, 1, 1, 1, 1, 1, 0]


def test_replacement_characters_outlast_cuts(spark):
    """The corrupted text is made up."""
    again = "é" + "".join(random.Random(4).choices("abcdefgh", k=150)) + "é"
    docs = spark.createDataFrame([(1, f"first {again} end"), (2, f"a \ufffd b {again.replace('é', 'è')} c \ufffd")], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in repeats.deduplicated_texts(docs).collect()}
    assert got[1] == f"first {again} end"
    assert got[2].startswith("a \ufffd b ") and got[2].endswith(" c \ufffd") and len(got[2]) < 20


def test_rule_counts(docs, rows):
    got = {r["doc_id"]: r for r in quality_rules.quality_cascade(docs).collect()}
    for doc_id, text, *_ in rows:
        text, r = text or "", got[doc_id]
        w = re.findall(WORD, text)
        windows = [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
        times, inside, lines = Counter(windows), set(), [x for x in text.split("\n") if re.search(WORD, x)]
        for k, x in enumerate(windows):
            inside |= set(range(k, k + 5)) if times[x] > 1 else set()
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(inside))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert not (r["base_failed"] and r["kept"])


@pytest.mark.parametrize("hot", [3, 50_000])
def test_repeats_equal_brute_force(docs, rows, hot, monkeypatch):
    monkeypatch.setattr(repeats, "HOT", hot)  # 3: common strings are compared by hash
    got = {r["doc_id"]: (r["n_removed"], r["n_spans"], r["sha"]) for r in repeats.without_repeats(docs).withColumn("sha", F.sha2("kept", 256)).collect()}
    left = {r["doc_id"]: r["text"] for r in repeats.deduplicated_texts(docs).collect()}
    seen = set()
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        assert left[doc_id] == text or gone.any()
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        assert got[doc_id] == (gone.sum(), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest())


def test_a_repeated_stretch_is_not_listed_byte_by_byte(spark):
    rng = random.Random(5)
    some = lambda n: "".join(rng.choices("abcdefgh", k=n))
    again = some(150)
    docs = spark.createDataFrame([(i, f"{some(200)}{i}{again}{i}{some(200)}") for i in range(2)], "doc long, text string")
    found = repeats.repeated_places(docs).distinct().collect()
    assert {d: set().union(*(range(r["place"] >> 8, (r["place"] >> 8) + r["place"] % 256) for r in found if r["doc"] == d)) for d in {r["doc"] for r in found}} == {1: set(range(201, 351))}
    assert len(found) < 10


def test_empty_vectors_and_pages(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert page_text.main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
