"""Token ids, periodic runs and hard negatives against plain versions, on small rows made up for the tests."""

import json
import os
import random
import re
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
import zstandard
from pyspark.sql import functions as F

from cardtrail.llm import byte_tokens, hard_negatives, periodic_runs

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
TEXTS = ["", None, "Hello  world's  best\n\n text 123abc!! <|endoftext|>", " lead", "trail ", "   ", "\t\n x", "日本 語 ÀÉ naïve", "a" * 5000, " " * 3000 + "x",
         "it's it'S ''s", "\x1c a\x1c\x85b c", "word " * 3000, "é � 👩‍🚀"]
DOCS = "doc_id long, text string, ids string, chunk string"


def rows_of(texts):
    return [*((i, t, "x", "y") for i, t in enumerate(texts)), (3, texts[3], "x", "y"), (None, "no id", None, None)]


@pytest.fixture(scope="module")
def ranks():
    return byte_tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_ids_equal_the_library_and_decode(spark, ranks, monkeypatch):
    import tiktoken
    monkeypatch.setattr(byte_tokens, "CHUNK", 6000)  # several chunks
    own = tiktoken.Encoding("own", pat_str=byte_tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = rows_of(TEXTS)
    encoded = byte_tokens.encode(spark.createDataFrame(rows, DOCS).repartition(3), ranks)
    got = byte_tokens.decode(encoded, ranks).collect()
    want = [(i, own.encode_ordinary(t or ""), (t or "").encode()) for i, t, *_ in rows]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r["doc_id"], r["ids"], bytes(r["decoded"])) for r in got), key=key) == sorted(want, key=key)


def test_ids_return_to_some_documents_at_a_time(monkeypatch):
    monkeypatch.setattr(byte_tokens, "SLICE", 4)
    monkeypatch.setattr(byte_tokens, "chunk_name", lambda number: number)
    texts = ["one two", None, "two three one", "one two three four five six", "six"]
    docs = pa.RecordBatch.from_pydict({"doc_id": range(5), "text": texts})
    coded = [r for b in byte_tokens._number_words(byte_tokens.PATTERN, 1)(iter([docs])) for r in b.to_pylist()]
    words = json.loads(zstandard.decompress(next(r["words"] for r in coded if r["words"])))
    ids = byte_tokens.packed_lists([np.array([len(w), k], dtype="<u4") for k, w in enumerate(words)])
    rows = pa.Table.from_pylist([r | {"ids": None if r["bucket"] is None else ids} for r in coded])
    got = list(byte_tokens._put_back(iter(rows.to_batches())))
    assert [b["doc_id"].to_pylist() for b in got] == [[0, 1], [2], [3], [4]]
    split = regex.compile(byte_tokens.PATTERN).findall
    assert [x for b in got for x in b["ids"].to_pylist()] == [[n for w in split(t or "") for n in (len(w), words.index(w))] for t in texts]


def test_long_texts_are_cut_between_words(monkeypatch):
    import regex
    monkeypatch.setattr(byte_tokens, "SLICE", 7)
    split = regex.compile(byte_tokens.PATTERN).findall
    for text in TEXTS:
        parts = list(byte_tokens.slices(text or ""))
        assert "".join(parts) == (text or "") and [w for p in parts for w in split(p)] == split(text or "")


def test_unknown_ids_are_an_error(spark, ranks):
    with pytest.raises(Exception):
        byte_tokens.decode(spark.createDataFrame([(1, [10 ** 6])], "doc_id long, ids array<int>"), ranks).collect()


def plain_runs(words):
    found, n = {}, len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(24, 3 * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def periodic_texts():
    rng, texts = random.Random(5), ["x " * 500, "a b " * 30 + "a c " + "a b " * 30, None, "", " \n ", "one"]
    for _ in range(250):
        words = []
        while len(words) < rng.randint(1, 250):
            part = [rng.choice("abcé") for _ in range(rng.randint(1, 14))]
            if rng.random() < 0.5:
                part = part * rng.randint(1, 6) + [rng.choice("ab")]
            words += part * rng.randint(1, 8)
            words += [rng.choice("abcdefgh") for _ in range(rng.randint(0, 9))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return texts


@pytest.mark.parametrize("batch", [100, 400_000])
def test_runs_equal_a_plain_search(spark, batch, monkeypatch):
    monkeypatch.setattr(periodic_runs, "BATCH", batch)
    rows = rows_of(periodic_texts())
    got = {r["doc_id"]: r for r in periodic_runs.periodic_runs(spark.createDataFrame(rows, DOCS).repartition(4)).collect()}
    report = {r["doc_id"]: r for r in periodic_runs.run_report(spark.createDataFrame(rows, DOCS)).collect()}
    n_runs = 0
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = plain_runs(words)
        n_runs += len(want)
        dropped = {i for s, length, q in want for i in range(s + q, s + length)}
        assert [tuple(r) for r in got[doc_id]["runs"]] == want
        assert got[doc_id]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(want, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert tuple(report[doc_id])[1:6] == (len(want), *best, 1000 * best[1] // best[2] if want else None)
    assert n_runs > 300


def plain_negatives(rows, anchors):
    ids, labels, x = (np.array(c) for c in zip(*rows))
    out = set()
    for a in np.flatnonzero(np.isin(ids, anchors)):
        score = x @ x[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(ids[a], ids[p], k + 1, ids[i], score[p], score[i]) for k, i in enumerate(fits[:3])}
    return out


@pytest.mark.parametrize("sizes", [{}, {"GROUP": 20, "LIST": 150, "BLOCK": 16, "SAMPLE": 300}])
def test_negatives_equal_a_full_search(spark, sizes, monkeypatch):
    for name, size in sizes.items():
        monkeypatch.setattr(hard_negatives, name, size)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8)) * 6
    x = np.round(centres[rng.integers(12, size=900)] + rng.normal(size=(900, 8)) * 2)
    x[500:560] = x[3]  # many equal scores
    x[7] = 0
    rows = [(i, int(rng.integers(4)), v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None, x[0].tolist()), (1001, 1, None), (1002, 1, [None] * 8), (1003, 1, [float("nan")] * 8), (1004, 1, [1.0]), (None, 1, x[0].tolist()), rows[5]]
    table = spark.createDataFrame([(*r, 0.5) for r in rows + odd], "vec_id long, label int, embedding array<double>, score double")
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 3 == 1).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_negatives(rows, [i for i in range(900) if i % 3 == 1])


def test_empty_tables(spark, ranks):
    docs, vectors = spark.createDataFrame([], DOCS), spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert byte_tokens.encode(docs, ranks).count() == periodic_runs.periodic_runs(docs).count() == 0
    assert hard_negatives.hard_negatives(vectors, F.lit(True)).count() == 0
    some = spark.createDataFrame([(1, 1, [1.0])], vectors.schema)
    assert hard_negatives.hard_negatives(some, F.lit(True)).count() == hard_negatives.hard_negatives(some, F.lit(False)).count() == 0


FIRST_JOBS = ["packing.packed_sequences", "simhash.near_copies", "token_counts.document_token_counts", "repeats.repeat_removal",
              "passages.document_passages", "near_vectors.similar_embeddings", "byte_tokens.token_round_trip"]


def test_classifier_gives_one_row_for_each_row(spark):
    """Also without an id, for repeated rows, and when two texts share an id."""
    from cardtrail.llm import perplexity
    rows = [(i, f"some plain words about nothing in particular {i}", "en") for i in range(60)]
    odd = [rows[0], (None, "no id", "de"), (None, None, None), (7, "another text with the same id", "de")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = perplexity.classify(docs, docs.filter("doc_id < 50").select("doc_id")).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0, r["n"]) for r in got) == sorted(
        (i is None, i or 0, max(0, len(t or "") - perplexity.ORDER + 1)) for i, t, _ in rows + odd)


RULE_EXAMPLES = {  # texts made up for the test, each for one rule
    "symbols for words": " ".join(f"word{chr(97 + k)} #" for k in range(20)),
    "words too short or too long": " ".join(f"{'x' * 30}{k}" for k in range(20)),
    "repeated lines": "\n".join(["one line of words", "another line here", "some third line too"] * 2 + [f"own line {w} ends" for w in ("alpha", "beta", "gamma")]),
    "mostly capitals": "THESE LOUD WORDS STAND HERE WITHOUT ANY REASON EXCEPT TESTING RULES",
    "exclamation marks": "buy this now! it is great! you will love it! do it today! really! go on then!",
    "few letters": " ".join(f"{k}{k}{k}{k}{k}{k}" for k in range(10, 40)),
    "words said twice": "very very good good texts texts never never say say words words twice twice",
    "unfinished lines": "\n".join(f"line {w} goes on..." for w in ("alpha", "beta", "gamma", "delta", "epsilon", "zeta", "eta", "theta")) + "\n",
}


def test_each_rule_rejects_its_kind_of_text(spark):
    from cardtrail.llm import quality_rules
    plain = "This is an ordinary sentence with enough different words to pass every single rule."
    assert set(RULE_EXAMPLES) == set(quality_rules.RULES)
    docs = spark.createDataFrame([(0, plain), *((k + 1, t) for k, t in enumerate(RULE_EXAMPLES.values()))], "doc_id long, text string")
    counted = quality_rules.text_counts(docs)
    fired = counted.select("doc_id", "base_failed", *(F.expr(rule).alias(name) for name, rule in quality_rules.RULES.items())).collect()
    for r in fired:
        names = [n for n in quality_rules.RULES if r[n]]
        assert (not names) if r["doc_id"] == 0 else list(RULE_EXAMPLES)[r["doc_id"] - 1] in names, (r, names)
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.quality_cascade(docs).collect()}
    assert kept == {i: i == 0 for i in range(len(RULE_EXAMPLES) + 1)}
