"""Token counts of whole texts, for byte-level tokenizers that split texts before merging.

Such a tokenizer first cuts a text into pre-tokens (words with the blank before
them, numbers, runs of marks, white space) and encodes each alone. So a text has
as many tokens as its pre-tokens have pieces. Pieces are counted once for each
distinct pre-token that a task receives, joined to the documents that hold it,
and summed; no document's ids are ever made.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardtrail.llm.postings import added_up, by_document, chunk_name, grouped_positions, head
from cardtrail.llm.shared import saved
from cardtrail.llm.word_ids import byte_letters
from cardtrail.session import ship_package
from cardtrail.sources.tables import read_table

SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# White space other than a single blank between two words stands for itself or for more than itself.
GAP = re.compile(f"([{SPACE}]{{2,}}|[{SPACE.replace(' ', '')}])")
# How byte-level tokenizers split what has no white space inside: contractions, letters, numbers, marks.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
SLICE = 8_000_000  # characters whose words are held at once


def words_of(text: str) -> list[str]:
    """Parts of a text that are split into pre-tokens one by one.

    A word with a blank before it is written without it, any other part with a
    line feed before it.
    """
    parts = GAP.split(text)
    out: list[str] = []
    blank = False
    for k, part in enumerate(parts):
        if k % 2:  # white space: all but its last character is one pre-token
            last = k == len(parts) - 2 and not parts[k + 1]
            if last:
                out.append("\n" + part)
            else:
                if len(part) > 1:
                    out.append("\n" + part[:-1])
                blank = part[-1] == " "
                if not blank:
                    out.append("\n" + part[-1])
        elif part:
            words = part.split(" ")
            if words[0] and not blank:
                words[0] = "\n" + words[0]
            elif not words[0]:
                words = words[1:]
            if not words[-1]:  # a blank at the end of the text
                words[-1] = "\n "
            out += words
            blank = False
    return out


def _word_chunks(vocabulary: dict[str, int], specials: list[str]):
    """Rows ``chunk, term, docs`` for pre-tokens that are no single piece; single pieces are counted at once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex
        split, whole = regex.compile(SPLIT), regex.compile("|".join(map(regex.escape, specials)) or r"(?!)")
        number = 0

        def pre_tokens(word: str) -> list[str]:
            word = word[1:] if word[0] == "\n" else " " + word
            core = word[1:] if word[0] == " " else word
            if core.isalpha():
                return [word]
            return [word] if not core.strip() else split.findall(word)

        for batch in batches:
            for start in range(0, batch.num_rows, 10_000):
                part = batch.slice(start, 10_000)
                n = part.num_rows
                n_bytes, base = np.zeros(n, dtype=np.int64), np.zeros(n)
                terms: dict[str, int] = {}
                at_term, at_doc, words, counts, first = [], [], [], [], 0

                def settle(end: int) -> None:
                    codes, distinct = pd.factorize(np.array(words, dtype=object))
                    docs = np.repeat(np.arange(first, end), counts)
                    known, left, owner = np.zeros(len(distinct)), [], []
                    for k, word in enumerate(distinct):
                        for t in pre_tokens(word):
                            if t in vocabulary:
                                known[k] += 1
                            else:
                                owner.append(k)
                                left.append(terms.setdefault(t, len(terms)))
                    base[first:end] += np.bincount(docs - first, known[codes], end - first)
                    # Each word's open terms, for every place of the word.
                    owner, left = np.array(owner, dtype=np.int64), np.array(left, dtype=np.int64)
                    each = np.bincount(owner, minlength=len(distinct))
                    begin = np.cumsum(each) - each
                    reps = each[codes]
                    within = np.arange(reps.sum()) - np.repeat(np.cumsum(reps) - reps, reps)
                    at_term.append(left[np.repeat(begin[codes], reps) + within].astype(np.int32))
                    at_doc.append(np.repeat(docs, reps).astype(np.uint16))

                size = 0
                for k, text in enumerate(part["text"]):
                    text = text.as_py() or ""
                    n_bytes[k] = len(text.encode())
                    had = len(words)
                    pieces = whole.split(text) if "<" in text or specials and any(s in text for s in specials) else [text]
                    base[k] += len(pieces) - 1
                    for p in pieces:
                        words += words_of(p)
                    counts.append(len(words) - had)
                    size += len(text)
                    if size > SLICE or k == n - 1:
                        if words:
                            settle(k + 1)
                        words, counts, first, size = [], [], k + 1, 0
                chunk = chunk_name(number)
                number += 1
                yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int64()), pa.array([None], pa.string()),
                                                  pa.array([head(part["doc_id"], n_bytes, base)], pa.binary())], names=["chunk", "term", "docs"])
                if terms:
                    used, docs = grouped_positions(np.concatenate(at_term), np.concatenate(at_doc), len(terms))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), chunk)), pa.array(list(terms), pa.string()).take(pa.array(used)), docs],
                                                     names=["chunk", "term", "docs"])
    return run


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``, tokenized by the ``tokenizers`` file ``tokenizer``.

    Works for byte-level tokenizers without normalizer that split texts in the
    usual way before merging. Special tokens inside texts count as one token; none are
    added. A null text is empty. Repeated rows and rows without an id count alone.
    """
    from tokenizers import Tokenizer
    with open(tokenizer, encoding="utf-8") as f:
        source = f.read()
    own = Tokenizer.from_str(source)
    specials = [t.content for t in own.get_added_tokens_decoder().values()]
    blank = {v: bytes([k]) for k, v in byte_letters().items()}
    vocabulary = {}
    for entry in own.get_vocab():  # as long as the vocabulary
        if entry not in specials and len(own.model.tokenize(entry)) == 1:
            try:
                vocabulary[b"".join(blank[c] for c in entry).decode()] = 1
            except (UnicodeDecodeError, KeyError):
                pass  # part of a character: never a whole pre-token
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    known, model = context.broadcast(vocabulary), context.broadcast(source)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _word_chunks(known.value, specials)(batches)

    def weigh():
        merges, letters, seen = Tokenizer.from_str(model.value).model, byte_letters(), {}

        def pieces(batch: pa.RecordBatch) -> np.ndarray:
            out = np.empty(batch.num_rows)
            for k, term in enumerate(batch["term"].to_pylist()):
                if term not in seen:
                    if len(seen) > 500_000:
                        seen.clear()
                    seen[term] = len(merges.tokenize(term.encode().decode("latin-1").translate(letters)))
                out[k] = seen[term]
            return out
        return pieces

    rows = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(chunks, "chunk long, term string, docs binary"), "terms")
    # Terms of very many documents are dealt out by chunk as well.
    spread = F.when(F.length("docs") > 2000, F.col("chunk")).otherwise(F.lit(0))
    terms = rows.filter("term is not null").repartition(F.col("term"), spread)
    totals = by_document(added_up(terms, weigh, "<u4"), rows.filter("term is null"), "<u4")
    return totals.select("doc_id", F.col("n").alias("n_bytes"), F.col("total").cast("long").alias("n_tokens"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` (more than 1024 tokens) for every stored document."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_table(spark, data_dir, "documents"), tokenizer).withColumn("over_limit", F.col("n_tokens") > 1024)
