"""Byte-level BPE: texts to token ids and back, by a table of ranks.

Such a tokenizer splits a text into pre-tokens (words with the blank before
them, numbers, marks, white space) and merges bytes inside each of them alone.
So every distinct pre-token is encoded once:

1. Texts become sequences of word numbers, in chunks that have one list of
   words each. The numbers keep the positions and stay with their chunk.
2. The words of all chunks meet in a shuffle by their hash; a word is encoded
   once, however many chunks and documents hold it. A chunk names a word once,
   so frequent words make no large groups.
3. The ids return to their chunks and take the places of the word numbers.

Decoding looks ids up in the token-byte table, which is as long as the
vocabulary.
"""

from __future__ import annotations

import json
import os
from base64 import b64decode
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardtrail.llm.postings import chunk_name
from cardtrail.llm.shared import saved
from cardtrail.session import ship_package
from cardtrail.sources.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 32_000_000  # characters of a chunk; a longer text has one of its own
SLICE = 1_000_000  # characters whose pre-tokens are listed at once, and pre-tokens whose ids are put back at once
MOST_WORDS = 1_000_000  # words whose ids a task remembers; it forgets them all beyond that
CODED = "chunk long, bucket int, words binary, docs array<long>, lengths array<long>, places binary, buckets binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as f:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def slices(text: str) -> Iterator[str]:
    """A long text in parts; it is only cut before a single blank between two words, where a pre-token begins."""
    import regex
    gap, start = regex.compile(r"(?<=\S) (?=\S)"), 0
    while cut := len(text) - start > SLICE and gap.search(text, start + SLICE):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def packed(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit integers in few bytes: all lowest bytes first, then the next ones."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 9)


def unpacked(data: bytes) -> np.ndarray:
    """What :func:`packed` was given."""
    return joined(byte_rows(data))


def byte_rows(data: bytes) -> np.ndarray:
    """Packed integers as four rows: their lowest bytes first."""
    return np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(4, -1)


def joined(rows: np.ndarray) -> np.ndarray:
    """The integers whose bytes stand in four rows."""
    return rows.T.copy().view("<u4").ravel()


def _number_words(pattern: str, buckets: int):
    """Rows of ``CODED``: for each chunk one with its documents, and one for each bucket of its words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex
        split, schema = regex.compile(pattern).findall, pa.schema(
            [("chunk", pa.int64()), ("bucket", pa.int32()), ("words", pa.binary()), ("docs", pa.list_(pa.int64())),
             ("lengths", pa.list_(pa.int64())), ("places", pa.binary()), ("buckets", pa.binary())])
        number, numbers, docs, lengths, parts, size = 0, Numbers(), [], [], [], 0

        def chunk() -> Iterator[pa.RecordBatch]:
            at = np.concatenate(parts)
            order = np.argsort(-np.bincount(at, minlength=len(numbers)), kind="stable")  # small numbers for frequent words pack better
            place = np.empty(len(order), dtype="<u4")
            place[order] = np.arange(len(order))
            words = np.array(list(numbers), dtype=object)[order]
            bucket = (pd.util.hash_array(words, categorize=False) % buckets).astype("<u4")
            name = chunk_name(number)
            rows = [{"chunk": name, "docs": docs, "lengths": lengths, "places": packed(place[at]), "buckets": packed(bucket)}]
            for b, part in pd.Series(words).groupby(bucket):
                rows.append({"chunk": name, "bucket": b, "words": zstandard.compress(json.dumps(part.tolist(), ensure_ascii=False).encode())})
            yield pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text, n = text.as_py() or "", 0
                for part in slices(text):
                    parts.append(np.fromiter(map(numbers.__getitem__, split(part)), dtype=np.int32))
                    n += len(parts[-1])
                docs.append(doc_id)
                lengths.append(n)
                size += len(text)
                if size >= CHUNK:
                    yield from chunk()
                    number, numbers, docs, lengths, parts, size = number + 1, Numbers(), [], [], [], 0
        if docs:
            yield from chunk()
    return run


def packed_lists(lists: list[np.ndarray]) -> bytes:
    """Lists of ids in few bytes: how many there are, their lengths, and all ids."""
    return packed(np.concatenate([np.array([len(lists), *map(len, lists)], dtype="<u4"), *lists]))


def _put_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of a chunk's documents, ``SLICE`` pre-tokens at a time: they take far more room than the word numbers."""
    rows = pa.Table.from_batches(list(batches))
    head = rows.filter(rows["docs"].is_valid()).select(["docs", "lengths", "places", "buckets"]).to_pylist()[0]
    lists = [unpacked(row) for row in rows.filter(rows["bucket"].is_valid()).sort_by("bucket")["ids"].to_pylist()]
    sizes = np.concatenate([np.zeros(1, dtype=np.int32), *(x[1:x[0] + 1] for x in lists)])
    ids = np.concatenate([np.zeros(0, dtype="<u4"), *(x[x[0] + 1:] for x in lists)]).astype(np.int32)
    found = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)), pa.array(ids))
    by_bucket = np.argsort(unpacked(head["buckets"]), kind="stable")
    words, places = found.take(pa.array(np.argsort(by_bucket))), byte_rows(head["places"])
    ends = np.concatenate([[0], np.cumsum(head["lengths"])]).astype(np.int64)
    first = 0
    while first < len(head["docs"]):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE, side="right")) - 1)
        each = words.take(pa.array(joined(places[:, ends[first]:ends[last]])))
        texts = pa.ListArray.from_arrays(each.offsets.take(pa.array(ends[first:last + 1] - ends[first])), each.values)
        yield pa.RecordBatch.from_arrays([pa.array(head["docs"][first:last], pa.int64()), texts], names=["doc_id", "ids"])
        first = last


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """``doc_id, ids`` (an array of int) for every row of ``docs``, as the ``tiktoken`` library encodes its ``text``.

    There are no special tokens: their strings are ordinary text. A null text is
    empty and has no ids. Repeated rows and rows without an id count alone; other
    columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    table = spark.sparkContext.broadcast(ranks)  # as long as the vocabulary
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def word_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        # The words are pre-tokens already: each is merged as it stands.
        merge = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table.value, special_tokens={})._encode_single_piece
        known: dict[str, list[int]] = {}
        for batch in batches:
            out = []
            for row in batch["words"].to_pylist():
                words = json.loads(zstandard.decompress(row))
                if len(known) > MOST_WORDS:
                    known.clear()
                for word in words:
                    if word not in known:
                        known[word] = np.array(merge(word), dtype="<u4")
                out.append(packed_lists([known[word] for word in words]))
            yield pa.RecordBatch.from_arrays([batch["chunk"], batch["bucket"], pa.array(out, pa.binary())], names=["chunk", "bucket", "ids"])

    coded = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_number_words(pattern, buckets), CODED), "words")
    ids = (coded.filter("bucket is not null").select("chunk", "bucket", "words").repartitionById(buckets, F.col("bucket"))
           .mapInArrow(word_ids, "chunk long, bucket int, ids binary"))
    texts = coded.filter("bucket is null").drop("bucket", "words")
    return ids.unionByName(texts, allowMissingColumns=True).groupBy("chunk").applyInArrow(_put_back, "doc_id long, ids array<int>")


def _data(array: pa.Array) -> bytes:
    """All values of a binary array, one after the other."""
    if not len(array):
        return b""
    ends = np.frombuffer(array.buffers()[1], dtype=np.int32)[array.offset:array.offset + len(array) + 1]
    return array.buffers()[2][int(ends[0]):int(ends[-1])].to_pybytes()


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Rows of ``encoded`` (``doc_id, ids``) with ``decoded``: the bytes that the ids stand for.

    Ids need not form valid text. Null ids stand for nothing; an id that the
    table lacks is an error.
    """
    spark = encoded.sparkSession
    ship_package(spark)
    table = spark.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array([table.value.get(k) for k in range(max(table.value, default=0) + 1)], pa.binary())
        for batch in batches:
            out = []
            for ids in batch["ids"]:
                found = tokens.take(ids.values) if ids.is_valid else tokens[:0]
                if found.null_count:
                    raise ValueError("an id is not in the table")
                out.append(_data(found))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(out, pa.binary())], names=["doc_id", "ids", "decoded"])
    return encoded.select("doc_id", "ids").mapInArrow(look_up, "doc_id long, ids array<int>, decoded binary")


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every stored document and decode the ids again.

    Returns ``doc_id, n_tokens, ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256``, which is the text's own if nothing was lost.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return decode(encode(read_table(spark, data_dir, "documents"), ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
