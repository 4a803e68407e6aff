"""Packing tokenized documents into fixed-length training sequences.

Documents longer than a sequence are cut; every piece then has a length from 1
to the sequence length, and only the number of pieces of each length decides
how they are packed. Lengths are placed longest first, each into the shortest
packs that still have room, whole groups of equal packs at a time. The packing
patterns that result are joined back to the pieces by rank: the pieces of one
length, in order, fill that length's places in order.

The histogram and the patterns depend on the sequence length, not on the number
of documents, so they fit the driver at every scale.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardtrail.llm.shared import ranked, saved
from cardtrail.llm.word_ids import WordIds
from cardtrail.session import ship_package
from cardtrail.sources.tables import read_table

SEQUENCE = 4096
END_ID = 2
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"


def token_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Tokens of every document, cut into pieces of at most ``sequence``.

    A document's tokens are those of the ``tokenizers`` file ``tokenizer``
    without added special tokens, then ``end_id``; a null text has only that
    one. Returns ``doc_id, start, length, ids, doc_tokens``, the ids as
    little-endian 32-bit integers.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as f:  # sent along: executors need not have the file
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds.of(model.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = words.encode(text.as_py() or "") + end
                n = len(ids) // 4
                for start in range(0, n, sequence):
                    part = ids[4 * start:4 * (start + sequence)]
                    rows.append((doc_id, start, len(part) // 4, part, n))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64()] * 3 + [pa.binary(), pa.int64()]
            names = [x.split()[0] for x in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def packing_patterns(counts: np.ndarray) -> pd.DataFrame:
    """Places for ``counts[n]`` pieces of each length ``n`` in packs of length ``len(counts) - 1``.

    Each row says that ``items`` pieces of ``length``, from rank ``rank`` among
    pieces of that length, go to packs ``pack, pack + 1, ...``, ``each`` to a
    pack, the first at ``offset``.
    """
    size = len(counts) - 1
    open_packs: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]  # by filled length: (packs, last step)
    steps: list[tuple[int, int, int, int]] = []  # length, pieces, offset, step before

    def place(packs: int, length: int, each: int, filled: int, before: int) -> None:
        steps.append((length, each, filled, before))
        open_packs[filled + each * length].append((packs, len(steps) - 1))

    for length in range(size, 0, -1):
        left, filled = int(counts[length]), 1
        while left:
            while filled + length <= size and not open_packs[filled]:
                filled += 1
            if filled + length > size:  # no pack has room
                fit = size // length
                if left >= fit:
                    place(left // fit, length, fit, 0, -1)
                if left % fit:
                    place(1, length, left % fit, 0, -1)
                break
            packs, step = open_packs[filled].pop()
            used = min(packs, left)
            if packs > used:
                open_packs[filled].append((packs - used, step))
            place(used, length, 1, filled, step)
            left -= used

    rank, first, rows = np.zeros(size + 1, dtype=np.int64), 0, []
    for packs, step in (x for group in open_packs for x in group):
        while step >= 0:
            length, each, offset, step = steps[step]
            rows.append((length, rank[length], packs * each, first, offset, each))
            rank[length] += packs * each
        first += packs
    return pd.DataFrame(rows, columns=["length", "rank", "items", "pack", "offset", "each"], dtype=np.int64)


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``doc_id, start, length`` and any other columns.

    Lengths run from 1 to ``sequence``. Pieces in a sequence follow each other
    without gaps from offset 0.
    """
    rows = ranked(pieces, ["length", "doc_id", "start"], "_rank")
    counts = np.zeros(sequence + 1, dtype=np.int64)
    for length, n in rows.groupBy("length").count().collect():  # at most one row for each length
        counts[length] = n
    before = np.concatenate([[0], np.cumsum(counts)[:-1]])
    places = packing_patterns(counts)
    places["from"] = before[places["length"]] + places["rank"]
    places = places.sort_values("from").reset_index(drop=True)

    def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start, pack_id, offset, each = (places[c].to_numpy() for c in ("from", "pack", "offset", "each"))
        for f in frames:
            rank = f.pop("_rank").to_numpy()
            k = np.searchsorted(start, rank, side="right") - 1
            item = rank - start[k]
            yield f.assign(sequence_id=pack_id[k] + item // each[k],
                           offset=offset[k] + item % each[k] * f["length"].to_numpy())

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return rows.select(*pieces.columns, "_rank").mapInPandas(look_up, schema)


def packed_documents(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """The tokens of ``docs``: one row for each piece, with its ids, sequence and offset."""
    return pack(saved(token_pieces(docs, tokenizer, sequence), "pieces"), sequence)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all stored documents into sequences of 4096 tokens.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer).withColumn("ids", F.crc32("ids"))
    return pack(saved(pieces, "pieces")).select(
        "doc_id", "start", "length", F.col("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
