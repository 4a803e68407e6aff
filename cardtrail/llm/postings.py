"""Per-document sums over terms, without a row for each document and term.

Documents are handled in chunks. For every distinct term of a chunk one row
lists the documents that hold it, once for each occurrence, as 16-bit positions
in the chunk. Such rows meet whatever is known about the term in a shuffle by
term; the products are added up per chunk and position, and a last shuffle by
chunk gives each document its sum.

A term of very many documents has one short row in each chunk. A row of ``terms``
with a null ``term`` holds the documents of the chunk themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

CHUNK_DOCS = 60_000  # positions fit 16 bits
FLUSH = 4_000_000  # document positions whose sums a task holds


def chunk_name(number: int) -> int:
    """A name for the ``number``-th chunk of this task, the same when the task runs again."""
    from pyspark import TaskContext
    return (TaskContext.get().partitionId() << 32) | number


def grouped_positions(term: np.ndarray, doc: np.ndarray, n_terms: int) -> tuple[np.ndarray, pa.Array]:
    """Terms that occur, and for each the positions of its occurrences as packed 16-bit integers."""
    order = np.argsort(term, kind="stable")
    counts = np.bincount(term, minlength=n_terms)
    used = np.flatnonzero(counts)
    ends = np.concatenate([[0], np.cumsum(counts[used])]) * 2
    data = doc[order].astype("<u2")
    return used, pa.Array.from_buffers(pa.binary(), len(used), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def added_up(rows: DataFrame, weigh: Callable[[], Callable[[pa.RecordBatch], np.ndarray]], kind: str = "<f4") -> DataFrame:
    """``chunk, docs, sums`` for rows of ``chunk, docs`` and what ``weigh`` reads.

    A column ``times`` says in one byte how often each position counts.

    Sums are sent on as numbers of ``kind``; ``<u4`` keeps whole ones exact.

    ``weigh()`` is called once for each task and returns a function that gives
    the weight of each row of a batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight_of, held = weigh(), []

        def flush() -> Iterator[pa.RecordBatch]:
            total = pd.concat(held).groupby(level=0, sort=True).sum()
            chunk, doc = np.divmod(total.index.to_numpy(), 1 << 16)
            cuts = np.flatnonzero(np.diff(chunk)) + 1
            starts = np.concatenate([[0], cuts]).astype(int)
            docs, sums = doc.astype("<u2"), total.to_numpy().astype(kind)
            yield pa.RecordBatch.from_arrays(
                [pa.array([names[k] for k in chunk[starts]], pa.int64()), pa.array([x.tobytes() for x in np.split(docs, cuts)], pa.binary()),
                 pa.array([x.tobytes() for x in np.split(sums, cuts)], pa.binary())], names=["chunk", "docs", "sums"])

        names: list[int] = []
        place: dict[int, int] = {}
        size = 0
        for b in batches:
            if not b.num_rows:
                continue
            weights, docs = weight_of(b), b["docs"].to_pylist()
            for name in b["chunk"].to_pylist():
                if name not in place:
                    place[name] = len(names)
                    names.append(name)
            lengths = np.array([len(x) // 2 for x in docs])
            chunk = np.array([place[x] for x in b["chunk"].to_pylist()], dtype=np.int64)
            at = (np.repeat(chunk, lengths) << 16) | np.frombuffer(b"".join(docs), dtype="<u2")
            amount = np.repeat(weights, lengths)
            if "times" in b.schema.names:
                amount = amount * np.frombuffer(b"".join(b["times"].to_pylist()), dtype=np.uint8)
            held.append(pd.Series(amount, index=at).groupby(level=0, sort=False).sum())
            size += len(held[-1])
            if size > FLUSH:
                held = [pd.concat(held).groupby(level=0, sort=False).sum()]
                size = len(held[0])
                if size > FLUSH // 2:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()
    return rows.mapInArrow(run, "chunk long, docs binary, sums binary")


def by_document(sums: DataFrame, heads: DataFrame, kind: str = "<f4") -> DataFrame:
    """``doc_id, n, base, total, label`` for every document of ``heads``; ``kind`` is that of the ``sums``.

    ``heads`` has ``chunk, docs``: for each document of the chunk its id (and
    whether it has one), ``n`` and ``base``, as written by :func:`head`; the
    total is ``base`` and the document's ``sums`` together. An array ``labels`` in
    ``heads`` gives each document its ``label``, which is null without it.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        is_head = rows["sums"].isna()
        ids, there, n, base = np.frombuffer(rows.loc[is_head, "docs"].iloc[0], dtype="<f8").reshape(4, -1)
        total = base.copy()
        for docs, sums in zip(rows.loc[~is_head, "docs"], rows.loc[~is_head, "sums"]):
            total[np.frombuffer(docs, dtype="<u2")] += np.frombuffer(sums, dtype=kind)
        labels = rows.loc[is_head, "labels"].iloc[0]
        return pd.DataFrame({"doc_id": pd.array(np.ascontiguousarray(ids).view("<i8"), dtype="Int64").copy(),
                             "n": n.astype(np.int64), "base": base, "total": total,
                             "label": [None] * len(ids) if labels is None else list(labels)}).assign(
            doc_id=lambda f: f["doc_id"].mask(there == 0))
    labels = F.col("labels") if "labels" in heads.columns else F.lit(None).cast("array<string>").alias("labels")
    both = sums.unionByName(heads.select("chunk", "docs", labels), allowMissingColumns=True)
    return both.groupBy("chunk").applyInPandas(run, "doc_id long, n long, base double, total double, label string")


def head(ids: pa.Array, n: np.ndarray, base: np.ndarray) -> bytes:
    """The documents of a chunk, packed for :func:`by_document`."""
    there = np.array([x is not None for x in ids.to_pylist()], dtype="<f8")
    whole = np.array([x or 0 for x in ids.to_pylist()], dtype="<i8").view("<f8")
    return np.concatenate([whole, there, n.astype("<f8"), base.astype("<f8")]).tobytes()
