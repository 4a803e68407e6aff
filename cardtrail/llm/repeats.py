"""Exact removal of long repeated byte strings.

A byte goes when it lies in a string of ``length`` bytes that also starts
earlier, in a document with a smaller id or before in the same one.

1. Every text is marked at anchors: positions whose 16 bytes have the smallest
   hash within some string of ``length`` bytes. Equal strings have equal anchors
   at equal places, so repeats can only lie around anchors that repeat. One row
   for each anchor carries a hash of the bytes around it.
2. Where all those bytes are equal, every occurrence but the first goes whole.
3. Where they differ, one sample of each different surrounding is fetched. The
   samples of an anchor meet in one task. There each shard of samples gets its
   suffix order and Burrows-Wheeler transform; the transforms are merged by
   refining their interleaving one block of bytes at a time, without sorting
   suffixes across shards. In the end, neighbours that were never told apart
   share a prefix of ``length`` bytes, and each such interval is a repeated
   string, whose first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardtrail.llm.shared import saved
from cardtrail.session import ship_package
from cardtrail.sources.tables import read_table

LENGTH = 100
ANCHOR = 16  # bytes hashed at each position
SLICE = 4_000_000  # bytes handled at once
MERGE_BYTES = 2_000_000  # samples merged at once, unless one anchor has more
SHARDS = 4
HOT = 50_000  # an anchor with more samples is too much for one task; its strings are compared by hash instead
COPY = -1  # stands for the hashes of an anchor known to be a copy
END, LAST = 0xFF, 0xFE  # never occur in UTF-8


def _sliding(x: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        x = pick(x[:-step], x[step:])
        step *= 2
    return pick(x[:len(x) - (width - step)], x[width - step:]) if width > step else x


def marked(small: np.ndarray, ends: np.ndarray, length: int, span: int) -> np.ndarray:
    """Positions whose number (from 1) is the smallest of some ``span`` neighbours in one text.

    ``ends`` says where texts end that lie end to end; a run of ``span`` numbers
    stands for ``length`` items of text, all of which must be inside.
    """
    least = _sliding(small, span, np.minimum)
    starts = np.concatenate([[0], ends[:-1]])
    inside = np.zeros(int(ends[-1]) + 1, dtype=np.int32)
    long = ends - starts >= length
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long] - length + 1, -1)
    least[np.cumsum(inside)[:len(least)] == 0] = 0
    none = np.zeros(span - 1, dtype=small.dtype)
    return np.flatnonzero(_sliding(np.concatenate([none, least, none]), span, np.maximum)[:len(small)] == small)


def anchors(data: np.ndarray, ends: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of texts that lie end to end in ``data``."""
    if len(data) < length:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    n = len(data) - ANCHOR + 1
    at = lambda k: np.ndarray((n,), dtype="<u8", buffer=data, strides=(1,), offset=k)
    whole = at(0) * np.uint64(0x9E3779B97F4A7C15) + at(8) * np.uint64(0xC2B2AE3D27D4EB4F)
    whole ^= whole >> np.uint64(29)
    whole *= np.uint64(0xBF58476D1CE4E5B9)
    found = marked((whole >> np.uint64(32)).astype(np.uint32) | np.uint32(1), ends, length, length - ANCHOR + 1)
    return found, whole[found]


def _sides(data: bytes, at: np.ndarray, low: np.ndarray, high: np.ndarray, length: int) -> np.ndarray:
    """Four 16-bit hashes in one integer: bytes around an anchor, reaching ever further left and less far right.

    Two equal strings of ``length`` bytes around an anchor agree in at least one.
    """
    free = length - ANCHOR
    step = -(-free // 4)
    eight = np.ndarray((max(0, len(data) - 7),), dtype="<u8", buffer=data, strides=(1,))
    out = np.zeros(len(at), dtype=np.int64)
    for k in range(4):
        left, right = at - k * step, at + ANCHOR + (free - (k + 1) * step + 1 if k < 3 else 0)
        inside = (left >= low) & (right <= high)
        left, width = left[inside], ANCHOR + (free - step + 1 if k < 3 else k * step)
        text = np.zeros(len(left), dtype=np.uint64)
        for j in [*range(0, width - 7, 8), width - 8]:
            text = (text ^ eight[left + j]) * np.uint64(0x9E3779B97F4A7C15)
            text ^= text >> np.uint64(32)
        out[inside] |= np.maximum((text & np.uint64(0xFFFF)).astype(np.int64), 1) << (16 * k)  # 0: the text ends before
    return out


def _anchor_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``anchor, around, doc, place``; a place is the first byte around the anchor times 256, plus how many."""
        import xxhash
        for batch in batches:
            ids, texts = batch["doc"].to_numpy(), batch["text"]
            sizes = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in texts], dtype=np.int64)
            first = 0
            while first < len(sizes):
                last = first + max(1, int(np.searchsorted(np.cumsum(sizes[first:]), SLICE, side="right")))
                data = b"".join(t.as_buffer() for t in texts.slice(first, last - first) if t.is_valid)
                ends = np.cumsum(sizes[first:last])
                at, key = anchors(np.frombuffer(data, dtype=np.uint8), ends, length)
                text = np.searchsorted(ends, at, side="right")
                begin = ends[text] - sizes[first:last][text]
                low = np.maximum(begin, at - (length - ANCHOR))
                high = np.minimum(ends[text], at + length)
                around = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(low.tolist(), high.tolist())), dtype=np.uint64, count=len(at))
                sides = _sides(data, at, low, high, length)
                key, around, doc, place = key.view(np.int64), around.view(np.int64), ids[first:last][text], (low - begin) * 256 + high - low
                # A copy of something earlier in this slice needs no comparison any more: it is dealt out by its place.
                order = np.lexsort((place, doc, around, key))
                k, a, d, p = key[order], around[order], doc[order], place[order]
                new = np.concatenate([[True], (k[1:] != k[:-1]) | (a[1:] != a[:-1])])[:len(k)]
                base = np.maximum.accumulate(np.where(new, np.arange(len(k)), 0)) if len(k) else order
                copy = order[(d != d[base]) | (p != p[base])]
                sides[copy], key[copy] = COPY, place[copy] * 1_000_003 + doc[copy]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(around), pa.array(doc), pa.array(place), pa.array(sides)], names=["anchor", "around", "doc", "place", "sides"])
                first = last
    return run


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted. Keeps later copies (``n`` 0) and the first of each surrounding that is partly shared (``n``: how many)."""
    def judge(rows: np.ndarray) -> pa.RecordBatch:
        anchor, around, doc, place, sides = rows.T
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        new = new_anchor | np.concatenate([[True], around[1:] != around[:-1]])
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        later = (doc != doc[first]) | (place != place[first]) | (sides == COPY)
        group = np.cumsum(new_anchor) - 1
        kinds = np.zeros(len(rows), dtype=np.int64)
        firsts = np.flatnonzero(new)
        for side in (sides[firsts] >> k & 0xFFFF for k in (0, 16, 32, 48)):
            order = np.lexsort((side, group[firsts]))
            g, x = group[firsts][order], side[order]
            same = (g[1:] == g[:-1]) & (x[1:] == x[:-1]) & (x[1:] > 0)
            kinds[firsts[order[1:][same]]] = kinds[firsts[order[:-1][same]]] = 1
        kinds *= np.bincount(group, kinds).astype(np.int64)[group]
        keep = later | (kinds > 0)
        return pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (anchor, doc, place, np.where(later, 0, kinds))],
                                          names=["anchor", "doc", "place", "n"])
    held = None
    for b in batches:
        rows = np.stack([c.to_numpy() for c in b.columns], axis=1)
        rows = rows if held is None else np.concatenate([held, rows])
        if not len(rows):
            continue
        cut = int(np.searchsorted(rows[:, 0], rows[-1, 0]))
        held = rows[cut:]
        if cut:
            yield judge(rows[:cut])
    if held is not None and len(held):
        yield judge(held)


def _order(key: np.ndarray, bits: int) -> np.ndarray:
    """Places of ``key``, numbers of at most ``bits`` bits, in ascending order."""
    room = len(key).bit_length()
    if bits + room > 64:
        return np.argsort(key)
    # Sorting numbers that carry their place is much faster than sorting places.
    return (np.sort(key << np.uint64(room) | np.arange(len(key), dtype=np.uint64)) & np.uint64((1 << room) - 1)).astype(np.int64)


def block_symbols(shards: list[np.ndarray], width: int) -> list[np.ndarray]:
    """For every byte of every shard a number for the ``width`` bytes from there on, going round at the end.

    Equal blocks have equal numbers, different blocks different ones (told apart
    by a 64-bit hash), in one order for all shards.
    """
    hashes = []
    for s in shards:
        data, n = np.concatenate([s, np.resize(s, width + 8)]), len(s)
        h = np.zeros(n, dtype=np.uint64)
        for k in [*range(0, width - 7, 8), width - 8]:
            h = (h ^ np.ndarray((n,), dtype="<u8", buffer=data, strides=(1,), offset=k)) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(32)
        hashes.append(h)
    whole = np.concatenate(hashes)
    room = len(whole).bit_length()
    order = _order(whole >> np.uint64(room), 64 - room)
    value = whole[order]
    apart = value[1:] != value[:-1]
    if np.any(apart & (value[1:] >> np.uint64(room) == value[:-1] >> np.uint64(room))):  # rare: different hashes that begin alike
        order = np.argsort(whole)
        value = whole[order]
        apart = value[1:] != value[:-1]
    number = np.empty(len(whole), dtype=np.uint64)
    number[order] = np.concatenate([[0], np.cumsum(apart)])
    return np.split(number, np.cumsum([len(s) for s in shards])[:-1])


def suffix_order(symbols: np.ndarray, width: int, length: int) -> np.ndarray:
    """Order of all suffixes of a shard by their first ``length`` bytes, block by block, by doubling the compared length."""
    rank, n = symbols, len(symbols)
    while True:
        bits = int(rank.max()).bit_length()
        order = _order(rank << np.uint64(bits) | np.roll(rank, -(width % n)), 2 * bits)
        width *= 2
        if width >= length:
            return order
        one, two = rank[order], np.roll(rank, -(width // 2 % n))[order]
        rank = np.empty(n, dtype=np.uint64)
        rank[order] = np.concatenate([[0], np.cumsum((one[1:] != one[:-1]) | (two[1:] != two[:-1]))])


def merged_intervals(shards: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the Burrows-Wheeler transforms of ``shards``: suffix starts (counted through all shards) and intervals in merged order.

    Suffixes in one interval share their first ``length`` bytes. A transform
    lists the block before each suffix, a quarter of ``length`` long.
    """
    width = length // 4
    symbols = block_symbols(shards, width)
    orders = [suffix_order(s, width, length) for s in symbols]
    transforms = [s[o - width] for s, o in zip(symbols, orders)]
    source = np.repeat(np.arange(len(shards), dtype=np.uint8), [len(s) for s in shards])
    places = np.arange(len(source), dtype=np.uint64)
    interval, before = np.zeros(len(source), dtype=np.int32), np.empty(len(source), dtype=np.uint64)
    for _ in range(4):
        for k, t in enumerate(transforms):
            before[source == k] = t
        key = np.sort(before << np.uint64(32) | places)  # equal blocks keep their order
        order = (key & np.uint64(0xFFFFFFFF)).astype(np.int64)
        source, interval, block = source[order], interval[order], key >> np.uint64(32)
        apart = (block[1:] != block[:-1]) | (interval[1:] != interval[:-1])
        interval = np.concatenate([[0], np.cumsum(apart, dtype=np.int32)]).astype(np.int32)
    start, base = np.empty(len(source), dtype=np.int64), 0
    for k, o in enumerate(orders):
        start[source == k] = o + base
        base += len(o)
    return start, interval


def repeated_strings(doc: np.ndarray, begin: np.ndarray, samples: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``doc, start, size`` of the stretches of the samples made of strings of ``length`` bytes that start earlier in another place too."""
    parts = [p for p in np.array_split(np.arange(len(samples)), SHARDS) if len(p)]
    shards = [np.frombuffer(bytes([END]).join(samples[k] for k in p) + bytes([END, LAST]), dtype=np.uint8) for p in parts]
    start, interval = merged_intervals(shards, length)
    sizes = np.fromiter(map(len, samples), dtype=np.int64, count=len(samples))
    last = np.zeros(len(samples), dtype=np.int64)
    last[[p[-1] for p in parts[:-1]]] = 1  # a shard has one more byte at its end
    first = np.concatenate([[0], np.cumsum(sizes + 1 + last)[:-1]])  # of each sample, through all shards
    inside = np.zeros(len(start) + 1, dtype=np.int8)  # where whole strings start
    long = sizes >= length
    inside[first[long]] = 1
    inside[first[long] + sizes[long] - length + 1] = -1
    use = np.flatnonzero((np.bincount(interval) > 1)[interval] & np.cumsum(inside, dtype=np.int8)[start].astype(bool))
    start, interval = start[use], interval[use]
    which = np.searchsorted(first, start, side="right") - 1
    # The earliest place of each interval stays; documents are compared by rank.
    place = np.unique(doc, return_inverse=True)[1][which] << 40 | begin[which] + start - first[which]
    new = np.flatnonzero(np.concatenate([[True], interval[1:] != interval[:-1]])[:len(use)])
    earliest = np.minimum.reduceat(place, new) if len(new) else place
    later = np.zeros(len(inside) + 1, dtype=np.int8)
    later[start[place != np.repeat(earliest, np.diff(np.concatenate([new, [len(use)]])))] + 1] = 1
    low, high = np.flatnonzero(np.diff(later) == 1), np.flatnonzero(np.diff(later) == -1)
    which = np.searchsorted(first, low, side="right") - 1
    return doc[which], begin[which] + low - first[which], high - low + length - 1


def _merge(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows ``anchor, doc, begin, sample`` come sorted by anchor; gives ``doc, place``."""
        held: list[pd.DataFrame] = []

        def found(rows: pd.DataFrame) -> pa.RecordBatch:
            doc, at, size = repeated_strings(rows["doc"].to_numpy(), rows["begin"].to_numpy(), rows["sample"].tolist(), length)
            return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(at * 256 + size)], names=["doc", "place"])

        size = 0
        for b in batches:
            for start in range(0, b.num_rows, 2_000):
                held.append(b.slice(start, 2_000).to_pandas())
                size += held[-1]["sample"].str.len().sum()
                if size > MERGE_BYTES:
                    rows = pd.concat(held, ignore_index=True)
                    cut = int(rows["anchor"].searchsorted(rows["anchor"].iloc[-1]))
                    if cut:
                        yield found(rows[:cut])
                    held = [rows[cut:]]
                    size = held[0]["sample"].str.len().sum()
        if held and sum(map(len, held)):
            yield found(pd.concat(held, ignore_index=True))
    return run


def _strings(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A 128-bit hash of every string of ``length`` bytes in the samples, and its place."""
        import xxhash
        for b in batches:
            rows = [(xxhash.xxh3_128_digest(sample[k:k + length]), doc, (begin + k) * 256 + length)
                    for doc, begin, sample in zip(*(c.to_pylist() for c in b.columns)) for k in range(len(sample) - length + 1)]
            one, two = np.frombuffer(b"".join(r[0] for r in rows), dtype="<i8").reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(two), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.int64())],
                                             names=["one", "two", "doc", "place"])
    return run


def repeated_places(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc, place`` of repeated bytes for rows of ``doc, text``: first byte times 256, plus how many. Places overlap."""
    ship_package(docs.sparkSession)
    rows = (docs.mapInArrow(_anchor_rows(length), "anchor long, around long, doc long, place long, sides long")
            .repartition("anchor").sortWithinPartitions("anchor", "around", "doc", "place"))
    judged = saved(rows.mapInArrow(_judge, "anchor long, doc long, place long, n long"), "anchors")
    copies = judged.filter("n = 0 and place %% 256 >= %d" % length).select("doc", "place")
    wanted = judged.filter("n > 0 and place %% 256 >= %d" % length).groupBy("doc").agg(F.collect_list(F.struct("anchor", "place", "n")).alias("at"))
    samples = docs.join(wanted, "doc").select("doc", F.col("text").cast("binary").alias("text"), F.explode("at").alias("a")).select(
        F.col("a.anchor").alias("anchor"), "doc", F.shiftright("a.place", 8).alias("begin"), F.col("a.n").alias("n"),
        F.substring("text", F.shiftright("a.place", 8).cast("int") + 1, (F.col("a.place") % 256).cast("int")).alias("sample"))
    merged = (samples.filter(F.col("n") <= HOT).drop("n").repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_merge(length), "doc long, place long"))
    found = copies.unionByName(merged)
    if judged.filter(F.col("n") > HOT).isEmpty():
        return found
    strings = saved(samples.filter(F.col("n") > HOT).select("doc", "begin", "sample")
                    .mapInArrow(_strings(length), "one long, two long, doc long, place long").distinct(), "strings")
    firsts = strings.groupBy("one", "two").agg(F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("times"))
    later = strings.join(firsts.filter("times > 1"), ["one", "two"]).filter("struct(doc, place) != first")
    return found.unionByName(later.select("doc", "place"))


def _cut(whole: bool):
    """Cuts the repeated places out; with ``whole``, also what is left of characters at their edges."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            kept, removed, spans = [], [], []
            for text, places in zip(rows["text"], rows["_places"]):
                data = b"" if text is None else bytes(text)
                at = np.sort(np.asarray(places if places is not None else [], dtype=np.int64))
                low, high = at >> 8, np.maximum.accumulate((at >> 8) + at % 256) if len(at) else at
                new = np.concatenate([[True], low[1:] > high[:-1]]) if len(at) else np.zeros(0, dtype=bool)
                begin, end = low[new], high[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(at) - 1]])] if len(at) else high
                edges = [0, *np.stack([begin, end], axis=1).ravel().tolist(), len(data)]
                for k in range(1, len(edges) - 1) if whole else ():
                    while 0 < edges[k] < len(data) and data[edges[k]] & 0xC0 == 0x80:  # inside a character
                        edges[k] += -1 if k % 2 else 1
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(int((end - begin).sum()))
                spans.append(len(begin))
            yield rows.drop(columns=["_places"]).assign(_kept=kept, _removed=removed, _spans=spans)
    return run


def _with_cuts(docs: DataFrame, length: int, whole: bool = False) -> DataFrame:
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc"), "text")
    places = repeated_places(texts, length).groupBy(F.col("doc").alias("_doc")).agg(F.collect_set("place").alias("_places"))
    rows = docs.withColumn("text", F.col("text").cast("binary")).join(places, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("_places").schema)
    return rows.mapInPandas(_cut(whole), schema + ", _kept binary, _removed long, _spans long")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``text`` as bytes, and ``kept`` (the bytes that stay), ``n_removed`` and ``n_spans``.

    A null text is empty. Rows without a doc_id are left as they are and remove
    nothing elsewhere; rows that share a doc_id count as one document. Columns
    that have the new names already are replaced. ``length`` is a multiple of
    four from 64 to 128.
    """
    names = {"_kept": "kept", "_removed": "n_removed", "_spans": "n_spans"}
    return _with_cuts(docs, length).drop(*names.values()).withColumnsRenamed(names)


def deduplicated_texts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text``; pieces of characters left at a cut go too."""
    text = F.when(F.col("_removed") > 0, F.col("_kept")).otherwise(F.col("text")).cast("string")
    return _with_cuts(docs, length, whole=True).withColumn("text", text).select(*docs.columns)


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated 100-byte strings leaves of every stored document.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.
    """
    cut = without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))
