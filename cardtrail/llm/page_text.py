"""Main text of web pages, by a recurrent block labeller.

A page is read as the sequence of its text blocks. Each block is a vector of
hashed tag-path parts (tags with their classes and ids), hashed words and a few
sizes. A bidirectional LSTM reads the whole sequence in both directions, so
every block is judged by what stands before and after it on the page.

The labeller is trained on a bounded sample of the pages themselves. Their
semantic markup gives the labels where there is any. While training, pages are
varied: the article gets other names, menus, comments and notices are put in
between, and markup is hidden at random.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardtrail.llm.shared import ship_package
from cardtrail.sources.tables import read_table

TRAINING_PAGES = 400  # at most, chosen by a hash of their id
PATH, WORDS, SIZES, HIDDEN = 64, 32, 4, 16
INPUT = PATH + WORDS + SIZES

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
SKIPPED = frozenset("head script style template noscript svg iframe object select textarea button title".split())
IN_HEAD = frozenset("base head link meta noscript script style template title".split())  # anything else ends the head
CONTENT = frozenset(("article", "main"))
AROUND = frozenset("nav header footer aside form dialog menu".split())
# Class and id words of parts that are not the article.
NOTICES = re.compile(r"(^|[^a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|nav\w*|newsletter|notice|popup|promo\w*|related|replies|share|sidebar|social|sponsor\w*|subscribe|widget)([^a-z]|$)")


# Names that sites give to such parts, and to the article, for training pages.
NOTICE_NAMES = ("ad", "advert", "banner", "comments", "comment-list", "consent", "cookie-notice", "footer", "header", "menu", "navigation",
                "newsletter", "notice", "popup", "promo", "related", "replies", "share", "sidebar", "social", "sponsored", "subscribe", "widget")
ARTICLE_NAMES = ("article", "content", "entry", "main", "post", "story", "text", "body")


class Blocks(HTMLParser):
    """Collects ``(path, text, characters in links)`` for every block of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []
        self.text: list[str] = []
        self.linked = self.skipped = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((tuple(part for tag, part in self.open if tag not in INLINE), text, self.linked))
        self.text, self.linked = [], 0

    def end_head(self) -> None:
        """The end tag of the head may be left out."""
        at = next((k for k, (tag, _) in enumerate(self.open) if tag == "head"), None)
        if at is not None:
            self.pop(at)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag not in IN_HEAD and self.open and self.open[-1][0] == "head":
            self.end_head()
        if tag not in INLINE:
            self.end_block()
            if self.open and self.open[-1][0] == tag and tag in ("p", "li", "tr", "td", "option"):
                self.pop(len(self.open) - 1)
        elif tag == "br":
            self.text.append(" ")
        if tag not in EMPTY:
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
            self.open.append((tag, f"{tag} {names}".strip()))
            self.skipped += tag in SKIPPED

    def pop(self, at: int) -> None:
        self.skipped -= sum(tag in SKIPPED for tag, _ in self.open[at:])
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                return self.pop(at)
            if tag in INLINE and self.open[at][0] not in INLINE:
                return None

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.end_head()
        if not self.skipped:
            self.text.append(data)
            if any(tag == "a" for tag, _ in self.open[-3:]):
                self.linked += len(data)


def page_blocks(html: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    """The text blocks of a page in order; broken markup gives what can be read."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


@lru_cache(maxsize=100_000)
def _slot(word: str, size: int) -> int:
    return crc32(word.encode("utf-8", "surrogatepass")) % size


def features(blocks: list[tuple[tuple[str, ...], str, int]], hidden: float = 0.0, rng: np.random.Generator | None = None) -> np.ndarray:
    """One row for each block; with ``hidden``, that share of path parts is left out at random."""
    out = np.zeros((len(blocks), INPUT), dtype=np.float32)
    for row, (path, text, linked) in zip(out, blocks):
        for part in path:
            if not hidden or rng.random() >= hidden:
                for word in part.split():
                    row[_slot(word, PATH)] = 1
        words = text.split()
        row[PATH:PATH + WORDS] = np.bincount([_slot(w, WORDS) for w in words], minlength=WORDS) / len(words)
        row[PATH + WORDS:] = np.log1p(len(text)) / 8, linked / len(text), text[-1] in ".!?", len(path) / 8
    return out


def markup_labels(blocks: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    """Which blocks belong to the article by the page's own markup, or by their prose if it has none.

    Prose is judged with its neighbours: blocks that follow each other in one
    part of the page stay or go together, so headings and list items stay.
    """
    marked = any(part.split()[0] in CONTENT for path, _, _ in blocks for part in path)
    out, run, size, before = [], [], 0, None  # blocks not settled yet, characters in the part so far
    for k, (path, text, linked) in enumerate(blocks):
        tags = [part.split()[0] for part in path]
        first = next((j for j, t in enumerate(tags) if t in CONTENT), 0)
        odd = any(t in AROUND for t in tags[first:]) or any(NOTICES.search(part.partition(" ")[2]) for part in path[first:])
        out.append(marked and not odd and any(t in CONTENT for t in tags))
        if marked or odd or linked >= len(text) / 3:
            run, size, before = [], 0, None
            continue
        part = path[:-1]
        if before is None or part[:len(before)] != before and before[:len(part)] != part:
            run, size, before = [], 0, part
        outer = min(before, part, key=len)
        before = outer if len(outer) > 2 else part  # html and body hold everything
        run.append(k)
        size += len(text)
        if size > 80:
            for j in run:
                out[j] = True
            run = []
    return np.array(out, dtype=np.float32)


def varied(blocks: list, pool: list, rng: np.random.Generator) -> tuple[list, np.ndarray]:
    """A page as another site might write it, with labels: other names for the article, parts that do not belong.

    The text of such parts comes from ``pool``, blocks of any page.
    """
    wanted = markup_labels(blocks)
    names = {tag: f"div {rng.choice(ARTICLE_NAMES)}" for tag in CONTENT} if rng.random() < 0.5 else {}
    out = [(tuple(names.get(part.split()[0], part) for part in path), text, linked) for path, text, linked in blocks]
    for _ in range(rng.integers(0, 4)):
        at, name = int(rng.integers(0, len(out) + 1)), f"{rng.choice(['div', 'section', 'ul', 'aside', 'form'])} {rng.choice(NOTICE_NAMES)}"
        around = out[at - 1][0][:-1] if at and rng.random() < 0.7 else ("html", "body")
        inner = (*around, name, "p") if rng.random() < 0.7 else (*around, name)
        new = [(inner, *pool[int(rng.integers(len(pool)))][1:]) for _ in range(rng.integers(1, 5))]
        out[at:at], wanted = new, np.insert(wanted, at, np.zeros(len(new)))
    return out, wanted.astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(x: np.ndarray, there: np.ndarray, w: np.ndarray, keep: bool = False):
    """LSTM over ``x`` (time, page, input). Steps past a page's end change nothing."""
    h = c = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
    states, steps = [], []
    for xt, m in zip(x, there[..., None]):
        z = np.concatenate([xt, h, np.ones((len(h), 1), dtype=np.float32)], axis=1)
        a = z @ w
        i, f, o, g = _sigmoid(a[:, :HIDDEN]), _sigmoid(a[:, HIDDEN:2 * HIDDEN] + 1), _sigmoid(a[:, 2 * HIDDEN:3 * HIDDEN]), np.tanh(a[:, 3 * HIDDEN:])
        new = f * c + i * g
        if keep:
            steps.append((z, i, f, o, g, c, np.tanh(new), m))
        h, c = m * o * np.tanh(new) + (1 - m) * h, m * new + (1 - m) * c
        states.append(h)
    return np.stack(states), steps


def _learn(grad_h: np.ndarray, steps: list, w: np.ndarray) -> np.ndarray:
    """Gradient of ``w`` from the gradients of all states."""
    grad, dh, dc = np.zeros_like(w), 0.0, 0.0
    for gh, (z, i, f, o, g, before, t, m) in zip(grad_h[::-1], steps[::-1]):
        dh = dh + gh
        inner = m * (dc + dh * o * (1 - t * t))
        da = np.concatenate([inner * g * i * (1 - i), inner * before * f * (1 - f), m * dh * t * o * (1 - o), inner * i * (1 - g * g)], axis=1)
        grad += z.T @ da
        dh, dc = (da @ w.T)[:, INPUT:INPUT + HIDDEN] + (1 - m) * dh, inner * f + (1 - m) * dc
    return grad


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), INPUT), dtype=np.float32)
    there = np.zeros(x.shape[:2], dtype=np.float32)
    for k, p in enumerate(pages):
        x[:len(p), k], there[:len(p), k] = p, 1
    return x, there


def label(pages: list[np.ndarray], model: list[np.ndarray]) -> list[np.ndarray]:
    """Probability of being main text, for every block of every page."""
    forward, backward, last = model
    out: list[np.ndarray] = [np.zeros(0)] * len(pages)
    order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
    while order:  # pages of like length together
        most = max(1, 20_000 // len(pages[order[-1]]))
        part, order = order[-most:], order[:-most]
        x, there = _padded([pages[k] for k in part])
        both = np.concatenate([_read(x, there, forward)[0], _read(x[::-1], there[::-1], backward)[0][::-1]], axis=2)
        p = _sigmoid(both @ last[:-1] + last[-1])
        for k, j in enumerate(part):
            out[j] = p[:len(pages[j]), k]
    return out


def train(pages: list[list[tuple[tuple[str, ...], str, int]]], rounds: int = 18, seed: int = 42) -> list[np.ndarray]:
    """Weights of the labeller, learnt from pages of blocks and their markup."""
    rng = np.random.default_rng(seed)
    pages = [p for p in pages if p]
    pool = [b for p in pages for b in p]
    model = [(rng.standard_normal((INPUT + HIDDEN + 1, 4 * HIDDEN)) / 8).astype(np.float32) for _ in range(2)] + [np.zeros(2 * HIDDEN + 1, dtype=np.float32)]
    model[2][:-1] = rng.standard_normal(2 * HIDDEN) / 8
    mean, square, step = [np.zeros_like(w) for w in model], [np.zeros_like(w) for w in model], 0
    for turn in range(rounds):
        order = sorted(rng.permutation(len(pages)), key=lambda k: len(pages[k]))
        parts = [order[k:k + 32] for k in range(0, len(order), 32)]
        for k in rng.permutation(len(parts)):
            part = [varied(pages[j], pool, rng) if turn % 3 else (pages[j], markup_labels(pages[j])) for j in parts[k]]
            x, there = _padded([features(p, hidden=0.1 * (turn % 2), rng=rng) for p, _ in part])
            want = np.zeros_like(there)
            for j, (p, wanted) in enumerate(part):
                want[:len(p), j] = wanted
            a, steps_a = _read(x, there, model[0], keep=True)
            b, steps_b = _read(x[::-1], there[::-1], model[1], keep=True)
            both = np.concatenate([a, b[::-1]], axis=2)
            wrong = (_sigmoid(both @ model[2][:-1] + model[2][-1]) - want) * there / there.sum()
            up = wrong[..., None] * model[2][:-1]
            grads = [_learn(up[..., :HIDDEN], steps_a, model[0]), _learn(up[..., HIDDEN:][::-1], steps_b, model[1]),
                     np.append(np.einsum("tb,tbh->h", wrong, both), wrong.sum()).astype(np.float32)]
            step += 1
            for w, g, m, s in zip(model, grads, mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return model


def main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``: the main text of ``html``, its blocks joined by line feeds.

    A null page is empty and has an empty text, as has one without main text.
    """
    ship_package(pages.sparkSession)
    # The lowest hashes are picked first, so that no other page travels.
    hashed = pages.filter("html is not null").select("html", F.xxhash64("html").alias("h"))
    lowest = [r["h"] for r in hashed.select("h").distinct().orderBy("h").limit(TRAINING_PAGES).collect()]
    sample = hashed.filter(F.col("h") <= max(lowest, default=0)).groupBy("h").agg(F.min("html").alias("html")).orderBy("h").collect()
    model = train([page_blocks(r["html"]) for r in sample])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                blocks = [page_blocks(h.as_py()) for h in batch["html"]]
                scores = label([features(b) for b in blocks], model)
                texts = ["\n".join(t for (_, t, _), s in zip(b, p) if s > 0.5) for b, p in zip(blocks, scores)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    kept = pages.drop("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(extract, schema + ", text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page: ``page_id, url, text, n_chars``."""
    return main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
