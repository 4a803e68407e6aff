"""Plain-Python k-modes used only to check the Spark jobs on small tables."""

from __future__ import annotations

from collections import Counter


def _key(v):
    return tuple((x is not None, x) for x in v)


def dist(a, b):
    return sum(1 for x, y in zip(a, b) if x != y)


def nearest(v, cents):
    return min((dist(v, c), i) for i, c in enumerate(cents))


def densities(rows):
    m, n = len(rows[0]), len(rows)
    freq = [Counter(r[j] for r in rows) for j in range(m)]
    return {tuple(r): sum(freq[j][r[j]] for j in range(m)) for r in rows}, m * n


def cao(rows, k):
    dens, _ = densities(rows)
    vecs = sorted(dens, key=_key)
    seeds = [min(vecs, key=lambda v: (-dens[v], _key(v)))]
    while len(seeds) < k:
        seeds.append(min(vecs, key=lambda v: (-dens[v] * min(dist(v, s) for s in seeds), _key(v))))
    return [list(s) for s in seeds]


def modes(rows, labels, k, m):
    out = {}
    for c in range(k):
        members = [r for r, lab in zip(rows, labels) if lab == c]
        if members:
            out[c] = [min(Counter(r[j] for r in members).items(),
                          key=lambda kv: (-kv[1], kv[0] is not None, kv[0] or ""))[0] for j in range(m)]
    return out


def fit(rows, init, max_iter):
    """Batch k-modes with the stopping rule of the library; raises if a cluster empties."""
    k, m = len(init), len(rows[0])
    cents, hist, prev = [list(c) for c in init], [], None
    for r in range(max_iter):
        a = [nearest(v, cents) for v in rows]
        labels = [c for _, c in a]
        cost = sum(d for d, _ in a)
        moves = None if prev is None else sum(1 for x, y in zip(labels, prev) if x != y)
        hist.append((cents, cost))
        if r == max_iter - 1 or (r > 0 and (moves == 0 or cost >= hist[-2][1])):
            best = min(range(len(hist)), key=lambda i: (hist[i][1], i))
            return hist[best][0], hist[best][1], r + 1
        new = modes(rows, labels, k, m)
        if len(new) < k:
            raise RuntimeError("empty cluster")
        cents, prev = [new[c] for c in range(k)], labels
    raise AssertionError("unreachable")
