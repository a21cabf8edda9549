"""Decision trees, random forests and boosted trees from histograms of binned features.

Every row brings a target sum ``g`` and a weight ``h``; a split is the better, the more it
raises the sum of g² / h over the leaves. With 0/1 labels and row counts this is the Gini
criterion; with the gradient and curvature of the logistic loss it is the second-order gain
of boosting. Trees grow level by level, a whole batch of them at once. Counts of rows are
exact, so forests count only the smaller of two sibling nodes and subtract.

A feature's bins end at values of its own, at most ``BINS`` of them, so grown trees hold
plain thresholds and score raw features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32
# Different values of a code that stands for several features.
CODES = 256
# Histogram cells filled at once.
CELLS = 2_000_000
# More than any count of rows; a power of two, so that sums of its multiples are exact.
COUNT = float(1 << 26)


def bin_edges(rows: np.ndarray) -> list[np.ndarray]:
    """Per feature the ascending upper ends of all bins but the last."""
    steps = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(column, steps, method="lower")) for column in rows.T]
    return [e[e < column.max()] for e, column in zip(edges, rows.T)]


def to_bins(rows: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Each value's bin: bin b ends at edge b."""
    return np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)], axis=1).astype("u1")


@dataclass
class Shape:
    """What limits a tree. ``columns`` is the number of features drawn for every split.

    Without a ``ridge``, ``g`` and ``h`` are counts of rows: those with label 1, and all.
    """

    depth: int
    columns: int
    leaf: float = 1.0
    split: float = 2.0
    ridge: float = 0.0
    random_cuts: bool = False


@dataclass
class Trees:
    """Nodes of a batch of trees; the first ones are the roots. The right child follows the left.

    ``feature`` is -1 for leaves, ``value`` the node's g / h, ``gain`` what its split added.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray


@dataclass
class Codes:
    """Binned rows with their features packed into a few codes, so that few numbers per row have to be counted.

    Features share a code as long as it has at most ``CODES`` different values. ``values``
    (rows, codes) holds them, each code's after those of the one before, ``width`` in all. A
    table per code tells for each value and each bin of its features whether the value's own
    bin is that one or a lower one: counts of values times the table are counts up to each bin.

    Bins of all features stand side by side, in the order ``starts``; those of feature f are
    the ``place[f]``-th ones and begin at ``first[f]``. ``owner`` is each bin's feature.
    """

    values: np.ndarray
    width: int
    tables: list[tuple[slice, np.ndarray]]
    first: np.ndarray
    starts: np.ndarray
    place: np.ndarray
    owner: np.ndarray


def pack(bins: np.ndarray) -> Codes:
    """Features with few bins come first, since many of them fit into one code."""
    size = bins.max(axis=0).astype(int) + 1 if len(bins) else np.ones(bins.shape[1], int)
    values, tables, first, width, cells = [], [], np.zeros(len(size), int), 0, 0
    members: list[int] = []
    code = kept = np.zeros(len(bins), int)

    def close() -> None:
        nonlocal width, cells
        _, example = np.unique(code, return_index=True)
        below = [bins[example, f][:, None] <= np.arange(size[f]) for f in members]
        first[members] = cells + np.cumsum([0, *size[members][:-1]])
        tables.append((slice(width, width + len(example)), np.concatenate(below, axis=1).astype(float)))
        values.append(code + width)
        width, cells = width + len(example), cells + int(size[members].sum())

    for f in np.argsort(size, kind="stable"):
        found, kept = np.unique(code * size[f] + bins[:, f], return_inverse=True)
        if members and len(found) > CODES:
            close()
            members, kept = [], np.unique(bins[:, f], return_inverse=True)[1]
        members.append(int(f))
        code = kept
    close()
    order = np.argsort(first)
    return Codes(np.stack(values, axis=1), width, tables, first, first[order], np.argsort(order), np.repeat(order, size[order]))


def _up_to_bins(codes: Codes, keys: np.ndarray, numbers: np.ndarray, nodes: int) -> np.ndarray:
    """Per node the sum of ``numbers`` up to each bin of each feature; ``keys`` are the nodes' code values of every row."""
    sums = np.bincount(keys.ravel(), np.repeat(numbers, keys.shape[1]), nodes * codes.width).reshape(nodes, codes.width)
    return np.concatenate([sums[:, part] @ table for part, table in codes.tables], axis=1)


def _best_cuts(
    codes: Codes, keys: np.ndarray, g: np.ndarray, h: np.ndarray, columns: np.ndarray, shape: Shape, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best feature, bin and gain for each node, of the features ``columns`` (nodes, n) drawn for it."""
    nodes, tiny = len(columns), shape.ridge or 1e-12
    if shape.ridge:
        gl, hl = (_up_to_bins(codes, keys, x, nodes) for x in (g, h))
    else:  # one number holds both counts
        both = _up_to_bins(codes, keys, h * COUNT + g, nodes)
        hl = np.floor(both / COUNT)
        gl = both - hl * COUNT
    gt, ht = gl[:, -1:], hl[:, -1:]
    gr, hr = gt - gl, ht - hl
    able = (hl >= shape.leaf - 1e-9) & (hr >= shape.leaf - 1e-9)
    gain = (gl * gl / (hl + tiny) + gr * gr / (np.abs(hr) + tiny)) * able
    each, drawn = np.arange(nodes), codes.place[columns]
    if shape.random_cuts:
        low, high = (np.add.reduceat(x, codes.starts, axis=1, dtype=int)[each[:, None], drawn] for x in (hl <= 0, hl < ht))
        cuts = low + (rng.random(low.shape) * np.maximum(high - low, 1)).astype(int)
        gained = gain[each[:, None], codes.first[columns] + cuts]
        best = gained.argmax(axis=1)
        feature, cut = columns[each, best], cuts[each, best]
    else:
        gained = np.maximum.reduceat(gain, codes.starts, axis=1)[each[:, None], drawn]
        best = gained.argmax(axis=1)
        feature = columns[each, best]
        cut = ((codes.owner == feature[:, None]) & (gain == gained[each, best, None])).argmax(axis=1) - codes.first[feature]
    return feature, cut, gained[each, best] - (gt * gt / (ht + tiny))[:, 0]


def _gains(both: np.ndarray, leaf: float) -> tuple[np.ndarray, np.ndarray]:
    """What the leaves left and right of every bin add up to, and each node's value before; ``both`` counts up to each bin."""
    tiny = 1e-12
    hl = np.floor(both / COUNT)
    gl = both - hl * COUNT
    gt, ht = gl[:, -1:], hl[:, -1:]
    now = (gt * gt / (ht + tiny))[:, 0]
    gr, hr = gt - gl, ht - hl
    able = (hl >= leaf - 1e-9) & (hr >= leaf - 1e-9)
    gl *= gl
    gr *= gr
    hl += tiny
    hr += tiny
    gl /= hl
    gr /= hr
    gl += gr
    gl *= able
    return gl, now


def _highest(codes: Codes, gain: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The feature, of those drawn for each node, and its bin with the highest gain, and that gain."""
    each = np.arange(len(gain))
    gained = np.maximum.reduceat(gain, codes.starts, axis=1)[each[:, None], codes.place[columns]]
    best = gained.argmax(axis=1)
    feature, most = columns[each, best], gained[each, best]
    return feature, ((codes.owner == feature[:, None]) & (gain == most[:, None])).argmax(axis=1) - codes.first[feature], most


def grow(
    bins: np.ndarray, roots: int, g: np.ndarray, h: np.ndarray, shape: Shape, rng: np.random.Generator, allowed: np.ndarray | None = None,
    codes: Codes | None = None,
) -> tuple[Trees, np.ndarray]:
    """Grow ``roots`` trees; ``g`` and ``h`` hold the rows' numbers for one tree after the other.

    Rows with h = 0 do not count, but are led to their leaf like all others. Also returns
    every row's leaf, per tree. ``allowed`` restricts all trees to some features; ``codes``
    are those of ``bins``, if known.
    """
    rows, features = bins.shape
    codes = codes or pack(bins)
    leaf = np.repeat(np.arange(roots), rows)
    pool = np.arange(features) if allowed is None else allowed
    idle, at, first, count = np.flatnonzero(h <= 0), np.flatnonzero(h > 0), 0, roots
    node, row, g, h = leaf[at], at % rows, g[at], h[at]
    n = min(shape.columns, len(pool))
    flat = bins.ravel()
    parts: list[tuple] = []
    for level in range(shape.depth + 1):
        total = [np.bincount(node, x, count) for x in (g, h)]
        value = total[0] / np.maximum(total[1] + shape.ridge, 1e-12)
        feature, cut, left, gain = np.full(count, -1), np.zeros(count, int), np.zeros(count, int), np.zeros(count)
        parts.append((feature, cut, left, value, gain))
        wide = np.flatnonzero(total[1] >= max(shape.split, 2 * shape.leaf))
        if level == shape.depth or not len(wide):
            break
        draws = rng.random((len(wide), len(pool))) if n < len(pool) and not shape.random_cuts else None
        if not shape.ridge and not shape.random_cuts:  # nothing is gained where all labels are equal
            mixed = (total[0][wide] > 0) & (total[0][wide] < total[1][wide])
            wide, draws = wide[mixed], None if draws is None else draws[mixed]
        if len(wide) < count:  # rows of other nodes have reached their leaf
            place = np.full(count, -1)
            place[wide] = np.arange(len(wide))
            here = place[node]
            going = here >= 0
            leaf[at[~going]] = node[~going] + first
            at, node, row, g, h, here = (x[going] for x in (at, node, row, g, h, here))
        else:
            here = node
        step = max(1, CELLS // codes.width)
        for k in range(0, len(wide), step):
            some = wide[k : k + step]
            mine = slice(None) if len(some) == len(wide) else (here >= k) & (here < k + step)
            columns = np.broadcast_to(pool, (len(some), len(pool)))
            if n < len(pool):
                drawn = rng.random((len(some), len(pool))) if draws is None else draws[k : k + step]
                columns = pool[np.argsort(drawn, axis=1)[:, :n]]
            keys = codes.values.take(row[mine], axis=0)
            keys += ((here[mine] - k) * codes.width)[:, None]
            f, c, gained = _best_cuts(codes, keys, g[mine], h[mine], columns, shape, rng)
            good = gained > 1e-9
            feature[some[good]], cut[some[good]], gain[some[good]] = f[good], c[good], gained[good]
        split = np.flatnonzero(feature >= 0)
        if not len(split):
            break
        left[split] = first + count + 2 * np.arange(len(split))
        own = feature[node]
        if len(split) < len(wide):
            going = own >= 0
            leaf[at[~going]] = node[~going] + first
            at, node, row, g, h, own = (x[going] for x in (at, node, row, g, h, own))
        first, count = first + count, 2 * len(split)
        node = left[node] + (flat.take(row * features + own) > cut[node]) - first
    leaf[at] = node + first
    grown = Trees(*(np.concatenate(p) for p in zip(*parts)))
    _lead(grown, bins, leaf, idle)
    return grown, leaf.reshape(roots, rows)


def _lead(grown: Trees, bins: np.ndarray, leaf: np.ndarray, at: np.ndarray) -> None:
    """Lead the entries ``at`` of ``leaf`` from their root to their leaf."""
    flat, node, row = bins.ravel(), leaf[at], at % len(bins) * bins.shape[1]
    while len(at):
        own = grown.feature[node]
        going = np.flatnonzero(own >= 0)
        if len(going) < len(at):
            leaf[at] = node
            at, node, row, own = (x[going] for x in (at, node, row, own))
        node = grown.left[node] + (flat.take(row + own) > grown.cut[node])


def _count_up_to_bins(codes: Codes, row: np.ndarray, node: np.ndarray, both: np.ndarray, nodes: int) -> np.ndarray:
    """``_up_to_bins`` for rows in the order of their nodes' numbers, few nodes at once."""
    out, step = np.empty((nodes, len(codes.owner))), max(1, CELLS // codes.width)
    for k in range(0, nodes, step):
        some = slice(None) if nodes <= step else (node >= k) & (node < k + step)
        keys = codes.values.take(row[some], axis=0)
        keys += ((node[some] - k) * codes.width)[:, None]
        out[k : k + step] = _up_to_bins(codes, keys, both[some], min(step, nodes - k))
    return out


def grow_counted(
    bins: np.ndarray, roots: int, g: np.ndarray, h: np.ndarray, shape: Shape, rng: np.random.Generator, codes: Codes
) -> tuple[Trees, np.ndarray]:
    """The trees and leaves of ``grow`` for counts of rows and best cuts.

    Of two siblings only the rows of the smaller one are counted; the other has the rest of
    their parent's counts.
    """
    rows, features = bins.shape
    leaf = np.repeat(np.arange(roots), rows)
    idle, at = np.flatnonzero(h <= 0), np.flatnonzero(h > 0)
    node, both = leaf[at], (h * COUNT + g)[at]
    total, first, n = np.bincount(node, both, roots), 0, min(shape.columns, features)
    flat, before, parts = bins.ravel(), np.zeros((0, 0)), []
    everything = np.broadcast_to(np.arange(features), (1, features))
    for level in range(shape.depth + 1):
        count, ht = len(total), np.floor(total / COUNT)
        gt = total - ht * COUNT
        feature, cut, left, gain = np.full(count, -1), np.zeros(count, int), np.zeros(count, int), np.zeros(count)
        parts.append((feature, cut, left, gt / np.maximum(ht, 1e-12), gain))
        wide = np.flatnonzero(ht >= max(shape.split, 2 * shape.leaf))
        if level == shape.depth or not len(wide):
            break
        draws = rng.random((len(wide), features)) if n < features else None
        mixed = (gt[wide] > 0) & (gt[wide] < ht[wide])  # nothing is gained where all labels are equal
        wide = wide[mixed]
        if not len(wide):
            break
        columns = everything.repeat(len(wide), axis=0) if draws is None else np.argsort(draws[mixed], axis=1)[:, :n]
        row = at if roots == 1 else at % rows
        if level:
            pairs = np.unique(wide // 2)
            small = 2 * pairs + (ht[2 * pairs + 1] < ht[2 * pairs])
        else:
            small = wide
        place = np.full(count, -1)
        place[small] = np.arange(len(small))
        here = place[node]
        mine = np.flatnonzero(here >= 0)
        cells = _count_up_to_bins(codes, row[mine], here[mine], both[mine], len(small))
        if level:
            pair = np.searchsorted(pairs, wide // 2)
            large = np.flatnonzero(small[pair] != wide)
            cells = cells[pair]
            cells[large] = before[wide[large] // 2] - cells[large]
        gains, now = _gains(cells, shape.leaf)
        f, c, most = _highest(codes, gains, columns)
        good = np.flatnonzero(most - now > 1e-9)
        if not len(good):
            break
        split, f, c = wide[good], f[good], c[good]
        feature[split], cut[split], gain[split] = f, c, (most - now)[good]
        left[split] = first + count + 2 * np.arange(len(split))
        before = cells[good]
        lower = before[np.arange(len(split)), codes.first[f] + c]
        total = np.stack([lower, total[split] - lower], axis=1).ravel()
        own = feature[node]
        if len(split) < count:  # rows of other nodes have reached their leaf
            going = own >= 0
            done = np.flatnonzero(~going)
            leaf[at[done]] = node[done] + first
            going = np.flatnonzero(going)
            at, node, both, own, row = (x[going] for x in (at, node, both, own, row))
        first += count
        node = left[node] + (flat.take(row * features + own) > cut[node]) - first
    leaf[at] = node + first
    grown = Trees(*(np.concatenate(p) for p in zip(*parts)))
    _lead(grown, bins, leaf, idle)
    return grown, leaf.reshape(roots, rows)


# Entries of one batch of trees: rows times trees.
BATCH_ENTRIES = 1 << 15


def _joined(parts: list[tuple[Trees, int]], edges: list[np.ndarray], scale: float = 1.0) -> dict[str, np.ndarray]:
    """Batches of (trees, their number) as one table of nodes with real thresholds."""
    starts = np.cumsum([0, *(len(t.feature) for t, _ in parts[:-1])])
    node = {c: np.concatenate([getattr(t, c) for t, _ in parts]) for c in ("feature", "cut", "value", "gain")}
    threshold = np.zeros(len(node["feature"]))
    for k, ends in enumerate(edges):
        mine = node["feature"] == k
        threshold[mine] = ends[node["cut"][mine]]
    return {
        "roots": np.concatenate([s + np.arange(n) for s, (_, n) in zip(starts, parts)]),
        "feature": node["feature"], "threshold": threshold, "left": np.concatenate([s + t.left for s, (t, _) in zip(starts, parts)]),
        "value": node["value"] * scale, "gain": node["gain"],
    }


def equal_rows(bins: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row number for each group of rows with equal bins and label, and every row's group.

    Trees cannot tell such rows apart, so they grow on the groups with their numbers of rows.
    """
    rows = np.ascontiguousarray(np.column_stack([bins, y.astype("u1")]))
    _, first, group = np.unique(rows.view(f"V{rows.shape[1]}").ravel(), return_index=True, return_inverse=True)
    return first, group


def fit_forest(
    bins: np.ndarray, edges: list[np.ndarray], y: np.ndarray, used: np.ndarray, shape: Shape, trees: int, rng: np.random.Generator,
    bootstrap: bool = True,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """``trees`` trees on resampled ``used`` rows (or on all of them), and every row's mean leaf share of label 1."""
    kept, group = equal_rows(bins, y)
    rows, batch = group[used], max(1, BATCH_ENTRIES // len(y))
    bins, y, share, parts = bins[kept], y[kept], np.zeros(len(kept)), []
    codes = pack(bins)
    for first in range(0, trees, batch):
        n = min(batch, trees - first)
        times = np.tile(np.bincount(rows, minlength=len(y)).astype(float), n)
        if bootstrap:
            drawn = rows[rng.integers(0, len(rows), (n, len(rows)))] + np.arange(n)[:, None] * len(y)
            times = np.bincount(drawn.ravel(), minlength=n * len(y)).astype(float)
        grown, leaf = (grow if shape.random_cuts else grow_counted)(bins, n, times * np.tile(y, n), times, shape, rng, codes=codes)
        share += grown.value[leaf].sum(axis=0)
        parts.append((grown, n))
    return _joined(parts, edges), (share / trees)[group]


def forest_votes(
    bins: np.ndarray, y: np.ndarray, times: np.ndarray, held: np.ndarray, shapes: list[Shape], codes: Codes, rng: np.random.Generator
) -> np.ndarray:
    """What one tree per shape says about the ``held`` rows: their leaves' shares of label 1, (shapes, held rows).

    ``times`` tells how often each row was drawn for the trees. All shapes have the same number of
    ``columns``. Their trees are one as long as they split alike: a node is counted once for all
    shapes that reach it, and its rows go on once per different split that the shapes take there.
    """
    features, n = bins.shape[1], min(shapes[0].columns, bins.shape[1])
    depth, leaf, least = (np.array(x) for x in zip(*((s.depth, s.leaf, max(s.split, 2 * s.leaf)) for s in shapes)))
    place = np.full(len(y), -1)
    place[held] = np.arange(len(held))
    row = np.flatnonzero((times > 0) | (place >= 0))
    node, both, flat = np.zeros(len(row), int), (times * (COUNT + y))[row], bins.ravel()
    total, here, out = np.array([both.sum()]), np.ones((1, len(shapes)), bool), np.zeros((len(shapes), len(held)))
    before = np.zeros((0, 0))
    for level in range(depth.max() + 1):
        ht = np.floor(total / COUNT)
        gt = total - ht * COUNT
        mixed = (gt > 0) & (gt < ht)  # nothing is gained where all labels are equal
        able = here & mixed[:, None] & (ht[:, None] >= least) & (level < depth)
        wide = np.flatnonzero(able.any(axis=1))
        at, shape, key = (np.zeros(0, int) for _ in range(3))
        if len(wide):
            if level:  # of two siblings only the smaller one is counted
                pair = wide // 2
                fresh = np.diff(pair, prepend=-1) > 0
                pairs, pair = pair[fresh], np.cumsum(fresh) - 1
                small = 2 * pairs + (ht[2 * pairs + 1] < ht[2 * pairs])
            else:
                small, pair = wide, np.zeros(1, int)
            rank = np.full(len(total), -1)
            rank[small] = np.arange(len(small))
            rank = rank[node]
            mine = np.flatnonzero((rank >= 0) & (both > 0))
            cells = _count_up_to_bins(codes, row[mine], rank[mine], both[mine], len(small))[pair]
            large = np.flatnonzero(small[pair] != wide)
            if len(large):
                cells[large] = before[wide[large] // 2] - cells[large]
            columns = np.broadcast_to(np.arange(features), (len(wide), features))
            if n < features:
                columns = np.argsort(rng.random((len(wide), features)), axis=1)[:, :n]
            at, shape = np.nonzero(able[wide])
            # A split that leaves enough rows for a shape is its best one, if it is for a shape that asks for fewer.
            lowest = np.where(able[wide], leaf, np.inf).min(axis=1)
            gains, now = _gains(cells, 0.0)
            hl = np.floor(cells / COUNT)
            fewest = np.minimum(hl, hl[:, -1:] - hl)
            f, c, most = (x[at] for x in _highest(codes, gains * (fewest >= lowest[:, None]), columns))
            other = np.flatnonzero(fewest[at, codes.first[f] + c] < leaf[shape])
            if len(other):
                some = at[other]
                f[other], c[other], most[other] = _highest(codes, gains[some] * (fewest[some] >= leaf[shape[other], None]), columns[some])
            good = most - now[at] > 1e-9
            at, shape, key = at[good], shape[good], (at * len(codes.owner) + codes.first[f] + c)[good]
        ends = here.copy()
        ends[wide[at], shape] = False
        asked = np.flatnonzero(ends.any(axis=1)[node] & (place[row] >= 0))
        k, which = np.nonzero(ends[node[asked]])
        out[which, place[row[asked[k]]]] = (gt / np.maximum(ht, 1e-12))[node[asked[k]]]
        if not len(at):
            break
        splits, of = np.unique(key, return_inverse=True)
        parent, cell = np.divmod(splits, len(codes.owner))
        before = cells[parent]
        lower = before[np.arange(len(splits)), cell]
        here = np.zeros((2 * len(splits), len(shapes)), bool)
        here[2 * of, shape] = here[2 * of + 1, shape] = True
        number = np.bincount(wide[parent], minlength=len(total))
        first = np.cumsum(number) - number
        total = np.stack([lower, total[wide[parent]] - lower], axis=1).ravel()
        feature = codes.owner[cell]
        copies = number[node]
        split = first[node]
        if copies.max() > 1:
            entry = np.repeat(np.arange(len(node)), copies)
            split = split[entry] + np.arange(len(entry)) - (np.cumsum(copies) - copies)[entry]
        else:
            entry = np.flatnonzero(copies)
            split = split[entry]
        row, both = row[entry], both[entry]
        node = 2 * split + (flat[row * features + feature[split]] > (cell - codes.first[feature])[split])
    return out


def fit_boosted(
    bins: np.ndarray, edges: list[np.ndarray], y: np.ndarray, used: np.ndarray, shape: Shape, rounds: int, rate: float,
    row_share: float, rng: np.random.Generator,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """``rounds`` trees, each on the logistic loss that the others leave, and every row's log odds of label 1.

    Every tree sees a fresh ``row_share`` of the used rows and ``shape.columns`` features.
    """
    kept, group = equal_rows(bins, y)
    bins, y, odds, parts = bins[kept], y[kept], np.zeros(len(kept)), []
    codes = pack(bins)
    for _ in range(rounds):
        likely = 1 / (1 + np.exp(-odds))
        drawn = used & (rng.random(len(group)) < row_share) if row_share < 1 else used
        seen = np.bincount(group[drawn], minlength=len(y))
        features = np.sort(rng.permutation(bins.shape[1])[: shape.columns])
        grown, leaf = grow(bins, 1, (y - likely) * seen, np.maximum(likely * (1 - likely), 1e-9) * seen, shape, rng, features, codes)
        odds += rate * grown.value[leaf[0]]
        parts.append((grown, 1))
    return _joined(parts, edges, rate), odds[group]


def leaf_sums(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """The sum over all trees of the values of the leaves that each row of raw features reaches.

    Equal rows reach the same leaves, and are led there once.
    """
    raw = np.ascontiguousarray(x, float)
    _, first, back = np.unique(raw.view(f"V{raw.itemsize * raw.shape[1]}").ravel(), return_index=True, return_inverse=True)
    x = raw[first]
    roots, feature = model["roots"].astype(int), model["feature"].astype(int)
    left, out = model["left"].astype(int), np.zeros(len(x))
    step = max(1, 1_000_000 // len(roots))
    for first in range(0, len(x), step):
        part = x[first : first + step]
        node, row = np.tile(roots, len(part)), np.repeat(np.arange(len(part)), len(roots))
        at = np.flatnonzero(feature[node] >= 0)
        while len(at):
            now = node[at]
            node[at] = left[now] + (part[row[at], feature[now]] > model["threshold"][now])
            at = at[feature[node[at]] >= 0]
        out[first : first + step] = model["value"][node].reshape(len(part), -1).sum(axis=1)
    return out[back]


def importances(model: dict[str, np.ndarray], features: int) -> np.ndarray:
    """Each feature's share of what all splits gained; equal shares if no tree has a split."""
    inner = model["feature"] >= 0
    gained = np.bincount(model["feature"][inner].astype(int), model["gain"][inner], features)
    return gained / gained.sum() if gained.sum() > 0 else np.full(features, 1 / features)
