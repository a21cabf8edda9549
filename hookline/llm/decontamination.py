"""Find benchmark questions inside documents, also with other numbers, names or units.

Texts are turned into templates: numbers, names inside a sentence and units after a
number become typed placeholders. Windows of template tokens are hashed and joined
with those of the benchmark. Matching windows of a question that line up in a document
form a passage; it counts when it covers enough of the question, or is long. Where the
unchanged words alone do not suffice for that, the values behind the placeholders must
have been replaced consistently: equal values by equal ones.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.llm.common import map_rows, materialize, worker_cache
from hookline.operators.common import bounded_broadcast

WINDOW = 8
MIN_COVER = 0.5
MIN_RUN = 13
# Of items shorter than a window, so many words have to be unchanged, or else all of them.
MIN_UNCHANGED = 5
# Shorter items stand in any text; they only match a document that says nothing else.
MIN_ITEM = 4
# Benchmark items whose windows are shipped to the executors together.
ITEMS_AT_ONCE = 100_000
UNITS = frozenset("mm cm m km in ft mi mg g kg lb oz ml l s min h hours minutes seconds days weeks years % $ € £ usd eur miles metres meters".split())
TOKEN = re.compile(r"\d+(?:[.,]\d+)*|[^\W\d_]+|[%$€£]")
_SENTENCE_END = re.compile(r"[.!?:\n]")
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
SCHEMA = "doc_id long, item_id long, cover double, matched int, first_word int, same_values boolean"


def canonical(text: str | None) -> tuple[list[str], list[str]]:
    """The template tokens of a text and the lower-case words behind them."""
    templates, words, end = [], [], 0
    for found in TOKEN.finditer(text or ""):
        word = found.group()
        lower = word.lower()
        if word[0].isdigit():
            kind = NUMBER
        elif lower in UNITS and templates and templates[-1] == NUMBER:
            kind = UNIT
        elif word[0].isupper() and len(word) > 1 and word[1:].islower() and words and not _SENTENCE_END.search(text, end, found.start()):
            kind = NAME
        else:
            kind = lower
        templates.append(kind)
        words.append(lower)
        end = found.end()
    return templates, words


class WindowHasher:
    """Hashes of every window of tokens; each distinct token is hashed once."""

    def __init__(self):
        self.known: dict[str, int] = {}
        self.factors = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(WINDOW)], "uint64")

    def hashes(self, tokens: list[str], width: int) -> np.ndarray:
        known = self.known
        if len(known) > 200_000:
            known.clear()
        for t in tokens:
            if t not in known:
                known[t] = int.from_bytes(blake2b(t.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")
        values = np.fromiter((known[t] for t in tokens), "uint64", len(tokens))
        n = len(values) - width + 1
        if n <= 0:
            return np.zeros(0, "uint64")
        total = np.zeros(n, "uint64")
        for k in range(width):
            total += values[k : k + n] * self.factors[k]
        return total ^ (total >> np.uint64(31))


class BenchmarkIndex:
    """Template windows of benchmark items, looked up by hash."""

    def __init__(self, items: list[tuple[int, str]]):
        self.hasher = WindowHasher()
        self.items = {}
        places = defaultdict(list)
        self.widths = set()
        for key, (item, text) in enumerate(items):
            templates, words = canonical(text)
            if not words:
                continue
            width = min(WINDOW, len(words))
            self.items[key] = item, templates, words
            self.widths.add(width)
            for at, value in enumerate(self.hasher.hashes(templates, width).tolist()):
                places[width, value].append((key, at))
        self.places = dict(places)
        # One bit per low hash half; most windows of a clean text miss it.
        self.seen = np.zeros(1 << 22, bool)
        self.seen[np.array([v & 0x3FFFFF for _, v in self.places], "int64")] = True

    def search(self, text: str | None) -> Iterator[tuple[int, float, int, int, bool]]:
        """Per item found in a text: (item, cover, matched tokens, first word, same values)."""
        templates, words = canonical(text)
        lines: dict[tuple[int, int], set[int]] = defaultdict(set)
        for width in self.widths:
            hashes = self.hasher.hashes(templates, width)
            for at in np.flatnonzero(self.seen[(hashes & np.uint64(0x3FFFFF)).astype("int64")]).tolist():
                for key, place in self.places.get((width, int(hashes[at])), ()):
                    lines[key, at - place].update(range(place, place + width))
        best: dict[int, tuple[float, int, int, bool]] = {}
        for (key, shift), places in lines.items():
            item, wanted, values = self.items[key]
            cover = len(places) / len(wanted)
            if not _suffices(places, len(wanted)):
                continue
            if len(wanted) < WINDOW and not _short_item_found(values, words, shift):
                continue
            pairs = {(values[p], words[shift + p]) for p in places if wanted[p] in (NUMBER, NAME, UNIT)}
            if len({a for a, _ in pairs}) < len(pairs):  # one value became several
                if not _suffices({p for p in places if values[p] == words[shift + p]}, len(wanted)):
                    continue
            found = cover, len(places), shift + min(places), all(a == b for a, b in pairs)
            best[item] = max(best.get(item, found), found)
        for item, found in best.items():
            yield item, *found


def _short_item_found(item: list[str], words: list[str], at: int) -> bool:
    """Whether an item shorter than a window, whose template stands at ``at``, is told by its words."""
    unchanged = sum(a == b for a, b in zip(item, words[at:]))
    return unchanged >= min(MIN_UNCHANGED, len(item)) and (len(item) >= MIN_ITEM or len(words) == len(item))


def _suffices(places: set[int], length: int) -> bool:
    """Whether these places of an item with ``length`` tokens cover enough of it or hold a long run."""
    return len(places) >= MIN_COVER * length or _longest_run(places) >= MIN_RUN


def _longest_run(places: set[int]) -> int:
    ordered = np.array(sorted(places))
    return max(map(len, np.split(ordered, np.flatnonzero(np.diff(ordered) != 1) + 1)))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it; clean documents give none.

    ``benchmark`` has (item_id, text). It is shipped in parts of ``ITEMS_AT_ONCE``, with
    one pass over ``docs`` each. Null and empty texts match nothing; of items shorter
    than a window, the whole template has to match and at least ``MIN_UNCHANGED`` words
    (or all) must be the item's own. Items below ``MIN_ITEM`` words match only a whole text.
    """
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    parts = -(-items.count() // ITEMS_AT_ONCE) or 1
    found = None
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        matches = _search_part(docs, [(r["item_id"], r["text"]) for r in chosen.collect()])
        found = matches if found is None else found.union(matches)
    return found


def _search_part(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    shipped = docs.sparkSession.sparkContext.broadcast(items)
    name = uuid.uuid4().hex

    def search(rows: dict[str, list]) -> dict[str, list]:
        made = worker_cache("benchmark")
        if name not in made:
            made.clear()
            made[name] = BenchmarkIndex(shipped.value)
        found = [(doc, *match) for doc, text in zip(rows["doc_id"], rows["text"]) for match in made[name].search(text)]
        names = ("doc_id", "item_id", "cover", "matched", "first_word", "same_values")
        return dict(zip(names, zip(*found))) if found else {n: [] for n in names}

    return map_rows(docs.select("doc_id", "text"), search, SCHEMA)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; rows with a null doc_id stay."""
    found = materialize(find_benchmark_passages(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(bounded_broadcast(found), "doc_id", "left_anti")
