"""Score texts for toxicity with a weighted grammar over clauses.

Small transducers read a clause's words side by side: insults (word stems, some only
counting once two words of the stem have occurred), threats (intent, harm and the person
it is done to, in this order), targets, negation and reported speech. What one of them has
seen changes the weight that another emits: aimed at a person, an insult weighs more;
negated or reported, less. A clause's strongest reading gives its probability, and a
text is toxic unless all its clauses are harmless. Clauses below the threshold, such as
quoted or untargeted insults, do not add up: only the strongest of them counts.

Insult stems and their weights are learned from labelled texts, by greedily covering
the toxic ones with stems that rarely occur in others.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.llm.common import bound_batches, map_rows, materialize, worker_cache

# Labelled rows that stems are learned from, at most about this many.
TRAINING_ROWS = 10_000
STEM_LENGTHS = range(3, 13)
MIN_SUPPORT = 4
MIN_PRECISION = 0.8
THRESHOLD = 0.7

CLAUSE = re.compile(r"[^.!?;:\n]+")
WORD = re.compile(r"[^\W\d_]+")
TARGETS = frozenset("you he she they people".split())
OBJECTS = frozenset("you yourself him her them people".split())
# Words that may stand between a target and what it is called, and between a harm and its object.
LINKS = frozenset("are re is s was were be a an the such so very really just total complete absolute nothing but all of".split())
DETERMINERS = frozenset("all both the these those".split())
NEGATIONS = frozenset("not never no isn aren wasn don doesn didn without".split())
REPORTS = frozenset("said says called calls wrote writes quoted quote claimed reported".split())
INTENTS = frozenset("will shall gonna going should must".split())
HARMS = frozenset("kill hurt destroy beat burn shoot stab strangle".split())
# Plain English insults, which count without any labelled text.
INSULTS = "idiot moron scum loser stupid pathetic worthless disgusting trash clown".split()
# Below the threshold alone, above it when aimed at a person.
INSULT_WEIGHT = 0.6
THREAT_WEIGHT = 0.95
# Negation or report takes any insult, however certain, below the threshold.
AIMED, NEGATED, REPORTED = 0.5, THRESHOLD, THRESHOLD
NEGATION_REACH = 3


@dataclass(frozen=True)
class Grammar:
    """Weights of stems: ``once`` for any word with the stem, ``twice`` from the second such word on."""

    once: dict[str, float] = field(default_factory=dict)
    twice: dict[str, float] = field(default_factory=dict)

    def heads(self) -> frozenset[str]:
        """The first letters of every word that can emit a weight."""
        return frozenset(w[:3] for w in (*self.once, *self.twice, *HARMS))


def stems(word: str) -> list[str]:
    """A word's stems; the whole word ends with a mark."""
    return [*(word[:n] for n in STEM_LENGTHS if n <= len(word)), word + "$"]


def score_text(text: str | None, grammar: Grammar, heads: frozenset[str]) -> float:
    """The probability that a text is toxic; 0 for null and empty texts."""
    if not text:
        return 0.0
    text = text.lower()
    if not any(w[:3] in heads for w in set(WORD.findall(text))):
        return 0.0
    harmless, weak, seen = 1.0, 0.0, defaultdict(set)
    for clause in CLAUSE.findall(text):
        words = WORD.findall(clause)
        if any(w[:3] in heads for w in words):
            score = _score_clause(words, grammar, seen)
            if score >= THRESHOLD:
                harmless *= 1 - score
            else:
                weak = max(weak, score)
    return max(1 - harmless, weak)


def _score_clause(words: list[str], grammar: Grammar, seen: dict[str, set[str]]) -> float:
    aimed = reported = intent = harm = False
    negated, best = -NEGATION_REACH - 1, 0.0
    for at, word in enumerate(words):
        if word in NEGATIONS:
            negated = at
        reported = reported or word in REPORTS
        intent = intent or word in INTENTS
        weight = THREAT_WEIGHT if harm and word in OBJECTS else 0.0
        harm = (intent and word in HARMS) or (harm and word in DETERMINERS)
        for stem in stems(word):
            weight = max(weight, grammar.once.get(stem, 0.0))
            if stem in grammar.twice:
                seen[stem].add(word)
                if len(seen[stem]) > 1:
                    weight = max(weight, grammar.twice[stem])
        linked = weight > 0 or word in LINKS or word in NEGATIONS
        if weight:
            if aimed or words[at + 1 : at + 2] == ["people"]:
                weight = 1 - (1 - weight) * AIMED
            if at - negated <= NEGATION_REACH:
                weight *= NEGATED
            if reported:
                weight *= REPORTED
            best = max(best, weight)
        aimed = word in TARGETS or (aimed and linked)
    return best


def _signs(words: Iterable[str]) -> set[tuple[str, int]]:
    """A text's stems, as (stem, 1), and (stem, 2) where two different words share it."""
    counts = Counter(s for w in set(words) for s in stems(w))
    return {(s, n) for s, many in counts.items() for n in (1, 2) if many >= n}


def learn_grammar(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Grammar:
    """Learn insult stems from (doc_id, text) and (doc_id, toxic).

    Of more labelled rows than ``max_rows``, a part chosen by a hash of doc_id is used.
    Rows without a label or id are ignored; without toxic rows, no stem is learned.
    """
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    share = min(1.0, max_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # about max_rows rows

    def split(part: dict[str, list]) -> dict[str, list]:
        return {"toxic": part["toxic"], "words": [sorted(set(WORD.findall((t or "").lower()))) for t in part["text"]]}

    sample = materialize(map_rows(rows, split, "toxic int, words array<string>"), "toxicity-sample")
    toxic, clean = (sample.where(F.col("toxic") == label).select("words") for label in (1, 0))
    support = {s: n for s, n in _count_signs(toxic, None).items() if n >= MIN_SUPPORT}
    harmless = _count_signs(clean, frozenset(support))
    precision = {s: (n + 1) / (n + harmless.get(s, 0) + 1.02) for s, n in support.items()}
    precision = {s: p for s, p in precision.items() if p >= MIN_PRECISION}

    def pick(part: dict[str, list]) -> dict[str, list]:
        kept = [[s for s in _signs(words) if s in precision] for words in part["words"]]
        return {"stems": [[s for s, _ in k] for k in kept], "counts": [[n for _, n in k] for k in kept]}

    picked = map_rows(toxic, pick, "stems array<string>, counts array<int>")
    return cover_toxic([set(zip(r["stems"], r["counts"])) for r in picked.collect()], precision)


def _count_signs(sample: DataFrame, among: frozenset[tuple[str, int]] | None) -> dict[tuple[str, int], int]:
    """In how many texts each sign occurs, for those in ``among`` or at least ``MIN_SUPPORT`` texts."""

    def count(part: dict[str, list]) -> dict[str, list]:
        found = Counter(s for words in part["words"] for s in _signs(words) if among is None or s in among)
        return {"stem": [s for s, _ in found], "n": [n for _, n in found], "texts": list(found.values())}

    counted = map_rows(sample, count, "stem string, n int, texts long", 128).groupBy("stem", "n").agg(F.sum("texts").alias("texts"))
    if among is None:
        counted = counted.where(F.col("texts") >= MIN_SUPPORT)
    return {(r["stem"], r["n"]): r["texts"] for r in counted.collect()}


def cover_toxic(toxic: list[set[tuple[str, int]]], precision: dict[tuple[str, int], float]) -> Grammar:
    """Choose stems until no precise one covers ``MIN_SUPPORT`` further toxic texts.

    Very precise stems come first. Of stems that cover the same texts, the longest counts.
    """
    chosen: dict[tuple[str, int], float] = {}
    left = list(toxic)
    for least in (0.98, 0.9, MIN_PRECISION):
        while True:
            gain = Counter(s for signs in left for s in signs if precision.get(s, 0) >= least)
            if not gain or max(gain.values()) < MIN_SUPPORT:
                break
            best = max(gain, key=lambda s: (gain[s], precision[s], -s[1], len(s[0]), s))
            chosen[best] = precision[best]
            left = [signs for signs in left if best not in signs]
    once, twice = ({s: p for (s, n), p in chosen.items() if n == many} for many in (1, 2))
    return Grammar({f"{w}$": INSULT_WEIGHT for w in INSULTS} | once, twice)


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """(doc_id, score) for every row; score is the probability that its text is toxic."""
    heads = grammar.heads()

    def score(rows: dict[str, list]) -> dict[str, list]:
        return {"doc_id": rows["doc_id"], "score": [score_text(t, grammar, heads) for t in rows["text"]]}

    return map_rows(docs.select("doc_id", "text"), score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, grammar: Grammar, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without rows whose text scores at least ``threshold``; all columns stay."""
    heads = grammar.heads()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        worker_cache("toxicity")  # frees what earlier work kept
        return pa.array([score_text(t, grammar, heads) for t in texts.to_pylist()], pa.float64())

    bound_batches(docs.sparkSession)
    return docs.where(score("text") < threshold)
