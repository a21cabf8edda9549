"""Conversation operators against plain versions, on small made-up conversations."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from hookline.llm import repair, trie

TURNS = "conv_id long, turn long, role string, text string, lang string"


def plain_trie(conversations):
    """Nodes of {conv_id: [(role, text), ...]} by looking at every prefix of every conversation."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) > len(n) and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(n) == len(node) + 1 for n in below)
        out.add((min(convs), len(node), parent, len(convs), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_trie_equals_looking_at_every_prefix(spark):
    rng = random.Random(5)
    said = [("user", "hi there"), ("assistant", ""), ("user", " a b  c\n"), ("", "one")]
    conversations = {c: [rng.choice(said) for _ in range(rng.randint(0, 5))] for c in range(-3, 90)}
    conversations |= {c: [said[0], said[1]] for c in range(9000, 9200)}  # one conversation many times
    rows = []
    for c, turns in conversations.items():
        for k, (role, text) in enumerate(turns):
            rows.append((c, k or None, role or None, text or None, "x"))
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, TURNS)
    every = spark.createDataFrame([(c, "x") for c in conversations], "conv_id long, role string")
    got = trie.trie_digests(frame, every)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(conversations)


def test_trie_of_few_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert trie.trie_digests(none).count() == 0
    silent = trie.prefix_trie(none, spark.createDataFrame([(4,), (4,), (2,)], "conv_id long"))
    assert [tuple(r)[2:] for r in silent.nodes.collect()] == [(2, 0, None, 2, 0, 1, 0)]
    assert [r.conv_ids for r in silent.ends.collect()] == [[2, 4]]
    # Equal turn numbers and repeated rows: the order of rows does not matter.
    rows = [(1, 0, "user", "a", None), (1, 0, "user", "b", None), (1, 0, "user", "b", None)]
    nodes = [trie.prefix_trie(spark.createDataFrame(r + [(2, *x[1:]) for x in r[::-1]], TURNS)).nodes for r in (rows, rows[::-1])]
    assert all(sorted((r.depth, r.n_convs) for r in n.collect()) == [(0, 2), (1, 2), (2, 2), (3, 2)] for n in nodes)


def plain_repair(rows):
    """Cost and edits of (initial, fault) rows: Dijkstra over strings of edits."""
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, state = heapq.heappop(heap)
        if at == len(rows) and state in ("", "a"):
            return cost, audit
        if (at, state) in done:
            continue
        done.add((at, state))
        speaker = "a" if state == "u" else "u"
        heapq.heappush(heap, (cost + 3, audit + "I", at, speaker))
        if at < len(rows):
            initial, fault = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, state))
            if fault < 2:
                heapq.heappush(heap, (cost + 3 + 3 * fault, audit + "R", at + 1, speaker))
                if initial in after[state]:
                    heapq.heappush(heap, (cost + 3 * fault, audit + "K", at + 1, after[state][initial]))


def test_cheapest_edits_equal_a_plain_search():
    rng = random.Random(2)
    for length in [0, 1, 2, 3, 5, 8, 63, 64, 65, 130, 300] * 12:
        rows = [(rng.choice("sua?"), rng.choice([0, 0, 0, 1, 2])) for _ in range(length)]
        cost, audit, speakers = repair.cheapest_edits("".join(repair.LETTERS["sua?".index(i) * 3 + f] for i, f in rows))
        assert (cost, audit) == plain_repair(rows)
        at, said = 0, ""
        for edit, speaker in zip(audit, speakers, strict=True):
            said += {"D": "", "K": rows[at][0] if at < length else ""}.get(edit, speaker)
            at += edit != "I"
        assert re.fullmatch("(s?(ua)+)?", said) and at == length


def test_repaired_conversations(spark):
    # Made-up turns with faults of every kind.
    rows = [
        (1, None, "system", "Be kind.", ""), (1, 4, "user", "Hi!", ""), (1, 4, "user", "Hi!", ""), (1, 7, "assistant", "and then \n", ""),
        (2, None, None, None, ""), (3, 2, "assistant", "Yes.", ""), (3, 5, "tool", "No?\t", ""),
    ]
    turns = spark.createDataFrame(rows, TURNS)
    fixed = repair.repair_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in fixed.conversations.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {1: (2, 0, 1, 1, 1, 7, "KKDK"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (2, 0, 0, 0, 1, 6, "RR")}
    said = sorted((r.conv_id, r.step, r.role, r.text) for r in fixed.turns.collect())
    assert said[:3] == [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 3, "assistant", "and then \n")]
    every = spark.createDataFrame([(1,), (2,), (3,), (9,)], "conv_id long")
    digests = {r.conv_id: r for r in repair.repair_digests(turns, every).collect()}
    text = "system:Be kind.\nuser:Hi!\nassistant:and then \n"
    assert digests[1].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert tuple(digests[9])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest()) and digests[2].repaired_sha256 == digests[9].repaired_sha256
    assert repair.repair_digests(turns.limit(0), every.limit(0)).count() == 0
