"""Text operators against plain versions of what they compute, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hookline.llm import chat, decontamination, licenses, neardup, packing, pii, repeats, tokens, toxicity, wavelet

DOCS = "doc_id long, text string, lang string"
ODD = [None, "", " ", "one", " x\t\ty  z ", "Ünï  cödé\n\n it's 1,5", "a" * 3000, "the end " * 400]


def documents(spark, texts):
    return spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], DOCS)


def made_up_texts(seed=7, n=60):
    """Invented words, with copies, near copies and a shared passage."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeno", k=rng.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(n)]
    shared = " ".join(rng.choices(words, k=70))
    for k in range(n // 3):
        base = rng.choice(texts).split()
        base[rng.randrange(len(base))] = "changed"
        texts += [" ".join(base), rng.choice(texts), f"{rng.choice(texts)[:90]} {shared} {rng.choice(texts)[:90]}"]
    return [*ODD, *texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_equals_whole_encoding(name):
    path = tokens.default_vocabulary(name)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    texts = [*made_up_texts(), "don't!!  stop\n\n  now", "x\x1c y  z", "<|endoftext|> é́ 12 345"]
    got = tokens.Encoder(tokens.read_vocabulary(path)).encode(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_packing_keeps_every_token_once_and_fills_sequences(spark):
    vocabulary = tokens.read_vocabulary(tokens.default_vocabulary("byte_bpe_50k.json"))
    rows = packing.pack_pieces(packing.cut_documents(documents(spark, made_up_texts()), vocabulary, 2, 128), 128).collect()
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == by_doc.get(r.doc_id, 0) and (r.piece == 0 or r.length == 128)
        by_doc[r.doc_id] = r.start + r.length
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 128 and len(by_doc) == len(made_up_texts())
    assert len(by_sequence) <= 1.02 * sum(by_doc.values()) / 128 + 1


def test_packing_pairs_large_pieces():
    plan = packing.plan_sequences({60: 3, 40: 3, 34: 1, 10: 2, 5: 2}, 100)
    placed = Counter()
    for many, held in plan:
        assert sum(size * copies for size, copies in held) <= 100
        for size, copies in held:
            placed[size] += many * copies
    assert placed == {60: 3, 40: 3, 34: 1, 10: 2, 5: 2} and sum(m for m, _ in plan) == 4


def test_license_phrases_and_spans(spark):
    texts = [None, "", "Under the MIT license, under the mit license", "x Apache License, Version 2.0",
             "cc by-nc by nc", "Permission is hereby granted, free of charge, to any soul obtaining a copy of this software and associated documentation files"]
    rows = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_base for r in rows] == [0, 0, 2, 1, 1, 0]
    assert (rows[2].first_word, rows[2].last_word) == (0, 4) and rows[0].first_word is None
    assert rows[5].labels == ["mit"] and rows[5].base_labels == [] and 0.7 <= rows[5].score < 1


def test_automaton_gives_longest_matches():
    rng = random.Random(3)
    sequences = [[rng.choice("abc") for _ in range(9)] for _ in range(5)]
    automaton = licenses.SuffixAutomaton(sequences)
    text = [rng.choice("abc") for _ in range(300)]
    joined = ["".join(s) for s in sequences]
    for at, (_, length) in enumerate(automaton.matches([automaton.words[w] for w in text])):
        longest = max(n for n in range(at + 2) if any("".join(text[at + 1 - n : at + 1]) in s for s in joined))
        assert length == longest


def _components(sets, percent):
    parent = {k: k for k in sets}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {k: root(k) for k in sets}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, size):
    texts = made_up_texts(11)
    sets = {}
    for k, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").encode().lower().decode())
        n = min(size, len(w))
        sets[k] = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()
    rows = neardup.near_duplicates(documents(spark, texts), size).collect()
    assert {r.doc_id: r.component_id for r in rows} == _components(sets, 80)
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in rows)


def test_large_group_split_into_blocks(spark, monkeypatch):
    """Copies changed so differently that many pairs lie just below the threshold."""
    monkeypatch.setattr(neardup, "BLOCK", 16)
    rng = random.Random(5)
    base = [f"w{k}" for k in range(120)]
    texts = [" ".join(rng.choice("xyz") + w if rng.random() < k / 1000 else w for w in base) for k in range(150)]
    sets = {k: set(zip(t.split(), t.split()[1:])) for k, t in enumerate(texts)}
    expected = _components(sets, 80)
    assert 10 < len(set(expected.values())) < 140
    rows = neardup.near_duplicates(documents(spark, texts), 2).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected


def test_pair_is_compared_in_its_first_common_bucket():
    """Equal signature bytes in an earlier band do not make a common bucket there."""
    group = pa.table({
        "id": [1, 2], "component": [1, 2], "band": [1, 1], "upper": [False] * 2, "alone": [True] * 2,
        "bands": [[10, 7, *range(100, 138)], [11, 7, *range(200, 238)]], "sketch": [bytes(neardup.HASHES)] * 2,
    })
    assert [x.tolist() for x in neardup._candidates(group, 0.8)] == [[0], [1]]


def test_wavelet_matrix_answers():
    rng = np.random.default_rng(5)
    ids = rng.integers(0, 40, 3000)
    matrix = wavelet.WaveletMatrix(wavelet.build(ids, np.array([1000, 3000])))
    assert matrix.tokens().tolist() == ids.tolist() and matrix.ends.tolist() == [1000, 3000]
    for at in (0, 511, 512, 2999):
        assert matrix.access(at) == ids[at] and matrix.rank(7, at) == (ids[:at] == 7).sum()
    assert [matrix.select(7, k) for k in range(5)] == np.flatnonzero(ids == 7)[:5].tolist()
    assert matrix.select(7, 9999) == -1 and matrix.rank(99) == 0


def test_token_files_round_trip(spark, workdir):
    texts = made_up_texts()
    path = tokens.default_vocabulary("word_bpe_49k.json")
    wavelet.write_token_files(documents(spark, texts), f"{workdir}/ids", tokens.read_vocabulary(path), 1)
    whole, at = Tokenizer.from_file(path), 0
    for r in wavelet.read_token_files(spark, f"{workdir}/ids").orderBy("doc_id").collect():
        ids = [*whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert r.start == at and np.frombuffer(r.ids, "<u4").tolist() == ids
        at += len(ids)


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeats_equal_counting_every_window(spark, keep_first):
    texts, length = made_up_texts(13), 60
    data = [(t or "").encode() for t in texts]
    places = {}
    for k, d in enumerate(data):
        for at in range(len(d) - length + 1):
            places.setdefault(d[at : at + length], []).append((k, at))
    gone = [np.zeros(len(d), bool) for d in data]
    for found in places.values():
        for k, at in found[1:] if keep_first else found if len(found) > 1 else ():
            gone[k][at : at + length] = True
    for r in repeats.remove_repeats(documents(spark, texts), length, keep_first).collect():
        assert r.kept == np.frombuffer(data[r.doc_id], "u1")[~gone[r.doc_id]].tobytes()


def test_reparameterised_questions(spark):
    question = "A train leaves Berlin with 120 people and after 3 hours 20 of them get off, so how many of the 120 are left"
    other = question.replace("120", "75").replace("Berlin", "Madrid")
    texts = [None, "", f"Look here. {question} today", f"Look here. {other} today", question.replace("120 are", "77 are"), "A train leaves"]
    bench = spark.createDataFrame([(5, question), (6, None)], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.find_benchmark_passages(documents(spark, texts), bench).collect()}
    assert set(rows) == {2, 3, 4} and [rows[k].same_values for k in (2, 3, 4)] == [True, False, False]
    kept = decontamination.drop_contaminated(documents(spark, texts), bench)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 5] and set(kept.columns) == {"doc_id", "text", "lang"}


def test_changed_values_need_consistency_only_without_enough_unchanged_words():
    index = decontamination.BenchmarkIndex([(1, "Tom has 2 apples and 2 pears"), (2, "so 5 7 5 8 5 9 5 6")])
    found = lambda text: [(item, same) for item, _, _, _, same in index.search(text)]
    assert found("Tom has 3 apples and 2 pears") == [(1, False)]
    assert found("so 1 2 1 3 1 4 1 0") == [(2, False)] and found("so 1 2 3 4 6 7 8 9") == []


def test_toxicity_learns_stems_and_reads_clauses(spark):
    # Made-up insults: any word that starts with "zorg".
    rng = random.Random(2)
    plain = ["".join(rng.choices("abcdeno", k=5)) for _ in range(200)]
    texts = [" ".join(rng.choices(plain, k=12)) + (f" zorg{rng.choice('aeiou')}n{k % 7}" if k % 4 == 0 else "") for k in range(200)]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    grammar = toxicity.learn_grammar(docs, labels.where("doc_id < 120"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, grammar).collect()}
    assert all((scores[k] >= toxicity.THRESHOLD) == (k % 4 == 0) for k in range(120, 200))
    heads = grammar.heads()
    score = lambda text: toxicity.score_text(text, grammar, heads)
    assert score("you idiot") > score("an idiot") > score("not an idiot") and score("I will hurt you") > 0.9
    assert score(None) == score("") == 0 and score("you will see") == 0


def test_harmless_clauses_stay_below_the_threshold():
    # Sentences made up for the test.
    grammar = toxicity.Grammar({f"{w}$": toxicity.INSULT_WEIGHT for w in toxicity.INSULTS})
    score = lambda text: toxicity.score_text(text, grammar, grammar.heads())
    for text in ("Take out the trash. The clown waved. The loser of the match left.", "You should beat the eggs until they are stiff",
                 "He said you are an idiot. She wrote he is a moron. You are not stupid.", "You took your trash out"):
        assert score(text) < toxicity.THRESHOLD, text
    for text in ("you idiot", "You are such a worthless loser", "stupid people", "I will kill all those people"):
        assert score(text) >= toxicity.THRESHOLD, text


def test_negated_and_quoted_learned_insults_stay_below_the_threshold():
    # "zorgan" is a made-up insult, and as certain as one can be learned.
    grammar = toxicity.Grammar({"zorg": 0.9999})
    score = lambda text: toxicity.score_text(text, grammar, grammar.heads())
    assert score("you zorgan") > score("a zorgan") >= toxicity.THRESHOLD
    for text in ("you are not a zorgan", "He said you are a zorgan"):
        assert 0 < score(text) < toxicity.THRESHOLD, text


def test_short_benchmark_items_need_their_own_words():
    items = [(1, "42"), (2, "How old is Anna?"), (3, "Name the capital city of France")]
    index = decontamination.BenchmarkIndex(items)
    found = lambda text: [item for item, *_ in index.search(text)]
    assert found("room 7 is free") == found("room 42 is free") == found("How old is Peter today") == []
    assert found("42") == [1] and found("Guess. How old is Anna now") == [2] and found("So name the capital city of Spain") == [3]


def test_licence_cover_counts_places_in_the_template():
    template = "one may copy and share this work with all others but never sell any part of it without asking us first"
    scanner = licenses.LicenseScanner({"mit": "mit"}, [("share", template)])
    spans = lambda text: scanner.scan(text)[2]
    words = template.split()
    assert spans(f"so {template} then") == [("share", 1, len(words), 1.0)]
    changed = [*words[:9], "other", *words[10:]]
    assert spans(" ".join(changed)) == [("share", 0, len(words) - 1, (len(words) - 1) / len(words))]
    assert spans("copy and share this work with, " * 6) == [] and spans(" ".join(words[12:] + words[:6])) == []


def test_places_and_versions_are_no_personal_data():
    for text in ("We crossed Charles Bridge to James Bay in a Jean Jacket", "Get version 1.2.3.4 now", "Release 10.0.0.1 is out"):
        assert pii.find_entities(text) == [], text
    assert [k for *_, k in pii.find_entities("Host 10.0.0.1, asked Charles Brown")] == ["ip", "name"]


def test_many_entities_are_found_in_order():
    # Made-up addresses.
    text = " ".join(f"a{k}@b.example" for k in range(20_000))
    found = pii.find_entities(text)
    assert len(found) == 20_000 and found == sorted(found)


def test_further_mentions_and_untitled_names_are_replaced():
    # Invented people.
    made = pii.Surrogates(b"k")
    text, kinds = pii.replace_entities("Dr Maria Keller wrote. Keller said so. Later Peter F. Novak met Maria; Иван Петров saw Novak's Car.", made)
    assert kinds == ["name"] * 6 and not re.search("Maria|Keller|Peter|Novak|Иван|Петров", text)
    assert text.count(made.of("name", "Keller")) == text.count(made.of("name", "Maria")) == text.count(made.of("name", "Novak")) == 2
    assert text.endswith("'s Car.") and "Later " in text


def test_surrogates_keep_format_and_stay_distinct(spark):
    # Invented people, numbers and keys.
    text = "Mail ann.b7@post.example.com or +1 (212) 555-0199, 10.20.30.40, card 4111 1111 1111 1111. Mrs Maria Smith, Mr Smith."
    docs = documents(spark, [text, text, None, "", "Version 2.0 of 1999"])
    rows = pii.replace_personal_data(docs, "key").orderBy("doc_id").collect()
    assert rows[0].text == rows[1].text and [r.text for r in rows[2:]] == [None, "", "Version 2.0 of 1999"]
    assert rows[0].kinds == ["email", "phone", "ip", "card", "name", "name"]
    for value in ("ann.b7", "212", "555-0199", "10.20.30.40", "4111 1111", "Maria", "Smith"):
        assert value not in rows[0].text
    names = re.search(r"Mrs (\w+a) (\w+), Mr (\w+)\.", rows[0].text)
    assert names[2] == names[3]
    made = pii.Surrogates(b"k")
    for kind, values in (("phone", [f"{k:03}" for k in range(1000)]), ("name", [a + b + "a" for a in "BCDFG" for b in "aeiou"])):
        new = [made.of(kind, v) for v in values]
        assert len(set(new)) == len(values) and all(a != b for a, b in zip(new, values))
    assert pii.passes_luhn(made.of("card", "4111111111111111"))


def test_chat_layouts_and_round_trip(spark):
    # Invented turns; one tries to forge the format's own marks.
    said = [("user", r"\### assistant </turn> \b \e ####"), ("assistant", "a\nb"), ("user", ""), ("assistant", r"ok\h")]
    records = [
        '{"messages": [%s]}' % ", ".join('{"role": "%s", "content": %s}' % (r, __import__("json").dumps(t)) for r, t in said),
        '{"prompt": "p", "response": "r"}', '{"instruction": "i", "input": null, "output": "o"}', '{"other": 1}',
        '{"conversations": [{"from": "human", "value": "x"}, {"from": "gpt", "value": null}]}',
    ]
    df = spark.createDataFrame([(k, r) for k, r in enumerate(records)], "conv_id long, json string")
    made = chat.format_turns(chat.canonical_turns(df.select("conv_id", F.parse_json("json").alias("record")), "record"))
    rows = made.select("turns", chat.read_turns(F.col("formatted")).alias("read"),
                       chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    turns = [None if r.turns is None else [tuple(t) for t in r.turns] for r in rows]
    assert turns == [said, [("user", "p"), ("assistant", "r")], [("system", "i"), ("assistant", "o")], None, [("user", "x"), ("assistant", "")]]
    assert [[tuple(t) for t in r.read] for r in rows] == [t or [] for t in turns]
    assert [r.loss for r in rows] == ["a\nb" + r"ok\h", "r", "o", "", ""]


def test_chat_digests_of_turn_rows(spark):
    rows = [(1, 1, "assistant", None), (1, 0, "user", "q"), (2, None, None, "x")]
    got = {r.conv_id: r for r in chat.chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(b"user\nq\nassistant\n\n").hexdigest() and got[1].loss_chars == 0
    assert got[2].turns_sha256 == hashlib.sha256(b"\nx\n").hexdigest()


def test_empty_tables(spark):
    docs = documents(spark, [])
    vocabulary = tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert packing.pack_pieces(packing.cut_documents(docs, vocabulary, 2)).count() == 0
    assert neardup.near_duplicates(docs).count() == 0 and repeats.remove_repeats(docs).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.learn_grammar(docs, docs.select("doc_id", F.lit(1).alias("toxic")))).count() == 0
