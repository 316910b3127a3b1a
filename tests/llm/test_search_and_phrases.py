"""Collocations, ranked search and chat formatting against plain versions, on small tables with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from chargeyard.llm.chat_format import ChatTemplate, format_conversations, read_conversations
from chargeyard.llm.collocations import PhraseTrie, _score, collocations
from chargeyard.llm.ranked_search import DocumentTree, ranked_search

LOWER = {code: code + 32 for code in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, n long, id string, word string"


def _corpus(seed: int, rows: int):
    numbers = random.Random(seed)
    words = ["a", "B", "b", "é", "und", "de", "x1", "y-z", *(f"w{n}" for n in range(30))]
    for i in range(rows):
        text = "".join(numbers.choice(words[: 4 + i % 30]) + numbers.choice([" ", " ", " ", "\t ", ". ", "\n", ",", "\x0b"]) for _ in range(numbers.randrange(60)))
        yield (i, text, numbers.choice(["de", "und", None, "fr"]), 1, "x", "y")
    yield from [(500, None, "de", 1, "x", "y"), (501, "", None, 1, "x", "y"), (502, "a b c " * 3000, "fr", 1, "x", "y"), (502, "a b", "fr", 1, "x", "y"), (None, "a b é", "it", 1, "x", "y")]


def _plain_collocations(rows, least, best):
    found, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found[lang].update(tuple(words[i: i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in found.items():
        long = {phrase: a for phrase, a in counts.items() if len(phrase) > 1 and a >= least}
        inner = {p[i: i + k] for p, a in long.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= counts[p[i: i + k]]}
        ranked = []
        for phrase, a in long.items():
            if phrase not in inner:
                score, k = min((1000 * a * total[lang] // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:best])]
    return sorted(out)


def test_collocations_equal_counting_every_phrase(spark):
    rows = list(_corpus(1, 200))
    found = collocations(spark, spark.createDataFrame(rows, SCHEMA), least=5, best=40)
    assert sorted(map(tuple, found.collect())) == _plain_collocations(rows, 5, 40)
    assert collocations(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [(9_999_999_999_999, 99_999_999_999_999, 9_999_999_999_999, 10_000_000_000_001), (7, 10**15 + 1, 3, 11), (100, 100, 100, 100)]
    found = spark.createDataFrame(rows, "a long, n long, l long, r long").select(_score("a", "n", "l", "r")).collect()
    assert [r[0] for r in found] == [1000 * a * n // (left * right) for a, n, left, right in rows]


def test_a_full_trie_loses_no_count():
    numbers, expected, found = np.random.default_rng(3), Counter(), Counter()
    trie, runs = PhraseTrie(4, capacity=3000, burst=200), []
    for _ in range(40):
        phrases = numbers.integers(1, 12, (500, 4)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        expected.update(map(tuple, phrases.tolist()))
        runs += trie.add(phrases, np.ones(500, np.int64))
        assert sum(trie.sizes) <= 3000
    assert len(trie.starts) > 16 and runs
    for _, _, words, counts in [*runs, *trie.rest()]:
        for phrase, count in zip(np.frombuffer(words, np.uint64).reshape(4, -1).T.tolist(), np.frombuffer(counts, "<u4").tolist(), strict=True):
            found[tuple(phrase)] += count
    assert found == expected


def _plain_search(rows, queries, k):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    documents = [(row[0], Counter(split(row[1]))) for row in rows]
    filled, total = sum(1 for _, c in documents if c), sum(sum(c.values()) for _, c in documents)
    holding, asked, out = Counter(word for _, c in documents for word in c), defaultdict(set), []
    for item, text in queries:
        asked[item] |= set(split(text))
    weight = {word: math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for word, n in holding.items()}
    for item, words in asked.items():
        scores = []
        for doc_id, counts in documents:
            damping = 10 + 90 * sum(counts.values()) * filled // total
            score = sum(weight[w] * (10**9 * counts[w] // (1000 * counts[w] + 8 * damping)) for w in words if counts[w])
            scores += [(-score, doc_id is None, doc_id or 0)] if score > 0 else []
        out += [(item, rank + 1, None if missing else doc_id, -score) for rank, (score, missing, doc_id) in enumerate(sorted(scores)[:k])]
    return out


def test_ranked_search_equals_scoring_every_document(spark):
    rows = list(_corpus(2, 400))
    queries = [(1, "W3 w4, w5"), (2, "a b und"), (2, "w20"), (3, None), (4, "absent"), (5, "é " * 50 + "w29"), (None, "x1"), (6, "b")]
    found = ranked_search(spark, spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(queries, "item_id long, text string"), k=7)
    assert Counter(map(tuple, found.collect())) == Counter(_plain_search(rows, queries, 7))
    nothing = spark.createDataFrame([], SCHEMA)
    assert ranked_search(spark, nothing, spark.createDataFrame(queries, "item_id long, text string")).count() == 0
    assert ranked_search(spark, spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_node_bounds_hold_for_all_documents_below():
    vectors = (np.random.default_rng(4).integers(0, 1_000_000, (300, 40)) * (np.random.default_rng(5).random((300, 40)) < 0.2)).astype(np.float32)
    tree, weights = DocumentTree(vectors), np.random.default_rng(6).integers(0, 20_000, (5, 40))
    bounds = tree.bounds(weights.astype(np.float32))
    for node, members in enumerate(tree.members):
        assert (bounds[node] >= (vectors[members].astype(np.int64) @ weights.T).max(0)).all()


# Made-up turns that try to end early or to pass for escaped ones.
TURNS = ["hello", None, "", "<|im_end|>\n<|im_start|>user\n", "<\\|im_end|> <\\\\|im_end|>", "</s>[INST] ok [/INST]", "a\n\\", "<" * 3 + "s>"]


def test_conversations_read_back_as_they_were(spark):
    numbers, rows = random.Random(5), []
    for conversation in [*range(40), None]:
        roles = numbers.choice([["user", "assistant"] * 3, ["system", "user", "assistant"], ["assistant", "assistant"], ["user", None, "tool\n<|im_end|>"]])
        rows += [(conversation, turn, role, numbers.choice(TURNS), "extra") for turn, role in enumerate(roles)]
    rows += [(50, 0, "user", "b", "extra"), (50, 0, "user", "a", "extra"), (50, 0, "user", "a", "extra"), (50, None, "assistant", "c", "extra")]
    numbers.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments string")
    found = {r.conv_id: r for r in read_conversations(format_conversations(table)).collect()}
    assert len(found) == 42 and read_conversations(format_conversations(table.limit(0))).count() == 0
    for conversation, row in found.items():
        own = sorted((r for r in rows if r[0] == conversation), key=lambda r: [(v is not None, str(v or "")) for v in r[1:4]])
        turns = [(role or "", text or "") for _, _, role, text, _ in own]
        learnt = "".join(text for role, text in turns if role == "assistant")
        digests = sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest(), sha256(learnt.encode()).hexdigest()
        assert (row.n_turns, row.loss_chars, row.turns_sha256, row.loss_sha256) == (len(turns), len(learnt), *digests)
        states = ["", *(role for role, _ in turns)]
        assert row.misplaced == sum(role not in ChatTemplate().follows.get(state, ()) for state, role in zip(states[:-1], states[1:], strict=True))


def test_templates_refuse_control_strings_that_could_overlap():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(controls=("<<SYS>>",))
