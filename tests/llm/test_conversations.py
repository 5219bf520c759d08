"""Prefix tries, reply trees and hard negatives against brute force; all rows are made up for the tests."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from valuelens.llm.chat import escape, format_conversations, read_conversations, reply_chains, unescape
from valuelens.llm.hard_negatives import mine_hard_negatives
from valuelens.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def _trie(conversations):
    members, kids = defaultdict(list), Counter()
    for conv, turns in conversations.items():
        for k in range(len(turns) + 1):
            members[tuple(turns[:k])].append(conv)
    kids.update(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, found in members.items():
        own = (len(found) - 1) * len(p[-1][1].split()) if p else 0
        for k in range(len(p) + 1):
            saved[p[:k]] += own
            leaves[p[:k]] += not kids[p]
    out = []
    for p, found in members.items():
        ends = ",".join(map(str, sorted(c for c in found if len(conversations[c]) == len(p))))
        out.append((min(found), len(p), min(members[p[:-1]]) if p else None, len(found), kids[p], leaves[p], saved[p],
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_prefix_trie_equals_brute_force(spark):
    draw = random.Random(3)
    conversations = {}
    for conv in range(60):
        begin = conversations[draw.randrange(conv)][:draw.randrange(12)] if conv and draw.random() < 0.8 else []
        conversations[conv * 40_000] = conversations[conv] = begin + [
            (draw.choice(["user", "assistant"]), " ".join(draw.choices("abc", k=draw.randrange(4))))
            for _ in range(draw.randrange(7))]
    rows = [(c, i, r, t or None) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 0, "user", "lost")], TURNS)
    got = prefix_trie(turns.withColumn("a", F.lit(1)).withColumn("depth", F.lit(2)),
                      spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=str) == _trie(conversations)


def test_prefix_trie_places_repeated_and_null_turns(spark):
    rows = [(1, 5, "user", "b"), (1, None, "user", "a"), (1, 5, "user", "b"), (2, 1, "user", "a"), (2, 2, "user", "b")]
    got = {(r.depth, r.conv_id): r.n_convs for r in prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {(0, 1): 2, (1, 1): 2, (2, 1): 2, (3, 1): 1}
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


ODD_TEXTS = ["", "<|im_end|>\n", "<\\|im_end|>", "</s>[INST] ok [/INST]", "[\\\\INST]<", "<<SYS>>\n<s>", "100%0A", "é \n\n", "$1\\2"]


def test_control_strings_survive_formatting(spark):
    texts = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    row = texts.select("text", escape(F.col("text")).alias("safe")).withColumn("back", unescape(F.col("safe")))
    for r in row.collect():
        assert r.back == r.text
        assert not any(mark in r.safe for mark in ("<|im_end|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_chats_are_read_back_as_they_were(spark):
    rows = [(1, i, role, text) for i, (role, text) in enumerate(
        (role, text) for text in ODD_TEXTS for role in ("user", "assistant", "a%0A\nb<|im_end|>\n"))]
    rows += [(2, None, None, None), (2, 0, "assistant", None)]
    formatted = format_conversations(reply_chains(spark.createDataFrame(rows, TURNS), "conv_id", "turn"), tree="conv_id")
    got = {r.conv_id: r for r in read_conversations(formatted).collect()}
    assert [tuple(t) for t in got[1].turns] == [(role, text) for _, _, role, text in rows[:-2]]
    assert got[1].learned == "".join(ODD_TEXTS)
    assert [tuple(t) for t in got[2].turns] == [("", ""), ("assistant", "")]
    assert got[1].formatted.count("<|im_end|>\n") == len(rows) - 2


def test_best_branches_of_reply_trees(spark):
    # 1 -> 2 -> 4, 1 -> 3 -> 5 -> 6; 9 answers a message that is missing.
    rows = [("t", 1, None, "user", "q", 0.0), ("t", 2, 1, "assistant", "low", 1.0), ("t", 3, 1, "assistant", "high", 5.0),
            ("t", 4, 2, "user", "x", None), ("t", 5, 3, "user", "y", 0.0), ("t", 6, 5, "assistant", "z", 3.0),
            ("t", 6, 5, "assistant", "z", 3.0), ("t", 9, 8, "user", "alone", 0.5), (None, 1, None, "user", "lost", 1.0)]
    schema = "tree string, id long, parent long, role string, text string, score double"
    messages = spark.createDataFrame(rows, schema).withColumn("place", F.lit(0))
    got = {r.branch: [t.text for t in r.turns] for r in read_conversations(format_conversations(messages, 3)).collect()}
    assert got == {1: ["q", "high", "y", "z"], 2: ["alone"], 3: ["q", "low", "x"]}
    assert format_conversations(messages).count() == 1
    assert format_conversations(spark.createDataFrame([], schema)).count() == 0
    circle = spark.createDataFrame([("t", 1, 2, "user", "a", 0.0), ("t", 2, 1, "user", "b", 0.0)], schema)
    with pytest.raises(ValueError, match="circle"):
        format_conversations(circle)


def _hard_negatives(rows, anchors):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, v in rows:
        if not anchors(a):
            continue
        scored = sorted(((sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a),
                        key=lambda r: (-r[0], r[1]))
        for p, i, _ in [r for r in scored if r[2] == label][:5]:
            below = [r for r in scored if r[2] != label and 80 * p <= 100 * r[0] <= 100 * p][:5]
            out += [(a, i, k + 1, r[1], p, r[0]) for k, r in enumerate(below)]
    return sorted(out)


@pytest.mark.parametrize("size", [1.0, 1e6])
def test_hard_negatives_equal_brute_force(spark, size):
    draw = random.Random(5)
    rows = [(i, draw.randrange(3), [draw.gauss(0.2, 0.5) * size for _ in range(11)]) for i in range(300)]
    rows += [(300 + i, draw.randrange(3), rows[7][2]) for i in range(40)]
    rows += [(400, None, rows[0][2]), (401, 1, None), (402, 1, [None] * 11), (403, 2, [float("nan")] * 11),
             (404, 0, [float("inf")] * 11), (405, 0, [0.5 * size] * 4), (410, 7, [size] * 11)]
    vectors = spark.createDataFrame([(i, label, v, 0) for i, label, v in rows],
                                    "vec_id long, label int, embedding array<double>, part int")
    got = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == _hard_negatives(rows, lambda i: i % 10 == 0)
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
