"""The prefix trie of conversations against a version that builds the tree in memory."""

import hashlib
from collections import defaultdict

import pytest

from panelcast.llm import conversations as C
from panelcast.llm.tables import BLOCK

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(conversations):
    """Nodes by (smallest conversation, depth), of a dict from conv_id to its turns in order."""
    members, children = defaultdict(set), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].add(prefix)
    sums, out = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        have = members[prefix]
        saved = (len(have) - 1) * len(prefix[-1][1]) if prefix else 0
        sums[prefix] = (sum(sums[x][0] for x in children[prefix]) or 1, saved + sum(sums[x][1] for x in children[prefix]))
        ends = ",".join(str(c) for c in sorted(have) if len(conversations[c]) == len(prefix))
        out[min(have), len(prefix)] = (min(members[prefix[:-1]]) if prefix else None, len(have), len(children[prefix]), *sums[prefix], hashlib.sha256(ends.encode()).hexdigest())
    return out


def found(trie):
    rows = trie.collect()
    out = {(r.conv_id, r.depth): tuple(r[2:]) for r in rows}
    assert len(out) == len(rows)
    return out


# Chat turns made up for these tests.
TALKS = {
    1: [("user", "hello"), ("assistant", "hi"), ("user", "bye")],
    2: [("user", "hello"), ("assistant", "hi")],
    3: [("user", "hello"), ("assistant", "hi"), ("user", "more"), ("assistant", "no")],
    5: [("user", "hello"), ("assistant", "hi"), ("user", "more"), ("assistant", "no")],
    -7: [("user", "ünïcode 😀")],
    8: [("user", ""), ("user", "")],
    9: [("", "")],
    10: [("assistant", "hello")],
    11: [("userhello", "")],
}


@pytest.mark.parametrize("slots", [BLOCK, C.MOST_SLOTS])
def test_trie_of_made_up_conversations(spark, slots):
    talks = TALKS | {100 + i: TALKS[3][:2 + i % 3] + [("user", f"own {i // 2}")] * (i % 4) for i in range(400)}
    rows = [(c, i, role or None, text or None) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "belongs to no conversation"))
    trie = C.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), most_slots=slots)
    assert found(trie) == brute_force(talks)


def test_a_full_sketch_loses_nothing(spark, monkeypatch):
    monkeypatch.setattr(C, "has", lambda bits, slots: slots >= 0)
    rows = [(c, i, role, text) for c, turns in TALKS.items() for i, (role, text) in enumerate(turns)]
    paths = C.turn_paths(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in TALKS], "conv_id long"))
    assert paths.where("last").count() == len(TALKS)
    assert found(C.prefix_trie(spark.createDataFrame(rows, SCHEMA))) == brute_force(TALKS)


def test_turns_without_number_come_first_and_conversations_may_have_no_turn(spark):
    rows = [(1, 5, "user", "b", 0), (1, None, "user", "a", 0), (2, 1, "user", "a", 0), (4, 0, "user", "x", 0), (4, 0, "user", "x", 0)]
    turns = spark.createDataFrame(rows, SCHEMA + ", depth int").withColumnRenamed("depth", "a")
    ids = spark.createDataFrame([(1,), (3,), (0,), (None,)], "conv_id long")
    want = brute_force({0: [], 1: [("user", "a"), ("user", "b")], 2: [("user", "a")], 3: [], 4: [("user", "x")] * 2})
    assert found(C.prefix_trie(turns, ids)) == want


def test_no_conversation_and_a_very_long_one(spark):
    assert C.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    talks = {1: [("user", str(i)) for i in range(25_000)], 2: [("user", "0"), ("user", "x" * 3_000_000)]}
    rows = [(c, i, role, text) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    out = found(C.prefix_trie(spark.createDataFrame(rows, SCHEMA)))
    assert len(out) == 25_002 and out[1, 0][1:4] == (2, 1, 2) and out[1, 1][:5] == (1, 2, 2, 2, 1) and out[2, 2][:2] == (1, 1)
