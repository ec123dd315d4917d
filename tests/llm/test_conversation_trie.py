"""The prefix trie against a plain count over every opening of small made-up conversations."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from starloom.llm import conversation_trie


def plain_trie(conversations):
    """{conv_id: [(role, text), ...]} to the rows of the trie."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        ends[tuple(turns)].append(conv)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    rows = []
    for node, convs in members.items():
        inside = [x for x in members if x[:len(node)] == node]
        childless = [x for x in inside if not any(len(y) == len(x) + 1 and y[:-1] == x for y in inside)]
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(x) == len(node) + 1 for x in inside), len(childless),
                     sum((len(members[x]) - 1) * len(x[-1][1]) for x in inside if x),
                     hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(rows, key=repr)


def with_openings(conversations):
    out = {}
    for conv, turns in conversations.items():
        h = zlib.crc32(str(conv).encode()) % 6
        out[conv] = conversations.get(conv - conv % 100, [])[:h] + turns[h:]
    return out


@pytest.fixture()
def made_up():
    """Made-up turns: few distinct ones, so that openings recur; one long conversation and a large group of copies."""
    rng = random.Random(3)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "hi", "naïve ☃", "what is it", "x" * 50]))
    found = {conv: [turn() for _ in range(rng.randint(1, 7))] for conv in rng.sample(range(1000), 150)}
    copied = [turn() for _ in range(4)]
    return found | {5000 + i: copied for i in range(60)} | {7001: [turn() for _ in range(120)]}


def as_rows(conversations, rng=random.Random(4)):
    rows = [(c, i if i else None, role or None, text or None, "kept out") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    return rows


_SCHEMA = "conv_id long, turn int, role string, text string, depth string"


@pytest.mark.parametrize("chunk", [1, 40, 1 << 20])
def test_the_trie_equals_a_plain_count_whatever_the_chunks(spark, made_up, chunk):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        turns = conversation_trie.turn_lists(spark.createDataFrame(as_rows(made_up), _SCHEMA))
        found = conversation_trie.prefix_trie(turns, chunk).collect()
        shared = conversation_trie.prefix_trie(conversation_trie.with_shared_openings(turns), chunk).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found), key=repr) == plain_trie(made_up)
    assert sorted(map(tuple, shared), key=repr) == plain_trie(with_openings(made_up))


def test_no_conversation_gives_no_opening(spark):
    rows = spark.createDataFrame([(None, 1, "user", "made up", "")], _SCHEMA)
    assert conversation_trie.prefix_trie(conversation_trie.turn_lists(rows)).count() == 0
