"""The prefix trie against counting by hand, with short blocks and a small message memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from bascule.llm.prefix_trie import MessageQueue, hashed_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node_a string, depth string, block string"


def made_up_turns():
    """Made-up chat turns: shared openings, copies, a long conversation, null fields, repeated rows."""
    rng = random.Random(4)
    rows = []
    for c in range(60):
        for t in range(rng.randint(1, 7)):
            rows.append((c, None if t == 0 and c % 7 == 0 else t, None if c % 11 == 0 else "user", rng.choice(["hi", "", None, "yes"])))
    for c in (70, 71, 72):
        rows += [(c, t, "user", f"turn {t % 5}") for t in range(40 + c % 2)]
    return [*rows, *rows[:1], (None, 1, "user", "nobody")]


def nodes_by_hand(rows, turnless=()):
    talks = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            talks[c].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in talks.items()} | {c: () for c in turnless}
    members = defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    found = set()
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in inside if talks[c] == node)))
        found.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children), leaves,
                   saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("block, memory", [(256, 1000), (4, 3)])
def test_trie_equals_counting_by_hand(spark, block, memory):
    rows = made_up_turns()
    turns = hashed_turns(spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA))
    more = spark.createDataFrame([(500,), (501,), (None,)], "conv_id long")
    got = [tuple(r) for r in prefix_trie(turns, more, block, memory).collect()]
    want = nodes_by_hand(rows, (500, 501))
    assert len(got) == len(want) and set(got) == want


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(hashed_turns(spark.createDataFrame([], SCHEMA))).collect() == []


def test_queue_returns_messages_in_order_after_spilling():
    rng = random.Random(5)
    queue, kept, out = MessageQueue(10), [], []
    for _ in range(3000):
        if kept and rng.random() < 0.4:
            assert queue.head() == min(kept)
            out.append(queue.pop())
            kept.remove(out[-1])
        else:
            kept.append((rng.randint(0, 50), rng.randint(0, 9)))
            queue.push(kept[-1])
    assert queue.spills > 50
    assert [queue.pop() for _ in range(len(kept))] == sorted(kept) and queue.head() is None
