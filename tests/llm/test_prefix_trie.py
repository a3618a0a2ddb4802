import hashlib
import random
from collections import Counter, defaultdict

import numpy as np

from pettyledger.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn long, role string, text string, is_turn boolean, depth string"


def brute_force(conversations):
    """The trie's nodes from every prefix of every conversation (id: turns)."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        ends[turns].append(str(conv))
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children, leaves, saved = Counter(node[:-1] for node in members if node), Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].split()) if node else 0
    return sorted((convs[0], len(node), members[node[:-1]][0] if node else -1, len(convs), children[node], leaves[node],
                   saved[node], hashlib.sha256(",".join(ends[node]).encode()).hexdigest()) for node, convs in members.items())


def found_nodes(spark, rows):
    found = pt.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    return sorted(tuple(-1 if v is None else v for v in r) for r in found)


def test_nodes_equal_those_of_all_prefixes(spark):
    # made-up turns; most conversations begin alike, and many are the same or have no turn
    draw = random.Random(2)
    conversations = {}
    for conv in range(900):
        kind = draw.random()
        turns = [("user", f"hello {draw.randrange(3)}")] * (kind > 0.1) + [
            (draw.choice(["user", "bot"]), f"word{draw.randrange(3)} " * draw.randrange(4)) for _ in range(draw.randrange(6))]
        conversations[conv * 7] = [("user", "same opening words"), ("bot", "and reply")] if kind > 0.6 else turns if kind > 0.05 else []
    rows = [(c, i, *turn, True, "x") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rows += [(c, None, None, None, False, None) for c in conversations]
    draw.shuffle(rows)
    assert found_nodes(spark, rows) == brute_force(conversations)


def test_odd_turns(spark):
    long = "many words " * 50_000
    rows = [(1, None, "user", "first", True, None), (1, 0, None, None, True, None), (2, 5, "user", "first", True, None),
            (2, 9, "", "", True, None), (3, 1, "user", long, True, None), (3, 1, "user", long, True, None),
            (None, 1, "user", "x", True, None), (4, 1, "us", "er", True, None), (5, 1, "user", "", True, None)]
    want = {1: [("user", "first"), ("", "")], 2: [("user", "first"), ("", "")], 3: [("user", long)] * 2, 4: [("us", "er")],
            5: [("user", "")]}
    assert found_nodes(spark, rows) == brute_force(want)
    assert found_nodes(spark, []) == []


def test_slots_are_a_minimal_perfect_hash():
    draw = np.random.default_rng(1)
    distinct = draw.integers(0, 2**63, (5_000, 2)).astype(np.uint64)
    distinct[:50, 0] = 7  # digests that differ only in their second half
    rows = draw.integers(0, len(distinct), 20_000)
    slots, n = pt.digest_slots(distinct[rows])
    assert n == len(np.unique(rows)) == len(set(zip(slots.tolist(), rows.tolist())))
    assert sorted(set(slots.tolist())) == list(range(n))
