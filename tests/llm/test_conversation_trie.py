"""The conversation trie against a simple version that keeps every opening in a dictionary."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from eventlens.llm import queries
from eventlens.llm.conversation_trie import number_turns

TURNS = "conv_id long, turn long, role string, text string"


def _simple(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
        ends[tuple(conversations[c])].append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k in members:
        for depth in range(len(k) + 1):
            leaves[k[:depth]] += not children[k]
            saved[k[:depth]] += (len(members[k]) - 1) * len(k[-1][1].encode()) if k else 0
    return {(members[k][0], len(k)): (members[k[:-1]][0] if k else None, len(members[k]), children[k], leaves[k], saved[k],
                                      hashlib.sha256(",".join(map(str, ends[k])).encode()).hexdigest()) for k in members}


def _found(nodes):
    rows = nodes.collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(found) == len(rows)
    return found


def test_nodes_equal_a_simple_version(spark):
    rng = random.Random(4)
    conversations = {}
    for c in range(300):  # invented turns; every conversation starts like an earlier one, some run over several bands
        start = conversations[rng.randrange(c)] if c else []
        length = rng.choice([0, 1, 3, 8, 16, 17, 40, 300]) if c % 20 == 0 else rng.randrange(6)
        conversations[c] = start[:rng.randint(0, len(start))] + [(rng.choice(["user", "assistant", ""]), rng.choice(["", "é", "ab", "abc"])) for _ in range(length)]
    rows = [(c, turn * 2, role or None, text or None) for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    named = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = _found(queries.conversation_openings(spark.createDataFrame(rows + [(None, 1, "user", "no id")], TURNS), named))
    assert got == _simple(conversations)


def test_long_conversations_are_numbered_in_parts(spark):
    rows = [(7, None, "user", "first")] + [(7, t, "user", f"{t}") for t in range(3000)] + [(8, 1, "user", "x")] * 3
    turns = spark.createDataFrame(rows, TURNS).repartition(7)
    got = sorted((r.conv_id, r.place, r.turn) for r in number_turns(turns).collect())
    assert got == [(7, 1, None)] + [(7, t + 2, t) for t in range(3000)] + [(8, k, 1) for k in (1, 2, 3)]


def test_no_conversations(spark):
    assert queries.conversation_openings(spark.createDataFrame([], TURNS)).count() == 0
