"""The trie of conversations against one built turn by turn, on turns made up for the test."""

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np

from marquee.llm.prefix_trie import end_digests, number_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, name int"


def plain_trie(rows, ids):
    turns = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    sequences = {conv: tuple(t[2:] for t in sorted(found)) for conv, found in turns.items()}
    members = defaultdict(list)
    for conv, found in sorted(sequences.items()):
        for depth in range(len(found) + 1):
            members[found[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].split()) if node else 0
    nodes = {(convs[0], len(n), members[n[:-1]][0] if n else None, len(convs), children[n], leaves[n], saved[n])
             for n, convs in members.items()}
    ends = {(convs[0], len(n)): [c for c in convs if len(sequences[c]) == len(n)] for n, convs in members.items()}
    return nodes, {node: convs for node, convs in ends.items() if convs}


def check(spark, rows, ids=()):
    turns = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(3)
    trie = prefix_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None)
    nodes, ends = plain_trie(rows, ids)
    got = [tuple(r) for r in trie.nodes.collect()]
    assert len(got) == len(nodes) and set(got) == nodes
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in end_digests(trie.ends).collect()}
    assert digests == {node: sha256(",".join(map(str, convs)).encode()).hexdigest() for node, convs in ends.items()}


def test_trie_equals_one_built_turn_by_turn(spark):
    draw = np.random.default_rng(2)
    rows = [(conv, turn, "user", str(draw.choice(["a b", "c", "", "a"]))) for conv in range(60) for turn in range(draw.integers(1, 9))]
    rows += [(conv, turn, "user", "same again") for conv in range(100, 140) for turn in range(3)]
    # A long conversation, null and repeated turns, equal turn numbers, role and text that run together, no id.
    rows += [(70, turn, "user", "a") for turn in range(37)]
    rows += [(71, None, None, None), (71, None, None, None), (71, 4, "x", "b"), (71, 4, "x", "a"), (72, 0, "use", "ra b"), (None, 0, "user", "a")]
    check(spark, rows, [0, 500, 501])


def test_many_members_end_at_one_node(spark):
    check(spark, [(conv, 0, "user", "hello") for conv in range(2500)])


def test_empty_tables(spark):
    check(spark, [])
    check(spark, [], [5, 7])


def test_turns_are_numbered_across_partitions(spark):
    turns = spark.range(5000).selectExpr("id % 2 as conv_id", "5000 - id as turn", "'r' as role", "cast(id as string) as text")
    got = number_turns(turns, "turn").collect()
    assert sorted((r.conv_id, r.nth) for r in got) == [(c, n) for c in (0, 1) for n in range(1, 2501)]
    assert all(r.nth == (r.turn + 1) // 2 for r in got)
