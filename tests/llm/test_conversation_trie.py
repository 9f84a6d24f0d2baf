"""The prefix trie against a plain walk over all prefixes, and list ranking against a running sum."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from sward.llm.conversation_trie import prefix_trie
from sward.llm.list_ranking import list_ranks

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def saving(path):
        return (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0

    out = set()
    for path, convs in members.items():
        below, leaves, saved = [path], 0, 0
        while below:
            top = below.pop()
            below += children[top]
            leaves += not children[top]
            saved += saving(top)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(path))))
        out.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children[path]), leaves,
                 saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_trie_equals_plain_walk(spark):
    # Made-up chat turns: few texts, so that many conversations share openings or are equal.
    pick = random.Random(3)
    conversations = {c: [(pick.choice(["user", ""]), pick.choice(["hé", "", "yes", "no"])) for _ in range(pick.choice([0, 1, 2, 3, 9]))]
                     for c in range(-5, 300)}
    conversations[7] = conversations[250] = [("user", "again")] * 40
    rows = [(c, i if i else None, r or None, t or None, "clash") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    pick.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == plain_trie(conversations)


def test_repeated_turns_and_empty_table(spark):
    rows = [(1, 0, "user", "hi", None)] * 2 + [(None, 0, "user", "lost", None)]
    got = {(r.depth, r.n_convs, r.n_leaves) for r in prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {(0, 1, 1), (1, 1, 1), (2, 1, 1)}
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


@pytest.mark.parametrize("per_task", [7, 1000])
def test_list_ranks_equal_running_sum(spark, per_task):
    order = random.Random(5).sample(range(10**6), 300)
    links = [(a, b, a % 10, 1) for a, b in zip(order, [*order[1:], None], strict=True)]
    want, total = {}, 0
    for place, (a, _, w, _) in enumerate(links):
        want[a] = (total, place)
        total += w
    random.Random(6).shuffle(links)
    ranks = list_ranks(spark.createDataFrame(links, "id long, next long, w long, one long"), ["w", "one"], per_task)
    assert {r.id: (r.w, r.one) for r in ranks.collect()} == want
