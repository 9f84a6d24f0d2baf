"""Word use of sources against a plain count with whole numbers, and the perfect hash behind it."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from sward.llm.perfect_hash import PerfectHash
from sward.llm.source_divergence import Bounds, divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "lang string, source string, text string, rank string"


def plain_divergence(docs: list[tuple], least: int, top: int) -> set[tuple]:
    uses, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text, _ in docs:
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    out = set()
    for lang in holders:
        kept = [w for w, n in holders[lang].items() if n >= least]
        own = {s: c for (x, s), c in uses.items() if x == lang}

        def shares(c):
            total = sum(c[w] for w in kept)
            return {w: 1 + 10**9 * (c[w] + 5) // (total + 5 * len(kept)) for w in kept}

        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum(abs(p[s][w] - p[o][w]) for w in kept), o.encode()) for o in own if o != s]
            terms = [(q[w] - p[s][w], w.encode()) for w in kept if own[s][w] and p[s][w] > q[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, i.decode(), -v, r) for r, (v, i) in enumerate(found, 1)}
    return out


@pytest.fixture
def docs():
    pick = random.Random(2)
    words = ["stone", "River", "été", "漢字", "x", "mill", "corn", "a-b", "ÉTÉ"]
    rows = [(pick.choice(["en", "fr", None]), pick.choice(["a", "b", "ü", None, "c"]),
             " ".join(pick.choices(words, weights=range(1, 10), k=pick.randrange(12))), "clash") for _ in range(300)]
    return [*rows, ("en", "a", None, None), ("xx", "only", "rare words", None), ("xx", "other", "", None), *[("en", "b", "stone stone", None)] * 40]


# The second bounds make several shards, passes, flushes, blocks and tiles of the same few words.
@pytest.mark.parametrize("bounds", [Bounds(), Bounds(4, 3, 4, 5, 2, 2)], ids=["usual", "small"])
def test_equals_plain_count(spark, docs, bounds):
    got = [tuple(r) for r in divergence(spark.createDataFrame(docs, DOCS), 20, 3, bounds).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_divergence(docs, 20, 3)


def test_empty_table(spark):
    assert divergence(spark.createDataFrame([], DOCS)).count() == 0


def test_perfect_hash_knows_its_keys_only():
    keys = [f"key {i}".encode() for i in range(5000)]
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(5000)) and [table.keys()[s] for s in table.slots(keys)] == keys
    assert set(table.slots([b"", b"key", b"key 5000"])) == {-1} and list(PerfectHash([]).slots([b"x"])) == [-1]
