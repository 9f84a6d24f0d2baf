"""Groups of near duplicates against a comparison of all pairs, with large groups cut into several blocks."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from sward.llm import near_duplicates


def edited(words: list[str], share: float, r: random.Random) -> list[str]:
    return [w if r.random() > share else f"new{r.randrange(10**9)}" for w in words]


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Made-up groups whose members differ from a lost original in 1, 2 and 3 % of their words."""
    r = random.Random(5)
    out = []
    for share, n in ((0.01, 90), (0.02, 90), (0.03, 90), (0.05, 40)):
        original = [f"w{r.randrange(3000)}" for _ in range(220)]
        out += [" ".join(edited(original, share, r)) for _ in range(n)]
    out += out[:30] + [" ".join(f"w{r.randrange(3000)}" for _ in range(60)) for _ in range(40)]
    r.shuffle(out)
    return dict(enumerate(out))


def sets_of(texts: dict[int, str]) -> dict[int, set]:
    found = {}
    for i, text in texts.items():
        words = text.split()
        found[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)}
    return found


def least_linked(texts: dict[int, str]) -> dict[int, int]:
    sets, top = sets_of(texts), {i: i for i in texts}

    def root(i: int) -> int:
        while top[i] != i:
            i = top[i]
        return i

    for a, b in itertools.combinations(texts, 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            top[high] = low
    return {i: root(i) for i in texts}


@pytest.mark.parametrize(("members", "hubs"), [(1000, 16), (12, 2)])
def test_groups_match_all_pairs_whatever_the_blocks(spark, texts, monkeypatch, members, hubs):
    monkeypatch.setattr(near_duplicates, "MEMBERS", members)
    monkeypatch.setattr(near_duplicates, "HUBS", hubs)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.group(docs).collect()}
    assert found == least_linked(texts)


def test_shared_shingles_are_counted_exactly(monkeypatch):
    monkeypatch.setattr(near_duplicates, "COLUMNS", 7)
    r = np.random.default_rng(3)
    sets = [np.unique(r.choice(60, 50)).astype(np.uint64) for _ in range(40)] + [np.array([99], np.uint64)]
    links = near_duplicates.similar(sets)
    for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2):
        shared = len(np.intersect1d(a, b))
        assert links[i, j] == (100 * shared >= 75 * (len(a) + len(b) - shared))
