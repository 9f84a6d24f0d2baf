"""Passages of benchmark items in documents.

Windows of about an item's length slide over each document and get a SimHash of their word pairs.
The windows of an item start at each offset within a step, so one of them aligns with a window of
any document that holds it. Long items have such windows all along, as a copy can differ in any part. Fingerprints are compared by four blocks of 16 bits: two that differ in at
most 11 bits differ in at most 2 bits of some block, and an index of each block lists all items
within that. What remains is verified by the weighted similarity of five-word shingles.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sward.llm.words import FACTORS, LETTERS_APART, mixed, shingles, word_hashes

SIMILARITY = 0.75
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 4, 16, 2
#: Bits in which fingerprints may differ: with one more, each block could differ in 3.
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
#: Items, and words of them, that are indexed and broadcast at once; more are searched in several passes.
ITEMS_AT_ONCE, ITEM_WORDS_AT_ONCE = 1_000, 100_000
#: Words of which the bit counts are held at once.
WORDS_AT_ONCE = 1 << 16
EIGHT_ONES, HIGH_BITS = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
#: Most words in a window; longer items are found by several windows.
LONGEST_WINDOW = 120
FLIPS = np.array([sum(1 << b for b in bits) for n in range(BLOCK_RADIUS + 1) for bits in combinations(range(BLOCK_BITS), n)], np.uint64)


def bit_totals(words: np.ndarray) -> np.ndarray:
    """Running totals, for each of 64 bits, of the word pairs' hashes that have it.

    Eight counters of eight bits share a number. Totals overflow into each other, but the difference
    of two is the exact count of a window of up to 127 pairs.
    """
    pairs = mixed(words[:-1] * FACTORS[0] + words[1:] * FACTORS[1])
    totals = np.zeros((8, len(words)), np.uint64)
    for i in range(8):
        np.cumsum((pairs >> np.uint64(i)) & EIGHT_ONES, out=totals[i, 1:])
    return totals


def simhash(totals: np.ndarray, first: int, end: int, step: int, size: int) -> np.ndarray:
    """Fingerprints of the windows of ``size`` words that begin at first, first + step, ... below end."""
    least = EIGHT_ONES * np.uint64(128 - size // 2)  # lifts a count of at least half to the highest bit
    prints = np.zeros(len(range(first, end, step)), np.uint64)
    for i in range(8):
        counts = totals[i, first + size - 1 : end + size - 1 : step] - totals[i, first:end:step]
        prints |= ((counts + least) & HIGH_BITS) >> np.uint64(i)
    return prints


def window_of(length: int) -> tuple[int, int]:
    """Window size and step for items of ``length`` words: size + step - 1 is at most the length."""
    size = 2
    while (longer := max(size + 1, size * 5 // 4)) + max(1, longer // 8) - 1 <= length and longer <= LONGEST_WINDOW:
        size = longer
    return size, max(1, size // 8)


def groups_of(length: int, size: int, step: int) -> list[int]:
    """Where the groups of ``step`` successive windows begin in an item: one after another up to its end."""
    last = max(0, length - size - step + 1)
    return [*range(0, last, size), last] if last >= step else [0]


class Index:
    """Fingerprints of the items that share a window size, found by any block of their bits."""

    def __init__(self, size: int, step: int, items: list[tuple[int, np.ndarray]]):
        self.size, self.step = size, step
        prints, owners, offsets = [], [], []
        for i, words in items:
            totals = bit_totals(words)
            for first in groups_of(len(words), size, step):
                starts = range(first, min(first + step, len(words) - size + 1))
                prints.append(simhash(totals, first, starts.stop, 1, size))
                owners += [i] * len(starts)
                offsets += starts
        self.prints, self.owners, self.offsets = np.concatenate(prints), np.array(owners), np.array(offsets)
        self.tables = []
        for b in range(BLOCKS):
            near = (self.block(self.prints, b)[:, None] ^ FLIPS).ravel().astype(np.int64)
            order = np.argsort(near, kind="stable")
            ends = np.cumsum(np.bincount(near, minlength=1 << BLOCK_BITS))
            self.tables.append((np.concatenate([[0], ends]), order // len(FLIPS)))

    @staticmethod
    def block(prints: np.ndarray, b: int) -> np.ndarray:
        return (prints >> np.uint64(b * BLOCK_BITS)) & np.uint64((1 << BLOCK_BITS) - 1)

    def search(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (window, indexed fingerprint) within the radius."""
        windows, found = [], []
        for b, (ends, order) in enumerate(self.tables):
            value = self.block(prints, b).astype(np.int64)
            first, n = ends[value], ends[value + 1] - ends[value]
            window = np.repeat(np.arange(len(prints)), n)
            at = np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
            near = np.bitwise_count(prints[window] ^ self.prints[order[at]]) <= RADIUS
            windows.append(window[near])
            found.append(order[at[near]])
        return np.concatenate(windows), np.concatenate(found)


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared shingles out of all, each weighted by how often it occurs."""
    return sum((a & b).values()) / max(1, sum((a | b).values()))


class Benchmark:
    """Items as word hashes, indexed for search. Items of one word are found by that word alone."""

    def __init__(self, ids: list, words: list[np.ndarray]):
        self.ids, self.words = ids, words
        self._indexes: list[Index] | None = None

    def __getstate__(self):
        return {"ids": self.ids, "words": self.words, "_indexes": None}

    def _indexed(self) -> list[Index]:
        if self._indexes is None:
            self.shingles = [Counter(shingles(w).tolist()) for w in self.words]
            groups: dict[tuple[int, int], list] = {}
            for i, words in enumerate(self.words):
                if len(words) > 1:
                    groups.setdefault(window_of(len(words)), []).append((i, words))
            self._indexes = [Index(*sizes, items) for sizes, items in sorted(groups.items())]
        return self._indexes

    def search(self, docs: list[np.ndarray]) -> list[dict[int, tuple[float, int]]]:
        """For each document, the items it holds: their best similarity and the word where it starts."""
        found: list[dict[int, tuple[float, int]]] = [{} for _ in docs]
        indexes = self._indexed()
        ends = np.cumsum([len(d) for d in docs])
        if not indexes or not len(ends) or not ends[-1]:
            return found
        words = np.concatenate(docs).astype(np.int64, copy=False).view(np.uint64)
        longest = max(index.size for index in indexes)
        tried: set[tuple[int, int]] = set()
        for at in range(0, len(words), WORDS_AT_ONCE):
            part = words[at : at + WORDS_AT_ONCE + longest]
            totals = bit_totals(part)
            for index in indexes:
                begin, end = -at % index.step, min(WORDS_AT_ONCE, len(part) - index.size + 1)
                starts = np.arange(begin, end, index.step)
                if not len(starts):
                    continue
                of = np.searchsorted(ends, starts + at, side="right")
                whole = starts + at + index.size <= ends[np.minimum(of, len(ends) - 1)]
                starts, of = starts[whole], of[whole]
                windows, near = index.search(simhash(totals, begin, end, index.step, index.size)[whole])
                for doc, start, item in set(zip(of[windows].tolist(), (starts[windows] + at - index.offsets[near]).tolist(), index.owners[near].tolist(), strict=True)):
                    if (start, item) not in tried:
                        tried.add((start, item))
                        self._verify(found[doc], words, int(ends[doc]) - len(docs[doc]), int(ends[doc]), start, item)
        return found

    def _verify(self, found: dict, words: np.ndarray, first: int, end: int, start: int, item: int) -> None:
        begin = max(first, start)
        window = words[begin : min(end, start + len(self.words[item]))]
        similarity = weighted_similarity(Counter(shingles(window).tolist()), self.shingles[item])
        if similarity >= SIMILARITY and similarity > found.get(item, (0.0, 0))[0]:
            found[item] = (similarity, begin - first)


def with_matches(docs: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Add ``matches`` to each row: an array of (item, similarity, start_word), empty if it holds none.

    Null and empty texts and items match nothing. Equal items are each listed.
    """
    items = benchmark.select(F.col(item).alias("id"), word_hashes(F.lower("text"), LETTERS_APART).alias("words")).where(F.size("words") > 1)
    n, size = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("words")), F.lit(0))).first()
    passes = max(1, ceil(n / ITEMS_AT_ONCE), ceil(size / ITEM_WORDS_AT_ONCE))
    kind = benchmark.schema[item].dataType.simpleString()
    arrays = []
    for n in range(passes):
        block = items.where(F.pmod(F.xxhash64("id", "words"), F.lit(passes)) == n).orderBy("id").collect()
        known = Benchmark([r["id"] for r in block], [np.array(r["words"], np.int64).view(np.uint64) for r in block])
        arrays.append(searcher(docs, known, kind)(word_hashes(F.lower(text), LETTERS_APART)))
    found = [F.arrays_zip(*(a[c].alias(c) for c in ("item", "similarity", "start_word"))) for a in arrays]
    return docs.withColumn("matches", F.concat(*found))


def searcher(docs: DataFrame, known: Benchmark, kind: str):
    """A function of word hashes that finds the items of ``known``, as three arrays side by side."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    @F.pandas_udf(f"item array<{kind}>, similarity array<double>, start_word array<int>")
    def search(words: pd.Series) -> pd.DataFrame:
        bench = shared.value
        rows = [sorted(found.items()) for found in bench.search(list(words))]
        return pd.DataFrame({
            "item": [[bench.ids[i] for i, _ in row] for row in rows],
            "similarity": [[s for _, (s, _) in row] for row in rows],
            "start_word": [[w for _, (_, w) in row] for row in rows],
        })

    return search


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row for each document and benchmark item that it holds."""
    found = with_matches(docs.select(key, "text"), benchmark).select(key, F.explode("matches").alias("match"))
    return found.select(key, F.col("match.item").alias("item_id"), "match.similarity", "match.start_word")


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, as they were."""
    named = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    text = f"c{docs.columns.index('text')}"
    kept = with_matches(named, benchmark, text=text).where(F.size("matches") == 0).drop("matches")
    return kept.toDF(*docs.columns)
