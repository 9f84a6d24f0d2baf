"""Removal of passages that occur elsewhere, by suffixes of a sparse cover.

Sorting the suffixes of all positions would move many times the corpus. Two equal passages need only
one pair of suffixes to be found, though, so a cover of the positions is enough. Here the cover is
chosen by content: in each window of 400 bytes, the position whose next 273 bytes hash lowest. Equal
windows then have their cover position at the same place, and only every 65th position is one.

The windows that share a cover position form a run. Suffixes are put into buckets by the bytes at
their cover position, and ranked within a bucket by the whole span of their run. Runs of equal rank
repeat throughout. Where a bucket has several ranks, passages of them may still agree in part: their
windows, one run for each rank, are ranked one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sward.llm.row_filter import with_maybe
from sward.llm.words import mixed
from sward.sources.workdir import stored

#: Bytes of a passage that counts as repeated, and cover candidates in each (a power of 2).
PASSAGE = 400
CANDIDATES = 128
GRAM = PASSAGE - CANDIDATES + 1
#: Windows of a text that are held at once.
WINDOWS_AT_ONCE = 1 << 16
BASE = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
POWERS, INVERSES = (
    np.cumprod(np.full(WINDOWS_AT_ONCE + PASSAGE + 1, b, np.uint64)) for b in (BASE, pow(BASE, -1, 1 << 64))
)


class Hashes:
    """Hashes of any part of some bytes, from running totals."""

    def __init__(self, data: np.ndarray):
        self.totals = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(LETTERS[data] * POWERS[: len(data)], out=self.totals[1:])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all parts of one length, in order."""
        n = len(self.totals) - length
        return mixed((self.totals[length:] - self.totals[:n]) * INVERSES[:n])

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.totals[ends] - self.totals[starts]) * INVERSES[starts])


def pieces(data: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """A text in pieces that overlap so that each window lies in one: first byte and bytes."""
    array = np.frombuffer(data, np.uint8)
    for at in range(0, len(data) - PASSAGE + 1, WINDOWS_AT_ONCE):
        yield at, array[at : at + WINDOWS_AT_ONCE + PASSAGE - 1]


def cover_runs(data: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one cover position: first window, windows, bucket and rank."""
    for at, piece in pieces(data):
        hashes = Hashes(piece)
        least = hashes.every(GRAM)
        place = np.arange(len(least), dtype=np.int32)
        reach = 1
        while reach < CANDIDATES:
            later = least[reach:] < least[:-reach]  # the first of equals stays
            least = np.where(later, least[reach:], least[:-reach])
            place = np.where(later, place[reach:], place[:-reach])
            reach *= 2
        starts = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1])
        counts = np.diff(np.append(starts, len(place)))
        yield starts + at, counts, least[starts], hashes.parts(starts, starts + counts + PASSAGE - 1)


def find_runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["first", "n", "bucket", "rank"]
    for frame in frames:
        found = [(i, *run) for i, text in zip(frame["row"], frame["text"], strict=True) for run in cover_runs(text.encode())]
        if found:
            out = pd.DataFrame({c: np.concatenate([f[k + 1] for f in found]) for k, c in enumerate(names)})
            out["bucket"], out["rank"] = (out[c].to_numpy().view(np.int64) for c in ("bucket", "rank"))
            out.insert(0, "row", np.repeat([f[0] for f in found], [len(f[1]) for f in found]))
            yield out


def list_windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of each window in the given runs of each text."""
    for frame in frames:
        for i, text, firsts, counts in zip(*(frame[c] for c in ("row", "text", "firsts", "counts")), strict=True):
            wanted = covered(len(text.encode()), firsts, counts, 1)
            for at, piece in pieces(text.encode()):
                places = np.flatnonzero(wanted[at : at + len(piece) - PASSAGE + 1])
                if len(places):
                    found = Hashes(piece).every(PASSAGE)[places]
                    yield pd.DataFrame({"hash": found.view(np.int64), "row": i, "first": places + at})


def covered(length: int, firsts: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Which of ``length`` bytes lie in the windows of ``width`` bytes of some runs."""
    edges = np.zeros(length + 1, np.int64)
    firsts, counts = np.asarray(firsts, np.int64), np.asarray(counts, np.int64)
    np.add.at(edges, firsts, 1)
    np.add.at(edges, firsts + counts + width - 1, -1)
    return np.cumsum(edges[:-1]) > 0


def repeated(docs: DataFrame) -> DataFrame:
    """Windows of ``docs`` (row, text) that occur elsewhere too, as runs: row, first, n."""
    runs = stored(docs.where(F.octet_length("text") >= PASSAGE).mapInPandas(find_runs, "row long, first int, n int, bucket long, rank long"), "repeated-passages")
    shared = runs.groupBy("bucket").count().where("count > 1").select("bucket")
    runs = stored(runs.join(shared, "bucket"), "repeated-passages")  # most buckets hold one run
    same = ["bucket", "rank", "n"]
    ranks = runs.groupBy(*same).agg(F.count("*").alias("runs"), F.min("row").alias("row"), F.min_by("first", "row").alias("first"))
    whole = runs.join(ranks.where("runs > 1").select(*same), same).select("row", "first", "n")
    mixed_buckets = ranks.groupBy("bucket").count().where("count > 1").select("bucket")
    asked = ranks.join(mixed_buckets, "bucket").groupBy("row").agg(F.collect_list(F.struct("first", "n")).alias("runs"))
    asked = stored(asked, "repeated-passages")
    some = with_maybe(docs, asked, "row").where("maybe").dropDuplicates(["row"])
    asked = some.join(asked, "row").select("row", "text", F.col("runs.first").alias("firsts"), F.col("runs.n").alias("counts"))
    windows = stored(asked.mapInPandas(list_windows, "hash long, row long, first int"), "repeated-passages")
    twice = windows.groupBy("hash").count().where("count > 1").select("hash")
    return whole.union(windows.join(twice, "hash").select("row", "first", F.lit(1).alias("n")))


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each byte that lies in 400 bytes which also start anywhere else, in this text or another.

    Returns ``key``, n_bytes, n_removed, n_spans (unbroken removed parts) and kept (binary, the other
    bytes joined). All passages are judged on the texts as given, so no copy is spared. Null texts
    count as empty. Equal rows are copies of each other.
    """
    plain = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    plain = plain.withColumn("row", F.xxhash64("key", "text"))
    found = repeated(plain.select("row", "text")).groupBy("row").agg(F.collect_list(F.struct("first", "n")).alias("runs"))
    found = stored(found.select("row", F.col("runs.first").alias("firsts"), F.col("runs.n").alias("counts")), "repeated-passages")
    plain = with_maybe(plain, found, "row")
    none = F.lit(None).cast("array<int>")
    joined = plain.where("maybe").join(found, "row", "left").select("key", "text", "firsts", "counts")
    joined = joined.union(plain.where("not maybe").select("key", "text", none, none))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for t, firsts, counts in zip(frame["text"], frame["firsts"], frame["counts"], strict=True):
                data = t.encode()
                if firsts is None:
                    rows.append((len(data), 0, 0, data))
                    continue
                gone = covered(len(data), firsts, counts, PASSAGE)
                spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                rows.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            out.insert(0, "key", frame["key"].to_numpy())
            yield out

    kind = docs.schema[key].dataType.simpleString()
    out = joined.mapInPandas(cut, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("key", key)
