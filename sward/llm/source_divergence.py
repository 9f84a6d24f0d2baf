"""How far the sources of each language differ in their use of common words, counted exactly.

A first pass over the texts finds the words that enough documents of a language hold. They are laid out
in minimal perfect hashes, which are broadcast in shards. The second pass counts each source's words in
dense arrays, one slot for each kept word, so that only sums of slots are shuffled.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sward.llm.perfect_hash import PerfectHash
from sward.sources.workdir import stored


@dataclass(frozen=True)
class Bounds:
    """What tasks hold at once. None of these changes a result."""

    #: Distinct words of a language before their document counts are passed on.
    held_words: int = 100_000
    #: Words in one perfect hash, and words whose hashes are broadcast together, about 25 bytes each. A
    #: larger vocabulary takes another pass over the texts.
    shard_words: int = 100_000
    broadcast_words: int = 4_000_000
    #: Slots that a task counts in before it passes the sums on.
    held_slots: int = 8_000_000
    #: Words and sources that are compared in one step.
    block: int = 1024
    tile: int = 256


#: Bytes of words as they are counted: A-Z in lower case; all else but a-z and non-ASCII letters parts words.
WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


def _document_counts(held_words: int) -> Callable:
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, Counter] = defaultdict(Counter)
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"], strict=True):
                found = held[lang]
                found.update(set(words(text)))
                if len(found) > held_words:
                    yield pd.DataFrame({"lang": lang, "word": list(found), "n": list(found.values())})
                    found.clear()
        for lang, found in held.items():
            yield pd.DataFrame({"lang": lang, "word": list(found), "n": list(found.values())})

    return counted


def _hashed(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
    built = PerfectHash(frame["word"].tolist())
    return pd.DataFrame({"lang": [key[0]], "shard": [key[1]], "n": [len(built)], "packed": [pickle.dumps(built)]})


def _listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for lang, first, packed in zip(frame["lang"], frame["first"], frame["packed"], strict=True):
            keys = pickle.loads(packed).keys()
            yield pd.DataFrame({"lang": lang, "slot": np.arange(len(keys)) + first, "word": keys})


def kept_words(rows: DataFrame, least_documents: int, bounds: Bounds) -> DataFrame:
    """Per language and shard, the perfect hash of the words in ``least_documents`` or more of its
    documents (``packed``), its number of words ``n`` and its first slot ``first``."""
    counts = rows.select("lang", "text").mapInPandas(_document_counts(bounds.held_words), "lang string, word binary, n long")
    common = stored(counts.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_documents), "common-words")
    shards = common.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / bounds.shard_words).alias("shards"))
    placed = common.join(shards, "lang").select("lang", "word", (F.crc32("word") % F.col("shards")).alias("shard"))
    hashes = placed.groupBy("lang", "shard").applyInPandas(_hashed, "lang string, shard long, n long, packed binary")
    before = Window.partitionBy("lang").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    stored_hashes = stored(hashes, "word-hashes")
    firsts = stored_hashes.select("lang", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return stored(stored_hashes.join(firsts, ["lang", "shard"]), "word-shards")


def _slot_counts(rows: DataFrame, hashes: DataFrame, chosen: list, held_slots: int) -> DataFrame:
    """Counts of the chosen shards' words per language and source."""
    wanted = rows.sparkSession.createDataFrame([(r.lang, r.shard) for r in chosen], "lang string, shard long")
    shards: dict[str, list] = defaultdict(list)
    for r in hashes.join(F.broadcast(wanted), ["lang", "shard"]).select("lang", "shard", "first", "shards", "packed").toLocalIterator():
        shards[r.lang].append((r.shard, r.first, r.shards, bytes(r.packed)))
    shared = rows.sparkSession.sparkContext.broadcast(dict(shards))

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = {lang: [(s, first, n, pickle.loads(p)) for s, first, n, p in own] for lang, own in shared.value.items()}
        dense: dict[tuple, list[np.ndarray]] = {}

        def passed_on() -> Iterator[pd.DataFrame]:
            for (lang, source), arrays in dense.items():
                for (_, first, _, _), array in zip(tables[lang], arrays, strict=True):
                    used = np.flatnonzero(array)
                    yield pd.DataFrame({"lang": lang, "source": source, "slot": used + first, "n": array[used]})
            dense.clear()

        for frame in frames:
            for (lang, source), texts in frame.groupby(["lang", "source"])["text"]:
                if lang not in tables:
                    continue
                found = Counter()
                for text in texts:
                    found.update(words(text))
                keys, times = list(found), np.fromiter(found.values(), np.int64, len(found))
                arrays = dense.setdefault((lang, source), [np.zeros(len(t[3]), np.int64) for t in tables[lang]])
                sums = np.array([crc32(k) for k in keys], np.int64)
                for (shard, _, shards_of_lang, table), array in zip(tables[lang], arrays, strict=True):
                    own = np.flatnonzero(sums % shards_of_lang == shard)
                    slots = table.slots([keys[i] for i in own])
                    array[slots[slots >= 0]] += times[own][slots >= 0]
                if sum(len(a) for held in dense.values() for a in held) > held_slots:
                    yield from passed_on()
        yield from passed_on()

    return rows.mapInPandas(counted, "lang string, source string, slot long, n long")


def source_counts(rows: DataFrame, hashes: DataFrame, bounds: Bounds) -> DataFrame:
    """How often each source of a language uses each kept word: lang, source, slot, n (over 0)."""
    of_lang = Window.partitionBy("lang")
    hashes = hashes.withColumn("shards", F.count(F.lit(1)).over(of_lang))
    turns: list[list] = [[]]
    for r in hashes.select("lang", "shard", "n").orderBy("lang", "shard").toLocalIterator():
        if turns[-1] and sum(x.n for x in turns[-1]) + r.n > bounds.broadcast_words:
            turns.append([])
        turns[-1].append(r)
    counts = None
    for chosen in turns:
        some = _slot_counts(rows, hashes, chosen, bounds.held_slots)
        counts = some if counts is None else counts.unionByName(some)
    return stored(counts.groupBy("lang", "source", "slot").agg(F.sum("n").alias("n")), "source-words")


def _distances(tile: int) -> Callable:
    """Summed differences over one block of words between the sources of two tiles, or within one."""

    def compared(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        lang, _, low, high = key
        each = frame[frame["place"] < 0].sort_values("number")
        numbers, width = each["number"].to_numpy(), int(each["width"].iloc[0])
        shares = np.repeat(each["share"].to_numpy()[:, None], width, axis=1)
        used = frame[frame["place"] >= 0]
        shares[np.searchsorted(numbers, used["number"]), used["place"]] = used["share"]
        out = []
        for i in np.flatnonzero(numbers // tile == low):
            start = i + 1 if low == high else np.searchsorted(numbers, high * tile)
            apart = np.abs(shares[start:] - shares[i]).sum(axis=1)
            out.append(pd.DataFrame({"lang": lang, "a": numbers[i], "b": numbers[start:], "value": apart}))
        return pd.concat(out)

    return compared


def _share(n: str, total: str) -> F.Column:
    """1 + floor(10^9 (n + 5) / (total + 5 kept words)), in whole numbers of any size."""
    return F.expr(f"1 + (CAST({n} + 5 AS DECIMAL(19, 0)) * CAST(1000000000 AS DECIMAL(10, 0))) div CAST({total} + 5 * kept AS DECIMAL(20, 0))")


def _pairs(groups: DataFrame, shares: DataFrame, bounds: Bounds) -> DataFrame:
    block = bounds.block
    tiles = F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)
    blocks = F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("kept") / block) - 1, F.lit(0)))
    width = F.least(F.lit(block), F.col("kept") - F.col("block") * block).alias("width")
    unused = groups.withColumn("block", F.explode(blocks)).select(
        "lang", "number", "tiles", "block", F.lit(-1).cast("long").alias("place"), width, F.when(F.col("kept") > 0, _share("0", "total")).otherwise(0).alias("share")
    )
    used = shares.select(
        "lang", "number", "tiles", F.floor(F.col("slot") / block).alias("block"), (F.col("slot") % block).alias("place"),
        F.lit(0).cast("long").alias("width"), "share",
    )
    own = F.floor(F.col("number") / bounds.tile)
    both = unused.unionByName(used).withColumn("other", F.explode(tiles)).withColumns(
        {"low": F.least(own, "other"), "high": F.greatest(own, "other")}
    )
    found = both.groupBy("lang", "block", "low", "high").applyInPandas(_distances(bounds.tile), "lang string, a long, b long, value long")
    sums = found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("number"), F.col("b").alias("other")), F.struct(F.col("b").alias("number"), F.col("a").alias("other"))))
    names = groups.select("lang", "number", "source")
    return (
        sums.select("lang", "value", ways.alias("way")).select("lang", "value", "way.*").join(names, ["lang", "number"])
        .join(names.select("lang", F.col("number").alias("other"), F.col("source").alias("item")), ["lang", "other"])
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )


def divergence(docs: DataFrame, least_documents: int = 30, top_words: int = 50, bounds: Bounds = Bounds()) -> DataFrame:
    """How sources differ from each other and from their language in the use of its common words.

    ``docs`` has lang, source and text; nulls count as empty and other columns are ignored. Words are runs
    of ASCII letters and non-ASCII characters, A-Z in lower case. A language keeps the words that
    ``least_documents`` of its documents hold. The share of a kept word in a source is
    1 + floor(10^9 (n + 5) / (N + 5 V)): n uses of N, for V kept words.

    Returns lang, source, part, item, value and rank. Part 'pair' has each other source of the language as
    item and the summed differences of all shares as value (0 without kept words). Part 'term' has the
    ``top_words`` words that the source uses and whose share exceeds the language's most, by how much.
    Ranks start at 1, by falling value, ties by item. Empty tables give no rows; repeated rows count again.
    """
    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    hashes = kept_words(rows, least_documents, bounds)
    counts = source_counts(rows, hashes, bounds)
    kept = hashes.groupBy("lang").agg(F.sum("n").alias("kept"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    of_lang = Window.partitionBy("lang")
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left").na.fill(0)
    groups = stored(groups.withColumns({
        "number": F.row_number().over(of_lang.orderBy("source")).cast("long") - 1, "tiles": F.ceil(F.count(F.lit(1)).over(of_lang) / bounds.tile),
        "lang_total": F.sum("total").over(of_lang),
    }), "sources")
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total"))

    spelled = hashes.select("lang", "first", "packed").mapInPandas(_listed, "lang string, slot long, word binary")
    usual = counts.groupBy("lang", "slot").agg(F.sum("n").alias("uses")).join(spelled, ["lang", "slot"])
    more = shares.join(usual, ["lang", "slot"]).withColumn("value", F.col("share") - _share("uses", "lang_total"))
    terms = more.where("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("word").cast("string").alias("item"), "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (_pairs(groups, shares, bounds), terms)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_words))
