"""Groups of near-duplicate documents by b-bit MinHash.

A text's set holds its distinct five-word shingles. Texts with equal sets are one class, so copies are
compared once. Each class gets 128 minima: bands of four find candidates, and the low four bits of
each, packed into eight numbers, estimate the similarity of candidates by counting equal bits,
corrected for those equal by chance. Candidates that may reach the threshold form neighbourhoods,
within which links are confirmed on the full sets.

No step lists pairs of a group. Each class is first compared with the least of its band, which joins
most of a large group at once. Classes that share a band and are still apart are then compared in blocks
of bounded size, and so are the full sets. A block returns one tie for each member at most, to the
least one it is connected to, so no link is lost that the bands find.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sward.llm.components import components
from sward.llm.row_filter import with_maybe
from sward.llm.words import mixed, shingles, word_hashes
from sward.sources.workdir import stored

#: Least percentage of shared shingles in all shingles of two texts that links them.
PERCENT = 75
#: Bands and minima in each: sets that share 75 % agree in a band with a chance of 1 - 6e-6.
BANDS, BAND_SIZE = 32, 4
MINIMA = BANDS * BAND_SIZE
BITS = 4
#: How far an estimate may lie below the threshold, about five times its standard error.
SLACK = 0.2
#: Members and shingles of a block, whose members are all compared with each other.
MEMBERS, SHINGLES = 1_000, 1 << 20
#: Members of a large neighbourhood that all of its blocks get, about.
HUBS = 16
#: Rows of bands that a task compares, and shingles in one product of matrices.
ROWS, COLUMNS = 50_000, 2_048
SEEDS = np.random.default_rng(20).integers(1, 1 << 63, MINIMA, dtype=np.uint64) | np.uint64(1)
#: Shingles whose hashes are held at once for all minima.
SHINGLES_AT_ONCE = 4_096


def minima(found: np.ndarray) -> np.ndarray:
    """The least hash of a set under each of 128 hash functions."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), SHINGLES_AT_ONCE):
        np.minimum(least, (SEEDS[:, None] * found[at : at + SHINGLES_AT_ONCE]).min(axis=1), out=least)
    return mixed(least)


def packed(least: np.ndarray) -> np.ndarray:
    """The low bits of each minimum, side by side in 64-bit numbers."""
    low = (least & np.uint64((1 << BITS) - 1)).reshape(-1, 64 // BITS)
    return np.bitwise_or.reduce(low << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS)), axis=1)


def sketches(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: id, n_shingles, a 128-bit digest of its set (class_a, class_b), bands and packed bits."""

    def sketched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for words in frame["words"]:
                found = np.unique(shingles(words))
                least = minima(found)
                bands = mixed((least.reshape(BANDS, BAND_SIZE) * SEEDS[:BAND_SIZE]).sum(axis=1, dtype=np.uint64))
                digest = (found.sum(dtype=np.uint64), mixed(found * SEEDS[0]).sum(dtype=np.uint64))
                rows.append((len(found), *np.array(digest, np.uint64).view(np.int64), bands.view(np.int64), packed(least).view(np.int64)))
            out = pd.DataFrame(rows, columns=["n_shingles", "class_a", "class_b", "bands", "bits"])
            out.insert(0, "id", frame["id"].to_numpy())
            yield out

    plain = docs.select(F.col(key).cast("long").alias("id"), word_hashes(F.col(text)).alias("words"))
    return plain.mapInPandas(
        sketched, "id long, n_shingles long, class_a long, class_b long, bands array<long>, bits array<long>"
    )


def estimate(a: str, b: str) -> Column:
    """Similarity of two sketches by their packed bits, corrected for bits that are equal by chance."""
    def unequal(x: Column) -> Column:
        some = x.bitwiseOR(F.shiftright(x, 1)).bitwiseOR(F.shiftright(x, 2)).bitwiseOR(F.shiftright(x, 3))
        return F.bit_count(some.bitwiseAND(F.lit(0x1111111111111111)))

    apart = F.aggregate(F.zip_with(a, b, lambda x, y: unequal(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    chance = 2.0**-BITS
    return (1 - apart / MINIMA - chance) / (1 - chance)


def alike(bits: np.ndarray) -> np.ndarray:
    """Which pairs of sketches may reach the threshold by their packed bits, as a matrix."""
    most = (1 - PERCENT / 100 + SLACK) * (1 - 2.0**-BITS) * MINIMA
    apart = np.zeros((len(bits), len(bits)), np.uint8)
    for column in bits.T:
        x = column[:, None] ^ column
        x |= x >> np.uint64(1)
        x |= x >> np.uint64(2)
        apart += np.bitwise_count(x & np.uint64(0x1111111111111111))
    return apart <= most


def similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of whole sets reach the threshold, as a matrix.

    Shared shingles are counted for all pairs at once, by products of 0/1 matrices of members and the
    shingles that more than one of them has.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(counts > 1) - 1
    common = counts[place] > 1
    member, place = np.repeat(np.arange(len(sets)), sizes)[common], number[place[common]]
    order = np.argsort(place, kind="stable")
    member, place = member[order], place[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(number[-1]) + 1 if len(number) else 0, COLUMNS):
        low, high = np.searchsorted(place, [at, at + COLUMNS])
        held = np.zeros((len(sets), int(place[high - 1]) + 1 - at), np.float32)
        held[member[low:high], place[low:high] - at] = 1
        shared += held @ held.T
    shared = shared.astype(np.int64)
    return 100 * shared >= PERCENT * (sizes[:, None] + sizes - shared)


def tied(ids: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tie each of some ascending ids to the least one that a matrix of links connects it to."""
    first = np.arange(len(ids), dtype=np.int32)
    while True:
        least = np.minimum(first, np.where(links, first, np.int32(len(ids))).min(axis=1))
        least = least[least]
        if (least == first).all():
            moved = first != np.arange(len(ids))
            return ids[first[moved]], ids[moved]
        first = least


def ties(frame: pd.DataFrame, by: str, links: Callable[[pd.DataFrame], np.ndarray]) -> pd.DataFrame:
    """The ties (a, b) within each group of a frame; repeated ids count once."""
    frame = frame.sort_values([by, "id"], kind="stable").drop_duplicates([by, "id"])
    starts = np.flatnonzero(np.diff(frame[by].to_numpy(), prepend=frame[by].iloc[0] - 1))
    ids, found = frame["id"].to_numpy(), []
    for start, end in zip(starts, [*starts[1:], len(frame)], strict=True):
        if end - start > 1:
            found.append(tied(ids[start:end], links(frame.iloc[start:end])))
    a, b = (np.concatenate([f[k] for f in found] or [ids[:0]]) for k in (0, 1))
    return pd.DataFrame({"a": a, "b": b})


def cells(own: Column, count: Column) -> Column:
    """Pairs of blocks, one of which is ``own``: rows of any two of ``count`` blocks meet in one of them."""
    return F.transform(F.sequence(F.lit(0), count - 1), lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))


def tied_by_bits(shared: DataFrame, known: DataFrame, bits: DataFrame) -> DataFrame:
    """Ties by packed bits between classes that share a band (value, id) but not yet a neighbourhood."""
    labelled = shared.where("n > 2").select("value", "id").join(known.toDF("id", "hood"), "id", "left")
    labelled = labelled.withColumn("hood", F.coalesce("hood", "id"))
    split = labelled.groupBy("value").agg(F.count("*").alias("n"), F.min("hood").alias("low"), F.max("hood").alias("high"))
    split = split.where("low < high").select("value", F.ceil(F.col("n") / MEMBERS).cast("int").alias("blocks"))
    rows = labelled.select("value", "id").join(split, "value").join(bits, "id")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    rows = rows.select("id", "bits", "value", F.explode(cells(own, F.col("blocks"))).alias("cell"))
    rows = stored(rows.select("id", "bits", F.xxhash64("value", "cell").alias("cell")), "near-duplicates")
    tasks = rows.count() // ROWS + 1

    def compared(frame: pd.DataFrame) -> pd.DataFrame:
        return ties(frame, "cell", lambda some: alike(np.stack(some["bits"].to_numpy()).view(np.uint64)))

    by_task = rows.withColumn("task", F.pmod("cell", F.lit(tasks))).groupBy("task")
    return by_task.applyInPandas(compared, "a long, b long").distinct()


def tied_by_sets(docs: DataFrame, places: DataFrame, key: str, text: str) -> DataFrame:
    """Ties by whole sets between the texts of one neighbourhood (id, hood) that meet in a task (task, cell)."""

    def compared(frame: pd.DataFrame) -> pd.DataFrame:
        return ties(frame, "hood", lambda some: similar([np.unique(shingles(words)) for words in some["words"]]))

    places = stored(places, "near-duplicates")
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    texts = with_maybe(texts, places, "id").where("maybe").join(places, "id")  # most texts have no neighbour and stay where they are
    words = texts.repartition("task", "cell").select("id", "hood", "task", "cell", word_hashes(F.col("text")).alias("words"))
    return stored(words.groupBy("task", "cell").applyInPandas(compared, "a long, b long"), "near-duplicates")


def blocks_for(size: Column, members: Column) -> Column:
    """Blocks that hold a bounded number of shingles and members each."""
    return F.ceil(F.greatest(size / SHINGLES, members / MEMBERS, F.lit(1))).cast("int")


def confirmed(docs: DataFrame, hoods: DataFrame, key: str, text: str) -> DataFrame:
    """Components (node, component) of the texts in each neighbourhood (id, hood, n_shingles) by their whole sets.

    Small neighbourhoods share tasks. A large one is cut into blocks, each of which also gets the same
    few members, so that groups of copies join across blocks. Only what then lies outside of the
    largest component is compared with all blocks.
    """
    sizes = hoods.groupBy("hood").agg(F.sum("n_shingles").alias("size"), F.count("*").alias("members"))
    hoods = stored(hoods.join(sizes.withColumn("blocks", blocks_for(F.col("size"), F.col("members"))), "hood"), "near-duplicates")
    tasks = (hoods.agg(F.sum("n_shingles")).first()[0] or 0) // SHINGLES + 1
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    everywhere = F.pmod(F.xxhash64("id", F.lit(1)), F.ceil(F.col("members") / HUBS)) == 0
    small = hoods.where("blocks = 1").select("id", "hood", F.pmod(F.xxhash64("hood"), F.lit(tasks)).alias("task"), F.lit(-1).alias("cell"))
    large = hoods.where("blocks > 1")
    within = F.when(everywhere, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    places = small.union(large.select("id", "hood", F.col("hood").alias("task"), F.explode(within).alias("cell")))
    known = components(tied_by_sets(docs, places, key, text))

    large = large.join(known.toDF("id", "component"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = large.groupBy("hood", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    most = parts.groupBy("hood").agg(
        F.max_by("component", "n").alias("largest"), (F.sum("n") - F.max("n")).alias("others"),
        (F.sum("size") - F.max_by("size", "n")).alias("size"),
    ).where("others > 0").select("hood", "largest", blocks_for(F.col("size"), F.col("others")).alias("chunks"))
    rest = large.join(most, "hood")
    chunk = F.pmod(F.xxhash64("id", F.lit(2)), F.col("chunks")).cast("int")
    numbers = [F.sequence(F.lit(0), F.col(c) - 1) for c in ("blocks", "chunks")]
    in_block = F.transform(numbers[1], lambda c: own * F.col("chunks") + c)
    in_chunk = F.transform(numbers[0], lambda b: b * F.col("chunks") + chunk)
    cell = F.when(F.col("component") == F.col("largest"), in_block).otherwise(F.array_union(in_block, in_chunk))
    if most.isEmpty():
        return known
    rest = rest.select("id", "hood", F.col("hood").alias("task"), F.explode(cell).alias("cell"))
    return components(known.toDF("b", "a").select("a", "b").union(tied_by_sets(docs, rest, key, text)))


def group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group near-duplicate texts. Returns ``key``, n_shingles, component_id and kept.

    component_id is the least id that a text is linked to, directly or through others; that one is
    kept. Texts without words, null ones too, are linked with nothing. Repeated rows are copies.
    """
    rows = stored(sketches(docs, key, text), "near-duplicates")
    same = ["class_a", "class_b", "n_shingles"]
    classes = rows.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("class"))
    reps = rows.join(classes.select(F.col("class").alias("id"), *same), ["id", *same]).dropDuplicates(["id"])
    reps = stored(reps.select("id", "n_shingles", "bands", "bits"), "near-duplicates")
    banded, bits = reps.select("id", F.explode("bands").alias("value")), reps.select("id", "bits")
    least = banded.groupBy("value").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1")
    shared = stored(banded.join(least, "value"), "near-duplicates")
    pairs = shared.where("a < id").select("a", F.col("id").alias("b")).distinct()
    near = pairs.join(bits.toDF("a", "bits_a"), "a").join(bits.toDF("b", "bits_b"), "b")
    near = near.where(estimate("bits_a", "bits_b") >= PERCENT / 100 - SLACK).select("a", "b")
    hoods = components(near)
    hoods = components(hoods.toDF("b", "a").select("a", "b").union(tied_by_bits(shared, hoods, bits)))
    known = confirmed(docs, hoods.toDF("id", "hood").join(reps.select("id", "n_shingles"), "id"), key, text)
    labels = classes.join(known.select(F.col("node").alias("class"), "component"), "class", "left")
    labels = labels.select(*same, F.coalesce("component", "class").alias("component"))
    found = rows.select("id", *same).join(labels, same, "left")
    component = F.coalesce("component", "id")
    return found.select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept")
    )
