"""Document fingerprints: the smallest hashes of a text's shingles.

The ``MINIMA`` smallest of all distinct shingle hashes are a uniform sample of the shingles. Sketches
of parts merge into the sketch of the whole, and two of them estimate how far texts resemble each
other, how much of one lies in the other, and how many shingles there are. Texts with fewer shingles
than that are compared exactly. Everything is made of built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words in a shingle, and hashes in a fingerprint.
SHINGLE_WORDS = 5
MINIMA = 128
#: Documents in each range that is ordered at once, and the most ranges (a power of 2).
RANGE_ROWS = 2_000
MOST_RANGES = 16_384


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), then)[0]


def shingle_hashes(text: Column) -> Column:
    """Distinct hashes of all runs of five words; a shorter text is one shingle, one without words has none."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")

    def runs(hashes: Column) -> Column:
        last = F.size(hashes) - SHINGLE_WORDS
        each = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(hashes, i + j) for j in range(SHINGLE_WORDS))))
        few = F.when(F.size(hashes) == 0, F.array().cast("array<bigint>")).otherwise(F.array(F.xxhash64(hashes)))
        return F.when(last >= 0, each).otherwise(few)

    return F.array_distinct(let(F.transform(words, lambda w: F.xxhash64(w)), runs))


def smallest(hashes: Column, minima: int = MINIMA) -> Column:
    return F.slice(F.sort_array(hashes), 1, minima)


def fingerprint(text: Column, minima: int = MINIMA) -> Column:
    """The sketch of a text, as a sorted array of hashes."""
    return smallest(shingle_hashes(text), minima)


def merge(a: Column, b: Column, minima: int = MINIMA) -> Column:
    """The sketch of two parts together."""
    return smallest(F.array_union(a, b), minima)


def resemblance(a: Column, b: Column, minima: int = MINIMA) -> Column:
    """Estimated shared shingles out of all shingles of both texts; 1 for two texts without any."""
    def share(union: Column) -> Column:
        return F.size(F.array_intersect(F.array_intersect(union, a), b)) / F.size(union)

    both = let(merge(a, b, minima), lambda u: F.when(F.size(u) > 0, share(u)).otherwise(1.0))
    return both.cast("double")


def distinct_shingles(sketch: Column, minima: int = MINIMA) -> Column:
    """Estimated number of distinct shingles; exact below ``minima``."""
    highest = (F.element_at(sketch, -1).cast("double") + float(1 << 63)) / float(1 << 64)
    return F.when(F.size(sketch) < minima, F.size(sketch).cast("double")).otherwise((minima - 1) / highest)


def containment(a: Column, b: Column, minima: int = MINIMA) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; null if ``a`` has none."""
    shared = resemblance(a, b, minima) * distinct_shingles(merge(a, b, minima), minima)
    return F.when(F.size(a) > 0, F.least(F.lit(1.0), shared / distinct_shingles(a, minima)))


def as_text(sketch: Column) -> Column:
    """A sketch as a short string: its hashes in order, eight bytes each, in base64."""
    digits = F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    return F.base64(F.unhex(digits))


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add next_* for ``columns``: their values in the row that follows by falling ``key``.

    After the last row comes the first. Rows are ordered in ranges of keys, each of which also gets
    the first row of the range that follows.
    """
    count = docs.select(key).count()
    ranges = 1
    while ranges < MOST_RANGES and ranges * RANGE_ROWS < count:
        ranges *= 2
    edges = docs.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges)).first()[0] or []
    edges = F.array(*(F.lit(e) for e in edges)) if len(edges) < 2 else F.from_json(F.lit(str(list(edges))), "array<bigint>")
    steps = [ranges >> i for i in range(1, ranges.bit_length())]

    def step(at: Column, by: Column) -> Column:
        return F.when(F.get(edges, at + by - 1) < F.col(key), at + by).otherwise(at)

    found = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step) if steps else F.lit(0)
    ranged = docs.withColumn("range", found)
    # one row for each range
    firsts = ranged.groupBy("range").agg(F.max(key).alias("first"))
    falling = Window.orderBy(F.desc("range"))
    top = F.first("first").over(falling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    follows = firsts.select("range", F.coalesce(F.lead("first").over(falling), top).alias(key))
    guests = docs.join(F.broadcast(follows), key).withColumn("guest", F.lit(True))
    both = ranged.withColumn("guest", F.lit(False)).unionByName(guests)
    order = Window.partitionBy("range").orderBy("guest", F.desc_nulls_last(key), F.xxhash64(*columns))
    nexts = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return both.withColumns(nexts).where(~F.col("guest")).drop("range", "guest")


def compare_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text and an edited copy whose last third comes from the next document.

    Returns ``key``, n_chars, edited_sha256, both fingerprints, near_edited and near_next: how far the
    text resembles its copy and the next document. A null text counts as empty; two empty texts
    resemble each other fully.
    """
    plain = docs.select(F.col(key), F.coalesce(text, F.lit("")).alias("text"))
    rows = with_next(plain.withColumn("sketch", fingerprint(F.col("text"))), key, ["text", "sketch"])
    n, third = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third))
    rows = rows.select(key, n.cast("long").alias("n_chars"), edited.alias("edited"), "sketch", "next_sketch")
    rows = rows.withColumn("edited_sketch", fingerprint(F.col("edited")))
    return rows.select(
        key, "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
