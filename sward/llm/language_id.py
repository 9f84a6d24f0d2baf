"""Language of texts by the nearest centroid of their character n-grams.

Runs of one to three letters are hashed into a vector, weighted by how few sampled texts hold them and
scaled to length 1. Each language is described by several centroids, found by clustering a bounded sample
of its texts, so that kinds of text within a language may differ. A text gets the language of the centroid
with the largest cosine; it is rejected if even that one is farther away than nearly all texts it was made of.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sward.llm.words import mixed
from sward.sources.workdir import stored

#: Distinct texts of a language that its centroids are fitted to, at most.
SAMPLE_TEXTS = 1_500
#: Clusters of a language, and steps of the clustering.
CLUSTERS, STEPS = 4, 12
#: Share of a language's texts that a cluster needs to stay; a few odd texts don't speak for a language.
LEAST_SHARE = 0.02
#: Length of the vectors, a power of two.
BUCKETS_LOG2 = 13
BUCKETS = 1 << BUCKETS_LOG2
LONGEST = 3
#: Characters that are hashed at once; longer texts are taken piece by piece.
PIECE = 1_000_000
#: Share of a cluster's own texts that lie beyond its limit.
BEYOND = 0.005
#: How sharply the score falls as the second best language comes near.
SHARPNESS = 25.0
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> np.ndarray | None:
    """How often each bucket's n-grams occur in a text, or None if it has no letter. All that isn't a
    letter counts as a space; n-grams without a letter are left out."""
    counts, found = np.zeros(BUCKETS, np.int64), False
    for start in range(0, len(text), PIECE):
        before = min(start, LONGEST - 1)
        codes = np.frombuffer(text[start - before : start + PIECE].lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        letter = _letters()[codes]
        found |= bool(letter.any())
        codes = np.where(letter, codes, np.uint64(32))
        if not start:  # as if the text came after a space
            codes, letter = np.r_[np.uint64(32), codes], np.r_[False, letter]
            before = 1
        gram, some = codes, letter
        for n in range(1, LONGEST + 1):
            if n > 1:
                gram = gram[:-1] * np.uint64(0x1F123BB5) + codes[n - 1 :]
                some = some[:-1] | letter[n - 1 :]
            new = slice(max(0, before - n + 1), None)  # those that end in this piece
            places = mixed(gram[new][some[new]] + np.uint64(n)) >> np.uint64(64 - BUCKETS_LOG2)
            counts += np.bincount(places.astype(np.int64), minlength=BUCKETS)
    return counts if found else None


def _vectors(texts: list[str | None], rarity: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The places of texts with letters, and their vectors: damped counts, weighted and scaled to length 1."""
    counts = [gram_counts(t or "") for t in texts]
    held = np.array([i for i, c in enumerate(counts) if c is not None], np.int64)
    rows = np.array([np.log1p(counts[i]) for i in held], np.float32).reshape(-1, BUCKETS)
    if rarity is not None:
        rows *= rarity
    return held, rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def clustered(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of length 1 and, for each, the cosine that nearly all of its own rows reach."""
    centres = rows[:CLUSTERS]
    for _ in range(STEPS):
        own = np.argmax(rows @ centres.T, axis=1)
        sizes = np.bincount(own, minlength=len(centres))
        kept = np.flatnonzero(sizes >= LEAST_SHARE * len(rows))
        centres = np.array([rows[own == k].mean(axis=0) for k in kept])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    near = rows @ centres.T
    own = np.argmax(near, axis=1)
    limits = [np.quantile(near[own == k, k], BEYOND) if (own == k).any() else 1.0 for k in range(len(centres))]
    return centres.astype(np.float32), np.array(limits, np.float32)


@dataclass
class Languages:
    """What was learned: a weight for each bucket, and each centroid with its language and limit."""

    rarity: np.ndarray
    names: list[str]
    centres: np.ndarray
    limits: np.ndarray

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and rejection of each text; unknown, 0 and true for one without a letter."""
        lang, score, rejected = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        if not self.names:
            return lang, score, rejected
        known = sorted(set(self.names))
        of = np.array([known.index(n) for n in self.names])
        for start in range(0, len(texts), 256):
            held, rows = _vectors(texts[start : start + 256], self.rarity)
            near = rows @ self.centres.T
            best = np.argmax(near, axis=1)
            by_lang = np.stack([near[:, of == k].max(axis=1) for k in range(len(known))], axis=1) if len(held) else near
            top = near[np.arange(len(held)), best]
            score[start + held] = 1 / np.exp(SHARPNESS * (by_lang - top[:, None])).sum(axis=1)
            rejected[start + held] = top < self.limits[best]
            for i, k in zip(held, best, strict=True):
                lang[start + i] = self.names[k]
        return lang, score, rejected


def learn(docs: DataFrame, sample: int = SAMPLE_TEXTS) -> Languages:
    """Learn languages from the columns text and lang, from ``sample`` distinct texts of each language at most.

    Rows without lang or text teach nothing; repeated texts count once. Without any row, nothing is known.
    """
    rows = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("drawn"))
    order = Window.partitionBy("lang").orderBy("drawn")
    drawn = rows.select("lang", "drawn").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample)
    taught = stored(rows.join(F.broadcast(drawn.drop("n")), ["lang", "drawn"]).dropDuplicates(["lang", "drawn"]), "language-sample")

    def holders(frame: pd.DataFrame) -> pd.DataFrame:
        _, found = _vectors(frame["text"].tolist())
        return pd.DataFrame({"texts": [len(found)], "held": [(found > 0).sum(axis=0).astype(np.int64).tobytes()]})

    counts = taught.groupBy("lang").applyInPandas(holders, "texts long, held binary").collect()
    total = sum(r["texts"] for r in counts)
    held = sum((np.frombuffer(r["held"], np.int64) for r in counts), np.zeros(BUCKETS, np.int64))
    rarity = np.log((1 + total) / (1 + held)).astype(np.float32)

    def centroids(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        _, found = _vectors(frame.sort_values("drawn")["text"].tolist(), rarity)
        if not len(found):
            return pd.DataFrame({"lang": [], "centre": [], "nearest": []})
        centres, limits = clustered(found)
        return pd.DataFrame({"lang": key[0], "centre": [c.tobytes() for c in centres], "nearest": limits})

    found = taught.groupBy("lang").applyInPandas(centroids, "lang string, centre binary, nearest double").collect()
    found.sort(key=lambda r: (r["lang"], bytes(r["centre"])))
    centres = np.array([np.frombuffer(r["centre"], np.float32) for r in found], np.float32).reshape(-1, BUCKETS)
    return Languages(rarity, [r["lang"] for r in found], centres, np.array([r["nearest"] for r in found]))


def identified(docs: DataFrame, languages: Languages) -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1, how clearly that language is the nearest) and rejected.

    Columns of these names are replaced. A text that is null or has no letter is 'und', with score 0, and
    rejected. Equal texts get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def named(frames: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in frames:
            lang, score, rejected = shared.value.identify(texts.tolist())
            yield pd.DataFrame({"lang_pred": lang, "score": score, "rejected": rejected})

    rest = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    return docs.select(*rest, named("text").alias("_found")).select(*rest, "_found.*")
