"""Token counts by a two-tier lookup on the map side, without shuffling any words.

Texts are cut into units that a byte-level tokenizer never joins. A compact table with the token
counts of frequent units, taken from a bounded sample, is broadcast; every other unit is encoded by
the tokenizer itself and remembered by the worker. The table only saves time: counts are the same
whatever it holds.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sward.llm.bpe import CACHED_LENGTH, UNIT_START, Recent, read_tokenizer

#: Documents sampled for the table of frequent units, and the units that it keeps at most.
SAMPLE_DOCUMENTS = 2_000
FREQUENT_UNITS = 30_000
#: Units in each half of a worker's cache, besides the table.
CACHE_ENTRIES = 600_000


class Counts:
    """Counts the tokens of texts with the tokenizers library for whatever is not known yet."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = Recent(CACHE_ENTRIES)

    def encoded(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def count(self, text: str, frequent: dict[str, int]) -> int:
        if any(s in text for s in self.special):
            return self.encoded([text])[0]  # white space before a special token is cut otherwise
        first, *rest = UNIT_START.split(text)
        known = self.known
        counts = [frequent.get(u) or known.get(u) or known.recall(u) for u in rest]
        if None in counts:
            new = list({u for u, n in zip(rest, counts, strict=True) if n is None})
            found = dict(zip(new, self.encoded([" " + u for u in new]), strict=True))
            for unit, n in found.items():
                if len(unit) <= CACHED_LENGTH:
                    known.keep(unit, n)
            counts = [found[u] if n is None else n for u, n in zip(rest, counts, strict=True)]
        return sum(counts) + self.encoded([first])[0]


@lru_cache(maxsize=2)
def counter(tokenizer_json: str) -> Counts:
    """The worker's counter of a tokenizer; what it remembers outlives a task."""
    return Counts(tokenizer_json)


def frequent_units(docs: DataFrame, tokenizer_json: str, text: str = "text") -> dict[str, int]:
    """Token counts of the most frequent units in a sample of ``SAMPLE_DOCUMENTS`` rows."""
    cut = F.explode(F.slice(F.split(F.col("text"), UNIT_START.pattern), 2, 1 << 30)).alias("unit")
    units = docs.select(F.col(text).alias("text")).limit(SAMPLE_DOCUMENTS).select(cut)
    top = (
        units.where(F.length("unit") <= CACHED_LENGTH)
        .groupBy("unit").count().where("count > 1")
        .orderBy(F.desc("count"), "unit").limit(FREQUENT_UNITS)
    )
    found = [row["unit"] for row in top.collect()]
    return dict(zip(found, Counts(tokenizer_json).encoded([" " + u for u in found]), strict=True))


def count_tokens(
    docs: DataFrame, tokenizer: str, limit: int = 1024, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokens of each text. Returns ``key``, n_bytes (UTF-8), n_tokens and over_limit.

    A null text counts as empty: 0 bytes, 0 tokens. Equal rows each give a row.
    """
    spec = read_tokenizer(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast((spec, frequent_units(docs, spec, text)))

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spec, frequent = shared.value
        counts = counter(spec)
        for frame in frames:
            frame["n_tokens"] = [counts.count(t, frequent) if t else 0 for t in frame["text"]]
            yield frame[["key", "n_bytes", "n_tokens"]]

    kind = docs.schema[key].dataType.simpleString()
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")
    plain = docs.select(F.col(key).alias("key"), size, F.col(text).alias("text"))
    out = plain.mapInPandas(counted, f"key {kind}, n_bytes bigint, n_tokens bigint")
    return out.withColumnRenamed("key", key).withColumn("over_limit", F.col("n_tokens") > limit)
