"""Secrets in texts, also behind layers of encoding.

A text is a layer. Each layer is searched for secrets and for encodings: URL escapes, Unicode
escapes, base64 and, in bytes from base64, gzip or zlib data. What they decode to joins the
worklist as a new layer, until no layer yields a new one. A layer seen before, at the same place,
isn't opened again, so that runs which decode to each other end. Every layer knows where each of its
characters comes from, so a secret found at any depth has a span in the text itself. Compressed data is
unpacked and searched piece by piece, however much it holds.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNED = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
#: Kinds of secrets in the order in which spans with one start are listed: pattern, least length, group measured.
KINDS = {
    "assign": (ASSIGNED, 6, 2),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 20, 0),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 24, 0),
}
URL_RUN = re.compile(r"[\w.~:/?=&+%-]+")
#: Escapes of any depth: the mark itself may be escaped, again and again.
URL_ESCAPE = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})")
UNICODE_RUN = re.compile(r"[\x21-\x7e]+")
UNICODE_ESCAPE = re.compile(r"\\(?:u005[Cc]|x5[Cc])*(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")
#: An ordinary word that starts a line and goes on with others: it doesn't belong to base64 on the line before.
PROSE = r"""(?:[A-Za-z][a-z]{0,14}|[A-Z]{1,15})(?![A-Za-z0-9+/_=-]|[ \t]*(?:[<>)\]}]|["'](?!\w)|\r?\n|\Z))"""
#: Base64, also wrapped.
BASE64_RUN = re.compile(rf"[A-Za-z0-9+/_-]++(?:[ \t]*\r?\n[ \t]*(?!{PROSE})[A-Za-z0-9+/_-]++)*+={{0,2}}")
#: Characters of base64 that the shortest secret takes.
LEAST_BASE64 = 16
#: How gzip and zlib streams begin.
COMPRESSED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
#: Bytes of unpacked data that are searched at once, and how many of them the next piece repeats.
PIECE, OVERLAP = 1 << 20, 1 << 14


@dataclass(frozen=True)
class Layer:
    """Text to search, with the start and end of each of its characters in the original (None: the same)."""

    text: str
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None
    packed: bool = False  # its characters are bytes, of which some may be compressed or part of UTF-16

    def place(self, start, end):
        """Where the parts from ``start`` to ``end`` lie in the original; for numbers or arrays of them."""
        return (start, end) if self.starts is None else (self.starts[start], self.ends[end - 1])


@dataclass(frozen=True, order=True)
class Secret:
    start: int
    rank: int  # of the kind in KINDS
    end: int

    def __str__(self) -> str:
        return f"{list(KINDS)[self.rank]}:{self.start}:{self.end}"


def plain_secrets(text: str) -> Iterator[Secret]:
    """Secrets written as they are: leftmost matches of each kind, without those that are too short."""
    for rank, (pattern, least, group) in enumerate(KINDS.values()):
        for m in pattern.finditer(text):
            if len(m[group]) >= least:
                yield Secret(m.start(), rank, m.end())


def unescaped(text: str, escape: re.Pattern) -> tuple[str, np.ndarray]:
    """A text with its escapes replaced by their characters, and the old offset of each new one, the end included."""
    out, ends, cut, before, length = [], [], [0], 0, 0
    for m in escape.finditer(text):
        out += [text[before : m.start()], chr(int(m[m.lastindex], 16))]
        length += m.start() - before + 1
        before = m.end()
        ends.append(length)
        cut.append(before - length)
    new = "".join([*out, text[before:]])
    offsets = np.arange(len(new) + 1)
    return new, offsets + np.array(cut)[np.searchsorted(ends, offsets, side="right")]


def from_base64(run: str) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """The bytes of a base64 run from each of its first four characters, and where each starts and ends in the run.

    Text right before the encoded part, as in a path, can shift its start to any of the four.
    """
    lines = list(re.finditer(r"[A-Za-z0-9+/_-]+", run))
    at = np.concatenate([np.arange(line.start(), line.end()) for line in lines])
    joined = "".join(line[0] for line in lines).replace("-", "+").replace("_", "/")
    for skipped in range(4):
        chars = joined[skipped:]
        chars = chars[: len(chars) - (len(chars) % 4 == 1)]
        data = base64.b64decode(chars + "=" * (-len(chars) % 4))
        i = np.arange(len(data))
        ends = at[skipped + (i + 1) * 4 // 3 - 1] + 1
        ends[-1:] = len(run)
        yield data.decode("latin-1"), at[skipped + i * 4 // 3], ends


def inflated(data: memoryview, stream) -> Iterator[bytes]:
    """What a zlib decompressor makes of some data, at most PIECE bytes at a time."""
    piece = b""
    while not stream.eof and (data or len(piece) == PIECE):
        piece = stream.decompress(data, PIECE)
        data = stream.unconsumed_tail
        yield piece


def unpacked(layer: Layer) -> Iterator[Layer]:
    """What each gzip or zlib stream in a layer of bytes holds, in overlapping pieces that are made when asked for.

    Parts of compressed data have no place of their own, so every piece has that of its stream.
    """
    data = layer.text.encode("latin-1")
    for m in COMPRESSED.finditer(data):
        stream = zlib.decompressobj(47)
        try:
            for _ in inflated(memoryview(data)[m.start() :], stream):
                pass
        except zlib.error:
            continue
        whole = layer.place(m.start(), len(data) - len(stream.unused_data))
        kept = b""
        for piece in inflated(memoryview(data)[m.start() :], zlib.decompressobj(47)):
            kept = kept[-OVERLAP:] + piece
            yield Layer(kept.decode("latin-1"), *(np.broadcast_to(np.int64(x), len(kept)) for x in whole), packed=True)


def inner_layers(layer: Layer) -> Iterator[Layer]:
    """The layers that a layer's escapes and encoded runs decode to, without compressed data.

    Escapes are decoded in the whole layer, so that a name and its value stay side by side, and in each run
    alone, where no name before the run can take its first word for a value.
    """
    for escape, run in ((URL_ESCAPE, URL_RUN), (UNICODE_ESCAPE, UNICODE_RUN)):
        if not escape.search(layer.text):
            continue
        runs = [(m.start(), m[0]) for m in run.finditer(layer.text) if escape.search(m[0])]
        for first, part in {(0, layer.text), *runs}:
            text, offsets = unescaped(part, escape)
            yield Layer(text, *layer.place(first + offsets[:-1], first + offsets[1:]))
    for m in BASE64_RUN.finditer(layer.text):
        if len(m[0]) < LEAST_BASE64:
            continue
        for text, starts, ends in from_base64(m[0]):
            yield Layer(text, *layer.place(m.start() + starts, m.start() + ends), packed=True)
    if layer.packed and "\0" in layer.text:
        kept = np.array([i for i, c in enumerate(layer.text) if c != "\0"], np.int64)
        if len(kept):
            yield Layer(layer.text.replace("\0", ""), *layer.place(kept, kept + 1))


def find_secrets(text: str | None) -> tuple[list[Secret], list[Secret]]:
    """The secrets written plainly in a text, and those with the ones behind encodings added.

    Both are sorted by start, then kind. A null or empty text has none.
    """
    base = sorted(plain_secrets(text or ""))
    found = set(base)
    work = [inner_layers(Layer(text or ""))]
    seen: set[tuple[bytes, tuple[int, int]]] = set()
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        place = tuple(map(int, layer.place(0, len(layer.text)))) if layer.text else (0, 0)
        known = (sha256(layer.text.encode("utf-8", "replace")).digest(), place)
        if known in seen:
            continue
        seen.add(known)
        for s in plain_secrets(layer.text):
            start, end = layer.place(s.start, s.end)
            found.add(Secret(int(start), s.rank, int(end)))
        work.append(iter(list(inner_layers(layer))))
        if layer.packed:
            work.append(unpacked(layer))
    return base, sorted(found)


def listed(secrets: list[Secret]) -> str:
    return ",".join(map(str, secrets))


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of each text: ``key``, n_assign, n_access, n_hex and base_spans for those written
    plainly, and spans for all. A span is kind:start:end in characters, end exclusive. A null text counts
    as empty; repeated rows each give a row."""

    def scanned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for t in frame["text"]:
                base, every = find_secrets(t)
                rows.append((*(sum(s.rank == k for s in base) for k in range(len(KINDS))), listed(base), listed(every)))
            out = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_spans", "spans"])
            out.insert(0, "key", frame["key"].to_numpy())
            yield out

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_spans string, spans string"
    plain = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return plain.mapInPandas(scanned, schema).withColumnRenamed("key", key)


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """A text with each secret, encoded or not, replaced by ``mark``; null stays null."""
    if not text:
        return text
    kept, end = [], 0
    for secret in find_secrets(text)[1]:
        if secret.end > end:
            if secret.start >= end:
                kept += [text[end : secret.start], mark]
            end = secret.end
    return "".join([*kept, text[end:]])


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows with the secrets in ``text`` replaced."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redact)

    return docs.withColumn(text, clean(F.col(text)))
