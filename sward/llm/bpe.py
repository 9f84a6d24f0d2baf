"""Byte-pair encoding as a streaming transducer, and decoding as a byte-to-text state machine.

An encoding is right exactly when each neighbouring pair of its tokens is: when the merge list,
applied to the bytes of the two tokens alone, gives back the same two tokens. So the last token of
each prefix follows from the last tokens of shorter prefixes, and only as many bytes back as the
longest token has. That length is the lookahead the merge list needs: tokens that lie on the path
of every prefix within it cannot change any more and are emitted, and what lies before them is
forgotten. Memory is bounded by the lookahead and the caches, not by the text.

Texts are first cut where a single space precedes a character that is not white space. The
tokenizer's own pattern always cuts there too, so such units are encoded one by one and remembered.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Where a unit starts: a space before something that is not white space.
UNIT_START = re.compile(r" (?=\S)")
#: The cuts of a byte-level tokenizer: English contractions, words, numbers, other marks, white space.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Entries in each half of a worker's caches.
CACHE_ENTRIES = 300_000
#: The same while token ids are kept, which need memory themselves. These caches end with their task.
TASK_CACHE_ENTRIES = 100_000
#: The rank of a merge that doesn't exist.
NEVER = 1 << 60
#: Longer units (in characters) are encoded each time and not remembered.
CACHED_LENGTH = 64


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable bytes stand for
    themselves, the others for the code points from 256 on, in order."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Recent(dict):
    """A cache in two halves: a full one is set aside, and what is used of it again moves back.

    ``get`` looks in the young half only, ``recall`` in the other.
    """

    def __init__(self, entries: int):
        super().__init__()
        self.entries, self.old = entries, {}

    def recall(self, key):
        value = self.old.get(key)
        if value is not None:
            self.keep(key, value)
        return value

    def keep(self, key, value) -> None:
        if len(self) >= self.entries:
            self.old = dict(self)
            self.clear()
        self[key] = value


class MergeList:
    """A byte-level vocabulary with its merges, as read from a tokenizer's JSON text."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        ids = spec["model"]["vocab"]
        self.id_of = {bytes(letters[c] for c in token): i for token, i in ids.items() if all(c in letters for c in token)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: token for token, i in self.id_of.items()}
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.rank: dict[tuple[int, int], int] = {}
        #: For each token, how its first and its last part grow: (part, rank at which it grows on).
        self._head = {i: [(i, NEVER)] for i in self.id_of.values()}
        self._tail = dict(self._head)
        for rank, (a, b) in enumerate(pairs):
            left, right, both = ids[a], ids[b], ids[a + b]
            if self._meet(left, right) and both != left:
                self._head[both] = [*self._head[left][:-1], (left, rank), (both, NEVER)]
                self._tail[both] = [*self._tail[right][:-1], (right, rank), (both, NEVER)]
            else:
                self.id_of.pop(self.bytes_of[both], None)  # earlier merges keep this one from ever applying
            self.rank[left, right] = rank
        #: Bytes that can still change the tokens before them.
        self.lookahead = max(map(len, self.id_of))
        #: The longest token that ends in given three bytes.
        self._reach: dict[bytes, int] = {}
        for token in self.id_of:
            self._reach[token[-3:]] = max(self._reach.get(token[-3:], 3), len(token))
        self._fits: dict[int, bool] = {}

    def _meet(self, left: int, right: int) -> bool:
        """Whether two neighbours form whole before any merge joins parts of both.

        Merges apply by rank, from the left among equals.
        """
        tail, head, rank = self._tail[left], self._head[right], self.rank
        i = j = 0
        while True:
            (a, a_grows), (b, b_grows) = tail[i], head[j]
            joins = rank.get((a, b), NEVER)
            if joins < a_grows and joins <= b_grows:
                return False
            if a_grows == b_grows == NEVER:
                return True
            if a_grows <= b_grows:
                i += 1
            else:
                j += 1

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left`` in an encoding."""
        key = left << 32 | right
        known = self._fits.get(key)
        if known is None:
            if len(self._fits) >= CACHE_ENTRIES:
                self._fits.clear()
            known = self._fits[key] = self._meet(left, right)
        return known

    def encode_stream(self, parts: Iterable[bytes]) -> Iterator[int]:
        """Tokens of one piece that arrives in parts, each emitted as soon as it is stable."""
        seen = b""  # bytes after the last emitted token
        last: dict[int, int | None] = {0: None}  # the token that ends at a byte of ``seen``, None at the start
        step = 2 * self.lookahead
        for part in parts:
            for at in range(0, len(part), step):
                seen += part[at : at + step]
                if len(seen) > step:
                    stable = self._stable(seen, last)
                    yield from self._path(seen, last, stable)
                    seen, last = seen[stable:], {end - stable: t for end, t in last.items() if end >= stable}
        yield from self._path(seen, last, len(seen))

    def _last_token(self, seen: bytes, last: dict[int, int | None], end: int) -> int:
        """The last token of the encoding of ``seen[:end]``, found by way of shorter prefixes."""
        id_of = self.id_of
        for start in range(max(0, end - self._reach.get(seen[max(0, end - 3) : end], 3)), end):
            token = id_of.get(seen[start:end])
            if token is None:
                continue
            before = last[start] if start in last else self._last_token(seen, last, start)
            if before is None or self.fits(before, token):
                last[end] = token
                return token
        raise ValueError("the vocabulary lacks a byte")

    def _stable(self, seen: bytes, last: dict[int, int | None]) -> int:
        """The furthest byte through which the paths of all prefixes within the lookahead lead."""
        live = set(range(len(seen) - self.lookahead, len(seen) + 1))
        while len(live) > 1:
            end = max(live)
            live.remove(end)
            token = last[end] if end in last else self._last_token(seen, last, end)
            live.add(end - len(self.bytes_of[token]))
        return live.pop()

    def _path(self, seen: bytes, last: dict[int, int | None], end: int) -> list[int]:
        tokens = []
        while end > 0:
            tokens.append(last[end] if end in last else self._last_token(seen, last, end))
            end -= len(self.bytes_of[tokens[-1]])
        return tokens[::-1]


class Codec:
    """Encodes and decodes texts with one vocabulary; remembers the tokens of frequent units."""

    def __init__(self, tokenizer_json: str):
        self.merges = MergeList(tokenizer_json)
        self.forget()
        names = map(re.escape, sorted(self.merges.special, key=len, reverse=True))
        self._special = re.compile("(" + "|".join(names) + ")") if self.merges.special else None

    def forget(self, entries: int = CACHE_ENTRIES) -> None:
        """Empty the caches, and let each half hold a number of entries from now on."""
        self._units, self._pieces = Recent(entries), Recent(entries)

    def encode(self, text: str) -> Iterator[int]:
        """Token ids of a text. A special token's text counts as that token."""
        if self._special is None or not self._special.search(text):
            yield from self._encode_plain(text)
            return
        for part in self._special.split(text):
            if part in self.merges.special:
                yield self.merges.special[part]
            else:
                yield from self._encode_plain(part)

    def _encode_plain(self, text: str) -> Iterator[int]:
        first, *rest = UNIT_START.split(text)
        known = self._units
        return chain(self._unit(first), chain.from_iterable([known.get(u) or self._later(u) for u in rest]))

    def _later(self, unit: str) -> tuple[int, ...]:
        """Tokens of a unit that follows a space, which the cut has taken away."""
        tokens = self._units.recall(unit)
        if tokens is None:
            tokens = self._unit(" " + unit)
            if len(unit) <= CACHED_LENGTH:
                self._units.keep(unit, tokens)
        return tokens

    def _unit(self, unit: str) -> tuple[int, ...]:
        pieces = PIECES.findall(unit)
        if len(pieces) == 1:
            return self._piece(pieces[0])
        return tuple(chain.from_iterable(map(self._piece, pieces)))

    def _piece(self, piece: str) -> tuple[int, ...]:
        tokens = self._pieces.get(piece) or self._pieces.recall(piece)
        if tokens is None:
            tokens = tuple(self.merges.encode_stream([piece.encode("utf-8", "replace")]))
            if len(piece) <= CACHED_LENGTH:
                self._pieces.keep(piece, tokens)
        return tokens

    def decode_stream(self, ids: Iterable[int], at_once: int = 8192) -> Iterator[str]:
        """Text of a token stream in parts. Bytes of an unfinished character wait for the rest;
        bytes that form none become U+FFFD."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        ids = iter(ids)
        while some := list(islice(ids, at_once)):
            yield machine.decode(b"".join(map(self.merges.bytes_of.__getitem__, some)))
        yield machine.decode(b"", final=True)


@lru_cache(maxsize=2)
def codec(tokenizer_json: str) -> Codec:
    """The worker's codec of a tokenizer; its caches outlive a task."""
    return Codec(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file: a few MB for 50,000 tokens, whatever the corpus."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) to each row, in place of a column of that name.

    A null text counts as empty; equal rows each give a row.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = codec(spec.value)
        encoder.forget(TASK_CACHE_ENTRIES)
        for texts in batches:
            yield pd.Series([np.fromiter(encoder.encode(t or ""), np.int32) for t in texts], dtype=object)
        encoder.forget()

    return docs.withColumn("token_ids", ids(F.col(text)))


def round_trip(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each text, decode the ids again, and digest both.

    Returns ``key``, n_tokens, ids_sha256 (of the decimal ids joined by commas) and decoded_sha256
    (of the decoded text in UTF-8). A null text counts as empty; equal rows each give a row.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = codec(spec.value)
        decimal = {i: str(i) for i in both.merges.bytes_of}
        for frame in frames:
            rows = []
            for t in frame["text"]:
                ids = list(both.encode(t or ""))
                decoded = hashlib.sha256()
                for part in both.decode_stream(ids):
                    decoded.update(part.encode())
                joined = ",".join(map(decimal.__getitem__, ids)).encode()
                rows.append((len(ids), hashlib.sha256(joined).hexdigest(), decoded.hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "key", frame["key"].to_numpy())
            yield out

    kind = docs.schema[key].dataType.simpleString()
    plain = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return plain.mapInPandas(digests, schema).withColumnRenamed("key", key)
