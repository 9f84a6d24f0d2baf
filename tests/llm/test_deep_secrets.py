"""Secrets behind very deep or very large encodings. All credentials are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import random
import zlib

import pytest

from sward.llm import secret_scan


@pytest.mark.parametrize("escaped", ["%" + "25" * 100_000 + "62", "\\" + "u005c" * 100_000 + "u0062"])
def test_escapes_of_any_depth(escaped):
    text = f"x token=a{escaped}cdefg y"
    assert f"assign:2:{len(text) - 2}" in secret_scan.listed(secret_scan.find_secrets(text)[1])
    assert "cdefg" not in secret_scan.redact(text)


@pytest.mark.parametrize("pack", [gzip.compress, zlib.compress])
def test_large_unpacked_data_is_searched_to_its_end(pack, monkeypatch):
    monkeypatch.setattr(secret_scan, "PIECE", 1 << 16)
    noise = " ".join(map(str, random.Random(1).choices(range(999), k=50)))
    run = base64.b64encode(pack(f"{noise} ".encode() * 20_000 + b"password=made-up-one")).decode()
    assert secret_scan.listed(secret_scan.find_secrets(f"see {run}")[1]) == f"assign:4:{4 + len(run)}"


def test_plain_search_agrees_with_single_patterns():
    # Without an encoding, the spans of all layers are those of the patterns themselves.
    pick = random.Random(9)
    parts = ["password=", "token : ", "AKIA", "ABCDEFGHIJ0123456789", "deadbeef", " ", "\n", "secret", "\"", "é", "="]
    for _ in range(300):
        text = "".join(pick.choices(parts, k=12))
        base, every = secret_scan.find_secrets(text)
        want = {(rank, m.start(), m.end()) for rank, (p, least, g) in enumerate(secret_scan.KINDS.values()) for m in p.finditer(text) if len(m[g]) >= least}
        assert {(s.rank, s.start, s.end) for s in base} == want and set(base) <= set(every)
