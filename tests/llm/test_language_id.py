"""Language prediction on texts held out from learning, and the n-grams behind it."""

from __future__ import annotations

import random

import numpy as np

from sward.llm import language_id

# Made-up syllables for three languages that share some of them.
SYLLABLES = {"aa": ["ka", "lo", "mi", "the"], "bb": ["sch", "ung", "ein", "the"], "cc": ["и", "ов", "ша", "ка"]}
DOCS = "doc_id long, lang string, text string, score string"


def text(pick: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_held_out_texts_get_their_language(spark):
    pick = random.Random(4)
    rows = [(i, lang := pick.choice(list(SYLLABLES)), text(pick, lang, pick.randrange(3, 60)), "clash") for i in range(600)]
    odd = [(600, "aa", None, None), (601, None, "12 34 !", None), (602, None, "", None), (603, None, "ΩΨΔ ΣΦΓ ΛΞΠ", None)]
    odd += [(604, "bb", rows[0][2], None)] * 2
    docs = spark.createDataFrame(rows + odd, DOCS)
    languages = language_id.learn(docs.where("doc_id % 5 <> 0 AND doc_id < 600"))
    got = {r.doc_id: r for r in language_id.identified(docs, languages).collect()}
    held = [r for r in rows if r[0] % 5 == 0]
    assert sum(got[i].lang_pred == lang for i, lang, *_ in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {got[i].lang_pred for i in (600, 601, 602)} == {"und"} and got[603].rejected and not got[5].rejected
    assert got[604].lang_pred == got[0].lang_pred


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], DOCS)
    languages = language_id.learn(empty)
    assert language_id.identified(empty, languages).count() == 0
    one = spark.createDataFrame([(1, None, "words", None)], DOCS)
    assert language_id.identified(one, languages).first()["lang_pred"] == "und"


def test_long_texts_are_counted_whole(monkeypatch):
    whole = language_id.gram_counts("Ein Wort, zwei Wörter. " * 9)
    monkeypatch.setattr(language_id, "PIECE", 7)
    assert np.array_equal(whole, language_id.gram_counts("Ein Wort, zwei Wörter. " * 9))
