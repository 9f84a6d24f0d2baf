"""Toxicity scores from a weighted grammar of clauses.

Small finite-state transducers read the marked words of a clause in turn: insults, threats, whom
they are aimed at, negation and reported speech. Composed into one machine, they label each clause,
so that "you are no idiot" and "he called them trash" weigh otherwise than an insult. A document's
score is a logistic function of its labelled clauses.

The words for threats, targets, negation and reported speech are listed below in four languages. Insults
are learned: labelled documents add the word stems that tell toxic texts from others, in any language,
and set the weight of each clause label.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sward.sources.workdir import stored

WORDS = {
    "threat": "kill hurt destroy shoot stab punish hang burn "
    "umbringen töten verprügeln tuer frapper matar golpear",
    "target": "you your yourself he him she her they them their we us "
    "du dich dir ihr euch tu toi vous tú eres ustedes vosotros",
    "negation": "not no never isn't aren't wasn't hardly "
    "nicht kein keine keinen keiner nie niemals pas jamais aucun aucune nunca jamás ningún ninguna",
    "report": "said says called calls wrote claimed claims quoted reportedly allegedly "
    "sagte sagt nannte nennt schrieb behauptet angeblich dit disait appelé appelle écrit dijo dice llamó llama escribió",
}
#: Words between two marked words after which a negation no longer reaches.
REACH = 4
CLAUSE_END = re.compile(r"[.!?;\n]")
#: Labels of clauses, and the weight of each before any labelled text is seen.
LABELS = {"plain": 2.0, "aimed": 2.5, "threat": 2.0, "denied": 0.5, "reported": 0.5}
INTERCEPT = -3.0
#: Labelled documents that teach the grammar at most, and stems that it learns at most.
SAMPLE_DOCUMENTS = 10_000
MOST_STEMS = 5_000
#: Stems that a task counts before it passes its counts on.
STEMS_AT_ONCE = 100_000
#: Least and most letters of a stem, and the log-likelihood ratio that its link with toxic texts needs.
STEM_LETTERS = (3, 10)
LEAST_EVIDENCE = 25.0
#: Passes over the sample. Each keeps the stems whose link is at least this share of the strongest one.
ROUNDS = 4
STRONG = 0.2

Machine = dict[tuple[str, str], tuple[str, str]]


def negation_machine() -> Machine:
    """Turns insults and threats that follow a negation closely into denied ones."""
    same = {(s, x): (s, x) for s in ("start", "no") for x in ("target", "report")}
    hits = {("start", x): ("start", x) for x in ("insult", "threat")} | {("no", x): ("start", "denied") for x in ("insult", "threat")}
    ends = {(s, x): ("start", x) for s in ("start", "no") for x in ("gap", "end")}
    return same | hits | ends | {(s, "negation"): ("no", "gap") for s in ("start", "no")}


def report_machine() -> Machine:
    """Turns insults and threats after a verb of saying into reported ones, up to the clause's end."""
    same = {(s, x): (s, x) for s in ("start", "said") for x in ("target", "denied", "gap")}
    hits = {("start", x): ("start", x) for x in ("insult", "threat")} | {("said", x): ("said", "reported") for x in ("insult", "threat")}
    return same | hits | {(s, "report"): ("said", "gap") for s in ("start", "said")} | {(s, "end"): ("start", "end") for s in ("start", "said")}


def clause_machine() -> Machine:
    """Labels each clause: the gravest of its hits, and whether it names a target."""
    order = ["start", "target", "denied", "reported", "plain", "threat", "aimed"]
    table: Machine = {}
    for state in order:
        table[state, "end"] = ("start", state if state in LABELS else "")
        table[state, "gap"] = (state, "")
        table[state, "target"] = ({"start": "target", "plain": "aimed"}.get(state, state), "")
        for hit in ("insult", "threat", "denied", "reported"):
            reached = {"insult": "aimed" if state == "target" else "plain"}.get(hit, hit)
            table[state, hit] = (max(state, reached, key=order.index), "")
    return table


def compose(first: Machine, second: Machine) -> Machine:
    """One machine that feeds the output of ``first`` to ``second``."""
    states = {s for s, _ in second}
    return {
        (f"{a}|{b}", symbol): (f"{a_next}|{second[b, out][0]}", second[b, out][1])
        for (a, symbol), (a_next, out) in first.items()
        for b in states
    }


GRAMMAR = compose(compose(negation_machine(), report_machine()), clause_machine())
GRAMMAR_START = "start|start|start"


@dataclass
class ToxicityModel:
    """Insult stems, each with its weight and the words it must begin in a text to count, and the weights of clause labels."""

    stems: dict[str, tuple[float, int]] = field(default_factory=dict)
    weights: list[float] = field(default_factory=lambda: [INTERCEPT, *LABELS.values()])

    def __post_init__(self):
        self._words = None

    def __getstate__(self):
        return {"stems": self.stems, "weights": self.weights, "_words": None}

    def _marked(self):
        if self._words is None:
            self._words = ahocorasick.Automaton()
            for kind, words in WORDS.items():
                for word in words.split():
                    self._words.add_word(word, (kind, word, 1.0, 0))
            for stem, (weight, least) in self.stems.items():
                self._words.add_word(stem, ("insult", stem, weight, least))
            self._words.make_automaton()
        return self._words

    def features(self, text: str | None) -> list[float]:
        """For each clause label, the logarithm of 1 + the weighted clauses that have it."""
        found = dict.fromkeys(LABELS, 0.0)
        state, weight, before = GRAMMAR_START, 0.0, 0
        low = (text or "").lower()
        hits = []
        for at, (kind, word, own, least) in self._marked().iter(low):
            start = at + 1 - len(word)
            if not (start and low[start - 1].isalnum() or not least and low[at + 1 : at + 2].isalnum()):
                hits.append((start, at, kind, word, own, least))
        times = Counter(word for _, _, _, word, _, _ in hits)
        for start, at, kind, word, own, least in hits:
            if times[word] < least:
                continue
            if CLAUSE_END.search(low, before, start):
                state, label = GRAMMAR[state, "end"]
                if label:
                    found[label] += weight
                weight = 0.0
            elif low.count(" ", before, start) > REACH:
                state, _ = GRAMMAR[state, "gap"]
            state, _ = GRAMMAR[state, kind]
            weight = max(weight, own) if kind in ("insult", "threat") else weight
            before = at + 1
        label = GRAMMAR[state, "end"][1]
        if label:
            found[label] += weight
        return [math.log1p(x) for x in found.values()]

    def score(self, text: str | None) -> float:
        """Between 0 and 1, higher for texts that are likelier toxic; empty texts have a score too."""
        z = self.weights[0] + sum(w * x for w, x in zip(self.weights[1:], self.features(text), strict=True))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def fit_weights(features: np.ndarray, toxic: np.ndarray, ridge: float = 0.5) -> list[float]:
    """Logistic regression by Newton steps; without evidence a weight stays as the grammar sets it."""
    x = np.column_stack([np.ones(len(features)), features])
    prior = np.array([INTERCEPT, *LABELS.values()])
    w = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + ridge * (w - prior)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), slope)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return [float(w[0]), *np.maximum(w[1:], 0).tolist()]


def stem_counts(chosen: dict[str, tuple[float, int]]):
    """In how many toxic and other texts each stem begins a word, and begins words twice.

    Toxic texts in which a stem of ``chosen`` begins as many words as it must are explained and no longer count.
    """

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0, 0])

        def passed_on() -> pd.DataFrame:
            out = pd.DataFrame.from_dict(counts, "index", columns=["other", "toxic", "other_twice", "toxic_twice"])
            counts.clear()
            return out.reset_index(names="stem")

        for frame in frames:
            for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
                words = Counter(re.findall(r"\w+", (text or "").lower()))
                stems: Counter[str] = Counter()
                for word, n in words.items():
                    for letters in range(STEM_LETTERS[0], min(STEM_LETTERS[1], len(word)) + 1):
                        stems[word[:letters]] += n
                if toxic and any(stems[s] >= least for s, (_, least) in chosen.items() if s in stems):
                    continue
                for stem, n in stems.items():
                    of = counts[stem]
                    of[toxic] += 1
                    of[2 + toxic] += n > 1
                if len(counts) >= STEMS_AT_ONCE:
                    yield passed_on()
        if counts:
            yield passed_on()

    return counted


def evidence(toxic: str, other: str, all_toxic: int, all_other: int):
    """Log-likelihood ratio of a stem's presence depending on the label, 0 where toxic texts have it less."""
    def part(k, n, p):
        return k * F.log(F.greatest(p, F.lit(1e-12))) + (n - k) * F.log(F.greatest(1 - p, F.lit(1e-12)))

    t, o, n, m = F.col(toxic), F.col(other), F.lit(float(all_toxic)), F.lit(float(all_other))
    both = (t + o) / (n + m)
    ratio = 2 * (part(t, n, t / n) + part(o, m, o / m) - part(t, n, both) - part(o, m, both))
    return F.when(t / n > 2 * o / m, ratio).otherwise(0.0)


def new_stems(known: DataFrame, all_toxic: int, all_other: int, chosen: dict[str, tuple[float, int]]) -> dict[str, tuple[float, int]]:
    """Stems with the strongest link to toxic texts that ``chosen`` doesn't explain, and their weights."""
    columns = ["other", "toxic", "other_twice", "toxic_twice"]
    counts = known.mapInPandas(stem_counts(chosen), "stem string, " + ", ".join(f"{c} long" for c in columns))
    counts = counts.groupBy("stem").agg(*(F.sum(c).alias(c) for c in columns))
    once, twice = (evidence(f"toxic{x}", f"other{x}", all_toxic, all_other) for x in ("", "_twice"))
    top = counts.withColumns({"link": F.greatest(once, twice), "repeated": twice > once}).where(F.col("link") >= LEAST_EVIDENCE)
    top = top.orderBy(F.desc("link"), F.desc(F.length("stem")), "stem").limit(MOST_STEMS).collect()
    found: dict[str, tuple[float, int]] = {}
    begun: set[str] = set()
    for row in top:
        stem = row["stem"]
        if row["link"] < top[0]["link"] * STRONG:
            break
        if stem in begun or any(stem[:k] in found or stem[:k] in chosen for k in range(1, len(stem) + 1)):
            continue  # a shorter or longer form of it tells more
        toxic, other = (row["toxic_twice"], row["other_twice"]) if row["repeated"] else (row["toxic"], row["other"])
        odds = (toxic + 0.5) / (all_toxic + 1) / ((other + 0.5) / (all_other + 1))
        found[stem] = min(3.0, math.log(odds) / 2), 2 if row["repeated"] else 1
        begun.update(stem[:k] for k in range(1, len(stem)))
    return found


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit the grammar to labelled documents: ``docs`` (doc_id, text), ``labels`` (doc_id, toxic 0 or 1).

    At most ``sample`` labelled rows are used, chosen by a hash of doc_id. Rows without a label are
    left out. Without toxic and other texts to compare, the grammar knows threats only and keeps its own weights.
    """
    rows = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    # at most ``sample`` short rows are broadcast
    known = stored(docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id").select("text", "toxic").distinct(), "toxicity")
    n = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    if not n.get(1) or not n.get(0):
        return ToxicityModel()
    stems: dict[str, tuple[float, int]] = {}
    for _ in range(ROUNDS):
        found = new_stems(known, n[1], n[0], stems)
        if not found:
            break
        stems |= found
    model = ToxicityModel(stems)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = pd.DataFrame([shared.value.features(t) for t in frame["text"]], columns=list(LABELS))
            yield out.assign(toxic=frame["toxic"].to_numpy())

    schema = ", ".join(f"{x} double" for x in LABELS) + ", toxic int"
    seen = known.mapInPandas(features, schema).groupBy(*LABELS, "toxic").count().collect()
    seen = np.array(sorted(tuple(row) for row in seen), dtype=float)
    x = np.repeat(seen, seen[:, -1].astype(int), axis=0)
    return ToxicityModel(stems, fit_weights(x[:, : len(LABELS)], x[:, len(LABELS)]))


def scored(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add each row's toxicity score as column ``name``, in place of one of that name.

    Null and empty texts get the score of a text without hits; equal rows each give a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn(name, score(F.col(text)))
