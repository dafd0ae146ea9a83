"""Toxicity scores from a weighted finite-state grammar over clauses.

Words fall into classes: insult, threat, target (a person addressed or spoken
of), negation, reporting verb.  One small transducer per phenomenon rewrites
the class sequence of a clause: an insult after a target becomes aimed, one in
the scope of a negation negated, one in reported speech reported, and a threat
counts when a target follows, as negated if it was denied.  The transducers are composed into one machine,
which gives each matched clause a weight.  An insult makes a pattern by itself, since
it may stand before its target or name nobody ("what an idiot"); with a target before
it, it weighs more.  All other words weigh nothing outside a pattern.

The insults are learned from labelled documents: words and word beginnings that
occur in several toxic documents and hardly elsewhere.  Near copies teach once,
and at most ``TRAINING_DOCS`` documents are used.  A logistic curve over the
number and weight of matched clauses turns a document into a score.

Null and empty texts match nothing and get the score of such documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import ahocorasick
import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.llm.documents import fit_logistic, held_out, labelled_sample, logistic, map_texts, table

TRAINING_DOCS = 10_000
BEGINNINGS = range(4, 9)   # lengths of word beginnings that can be learned
LEAST_TOXIC = 5            # distinct toxic documents that a learned word needs
LEAST_SHARE = 0.7          # and the toxic share of the documents that have it

WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;:\n]")
NEGATION_SCOPE = 2

# Word classes of the grammar, in English, French, German and Spanish.
INSULTS = {"idiot", "moron", "stupid", "scum", "loser", "worthless", "pathetic"}
THREATS = {"kill", "hurt", "shoot", "stab", "burn", "tuer", "frapper", "töten", "schlagen", "matar", "golpear"}
TARGETS = {"you", "your", "he", "she", "they", "them", "him", "her", "tu", "vous", "toi", "du", "dich", "euch", "usted", "ustedes"}
NEGATIONS = {"not", "never", "isn", "aren", "pas", "jamais", "nicht", "kein", "keine", "nunca", "jamás"}
REPORTS = {"said", "says", "wrote", "claimed", "quoted", "called", "dit", "écrit", "sagte", "schrieb", "dijo", "escribió"}

# What a matched word adds to its clause.
WEIGHTS = {"insult": 1.0, "aimed": 1.5, "threat": 2.0, "negated": 0.4, "reported": 0.6}


class Transducer:
    """Deterministic rewriting: (state, symbol) gives the next state and the
    symbol written; what has no arc is copied and ends in ``rest(state)``."""

    def __init__(self, arcs: dict, rest=lambda state: state):
        self.arcs, self.rest = arcs, rest

    def step(self, state, symbol: str):
        return self.arcs.get((state, symbol)) or (self.rest(state), symbol)


class Composed:
    """The transducers applied one after another, as one machine over tuples of
    states.  Arcs are worked out on first use and remembered."""

    def __init__(self, parts: list[Transducer]):
        self.parts, self.arcs = parts, {}

    def weigh(self, symbols: Iterable[str]) -> float:
        state, total = (0,) * len(self.parts), 0.0
        for symbol in symbols:
            arc = self.arcs.get((state, symbol))
            if arc is None:
                after, written = [], symbol
                for part, own in zip(self.parts, state):
                    own, written = part.step(own, written)
                    after.append(own)
                arc = self.arcs[state, symbol] = tuple(after), WEIGHTS.get(written, 0.0)
            state = arc[0]
            total += arc[1]
        return total


def grammar() -> Composed:
    scope = {(0, "negation"): (NEGATION_SCOPE, "word")}
    scope |= {(left, "insult"): (left - 1, "negated") for left in range(1, NEGATION_SCOPE + 1)}
    scope |= {(left, "threat"): (left - 1, "denied") for left in range(1, NEGATION_SCOPE + 1)}
    return Composed([
        Transducer(scope, rest=lambda left: max(0, left - 1)),
        # A threat waits for its target in state 1, a denied one in state 2; one that is meant outweighs one that is denied.
        Transducer({(0, "threat"): (1, "waiting"), (1, "threat"): (1, "waiting"), (2, "threat"): (1, "waiting"), (1, "target"): (0, "threat"),
                    (0, "denied"): (2, "waiting"), (1, "denied"): (1, "waiting"), (2, "denied"): (2, "waiting"), (2, "target"): (0, "negated")}),
        Transducer({(0, "report"): (1, "word"), (1, "insult"): (1, "reported"), (1, "threat"): (1, "reported")}),
        Transducer({(0, "target"): (1, "word"), (1, "insult"): (1, "aimed")}),
    ])


class ToxicGrammar:
    """The composed machine with its insults; ``measure`` gives a text's clause weights."""

    def __init__(self, insults: set[str]):
        self.insults = insults
        self.classes = {w: c for c, words in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for w in words}

    def __getstate__(self) -> dict:
        return {"insults": self.insults}

    def __setstate__(self, state: dict) -> None:
        self.__init__(state["insults"])

    def _finder(self) -> ahocorasick.Automaton:
        if not hasattr(self, "_automaton"):
            self._automaton, self._machine = ahocorasick.Automaton(), grammar()
            for word in self.insults | THREATS:
                self._automaton.add_word(word, len(word))
            self._automaton.make_automaton()
        return self._automaton

    def word_class(self, word: str) -> str:
        if word in self.insults or any(word[:n] in self.insults for n in BEGINNINGS if len(word) > n):
            return "insult"
        return self.classes.get(word, "word")

    def measure(self, text: str) -> tuple[float, float, float]:
        """Matched clauses, their summed weight and the greatest weight of one."""
        text, done, weights = text.lower(), -1, []
        for end, length in self._finder().iter(text):
            start = end - length + 1
            if start <= done or (start and text[start - 1].isalpha()):
                continue
            stop, before = CLAUSE_END.search(text, end), done
            done = stop.start() if stop else len(text)
            first = max(before, *(text.rfind(mark, max(0, before), start) for mark in ".!?;:\n")) + 1
            weight = self._machine.weigh(map(self.word_class, WORD.findall(text, first, done)))
            if weight > 0:
                weights.append(weight)
        return float(len(weights)), sum(weights), max(weights, default=0.0)


def curve_inputs(measures: list[tuple[float, float, float]]) -> np.ndarray:
    return np.log1p(np.array(measures, dtype=float).reshape(-1, 3))


def _features(texts: list[str]) -> dict:
    """Distinct words and word beginnings, and a signature that near copies share."""
    out, marks = [], []
    for text in texts:
        words = WORD.findall(text.lower())
        distinct = set(words)
        out.append(sorted(distinct | {w[:n] for w in distinct for n in BEGINNINGS if len(w) > n}))
        marks.append(min((xxhash.xxh64_intdigest(" ".join(s)) >> 1 for s in zip(words, words[1:], words[2:])),
                         default=xxhash.xxh64_intdigest(" ".join(words)) >> 1))
    return {"features": out, "mark": marks}


def learn_insults(sample: DataFrame) -> set[str]:
    """Words and beginnings that mark toxic documents; of near copies the one with the least words counts."""
    found = map_texts(sample, _features, "features array<string>, mark bigint", keep=("toxic",)).groupBy("mark", "toxic").agg(F.min("features").alias("features"))
    counts = found.select("toxic", F.explode("features").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
    telling = counts.where((F.col("toxic") >= LEAST_TOXIC) & (F.col("toxic") >= LEAST_SHARE * F.col("n")) & (F.length("word") >= 4))
    words = {r["word"] for r in telling.select("word").collect()}
    # A beginning stands for the words that start with it.
    return {w for w in words if not any(w[:n] in words for n in BEGINNINGS if len(w) > n)} | INSULTS


def learn(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS) -> tuple[ToxicGrammar, np.ndarray]:
    sample = labelled_sample(docs, labels, "toxic", limit).persist()
    model = ToxicGrammar(learn_insults(sample))
    rows = map_texts(sample, lambda texts: {"m": [model.measure(t) for t in texts]}, "m array<double>", keep=("toxic",)).collect()
    sample.unpersist()
    if not rows:
        return model, np.array([1.0, 1.0, 0.0, -3.0])
    return model, fit_logistic(curve_inputs([r["m"] for r in rows]), np.array([r["toxic"] for r in rows], dtype=float), ridge=0.1)


def score(docs: DataFrame, model: ToxicGrammar, curve: np.ndarray, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per row: score between 0 and 1, and the number of matched clauses."""
    def function(texts: list[str]) -> dict:
        measures = [model.measure(t) for t in texts]
        return {"score": logistic(curve_inputs(measures), curve), "toxic_clauses": [int(m[0]) for m in measures]}

    return map_texts(docs, function, "score double, toxic_clauses int", text_col, keep)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned from labels that are not held out."""
    docs = table(spark, folder, "documents")
    out = score(docs, *learn(docs, table(spark, folder, "labels")))
    return out.withColumn("held_out", held_out(F.col("doc_id"))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
