"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad.  Its features are shares of character classes, word
repetition and length, of itself and of the lines before and after.  The chain
model's forward-backward pass gives each line's probability of being bad; the
length-weighted mean of these is the document's badness, and a logistic curve
turns it into a quality score.

Training uses at most ``TRAINING_DOCS`` labelled documents.  Labels belong to
documents, so the lines of a bad document start as bad, and after each fit those
that look good are taken back, its worst line excepted.

A null or empty text is a single empty line.
"""

from __future__ import annotations

import sys
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.llm.documents import fit_logistic, held_out, labelled_sample, logistic, map_texts, table

TRAINING_DOCS = 3_000
TRAINING_LINES = 64        # chains are cut at this length in training
ROUNDS, STEPS, RATE, RIDGE = 3, 120, 0.1, 1e-3
OWN_FEATURES = 12

_classes: dict[str, np.ndarray] = {}


def character_classes() -> np.ndarray:
    """For every code point: 0 other sign, 1 lower or caseless letter, 2 upper-case letter, 3 digit, 4 white space."""
    if "table" not in _classes:
        kind = lambda c: 4 if c.isspace() else 3 if c.isdigit() else 2 if c.isupper() else 1 if c.isalpha() else 0
        _classes["table"] = np.fromiter((kind(chr(i)) for i in range(sys.maxunicode + 1)), dtype=np.uint8)
    return _classes["table"]


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of the texts, lines per text, and characters per line."""
    lines = [t.split("\n") for t in texts]
    flat = [x for own in lines for x in own]
    counts = np.array([len(own) for own in lines])
    size = np.array([len(x) for x in flat], dtype=float)
    codes = np.frombuffer("\n".join([*flat, ""]).encode("utf-32-le", "replace"), dtype=np.uint32)
    starts = np.cumsum(np.append(0, size[:-1] + 1)).astype(np.int64)
    kinds = character_classes()[codes]
    total = lambda found: np.add.reduceat(found, starts, dtype=np.int64).astype(float)
    upper, lower, digit, other = (total(kinds == k) for k in (2, 1, 3, 0))
    length = np.maximum(size, 1)
    own = np.zeros((len(flat), OWN_FEATURES))
    own[:, 0] = np.log1p(size) / 6
    own[:, 1] = upper / np.maximum(upper + lower, 1)
    own[:, 2], own[:, 3] = digit / length, other / length
    own[:, 4], own[:, 5] = total(codes == ord("|")) / length, total(codes == ord("!")) / length
    for i, line in enumerate(flat):
        words = line.split()
        n = len(words)
        if n > 1:
            own[i, 6] = sum(map(eq, words, words[1:])) / (n - 1)
            own[i, 7] = 1 - len(set(words)) / n
        own[i, 8] = len(line) / (n + 1) / 10
    own[:, 9] = size == 0
    own[:, 10] = own[:, 3] > 0.08
    own[:, 11] = own[:, 1] > 0.6
    first = np.zeros(len(flat), dtype=bool)
    first[np.cumsum(np.append(0, counts[:-1]))] = True
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = 0
    after[np.roll(first, -1)] = 0
    return np.column_stack([own, before, after, first, np.ones(len(flat))]), counts, length


def marginals(unary: np.ndarray, counts: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once, position by position.

    ``unary`` is the log weight of state bad (good has 0), ``steps`` the 2 x 2
    log weights of neighbours.  Returns each line's probability of being bad
    and the expected number of each kind of neighbours.
    """
    starts = np.cumsum(np.append(0, counts[:-1]))
    order = np.argsort(-counts, kind="stable")
    starts, sizes = starts[order], counts[order]
    own = np.column_stack([np.zeros(len(unary)), unary])
    forward, backward = own.copy(), np.zeros_like(own)
    active = [int(np.searchsorted(-sizes, -p, side="left")) for p in range(int(sizes[0]) if len(sizes) else 0)]
    for p in range(1, len(active)):
        at = starts[:active[p]] + p
        came = forward[at - 1]
        forward[at] += np.logaddexp(came[:, :1] + steps[0], came[:, 1:] + steps[1])
    for p in range(len(active) - 1, 0, -1):
        at = starts[:active[p]] + p
        goes = own[at] + backward[at]
        backward[at - 1] = np.logaddexp(steps[:, 0] + goes[:, :1], steps[:, 1] + goes[:, 1:])
    both = forward + backward
    bad = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -50, 50)))
    inside = np.ones(len(unary), dtype=bool)
    inside[starts] = False
    at = np.flatnonzero(inside)
    pair = forward[at - 1][:, :, None] + steps + (own[at] + backward[at])[:, None, :]
    pair = np.exp(pair - np.logaddexp(both[at, 0], both[at, 1])[:, None, None])
    return bad, pair.sum(axis=0)


def fit_chain(x: np.ndarray, counts: np.ndarray, bad_docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line weights and neighbour weights of the chain model, by gradient ascent."""
    doc = np.repeat(np.arange(len(counts)), counts)
    target = bad_docs[doc].astype(float)
    pieces = np.concatenate([[min(TRAINING_LINES, n - i) for i in range(0, n, TRAINING_LINES)] for n in counts]).astype(int)
    inner = np.ones(len(x), dtype=bool)
    inner[np.cumsum(np.append(0, pieces[:-1]))] = False
    at = np.flatnonzero(inner)
    w, steps = np.zeros(x.shape[1]), np.zeros((2, 2))
    for _ in range(ROUNDS):
        seen = np.zeros((2, 2))
        np.add.at(seen, (target[at - 1].astype(int), target[at].astype(int)), 1)
        mean, spread = np.zeros(len(w) + 4), np.zeros(len(w) + 4)
        for step in range(1, STEPS + 1):
            bad, expected = marginals(x @ w, pieces, steps)
            slope = np.append(x.T @ (target - bad), (seen - expected).ravel()) / len(x) - RIDGE * np.append(w, steps)
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
            move = RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
            w, steps = w + move[:-4], steps + move[-4:].reshape(2, 2)
        bad, _ = marginals(x @ w, pieces, steps)
        worst = np.maximum.reduceat(bad, np.cumsum(np.append(0, counts[:-1])))
        target = (bad_docs[doc] & ((bad >= 0.5) | (bad >= worst[doc]))).astype(float)
    return w, steps


def badness(texts: list[str], w: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length-weighted mean of the lines' probabilities of being bad, and the lines that are."""
    x, counts, length = line_features(texts)
    bad, _ = marginals(x @ w, counts, steps)
    starts = np.cumsum(np.append(0, counts[:-1]))
    return np.add.reduceat(bad * length, starts) / np.add.reduceat(length, starts), np.add.reduceat(bad >= 0.5, starts, dtype=np.int64)


def learn(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line weights, neighbour weights and the curve from badness to quality."""
    def features(texts: list[str]) -> dict:
        x, counts, length = line_features(texts)
        rows = np.split(np.column_stack([x, length]), np.cumsum(counts)[:-1])
        return {"x": [r.astype(np.float32).ravel() for r in rows]}

    rows = map_texts(labelled_sample(docs, labels, "quality", limit), features, "x array<float>", keep=("quality",)).toPandas()
    width = 3 * OWN_FEATURES + 2
    if rows.empty:
        return np.zeros(width), np.zeros((2, 2)), np.array([0.0, 0.0])
    parts = [np.asarray(r, dtype=float).reshape(-1, width + 1) for r in rows["x"]]
    counts, flat, good = np.array([len(p) for p in parts]), np.concatenate(parts), rows["quality"].to_numpy()
    w, steps = fit_chain(flat[:, :-1], counts, good == 0)
    bad, _ = marginals(flat[:, :-1] @ w, counts, steps)
    starts = np.cumsum(np.append(0, counts[:-1]))
    share = np.add.reduceat(bad * flat[:, -1], starts) / np.add.reduceat(flat[:, -1], starts)
    return w, steps, fit_logistic(share[:, None], good.astype(float), ridge=0.1)


def score(docs: DataFrame, w: np.ndarray, steps: np.ndarray, curve: np.ndarray, text_col: str = "text",
          keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per row: quality score between 0 and 1, and the number of bad lines."""
    def function(texts: list[str]) -> dict:
        share, lines = badness(texts, w, steps)
        return {"score": logistic(share[:, None], curve), "bad_lines": lines}

    return map_texts(docs, function, "score double, bad_lines bigint", text_col, keep)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from labels that are not held out."""
    docs = table(spark, folder, "documents")
    out = score(docs, *learn(docs, table(spark, folder, "labels")))
    return out.withColumn("held_out", held_out(F.col("doc_id"))).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
