"""Language identification as inference of a document's mixture of languages.

Learning: one Spark aggregation counts hashed letter trigrams per language over
all labelled documents, giving a smoothed trigram distribution per language.

Inference: a text is cut into short segments of fixed length; each segment has
a log likelihood under each language.  Expectation-maximisation estimates the
share of every language in the document, then the languages are ranked by share
and the set of the first k is chosen whose likelihood, less a penalty for each
language, is greatest.  The largest share of the chosen set names the document.

Null texts and texts without a letter get ``und`` with score 0.  Labels that
are null teach nothing.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.llm.documents import held_out, map_texts, release_memory, slices, table

BUCKETS = 1 << 16
SEGMENT_CHARS = 64
PENALTY = 12.0             # log likelihood that one more language has to earn
UNDETERMINED = "und"

_letters: dict[str, np.ndarray] = {}


def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter; built once per process."""
    if "table" not in _letters:
        _letters["table"] = np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), dtype=bool)
    return _letters["table"]


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the trigram around each character of the joined texts, whether
    that character is a letter, and each text's first position.

    Texts are lower-cased; characters that are not letters all count as one
    boundary sign.  Each text ends with a boundary.
    """
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "replace"), dtype=np.uint32)
    is_letter = letter_table()[codes]
    codes = np.where(is_letter, codes, np.uint32(0))
    before, after = np.empty_like(codes), np.empty_like(codes)
    before[0], before[1:] = 0, codes[:-1]
    after[-1], after[:-1] = 0, codes[1:]
    mixed = before * np.uint32(0x9E3779B1) + codes * np.uint32(0x85EBCA77) + after * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    starts = np.cumsum([0] + [len(t) + 1 for t in lowered[:-1]])
    return (mixed >> np.uint32(16)).astype(np.int64), is_letter, starts


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages of the labelled rows and their log trigram probabilities.

    The driver receives at most ``BUCKETS`` counts per language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = [t or "" for t in batch.column(0).to_pylist()], np.array(batch.column(1).to_pylist())
            for lang in np.unique(langs):
                own = [texts[i] for i in np.flatnonzero(langs == lang)]
                for start, end in slices(own):
                    grams, is_letter, _ = trigrams(own[start:end])
                    found = np.bincount(grams[is_letter], minlength=BUCKETS)
                    sums[str(lang)] = sums.get(str(lang), 0) + found
        for lang, counts in sums.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen)), pa.array(seen), pa.array(counts[seen])], names=["lang", "bucket", "n"])

    labelled = docs.select(F.col(text_col), F.col(lang_col).cast("string")).where(F.col(lang_col).isNotNull())
    found = (labelled.mapInArrow(count, "lang string, bucket bigint, n bigint")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(found["lang"].unique())
    counts = np.zeros((BUCKETS, len(names)))
    counts[found["bucket"], found["lang"].map({x: i for i, x in enumerate(names)}).astype(int)] = found["n"]
    smooth = counts + 0.5
    return names, np.log(smooth / smooth.sum(axis=0)).astype(np.float32)


def _mixture(lik: np.ndarray, top: np.ndarray, doc: np.ndarray, starts: np.ndarray, share: np.ndarray,
             rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of the languages' shares; the log likelihood per document."""
    sizes = np.diff(np.append(starts, len(lik)))[:, None]
    for _ in range(rounds):
        joint = lik * share[doc]
        joint /= joint.sum(axis=1, keepdims=True)
        share = np.add.reduceat(joint, starts, axis=0) / sizes
    total = np.log(np.maximum((lik * share[doc]).sum(axis=1), 1e-300)) + top
    return share, np.add.reduceat(total, starts)


def infer(texts: list[str], log_prob: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of each language in each text (zero outside the chosen set), and
    whether the text has a letter."""
    grams, is_letter, starts = trigrams(texts)
    ends = np.append(starts[1:], len(grams))
    parts = [np.arange(a, b, SEGMENT_CHARS) for a, b in zip(starts, ends)]
    cuts, sizes = np.concatenate(parts), np.array([len(p) for p in parts])
    doc, first = np.repeat(np.arange(len(texts)), sizes), np.cumsum(np.append(0, sizes[:-1]))
    score = np.add.reduceat(log_prob[grams] * is_letter[:, None], cuts, axis=0).astype(np.float64)
    top = score.max(axis=1)
    lik = np.exp(np.maximum(score - top[:, None], -600)) + 1e-250
    n = log_prob.shape[1]
    full, _ = _mixture(lik, top, doc, first, np.full((len(texts), n), 1 / n), 8)
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    best, shares = np.full(len(texts), -np.inf), full
    # No set is likelier than each segment under its own best language.
    ceiling = np.add.reduceat(top, first)
    for k in range(1, n + 1):
        if not (ceiling - PENALTY * k > best).any():
            break
        start = np.where(rank < k, full + 1e-6, 0)
        share, value = _mixture(lik, top, doc, first, start / start.sum(axis=1, keepdims=True), 1 if k == 1 else 5)
        better = value - PENALTY * k > best
        best = np.where(better, value - PENALTY * k, best)
        shares = np.where(better[:, None], share, shares)
    return shares, np.add.reduceat(is_letter, starts) > 0


def identify(docs: DataFrame, names: list[str], log_prob: np.ndarray, text_col: str = "text",
             keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per row: lang_pred, score (its share of the text) and the set of languages found."""
    def function(texts: list[str]) -> dict:
        shares, known = infer(texts, log_prob) if names else (np.zeros((len(texts), 1)), np.zeros(len(texts), bool))
        best = shares.argmax(axis=1)
        return {"lang_pred": [names[b] if k else UNDETERMINED for b, k in zip(best, known)],
                "score": np.where(known, np.clip(shares.max(axis=1), 0, 1), 0.0),
                "languages": [[names[i] for i in np.argsort(-s, kind="stable") if s[i] >= 0.01] if k else []
                              for s, k in zip(shares, known)]}

    return map_texts(docs, function, "lang_pred string, score double, languages array<string>", text_col, keep)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = table(spark, folder, "documents")
    names, log_prob = learn(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, names, log_prob).withColumn("held_out", held_out(F.col("doc_id")))


def drop_undetermined(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text is in a language, with all their columns."""
    names, log_prob = learn(docs.where(~held_out(F.col(id_col))), text_col, lang_col)
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    found = identify(rows, names, log_prob, keep=("row",))
    return found.where(F.col("lang_pred") != UNDETERMINED).select("row.*")
