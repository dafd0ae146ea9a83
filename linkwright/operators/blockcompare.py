"""All pairs of large blocks under 0/1 rules, compared as arrays.

The pairs of a block grow with the square of its records.  Where every one of them
counts, as for the unsupervised classifiers, none can be left out, but hardly any needs
a row or a comparison of its own: a block has far fewer different values than pairs.
Large blocks are cut into a grid of cells as in :mod:`.blocking`.  One task compares the
different values of a cell, and reads off for each pair which rules agree.  These
patterns are counted where they arise; only pairs with a wanted pattern become rows.

Two texts are first compared by their lengths and letters and, for Jaro, by the number
of characters that match.  What can still reach the threshold is compared in full.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from linkwright.functions.similarity import (
    WINKLER_MAX_PREFIX,
    WINKLER_PREFIX_WEIGHT,
    jaro,
    jaro_winkler,
    levenshtein_similarity,
    osa_distance,
)
from linkwright.operators.blocking import equi_pairs
from linkwright.operators.compare import left_fields, right_fields, score, total_column
from linkwright.session import checkpoint, shuffle_partitions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A block with more pairs than this is large.
LARGE_BLOCK = 10_000
# Records of each side in one cell.
CELL_RECORDS = 4096
# Patterns are bits of one number.
MOST_RULES = 16
_KERNELS = {"jaro": jaro, "jarowinkler": jaro_winkler, "jaro_winkler": jaro_winkler}
_SLICE = 1 << 20
_WORD = 64
_SLACK = 1e-9


def can_compare(rules) -> bool:
    """Whether all rules are 0/1 rules that arrays can decide."""
    return len(rules) <= MOST_RULES and all(
        r.method == "exact" or r.method == "string" and r.threshold is not None and float(r.threshold) > 0
        and r.algorithm in (*_KERNELS, "levenshtein") for r in rules)


# --- different texts of one cell -------------------------------------------------------

def _letters(texts: list[str]) -> np.ndarray:
    """A bit for each character of a text, another one each time that it comes again; some share a bit."""
    out = np.zeros(len(texts), np.uint64)
    for n, text in enumerate(texts):
        bits, times = 0, {}
        for letter in text:
            times[letter] = again = times.get(letter, 0) + 1
            bits |= 1 << (ord(letter) * 7 + again * 29) % _WORD
        out[n] = bits
    return out


def _windows() -> np.ndarray:
    """For each reach and position, the bits of the positions within reach."""
    return np.array([[((1 << min(k + reach + 1, _WORD)) - 1) & ~((1 << max(k - reach, 0)) - 1) for k in range(_WORD)]
                     for reach in range(_WORD)], np.uint64)


def _matching(a: list[str], b: list[str], i: np.ndarray, j: np.ndarray, longest: np.ndarray) -> np.ndarray:
    """How many characters of ``a[i]`` have a Jaro match in ``b[j]``, for texts of up to 64 characters."""
    letters = {c: n for n, c in enumerate(sorted(set("".join(a)) | set("".join(b))))}
    codes = np.full((len(a), max(map(len, a), default=0)), len(letters), np.int32)
    for n, text in enumerate(a):
        codes[n, :len(text)] = [letters[c] for c in text]
    places = np.zeros((len(b), len(letters) + 1), np.uint64)
    for n, text in enumerate(b):
        for k, c in enumerate(text):
            places[n, letters[c]] |= np.uint64(1 << k)
    windows, reach = _windows(), np.maximum(longest // 2 - 1, 0)
    used, matched = np.zeros(len(i), np.uint64), np.zeros(len(i), np.int32)
    for k in range(codes.shape[1]):
        free = places[j, codes[i, k]] & ~used & windows[reach, k]
        used |= free & (~free + np.uint64(1))
        matched += free != 0
    return matched


def similar_texts(a: list[str], b: list[str], algorithm: str, threshold: float) -> np.ndarray:
    """Which texts of ``a`` (rows) and ``b`` (columns) are at least ``threshold`` similar."""
    out = np.zeros((len(a), len(b)), bool)
    if not out.size:
        return out
    size_a, size_b = (np.array([len(t) for t in texts], np.int32) for texts in (a, b))
    bits_a, bits_b = _letters(a), _letters(b)
    edits = algorithm == "levenshtein"
    boost = 0.0 if algorithm == "jaro" else WINKLER_PREFIX_WEIGHT * WINKLER_MAX_PREFIX
    # The Jaro similarity without which no common prefix helps.
    least = (threshold - boost) / (1.0 - boost)
    allowed = np.floor((1.0 - threshold) * np.arange(max(size_a.max(), size_b.max()) + 1) + _SLACK).astype(np.int32)
    found = []
    for start in range(0, len(a), step := max(1, _SLICE // len(b))):
        n, m = size_a[start:start + step, None], size_b[None]
        x, y = bits_a[start:start + step, None], bits_b[None]
        lack_a, lack_b = np.bitwise_count(x & ~y), np.bitwise_count(y & ~x)
        if edits:
            near = (np.maximum(lack_a, lack_b) <= allowed[np.maximum(n, m)]) & (np.abs(n - m) <= allowed[np.maximum(n, m)])
        else:
            matched = np.minimum(n - lack_a, m - lack_b).astype(np.float32)
            near = matched * (1 / np.maximum(n, 1).astype(np.float32) + 1 / np.maximum(m, 1).astype(np.float32)) >= 3 * least - 1 - 1e-5
        i, j = np.nonzero(near & (n > 0) & (m > 0))
        found.append((i + start, j))
    i, j = (np.concatenate(parts) for parts in zip(*found))
    if edits:
        good = [(allowed[max(len(a[p]), len(b[q]))] >= osa_distance(a[p], b[q]) and levenshtein_similarity(a[p], b[q]) >= threshold)
                if a[p] != b[q] else True for p, q in zip(i.tolist(), j.tolist())]
        out[i, j] = good
        return out
    longest = np.maximum(size_a[i], size_b[j])
    short = longest <= _WORD - 1
    if short.any():
        p, q = i[short], j[short]
        rows, cols = [t if len(t) < _WORD else "" for t in a], [t if len(t) < _WORD else "" for t in b]
        keep = np.ones(len(i), bool)
        for start in range(0, len(p), _SLICE):
            part = slice(start, start + _SLICE)
            matched = _matching(rows, cols, p[part], q[part], longest[short][part])
            highest = np.where(matched > 0, (matched / size_a[p[part]] + matched / size_b[q[part]] + 1.0) / 3.0, 0.0)
            if boost:
                heads = [np.array([t[:WINKLER_MAX_PREFIX].ljust(WINKLER_MAX_PREFIX, pad) for t in texts]).view(np.uint32).reshape(len(texts), -1)
                         for texts, pad in ((rows, "\x01"), (cols, "\x02"))]
                same = np.logical_and.accumulate(heads[0][p[part]] == heads[1][q[part]], axis=1).sum(axis=1)
                highest = highest + WINKLER_PREFIX_WEIGHT * same * (1.0 - highest)
            keep[np.nonzero(short)[0][part]] = highest >= threshold - _SLACK
        i, j = i[keep], j[keep]
    kernel = _KERNELS[algorithm]
    out[i, j] = [kernel(a[p], b[q]) >= threshold for p, q in zip(i.tolist(), j.tolist())]
    return out


# --- pairs of one cell --------------------------------------------------------------------

def _numbers(column: pa.ChunkedArray) -> tuple[np.ndarray, list]:
    """The different values of a column, and for each row the number of its value, -1 for null."""
    encoded = column.combine_chunks().dictionary_encode()
    encoded = encoded.combine_chunks() if isinstance(encoded, pa.ChunkedArray) else encoded
    return encoded.indices.fill_null(-1).to_numpy(zero_copy_only=False), encoded.dictionary.to_pylist()


def _patterns(left: pa.Table, right: pa.Table, rules: list[tuple], ordered: bool):
    """(first row, patterns, counted) of the cell's pairs, a few left records at a time.

    Bit n of a pattern says whether rule n agrees.  ``counted`` marks the pairs whose
    left id is the greater one, if only those count.
    """
    tests = []
    for field, other, algorithm, threshold in rules:
        (l, values), (r, others) = _numbers(left[f"_f_{field}"]), _numbers(right[f"_f_{other}"])
        if algorithm is None:
            number = {v: n for n, v in enumerate(values)}
            same = np.array([*(number.get(v, -2) for v in others), -2])
            tests.append((None, l, same[r]))
        else:
            alike = np.zeros((len(values) + 1, len(others) + 1), bool)
            alike[:-1, :-1] = similar_texts(values, others, algorithm, threshold)
            tests.append((alike[:, r], l, None))
    if ordered:
        ids = left["_id"].to_pylist() + right["_id"].to_pylist()
        place = {v: n for n, v in enumerate(sorted(set(ids)))}
        place = np.array([place[v] for v in ids])
        places = place[:len(left)], place[len(left):]
    kind = np.uint8 if len(rules) <= 8 else np.uint16
    for start in range(0, len(left), step := max(1, _SLICE // len(right))):
        rows, out = slice(start, start + step), None
        for n, (alike, l, r) in enumerate(tests):
            agrees = (l[rows, None] == r[None] if alike is None else alike[l[rows]]).astype(kind)
            agrees = np.left_shift(agrees, n, out=agrees)
            out = agrees if out is None else np.bitwise_or(out, agrees, out=out)
        yield start, out, places[0][rows, None] > places[1][None] if ordered else None


def _counter(rules: list[tuple], ordered: bool):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        counts = np.zeros(1 << len(rules), np.int64)
        if len(left) and len(right):
            for _, patterns, counted in _patterns(left, right, rules, ordered):
                counts += np.bincount(patterns.ravel() if counted is None else patterns[counted], minlength=len(counts))
        held = np.nonzero(counts)[0]
        return pa.table({"_pattern": pa.array(held, pa.int32()), "_n": pa.array(counts[held], pa.int64())})
    return run


def _finder(rules: list[tuple], ordered: bool, wanted: np.ndarray):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        i, j, kinds = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        if len(left) and len(right):
            for start, patterns, counted in _patterns(left, right, rules, ordered):
                p, q = np.nonzero(wanted[patterns] if counted is None else wanted[patterns] & counted)
                i.append(p + start), j.append(q), kinds.append(patterns[p, q].astype(np.int32))
        return pa.table({"id_l": left["_id"].take(pa.array(np.concatenate(i))), "id_r": right["_id"].take(pa.array(np.concatenate(j))),
                         "_pattern": pa.array(np.concatenate(kinds))})
    return run


# --- blocks ----------------------------------------------------------------------------------

class ComparedBlocks:
    """The pairs with equal ``key`` columns of ``left`` and ``right`` (None: of ``left`` with itself, ``id_l > id_r``)."""

    def __init__(self, left: DataFrame, right: DataFrame | None, key: list[str], rules, *,
                 large_block: int = LARGE_BLOCK, cell_records: int = CELL_RECORDS):
        self.rules, self.key, self.dedup = list(rules), list(key), right is None
        self.left, self.right = (df.dropna(subset=["id", *key] if self.dedup else key) for df in (left, left if right is None else right))
        counts = [df.groupBy(*key).agg(F.count(F.lit(1)).alias(name)) for df, name in ((self.left, "_nl"), (self.right, "_nr"))]
        counts = counts[0].withColumn("_nr", F.col("_nl")) if self.dedup else counts[0].join(counts[1], key)
        cells = lambda n: F.ceil(F.col(n) / F.lit(cell_records)).cast("int")
        self.large = checkpoint(counts.where(F.col("_nl") * F.col("_nr") > large_block).select(*key, cells("_nl").alias("_a"), cells("_nr").alias("_b")))

    def _small(self, **cut) -> DataFrame:
        """Scored pairs of the other blocks."""
        left, right = (df.join(self.large.select(*self.key), self.key, "left_anti") for df in (self.left, self.right))
        columns, carry = [F.col(k) for k in self.key], list(dict.fromkeys(left_fields(self.rules) + right_fields(self.rules)))
        return score(equi_pairs(left, right, columns, columns, carry, carry, dedup=self.dedup, split_hot_keys=False), self.rules, **cut)

    def _cells(self, run, schema: StructType) -> DataFrame:
        """``run`` on each cell of the large blocks."""
        sides = []
        for df, fields, own, other in ((self.left, left_fields(self.rules), "_a", "_b"), (self.right, right_fields(self.rules), "_b", "_a")):
            rows = df.select(F.col("id").alias("_id"), *[F.col(k).alias(f"_k{n}") for n, k in enumerate(self.key)], *[F.col(f).alias(f"_f_{f}") for f in fields])
            large = self.large.withColumnsRenamed({k: f"_k{n}" for n, k in enumerate(self.key)})
            keys = [f"_k{n}" for n in range(len(self.key))]
            rows = (rows.join(large, keys).withColumn(f"_at{own}", F.pmod(F.xxhash64("_id"), F.col(own)).cast("int"))
                    .withColumn(f"_at{other}", F.explode(F.sequence(F.lit(0), F.col(other) - 1))).drop("_a", "_b"))
            cell = [*keys, "_at_a", "_at_b"]
            # The work of a cell does not show in the size of its rows, so the tasks must not be merged for being small.
            sides.append(rows.repartition(shuffle_partitions(df.sparkSession), *cell).groupBy(*cell))
        return sides[0].cogroup(sides[1]).applyInArrow(run, schema)

    def _tests(self) -> list[tuple]:
        return [(r.field, r.other, None if r.method == "exact" else r.algorithm, r.threshold and float(r.threshold)) for r in self.rules]

    def _features(self) -> list[Column]:
        return [F.col("_pattern").bitwiseAND(F.lit(1 << n)).cast("boolean").cast("double").alias(r.name) for n, r in enumerate(self.rules)]

    def counts(self) -> DataFrame:
        """One feature column per rule and ``_n``, the number of pairs with these features."""
        names = [r.name for r in self.rules]
        found = self._cells(_counter(self._tests(), self.dedup), StructType([StructField("_pattern", IntegerType()), StructField("_n", LongType())]))
        few = self._small().select(*names, F.lit(1).cast("long").alias("_n"))
        return found.select(*self._features(), "_n").unionByName(few).groupBy(*names).agg(F.sum("_n").alias("_n"))

    def pairs(self, wanted=lambda features: True, **cut) -> DataFrame:
        """Scored pairs of which ``wanted`` says yes to the features of a pair, a tuple of 0 and 1; of small blocks
        there may be others.  ``cut`` (``min_total``, ``strict``) may leave out more of those."""
        known = np.array([bool(wanted(tuple(p >> n & 1 for n in range(len(self.rules))))) for p in range(1 << len(self.rules))])
        ids = [StructField(name, df.schema["id"].dataType) for name, df in (("id_l", self.left), ("id_r", self.right))]
        found = self._cells(_finder(self._tests(), self.dedup, known), StructType([*ids, StructField("_pattern", IntegerType())]))
        return found.select("id_l", "id_r", *self._features()).withColumn("total_score", total_column(self.rules)).unionByName(self._small(**cut))
