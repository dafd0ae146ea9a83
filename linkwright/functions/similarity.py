"""Field comparators: one Spark Column per compared field pair.

Every builder takes two Columns (left and right value) and returns a double
Column in [0, 1].  A NULL on either side always scores 0.0, so a missing value
never counts as agreement.  Text is compared as stored, character by character
(Unicode code points): case, spaces and decomposed letters all count.

Exact, numeric, date and Levenshtein comparisons are built-in Spark
expressions and stay inside whole-stage code generation.  Spark has no Jaro,
Jaro-Winkler, optimal-string-alignment or q-gram similarity, so those run as
Arrow-batched pandas UDFs over small pure-Python kernels (a few dozen lines
each); the kernels are also exposed for tests and for driver-side checks.
"""

from __future__ import annotations

import math
import sys
from collections import Counter

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Executors receive the UDF kernels by value, so the package does not have to
# be installed on every worker of a cluster.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Jaro-Winkler constants: prefix weight and the longest prefix that counts;
# the prefix boost only applies when the plain Jaro score exceeds the floor.
WINKLER_PREFIX_WEIGHT = 0.1
WINKLER_MAX_PREFIX = 4
WINKLER_BOOST_FLOOR = 0.7

# Long texts switch the optimal-string-alignment kernel to numpy rows.
_OSA_NUMPY_CELLS = 4096


# ---------------------------------------------------------------------------
# Pure-Python kernels (scalar, used inside the pandas UDFs)
# ---------------------------------------------------------------------------

def jaro(a: str | None, b: str | None) -> float:
    """Jaro similarity: (m/|a| + m/|b| + (m - t)/m) / 3, 0 when m = 0.

    Characters match when equal and at most max(|a|,|b|) // 2 - 1 positions
    apart, each character used once (the first free one in ``b``); t is half
    the matched characters that are out of order (integer division).  The
    positions of each character in ``b`` are kept as an integer bit mask, so
    finding the first free match inside the window is a few integer
    operations instead of a scan of the window.
    """
    if a is None or b is None:
        return 0.0
    la, lb = len(a), len(b)
    if la == 0 or lb == 0:
        return 0.0
    if a == b:
        return 1.0
    reach = max(la, lb) // 2 - 1
    if reach < 0:
        reach = 0
    positions: dict[str, int] = {}
    for j, ch in enumerate(b):
        positions[ch] = positions.get(ch, 0) | (1 << j)
    used = 0
    a_matched = []
    for i, ch in enumerate(a):
        free = positions.get(ch, 0) & ~used
        if not free:
            continue
        lo = i - reach if i > reach else 0
        free &= ((1 << (i + reach + 1)) - 1) & ~((1 << lo) - 1)
        if free:
            used |= free & -free
            a_matched.append(ch)
    m = len(a_matched)
    if m == 0:
        return 0.0
    out_of_order = 0
    k = 0
    while used:
        low = used & -used
        if b[low.bit_length() - 1] != a_matched[k]:
            out_of_order += 1
        k += 1
        used ^= low
    half_transpositions = out_of_order // 2
    return (m / la + m / lb + (m - half_transpositions) / m) / 3.0


def jaro_winkler(a: str | None, b: str | None) -> float:
    """Jaro plus 0.1 * common prefix (at most 4) * (1 - Jaro), only above 0.7."""
    sim = jaro(a, b)
    if sim <= WINKLER_BOOST_FLOOR:
        return sim
    prefix = 0
    for x, y in zip(a[:WINKLER_MAX_PREFIX], b[:WINKLER_MAX_PREFIX]):
        if x != y:
            break
        prefix += 1
    return sim + WINKLER_PREFIX_WEIGHT * prefix * (1.0 - sim)


def osa_distance(a: str, b: str) -> int:
    """Optimal string alignment distance: insert, delete, substitute and swap
    of two adjacent characters, each costing 1, no substring edited twice.

    Hyyrö's bit-parallel algorithm: a column of the distance table is kept as
    the bit masks of its steps up and down, so each character of ``b`` takes a few
    operations on whole numbers.
    """
    if not a or not b:
        return len(a) or len(b)
    if len(a) * len(b) > _OSA_NUMPY_CELLS:
        return _osa_numpy(a, b)
    positions: dict[str, int] = {}
    for i, ch in enumerate(a):
        positions[ch] = positions.get(ch, 0) | (1 << i)
    full, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, diagonal, before, distance = full, 0, 0, 0, len(a)
    for ch in b:
        here = positions.get(ch, 0)
        swap = ((~diagonal & here) << 1) & before
        diagonal = ((((here & up) + up) ^ up) | here | down | swap) & full
        right_up, right_down = (down | ~(diagonal | up)) & full, diagonal & up
        if right_up & last:
            distance += 1
        elif right_down & last:
            distance -= 1
        right_up, right_down = (right_up << 1 | 1) & full, (right_down << 1) & full
        up, down, before = (right_down | ~(diagonal | right_up)) & full, right_up & diagonal, here
    return distance


def _codes(s: str) -> np.ndarray:
    return np.frombuffer(s.encode("utf-32-le"), dtype=np.uint32)


def _osa_numpy(a: str, b: str) -> int:
    """Row-at-a-time optimal string alignment with numpy.

    Deletion, substitution and swap only look at earlier rows, so they are
    vectorised; insertion (left neighbour + 1) is a running minimum of
    ``row[k] - k`` shifted back by ``j``.
    """
    ca, cb = _codes(a), _codes(b)
    la, lb = len(ca), len(cb)
    steps = np.arange(lb + 1, dtype=np.int64)
    prev2 = None
    prev = steps.copy()
    for i in range(1, la + 1):
        ai = ca[i - 1]
        best = np.minimum(prev[1:] + 1, prev[:-1] + (cb != ai))
        if i > 1:
            swap = (cb[:-1] == ai) & (cb[1:] == ca[i - 2])
            if swap.any():
                best[1:] = np.where(swap, np.minimum(best[1:], prev2[:-2] + 1), best[1:])
        row = np.empty(lb + 1, dtype=np.int64)
        row[0] = i
        row[1:] = best
        row = np.minimum.accumulate(row - steps) + steps
        prev2, prev = prev, row
    return int(prev[lb])


def osa_similarity(a: str | None, b: str | None) -> float:
    """1 - OSA distance / longer length; 0 when both are empty or one is NULL."""
    if a is None or b is None:
        return 0.0
    longest = max(len(a), len(b))
    if longest == 0:
        return 0.0
    return 1.0 - osa_distance(a, b) / longest


def levenshtein_similarity(a: str | None, b: str | None) -> float:
    """1 - Levenshtein distance / longer length (plain-Python kernel, used by tests)."""
    if a is None or b is None:
        return 0.0
    la, lb = len(a), len(b)
    if max(la, lb) == 0:
        return 0.0
    prev = list(range(lb + 1))
    for i in range(1, la + 1):
        cur = [i] + [0] * lb
        for j in range(1, lb + 1):
            cur[j] = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (a[i - 1] != b[j - 1]))
        prev = cur
    return 1.0 - prev[lb] / max(la, lb)


def _bigrams(s: str) -> Counter:
    return Counter(s[i:i + 2] for i in range(len(s) - 1))


def qgram_similarity(a: str | None, b: str | None) -> float:
    """1 - |A symmetric-difference B| / (|A| + |B|) over 2-gram multisets."""
    if a is None or b is None:
        return 0.0
    ga, gb = _bigrams(a), _bigrams(b)
    total = sum(ga.values()) + sum(gb.values())
    if total == 0:
        return 0.0
    sym = sum(abs(ga[g] - gb[g]) for g in ga.keys() | gb.keys())
    return 1.0 - sym / total


def cosine_similarity(a: str | None, b: str | None) -> float:
    """Cosine of the 2-gram count vectors; 0 when either has no 2-gram."""
    if a is None or b is None:
        return 0.0
    ga, gb = _bigrams(a), _bigrams(b)
    if not ga or not gb:
        return 0.0
    dot = sum(c * gb[g] for g, c in ga.items())
    norm = math.sqrt(sum(c * c for c in ga.values())) * math.sqrt(sum(c * c for c in gb.values()))
    return dot / norm


# ---------------------------------------------------------------------------
# Arrow-batched pandas UDFs
# ---------------------------------------------------------------------------

def _vectorise(kernel):
    """Batch wrapper: each distinct value pair of an Arrow batch is scored once
    (names, cities and streets repeat a lot across candidate pairs)."""
    def run(left: pd.Series, right: pd.Series) -> pd.Series:
        seen: dict = {}
        out = []
        for pair in zip(left, right):
            v = seen.get(pair)
            if v is None:
                v = kernel(*pair)
                seen[pair] = v
            out.append(v)
        return pd.Series(out, dtype="float64")
    return run


# Marked as non-deterministic so that Spark computes each similarity once: it
# would else push later filters on the result below it, and compute it there again.
jaro_udf = F.pandas_udf(_vectorise(jaro), DoubleType()).asNondeterministic()
jaro_winkler_udf = F.pandas_udf(_vectorise(jaro_winkler), DoubleType()).asNondeterministic()
osa_udf = F.pandas_udf(_vectorise(osa_similarity), DoubleType()).asNondeterministic()
qgram_udf = F.pandas_udf(_vectorise(qgram_similarity), DoubleType()).asNondeterministic()
cosine_udf = F.pandas_udf(_vectorise(cosine_similarity), DoubleType()).asNondeterministic()


# ---------------------------------------------------------------------------
# Column builders
# ---------------------------------------------------------------------------

def exact(left: Column, right: Column) -> Column:
    """1.0 when both values are equal, else 0.0 (also when either is NULL)."""
    return F.when(left.isNotNull() & right.isNotNull() & (left == right), F.lit(1.0)).otherwise(F.lit(0.0))


def _longest(left: Column, right: Column) -> Column:
    return F.greatest(F.length(left), F.length(right))


def levenshtein(left: Column, right: Column) -> Column:
    """1 - edit distance / longer length, by character; 0 if both empty."""
    longest = _longest(left, right)
    sim = F.lit(1.0) - F.levenshtein(left, right).cast("double") / longest.cast("double")
    return F.when(left.isNull() | right.isNull() | (longest == 0), F.lit(0.0)).otherwise(sim)


def levenshtein_at_least(left: Column, right: Column, threshold: float) -> Column:
    """Thresholded Levenshtein feature (1.0 when similarity >= threshold).

    Uses Spark's bounded edit distance: the computation stops once the
    distance exceeds the largest one the threshold allows, so long texts that
    differ a lot cost little.  The final test repeats the exact double
    comparison, so the result equals thresholding :func:`levenshtein`.
    """
    longest = _longest(left, right)
    bound = F.floor(F.lit(1.0 - threshold) * longest.cast("double") + F.lit(1e-9)).cast("int")
    dist = F.call_function("levenshtein", left, right, F.greatest(bound, F.lit(0)))
    sim = F.lit(1.0) - dist.cast("double") / longest.cast("double")
    ok = left.isNotNull() & right.isNotNull() & (longest > 0) & (dist >= 0) & (sim >= F.lit(float(threshold)))
    return F.when(ok, F.lit(1.0)).otherwise(F.lit(0.0))


def jaro_similarity(left: Column, right: Column) -> Column:
    return jaro_udf(left, right)


def jaro_winkler_similarity(left: Column, right: Column) -> Column:
    return jaro_winkler_udf(left, right)


def letters(text: Column) -> Column:
    """A bit for each character of a text, another one each time that it comes again; some share a bit."""
    def bit(i):
        letter = F.substring(text, i, F.lit(1))
        times = i - F.length(F.replace(F.substring(text, F.lit(1), i), letter, F.lit("")))
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(letter, times), F.lit(64)))

    bits = F.transform(F.sequence(F.lit(1), F.length(text)), bit)
    return F.when(F.length(text) > 0, F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))).otherwise(F.lit(0).cast("long"))


def jaro_winkler_reach(left: Column, right: Column, left_letters: Column, right_letters: Column) -> Column:
    """No less than the Jaro-Winkler similarity, from lengths, :func:`letters` and first characters alone.

    A character that the other text lacks, or has less often, has no match.
    """
    n, m = F.length(left), F.length(right)
    matched = F.least(n - F.bit_count(left_letters.bitwiseAND(F.bitwise_not(right_letters))),
                      m - F.bit_count(right_letters.bitwiseAND(F.bitwise_not(left_letters))))
    highest = (matched / n + matched / m + F.lit(1.0)) / F.lit(3.0)
    prefix = F.lit(WINKLER_MAX_PREFIX)
    for k in range(WINKLER_MAX_PREFIX, 0, -1):
        prefix = F.when(F.substring(left, 1, k) != F.substring(right, 1, k), F.lit(k - 1)).otherwise(prefix)
    return F.when((n > 0) & (m > 0) & (matched > 0), highest + F.lit(WINKLER_PREFIX_WEIGHT) * prefix * (F.lit(1.0) - highest)).otherwise(F.lit(0.0))


def damerau_levenshtein(left: Column, right: Column) -> Column:
    return osa_udf(left, right)


def qgram(left: Column, right: Column) -> Column:
    return qgram_udf(left, right)


def cosine(left: Column, right: Column) -> Column:
    return cosine_udf(left, right)


def numeric_linear(left: Column, right: Column, offset: float = 0.0, scale: float = 1.0) -> Column:
    """Linear closeness: 1 within ``offset``, then falling by 1/(2*scale) per
    unit to 0; NULL on either side gives 0."""
    d = F.abs(left.cast("double") - right.cast("double"))
    decay = F.greatest(F.lit(0.0), F.lit(1.0) - (d - F.lit(float(offset))) / F.lit(2.0 * float(scale)))
    sim = F.when(d <= F.lit(float(offset)), F.lit(1.0)).otherwise(decay)
    return F.when(left.isNull() | right.isNull(), F.lit(0.0)).otherwise(sim)


def date_within(left: Column, right: Column, days: int = 365) -> Column:
    """1.0 when the two dates are at most ``days`` apart; NULL gives 0."""
    gap = F.abs(F.datediff(left.cast("date"), right.cast("date")))
    return F.when(gap.isNotNull() & (gap <= F.lit(int(days))), F.lit(1.0)).otherwise(F.lit(0.0))


STRING_ALGORITHMS = {
    "jarowinkler": jaro_winkler_similarity,
    "jaro_winkler": jaro_winkler_similarity,
    "jaro": jaro_similarity,
    "levenshtein": levenshtein,
    "damerau_levenshtein": damerau_levenshtein,
    "qgram": qgram,
    "cosine": cosine,
}

# Algorithms evaluated in the JVM (cheap) versus in Python UDFs (costly).
NATIVE_STRING_ALGORITHMS = frozenset({"levenshtein"})


def string_similarity(left: Column, right: Column, algorithm: str = "jarowinkler") -> Column:
    try:
        builder = STRING_ALGORITHMS[algorithm]
    except KeyError:
        raise ValueError(f"unknown string algorithm {algorithm!r}; known: {sorted(STRING_ALGORITHMS)}") from None
    return builder(left, right)


def at_least(sim: Column, threshold: float) -> Column:
    """0/1 feature: 1.0 when the similarity reaches the threshold."""
    return F.when(sim >= F.lit(float(threshold)), F.lit(1.0)).otherwise(F.lit(0.0))
