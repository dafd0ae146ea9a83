"""Full comparison without a cross join.

Comparing every record with every other is quadratic and does not survive a
large cluster.  When the pairs are then cut by a score threshold, most of that
work is wasted: a kept pair must agree on enough 0/1 rules.  If the rules that
can be found through an equi-join ("indexable" rules) are chosen so that the
other rules alone cannot reach the cut, every kept pair agrees on at least one
chosen rule.  The candidate set is then the union of those equi-joins, which
is exact for the thresholded result:

* an exact rule is found by joining on the field itself;
* a 2-gram rule is found through each text's rarest 2-grams (:mod:`.gramindex`);
* a Levenshtein rule with threshold t is found by the pigeonhole (partition)
  principle: a string with at most tau edits to another keeps one of its
  tau + 1 segments unchanged, at a position shifted by the edits before it.
  Long strings emit their segments, short strings emit every substring that
  could be one of them, and the two meet in an equi-join on
  (length, segment number, text).

Any fixed partition of each string length keeps this exact, so the segment
boundaries are chosen from the data: positions where every string carries the
same character (a format prefix such as a country code) carry no information,
and an even split would make such a segment match nearly every partner.  The
character entropy of each position is measured once per length (one small
aggregate) and the boundaries split the total entropy evenly.  Remaining hot
signatures are split by the skew handling of :func:`equi_pairs`.

Bound to lengths and positions, the signatures of a text grow with the cube of
its length.  Partners longer than ``POSITIONED_LENGTH`` are therefore found by
segments of one width for all lengths between two powers of two: the long side
emits its tau + 1 segments, the short side each of its substrings of that width,
so both grow in proportion to the text.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwright.functions.similarity import levenshtein_at_least
from linkwright.operators import gramindex
from linkwright.operators.blocking import PAIRS_PER_TASK, equi_pairs, grid_sizes
from linkwright.session import checkpoint
from linkwright.spec import RuleSpec

_EPS = 1e-9
# Up to this length of the longer text, segments are bound to their positions.
POSITIONED_LENGTH = 64
# Up to this many too frequent signatures are sent to every task.
SENT_SIGNATURES = 200_000


class NoCoverError(ValueError):
    """Raised when full comparison cannot be resolved without all pairs."""


def indexable(rule: RuleSpec) -> bool:
    if rule.method == "exact":
        return True
    return (rule.method == "string" and rule.algorithm in ("levenshtein", *gramindex.ALGORITHMS)
            and rule.threshold is not None and 0.0 < float(rule.threshold) <= 1.0)


def choose_cover(rules, min_total: float, strict: bool, *, without=(), last=()) -> list[RuleSpec]:
    """Fewest indexable rules such that the others alone cannot reach the cut.

    Every feature is at most 1, so with c chosen rules at 0 a pair scores at
    most len(rules) - c.  Rules on the fields ``without`` are not chosen, those
    named in ``last`` only after all others.
    """
    rules = list(rules)
    ranked = sorted([r for r in rules if indexable(r) and r.field not in without],
                    key=lambda r: (r.name in last, 0 if r.method == "exact" else 1, -float(r.threshold or 1.0)))
    k = len(rules)
    for c in range(0, len(ranked) + 1):
        rest = float(k - c)
        if (rest <= min_total) if strict else (rest < min_total - _EPS):
            return ranked[:c]
    raise NoCoverError(
        "full comparison needs a score cut that exact or thresholded Levenshtein or 2-gram rules can cover; "
        "use block or sorted neighbourhood indexing instead")


def _tau(length):
    return F.floor((F.lit(1.0) - F.col("_t")) * length.cast("double") + F.lit(_EPS)).cast("int")


def _tau_py(length: int, t: float) -> int:
    return int(math.floor((1.0 - t) * length + _EPS))


def _balanced_cuts(entropy: list[float], parts: int) -> list[tuple[int, int]]:
    """(start, length) of ``parts`` contiguous segments of similar entropy."""
    n = len(entropy)
    weights = [e + 1e-6 for e in entropy]
    total = sum(weights)
    cuts, acc, start = [], 0.0, 0
    for k in range(1, parts):
        target = total * k / parts
        end = start + 1
        acc += weights[start]
        # Advance while the segment is short of its share, leaving one
        # position for each segment still to come.
        while end < n - (parts - k) and acc + weights[end] <= target:
            acc += weights[end]
            end += 1
        cuts.append((start, end - start))
        start = end
    cuts.append((start, n - start))
    return cuts


def segment_plan(values: DataFrame, t: float) -> DataFrame | None:
    """(_len, _seg, _pos, _slen) for every length up to POSITIONED_LENGTH
    present in ``values`` (column ``_s``); at most 64 * 64 rows."""
    spark = values.sparkSession
    chars = (values.where(F.length("_s").between(1, POSITIONED_LENGTH))
             .select(F.length("_s").alias("_len"), F.posexplode(F.split("_s", "")).alias("_p", "_c")))
    counts = chars.groupBy("_len", "_p", "_c").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy("_len", "_p").agg(F.sum("_n").alias("_tot"))
    ent = (counts.join(totals, ["_len", "_p"])
           .groupBy("_len", "_p").agg(F.sum(-(F.col("_n") / F.col("_tot")) * F.log2(F.col("_n") / F.col("_tot")))
                                      .alias("_h")).collect())
    by_len: dict[int, list[float]] = {}
    for r in ent:
        by_len.setdefault(int(r["_len"]), []).append((int(r["_p"]), float(r["_h"])))
    rows = []
    for length, hs in by_len.items():
        hs.sort()
        entropy = [h for _, h in hs]
        if len(entropy) != length:
            continue
        parts = _tau_py(length, t) + 1
        for seg, (pos, slen) in enumerate(_balanced_cuts(entropy, parts)):
            rows.append((length, seg, pos, slen))
    if not rows:
        return None
    return spark.createDataFrame(rows, "_len int, _seg int, _pos int, _slen int")


def _with_layout(df: DataFrame, plan: DataFrame | None) -> DataFrame:
    """Add _pos/_slen for (_len, _seg, _q): planned, else an even split."""
    base = F.floor(F.col("_len") / F.col("_q")).cast("int")
    first_long = F.col("_q") - F.pmod(F.col("_len"), F.col("_q"))
    even_len = base + F.when(F.col("_seg") >= first_long, 1).otherwise(0)
    even_pos = F.col("_seg") * base + F.greatest(F.lit(0), F.col("_seg") - first_long)
    if plan is None:
        return df.withColumn("_pos", even_pos).withColumn("_slen", even_len)
    joined = df.join(F.broadcast(plan.withColumnRenamed("_pos", "_ppos").withColumnRenamed("_slen", "_pslen")),
                     ["_len", "_seg"], "left")
    return (joined.withColumn("_pos", F.coalesce("_ppos", even_pos))
            .withColumn("_slen", F.coalesce("_pslen", even_len)).drop("_ppos", "_pslen"))


def _size_class(length):
    """The greatest power of two that is no greater than ``length``, as its exponent."""
    return F.length(F.bin(length)) - 1


def _width(size_class):
    """Segment width at which every length of the class has room for tau + 1 segments."""
    least = F.pow(F.lit(2.0), size_class)
    return F.greatest(F.lit(1), F.floor(least / ((F.lit(1.0) - F.col("_t")) * least + 1 + 1e-6)).cast("int"))


def _pieces(starts, width):
    """The different substrings of ``_s`` of one width at ``starts`` (from 1)."""
    return F.explode(F.array_distinct(F.transform(starts, lambda start: F.substring(F.col("_s"), start, width))))


def _long_segments(base: DataFrame, within: list[str]) -> DataFrame:
    """tau + 1 segments of each long text, keyed by its size class (as a negative length)."""
    parts = _tau(F.col("_len")) + 1
    return (base.where(F.col("_len") > POSITIONED_LENGTH)
            .withColumns({"_class": _size_class(F.col("_len")), "_step": F.floor(F.col("_len") / parts).cast("int")})
            .withColumns({"_starts": F.transform(F.sequence(F.lit(0), parts - 1), lambda k: k * F.col("_step") + 1), "_w": _width(F.col("_class"))})
            .select("id", "_s", *within, (-F.col("_class")).alias("_len"), F.lit(0).alias("_seg"), _pieces(F.col("_starts"), F.col("_w")).alias("_text")))


def _long_probes(base: DataFrame, shortest, longest, within: list[str]) -> DataFrame:
    """Every substring that could be a segment of a long partner of ``shortest`` to ``longest`` characters."""
    shortest = F.greatest(shortest, F.lit(POSITIONED_LENGTH + 1))
    return (base.where(longest >= shortest)
            .withColumn("_class", F.explode(F.sequence(_size_class(shortest), _size_class(longest))))
            .withColumn("_w", _width(F.col("_class"))).where(F.col("_l") >= F.col("_w"))
            .select("id", "_s", *within, (-F.col("_class")).alias("_len"), F.lit(0).alias("_seg"),
                    _pieces(F.sequence(F.lit(1), F.col("_l") - F.col("_w") + 1), F.col("_w")).alias("_text")))


def _segments(df: DataFrame, field: str, t: float, plan: DataFrame | None, within: list[str] | tuple = ()) -> DataFrame:
    """Long side: (id, _s, *within, _len, _seg, _text) for each of the tau + 1 segments."""
    s = F.col(field)
    base = (df.select(F.col("id"), *within, s.alias("_s")).where(F.col("_s").isNotNull())
            .withColumn("_len", F.length("_s")).where(F.col("_len") > 0)
            .withColumn("_t", F.lit(float(t))))
    seg = (base.where(F.col("_len") <= POSITIONED_LENGTH).withColumn("_q", _tau(F.col("_len")) + 1)
           .withColumn("_seg", F.explode(F.sequence(F.lit(0), F.col("_q") - 1))))
    seg = _with_layout(seg, plan)
    seg = seg.select("id", "_s", *within, "_len", "_seg", F.substring(F.col("_s"), F.col("_pos") + 1, F.col("_slen")).alias("_text"))
    return seg.unionByName(_long_segments(base, within))


def _probes(df: DataFrame, field: str, t: float, strictly_longer: bool, plan: DataFrame | None,
            within: list[str] | tuple = ()) -> DataFrame:
    """Short side: every substring that could be an unchanged segment of a
    partner of length L >= own length (> with ``strictly_longer``)."""
    s = F.col(field)
    base = (df.select(F.col("id"), *within, s.alias("_s")).where(F.col("_s").isNotNull())
            .withColumn("_l", F.length("_s")).where(F.col("_l") > 0)
            .withColumn("_t", F.lit(float(t))))
    lo = F.col("_l") + (1 if strictly_longer else 0)
    hi = F.floor(F.col("_l").cast("double") / F.lit(float(t)) + F.lit(_EPS)).cast("int")
    cand = (base.where(lo <= POSITIONED_LENGTH)
            .withColumn("_len", F.explode(F.sequence(lo, F.least(F.greatest(lo, hi), F.lit(POSITIONED_LENGTH)))))
            .withColumn("_tau", _tau(F.col("_len")))
            .where(F.col("_len") - F.col("_l") <= F.col("_tau")))
    cand = (cand.withColumn("_q", F.col("_tau") + 1)
            .withColumn("_seg", F.explode(F.sequence(F.lit(0), F.col("_q") - 1))))
    cand = _with_layout(cand, plan)
    # A shift s of the segment needs |s| + |delta - s| <= tau edits, delta = l - L.
    delta = F.col("_l") - F.col("_len")
    s_lo = F.ceil((delta - F.col("_tau")) / F.lit(2.0)).cast("int")
    s_hi = F.floor((delta + F.col("_tau")) / F.lit(2.0)).cast("int")
    start_lo = F.greatest(F.lit(0), F.col("_pos") + s_lo)
    start_hi = F.least(F.col("_l") - F.col("_slen"), F.col("_pos") + s_hi)
    cand = cand.where(start_hi >= start_lo).select("id", "_s", *within, "_len", "_seg",
                                                   _pieces(F.sequence(start_lo + 1, start_hi + 1), F.col("_slen")).alias("_text"))
    return cand.unionByName(_long_probes(base, lo, hi, within))


def _meeting(left: DataFrame, right: DataFrame, keys: list[str], t: float, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """(id_l, id_r) of the texts that share a signature and can reach the threshold.

    A signature travels as one hash with its text, so that the texts are compared
    where they meet and only similar ones go on.  Long texts have too many signatures
    to go with each; they are left to the caller.  Signatures too frequent for one
    task are found first, since few or none are.
    """
    text = F.when(F.length("_s") <= POSITIONED_LENGTH, F.col("_s")).alias("_s")
    left, right = (df.select("id", text, F.xxhash64(*keys).alias("_sign")) for df in (left, right))
    counts = [df.groupBy(F.col("_sign").alias("_k0")).agg(F.count(F.lit(1)).alias(name)) for df, name in ((left, "_nl"), (right, "_nr"))]
    hot = checkpoint(grid_sizes(counts[0].join(counts[1], "_k0"), ["_k0"], pairs_per_task))
    frequent = hot.count()
    met = equi_pairs(left, right, [F.col("_sign")], [F.col("_sign")], ["_s"], ["_s"], split_hot_keys=frequent > 0,
                     hot=F.broadcast(hot) if frequent <= SENT_SIGNATURES else hot)
    unknown = F.col("l__s").isNull() | F.col("r__s").isNull()
    return met.where(unknown | (levenshtein_at_least(F.col("l__s"), F.col("r__s"), t) > 0)).select("id_l", "id_r")


def levenshtein_candidates(left: DataFrame, right: DataFrame | None, left_field: str, right_field: str,
                           t: float, within: list[str] | None = None, **kw) -> DataFrame:
    """(id_l, id_r) of every pair with Levenshtein similarity >= t, once or more.

    Of texts over ``POSITIONED_LENGTH`` characters, less similar pairs may be among
    them; the exact test comes later.  Pairs also have equal values in the columns ``within``.  ``right=None`` compares
    one field of a table with itself (``id_l > id_r``).
    """
    within, other = within or [], left if right is None else right
    keys = [*within, "_len", "_seg", "_text"]
    values = left.select(F.col(left_field).alias("_s"))
    values = values if right is None else values.unionByName(right.select(F.col(right_field).alias("_s")))
    plan = segment_plan(values.where(F.col("_s").isNotNull()), t)
    # Left string is the longer (or equally long) one.
    a = _meeting(_segments(left, left_field, t, plan, within), _probes(other, right_field, t, False, plan, within), keys, t, **kw)
    if right is None:
        return a.where(F.col("id_l") != F.col("id_r")).select(F.greatest("id_l", "id_r").alias("id_l"), F.least("id_l", "id_r").alias("id_r"))
    # Right string is strictly longer.
    b = _meeting(_probes(left, left_field, t, True, plan, within), _segments(right, right_field, t, plan, within), keys, t, **kw)
    return a.unionByName(b)


def full_pairs(left: DataFrame, right: DataFrame | None, rules, carry: list[str], *,
               min_total: float, strict: bool = False, **kw) -> DataFrame:
    """Every pair that can pass the cut, with carried columns (pair frame).

    ``right=None`` compares a table with itself (``id_l > id_r``).
    """
    dedup = right is None
    other = left if dedup else right
    cover = choose_cover(rules, min_total, strict)
    # One rule that must agree, whichever it is, means that all must.
    all_needed = len(cover) == 1
    parts = []
    for rule in cover:
        if rule.method == "exact":
            p = equi_pairs(left, other, [F.col(rule.field)], [F.col(rule.other)], [], [], dedup=dedup,
                           symmetric=dedup and rule.field == rule.other, **kw)
        else:
            if rule.algorithm == "levenshtein":
                p = levenshtein_candidates(left, None if dedup and rule.field == rule.other else other, rule.field, rule.other, float(rule.threshold), **kw)
            else:
                p = gramindex.similar_pairs(left, other, rule, [r for r in rules if all_needed and r != rule and indexable(r) and r.method == "string"], **kw)
            if dedup:
                p = p.where(F.col("id_l") > F.col("id_r"))
        parts.append(p.select("id_l", "id_r"))
    ids = parts[0]
    for p in parts[1:]:
        ids = ids.unionByName(p)
    ids = ids.distinct()
    lcols = left.select(F.col("id").alias("id_l"), *[F.col(c).alias(f"l_{c}") for c in carry])
    rcols = other.select(F.col("id").alias("id_r"), *[F.col(c).alias(f"r_{c}") for c in carry])
    return ids.join(lcols, "id_l").join(rcols, "id_r").select("id_l", "id_r", *lcols.columns[1:], *rcols.columns[1:])
