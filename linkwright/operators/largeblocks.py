"""Pairs of large blocks that can still reach a score cut.

The pairs of a block grow with the square of its records, and nearly all of them
fail the cut.  A pair that passes it must agree on more than the block key: once
enough rules are chosen, the others alone cannot reach the cut, so every pair that
passes agrees on one of those chosen.  Small blocks are paired in full.  In large ones
records only meet if they also share the value of a chosen exact rule, or a
signature of a chosen Levenshtein rule (:mod:`.fullpairs`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwright.operators import gramindex
from linkwright.operators.blocking import equi_pairs
from linkwright.operators.compare import rule_column
from linkwright.operators.fullpairs import NoCoverError, choose_cover, levenshtein_candidates
from linkwright.session import checkpoint, shuffle_partitions

# A block with more pairs than this is large.
LARGE_BLOCK = 10_000
# An exact rule whose field has fewer values than this hardly narrows a block.
FEW_VALUES = 500
# Tables of up to this many keys are sent to every task.
SENT_KEYS = 200_000
_SLACK = 1e-9


def can_narrow(rules, key_fields, min_total: float | None, strict: bool) -> bool:
    """Whether rules beyond the block key decide which pairs can pass the cut."""
    if min_total is None or any(r.method == "string" and r.algorithm in gramindex.ALGORITHMS for r in rules):
        return False
    try:
        return bool(choose_cover(rules, min_total, strict, without=key_fields))
    except NoCoverError:
        return False


def to_tasks(keys: DataFrame) -> DataFrame:
    """``keys`` marked for a broadcast join if they are few."""
    return F.broadcast(keys) if keys.count() <= SENT_KEYS else keys


def attainable(fields) -> Column:
    """The highest total of a record in any pair: a null field scores 0, any other at most 1."""
    return reduce(lambda a, b: a + b, [F.col(f).isNotNull().cast("int") for f in fields], F.lit(0))


def narrowed_pairs(left: DataFrame, right: DataFrame, keys: list[str], key_fields, rules, carry: list[str], *,
                   min_total: float, strict: bool = False, dedup: bool = False, **kw) -> DataFrame:
    """Pairs with equal ``keys`` that can pass the cut, with the carried columns.

    ``key_fields`` are the compared fields that equal keys imply to be equal.
    """
    columns = list(dict.fromkeys(["id", *keys, *carry]))
    # Records of one key may all come from one partition.
    number = lambda df: checkpoint(df.select(*columns).repartition(shuffle_partitions(df.sparkSession), "id").withColumn("_row", F.monotonically_increasing_id()))
    left = number(left)
    right = left if dedup else number(right)
    exact = [r for r in rules if r.method == "exact" and r.field not in key_fields]
    values = left.agg(F.lit(0), *[F.approx_count_distinct(r.field) for r in exact]).first()[1:]
    cover = choose_cover(rules, min_total, strict, without=key_fields,
                         last={r.name for r, n in zip(exact, values) if n < FEW_VALUES})

    parts = []
    for place, rule in enumerate(cover):
        # Pairs that agree on an earlier rule were found there, so each record must get enough from the others.
        within, others = list(keys), [r for r in rules if r not in cover[:place]]
        least = F.lit(float(min_total) - _SLACK)
        lefts, rights = left.where(attainable([r.field for r in others]) >= least), right.where(attainable([r.other for r in others]) >= least)
        if place == len(cover) - 1:
            # Here a pair needs something from every other rule.
            within += [r.field for r in others if r != rule and r.method == "exact" and r.field == r.other and r.field not in within]
        if rule.method == "exact":
            found = equi_pairs(lefts, rights, [F.col(k) for k in (*within, rule.field)], [F.col(k) for k in (*within, rule.other)],
                               carry, carry, dedup=dedup, symmetric=dedup and rule.field == rule.other, **kw)
        else:
            rows = [df.drop("id").withColumnRenamed("_row", "id") for df in (lefts, rights)]
            near = levenshtein_candidates(*rows, rule.field, rule.other, float(rule.threshold), within=within, **kw).distinct()
            sides = [df.select(F.col("_row").alias(f"_{s}"), F.col("id").alias(f"id_{s}"), *[F.col(c).alias(f"{s}_{c}") for c in carry])
                     for s, df in (("l", left), ("r", right))]
            found = near.withColumnsRenamed({"id_l": "_l", "id_r": "_r"}).join(sides[0], "_l").join(sides[1], "_r").drop("_l", "_r")
            found = found.where(rule_column(rule) > 0)
            found = found.where(F.col("id_l") > F.col("id_r")) if dedup else found
        parts.append(reduce(lambda df, r: df.where(rule_column(r) == 0), cover[:place], found))
    return reduce(DataFrame.unionByName, parts)


def block_pairs_reaching(left: DataFrame, right: DataFrame | None, key: list[str], rules, carry: list[str], *,
                         min_total: float, strict: bool = False, large_block: int = LARGE_BLOCK, **kw) -> DataFrame:
    """Block indexing without pairs of large blocks that cannot pass the cut; ``right=None`` deduplicates ``left``."""
    dedup, other = right is None, left if right is None else right
    counted = lambda df, name: df.dropna(subset=key).groupBy(*key).agg(F.count(F.lit(1)).alias(name))
    counts = counted(left, "_nl")
    counts = counts.withColumn("_nr", F.col("_nl")) if dedup else counts.join(counted(other, "_nr"), key)
    large = checkpoint(counts.where(F.col("_nl") * F.col("_nr") > large_block).select(*key))
    columns = [F.col(k) for k in key]
    if large.isEmpty():
        return equi_pairs(left, other, columns, columns, carry, carry, dedup=dedup, split_hot_keys=False)
    large = to_tasks(large)
    split = lambda how: [df.join(large, key, how) for df in ((left,) if dedup else (left, other))]
    small, big = split("left_anti"), split("left_semi")
    usual = equi_pairs(small[0], small[-1], columns, columns, carry, carry, dedup=dedup, split_hot_keys=False)
    return usual.unionByName(narrowed_pairs(big[0], big[-1], key, key, rules, carry, min_total=min_total, strict=strict, dedup=dedup, **kw))
