"""Rule list -> feature matrix on a pair frame.

Each rule becomes one double column named by its label.  Cheap rules (built
into Spark) are evaluated first; when the caller only needs pairs that can
still reach a minimum total, pairs that cannot are dropped before each Python
similarity UDF runs, since every feature lies in [0, 1].
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwright.functions import similarity as sim
from linkwright.spec import RuleSpec

# Slack for the pruning bound; the final filter is exact, pruning only has to
# be conservative.
_PRUNE_SLACK = 1e-9


def rule_column(rule: RuleSpec, left_prefix: str = "l_", right_prefix: str = "r_") -> Column:
    """The feature expression of one rule over ``l_<field>`` / ``r_<field>``."""
    left = F.col(f"{left_prefix}{rule.field}")
    right = F.col(f"{right_prefix}{rule.other}")
    if rule.method == "exact":
        return sim.exact(left, right)
    if rule.method == "numeric":
        return sim.numeric_linear(left, right, offset=float(rule.threshold), scale=rule.scale)
    if rule.method == "date":
        return sim.date_within(left, right, days=int(rule.threshold))
    if rule.threshold is None:
        return sim.string_similarity(left, right, rule.algorithm)
    if rule.algorithm == "levenshtein":
        return sim.levenshtein_at_least(left, right, float(rule.threshold))
    return sim.at_least(sim.string_similarity(left, right, rule.algorithm), float(rule.threshold))


def is_cheap(rule: RuleSpec) -> bool:
    """Evaluated in the JVM (no Python UDF)."""
    return rule.method != "string" or rule.algorithm in sim.NATIVE_STRING_ALGORITHMS


def left_fields(rules) -> list[str]:
    return list(dict.fromkeys(r.field for r in rules))


def right_fields(rules) -> list[str]:
    return list(dict.fromkeys(r.other for r in rules))


def total_column(rules) -> Column:
    """Sum of the features in rule order (the order fixes float rounding)."""
    return reduce(lambda a, b: a + b, [F.col(r.name) for r in rules])


def score(pairs: DataFrame, rules, *, min_total: float | None = None, strict: bool = False,
          keep_inputs: bool = False) -> DataFrame:
    """Add one feature column per rule and ``total_score``.

    With ``min_total`` the result may omit pairs whose total cannot reach it
    (``> min_total`` when ``strict``); pairs that can are all kept, and the
    caller applies the exact cut.  ``keep_inputs`` keeps the compared
    ``l_``/``r_`` columns.
    """
    rules = list(rules)
    cheap = [r for r in rules if is_cheap(r)]
    costly = [r for r in rules if not is_cheap(r)]
    df = pairs
    if cheap:
        df = df.withColumns({r.name: rule_column(r) for r in cheap})
    known = list(cheap)
    for rule in costly:
        if min_total is not None and known:
            # What the rules so far give, and a full point for each one to come.
            reach = reduce(lambda a, b: a + b, [F.col(r.name) for r in known]) + F.lit(float(len(rules) - len(known)))
            df = df.where(reach >= F.lit(float(min_total) - _PRUNE_SLACK))
        df = df.withColumn(rule.name, rule_column(rule))
        known.append(rule)
    df = df.withColumn("total_score", total_column(rules))
    keep = ["id_l", "id_r"] + [c for c in pairs.columns if c not in ("id_l", "id_r") and not c.startswith(("l_", "r_"))]
    if keep_inputs:
        keep += [c for c in pairs.columns if c.startswith(("l_", "r_"))]
    return df.select(*keep, *[r.name for r in rules], "total_score")
