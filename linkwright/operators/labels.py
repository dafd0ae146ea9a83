"""Result labels: match quality bands and confidence levels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score-ratio band edges (inclusive) and their names, best first.
QUALITY_BANDS = [(0.9, "EXCELLENT"), (0.8, "GOOD"), (0.7, "FAIR"), (0.5, "POOR")]
QUALITY_FLOOR = "VERY_POOR"

# Link confidence: exact-rule hits and the mean-feature fallback.
HIGH_EXACT_HITS = 2
MEDIUM_MEAN_FEATURE = 0.8

# Deduplication confidence by score ratio.
DEDUP_HIGH_RATIO = 0.9
DEDUP_MEDIUM_RATIO = 0.7


def match_quality(ratio: Column) -> Column:
    out = None
    for edge, name in QUALITY_BANDS:
        cond = ratio >= F.lit(edge)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(QUALITY_FLOOR))


def exact_hits(exact_features: list[str]) -> Column:
    """Number of exact-kind features equal to 1."""
    if not exact_features:
        return F.lit(0)
    return reduce(lambda a, b: a + b, [F.when(F.col(c) == 1.0, F.lit(1)).otherwise(F.lit(0)) for c in exact_features])


def link_confidence(exact_features: list[str], all_features: list[str]) -> Column:
    """HIGH with >= 2 exact hits, MEDIUM with one, else MEDIUM when the mean
    feature is >= 0.8, else LOW; UNKNOWN without features."""
    if not all_features:
        return F.lit("UNKNOWN")
    hits = exact_hits(exact_features)
    mean = reduce(lambda a, b: a + b, [F.col(c) for c in all_features]) / F.lit(float(len(all_features)))
    return (F.when(hits >= HIGH_EXACT_HITS, F.lit("HIGH"))
            .when(hits == 1, F.lit("MEDIUM"))
            .when(mean >= F.lit(MEDIUM_MEAN_FEATURE), F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))


def dedup_confidence(ratio: Column) -> Column:
    return (F.when(ratio >= F.lit(DEDUP_HIGH_RATIO), F.lit("HIGH"))
            .when(ratio >= F.lit(DEDUP_MEDIUM_RATIO), F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))
