"""Run statistics from aggregates, never from pair enumeration.

Candidate volumes are computed from per-key record counts (one aggregate per
side, combined map-side), so measuring how much blocking saves costs a scan,
not the quadratic pair join itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkwright.operators.blocking import neighbour_ranks
from linkwright.spec import IndexSpec


def key_counts(df: DataFrame, keys: list[str], alias: str = "n") -> DataFrame:
    """(key..., n) over rows whose key parts are all non-NULL."""
    out = df.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
    for i in range(len(keys)):
        out = out.where(F.col(f"_k{i}").isNotNull())
    return out.groupBy(*[f"_k{i}" for i in range(len(keys))]).agg(F.count(F.lit(1)).alias(alias))


def candidate_count(left: DataFrame, right: DataFrame | None, index: IndexSpec,
                    ranks: DataFrame | None = None) -> DataFrame:
    """One row ``candidates`` for the pairs ``index`` would produce; ``ranks``
    are the key ranks of a sorted neighbourhood, if known."""
    dedup = right is None
    other = left if dedup else right
    if index.method == "full":
        n, m = left.count(), other.count()
        return left.sparkSession.createDataFrame([(n * (n - 1) // 2 if dedup else n * m,)], "candidates bigint")
    if index.method == "block":
        keys = list(index.key)
        lc = key_counts(left, keys, "_nl")
        if dedup:
            return lc.agg(F.coalesce(F.sum(F.shiftright(F.col("_nl") * (F.col("_nl") - 1), 1)), F.lit(0))
                          .cast("bigint").alias("candidates"))
        rc = key_counts(other, keys, "_nr")
        return lc.join(rc, [f"_k{i}" for i in range(len(keys))]).agg(
            F.coalesce(F.sum(F.col("_nl") * F.col("_nr")), F.lit(0)).cast("bigint").alias("candidates"))
    # Sorted neighbourhood: counts per key rank, paired with ranks within the window.
    key = index.key[0]
    half = index.half_window
    if ranks is None:
        ranks = neighbour_ranks(left, right, key)
    lc = key_counts(left, [key], "_nl").join(ranks, F.col("_k0") == F.col("_key")).select("rank", "_nl")
    rc = key_counts(other, [key], "_nr").join(ranks, F.col("_k0") == F.col("_key")).select(
        F.col("rank").alias("_rr"), "_nr")
    near = lc.withColumn("_nb", F.explode(F.sequence(F.col("rank") - half, F.col("rank") + half)))
    joined = near.join(rc, F.col("_nb") == F.col("_rr"))
    if dedup:
        same = F.when(F.col("rank") == F.col("_rr"), F.shiftright(F.col("_nl") * (F.col("_nl") - 1), 1))
        cross = F.when(F.col("rank") < F.col("_rr"), F.col("_nl") * F.col("_nr"))
        total = F.coalesce(F.sum(same), F.lit(0)) + F.coalesce(F.sum(cross), F.lit(0))
        return joined.agg(total.cast("bigint").alias("candidates"))
    return joined.agg(F.coalesce(F.sum(F.col("_nl") * F.col("_nr")), F.lit(0)).cast("bigint").alias("candidates"))


def reduction_pct(candidates, possible):
    """100 * (1 - candidates / possible), NULL when nothing is possible."""
    return F.when(possible > 0, F.lit(100.0) * (F.lit(1.0) - candidates.cast("double") / possible.cast("double")))


def score_spread(matches: DataFrame) -> DataFrame:
    """matches, min/avg/max of total_score (NULL when there is no match)."""
    return matches.agg(
        F.count(F.lit(1)).cast("bigint").alias("matches"),
        F.min("total_score").alias("min_score"),
        F.avg("total_score").alias("avg_score"),
        F.max("total_score").alias("max_score"),
    )


def label_distribution(matches: DataFrame, label: str) -> DataFrame:
    """Count and percent share of each label value among the matches.

    The total is summed over the counts, one row per label value, so the
    matches are computed once.
    """
    counts = matches.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("matches"))
    total = F.sum("matches").over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("percent", F.lit(100.0) * F.col("matches") / total)


def feature_means(scored: DataFrame, features: list[str]) -> DataFrame:
    return scored.agg(F.count(F.lit(1)).cast("bigint").alias("candidates"),
                      *[F.avg(f).alias(f) for f in features])


def block_size_profile(df: DataFrame, key: str) -> DataFrame:
    """Per key value: records, pairs = n(n-1)/2 (0 for NULL), share of all pairs.

    The grand total is one number computed by its own aggregate, so the
    per-key table is never gathered into one task.
    """
    counts = df.groupBy(F.col(key).alias("block_key")).agg(F.count(F.lit(1)).cast("bigint").alias("records"))
    pairs = F.when(F.col("block_key").isNull(), F.lit(0)).otherwise(
        F.shiftright(F.col("records") * (F.col("records") - 1), 1)).cast("bigint")
    out = counts.withColumn("pairs", pairs)
    total = out.agg(F.sum("pairs")).first()[0] or 0
    share = F.col("pairs").cast("double") / F.lit(float(total)) if total > 0 else F.lit(None).cast("double")
    return out.withColumn("share", share)
