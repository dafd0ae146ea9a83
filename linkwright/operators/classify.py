"""Classifiers: scored pairs -> matches.

Threshold classifiers are plain filters.  The unsupervised classifiers (ECM,
k-means) work on sufficient statistics: for 0/1 features every pair is one of
at most 2^k distinct vectors, so one Spark aggregate turns any number of pairs
into a histogram of the vectors that occur, the iterations run on that small
table, and the fitted model is applied to the pairs as a column expression.  K-means
over continuous features instead runs each round as one Spark aggregate.  The
supervised classifier is a linear SVM from ``pyspark.ml``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwright.session import checkpoint

# Fellegi-Sunter EM starting values and limits.
ECM_START_P = 0.1
ECM_START_M = 0.9
ECM_START_U = 0.1
ECM_MAX_ROUNDS = 100
ECM_TOLERANCE = 1e-4
ECM_MATCH_POSTERIOR = 0.5

# Two-centre k-means start and limit.
KMEANS_START = (0.05, 0.95)
KMEANS_MAX_ROUNDS = 300


def keep_at_least(scored: DataFrame, minimum: float) -> DataFrame:
    return scored.where(F.col("total_score") >= F.lit(float(minimum)))


def keep_greater(scored: DataFrame, minimum: float) -> DataFrame:
    return scored.where(F.col("total_score") > F.lit(float(minimum)))


def threshold_minimum(threshold: float, n_rules: int) -> float:
    """threshold * number of rules, in double as the cut is defined."""
    return float(threshold) * float(n_rules)


# ---------------------------------------------------------------------------
# Expectation-maximisation (Fellegi-Sunter, conditional independence)
# ---------------------------------------------------------------------------

@dataclass
class EcmModel:
    features: list[str]
    p: float
    m: np.ndarray
    u: np.ndarray
    rounds: int

    def posterior(self, vectors: np.ndarray) -> np.ndarray:
        return _posterior(vectors, self.p, self.m, self.u)


def _posterior(x: np.ndarray, p: float, m: np.ndarray, u: np.ndarray) -> np.ndarray:
    lm = np.prod(np.where(x == 1, m, 1.0 - m), axis=1)
    lu = np.prod(np.where(x == 1, u, 1.0 - u), axis=1)
    num = p * lm
    den = num + (1.0 - p) * lu
    with np.errstate(invalid="ignore", divide="ignore"):
        g = np.where(den > 0, num / den, 0.0)
    return g


def binary_histogram(scored: DataFrame, features: list[str], cut: float = 0.5, pairs: str | None = None) -> DataFrame:
    """Distinct 0/1 feature vectors with their pair counts (at most 2^k rows).

    A row stands for as many pairs as its column ``pairs`` says (None: for one).
    """
    bits = [F.when(F.col(f) >= F.lit(cut), F.lit(1)).otherwise(F.lit(0)).alias(f) for f in features]
    number = F.lit(1) if pairs is None else F.col(pairs)
    return scored.select(*bits, number.alias("_n")).groupBy(*features).agg(F.sum("_n").alias("_n"))


def _collect_histogram(hist: DataFrame, features: list[str]) -> tuple[np.ndarray, np.ndarray]:
    rows = sorted(hist.collect(), key=lambda r: tuple(r[f] for f in features))
    x = np.array([[r[f] for f in features] for r in rows], dtype=np.float64).reshape(len(rows), len(features))
    n = np.array([r["_n"] for r in rows], dtype=np.float64)
    return x, n


def fit_ecm(scored: DataFrame, features: list[str], *, max_rounds: int = ECM_MAX_ROUNDS,
            tolerance: float = ECM_TOLERANCE, pairs: str | None = None) -> EcmModel:
    """Fit p, m_j, u_j by EM on the vector histogram; ``pairs`` as in :func:`binary_histogram`."""
    x, n = _collect_histogram(binary_histogram(scored, features, pairs=pairs), features)
    k = len(features)
    p, m, u = ECM_START_P, np.full(k, ECM_START_M), np.full(k, ECM_START_U)
    rounds = 0
    total = n.sum()
    while rounds < max_rounds and total > 0:
        rounds += 1
        g = _posterior(x, p, m, u)
        wg, wu = n * g, n * (1.0 - g)
        new_p = wg.sum() / total
        new_m = (wg[:, None] * x).sum(axis=0) / wg.sum() if wg.sum() > 0 else m
        new_u = (wu[:, None] * x).sum(axis=0) / wu.sum() if wu.sum() > 0 else u
        moved = max(abs(new_p - p), float(np.max(np.abs(new_m - m), initial=0.0)),
                    float(np.max(np.abs(new_u - u), initial=0.0)))
        p, m, u = new_p, new_m, new_u
        if moved < tolerance:
            break
    return EcmModel(features, float(p), m, u, rounds)


def ecm_parameters(model: EcmModel, spark) -> DataFrame:
    rows = [(f, float(model.m[i]), float(model.u[i]), model.rounds) for i, f in enumerate(model.features)]
    rows.append(("prior", model.p, model.p, model.rounds))
    return spark.createDataFrame(rows, "feature string, m double, u double, rounds int")


def apply_ecm(scored: DataFrame, model: EcmModel) -> DataFrame:
    """Add ``posterior`` and ``is_match`` (posterior >= 0.5) to every pair."""
    match, other = F.lit(1.0), F.lit(1.0)
    for name, m, u in zip(model.features, model.m, model.u):
        agrees = F.col(name) >= F.lit(0.5)
        match = match * F.when(agrees, F.lit(float(m))).otherwise(F.lit(1.0 - float(m)))
        other = other * F.when(agrees, F.lit(float(u))).otherwise(F.lit(1.0 - float(u)))
    match, other = F.lit(model.p) * match, F.lit(1.0 - model.p) * other
    out = scored.withColumn("posterior", F.when(match + other > 0, match / (match + other)).otherwise(F.lit(0.0)))
    return out.withColumn("is_match", F.col("posterior") >= F.lit(ECM_MATCH_POSTERIOR))


# ---------------------------------------------------------------------------
# Two-centre k-means
# ---------------------------------------------------------------------------

@dataclass
class KMeansModel:
    features: list[str]
    centres: np.ndarray  # shape (2, k)
    rounds: int

    @property
    def match_centre(self) -> int:
        sums = self.centres.sum(axis=1)
        return 1 if sums[1] > sums[0] else 0


def _assign(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    d0 = ((x - centres[0]) ** 2).sum(axis=1)
    d1 = ((x - centres[1]) ** 2).sum(axis=1)
    return np.where(d1 < d0, 1, 0)


def fit_kmeans_histogram(x: np.ndarray, n: np.ndarray, features: list[str],
                         max_rounds: int = KMEANS_MAX_ROUNDS) -> KMeansModel:
    """Lloyd's algorithm on weighted distinct points."""
    k = len(features)
    centres = np.array([[KMEANS_START[0]] * k, [KMEANS_START[1]] * k], dtype=np.float64)
    assign = None
    rounds = 0
    while rounds < max_rounds:
        rounds += 1
        new = _assign(x, centres)
        if assign is not None and np.array_equal(new, assign):
            break
        assign = new
        for c in (0, 1):
            w = n * (assign == c)
            if w.sum() > 0:
                centres[c] = (w[:, None] * x).sum(axis=0) / w.sum()
    return KMeansModel(features, centres, rounds)


def _distance_sq(features: list[str], centre: np.ndarray):
    return sum((F.col(f) - F.lit(float(centre[j]))) ** 2 for j, f in enumerate(features))


def _nearer(features: list[str], centres: np.ndarray):
    """Number of the nearer centre; a tie goes to the first."""
    return F.when(_distance_sq(features, centres[1]) < _distance_sq(features, centres[0]), 1).otherwise(0)


def fit_kmeans(scored: DataFrame, features: list[str], *, binary: bool = True,
               max_rounds: int = KMEANS_MAX_ROUNDS, pairs: str | None = None) -> KMeansModel:
    """Fit two centres.  Binary features: on the 2^k histogram (``pairs`` as in
    :func:`binary_histogram`); otherwise each
    round is one Spark aggregate over the (checkpointed) feature rows, and the
    last is the one in which no row changes its centre."""
    if binary:
        x, n = _collect_histogram(binary_histogram(scored, features, pairs=pairs), features)
        return fit_kmeans_histogram(x, n, features, max_rounds)
    pts = checkpoint(scored.select(*features))
    k = len(features)
    centres = np.array([[KMEANS_START[0]] * k, [KMEANS_START[1]] * k], dtype=np.float64)
    # Sums of whole multiples of 10^-15 don't depend on the order of the rows.
    sums = [F.sum(F.col(f).cast("decimal(20,15)")).alias(f) for f in features]
    before, rounds = F.lit(-1), 0
    while rounds < max_rounds:
        rounds += 1
        now = _nearer(features, centres)
        rows = pts.groupBy(now.alias("_c")).agg(*sums, F.count(F.lit(1)).alias("_n"), F.count(F.when(now != before, 1)).alias("_moved")).collect()
        if not any(r["_moved"] for r in rows):
            break
        before, centres = now, centres.copy()
        for r in rows:
            centres[r["_c"]] = [float(r[f] / r["_n"]) for f in features]
    return KMeansModel(features, centres, rounds)


def apply_kmeans(scored: DataFrame, model: KMeansModel) -> DataFrame:
    return scored.withColumn("is_match", _nearer(model.features, model.centres) == F.lit(model.match_centre))


# ---------------------------------------------------------------------------
# Linear SVM (supervised)
# ---------------------------------------------------------------------------

def fit_svm(training: DataFrame, features: list[str], label: str = "is_match", *, binary: bool = False,
            **params):
    """Train ``pyspark.ml.classification.LinearSVC`` on labelled pairs.

    With 0/1 features (``binary``) the training rows collapse to at most
    2^(k+1) weighted rows (feature vector, label, count); the weighted hinge
    loss and the weighted standardisation equal those of the full set, and
    every optimiser round touches only that tiny table.  Otherwise the
    training rows are checkpointed once.  Raises ValueError when no labelled
    pair exists.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LinearSVC
    from pyspark.ml.feature import VectorAssembler

    labelled = training.where(F.col(label).isNotNull()).withColumn("_label", F.col(label).cast("double"))
    if binary:
        rows = (labelled.groupBy(*features, "_label").agg(F.count(F.lit(1)).cast("double").alias("_weight"))
                .collect())
        if not rows:
            raise ValueError("the SVM classifier needs labelled pairs; none were given")
        spark = training.sparkSession
        data = spark.createDataFrame(
            [tuple(float(r[f]) for f in features) + (r["_label"], r["_weight"]) for r in rows],
            ", ".join(f"{f} double" for f in features) + ", _label double, _weight double").coalesce(1)
        params = {"weightCol": "_weight", **params}
    else:
        data = checkpoint(labelled.select(*features, "_label"))
        if data.isEmpty():
            raise ValueError("the SVM classifier needs labelled pairs; none were given")
    assembler = VectorAssembler(inputCols=features, outputCol="_features")
    svc = LinearSVC(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                    rawPredictionCol="_raw", **params)
    return Pipeline(stages=[assembler, svc]).fit(data)


def apply_svm(scored: DataFrame, model) -> DataFrame:
    out = model.transform(scored)
    return out.withColumn("is_match", F.col("_prediction") == F.lit(1.0)).drop("_features", "_raw", "_prediction")
