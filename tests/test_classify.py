"""Classifiers and connected components against direct computations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkwright.operators import classify as clf
from linkwright.operators.clusters import clusters_with_singletons, connected_components

FEATURES = ["f1", "f2", "f3"]


def _vectors(n=400, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        match = rnd.random() < 0.2
        p = 0.9 if match else 0.15
        rows.append((i, i + 1000, *[1.0 if rnd.random() < p else 0.0 for _ in FEATURES]))
    return rows


def _ecm_direct(x):
    p, m, u = 0.1, np.full(x.shape[1], 0.9), np.full(x.shape[1], 0.1)
    for rounds in range(1, 101):
        lm = np.prod(np.where(x == 1, m, 1 - m), 1)
        lu = np.prod(np.where(x == 1, u, 1 - u), 1)
        g = p * lm / (p * lm + (1 - p) * lu)
        np_, nm, nu = g.mean(), (g[:, None] * x).sum(0) / g.sum(), ((1 - g)[:, None] * x).sum(0) / (1 - g).sum()
        moved = max(abs(np_ - p), np.abs(nm - m).max(), np.abs(nu - u).max())
        p, m, u = np_, nm, nu
        if moved < 1e-4:
            break
    return p, m, u, rounds


def test_ecm_matches_per_pair_em(spark):
    rows = _vectors()
    df = spark.createDataFrame(rows, "id_l long, id_r long, f1 double, f2 double, f3 double")
    model = clf.fit_ecm(df, FEATURES)
    p, m, u, rounds = _ecm_direct(np.array([r[2:] for r in rows]))
    assert model.p == pytest.approx(p, abs=1e-12)
    assert np.allclose(model.m, m) and np.allclose(model.u, u)
    assert model.rounds == rounds
    out = clf.apply_ecm(df, model).collect()
    assert len(out) == len(rows)
    assert all((r["posterior"] >= 0.5) == r["is_match"] for r in out)


def test_kmeans_histogram_equals_pointwise(spark):
    rows = _vectors(seed=5)
    x = np.array([r[2:] for r in rows])
    direct = clf.fit_kmeans_histogram(x, np.ones(len(x)), FEATURES)
    df = spark.createDataFrame(rows, "id_l long, id_r long, f1 double, f2 double, f3 double")
    model = clf.fit_kmeans(df, FEATURES, binary=True)
    assert np.allclose(model.centres, direct.centres)
    continuous = clf.fit_kmeans(df, FEATURES, binary=False)
    assert np.allclose(continuous.centres, direct.centres)
    kept = clf.apply_kmeans(df, model).where("is_match").count()
    assert 0 < kept < len(rows)


def test_svm_needs_labels(spark):
    df = spark.createDataFrame([(1.0, 0.0, None)], "f1 double, f2 double, is_match boolean")
    with pytest.raises(ValueError, match="labelled pairs"):
        clf.fit_svm(df, ["f1", "f2"], binary=True)


def test_svm_learns_separable_labels(spark):
    rows = [(float(a), float(b), bool(a and b)) for a in (0, 1) for b in (0, 1) for _ in range(20)]
    df = spark.createDataFrame(rows, "f1 double, f2 double, is_match boolean")
    model = clf.fit_svm(df, ["f1", "f2"], binary=True)
    out = clf.apply_svm(df, model).collect()
    assert sum(r["is_match"] == (r["f1"] == 1 and r["f2"] == 1) for r in out) == len(out)


def test_threshold_edge_in_double(spark):
    # 0.7 * 4 in double is 2.8; a raw total that rounds just under it is dropped.
    df = spark.createDataFrame([(1, 2.8), (2, 2.7999999999999994), (3, 2.8000000000000003)],
                               "id long, total_score double")
    kept = clf.keep_at_least(df, clf.threshold_minimum(0.7, 4)).collect()
    assert sorted(r["id"] for r in kept) == [1, 3]
    assert [r["id"] for r in clf.keep_greater(df.withColumn("total_score", F.lit(3.0)), 3.0).collect()] == []


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"r{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    # A long chain, the worst case for plain label propagation.
    edges += [(f"r{i:03d}", f"r{i + 1:03d}") for i in range(60, 100)]
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: (r["component"], r["size"]) for r in
           clusters_with_singletons(spark.createDataFrame([(n,) for n in nodes], "node string"), edf).collect()}
    expect = _union_find(nodes, edges)
    assert {n: c for n, (c, _) in got.items()} == expect
    sizes = {}
    for c in expect.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert all(s == sizes[c] for c, s in got.values())
    # Row order of the edges does not matter.
    shuffled = spark.createDataFrame(list(reversed(edges)), "src string, dst string")
    again = {r["node"]: r["component"] for r in connected_components(shuffled).collect()}
    assert all(again[n] == expect[n] for n in again)


def test_ecm_takes_any_number_of_rules(spark):
    from linkwright.operators.classify import apply_ecm, fit_ecm

    names = [f"f{i}" for i in range(21)]
    rows = [tuple(float((k % 4 == 0) ^ (i == k % 21)) for i in range(21)) for k in range(80)]
    scored = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names))
    found = apply_ecm(scored, fit_ecm(scored, names))
    assert found.where("is_match").count() == 20
    assert found.where("is_match and f0 + f1 + f2 < 2").count() == 0
