"""Queries over the test tables: exact SQL where it states the result, brute
force in Python where the similarity functions make SQL unfit."""

import datetime
import glob
import os
from collections import Counter

import duckdb
import pytest

from linkwright.functions.similarity import jaro, jaro_winkler, levenshtein_similarity
from linkwright.plans import  email_link, enterprise, patients, reviews, suppliers

SQL_CHECKS = [
    (email_link.block_link_pairs, email_link.BLOCK_LINK_PAIRS_SQL),
    (email_link.compare_exact, email_link.PHONE_EQUALITY_SQL),
    (email_link.candidate_reduction_stats, email_link.CANDIDATE_REDUCTION_SQL),
    (patients.multi_key_block_dedup, patients.SURNAME_POSTCODE_PAIRS_SQL),
    (patients.compare_date, patients.BIRTH_DATE_WITHIN_YEAR_SQL),
    (suppliers.sorted_neighbourhood_dedup, suppliers.LEGAL_NAME_NEIGHBOUR_PAIRS_SQL),
    (suppliers.compare_numeric, suppliers.BALANCE_CLOSENESS_SQL),
    (reviews.review_labels_latest, reviews.LATEST_REVIEW_LABELS_SQL),
    (enterprise.source_row_counts, enterprise.SOURCE_RECORD_COUNTS_SQL),
    (enterprise.source_id_check, enterprise.SOURCE_ID_CHECK_SQL),
    (enterprise.approx_candidate_volume, enterprise.CANDIDATE_VOLUME_SQL),
]


def _duck(folder):
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def _bag(rows):
    def norm(v):
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, datetime.datetime):
            return v.replace(tzinfo=None)
        return v
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("query,sql", SQL_CHECKS, ids=[q.__name__ for q, _ in SQL_CHECKS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_equals_sql(spark, data_root, query, sql, folder):
    d = os.path.join(data_root, folder)
    df = query(spark, d)
    res = _duck(d).execute(sql)
    names = [c[0] for c in res.description]
    idx = [names.index(c) for c in df.columns]
    want = _bag(tuple(r[i] for i in idx) for r in res.fetchall())
    got = _bag(tuple(r) for r in df.collect())
    assert got == want


def _eq(a, b):
    return 1.0 if a is not None and b is not None and a == b else 0.0


def test_email_link_brute_force(spark, data_root):
    d = os.path.join(data_root, "odd")
    rows = _duck(d).execute("""
        SELECT DISTINCT s.user_id, c.customer_id, s.email, c.email_address, s.display_name, c.full_name,
               s.mobile_phone, c.phone_number, s.shipping_address, c.billing_address
        FROM shop_users s JOIN crm_customers c ON s.email = c.email_address""").fetchall()
    expect = {}
    for r in rows:
        f = (_eq(r[2], r[3]), float(jaro_winkler(r[4], r[5]) >= 0.8), float(levenshtein_similarity(r[6], r[7]) >= 0.85),
             float(levenshtein_similarity(r[8], r[9]) >= 0.7))
        if sum(f) >= 3.0:
            expect[(r[0], r[1])] = f
    got = {(r["shop_id"], r["crm_id"]): (r["feature_email_exact"], r["feature_name_string"],
                                         r["feature_phone_string"], r["feature_address_string"])
           for r in email_link.shop_crm_email_link(spark, d).collect()}
    assert got == expect


def test_patient_link_brute_force(spark, data_root):
    d = os.path.join(data_root, "odd")
    cols = "rec_id, given_name, surname, date_of_birth, suburb, state, address_1"
    con = _duck(d)
    a_rows = con.execute(f"SELECT {cols} FROM patients").fetchall()
    b_rows = con.execute(f"SELECT {cols} FROM patient_registry").fetchall()
    expect = set()
    for a in a_rows:
        for b in b_rows:
            if a[1] is None or a[1] != b[1]:
                continue
            total = (1 + _eq(a[3], b[3]) + _eq(a[4], b[4]) + _eq(a[5], b[5]) + (jaro_winkler(a[2], b[2]) >= 0.85)
                     + (levenshtein_similarity(a[6], b[6]) >= 0.85))
            if total > 3:
                expect.add((a[0], b[0]))
    got = {(r["rec_id_a"], r["rec_id_b"]) for r in patients.patient_link(spark, d).collect()}
    assert got == expect


def test_enterprise_totals_agree(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    kept = enterprise.enterprise_five_source_link(spark, d)
    writes = {r["comparison"]: r for r in enterprise.multi_result_writes(spark, d).collect()}
    per = {r["comparison"]: r["count"] for r in kept.groupBy("comparison").count().collect()}
    assert len(writes) == 10
    for name, w in writes.items():
        assert w["rows"] == per.get(name, 0)
        assert (w["status"] == "OK") == (w["rows"] > 0)
        if w["status"] == "OK":
            assert w["table_name"] == f"enterprise_{name}" and w["csv_name"] == f"linkage_{name}"
    assert kept.where("total_score < 5.6").count() == 0


def test_entity_clusters_union_find(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    order = {n: i for i, n in enumerate(enterprise.SOURCE_ORDER)}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in enterprise.enterprise_five_source_link(spark, d).collect():
        left = next(n for n in enterprise.SOURCE_ORDER if r["comparison"].startswith(n + "_"))
        right = r["comparison"][len(left) + 1:]
        a, b = find((order[left], r["left_id"])), find((order[right], r["right_id"]))
        if a != b:
            parent[max(a, b)] = min(a, b)
    expect = {n: find(n) for n in list(parent)}
    got = {(order[r["source"]], r["id"]): r["entity_id"] for r in enterprise.entity_clusters(spark, d).collect()}
    assert got == {n: f"{enterprise.SOURCE_ORDER[root[0]]}:{root[1]}" for n, root in expect.items()}


def test_five_source_link_brute_force(spark, data_root):
    import itertools
    from collections import defaultdict
    d = os.path.join(data_root, "sf0.001")
    con = _duck(d)
    src = {}
    for t in enterprise.SOURCE_ORDER:
        cols = ", ".join(f"{p} AS {lg}" for lg, p in zip(enterprise.LOGICAL, enterprise.PHYSICAL[t]))
        if t == "support_contacts":
            q = (f"SELECT {cols} FROM (SELECT * EXCLUDE rn FROM (SELECT *, row_number() OVER "
                 f"(PARTITION BY support_customer_id ORDER BY updated_at DESC) rn FROM {t}) WHERE rn = 1)")
        else:
            q = f"SELECT {'DISTINCT ' if t == 'shop_users' else ''}{cols} FROM {t}"
        src[t] = con.execute(q).fetchall()

    def total(a, b):
        return (_eq(a[8], b[8]) + _eq(a[2], b[2]) + (jaro_winkler(a[1], b[1]) >= .85)
                + (levenshtein_similarity(a[3], b[3]) >= .8) + (levenshtein_similarity(a[4], b[4]) >= .75)
                + (jaro(a[5], b[5]) >= .9) + _eq(a[6], b[6]) + (jaro_winkler(a[7], b[7]) >= .85))

    expect = set()
    for x, y in itertools.combinations(enterprise.SOURCE_ORDER, 2):
        keys = sorted({r[8] for r in src[x] + src[y] if r[8] is not None})
        rank = {k: i for i, k in enumerate(keys)}
        by_rank = defaultdict(list)
        for r in src[y]:
            if r[8] is not None:
                by_rank[rank[r[8]]].append(r)
        for a in src[x]:
            if a[8] is None:
                continue
            for off in (-1, 0, 1):
                for b in by_rank.get(rank[a[8]] + off, []):
                    s = total(a, b)
                    if s >= 5.6:
                        expect.add((f"{x}_{y}", a[0], b[0], float(s)))
    got = {(r["comparison"], r["left_id"], r["right_id"], r["total_score"])
           for r in enterprise.enterprise_five_source_link(spark, d).collect()}
    assert got == expect


def test_key_cardinality_within_tolerance(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    con = _duck(d)
    for r in enterprise.approx_block_key_cardinality(spark, d).collect():
        exact = con.execute(f"SELECT count(DISTINCT {r['column_name']}) FROM {r['table_name']}").fetchone()[0]
        assert abs(r["distinct_estimate"] - exact) <= 0.05 * exact


def test_distributions_follow_the_link(spark, data_root):
    d = os.path.join(data_root, "odd")
    rows = email_link.shop_crm_email_link(spark, d).collect()
    for query, label in ((email_link.quality_distribution, "match_quality"),
                         (email_link.confidence_distribution, "confidence")):
        expect = Counter(r[label] for r in rows)
        got = {r[label]: (r["matches"], r["percent"]) for r in query(spark, d).collect()}
        assert {k: v[0] for k, v in got.items()} == dict(expect)
        assert all(abs(v[1] - 100.0 * expect[k] / len(rows)) < 1e-9 for k, v in got.items())
    summary = email_link.score_summary(spark, d).first()
    assert summary["matches"] == len(rows)
    assert summary["min_score"] == min(r["total_score"] for r in rows)


def test_golden_record_majority(spark, data_root):
    from linkwright.sources.tables import load_source
    d = os.path.join(data_root, "sf0.001")
    members = {}
    for r in enterprise.entity_clusters(spark, d).collect():
        members.setdefault(r["entity_id"], []).append((r["source"], r["id"]))
    order = {n: i for i, n in enumerate(enterprise.SOURCE_ORDER)}
    records = {}
    for spec in enterprise.job(d).sources:
        for r in load_source(spark, spec).collect():
            records[(spec.name, r["id"])] = r
    got = {r["entity_id"]: r for r in enterprise.golden_record(spark, d).collect()}
    assert set(got) == set(members)
    for eid, ms in members.items():
        assert got[eid]["records"] == len(ms)
        for field in ("name", "email", "city", "tax_id"):
            votes = {}
            for src, rid in ms:
                v = records[(src, rid)][field]
                if v is None or not v.strip():
                    continue
                n, first = votes.get(v, (0, (9, 0)))
                votes[v] = (n + 1, min(first, (order[src], rid)))
            expect = max(votes, key=lambda v: (votes[v][0], -votes[v][1][0], -votes[v][1][1])) if votes else None
            assert got[eid][field] == expect
