"""What is built on the links: cleaned customers, changed matches, threshold review, raw k-means; each
against a plain recomputation over the small test tables."""

import datetime
import math
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from linkwright.functions.similarity import jaro_winkler, levenshtein_similarity, qgram_similarity
from linkwright.plans import clean_crm, email_link, enterprise, reviews, suppliers, support_changes
from linkwright.sources.tables import load_source


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def rows_of(folder, table, columns="*"):
    return duckdb.sql(f"SELECT DISTINCT {columns} FROM '{folder}/{table}.parquet'").fetchall()


def total(a, b):
    """Score of the e-mail link for two (name, email, phone, address) records, None without a common e-mail."""
    if a[1] is None or a[1] != b[1]:
        return None
    at_least = lambda f, x, y, cut: float(x is not None and y is not None and f(x, y) >= cut)
    return (1.0 + at_least(jaro_winkler, a[0], b[0], 0.80) + at_least(levenshtein_similarity, a[2], b[2], 0.85)
            + at_least(levenshtein_similarity, a[3], b[3], 0.70))


def crm_by_email(folder):
    out = defaultdict(list)
    for key, *record in rows_of(folder, "crm_customers", "customer_id, full_name, email_address, phone_number, billing_address"):
        out[record[1]].append((key, record))
    return out


def test_merged_customers_name_the_kept_one(spark):
    time = datetime.datetime(2024, 1, 1)
    rows = [(1, None, "a", time), (2, "", "b", time), (3, "x", None, time + datetime.timedelta(1)), (4, "alone", None, time)]
    records = spark.createDataFrame(rows, "customer_id long, full_name string, city string, updated_at timestamp_ntz")
    customers, gone = clean_crm.clean_customers(records, spark.createDataFrame([(2, 1), (3, 2)], "id_l long, id_r long"))
    assert sorted(map(tuple, customers.collect())) == [(3, "x", "a", time + datetime.timedelta(1), 3), (4, "alone", None, time, 1)]
    assert sorted(map(tuple, gone.collect())) == [(1, 3), (2, 3)]


def test_match_changes_equal_two_full_links(spark, odd):
    versions = sorted(rows_of(odd, "support_contacts", "updated_at, support_customer_id, customer_name, support_email, support_phone, registered_address"),
                      key=lambda r: r[0])
    customers, states = crm_by_email(odd), []
    for until in (datetime.datetime(2025, 1, 1), datetime.datetime.max):
        latest = {key: record for time, key, *record in versions if time < until}
        states.append({(key, other): score for key, record in latest.items() for other, theirs in customers.get(record[1], [])
                       if (score := total(record, theirs) or 0) >= 3})
    before, now = states
    want = {k: (before.get(k), now.get(k)) for k in before.keys() | now.keys() if before.get(k) != now.get(k)}
    got = support_changes.support_match_changes(spark, odd).collect()
    assert {(r["support_id"], r["crm_id"]): (r["score_before"], r["score_now"]) for r in got} == want and len(got) == len(want) > 0
    assert all(r["change"] == ("new" if r["score_before"] is None else "lost" if r["score_now"] is None else "rescored") for r in got)


def test_threshold_review_equals_plain_counts(spark, odd):
    customers = crm_by_email(odd)
    scores = {(key, other): total(record, theirs) for key, *record in rows_of(odd, "shop_users", "user_id, display_name, email, mobile_phone, shipping_address")
              for other, theirs in customers.get(record[1], [])}
    labels = {(r["user_id"], r["customer_id"]): r["is_match"] for r in reviews.review_labels_latest(spark, odd).collect()}
    for r in reviews.link_threshold_review(spark, odd).collect():
        kept = {k for k, s in scores.items() if s >= 4 * r["threshold"]}
        true, false = sum(labels.get(k) is True for k in kept), sum(labels.get(k) is False for k in kept)
        missed = sum(v for k, v in labels.items() if k not in kept)
        assert (r["matches"], r["true_matches"], r["false_matches"], r["missed_matches"]) == (len(kept), true, false, missed)
        assert r["precision"] == (true / (true + false) if true + false else None) and r["recall"] == (true / (true + missed) if true + missed else None)


def test_threshold_review_without_rows(spark):
    got = reviews.threshold_review(spark.createDataFrame([], "id_l long, id_r long, total_score double"),
                                   spark.createDataFrame([], "id_l long, id_r long, is_match boolean"), 4).collect()
    assert sorted(r["threshold"] for r in got) == [0.25, 0.5, 0.75, 1.0]
    assert all(r["matches"] == r["missed_matches"] == 0 and r["precision"] is None and r["recall"] is None for r in got)


def test_raw_kmeans_equals_a_plain_loop(spark, odd):
    names = ["email_exact", "name_string", "phone_string", "address_string"]
    points = [((r["shop_id"], r["crm_id"]), [r[n] for n in names]) for r in email_link.raw_similarity_features(spark, odd).collect()]
    centres, assigned = [[0.05] * 4, [0.95] * 4], None
    while True:
        far = lambda p, c: sum((x - y) ** 2 for x, y in zip(p, c))
        now = [int(far(p, centres[1]) < far(p, centres[0])) for _, p in points]
        if now == assigned:
            break
        assigned = now
        for c in (0, 1):
            own = [p for (_, p), a in zip(points, now) if a == c]
            centres[c] = [sum(x) / len(own) for x in zip(*own)] if own else centres[c]
    high = int(sum(centres[1]) > sum(centres[0]))
    want = {key: sum(p) for (key, p), a in zip(points, assigned) if a == high}
    got = {(r["shop_id"], r["crm_id"]): r["total_score"] for r in email_link.kmeans_raw_features(spark, odd).collect()}
    assert got.keys() == want.keys() and 0 < len(got) < len(points) and all(abs(got[k] - want[k]) < 1e-9 for k in got)


def test_suppliers_that_are_customers_equal_all_pairs(spark, odd):
    clean = lambda t: None if t is None else re.sub(r"^\s+|\s+$", "", t.lower())
    vendors, customers = ([(k, clean(a), clean(b)) for k, a, b in rows_of(odd, table, columns)] for table, columns in (
        ("erp_suppliers", "vendor_id, legal_name, business_address"), ("crm_customers", "customer_id, company_name, billing_address")))
    want = {}
    for v, company, address in vendors:
        for c, name, place in customers:
            if name is not None and (first := qgram_similarity(company, name)) >= 0.85 and (second := qgram_similarity(address, place)) >= 0.75:
                want[v, c] = (first, second)
    got = {(r["vendor_id"], r["customer_id"]): (r["company_overlap"], r["address_overlap"]) for r in suppliers.supplier_customer_match(spark, odd).collect()}
    assert got == want and len(got) > 0


def test_missed_matches_have_the_first_reason(spark, odd):
    shop = {key: record for key, *record in rows_of(odd, "shop_users", "user_id, display_name, email, mobile_phone, shipping_address")}
    people = {key: record for records in crm_by_email(odd).values() for key, record in records}
    want = {}
    for r in reviews.review_labels_latest(spark, odd).where("is_match").collect():
        a, b = shop.get(r["user_id"]), people.get(r["customer_id"])
        reason = ("record_missing" if a is None or b is None else "email_missing" if a[1] is None or b[1] is None
                  else "email_differs" if a[1] != b[1] else "below_cut" if total(a, b) < 3 else None)
        if reason:
            want[r["customer_id"], r["user_id"]] = reason
    got = reviews.missed_match_reasons(spark, odd).collect()
    assert {(r["customer_id"], r["user_id"]): r["reason"] for r in got} == want and len(got) == len(want) > 0
    assert all((r["total_score"] is None) == (r["reason"] == "record_missing") and (r["feature_email_exact"] == 1) == (r["reason"] == "below_cut") for r in got)
    review = reviews.link_threshold_review(spark, odd).where("threshold = 0.75").first()
    assert review["missed_matches"] == len(got)


def test_master_fields_are_the_commonest_values(spark, odd):
    records = {}
    for source in enterprise.job(odd).sources:
        for r in load_source(spark, source).collect():
            records[source.name, r["id"]] = r
    members = defaultdict(list)
    for r in enterprise.entity_clusters(spark, odd).collect():
        members[r["entity_id"]].append(records[r["source"], r["id"]])
    got = enterprise.golden_record_fields(spark, odd).collect()
    assert {r["entity_id"]: r["entity_size"] for r in got} == {e: len(m) for e, m in members.items()} and got
    for r in got:
        for field in enterprise.LOGICAL[1:]:
            votes = Counter(v for m in members[r["entity_id"]] if (v := (m[field] or "").strip()))
            assert r[field] == min(votes, key=lambda v: (-votes[v], -len(v), v), default=None)


def test_mixture_decides_like_a_plain_loop(spark, odd):
    names = email_link.FEATURES
    vectors = {(r["shop_id"], r["crm_id"]): [r[n] for n in names] for r in email_link.feature_matrix(spark, odd).collect()}
    p, m, u, points = 0.1, [0.9] * 4, [0.1] * 4, list(vectors.values())

    def posterior(x):
        like = lambda q: math.prod(a if v else 1 - a for a, v in zip(q, x))
        match, other = p * like(m), (1 - p) * like(u)
        return match / (match + other)

    for _ in range(100):
        g = [posterior(x) for x in points]
        share = lambda weights: [sum(w * x[j] for w, x in zip(weights, points)) / sum(weights) for j in range(4)]
        new = sum(g) / len(g), share(g), share([1 - w for w in g])
        moved = max(abs(a - b) for a, b in zip([p, *m, *u], [new[0], *new[1], *new[2]]))
        p, m, u = new
        if moved < 1e-4:
            break
    got = {(r["shop_id"], r["crm_id"]): r["total_score"] for r in email_link.ecm_link_email(spark, odd).collect()}
    assert got == {k: sum(x) for k, x in vectors.items() if posterior(x) >= 0.5} and got
