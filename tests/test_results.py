"""Results of the reporting and classification jobs: literal values where the
input is small enough to state them, else a brute force over the test tables."""

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from linkwright.functions.similarity import jaro, jaro_winkler, levenshtein_similarity
from linkwright.operators import labels
from linkwright.plans import  email_link, enterprise, patients, reviews


def _query(folder, sql):
    con = duckdb.connect()
    for name in {w for w in sql.replace(",", " ").split() if os.path.exists(f"{folder}/{w}.parquet")}:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _eq(a, b):
    return 1.0 if a is not None and a == b else 0.0


def _jw(a, b):
    return 0.0 if a is None or b is None else jaro_winkler(a, b)


def _lev(a, b):
    return 0.0 if a is None or b is None else levenshtein_similarity(a, b)


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


# --- labels --------------------------------------------------------------------

def test_every_quality_band_and_its_edge(spark):
    expect = {1.0: "EXCELLENT", 0.9: "EXCELLENT", 0.89: "GOOD", 0.8: "GOOD", 0.79: "FAIR", 0.7: "FAIR", 0.69: "POOR",
              0.5: "POOR", 0.49: "VERY_POOR", 0.0: "VERY_POOR"}
    rows = spark.createDataFrame([(r,) for r in expect], "r double")
    assert {r["r"]: r["q"] for r in rows.select("r", labels.match_quality(F.col("r")).alias("q")).collect()} == expect


def test_every_link_confidence(spark):
    rows = spark.createDataFrame([
        (1.0, 1.0, 0.0, 0.0, "HIGH"), (1.0, 0.0, 0.0, 0.0, "MEDIUM"), (0.0, 1.0, 1.0, 1.0, "MEDIUM"),
        (0.7, 0.7, 1.0, 0.9, "MEDIUM"), (0.0, 0.0, 1.0, 1.0, "LOW")], "e1 double, e2 double, n double, a double, want string")
    made = rows.select("want", labels.link_confidence(["e1", "e2"], ["e1", "e2", "n", "a"]).alias("got"))
    assert all(r["want"] == r["got"] for r in made.collect())


def test_every_dedup_confidence(spark):
    expect = {1.0: "HIGH", 0.9: "HIGH", 0.8: "MEDIUM", 0.7: "MEDIUM", 0.6: "LOW", 0.0: "LOW"}
    rows = spark.createDataFrame([(r,) for r in expect], "r double")
    assert {r["r"]: r["c"] for r in rows.select("r", labels.dedup_confidence(F.col("r")).alias("c")).collect()} == expect


# --- sources -------------------------------------------------------------------


def test_source_metadata(spark, odd):
    got = {(r["table_name"], r["column_name"]): r for r in enterprise.source_metadata(spark, odd).collect()}
    seen = 0
    for name in enterprise.SOURCE_ORDER:
        columns = [r[0] for r in _query(odd, f"DESCRIBE SELECT * FROM {name}")]
        counts = _query(odd, f"SELECT count(*), {', '.join(f'count({c})' for c in columns)} FROM {name}")[0]
        for i, column in enumerate(columns):
            row = got[name, column]
            assert (row["position"], row["row_count"], row["non_null_count"]) == (i + 1, counts[0], counts[i + 1])
        seen += len(columns)
    assert len(got) == seen
    assert got["crm_customers", "customer_id"]["data_type"] == "bigint"
    assert got["finance_accounts", "opened_on"]["data_type"] == "date"


def test_source_schema_check(spark, small):
    rows = enterprise.source_schema_check(spark, small).collect()
    assert Counter(r["spec"] for r in rows) == {"enterprise": 45, "classic": 10}
    assert {(r["spec"], r["table_name"], r["logical"], r["physical"]) for r in rows if not r["present"]} == {
        ("classic", "crm_customers", "address", "home_address"), ("classic", "shop_users", "id", "client_id"),
        ("classic", "shop_users", "name", "client_name"), ("classic", "shop_users", "phone", "mobile"),
        ("classic", "shop_users", "address", "address")}


# --- e-mail link -----------------------------------------------------------------

@pytest.fixture(scope="module")
def email_candidates(odd):
    return _query(odd, """
        SELECT DISTINCT s.user_id, c.customer_id, s.display_name, c.full_name, s.mobile_phone, c.phone_number,
               s.shipping_address, c.billing_address
        FROM shop_users s JOIN crm_customers c ON s.email = c.email_address""")


def test_feature_means(spark, odd, email_candidates):
    rows = [(1.0, _jw(r[2], r[3]) >= 0.8, _lev(r[4], r[5]) >= 0.85, _lev(r[6], r[7]) >= 0.7) for r in email_candidates]
    got = email_link.feature_means(spark, odd).first()
    assert got["candidates"] == len(rows)
    means = [sum(map(float, column)) / len(rows) for column in zip(*rows, strict=True)]
    assert [got[c] for c in ("email_exact", "name_string", "phone_string", "address_string")] == pytest.approx(means)


def test_ranked_results(spark, odd, email_candidates):
    totals = {(r[0], r[1]): 1 + _jw(r[2], r[3]) + _lev(r[4], r[5]) + _lev(r[6], r[7]) for r in email_candidates}
    got = email_link.ranked_results(spark, odd).collect()
    assert {(r["shop_id"], r["crm_id"]) for r in got} == {pair for pair, total in totals.items() if total >= 2.8}
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert got == sorted(got, key=lambda r: (-r["total_score"], r["shop_id"], r["crm_id"]))
    assert all(r["total_score"] == pytest.approx(totals[r["shop_id"], r["crm_id"]]) for r in got)


def test_svm_agrees_with_the_reviews(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    reviewed = {(r["user_id"], r["customer_id"]): r["is_match"] for r in reviews.review_labels_latest(spark, folder).collect()}
    predicted = {(r["shop_id"], r["crm_id"]): r["is_match"] for r in reviews.svm_classify(spark, folder).collect()}
    both = reviewed.keys() & predicted.keys()
    assert len(both) >= 20
    assert sum(reviewed[p] == predicted[p] for p in both) >= 0.9 * len(both)


# --- patients --------------------------------------------------------------------

def test_top_matches(spark, odd):
    rows = _query(odd, """
        SELECT a.rec_id, b.rec_id, a.date_of_birth, b.date_of_birth, a.suburb, b.suburb, a.state, b.state,
               a.surname, b.surname, a.address_1, b.address_1
        FROM patients a JOIN patient_registry b ON a.given_name = b.given_name""")
    scored = {(-(1 + _eq(r[2], r[3]) + _eq(r[4], r[5]) + _eq(r[6], r[7]) + (_jw(r[8], r[9]) >= 0.85) + (_lev(r[10], r[11]) >= 0.85)),
               r[0], r[1]) for r in rows}
    got = sorted(patients.top_matches(spark, odd).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]
    assert [(-r["total_score"], r["rec_id_a"], r["rec_id_b"]) for r in got] == sorted(s for s in scored if s[0] < -3)[:5]
    assert all(r["a_given_name"] == r["b_given_name"] for r in got)


@pytest.mark.parametrize("alike, searches", [(6, 1), (3, 2)])
def test_top_matches_look_for_lesser_links_only_if_needed(spark, tmp_path, monkeypatch, alike, searches):
    # Made-up persons: the first ones agree on every field, the others differ in the date of birth.
    rows = lambda side: spark.range(8).selectExpr(
        f"concat('{side}', id) AS rec_id", "'ann' AS given_name", "concat('sur', id) AS surname", "concat(id * 1111, ' road') AS address_1", "concat('town', id) AS suburb",
        "'1234' AS postcode", "'abc' AS state", f"date_add(DATE'1990-01-01', int(id) + IF(id < {alike}, 0, {'100' if side == 'b' else '0'})) AS date_of_birth")
    rows("a").write.parquet(f"{tmp_path}/patients.parquet")
    rows("b").write.parquet(f"{tmp_path}/patient_registry.parquet")
    asked, search = [], patients.jobs.scored_pairs
    monkeypatch.setattr(patients.jobs, "scored_pairs", lambda *args, **kw: asked.append(kw["prune_to"].threshold) or search(*args, **kw))
    got = [(r["rank"], r["rec_id_a"], r["total_score"]) for r in patients.top_matches(spark, str(tmp_path)).collect()]
    assert [r[2] for r in sorted(got)] == ([6.0] * alike + [5.0] * 5)[:5]
    assert asked == [6.0, 3.0][:searches]


# --- CRM -------------------------------------------------------------------------


CLASSIC_COLUMNS = [
    "source_id", "target_id", "total_score", "max_possible_score", "score_ratio",
    "source_name", "source_email", "source_phone", "source_address",
    "target_name", "target_email", "target_phone", "target_address",
    "feature_email_exact", "feature_name_string", "feature_phone_exact", "feature_address_string",
    "match_quality", "confidence"]


# --- five sources ------------------------------------------------------------------

@pytest.fixture(scope="module")
def five_source_rows(spark, small):
    return enterprise.enterprise_five_source_link(spark, small).collect()


def test_comparison_totals(spark, small, five_source_rows):
    got = enterprise.comparison_totals(spark, small).first()
    assert tuple(got) == (10, len({r["comparison"] for r in five_source_rows}), len(five_source_rows))


def test_comparison_distributions(spark, small, five_source_rows):
    sizes = Counter(r["comparison"] for r in five_source_rows)
    expect = Counter((r["comparison"], kind, r[kind]) for r in five_source_rows for kind in ("match_quality", "confidence"))
    got = enterprise.comparison_distributions(spark, small).collect()
    assert {(r["comparison"], r["kind"], r["label"]): r["matches"] for r in got} == dict(expect)
    assert all(r["percent"] == pytest.approx(100 * r["matches"] / sizes[r["comparison"]]) for r in got)


def test_cross_source_overlap(spark, small, five_source_rows):
    records = {name: _query(small, f"SELECT count(DISTINCT {enterprise.PHYSICAL[name][0]}) FROM {name}")[0][0]
               for name in enterprise.SOURCE_ORDER}
    got = {r["comparison"]: r for r in enterprise.cross_source_overlap(spark, small).collect()}
    names = enterprise.SOURCE_ORDER
    assert set(got) == {f"{a}_{b}" for i, a in enumerate(names) for b in names[i + 1:]}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            row, own = got[f"{a}_{b}"], [r for r in five_source_rows if r["comparison"] == f"{a}_{b}"]
            left, right = len({r["left_id"] for r in own}), len({r["right_id"] for r in own})
            assert (row["left_matched"], row["right_matched"]) == (left, right)
            assert (row["left_share"], row["right_share"]) == pytest.approx((left / records[a], right / records[b]))
