"""Candidate pair generation against brute force on small made-up rows."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from linkwright.operators.blocking import block_pairs, dense_rank_global, equi_pairs, sorted_neighbourhood_pairs
from linkwright.operators.fullpairs import NoCoverError, _probes, _segments, choose_cover, full_pairs, levenshtein_candidates
from linkwright.functions.similarity import cosine_similarity, jaro_winkler, levenshtein_similarity, qgram_similarity
from linkwright.operators.gramindex import gram_candidates
from linkwright.sources.stored import store_by_key, stored_block_pairs
from linkwright.spec import RuleSpec

# Made-up records: a hot key ("k0" holds most rows), NULL keys, a repeated key.
random.seed(7)
LEFT = [(i, random.choice(["k0"] * 6 + ["k1", "k2", None, "k3"]), f"n{i % 5}") for i in range(1, 80)]
RIGHT = [(100 + i, random.choice(["k0"] * 4 + ["k1", "k4", None]), f"n{i % 3}") for i in range(1, 60)]
SCHEMA = "id long, key string, name string"


def brute_link(left, right):
    return {(a[0], b[0]) for a in left for b in right if a[1] is not None and a[1] == b[1]}


def brute_dedup(rows):
    return {(a[0], b[0]) for a in rows for b in rows if a[0] > b[0] and a[1] is not None and a[1] == b[1]}


def pairs_of(df):
    return {(r["id_l"], r["id_r"]) for r in df.select("id_l", "id_r").collect()}


@pytest.mark.parametrize("split", [False, True])
def test_block_link_and_dedup(spark, split):
    left = spark.createDataFrame(LEFT, SCHEMA)
    right = spark.createDataFrame(RIGHT, SCHEMA)
    # A tiny per-task budget forces the hot keys into a grid of tasks.
    kw = {"split_hot_keys": split, "pairs_per_task": 9}
    got = block_pairs(left, right, ["key"], ["name"], **kw)
    assert pairs_of(got) == brute_link(LEFT, RIGHT)
    assert got.count() == len(brute_link(LEFT, RIGHT))  # every pair exactly once
    row = got.where("id_l = 1").first()
    if row is not None:
        assert row["l_name"] == "n1"
    dd = block_pairs(left, None, ["key"], [], **kw)
    assert dd.count() == len(brute_dedup(LEFT))
    assert pairs_of(dd) == brute_dedup(LEFT)


def test_multi_column_block(spark):
    rows = [(1, "a", "x"), (2, "a", "x"), (3, "a", "y"), (4, None, "x"), (5, "a", None), (6, "a", "x")]
    df = spark.createDataFrame(rows, "id long, s string, p string")
    assert pairs_of(block_pairs(df, None, ["s", "p"], [])) == {(2, 1), (6, 1), (6, 2)}


def test_dense_rank_global(spark):
    vals = [f"v{random.randint(0, 300):03d}" for _ in range(500)] + [None]
    df = spark.createDataFrame([(v,) for v in vals], "k string")
    got = {r["k"]: r["rank"] for r in dense_rank_global(df, "k", partitions=7).collect()}
    expect = {v: i + 1 for i, v in enumerate(sorted({v for v in vals if v is not None}))}
    assert got == expect


def brute_sn(left, right, window):
    keys = sorted({r[1] for r in left + right if r[1] is not None})
    rank = {k: i for i, k in enumerate(keys)}
    h = (window - 1) // 2
    return {(a[0], b[0]) for a in left for b in right
            if a[1] is not None and b[1] is not None and abs(rank[a[1]] - rank[b[1]]) <= h}


@pytest.mark.parametrize("window", [1, 3, 5])
def test_sorted_neighbourhood(spark, window):
    left = spark.createDataFrame(LEFT, SCHEMA)
    right = spark.createDataFrame(RIGHT, SCHEMA)
    got = sorted_neighbourhood_pairs(left, right, "key", [], window=window, pairs_per_task=16)
    assert pairs_of(got) == brute_sn(LEFT, RIGHT, window)
    assert got.count() == len(brute_sn(LEFT, RIGHT, window))
    dd = sorted_neighbourhood_pairs(left, None, "key", [], window=window)
    expect = {p for p in brute_sn(LEFT, LEFT, window) if p[0] > p[1]}
    assert pairs_of(dd) == expect
    if window == 1:
        assert pairs_of(got) == brute_link(LEFT, RIGHT)


# Made-up supplier-like rows: phone formats, a NULL, repeated e-mails.
PHONES = ["+90 555 123 45 67", "+90 555 123 45 76", "05551234567", "0555 123 4567", None, "+90 555 987 65 43",
          "+90 555 123 45 6", "5551234567", "", "+90 555 123 45 67"]


def test_full_pairs_cover_is_exact(spark):
    rows = [(i + 1, f"Name {i % 4}", f"user{i % 3}@mail.test" if i % 5 else None, PHONES[i % len(PHONES)],
             f"Cadde {i % 2} No:{i % 3}") for i in range(30)]
    df = spark.createDataFrame(rows, "id long, name string, email string, phone string, address string")
    rules = [RuleSpec("email", "exact"), RuleSpec("name", "string", "jarowinkler", 0.80),
             RuleSpec("phone", "string", "levenshtein", 0.85), RuleSpec("address", "string", "levenshtein", 0.70)]

    def total(a, b):
        eq = 1.0 if a[2] is not None and a[2] == b[2] else 0.0
        return (eq + (jaro_winkler(a[1], b[1]) >= 0.8) + (levenshtein_similarity(a[3], b[3]) >= 0.85)
                + (levenshtein_similarity(a[4], b[4]) >= 0.7))

    got = full_pairs(df, None, rules, ["name", "email", "phone", "address"], min_total=3.0)
    scored = {(r["id_l"], r["id_r"]) for r in got.collect()}
    expect = {(a[0], b[0]) for a, b in itertools.product(rows, rows) if a[0] > b[0] and total(a, b) >= 3}
    assert expect <= scored  # every pair that can pass is a candidate
    assert all(p[0] > p[1] for p in scored)


def test_levenshtein_signatures_find_every_close_pair(spark):
    random.seed(3)
    words = ["".join(random.choice("ab1 ") for _ in range(random.randint(1, 14))) for _ in range(60)]
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "id long, s string")
    for t in (0.6, 0.75, 0.85):
        rules = [RuleSpec("s", "string", "levenshtein", t)]
        got = {(r["id_l"], r["id_r"]) for r in full_pairs(df, None, rules, ["s"], min_total=1.0).collect()}
        expect = {(i, j) for i, j in itertools.product(range(60), range(60))
                  if i > j and levenshtein_similarity(words[i], words[j]) >= t}
        assert expect <= got


def test_long_texts_find_every_close_pair(spark):
    random.seed(5)
    letters = "abcdefgh 123"
    texts = []
    for length in (58, 64, 66, 120, 128, 260, 1000):
        text = "Cadde " + "".join(random.choice(letters) for _ in range(length - 6))
        texts.append(text)
        for share in (0.08, 0.14, 0.2):
            signs = list(text)
            for place in sorted(random.sample(range(length), int(share * length)), reverse=True):
                signs[place:place + 1] = random.choice([[], ["x"], [signs[place], "y"]])
            texts.append("".join(signs))
        texts += [text[:int(0.86 * length)], text + "z" * int(0.17 * length)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, s string")
    for t in (0.7, 0.85):
        rules = [RuleSpec("s", "string", "levenshtein", t)]
        got = {(r["id_l"], r["id_r"]) for r in full_pairs(df, None, rules, ["s"], min_total=1.0).collect()}
        close = {(i, j) for i, j in itertools.product(range(len(texts)), repeat=2)
                 if i > j and min(len(texts[i]), len(texts[j])) >= t * max(len(texts[i]), len(texts[j]))
                 and levenshtein_similarity(texts[i], texts[j]) >= t}
        assert len(close) > 10 and close <= got


def test_signatures_grow_in_proportion_to_the_text(spark):
    random.seed(6)
    counts = []
    for length in (200, 400, 800):
        df = spark.createDataFrame([(1, "".join(random.choice("abcdefghij") for _ in range(length)))], "id long, s string")
        counts.append(_probes(df, "s", 0.85, False, None).count() + _segments(df, "s", 0.85, None).count())
    assert counts[0] <= 3 * 200 and counts[2] <= 4.5 * counts[0]


def test_cover_choice():
    exact = RuleSpec("email", "exact")
    jw = RuleSpec("name", "string", "jarowinkler", 0.8)
    lev = RuleSpec("phone", "string", "levenshtein", 0.85)
    assert choose_cover([exact, jw, lev, RuleSpec("address", "string", "levenshtein", 0.7)], 3.0, False) == [exact, lev]
    with pytest.raises(NoCoverError):
        choose_cover([jw, RuleSpec("city", "string", "jaro", 0.9)], 1.0, False)


def test_pruning_and_side_swap_keep_matches(spark, data_root):
    import os
    from linkwright.operators.compare import score
    from linkwright.plans import email_link, jobs
    d = os.path.join(data_root, "odd")
    shop, crm = email_link.sources(spark, d)
    pairs = jobs.candidates(shop, crm, email_link.INDEX, email_link.RULES)
    pruned = {(r["id_l"], r["id_r"], r["total_score"]) for r in
              score(pairs, email_link.RULES, min_total=3.0).where("total_score >= 3.0").collect()}
    full = {(r["id_l"], r["id_r"], r["total_score"]) for r in
            score(pairs, email_link.RULES).where("total_score >= 3.0").collect()}
    assert pruned == full
    swapped = {(r["id_r"], r["id_l"], r["total_score"]) for r in
               jobs.scored_pairs(crm, shop, email_link.INDEX, email_link.RULES).collect()}
    assert {p for p in swapped if p[2] >= 3.0} == full


def test_ranks_follow_a_replaced_source(spark, tmp_path):
    path, pairs = str(tmp_path / "keys"), []
    for n in (3, 6):
        spark.createDataFrame([(i, f"k{i}") for i in range(n)], "id long, key string").write.mode("overwrite").parquet(path)
        pairs.append(sorted_neighbourhood_pairs(spark.read.parquet(path), None, "key", [], window=3).count())
    assert pairs == [2, 5]


def test_every_hot_key_is_split(spark):
    # Each of 300 keys is over the budget of 4 pairs a task.
    df = spark.createDataFrame([(i, i % 300) for i in range(1200)], "id long, key long")
    pairs = equi_pairs(df, df, [df["key"]], [df["key"]], [], [], dedup=True, pairs_per_task=4)
    got = [tuple(r) for r in pairs.select("id_l", "id_r").collect()]
    assert len(got) == len(set(got)) == 300 * 6


@pytest.mark.parametrize("algorithm,threshold", [("qgram", 0.85), ("qgram", 0.5), ("cosine", 0.8), ("cosine", 0.4)])
def test_gram_index_finds_every_similar_pair(spark, algorithm, threshold):
    draw = random.Random(5)
    names = ["nordic steel works", "steel works nordic", "aaaa aaaa", "aaaa", "ab", "a", "", None, "wörk 日本 steel"]
    names += ["".join(draw.choice("abc ") for _ in range(draw.randrange(1, 14))) for _ in range(120)]
    left, right = ([(i, s) for i, s in enumerate(names) if i % 3 != skip] for skip in (0, 1))
    frames = [spark.createDataFrame(rows, "id long, s string") for rows in (left, right)]
    similarity = {"qgram": qgram_similarity, "cosine": cosine_similarity}[algorithm]
    want = {(i, j) for i, a in left for j, b in right if similarity(a, b) >= threshold}
    found = pairs_of(gram_candidates(*frames, "s", "s", algorithm, threshold))
    assert want <= found and len(want) > 20 and (threshold < 0.8 or len(found) < len(left) * len(right) / 3)
    rules = (RuleSpec("s", "string", algorithm, threshold),)
    assert want <= pairs_of(full_pairs(*frames, rules, ["s"], min_total=1.0))


@pytest.mark.parametrize("budget", [9, 4_000_000])
def test_stored_sources_are_not_moved(spark, tmp_path, budget):
    left, right = spark.createDataFrame(LEFT, SCHEMA), spark.createDataFrame(RIGHT, SCHEMA)
    store_by_key(right, "people_by_key", "key", 4, str(tmp_path / "people"))
    try:
        pairs = stored_block_pairs(left, "people_by_key", "key", ["name"], pairs_per_task=budget)
        want = block_pairs(left, right, ["key"], ["name"])
        assert sorted(map(tuple, pairs.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
        if budget > 9:
            # One exchange, that of the arriving side.
            plan = pairs._jdf.queryExecution().executedPlan().toString()
            assert plan.split("== Initial Plan ==")[0].count("Exchange hashpartitioning") == 1
    finally:
        spark.sql("DROP TABLE people_by_key")


def test_only_similar_texts_leave_the_signature_join(spark):
    # Made-up numbers: half of each is common to all, and every tenth occurs twice.
    df = spark.range(110).selectExpr("id", "concat('12345', lpad(cast(pmod(id % 100 * 7919, 100000) as string), 5, '0')) as phone")
    texts = {r["id"]: r["phone"] for r in df.collect()}
    near = lambda a, b: levenshtein_similarity(texts[a], texts[b]) >= 0.85
    want = {(a, b) for a in texts for b in texts if a > b and near(a, b)}
    found = [tuple(r) for r in levenshtein_candidates(df, None, "phone", "phone", 0.85, pairs_per_task=1000).collect()]
    assert len(want) >= 10 and set(found) == want
    both = levenshtein_candidates(df, df, "phone", "phone", 0.85).where("id_l > id_r")
    assert {tuple(r) for r in both.collect()} == want


def test_two_needed_overlaps_narrow_each_other(spark):
    """Made-up firms that share few names: records of one name only meet if their addresses can be similar too."""
    def firms(start: int):
        streets = [f"{chr(97 + i % 26) * 3}{chr(97 + i // 26) * 3} road {i}" for i in range(200)]
        rows = [(start + i, ["nordic steel works", "steel works nordic", "harbour bakery"][i % 3], street) for i, street in enumerate(streets)]
        return rows + [(start + 900, None, "road 1"), (start + 901, "harbour bakery", None), (start + 5, "harbour bakery", streets[8])]

    left, right = firms(0), firms(1000)
    rules = (RuleSpec("name", "string", "qgram", 0.7), RuleSpec("key", "string", "qgram", 0.75))
    frames = [spark.createDataFrame(rows, "id long, name string, key string") for rows in (left, right)]
    pairs = full_pairs(*frames, rules, ["name", "key"], min_total=2.0)
    got = {(r["id_l"], r["l_key"], r["id_r"], r["r_key"]) for r in pairs.collect()}
    want = {(a[0], a[2], b[0], b[2]) for a in left for b in right if qgram_similarity(a[1], b[1]) >= 0.7 and qgram_similarity(a[2], b[2]) >= 0.75}
    assert len(want) >= 200 and want <= got and len(got) < 10 * len(want)
