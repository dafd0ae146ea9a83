"""Comparators: literal values, laws, and Spark columns against the kernels."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkwright.functions import similarity as sim

TEXT = st.text(alphabet="abcçğıİöşü ÄÉ", max_size=14)


def test_jaro_literals():
    assert sim.jaro("MARTHA", "MARHTA") == pytest.approx(0.944444444, abs=1e-9)
    assert sim.jaro("DIXON", "DICKSONX") == pytest.approx(0.766666667, abs=1e-9)
    assert sim.jaro("", "") == 0.0
    assert sim.jaro(None, "a") == 0.0
    assert sim.jaro("a", "a") == 1.0
    assert sim.jaro("abc", "xyz") == 0.0


def test_jaro_winkler_literals():
    assert sim.jaro_winkler("MARTHA", "MARHTA") == pytest.approx(0.961111111, abs=1e-9)
    assert sim.jaro_winkler("DWAYNE", "DUANE") == pytest.approx(0.84, abs=1e-9)
    # No prefix boost at or below a Jaro of 0.7.
    assert sim.jaro_winkler("abcdefgh", "abzzzzzz") == sim.jaro("abcdefgh", "abzzzzzz") == 0.5


def test_edit_distances():
    assert sim.levenshtein_similarity("kitten", "sitting") == pytest.approx(1 - 3 / 7)
    assert sim.osa_distance("ca", "abc") == 3  # no substring edited twice
    assert sim.osa_distance("abcd", "acbd") == 1
    assert sim.osa_similarity("", "") == 0.0
    assert sim.osa_similarity(None, "x") == 0.0


def test_long_text_osa_paths_agree():
    a = "Sokak No:12 D:4 " * 40
    b = "Sokak No:21 D:4 " * 39 + "Cadde"
    assert sim._osa_numpy(a, b) == _plain_osa(a, b)


def _plain_osa(a, b):
    prev2, prev = None, list(range(len(b) + 1))
    for i in range(1, len(a) + 1):
        cur = [i] + [0] * len(b)
        for j in range(1, len(b) + 1):
            v = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                v = min(v, prev2[j - 2] + 1)
            cur[j] = v
        prev2, prev = prev, cur
    return prev[len(b)]


def test_qgram_and_cosine():
    # "abab" -> {ab:2, ba:1}; "abba" -> {ab, bb, ba}
    assert sim.qgram_similarity("abab", "abba") == pytest.approx(1 - 2 / 6)
    assert sim.cosine_similarity("abab", "abba") == pytest.approx(3 / (math.sqrt(5) * math.sqrt(3)))
    assert sim.qgram_similarity("a", "b") == 0.0
    assert sim.cosine_similarity("a", "ab") == 0.0


@settings(max_examples=200, deadline=None)
@given(TEXT, TEXT)
def test_laws(a, b):
    for f in (sim.jaro, sim.jaro_winkler, sim.osa_similarity, sim.qgram_similarity, sim.cosine_similarity,
              sim.levenshtein_similarity):
        v = f(a, b)
        assert 0.0 <= v <= 1.0 + 1e-12
        assert v == pytest.approx(f(b, a), abs=1e-12)
    assert sim.jaro_winkler(a, b) >= sim.jaro(a, b)
    if a:
        assert sim.jaro(a, a) == 1.0


# Made-up rows for the test: NULLs, empty text, non-ASCII, a decomposed letter,
# a long address.
ROWS = [
    (1, "Ayşe Yılmaz", "Ayse Yilmaz", "Fake Sokak No:3", "Fake Sk. No:3", 10.0, 95.0, "2020-01-01", "2020-12-31"),
    (2, None, "x", None, "", None, 1.0, None, "2020-01-01"),
    (3, "", "", "", "", 0.0, 0.0, "2020-01-01", "2021-01-01"),
    (4, "Cém", "Cém", "a" * 600, "a" * 590 + "b" * 10, 0.0, 250.0, "1999-02-28", "2000-02-29"),
    (5, "MARTHA", "MARHTA", "Gül Cd. 5", "Gul Cd. 5", -5.0, 96.0, "2001-01-01", "2001-01-01"),
]
SCHEMA = "id int, a string, b string, x string, y string, p double, q double, d1 string, d2 string"


def test_spark_columns_match_kernels(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    a, b, x, y = F.col("a"), F.col("b"), F.col("x"), F.col("y")
    out = df.select(
        "id", "a", "b", "x", "y",
        sim.exact(a, b).alias("exact"),
        sim.jaro_similarity(a, b).alias("jaro"),
        sim.jaro_winkler_similarity(a, b).alias("jw"),
        sim.levenshtein(x, y).alias("lev"),
        sim.levenshtein_at_least(x, y, 0.85).alias("lev85"),
        sim.damerau_levenshtein(x, y).alias("osa"),
        sim.qgram(a, b).alias("qgram"),
        sim.cosine(a, b).alias("cosine"),
        sim.numeric_linear(F.col("p"), F.col("q"), 100.0, 1.0).alias("num"),
        sim.date_within(F.col("d1").cast("date"), F.col("d2").cast("date"), 365).alias("date"),
    ).orderBy("id").collect()
    for r in out:
        assert r["exact"] == (1.0 if r["a"] is not None and r["a"] == r["b"] else 0.0)
        assert r["jaro"] == pytest.approx(sim.jaro(r["a"], r["b"]))
        assert r["jw"] == pytest.approx(sim.jaro_winkler(r["a"], r["b"]))
        assert r["lev"] == pytest.approx(sim.levenshtein_similarity(r["x"], r["y"]))
        assert r["lev85"] == (1.0 if sim.levenshtein_similarity(r["x"], r["y"]) >= 0.85 else 0.0)
        assert r["osa"] == pytest.approx(sim.osa_similarity(r["x"], r["y"]))
        assert r["qgram"] == pytest.approx(sim.qgram_similarity(r["a"], r["b"]))
        assert r["cosine"] == pytest.approx(sim.cosine_similarity(r["a"], r["b"]))
    by_id = {r["id"]: r for r in out}
    assert by_id[1]["num"] == 1.0            # within the offset
    assert by_id[2]["num"] == 0.0            # NULL side
    assert by_id[4]["num"] == 0.0            # far beyond offset + 2 * scale
    assert by_id[5]["num"] == pytest.approx(0.5)  # offset + scale away
    assert by_id[4]["exact"] == 0.0          # decomposed vs composed letters differ
    # 365 days apart counts; 366 (a leap year between) does not.
    assert [by_id[i]["date"] for i in (1, 2, 3, 4, 5)] == [1.0, 0.0, 0.0, 0.0, 1.0]


def test_swap_distance_takes_few_steps_per_character():
    """Each character of the second text is looked up once, not compared with every one of the first."""
    class Counted(str):
        compared = 0
        __hash__ = str.__hash__

        def __eq__(self, other):
            Counted.compared += 1
            return str.__eq__(self, other)

    class Text(str):
        def __iter__(self):
            return map(Counted, str.__iter__(self))

        def __getitem__(self, i):
            return Counted(str.__getitem__(self, i))

    assert sim.osa_distance(Text("tula sokak no 43 d 32 ankara"), Text("tual sokak no 34 d 32 ankara")) == 2
    assert Counted.compared < 28 * 28 / 4


def test_letters_never_rule_out_a_similar_text(spark):
    draw = random.Random(3)
    texts = ["", "a", "aa", "martha", "marhta", "日本語 text", "😀😀 b", "dixon"] + ["".join(draw.choice("abcdeé 😀") for _ in range(draw.randrange(1, 12))) for _ in range(60)]
    df = spark.createDataFrame([(t,) for t in texts], "a string")
    pairs = df.crossJoin(df.withColumnRenamed("a", "b"))
    rows = pairs.select("a", "b", sim.jaro_winkler_reach(F.col("a"), F.col("b"), sim.letters(F.col("a")), sim.letters(F.col("b"))).alias("reach")).collect()
    assert all(r["reach"] >= sim.jaro_winkler(r["a"], r["b"]) - 1e-12 for r in rows)
    assert next(r["reach"] for r in rows if (r["a"], r["b"]) == ("martha", "dixon")) < 0.85
