"""Blocks compared as arrays: the same pairs and counts as one row per pair."""

import random

import pytest
from pyspark.sql import functions as F

from linkwright.functions import similarity as sim
from linkwright.operators.blockcompare import ComparedBlocks, similar_texts
from linkwright.operators.blocking import block_pairs
from linkwright.operators.compare import score
from linkwright.spec import RuleSpec

RULES = (RuleSpec("key", "exact"), RuleSpec("born", "exact"), RuleSpec("name", "string", "jarowinkler", 0.85),
         RuleSpec("city", "string", "jaro", 0.9), RuleSpec("street", "string", "levenshtein", 0.75))
FIELDS = ["key", "born", "name", "city", "street"]
KERNELS = {"jaro": sim.jaro, "jarowinkler": sim.jaro_winkler, "levenshtein": sim.levenshtein_similarity}


def texts(seed: int, n: int, longest: int) -> list[str]:
    """Made-up words of few letters, many of them nearly alike."""
    rng = random.Random(seed)
    words = ["", "a", "ş", "x" * 63, "x" * 64, "x" * 65, "y" * 70 + "z"]
    while len(words) < n:
        word = [rng.choice("abcş") for _ in range(rng.randrange(1, longest))]
        for _ in range(4):
            words.append("".join(word))
            word[rng.randrange(len(word))] = rng.choice("abcş")
    return list(dict.fromkeys(words))


@pytest.mark.parametrize("algorithm, threshold", [("jaro", 0.9), ("jarowinkler", 0.85), ("jarowinkler", 0.5), ("levenshtein", 0.75), ("levenshtein", 0.4)])
def test_similar_texts_are_those_of_the_similarity(algorithm, threshold):
    a, b = texts(1, 150, 14), texts(2, 150, 20)
    got = similar_texts(a, b, algorithm, threshold)
    assert got.any() and got.tolist() == [[KERNELS[algorithm](x, y) >= threshold for y in b] for x in a]


def people(spark, seed: int, n: int):
    """Made-up records, most of them with one key, with nulls."""
    rng, words = random.Random(seed), texts(3, 40, 9)
    rows = [(i, *[None if rng.random() < 0.1 else v for v in (rng.choice("aaaab"), rng.randrange(9), *rng.choices(words, k=3))]) for i in range(n)]
    return spark.createDataFrame(rows, "id long, key string, born int, name string, city string, street string")


@pytest.mark.parametrize("dedup", [False, True])
def test_blocks_give_every_pair_once(spark, dedup):
    left, right = people(spark, 5, 90), None if dedup else people(spark, 6, 70)
    names = [r.name for r in RULES]
    plain = score(block_pairs(left, right, ["key"], FIELDS), RULES)
    blocks = ComparedBlocks(left, right, ["key"], RULES, large_block=500, cell_records=16)
    rows = lambda df: sorted(map(tuple, df.collect()))
    columns = ["id_l", "id_r", *names, "total_score"]
    assert rows(blocks.pairs().select(columns)) == rows(plain.select(columns))
    assert rows(blocks.counts().select(*names, "_n")) == rows(plain.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")))
    some = blocks.pairs(lambda v: sum(v) >= 3, min_total=3.0).where("total_score >= 3")
    assert rows(some.select(columns)) == rows(plain.where("total_score >= 3").select(columns))


def test_pairs_of_a_large_block_are_counted_not_made(spark):
    n = 6000
    rows = spark.range(n).select("id", F.lit("same").alias("key"), (F.col("id") % 3).cast("int").alias("born"),
                                 *[F.lit(f).alias(f) for f in ("name", "city", "street")])
    counts = ComparedBlocks(rows, rows, ["key"], RULES).counts()
    assert {r[RULES[1].name]: r["_n"] for r in counts.collect()} == {1.0: n * n // 3, 0.0: n * n * 2 // 3}
