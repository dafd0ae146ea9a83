"""Large blocks under a score cut: the same matches, without all pairs."""

import random

import pytest
from pyspark.sql import functions as F
from linkwright.operators.blocking import block_pairs
from linkwright.operators.compare import score
from linkwright.operators.largeblocks import block_pairs_reaching
from linkwright.spec import RuleSpec

RULES = (RuleSpec("key", "exact"), RuleSpec("email", "exact"), RuleSpec("state", "exact"),
         RuleSpec("name", "string", "jarowinkler", 0.85), RuleSpec("phone", "string", "levenshtein", 0.8))
FIELDS = ["key", "email", "state", "name", "phone"]


def people(spark, seed: int, n: int = 120):
    """Made-up records, most of them with one key; few values, nulls and typing errors."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        who = rng.randrange(40)
        phone = list(f"0555{who * 7919 % 100000:06d}")
        if rng.random() < 0.3:
            phone[rng.randrange(10)] = "x"
        values = [rng.choice("aaaaab"), f"p{who}@example.test", "nsw" if who % 2 else "vic", f"person {who * 37}", "".join(phone)]
        rows.append((i, *[None if rng.random() < 0.12 else v for v in values]))
    return spark.createDataFrame(rows, "id long, " + ", ".join(f"{f} string" for f in FIELDS))


def matches(pairs, cut, strict, *more):
    total = F.col("total_score")
    return sorted(tuple(r) for r in score(pairs, RULES).where(total > cut if strict else total >= cut).select(*more, "id_l", "id_r", "total_score").collect())


@pytest.mark.parametrize("cut, strict, dedup", [(4.0, False, True), (3.0, True, False)])
def test_large_blocks_lose_no_match(spark, cut, strict, dedup):
    left, right = people(spark, 1), None if dedup else people(spark, 2)
    want = matches(block_pairs(left, right, ["key"], FIELDS), cut, strict)
    got = block_pairs_reaching(left, right, ["key"], RULES, FIELDS, min_total=cut, strict=strict, large_block=50)
    assert want and matches(got, cut, strict) == want


def test_repeated_ids_keep_their_rows(spark):
    left = people(spark, 3, 60)
    left = left.unionByName(left.where("id % 3 = 0"))
    right = people(spark, 4)
    got = block_pairs_reaching(left, right, ["key"], RULES, FIELDS, min_total=3.0, large_block=50)
    assert matches(got, 3.0, False) == matches(block_pairs(left, right, ["key"], FIELDS), 3.0, False)


def test_pairs_of_a_large_block_grow_with_its_records(spark):
    n = 2000
    rows = spark.range(n).select("id", F.lit("same").alias("key"), F.concat(F.lit("p"), F.col("id") % 1000).alias("email"), F.lit("nsw").alias("state"),
                                 F.lit("ann").alias("name"), F.sha2(F.col("id").cast("string"), 256).substr(1, 10).alias("phone"))
    pairs = block_pairs_reaching(rows, None, ["key"], RULES, FIELDS, min_total=4.0)
    assert n // 2 <= pairs.count() < 10 * n
