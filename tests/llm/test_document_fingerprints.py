"""Fingerprints against hashes computed one by one, and their estimates against whole sets of shingles."""

import random
import re

from pyspark.sql import functions as F

from linkwright.llm.document_fingerprints import LIMIT, containment, fingerprints, likeness, merged, with_fingerprints

MASK, FACTOR = (1 << 64) - 1, 0x9E3779B97F4A7C15


def mixed(h):
    h = (h ^ (h >> 30)) * 0xBF58476D1CE4E5B9 & MASK
    h = (h ^ (h >> 27)) * 0x94D049BB133111EB & MASK
    return h ^ (h >> 31)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_hash(shingle):
    total = 0
    for word in [*shingle, *[""] * (5 - len(shingle))]:
        total = (total * FACTOR + (mixed(sum(ord(c) * pow(FACTOR, i, 1 << 64) for i, c in enumerate(word)) & MASK) if word else 0)) & MASK
    return mixed(total)


def plain_fingerprint(text):
    hashes = sorted(map(plain_hash, shingles(text)))
    return " ".join(f"{h:016x}" for i, h in enumerate(hashes) if i == 0 or h < int(LIMIT))


def test_equal_hashes_computed_one_by_one():
    r = random.Random(4)
    texts = ["", " \n", "One", "one  TWO\tthree", "ä Ö 日本 x y Z z", "a b c d e", "a b c d e f " * 40, "x" * 30_000]
    texts += [" ".join(r.choice("abc") * r.randrange(1, 4) for _ in range(r.randrange(300))) for _ in range(30)]
    assert fingerprints(texts) == [plain_fingerprint(t) for t in texts]
    assert fingerprints([]) == [] and fingerprints([""]) == [""]


def test_estimates_follow_the_shares(spark):
    """A part of a long text, a text with a new second half, and one that has nothing in common."""
    r = random.Random(8)
    words = [f"w{i}" for i in range(5_000)]
    long = [r.choice(words) for _ in range(20_000)]
    cases = [(long, long[3_000:5_000]), (long[:4_000], long[:2_000] + long[9_000:11_000]), (long[:2_000], long[2_000:4_000]), (long, long)]
    docs = spark.createDataFrame([(i, " ".join(a), " ".join(b), "r") for i, (a, b) in enumerate(cases)], "doc_id long, text string, other string, kept string")
    made = with_fingerprints(docs, {"text": "a", "other": "b"}, ["doc_id"])
    rows = made.select("doc_id", likeness(F.col("a"), F.col("b")).alias("like"), containment(F.col("b"), F.col("a")).alias("held"), "a", "b",
                       merged(F.col("a"), F.col("b")).alias("both")).orderBy("doc_id").collect()
    for row, (a, b) in zip(rows, cases):
        x, y = shingles(" ".join(a)), shingles(" ".join(b))
        assert abs(row["like"] - len(x & y) / len(x | y)) < 0.05 and abs(row["held"] - len(x & y) / len(y)) < 0.05
        assert row["both"].split() == sorted(set(row["a"].split()) | set(row["b"].split()))
    assert rows[0]["held"] == 1 and rows[2]["like"] == 0 and rows[3]["like"] == 1


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "one word"), (3, "One  word"), (3, "One  word"), (4, "two")], "doc_id long, text string")
    made = with_fingerprints(docs, {"text": "fingerprint"}, ["doc_id"]).collect()
    assert [r["fingerprint"] for r in made[:2]] == ["", ""] and made[2]["fingerprint"] == made[3]["fingerprint"] == made[4]["fingerprint"]
    pairs = spark.createDataFrame([("", ""), (made[2]["fingerprint"], ""), (made[2]["fingerprint"], made[5]["fingerprint"])], "a string, b string")
    both = pairs.select(likeness(F.col("a"), F.col("b")), merged(F.col("a"), F.col("b"))).collect()
    least = min(made[2]["fingerprint"], made[5]["fingerprint"])
    assert [r[0] for r in both] == [1, 0, 0] and both[0][1] == "" and both[1][1] == made[2]["fingerprint"] and both[2][1].startswith(least)
    assert with_fingerprints(docs.limit(0), {"text": "fingerprint"}, ["doc_id"]).count() == 0
