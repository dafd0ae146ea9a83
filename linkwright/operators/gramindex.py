"""Pairs of texts with similar 2-grams, found through each text's rarest ones.

The 2-gram overlap and the 2-gram cosine of two texts can only reach a threshold
if their common 2-grams make up a certain share of either text.  All 2-grams are
put in one order, rarest first.  If a text's 2-grams from some place on no longer
make up that share, the rarest common one must stand before that place.  So each
text is indexed by the few 2-grams before it, and every pair that can reach the
threshold meets at one of them: an inverted index as an equi-join, without a cross
join and without losing a pair.

Even rare 2-grams may be common in short texts.  So a text takes a sketch with it, one
bit for each of its 2-grams: a bit that the other text lacks is a 2-gram that it lacks.
Most pairs are dropped by that where they meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkwright.operators.blocking import equi_pairs
from linkwright.session import checkpoint

ALGORITHMS = ("qgram", "cosine")
_SLACK = 1e-9
# Bits of a sketch, in words of 64.
SKETCH = [f"bits{i}" for i in range(4)]


def _needed_share(algorithm: str, threshold: float) -> float:
    """The least share of a text's weight that common 2-grams have in a pair at the threshold."""
    return threshold / (2.0 - threshold) if algorithm == "qgram" else threshold * threshold


def _bit(gram, word: int):
    """The bit of a 2-gram if it lies in this word of a sketch, else 0."""
    place = F.pmod(F.hash(gram), F.lit(64 * len(SKETCH)))
    return F.when(F.floor(place / 64) == word, F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)))).otherwise(F.lit(0).cast("long"))


def _within_reach(algorithm: str, threshold: float, left: str = "l_", right: str = "r_"):
    """Whether two texts can reach the threshold by their sizes and sketches."""
    def shared(own: str, other: str):
        lacking = [F.bit_count(F.col(own + w).bitwiseAND(F.bitwise_not(F.col(other + w)))) for w in SKETCH]
        return F.greatest(F.col(own + "size") - sum(lacking[1:], lacking[0]), F.lit(0))

    mine, theirs, sizes = shared(left, right), shared(right, left), [F.col(left + "size"), F.col(right + "size")]
    if algorithm == "qgram":
        return F.least(mine, theirs) >= F.lit(threshold / 2) * (sizes[0] + sizes[1]) - _SLACK
    return F.sqrt(mine * theirs) >= F.lit(threshold) * F.sqrt(sizes[0] * sizes[1]) - _SLACK


def _split(text):
    """The 2-grams of a text of two characters or more."""
    return F.transform(F.sequence(F.lit(1), F.length(text) - 1), lambda i: F.substring(text, i, F.lit(2)))


def _grams(df: DataFrame, field: str, algorithm: str) -> DataFrame:
    """(id, gram, weight): how often the text has each 2-gram, squared for the cosine."""
    text = F.col(field)
    counts = df.where(F.length(text) >= 2).select("id", F.explode(_split(text)).alias("gram")).groupBy("id", "gram").agg(F.count(F.lit(1)).alias("weight"))
    return counts if algorithm == "qgram" else counts.withColumn("weight", F.col("weight") * F.col("weight"))


def _rarest(grams: DataFrame, rarity: DataFrame, share: float) -> DataFrame:
    """The 2-grams of each text from which on the text still has the needed share: (id, gram, weight), with
    the text's sketch, its whole weight ``size`` and the weight ``rest`` of its other 2-grams."""
    text = Window.partitionBy("id")
    earlier = F.sum("weight").over(text.orderBy("texts", "gram").rowsBetween(Window.unboundedPreceding, -1))
    own = grams.join(rarity, "gram").withColumns({"size": F.sum("weight").over(text), "before": F.coalesce(earlier, F.lit(0)),
                                                  **{w: F.bit_or(_bit(F.col("gram"), i)).over(text) for i, w in enumerate(SKETCH)}})
    kept = own.where(F.col("size") - F.col("before") >= F.lit(share) * F.col("size") - _SLACK)
    return kept.withColumn("rest", F.col("size") - F.sum("weight").over(text)).select("id", "gram", "weight", "size", "rest", *SKETCH)


def gram_candidates(left: DataFrame, right: DataFrame, left_field: str, right_field: str, algorithm: str, threshold: float, **kw) -> DataFrame:
    """(id_l, id_r) of every pair that can reach ``threshold``, once.

    What a pair has in common beyond the indexed 2-grams lies in the rest of one of
    the texts.  Pairs that could not reach the threshold even with that are dropped.
    """
    share = _needed_share(algorithm, threshold)
    sides = [_grams(left, left_field, algorithm), _grams(right, right_field, algorithm)]
    rarity = sides[0].select("gram").unionAll(sides[1].select("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("texts"))
    carry = ["weight", "size", "rest", *SKETCH]
    met = equi_pairs(*[_rarest(grams, rarity, share) for grams in sides], [F.col("gram")], [F.col("gram")], carry, carry, **kw)
    met = met.where(_within_reach(algorithm, threshold))
    if algorithm == "qgram":
        common, most = F.least("l_weight", "r_weight"), F.greatest("l_rest", "r_rest")
        needed = F.lit(threshold / 2) * (F.col("l_size") + F.col("r_size"))
    else:
        common, most = F.sqrt(F.col("l_weight") * F.col("r_weight")), F.sqrt(F.greatest(F.col("l_rest") * F.col("r_size"), F.col("r_rest") * F.col("l_size")))
        needed = F.lit(threshold) * F.sqrt(F.col("l_size") * F.col("r_size"))
    lacking = met.select("id_l", "id_r", common.alias("common"), (needed - most).alias("lacking"))
    pairs = lacking.groupBy("id_l", "id_r").agg(F.sum("common").alias("common"), F.max("lacking").alias("lacking"))
    return pairs.where(F.col("common") >= F.col("lacking") - _SLACK).select("id_l", "id_r")


def similar_pairs(left: DataFrame, right: DataFrame, rule, required=(), **kw) -> DataFrame:
    """(id_l, id_r) of every pair of records that can agree on the 2-gram ``rule`` and on the ``required`` ones.

    Each text is looked up once, however many records have it.  The records of two
    similar texts then meet with sketches of the fields that the required 2-gram overlaps compare.
    """
    required = [r for r in required if r.algorithm == "qgram"]

    def word(grams, number: int):
        return F.aggregate(grams, F.lit(0).cast("long"), lambda bits, gram: bits.bitwiseOR(_bit(gram, number)))

    def side(df: DataFrame, field: str, fields: list[str]) -> DataFrame:
        df = df.where(F.length(field) >= 2)
        for i, f in enumerate(fields):
            df = df.where(F.length(f) >= 2).withColumn(f"_{i}_grams", _split(F.col(f)))
            df = df.withColumns({f"_{i}_size": F.length(f) - 1, **{f"_{i}_{w}": word(F.col(f"_{i}_grams"), k) for k, w in enumerate(SKETCH)}})
        return df.select("id", F.unhex(F.md5(field)).alias("_text"), F.col(field).alias("_value"), *sketches)

    sketches = [f"_{i}_{c}" for i in range(len(required)) for c in ("size", *SKETCH)]
    lefts, rights = side(left, rule.field, [r.field for r in required]), side(right, rule.other, [r.other for r in required])
    texts = [df.select(F.col("_text").alias("id"), "_value").dropDuplicates(["id"]) for df in (lefts, rights)]
    similar = checkpoint(gram_candidates(*texts, "_value", "_value", rule.algorithm, float(rule.threshold), **kw))
    lefts = lefts.join(similar.select(F.col("id_l").alias("_text"), F.col("id_r").alias("_other")), "_text")
    pairs = equi_pairs(lefts, rights, [F.col("_other")], [F.col("_text")], sketches, sketches, **kw)
    for i, r in enumerate(required):
        pairs = pairs.where(_within_reach(r.algorithm, float(r.threshold), f"l__{i}_", f"r__{i}_"))
    return pairs.select("id_l", "id_r")
