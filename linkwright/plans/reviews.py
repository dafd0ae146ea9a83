"""Clerical review labels and the supervised (linear SVM) classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.operators import classify as clf
from linkwright.operators.compare import score
from linkwright.plans import email_link


def latest_labels(reviews: DataFrame) -> DataFrame:
    """One current label per (customer_id, user_id).

    Undecided reviews (NULL) are ignored.  The latest decision wins; when two
    differing decisions share the latest time, the label is false.
    """
    decided = reviews.where(F.col("is_match").isNotNull())
    latest = F.max(F.struct(F.col("reviewed_at"), (~F.col("is_match")).alias("_no")))
    return decided.groupBy("customer_id", "user_id").agg(
        (~latest["_no"]).alias("is_match"),
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        (F.min(F.col("is_match").cast("int")) != F.max(F.col("is_match").cast("int"))).alias("conflicting"),
    )


def review_labels_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_labels(spark.read.parquet(f"{data_dir}/match_reviews.parquet"))


def training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed pairs with their label and the four e-mail-link features,
    whatever their e-mails (the pair need not be a candidate)."""
    labels = review_labels_latest(spark, data_dir).select(
        F.col("user_id").alias("id_l"), F.col("customer_id").alias("id_r"), "is_match")
    shop, crm = email_link.sources(spark, data_dir)
    fields = ["name", "email", "phone", "address"]
    L = shop.select(F.col("id").alias("id_l"), *[F.col(c).alias(f"l_{c}") for c in fields])
    R = crm.select(F.col("id").alias("id_r"), *[F.col(c).alias(f"r_{c}") for c in fields])
    pairs = labels.join(L, "id_l").join(R, "id_r")
    return score(pairs, email_link.RULES)


def svm_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear SVM on the reviewed pairs, then label every e-mail-blocked
    candidate pair.  Fails with a clear error when there is no labelled pair."""
    training = training_pairs(spark, data_dir)
    model = clf.fit_svm(training, email_link.FEATURES, binary=True)
    scored = email_link._scored(spark, data_dir)
    out = clf.apply_svm(scored, model)
    return out.select(F.col("id_l").alias("shop_id"), F.col("id_r").alias("crm_id"), "is_match", "total_score")


# --- choosing a score threshold ------------------------------------------------------

THRESHOLDS = (0.25, 0.5, 0.75, 1.0)


def threshold_review(scored: DataFrame, labels: DataFrame, n_rules: int, thresholds=THRESHOLDS) -> DataFrame:
    """Matches, precision and recall at each share of the highest possible score.

    ``scored`` has every candidate (id_l, id_r, total_score), ``labels`` reviewed
    pairs (id_l, id_r, is_match), candidates or not.  Both are counted once, by
    score and label; all thresholds read those few counts.
    """
    spark = scored.sparkSession
    counts = (scored.select("id_l", "id_r", "total_score").join(labels, ["id_l", "id_r"], "full")
              .groupBy("total_score", "is_match").agg(F.count(F.lit(1)).alias("n")))
    cuts = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    kept = F.coalesce(F.col("total_score") >= F.col("threshold") * n_rules, F.lit(False))
    count = lambda chosen: F.coalesce(F.sum(F.when(chosen, F.col("n"))), F.lit(0)).cast("bigint")
    true, false = F.col("is_match") == F.lit(True), F.col("is_match") == F.lit(False)
    rows = counts.select("*", cuts).groupBy("threshold").agg(
        count(kept).alias("matches"), count(kept & true).alias("true_matches"), count(kept & false).alias("false_matches"),
        count(~kept & true).alias("missed_matches"))
    wanted = spark.createDataFrame([(float(t),) for t in thresholds], "threshold double")
    rows = wanted.join(rows, "threshold", "left").fillna(0)
    share = lambda other: F.when(F.col("true_matches") + F.col(other) > 0, F.col("true_matches") / (F.col("true_matches") + F.col(other)))
    return rows.withColumns({"precision": share("false_matches"), "recall": share("missed_matches")})


def link_threshold_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """The e-mail link's candidates against the current clerical labels."""
    labels = review_labels_latest(spark, data_dir).select(F.col("user_id").alias("id_l"), F.col("customer_id").alias("id_r"), "is_match")
    return threshold_review(email_link._scored(spark, data_dir), labels, len(email_link.RULES))


# --- confirmed pairs that the link misses ------------------------------------------------

def missed_match_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why pairs that reviewers confirmed are not among the e-mail link's matches.

    The first reason that applies: a record is missing, an e-mail is missing, the
    e-mails differ, or the score is below the cut.  The features are computed for
    every pair of existing records.
    """
    confirmed = review_labels_latest(spark, data_dir).where("is_match").select(F.col("user_id").alias("id_l"), F.col("customer_id").alias("id_r"))
    shop, crm = email_link.sources(spark, data_dir)
    fields = ["name", "email", "phone", "address"]
    side = lambda df, p: df.select(F.col("id").alias(f"id_{p}"), F.lit(True).alias(f"found_{p}"), *[F.col(c).alias(f"{p}_{c}") for c in fields])
    pairs = confirmed.join(side(shop, "l"), "id_l", "left").join(side(crm, "r"), "id_r", "left")
    both = F.col("found_l") & F.col("found_r")
    scored = score(pairs.withColumn("found", F.coalesce(both, F.lit(False))), email_link.RULES, keep_inputs=True)
    reason = (F.when(~F.col("found"), "record_missing").when(F.col("l_email").isNull() | F.col("r_email").isNull(), "email_missing")
              .when(F.col("l_email") != F.col("r_email"), "email_differs").when(F.col("total_score") < email_link.MATCH_CUT.threshold, "below_cut"))
    known = lambda name: F.when(F.col("found"), F.col(name))
    return scored.withColumn("reason", reason).where("reason is not null").select(
        F.col("id_r").alias("customer_id"), F.col("id_l").alias("user_id"), "reason",
        *[known(f).alias(f"feature_{f}") for f in email_link.FEATURES], known("total_score").alias("total_score"))


# --- SQL statement of the exact result (over tables registered by name) ------------

LATEST_REVIEW_LABELS_SQL = """
WITH d AS (SELECT * FROM match_reviews WHERE is_match IS NOT NULL),
m AS (SELECT customer_id, user_id, max(reviewed_at) AS mt, count(*) AS reviews,
             bool_or(is_match) AND NOT bool_and(is_match) AS conflicting
      FROM d GROUP BY customer_id, user_id)
SELECT m.customer_id, m.user_id, bool_and(d.is_match) AS is_match, m.reviews, m.conflicting
FROM m JOIN d ON d.customer_id = m.customer_id AND d.user_id = m.user_id AND d.reviewed_at = m.mt
GROUP BY m.customer_id, m.user_id, m.reviews, m.conflicting
"""
