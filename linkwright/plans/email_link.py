"""E-shop users linked to CRM customers within equal e-mail blocks.

Left: ``shop_users`` (exact repeated rows count once); right:
``crm_customers``.  Candidates share the same non-NULL e-mail text as stored.
Four rules: e-mail exact, name Jaro-Winkler >= 0.80, phone Levenshtein >=
0.85, address Levenshtein >= 0.70.  The same pair set feeds the feature,
classifier, label and statistics views below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.operators import stats
from linkwright.operators.blocking import block_pairs
from linkwright.plans import jobs
from linkwright.session import checkpoint, new_work_dir, shuffle_partitions
from linkwright.sinks import best_first, write_result, write_table
from linkwright.sources.tables import load_source, require_columns
from linkwright.functions import similarity as sim
from linkwright.spec import ClassifierSpec, IndexSpec, RuleSpec, SourceSpec

SHOP_COLUMNS = {"id": "user_id", "name": "display_name", "email": "email", "phone": "mobile_phone",
                "address": "shipping_address"}
CRM_COLUMNS = {"id": "customer_id", "name": "full_name", "email": "email_address", "phone": "phone_number",
               "address": "billing_address"}

INDEX = IndexSpec("block", ("email",))

RULES = (
    RuleSpec("email", "exact"),
    RuleSpec("name", "string", "jarowinkler", 0.80),
    RuleSpec("phone", "string", "levenshtein", 0.85),
    RuleSpec("address", "string", "levenshtein", 0.70),
)

# Same rules without thresholds: every string feature is the raw similarity.
RAW_RULES = (
    RuleSpec("email", "exact"),
    RuleSpec("name", "string", "jarowinkler", None),
    RuleSpec("phone", "string", "levenshtein", None),
    RuleSpec("address", "string", "levenshtein", None),
)

MATCH_CUT = ClassifierSpec("sum_at_least", 3.0)
FEATURES = [r.name for r in RULES]


def shop_source(data_dir: str, **kw) -> SourceSpec:
    return SourceSpec("ecommerce", dict(SHOP_COLUMNS), path=f"{data_dir}/shop_users.parquet", **kw)


def crm_source(data_dir: str, **kw) -> SourceSpec:
    return SourceSpec("crm", dict(CRM_COLUMNS), path=f"{data_dir}/crm_customers.parquet", **kw)


def sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_source(spark, shop_source(data_dir)), load_source(spark, crm_source(data_dir))


def _ids(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id_l", "shop_id").withColumnRenamed("id_r", "crm_id")


def _scored(spark: SparkSession, data_dir: str, rules=RULES, prune_to=None) -> DataFrame:
    shop, crm = sources(spark, data_dir)
    return jobs.scored_pairs(shop, crm, INDEX, rules, prune_to=prune_to)


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept pairs (total >= 3.0) with features and labels."""
    shop, crm = sources(spark, data_dir)
    return jobs.match(shop, crm, INDEX, RULES, MATCH_CUT)


# --- candidate pairs and single comparators --------------------------------

def block_link_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate pairs: equal non-NULL e-mail text, each distinct pair once."""
    shop, crm = sources(spark, data_dir)
    return _ids(block_pairs(shop, crm, ["email"], []).select("id_l", "id_r"))


def _one_feature(spark: SparkSession, data_dir: str, field: str, builder, out: str) -> DataFrame:
    shop, crm = sources(spark, data_dir)
    pairs = block_pairs(shop, crm, ["email"], [field])
    return _ids(pairs.select("id_l", "id_r", builder(F.col(f"l_{field}"), F.col(f"r_{field}")).alias(out)))


def compare_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone equality as stored (different formats of one number differ)."""
    return _one_feature(spark, data_dir, "phone", sim.exact, "feature")


def compare_jaro(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_feature(spark, data_dir, "name", sim.jaro_similarity, "similarity")


def compare_jarowinkler(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_feature(spark, data_dir, "name", sim.jaro_winkler_similarity, "similarity")


def compare_levenshtein(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_feature(spark, data_dir, "address", sim.levenshtein, "similarity")


def compare_qgram(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_feature(spark, data_dir, "name", sim.qgram, "similarity")


def compare_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_feature(spark, data_dir, "name", sim.cosine, "similarity")


def compare_damerau_levenshtein(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_feature(spark, data_dir, "address", sim.damerau_levenshtein, "similarity")


# --- feature matrices and classifiers ----------------------------------------

def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate pair with the four 0/1 features (no classification)."""
    return _ids(_scored(spark, data_dir).drop("total_score"))


def raw_similarity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate pair with raw (unthresholded) string similarities."""
    return _ids(_scored(spark, data_dir, RAW_RULES).drop("total_score"))


def threshold_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw similarities summed; keep total >= 0.7 * 4."""
    cut = ClassifierSpec("threshold", 0.7)
    kept = jobs.apply_classifier(_scored(spark, data_dir, RAW_RULES, prune_to=cut), RAW_RULES, cut)
    labelled = jobs.add_labels(kept, RAW_RULES, dedup=False)
    return _ids(labelled).select("shop_id", "crm_id", "total_score", "max_possible_score", "score_ratio")


def sum_greater_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw similarities summed; keep total strictly above 3."""
    cut = ClassifierSpec("sum_greater", 3.0)
    kept = jobs.apply_classifier(_scored(spark, data_dir, RAW_RULES, prune_to=cut), RAW_RULES, cut)
    return _ids(kept).select("shop_id", "crm_id", "total_score")


def kmeans_raw_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw similarities split by two-centre k-means; the pairs of the higher centre match."""
    kept = jobs.apply_classifier(_scored(spark, data_dir, RAW_RULES), RAW_RULES, ClassifierSpec("kmeans"))
    return _ids(kept).select("shop_id", "crm_id", "total_score")


def match_quality_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality band of every candidate pair from its raw-similarity ratio."""
    labelled = jobs.add_labels(_scored(spark, data_dir, RAW_RULES), RAW_RULES, dedup=False)
    return _ids(labelled).select("shop_id", "crm_id", "score_ratio", "match_quality")


def ranked_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept pairs (raw total >= 2.8) numbered best first, ties by both ids."""
    cut = ClassifierSpec("threshold", 0.7)
    kept = jobs.apply_classifier(_scored(spark, data_dir, RAW_RULES, prune_to=cut), RAW_RULES, cut)
    kept = _ids(kept).select("shop_id", "crm_id", "total_score")
    return ranked_ids(kept, ["shop_id", "crm_id"])


def ranked_ids(df: DataFrame, ids: list[str]) -> DataFrame:
    """Rank 1, 2, 3 ... by total_score desc, then ids asc, without a one-task window.

    Rows are range-partitioned on the sort order, numbered within their
    partition, and shifted by the row counts of the partitions before them; they
    stay in that order.
    """
    order = [F.col("total_score").desc()] + [F.col(c).asc() for c in ids]
    spark = df.sparkSession
    n = shuffle_partitions(spark)
    ordered = checkpoint(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                         .withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), 33)
    counts = sorted((int(r["_p"]), int(r["count"])) for r in ordered.groupBy(part.alias("_p")).count().collect())
    offsets, run = [], 0
    for p, c in counts:
        offsets.append((p, run))
        run += c
    cols = ["rank"] + ids + [c for c in df.columns if c not in ids]
    if not offsets:
        return ordered.select(F.lit(0).cast("long").alias("rank"), *df.columns).select(*cols)
    off = spark.createDataFrame(offsets, "_p long, _off long")
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    out = ordered.withColumn("_p", part).join(F.broadcast(off), "_p").withColumn("rank", local + F.col("_off") + 1)
    return out.select(*cols)


# --- statistics ---------------------------------------------------------------

def feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate count and the mean of each 0/1 feature over all candidates."""
    return stats.feature_means(_scored(spark, data_dir), FEATURES)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.score_spread(_matches(spark, data_dir))


def quality_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.label_distribution(_matches(spark, data_dir), "match_quality")


def confidence_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.label_distribution(_matches(spark, data_dir), "confidence")


def candidate_reduction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates against possible pairs for the e-mail link and the CRM
    name dedup, from per-key counts (no pair enumeration)."""
    shop, crm = sources(spark, data_dir)
    crm_all = load_source(spark, SourceSpec("crm", {"id": "customer_id", "name": "full_name"},
                                            path=f"{data_dir}/crm_customers.parquet"))
    n_shop, n_crm = shop.count(), crm.count()
    link_c = stats.candidate_count(shop, crm, INDEX).first()["candidates"]
    n_dedup = crm_all.count()
    dedup_c = stats.candidate_count(crm_all, None, IndexSpec("block", ("name",))).first()["candidates"]
    rows = [("link", n_shop, n_crm, link_c, n_shop * n_crm), ("dedup", n_dedup, n_dedup, dedup_c,
                                                              n_dedup * (n_dedup - 1) // 2)]
    df = spark.createDataFrame(rows, "pairing string, left_records bigint, right_records bigint, "
                                     "candidates bigint, possible_pairs bigint")
    return df.withColumn("reduction_pct", stats.reduction_pct(F.col("candidates"), F.col("possible_pairs")))


# --- the job itself ------------------------------------------------------------

RESULT_COLUMNS = ["shop_id", "crm_id", "total_score", "score_ratio"] + [f"feature_{f}" for f in FEATURES] + [
    "match_quality", "confidence"]


def email_link_rows(matches: DataFrame) -> DataFrame:
    out = _ids(matches)
    return out.select("shop_id", "crm_id", "total_score", "score_ratio",
                      *[F.col(f).alias(f"feature_{f}") for f in FEATURES], "match_quality", "confidence")


def run_email_link(spark: SparkSession, data_dir: str, results_dir: str, classifier: ClassifierSpec = MATCH_CUT) -> dict:
    """Run the link, write table ``ecommerce_crm`` and CSV ``linkage_ecommerce_crm``
    (replacing earlier ones), and a one-row ``run_stats`` table."""
    require_columns(spark, [shop_source(data_dir), crm_source(data_dir)])
    shop, crm = sources(spark, data_dir)
    result = email_link_rows(jobs.match(shop, crm, INDEX, RULES, classifier))
    status = write_result(result, results_dir, "ecommerce_crm", table_prefix="", keep_empty=True, order=best_first)
    n_shop, n_crm = shop.count(), crm.count()
    cands = stats.candidate_count(shop, crm, INDEX).first()["candidates"]
    run = spark.createDataFrame([("ecommerce_crm", n_shop, n_crm, cands, status["rows"])],
                                "comparison string, left_records bigint, right_records bigint, "
                                "candidates bigint, matches bigint")
    run = run.withColumn("reduction_pct", stats.reduction_pct(
        F.col("candidates"), F.col("left_records") * F.col("right_records")))
    write_table(run, f"{results_dir}/run_stats")
    return status


def shop_crm_email_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """The e-mail link written to a fresh results folder; returns the table."""
    results_dir = new_work_dir(spark, "ecommerce_crm")
    status = run_email_link(spark, data_dir, results_dir)
    return spark.read.parquet(status["table_path"])


def ecm_link_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same job with expectation-maximisation deciding instead of a score cut."""
    status = run_email_link(spark, data_dir, new_work_dir(spark, "ecommerce_crm_ecm"), ClassifierSpec("ecm"))
    return spark.read.parquet(status["table_path"])


# --- SQL statements of the exact results (over tables registered by name) ------------

BLOCK_LINK_PAIRS_SQL = """
SELECT DISTINCT s.user_id AS shop_id, c.customer_id AS crm_id
FROM shop_users s JOIN crm_customers c ON s.email = c.email_address
"""

PHONE_EQUALITY_SQL = """
SELECT DISTINCT s.user_id AS shop_id, c.customer_id AS crm_id,
       CAST(CASE WHEN s.mobile_phone = c.phone_number THEN 1.0 ELSE 0.0 END AS DOUBLE) AS feature
FROM shop_users s JOIN crm_customers c ON s.email = c.email_address
"""

CANDIDATE_REDUCTION_SQL = """
WITH shop AS (SELECT DISTINCT * FROM shop_users),
link AS (SELECT (SELECT count(*) FROM shop) AS n, (SELECT count(*) FROM crm_customers) AS m,
                (SELECT count(*) FROM (SELECT DISTINCT s.user_id, c.customer_id
                 FROM shop s JOIN crm_customers c ON s.email = c.email_address)) AS cands),
dd AS (SELECT (SELECT count(*) FROM crm_customers) AS n,
              (SELECT count(*) FROM crm_customers a JOIN crm_customers b
               ON a.full_name = b.full_name AND a.customer_id > b.customer_id) AS cands)
SELECT 'link' AS pairing, n AS left_records, m AS right_records, cands AS candidates, n * m AS possible_pairs,
       CASE WHEN n * m > 0 THEN 100.0 * (1 - cands / (n * m)) END AS reduction_pct FROM link
UNION ALL
SELECT 'dedup', n, n, cands, n * (n - 1) // 2,
       CASE WHEN n * (n - 1) // 2 > 0 THEN 100.0 * (1 - cands / (n * (n - 1) // 2)) END FROM dd
"""


# --- incremental runs -------------------------------------------------------------

INCREMENT_COLUMNS = ["shop_id", "crm_id", "total_score"]


def link_arrivals(spark: SparkSession, arrivals: DataFrame, data_dir: str) -> DataFrame:
    """Kept pairs of newly arrived (mapped) shop users against the whole CRM."""
    from linkwright.streaming.incremental import match_increment
    crm = load_source(spark, crm_source(data_dir))
    return _ids(match_increment(arrivals, crm, INDEX, RULES, MATCH_CUT)).select(*INCREMENT_COLUMNS)


def add_arrivals(spark: SparkSession, existing_path: str, arrivals: DataFrame, data_dir: str, out_path: str) -> int:
    """Merge the matches of ``arrivals`` into the result table at
    ``existing_path``, writing the merged table to ``out_path``."""
    from linkwright.streaming.incremental import apply_increment
    existing = spark.read.parquet(existing_path).select(*INCREMENT_COLUMNS)
    return apply_increment(existing, link_arrivals(spark, arrivals, data_dir), ["shop_id", "crm_id"], out_path)


def mapped_shop_rows(df: DataFrame) -> DataFrame:
    """Raw shop rows -> the link's logical columns, repeats once."""
    return df.select(*[F.col(p).alias(lg) for lg, p in SHOP_COLUMNS.items()]).dropDuplicates()
