"""Person registry matching: the two patient files, linked and deduplicated.

Both files have the same columns.  Records are identified by ``rec_id`` and
compared on six fields: given name, date of birth, suburb and state must be
equal; surname Jaro-Winkler >= 0.85; first address line Levenshtein >= 0.85.
Candidates share the given name (block), the surname and postcode, or a
surname near in sorted order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.functions import similarity as sim
from linkwright.operators import classify as clf
from linkwright.operators.blockcompare import ComparedBlocks
from linkwright.operators.blocking import block_pairs
from linkwright.operators.clusters import clusters_with_singletons
from linkwright.plans import jobs
from linkwright.session import checkpoint
from linkwright.sources.tables import load_source
from linkwright.spec import ClassifierSpec, IndexSpec, RuleSpec, SourceSpec

FIELDS = ["given_name", "surname", "date_of_birth", "suburb", "state", "address_1", "postcode"]

# Rule order fixes the feature order of the unsupervised classifiers.
RULES = (
    RuleSpec("given_name", "exact", label="given_name"),
    RuleSpec("date_of_birth", "exact", label="date_of_birth"),
    RuleSpec("suburb", "exact", label="suburb"),
    RuleSpec("state", "exact", label="state"),
    RuleSpec("surname", "string", "jarowinkler", 0.85, label="surname"),
    RuleSpec("address_1", "string", "levenshtein", 0.85, label="address_1"),
)
OUTPUT_FEATURES = ["given_name", "surname", "date_of_birth", "suburb", "state", "address_1"]

BLOCK_GIVEN_NAME = IndexSpec("block", ("given_name",))
MORE_THAN_THREE = ClassifierSpec("sum_greater", 3.0)


def patient_source(data_dir: str, table: str = "patients", name: str | None = None) -> SourceSpec:
    cols = {"id": "rec_id", **{f: f for f in FIELDS}}
    return SourceSpec(name or table, cols, path=f"{data_dir}/{table}.parquet", distinct_rows=False)


def _both(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (load_source(spark, patient_source(data_dir, "patients")),
            load_source(spark, patient_source(data_dir, "patient_registry")))


def _link_ids(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id_l", "rec_id_a").withColumnRenamed("id_r", "rec_id_b")


def _dedup_ids(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id_l", "rec_id_1").withColumnRenamed("id_r", "rec_id_2")


def patient_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the two files, block on given name, keep total > 3."""
    a, b = _both(spark, data_dir)
    kept = jobs.apply_classifier(jobs.scored_pairs(a, b, BLOCK_GIVEN_NAME, RULES, prune_to=MORE_THAN_THREE),
                                 RULES, MORE_THAN_THREE)
    return _link_ids(kept).select("rec_id_a", "rec_id_b", *OUTPUT_FEATURES, "total_score")


def patient_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the first file, block on given name, keep total > 3."""
    a, _ = _both(spark, data_dir)
    kept = jobs.apply_classifier(jobs.scored_pairs(a, None, BLOCK_GIVEN_NAME, RULES, prune_to=MORE_THAN_THREE),
                                 RULES, MORE_THAN_THREE)
    return _dedup_ids(kept).select("rec_id_1", "rec_id_2", *OUTPUT_FEATURES, "total_score")


def sum_at_least_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links whose count of agreeing fields is at least four."""
    a, b = _both(spark, data_dir)
    cut = ClassifierSpec("sum_at_least", 4.0)
    kept = jobs.apply_classifier(jobs.scored_pairs(a, b, BLOCK_GIVEN_NAME, RULES, prune_to=cut), RULES, cut)
    return _link_ids(kept).select("rec_id_a", "rec_id_b", "total_score")


def patient_link_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted neighbourhood on surname (window 3) instead of given-name blocks."""
    a, b = _both(spark, data_dir)
    index = IndexSpec("sortedneighbourhood", ("surname",), window=3)
    kept = jobs.apply_classifier(jobs.scored_pairs(a, b, index, RULES, prune_to=MORE_THAN_THREE),
                                 RULES, MORE_THAN_THREE)
    return _link_ids(kept).select("rec_id_a", "rec_id_b", "total_score")


TOP_N = 5


def top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best links (total > 3) with both names and birth dates.

    A top-k: each task keeps its best five, then the five best of those.  Links that
    agree on every field come first and are quick to find; the others are looked for
    only if those are too few.
    """
    a, b = _both(spark, data_dir)
    for cut in (ClassifierSpec("sum_at_least", float(len(RULES))), MORE_THAN_THREE):
        kept = jobs.apply_classifier(jobs.scored_pairs(a, b, BLOCK_GIVEN_NAME, RULES, prune_to=cut), RULES, cut)
        best = (_link_ids(kept).select("rec_id_a", "rec_id_b", "total_score")
                .orderBy(F.col("total_score").desc(), "rec_id_a", "rec_id_b").limit(TOP_N))
        rows = best.collect()
        if len(rows) == TOP_N:
            break
    ranked_rows = [(i + 1, r["rec_id_a"], r["rec_id_b"], r["total_score"]) for i, r in enumerate(rows)]
    top = spark.createDataFrame(ranked_rows, "rank int, rec_id_a string, rec_id_b string, total_score double")
    show = ["given_name", "surname", "date_of_birth"]
    A = a.select(F.col("id").alias("rec_id_a"), *[F.col(c).alias(f"a_{c}") for c in show])
    B = b.select(F.col("id").alias("rec_id_b"), *[F.col(c).alias(f"b_{c}") for c in show])
    return (top.join(A, "rec_id_a").join(B, "rec_id_b")
            .select("rank", "rec_id_a", "rec_id_b", "total_score", *[f"a_{c}" for c in show],
                    *[f"b_{c}" for c in show]).orderBy("rank"))


def multi_key_block_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs in the first file equal on both surname and postcode."""
    a, _ = _both(spark, data_dir)
    return _dedup_ids(block_pairs(a, None, ["surname", "postcode"], []).select("id_l", "id_r"))


def compare_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth dates at most 365 days apart, on surname + postcode candidates."""
    a, _ = _both(spark, data_dir)
    pairs = block_pairs(a, None, ["surname", "postcode"], ["date_of_birth"])
    return _dedup_ids(pairs.select("id_l", "id_r", sim.date_within(
        F.col("l_date_of_birth"), F.col("r_date_of_birth"), 365).alias("feature")))


# --- unsupervised classifiers ----------------------------------------------

FEATURE_NAMES = [r.name for r in RULES]


def _link_blocks(spark: SparkSession, data_dir: str) -> tuple[ComparedBlocks, DataFrame]:
    """All candidate links, and how many there are of each feature vector."""
    blocks = ComparedBlocks(*_both(spark, data_dir), list(BLOCK_GIVEN_NAME.key), RULES)
    return blocks, checkpoint(blocks.counts())


def _links_like(blocks: ComparedBlocks, vectors: DataFrame) -> DataFrame:
    """The candidate links with one of ``vectors`` (at most 2^6), and maybe others."""
    wanted = {tuple(int(v) for v in r) for r in vectors.select(*FEATURE_NAMES).collect()}
    least = min((sum(v) for v in wanted), default=len(RULES))
    return blocks.pairs(wanted.__contains__, min_total=float(least))


def ecm_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches by expectation-maximisation: posterior >= 0.5."""
    blocks, vectors = _link_blocks(spark, data_dir)
    model = clf.fit_ecm(vectors, FEATURE_NAMES, pairs="_n")
    links = _links_like(blocks, clf.apply_ecm(vectors, model).where("is_match"))
    out = clf.apply_ecm(links, model).where("is_match")
    return _link_ids(out).select("rec_id_a", "rec_id_b", "posterior", "total_score")


def ecm_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted m and u per feature, the prior, and the rounds run."""
    model = clf.fit_ecm(_link_blocks(spark, data_dir)[1], FEATURE_NAMES, pairs="_n")
    return clf.ecm_parameters(model, spark)


def kmeans_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches by two-centre k-means over the six 0/1 features."""
    blocks, vectors = _link_blocks(spark, data_dir)
    model = clf.fit_kmeans(vectors, FEATURE_NAMES, binary=True, pairs="_n")
    links = _links_like(blocks, clf.apply_kmeans(vectors, model).where("is_match"))
    out = clf.apply_kmeans(links, model).where("is_match")
    return _link_ids(out).select("rec_id_a", "rec_id_b", "total_score")


# --- clusters -------------------------------------------------------------------

def patient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons: connected components of the dedup matches; every record listed."""
    a, _ = _both(spark, data_dir)
    kept = jobs.apply_classifier(jobs.scored_pairs(a, None, BLOCK_GIVEN_NAME, RULES, prune_to=MORE_THAN_THREE),
                                 RULES, MORE_THAN_THREE)
    edges = kept.select(F.col("id_l").alias("src"), F.col("id_r").alias("dst"))
    out = clusters_with_singletons(a.select(F.col("id").alias("node")), edges)
    return out.select(F.col("node").alias("rec_id"), F.col("component").alias("cluster_id"),
                      F.col("size").alias("cluster_size"))


# --- SQL statements of the exact results (over tables registered by name) ------------

SURNAME_POSTCODE_PAIRS_SQL = """
SELECT a.rec_id AS rec_id_1, b.rec_id AS rec_id_2
FROM patients a JOIN patients b
  ON a.surname = b.surname AND a.postcode = b.postcode AND a.rec_id > b.rec_id
"""

BIRTH_DATE_WITHIN_YEAR_SQL = """
SELECT a.rec_id AS rec_id_1, b.rec_id AS rec_id_2,
       CAST(CASE WHEN abs(date_diff('day', a.date_of_birth, b.date_of_birth)) <= 365 THEN 1.0 ELSE 0.0 END
            AS DOUBLE) AS feature
FROM patients a JOIN patients b
  ON a.surname = b.surname AND a.postcode = b.postcode AND a.rec_id > b.rec_id
"""
