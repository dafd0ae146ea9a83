"""Five enterprise customer sources linked pairwise, and what is built on it.

Sources, in order: CRM customers, e-shop users, ERP suppliers, support
contacts (latest version per contact) and finance accounts.  The first nine
columns of each table are its id, name, e-mail, phone, address, city,
country, company and tax id.  Every pair of sources (a before b) is one
comparison: sorted neighbourhood on the tax id (window 3), eight rules, keep
pairs scoring at least 70%.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.operators.clusters import connected_components
from linkwright.plans import jobs
from linkwright.session import checkpoint, new_work_dir
from linkwright.sources.tables import check_columns, id_check, load_source, source_metadata as _metadata
from linkwright.spec import ClassifierSpec, IndexSpec, JobSpec, OutputSpec, RuleSpec, SourceSpec

LOGICAL = ["id", "name", "email", "phone", "address", "city", "country", "company", "tax_id"]

# Physical columns per source, in logical order.
PHYSICAL = {
    "crm_customers": ["customer_id", "full_name", "email_address", "phone_number", "billing_address", "city",
                      "country", "company_name", "tax_number"],
    "shop_users": ["user_id", "display_name", "email", "mobile_phone", "shipping_address", "shipping_city",
                   "shipping_country", "organization", "vat_number"],
    "erp_suppliers": ["vendor_id", "vendor_name", "contact_email", "contact_phone", "business_address",
                      "business_city", "business_country", "legal_name", "tax_identification"],
    "support_contacts": ["support_customer_id", "customer_name", "support_email", "support_phone",
                         "registered_address", "registered_city", "registered_country", "company_name",
                         "business_tax_id"],
    "finance_accounts": ["account_id", "account_holder", "billing_email", "billing_phone", "invoice_address",
                         "invoice_city", "invoice_country", "billing_company", "fiscal_number"],
}
SOURCE_ORDER = list(PHYSICAL)

RULES = (
    RuleSpec("tax_id", "exact"),
    RuleSpec("email", "exact"),
    RuleSpec("name", "string", "jarowinkler", 0.85),
    RuleSpec("phone", "string", "levenshtein", 0.80),
    RuleSpec("address", "string", "levenshtein", 0.75),
    RuleSpec("city", "string", "jaro", 0.90),
    RuleSpec("country", "exact"),
    RuleSpec("company", "string", "jarowinkler", 0.85),
)
INDEX = IndexSpec("sortedneighbourhood", ("tax_id",), window=3)
CLASSIFIER = ClassifierSpec("threshold", 0.7)
TABLE_PREFIX = "enterprise"


def source_spec(data_dir: str, table: str) -> SourceSpec:
    cols = dict(zip(LOGICAL, PHYSICAL[table]))
    return SourceSpec(
        table, cols, path=f"{data_dir}/{table}.parquet",
        distinct_rows=table == "shop_users",
        latest_by="updated_at" if table == "support_contacts" else None,
    )


def job(data_dir: str, results_dir: str | None = None) -> JobSpec:
    return JobSpec(sources=tuple(source_spec(data_dir, t) for t in SOURCE_ORDER), index=INDEX, rules=RULES,
                   classifier=CLASSIFIER, output=OutputSpec(results_dir=results_dir, table_prefix=TABLE_PREFIX))


def kept_rows(comp: jobs.Comparison, matches: DataFrame, left=None, right=None) -> DataFrame:
    """The written row of one kept pair."""
    return matches.select(F.lit(comp.name).alias("comparison"), F.col("id_l").alias("left_id"),
                          F.col("id_r").alias("right_id"), "total_score", "score_ratio", "match_quality",
                          "confidence")


def run(spark: SparkSession, data_dir: str, results_dir: str | None = None) -> jobs.JobRun:
    """Check columns, link all ten source pairs, write every non-empty
    comparison (table and CSV), record empty and failed ones, write run_stats."""
    results_dir = results_dir or new_work_dir(spark, "enterprise")
    return jobs.run_job(spark, job(data_dir, results_dir), results_dir, shape=kept_rows)


def _union(frames: list[DataFrame], schema: str, spark: SparkSession) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), frames)


KEPT_SCHEMA = ("comparison string, left_id bigint, right_id bigint, total_score double, score_ratio double, "
               "match_quality string, confidence string")


def enterprise_five_source_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """All kept pairs of the ten comparisons, read back from the written tables."""
    result = run(spark, data_dir)
    frames = [spark.read.parquet(s["table_path"]) for s in result.statuses if s["status"] == "OK"]
    return _union(frames, KEPT_SCHEMA, spark)


def _lazy_kept(spark: SparkSession, data_dir: str) -> tuple[list[jobs.Comparison], dict[str, DataFrame]]:
    spec = job(data_dir)
    sources = jobs.load_all(spark, spec, materialize=True)
    return jobs.link_all(spark, spec, sources), sources


def kept_pairs(spark: SparkSession, data_dir: str, comps: list[jobs.Comparison] | None = None) -> DataFrame:
    """Kept pairs of all comparisons, computed once (they feed several aggregates)."""
    comps = comps if comps is not None else _lazy_kept(spark, data_dir)[0]
    return checkpoint(_union([kept_rows(c, c.matches) for c in comps if c.matches is not None], KEPT_SCHEMA, spark))


def multi_result_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comparison: status, table and CSV names, rows written."""
    result = run(spark, data_dir)
    rows = [(s["comparison"], s["status"], s["table_name"], s["csv_name"], int(s["rows"])) for s in result.statuses]
    return spark.createDataFrame(rows, "comparison string, status string, table_name string, csv_name string, "
                                       "rows bigint")


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run report as a table (also written as ``run_stats``)."""
    result = run(spark, data_dir)
    return result.stats.select("comparison", "left_records", "right_records", "candidates", "reduction_pct",
                               "matches", "min_score", "avg_score", "max_score")


def comparison_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparisons run, comparisons with matches, all matches."""
    comps, _ = _lazy_kept(spark, data_dir)
    kept = kept_pairs(spark, data_dir, comps)
    per = kept.groupBy("comparison").agg(F.count(F.lit(1)).alias("n"))
    return per.agg(F.lit(len(comps)).cast("int").alias("comparisons"),
                   F.count(F.lit(1)).cast("int").alias("non_empty"),
                   F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_matches"))


def comparison_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and confidence counts per comparison, with shares."""
    kept = kept_pairs(spark, data_dir)
    parts = []
    for kind in ("match_quality", "confidence"):
        counts = kept.groupBy("comparison", F.col(kind).alias("label")).agg(
            F.count(F.lit(1)).cast("bigint").alias("matches"))
        parts.append(counts.withColumn("kind", F.lit(kind)))
    both = parts[0].unionByName(parts[1])
    totals = kept.groupBy("comparison").agg(F.count(F.lit(1)).alias("_total"))
    return both.join(totals, "comparison").select(
        "comparison", "kind", "label", "matches", (F.lit(100.0) * F.col("matches") / F.col("_total")).alias("percent"))


def cross_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comparison: records on each side with at least one kept pair."""
    comps, sources = _lazy_kept(spark, data_dir)
    counts = {name: df.count() for name, df in sources.items()}
    frames = []
    for c in comps:
        m = c.matches
        if m is None:
            continue
        agg = m.agg(F.countDistinct("id_l").alias("left_matched"), F.countDistinct("id_r").alias("right_matched"))
        nl, nr = counts[c.left], counts[c.right]
        frames.append(agg.select(
            F.lit(c.name).alias("comparison"), F.col("left_matched").cast("bigint"),
            F.col("right_matched").cast("bigint"),
            (F.col("left_matched") / F.lit(nl) if nl else F.lit(None).cast("double")).alias("left_share"),
            (F.col("right_matched") / F.lit(nr) if nr else F.lit(None).cast("double")).alias("right_share")))
    return _union(frames, "comparison string, left_matched bigint, right_matched bigint, left_share double, "
                          "right_share double", spark)


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per source as the job loads them, plus the total."""
    spec = job(data_dir)
    rows = [(s.name, load_source(spark, s).count()) for s in spec.sources]
    rows.append(("total", sum(n for _, n in rows)))
    return spark.createDataFrame(rows, "source string, records bigint")


def source_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metadata(spark, {t: f"{data_dir}/{t}.parquet" for t in SOURCE_ORDER})


# --- entities -------------------------------------------------------------------

def _node(source_col, id_col):
    return F.struct(source_col.alias("s"), id_col.alias("id"))


def entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities: connected components over all kept pairs of all comparisons.

    A record is (source, id); the entity id is 'source:id' of its first
    member by source order, then smallest id.
    """
    comps, _ = _lazy_kept(spark, data_dir)
    order = {n: i for i, n in enumerate(SOURCE_ORDER)}
    edges = _union([
        c.matches.select(_node(F.lit(order[c.left]), F.col("id_l")).alias("src"),
                         _node(F.lit(order[c.right]), F.col("id_r")).alias("dst"))
        for c in comps if c.matches is not None], "src struct<s:int,id:bigint>, dst struct<s:int,id:bigint>", spark)
    comp = connected_components(edges)
    names = F.element_at(F.array(*[F.lit(n) for n in SOURCE_ORDER]), F.col("node.s") + 1)
    root_names = F.element_at(F.array(*[F.lit(n) for n in SOURCE_ORDER]), F.col("component.s") + 1)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("entity_size"),
                                          F.countDistinct("node.s").cast("int").alias("sources_in_entity"))
    return comp.join(sizes, "component").select(
        names.alias("source"), F.col("node.id").alias("id"),
        F.concat(root_names, F.lit(":"), F.col("component.id").cast("string")).alias("entity_id"),
        "entity_size", "sources_in_entity")


def golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged master record per entity.

    For each logical field the value most records of the entity agree on
    (ties: the value from the earliest source, then the smallest id), with
    the record count and the sources involved.  Every step is an aggregate,
    so a very large entity is never gathered into one row or task.
    """
    clusters = entity_clusters(spark, data_dir)
    spec = job(data_dir)
    order = {n: i for i, n in enumerate(SOURCE_ORDER)}
    records = _union([
        load_source(spark, s).select(F.lit(s.name).alias("source"), F.lit(order[s.name]).alias("_rank"), *LOGICAL)
        for s in spec.sources], "source string, _rank int, " + ", ".join(
            f"{c} {'bigint' if c == 'id' else 'string'}" for c in LOGICAL), spark)
    members = clusters.join(records, ["source", "id"])
    fields = [c for c in LOGICAL if c != "id"]
    # One row per (member, field, value): every field is voted on in the same
    # two aggregations, then pivoted back to one column per field.
    cells = members.select("entity_id", "_rank", "id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])).alias("c")).select(
        "entity_id", "_rank", "id", "c.field", "c.value")
    votes = (cells.where(F.col("value").isNotNull() & (F.trim(F.col("value")) != ""))
             .groupBy("entity_id", "field", "value")
             .agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct("_rank", "id")).alias("_first")))
    best = votes.groupBy("entity_id", "field").agg(
        F.max_by("value", F.struct("_n", F.struct(-F.col("_first._rank"), -F.col("_first.id")))).alias("value"))
    wide = best.groupBy("entity_id").pivot("field", fields).agg(F.first("value"))
    base = members.groupBy("entity_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        # At most one entry per source (five).
        F.array_sort(F.collect_set("source")).alias("sources"))
    return base.join(wide, "entity_id", "left").select("entity_id", "records", "sources", *fields)


def golden_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master table: one record per entity, each field picked on its own, written and read back.

    The value that most members hold wins, then the longest, then the first in code
    point order.  White space around a value is dropped, and empty text is no value.
    """
    clusters = checkpoint(entity_clusters(spark, data_dir))
    fields, members = [c for c in LOGICAL if c != "id"], None
    for spec in job(data_dir).sources:
        rows = load_source(spark, spec).select(F.lit(spec.name).alias("source"), *LOGICAL)
        members = rows if members is None else members.unionByName(rows)
    value = lambda f: F.regexp_replace(F.col(f), r"(?U)^\s+|\s+$", "")
    cells = clusters.join(members, ["source", "id"]).select("entity_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), value(f).alias("value")) for f in fields])).alias("c")).select("entity_id", "c.*").where("value != ''")
    votes = cells.groupBy("entity_id", "field", "value").agg(F.count(F.lit(1)).alias("n"))
    rank = F.struct(-F.col("n"), -F.length("value"), F.col("value"))
    wide = votes.groupBy("entity_id").agg(*[F.min_by("value", F.when(F.col("field") == f, rank)).alias(f) for f in fields])
    path = f"{new_work_dir(spark, 'master')}/master_records"
    clusters.select("entity_id", "entity_size").distinct().join(wide, "entity_id", "left").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- schema and id checks ------------------------------------------------------------

CLASSIC_SPEC = {
    "crm_customers": {"id": "customer_id", "name": "full_name", "email": "email_address",
                      "phone": "phone_number", "address": "home_address"},
    "shop_users": {"id": "client_id", "name": "client_name", "email": "email", "phone": "mobile",
                   "address": "address"},
}


def source_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does every mapped physical column exist?  Schema only, no data read."""
    rows = []
    for t in SOURCE_ORDER:
        spec = source_spec(data_dir, t)
        rows += [("enterprise", t, c.logical, c.physical, c.present) for c in check_columns(spark, spec)]
    for t, cols in CLASSIC_SPEC.items():
        spec = SourceSpec(t, cols, path=f"{data_dir}/{t}.parquet")
        rows += [("classic", t, c.logical, c.physical, c.present) for c in check_columns(spark, spec)]
    return spark.createDataFrame(rows, "spec string, table_name string, logical string, physical string, "
                                       "present boolean")


ID_COLUMNS = {
    "crm_customers": "customer_id", "shop_users": "user_id", "erp_suppliers": "vendor_id",
    "support_contacts": "support_customer_id", "finance_accounts": "account_id",
    "patients": "street_number", "patient_registry": "street_number", "newsletter_contacts": "id",
    "loyalty_members": "id",
}


def source_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: distinct rows, NULL ids, ids shared by differing rows, usable."""
    frames = [id_check(spark.read.parquet(f"{data_dir}/{t}.parquet"), col).select(F.lit(t).alias("table_name"), "*")
              for t, col in ID_COLUMNS.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- cheap key statistics -------------------------------------------------------------

CARDINALITY_KEYS = {
    "crm_customers": ["full_name", "email_address", "city", "tax_number"],
    "shop_users": ["display_name", "email", "shipping_city", "vat_number"],
    "finance_accounts": ["account_holder", "billing_email", "invoice_city", "fiscal_number"],
}
# HLL sketch size (log2 of the bucket count): about 0.8% relative error.
CARDINALITY_LG_K = 14


def approx_block_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per candidate key: one pass per table merging HLL
    sketches (a few kilobytes each), never a shuffle of the values."""
    frames = []
    for t, cols in CARDINALITY_KEYS.items():
        df = spark.read.parquet(f"{data_dir}/{t}.parquet")
        agg = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(c, CARDINALITY_LG_K)).alias(c) for c in cols])
        frames.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("bigint").alias("distinct_estimate")) for c in cols])).alias("r")).select("r.*"))
    return reduce(lambda a, b: a.unionByName(b), frames)


VOLUME_OPTIONS = [("full_name", "display_name"), ("email_address", "email"), ("city", "shipping_city"),
                  ("tax_number", "vat_number")]


def approx_candidate_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs each blocking option would produce (CRM x distinct shop rows) and
    its hottest key, from per-key counts joined per option."""
    crm = spark.read.parquet(f"{data_dir}/crm_customers.parquet")
    shop = spark.read.parquet(f"{data_dir}/shop_users.parquet").dropDuplicates()
    frames = []
    for c_col, s_col in VOLUME_OPTIONS:
        lc = crm.where(F.col(c_col).isNotNull()).groupBy(F.col(c_col).alias("k")).agg(F.count(F.lit(1)).alias("nl"))
        rc = shop.where(F.col(s_col).isNotNull()).groupBy(F.col(s_col).alias("k")).agg(F.count(F.lit(1)).alias("nr"))
        per = lc.join(rc, "k").withColumn("pairs", F.col("nl") * F.col("nr"))
        frames.append(per.agg(
            F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("candidates_estimate"),
            F.min(F.struct((-F.col("pairs")).alias("p"), F.col("k").alias("k"))).alias("_hot"),
        ).select(F.lit(c_col).alias("crm_column"), F.lit(s_col).alias("shop_column"), "candidates_estimate",
                 F.col("_hot.k").alias("hottest_key")))
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- SQL statements of the exact results (over tables registered by name) ------------

SOURCE_RECORD_COUNTS_SQL = """
SELECT 'crm_customers' AS source, count(*) AS records FROM crm_customers
UNION ALL SELECT 'shop_users', count(*) FROM (SELECT DISTINCT * FROM shop_users)
UNION ALL SELECT 'erp_suppliers', count(*) FROM erp_suppliers
UNION ALL SELECT 'support_contacts', count(DISTINCT support_customer_id) FROM support_contacts
UNION ALL SELECT 'finance_accounts', count(*) FROM finance_accounts
UNION ALL SELECT 'total', (SELECT count(*) FROM crm_customers) + (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_users))
  + (SELECT count(*) FROM erp_suppliers) + (SELECT count(DISTINCT support_customer_id) FROM support_contacts)
  + (SELECT count(*) FROM finance_accounts)
"""


def _id_check_sql(table: str, col: str) -> str:
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) WHERE {col} IS NULL) AS null_ids,
       (SELECT count(*) FROM (SELECT {col} FROM (SELECT DISTINCT * FROM {table}) WHERE {col} IS NOT NULL
                              GROUP BY {col} HAVING count(*) > 1)) AS repeated_ids"""


SOURCE_ID_CHECK_SQL = ("SELECT *, null_ids = 0 AND repeated_ids = 0 AS usable FROM ("
                       + " UNION ALL ".join(_id_check_sql(t, c) for t, c in ID_COLUMNS.items()) + ")")

CANDIDATE_VOLUME_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
  SELECT '{c}' AS crm_column, '{s}' AS shop_column, sum(nl * nr) AS candidates_estimate,
         arg_min(k, struct_pack(p := -(nl * nr), k := k)) AS hottest_key
  FROM (SELECT {c} AS k, count(*) AS nl FROM crm_customers WHERE {c} IS NOT NULL GROUP BY 1) l
  JOIN (SELECT {s} AS k, count(*) AS nr FROM (SELECT DISTINCT * FROM shop_users) WHERE {s} IS NOT NULL GROUP BY 1) r
  USING (k))""" for c, s in VOLUME_OPTIONS)
