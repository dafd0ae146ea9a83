"""Supplier and finance-account jobs: sorted-neighbourhood and full comparison.

Full comparison compares every pair "without blocking"; the kept pairs are
found exactly through the equi-join cover of :mod:`linkwright.operators.fullpairs`
(e-mail equality and phone edit-distance signatures), never a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.functions import similarity as sim
from linkwright.functions.text import normalise_columns
from linkwright.operators.blocking import block_pairs, sorted_neighbourhood_pairs
from linkwright.operators.fullpairs import full_pairs
from linkwright.plans import jobs
from linkwright.session import new_work_dir
from linkwright.sinks import write_result, write_table
from linkwright.sources.tables import load_source
from linkwright.spec import ClassifierSpec, IndexSpec, RuleSpec, SourceSpec

SUPPLIER_COLUMNS = {"id": "vendor_id", "name": "vendor_name", "email": "contact_email", "phone": "contact_phone",
                    "address": "business_address"}
ACCOUNT_COLUMNS = {"id": "account_id", "name": "account_holder", "email": "billing_email", "phone": "billing_phone",
                   "address": "invoice_address"}

RULES = (
    RuleSpec("email", "exact"),
    RuleSpec("name", "string", "jarowinkler", 0.80),
    RuleSpec("phone", "string", "levenshtein", 0.85),
    RuleSpec("address", "string", "levenshtein", 0.70),
)
FULL = IndexSpec("full")
AT_LEAST_75 = ClassifierSpec("sum_at_least", 3.0)


def suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_source(spark, SourceSpec("erp_suppliers", dict(SUPPLIER_COLUMNS),
                                         path=f"{data_dir}/erp_suppliers.parquet", distinct_rows=False))


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_source(spark, SourceSpec("finance_accounts", dict(ACCOUNT_COLUMNS),
                                         path=f"{data_dir}/finance_accounts.parquet", distinct_rows=False))


def full_link_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every supplier against every finance account; keep total >= 3.0."""
    kept = jobs.apply_classifier(
        jobs.scored_pairs(suppliers(spark, data_dir), accounts(spark, data_dir), FULL, RULES, prune_to=AT_LEAST_75),
        RULES, AT_LEAST_75)
    return kept.select(F.col("id_l").alias("vendor_id"), F.col("id_r").alias("account_id"), "total_score")


def full_dedup_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of suppliers; keep likely duplicates (total >= 3.0)."""
    kept = jobs.apply_classifier(
        jobs.scored_pairs(suppliers(spark, data_dir), None, FULL, RULES, prune_to=AT_LEAST_75), RULES, AT_LEAST_75)
    return kept.select(F.col("id_l").alias("id_1"), F.col("id_r").alias("id_2"), "total_score")


NAME_AND_PLACE = (
    RuleSpec("company", "string", "qgram", 0.85),
    RuleSpec("address", "string", "qgram", 0.75),
)


def write_supplier_customers(spark: SparkSession, data_dir: str, results_dir: str) -> dict:
    """Suppliers that are customers by company name and address, whatever the order of the words.

    Every supplier is compared with every customer on cleaned text, and both
    overlaps must reach their threshold.  Writes table ``supplier_customers``, its
    CSV and a one-row ``run_stats`` table, replacing earlier ones.
    """
    def source(table: str, key: str, company: str, address: str) -> DataFrame:
        spec = SourceSpec(table, {"id": key, "company": company, "address": address}, path=f"{data_dir}/{table}.parquet", distinct_rows=False)
        return normalise_columns(load_source(spark, spec), ["company", "address"])

    vendors = source("erp_suppliers", "vendor_id", "legal_name", "business_address")
    customers = source("crm_customers", "customer_id", "company_name", "billing_address")
    pairs = full_pairs(vendors, customers, NAME_AND_PLACE, ["company", "address"], min_total=float(len(NAME_AND_PLACE)))
    overlaps = []
    for rule in NAME_AND_PLACE:
        name = f"{rule.field}_overlap"
        overlaps.append(name)
        pairs = pairs.withColumn(name, sim.qgram(F.col(f"l_{rule.field}"), F.col(f"r_{rule.field}"))).where(F.col(name) >= rule.threshold)
    rows = pairs.select(F.col("id_l").alias("vendor_id"), F.col("id_r").alias("customer_id"), *overlaps)
    status = write_result(rows, results_dir, "supplier_customers", table_prefix="", keep_empty=True,
                          order=lambda df: df.orderBy(F.desc("company_overlap"), "vendor_id", "customer_id"))
    stats = spark.createDataFrame([("supplier_customers", vendors.count(), customers.count(), status["rows"])],
                                  "comparison string, left_records bigint, right_records bigint, matches bigint")
    write_table(stats, f"{results_dir}/run_stats")
    return status


def supplier_customer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written table of suppliers that are also customers."""
    return spark.read.parquet(write_supplier_customers(spark, data_dir, new_work_dir(spark, "supplier_customers"))["table_path"])


def sorted_neighbourhood_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers whose legal names are equal or within two sorted positions."""
    df = spark.read.parquet(f"{data_dir}/erp_suppliers.parquet").select(
        F.col("vendor_id").alias("id"), F.col("legal_name").alias("key"))
    pairs = sorted_neighbourhood_pairs(df, None, "key", [], window=5)
    return pairs.select(F.col("id_l").alias("id_1"), F.col("id_r").alias("id_2"))


# Linear closeness of balances: equal within 100, then falling to 0 over 2 units.
BALANCE_OFFSET = 100.0
BALANCE_SCALE = 1.0


def compare_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance closeness of finance accounts sharing a billing e-mail."""
    df = spark.read.parquet(f"{data_dir}/finance_accounts.parquet").select(
        F.col("account_id").alias("id"), "billing_email", "balance")
    pairs = block_pairs(df, None, ["billing_email"], ["balance"])
    return pairs.select(F.col("id_l").alias("id_1"), F.col("id_r").alias("id_2"),
                        sim.numeric_linear(F.col("l_balance"), F.col("r_balance"), BALANCE_OFFSET,
                                           BALANCE_SCALE).alias("similarity"))


# --- SQL statements of the exact results (over tables registered by name) ------------

LEGAL_NAME_NEIGHBOUR_PAIRS_SQL = """
WITH r AS (SELECT t, dense_rank() OVER (ORDER BY t) AS rk
           FROM (SELECT DISTINCT legal_name AS t FROM erp_suppliers WHERE legal_name IS NOT NULL))
SELECT a.vendor_id AS id_1, b.vendor_id AS id_2
FROM erp_suppliers a JOIN r r1 ON a.legal_name = r1.t
JOIN r r2 ON abs(r1.rk - r2.rk) <= 2
JOIN erp_suppliers b ON b.legal_name = r2.t
WHERE a.vendor_id > b.vendor_id
"""

BALANCE_CLOSENESS_SQL = """
SELECT a.account_id AS id_1, b.account_id AS id_2,
       CASE WHEN a.balance IS NULL OR b.balance IS NULL THEN 0.0
            WHEN abs(a.balance - b.balance) <= 100 THEN 1.0
            ELSE greatest(0.0, 1.0 - (abs(a.balance - b.balance) - 100.0) / 2.0) END AS similarity
FROM finance_accounts a JOIN finance_accounts b
  ON a.billing_email = b.billing_email AND a.account_id > b.account_id
"""
