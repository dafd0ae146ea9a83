"""All-pairs e-mail link over the e-shop, the CRM and the two patient files.

The patient files map their street number to ``id``; it can be NULL and
repeats across differing rows, so those sources are unusable as link
sources.  Every comparison that touches an unusable source fails on its own
(status FAILED, nothing written); the others run, write their tables and
CSVs, and are reported OK or SKIPPED_EMPTY.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkwright.plans import jobs
from linkwright.session import new_work_dir
from linkwright.sources.tables import id_check, read_raw
from linkwright.spec import ClassifierSpec, IndexSpec, JobSpec, OutputSpec, RuleSpec, SourceSpec

PATIENT_COLUMNS = {"id": "street_number", "name": "given_name", "email": "address_1", "phone": "postcode",
                   "address": "address_2"}
SOURCES = [
    ("ecommerce", "shop_users", {"id": "user_id", "name": "display_name", "email": "email", "phone": "mobile_phone",
                                 "address": "shipping_address"}),
    ("crm", "crm_customers", {"id": "customer_id", "name": "full_name", "email": "email_address",
                              "phone": "phone_number", "address": "billing_address"}),
    ("patients", "patients", PATIENT_COLUMNS),
    ("registry", "patient_registry", PATIENT_COLUMNS),
]
RULES = (
    RuleSpec("email", "exact"),
    RuleSpec("name", "string", "jarowinkler", 0.80),
    RuleSpec("phone", "string", "levenshtein", 0.85),
    RuleSpec("address", "string", "levenshtein", 0.70),
)
TABLE_PREFIX = "multi"


def job(data_dir: str, results_dir: str | None = None) -> JobSpec:
    return JobSpec(
        sources=tuple(SourceSpec(name, dict(cols), path=f"{data_dir}/{table}.parquet") for name, table, cols in SOURCES),
        index=IndexSpec("block", ("email",)), rules=RULES, classifier=ClassifierSpec("sum_at_least", 3.0),
        output=OutputSpec(results_dir=results_dir, table_prefix=TABLE_PREFIX))


def usable_ids(spark: SparkSession, source: SourceSpec) -> str | None:
    """None when the mapped id identifies the source's stored rows, else why not."""
    name, r = source.name, id_check(read_raw(spark, source), source.columns["id"]).first()
    if r["usable"]:
        return None
    return f"source {name}: {r['null_ids']} rows with NULL id, {r['repeated_ids']} ids on differing rows"


def run(spark: SparkSession, data_dir: str, results_dir: str | None = None) -> jobs.JobRun:
    results_dir = results_dir or new_work_dir(spark, "four_sources")
    spec = job(data_dir, results_dir)
    sources = {s.name: s for s in spec.sources}
    return jobs.run_job(spark, spec, results_dir, check=lambda name, _: usable_ids(spark, sources[name]), with_stats=False)


def four_source_email_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and kept-pair count of each of the six comparisons."""
    result = run(spark, data_dir)
    rows = [(s["comparison"], s["status"], int(s["rows"])) for s in result.statuses]
    return spark.createDataFrame(rows, "comparison string, status string, matches bigint")
