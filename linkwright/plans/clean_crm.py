"""The CRM without duplicates: one row per customer, and where the merged records went."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.operators.clusters import connected_components
from linkwright.operators.merge import merge_records
from linkwright.plans import crm, jobs
from linkwright.session import checkpoint, new_work_dir
from linkwright.sources.tables import load_source


def clean_customers(records: DataFrame, duplicates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The merged customer table, and (merged_id, customer_id) for each record that is gone.

    ``duplicates`` holds pairs (id_l, id_r) of ``records``; a chain of pairs is one
    customer.  Its values come from the records last updated, ties by the smaller
    id.  Only records with a duplicate are grouped, the others pass as they are.
    """
    groups = checkpoint(connected_components(duplicates, "id_l", "id_r").withColumnRenamed("node", "customer_id"))
    repeated = records.join(groups, "customer_id").select("component", *records.columns)
    newest = F.struct("updated_at", -F.col("customer_id"))
    merged = checkpoint(merge_records(repeated, "component", newest, ["customer_id", "updated_at"]))
    alone = records.join(groups, "customer_id", "left_anti").withColumn("merged_records", F.lit(1).cast("bigint"))
    gone = (groups.withColumnRenamed("customer_id", "merged_id").join(merged.select("component", "customer_id"), "component")
            .where("merged_id != customer_id").select("merged_id", "customer_id"))
    return alone.unionByName(merged.drop("component")), gone


def write_clean_customers(spark: SparkSession, data_dir: str, results_dir: str) -> None:
    """Write tables ``customers`` and ``merged_customers`` below ``results_dir``, replacing earlier ones."""
    source = load_source(spark, crm.crm_dedup_source(data_dir))
    pairs = jobs.match(source, None, crm.BLOCK_NAME, crm.DEDUP_RULES, crm.SEVENTY_PERCENT)
    customers, gone = clean_customers(spark.read.parquet(f"{data_dir}/crm_customers.parquet"), pairs)
    customers.write.mode("overwrite").parquet(f"{results_dir}/customers")
    gone.write.mode("overwrite").parquet(f"{results_dir}/merged_customers")


def crm_clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned customer table, read back from a fresh results folder."""
    results_dir = new_work_dir(spark, "clean_crm")
    write_clean_customers(spark, data_dir, results_dir)
    return spark.read.parquet(f"{results_dir}/customers")
