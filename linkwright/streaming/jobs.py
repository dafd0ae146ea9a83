"""Streaming jobs over the e-shop and support-desk sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.plans import email_link
from linkwright.session import new_work_dir
from linkwright.sources.tables import load_source
from linkwright.streaming.link_stream import read_stream_matches, start_link_stream, stream_path
from linkwright.streaming.snapshot import latest_snapshot, start_snapshot_stream

STREAM_MATCH_SCHEMA = "shop_id bigint, crm_id bigint, total_score double, score_ratio double"


def _stream_rows(matches: DataFrame) -> DataFrame:
    return matches.select(F.col("id_l").alias("shop_id"), F.col("id_r").alias("crm_id"), "total_score",
                          "score_ratio")


def run_shop_stream(spark: SparkSession, shop_path: str, crm_path_dir: str, work_dir: str,
                    max_files_per_trigger: int | None = None):
    """Start the e-shop arrival stream against the CRM and wait for the data
    available now; rerunning with the same ``work_dir`` resumes."""
    schema = spark.read.parquet(shop_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arriving = reader.parquet(stream_path(spark, shop_path)).select(
        *[F.col(p).alias(lg) for lg, p in email_link.SHOP_COLUMNS.items()])
    crm = load_source(spark, email_link.crm_source(crm_path_dir))
    query = start_link_stream(spark, arriving, crm, index=email_link.INDEX, rules=email_link.RULES,
                              classifier=email_link.MATCH_CUT, shape=_stream_rows, work_dir=work_dir)
    query.awaitTermination()
    return query


def stream_shop_crm_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-shop users matched as they arrive against the CRM; all kept pairs."""
    work_dir = new_work_dir(spark, "shop_stream")
    run_shop_stream(spark, f"{data_dir}/shop_users.parquet", data_dir, work_dir)
    return read_stream_matches(spark, work_dir, STREAM_MATCH_SCHEMA)


SUPPORT_KEY = "support_customer_id"
SUPPORT_ORDER = "updated_at"


def run_support_stream(spark: SparkSession, versions_path: str, work_dir: str,
                       max_files_per_trigger: int | None = None, compact_every: int | None = None):
    schema = spark.read.parquet(versions_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    versions = reader.parquet(stream_path(spark, versions_path))
    extra = {"compact_every": compact_every} if compact_every is not None else {}
    query = start_snapshot_stream(spark, versions, key=SUPPORT_KEY, order_col=SUPPORT_ORDER, work_dir=work_dir,
                                  **extra)
    query.awaitTermination()
    return query


def stream_support_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current support contacts upserted from the stream of contact versions."""
    path = f"{data_dir}/support_contacts.parquet"
    work_dir = new_work_dir(spark, "support_stream")
    run_support_stream(spark, path, work_dir)
    schema = spark.read.parquet(path).schema
    snap = latest_snapshot(spark, work_dir, SUPPORT_KEY, SUPPORT_ORDER, schema)
    if snap is None:
        return spark.read.parquet(path).where(F.lit(False))
    return snap
