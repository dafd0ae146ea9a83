"""How the matches of support contacts to CRM customers changed since an earlier date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.plans import email_link, jobs
from linkwright.sources.tables import load_source

SUPPORT_COLUMNS = {"id": "support_customer_id", "name": "customer_name", "email": "support_email", "phone": "support_phone",
                   "address": "registered_address"}
SINCE = "2025-01-01 00:00:00"


def changed_states(versions: DataFrame, since: str) -> DataFrame:
    """The contacts whose compared fields differ between two times, once as they were before ``since`` and once as they are now.

    ``id`` is a struct of the contact's id and ``now``.  Both states come from one
    aggregate over all versions, whatever their order.  Contacts that are new have
    no earlier state.
    """
    fields = [c for c in SUPPORT_COLUMNS if c != "id"]
    record, time = F.struct(*[F.col(SUPPORT_COLUMNS[c]).alias(c) for c in fields]), F.col("updated_at")
    earlier = F.when(time < F.lit(since).cast("timestamp_ntz"), time)
    states = versions.groupBy(F.col(SUPPORT_COLUMNS["id"]).alias("id")).agg(
        F.max_by(record, earlier).alias("before"), F.max_by(record, time).alias("after"))
    state = lambda now, name: F.struct(F.lit(now).alias("now"), F.col(name).alias("record"))
    rows = states.where(~F.col("before").eqNullSafe(F.col("after"))).select("id", F.explode(F.array(state(False, "before"), state(True, "after"))).alias("s"))
    return rows.where("s.record is not null").select(F.struct("id", "s.now").alias("id"), "s.record.*")


def match_changes(changed: DataFrame, others: DataFrame) -> DataFrame:
    """(support_id, crm_id, change, score_before, score_now) of every match that is not the same in both states."""
    kept = jobs.match(changed, others, email_link.INDEX, email_link.RULES, email_link.MATCH_CUT)
    score = lambda now: F.max(F.when(F.col("id_l.now") == now, F.col("total_score")))
    both = kept.groupBy(F.col("id_l.id").alias("support_id"), F.col("id_r").alias("crm_id")).agg(
        score(False).alias("score_before"), score(True).alias("score_now"))
    change = F.when(F.col("score_before").isNull(), "new").when(F.col("score_now").isNull(), "lost").otherwise("rescored")
    return both.where("not score_before <=> score_now").select("support_id", "crm_id", change.alias("change"), "score_before", "score_now")


def support_match_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes since the start of 2025; contacts that did not change are not matched again."""
    versions = spark.read.parquet(f"{data_dir}/support_contacts.parquet")
    return match_changes(changed_states(versions, SINCE), load_source(spark, email_link.crm_source(data_dir)))
