"""Streaming link and snapshot: any batch split, restarts, late versions."""

import datetime as dt

from linkwright.plans import email_link
from linkwright.streaming import jobs as sjobs

# Made-up e-shop and CRM rows; the shop rows arrive in three files, the last
# one repeating an earlier row exactly.
SHOP_SCHEMA = ("user_id long, display_name string, email string, mobile_phone string, shipping_address string, "
               "signup_at timestamp_ntz")
CRM_SCHEMA = "customer_id long, full_name string, email_address string, phone_number string, billing_address string"
T = dt.datetime(2025, 1, 1)
SHOP_FILES = [
    [(1, "Ayşe Kaya", "ayse@x.test", "05551112233", "Gül Sk. 1", T), (2, "Mehmet Öz", "m@x.test", None, None, T)],
    [(3, "ali veli", "ali@x.test", "05559998877", "Cadde 5", T), (4, "No Mail", None, "1", "2", T)],
    [(1, "Ayşe Kaya", "ayse@x.test", "05551112233", "Gül Sk. 1", T), (5, "Ayse Kaya", "ayse@x.test", "0555111223", "Gül Sk. 1", T)],
]
CRM = [
    (100, "Ayşe Kaya", "ayse@x.test", "05551112233", "Gül Sk. 1"),
    (101, "Mehmet Oz", "m@x.test", "05550000000", "Yol 3"),
    (102, "Ali Veli", "ali@x.test", "05559998877", "Cadde 5"),
]


def _write_inputs(spark, tmp_path, files):
    shop_dir = tmp_path / "shop_in"
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, SHOP_SCHEMA).coalesce(1).write.mode("append").parquet(str(shop_dir))
    spark.createDataFrame(CRM, CRM_SCHEMA).write.parquet(str(tmp_path / "crm_customers.parquet"))
    return str(shop_dir)


def _batch_result(spark, tmp_path, shop_dir):
    shop = email_link.mapped_shop_rows(spark.read.parquet(shop_dir))
    return {(r["shop_id"], r["crm_id"]) for r in email_link.link_arrivals(spark, shop, str(tmp_path)).collect()}


def test_stream_link_equals_batch_and_resumes(spark, tmp_path):
    shop_dir = _write_inputs(spark, tmp_path, SHOP_FILES[:2])
    work = str(tmp_path / "work")
    sjobs.run_shop_stream(spark, shop_dir, str(tmp_path), work, max_files_per_trigger=1)
    first = sjobs.read_stream_matches(spark, work, sjobs.STREAM_MATCH_SCHEMA)
    assert {(r["shop_id"], r["crm_id"]) for r in first.collect()} == _batch_result(spark, tmp_path, shop_dir)
    # More data arrives; the restarted stream picks up only the new file.
    spark.createDataFrame(SHOP_FILES[2], SHOP_SCHEMA).coalesce(1).write.mode("append").parquet(shop_dir)
    sjobs.run_shop_stream(spark, shop_dir, str(tmp_path), work, max_files_per_trigger=1)
    raw = spark.read.parquet(f"{work}/matches")
    pairs = [(r["shop_id"], r["crm_id"]) for r in raw.collect()]
    assert len(pairs) == len(set(pairs))  # the repeated row added nothing
    assert set(pairs) == _batch_result(spark, tmp_path, shop_dir)
    assert (1, 100) in set(pairs) and (5, 100) in set(pairs)


VERSIONS_SCHEMA = "support_customer_id long, customer_name string, updated_at timestamp_ntz"


def test_snapshot_keeps_newest_version(spark, tmp_path):
    d = dt.datetime
    files = [
        [(1, "v2", d(2024, 2, 1)), (2, "only", d(2024, 1, 1))],
        [(1, "v3", d(2024, 3, 1))],
        [(1, "v1 late", d(2024, 1, 1)), (3, "new", d(2024, 5, 5))],
    ]
    src = tmp_path / "versions"
    for rows in files:
        spark.createDataFrame(rows, VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(str(src))
    work = str(tmp_path / "snap")
    # Compaction after every second batch exercises base + log reads.
    sjobs.run_support_stream(spark, str(src), work, max_files_per_trigger=1, compact_every=2)
    # A restart with nothing new changes nothing.
    sjobs.run_support_stream(spark, str(src), work, max_files_per_trigger=1, compact_every=2)
    from linkwright.streaming.snapshot import latest_snapshot
    schema = spark.read.parquet(str(src)).schema
    snap = {r["support_customer_id"]: r["customer_name"]
            for r in latest_snapshot(spark, work, "support_customer_id", "updated_at", schema).collect()}
    assert snap == {1: "v3", 2: "only", 3: "new"}
    assert (tmp_path / "snap" / "snapshot" / "base" / "v=2" / "_SUCCESS").exists()
