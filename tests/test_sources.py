"""Job files in nested-dict form, and checks of stored sources."""

import pytest

from linkwright.functions.similarity import jaro_winkler
from linkwright.plans import jobs
from linkwright.plans.four_sources import usable_ids
from linkwright.spec import SourceSpec, SpecError, job_from_dict

CUSTOMERS = "customer_id long, full_name string, email_address string"

# Made-up customer rows, some without an address.
ROWS = [(i, f"Name {i % 7}", f"user{i % 5}@mail.test" if i % 4 else None) for i in range(1, 251)]


def test_job_file_layout(spark, tmp_path):
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    spark.createDataFrame(ROWS[:40], CUSTOMERS).write.parquet(a)
    spark.createDataFrame([(1000 + r[0], r[1], r[2]) for r in ROWS[:30]], CUSTOMERS).write.parquet(b)
    doc = {
        "databases": [
            {"name": "ecommerce", "path": a,
             "columns": {"id": "customer_id", "name": "full_name", "email": "email_address"}},
            {"name": "crm", "path": b,
             "columns": {"id": "customer_id", "name": "full_name", "email": "email_address"}},
        ],
        "recordlinkage_config": {
            "indexing": {"method": "block", "key": "email"},
            "comparison": [{"field": "email", "method": "exact"},
                           {"field": "name", "method": "string", "algorithm": "jarowinkler", "threshold": 0.8}],
            "classification": {"method": "threshold", "threshold": 0.75},
        },
        "output": {"save_to_db": True, "export_csv": False},
    }
    job = job_from_dict(doc)
    assert job.sources[0].fmt == "parquet" and job.sources[0].table is None
    comps = jobs.link_all(spark, job)
    assert [c.name for c in comps] == ["ecommerce_crm"]
    kept = {(r["id_l"], r["id_r"]) for r in comps[0].matches.collect()}
    expect = {(x[0], y[0]) for x in ROWS[:40] for y in [(1000 + r[0], r[1], r[2]) for r in ROWS[:30]]
              if x[2] is not None and x[2] == y[2] and jaro_winkler(x[1], y[1]) >= 0.8}
    assert kept == expect
    classic = job_from_dict({"source_database": doc["databases"][0], "target_database": doc["databases"][1],
                             "recordlinkage_config": doc["recordlinkage_config"]})
    assert [s.name for s in classic.sources] == ["source", "target"]
    with pytest.raises(SpecError):
        job_from_dict({"recordlinkage_config": doc["recordlinkage_config"]})


def test_id_check_sees_unmapped_columns(spark, tmp_path):
    # Made-up rows: one mapped id and name, but two different records.
    path = str(tmp_path / "s")
    spark.createDataFrame([(7, "Ann", "first"), (7, "Ann", "second")], "k long, name string, rec string").write.parquet(path)
    assert "1 ids on differing rows" in usable_ids(spark, SourceSpec("s", {"id": "k", "name": "name"}, path=path))
