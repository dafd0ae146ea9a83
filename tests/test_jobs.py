"""Job specs, the prototype contact link, writing results and failure isolation."""

import os

import pytest
from pyspark.sql import functions as F

from linkwright.plans import jobs
from linkwright.sinks import write_result
from linkwright.sources.tables import load_source
from linkwright.spec import (ClassifierSpec, IndexSpec, JobSpec, OutputSpec, RuleSpec, SourceSpec, SpecError,
                             job_from_dict)

# Made-up contacts.  ada-1 agree in all three fields, ben-2 in name and gender, and
# cora-3 only in gender; dov and 4 agree but live in different cities.
LIST_A = """id,name,email,gender,city
ada,Ada Quill,ada@quill.test,F,Norwick
ben,Ben Hallow,bh77@post.test,M,Norwick
cora,Cora Finch,cora@finch.test,F,Eastby
dov,Dov Marsh,dov@marsh.test,M,Eastby
"""
LIST_B = """id,name,email,gender,city
1,Ada Quill,ada@quill.test,F,Norwick
2,Ben Hallow,zyx@zz.example,M,Norwick
3,Ulrike Zoom,qq@w.example,F,Eastby
4,Dov Marsh,dov@marsh.test,M,Westby
"""


def test_spec_validation():
    cols = {"id": "i", "name": "n"}
    with pytest.raises(SpecError):
        SourceSpec("s", {"name": "n"}, path="x")
    with pytest.raises(SpecError):
        IndexSpec("sortedneighbourhood", ("name",), window=4)
    with pytest.raises(SpecError):
        IndexSpec("nearest")
    with pytest.raises(SpecError, match="same feature label"):
        JobSpec(sources=(SourceSpec("s", cols, path="x"),), index=IndexSpec("block", ("name",)),
                rules=(RuleSpec("name", "exact"), RuleSpec("name", "exact")))
    with pytest.raises(SpecError, match="does not map"):
        JobSpec(sources=(SourceSpec("s", cols, path="x"),), index=IndexSpec("block", ("email",)),
                rules=(RuleSpec("name", "exact"),))
    spec = job_from_dict({
        "databases": [{"name": "crm", "path": "p", "columns": {"id": "cid", "name": "full_name"}}],
        "indexing": {"method": "block", "key": "name"},
        "comparison": [{"field": "name", "method": "string"}, {"field": "name", "method": "string",
                                                                "algorithm": "jaro", "label": "nj",
                                                                "threshold": None}],
        "classification": {"method": "threshold", "threshold": 0.5},
    })
    assert spec.rules[0].threshold == 0.85 and spec.rules[0].name == "name_string"
    assert spec.rules[1].threshold is None and not spec.rules[1].binary


def _people(spark, rows):
    return spark.createDataFrame(rows, "id long, name string, email string")


def test_run_job_writes_skips_and_isolates(spark, tmp_path):
    # Three made-up sources: b matches a, c matches nobody, d has repeated ids.
    paths = {}
    data = {
        "a": [(1, "Ann", "ann@x.test"), (2, "Bob", "bob@x.test")],
        "b": [(10, "Ann", "ann@x.test"), (11, "Bob", "bob@y.test")],
        "c": [(20, "Zed", "zed@x.test")],
        "d": [(30, "Ann", "ann@x.test"), (30, "Ann B", "ann@x.test")],
    }
    for name, rows in data.items():
        paths[name] = str(tmp_path / f"{name}.parquet")
        _people(spark, rows).write.parquet(paths[name])
    cols = {"id": "id", "name": "name", "email": "email"}
    out_dir = str(tmp_path / "results")
    job = JobSpec(sources=tuple(SourceSpec(n, cols, path=p) for n, p in paths.items()),
                  index=IndexSpec("block", ("name",)),
                  rules=(RuleSpec("email", "exact"), RuleSpec("name", "string", "jarowinkler", 0.85)),
                  classifier=ClassifierSpec("threshold", 0.7),
                  output=OutputSpec(results_dir=out_dir, table_prefix="run"))

    def usable(name, df):
        return None if df.groupBy("id").count().where("count > 1").isEmpty() else "repeated ids"

    run = jobs.run_job(spark, job, out_dir, check=usable)
    status = {s["comparison"]: s for s in run.statuses}
    assert [s["comparison"] for s in run.statuses] == ["a_b", "a_c", "a_d", "b_c", "b_d", "c_d"]
    assert status["a_b"]["status"] == "OK" and status["a_b"]["rows"] == 1
    assert status["a_c"]["status"] == "SKIPPED_EMPTY" and not os.path.exists(f"{out_dir}/run_a_c")
    assert status["a_d"]["status"] == "FAILED" and status["b_d"]["status"] == "FAILED"
    table = spark.read.parquet(f"{out_dir}/run_a_b")
    assert table.columns[:5] == ["a_id", "b_id", "total_score", "max_possible_score", "score_ratio"]
    assert table.first()["confidence"] == "MEDIUM" and table.first()["match_quality"] == "EXCELLENT"
    csv = spark.read.option("header", True).csv(f"{out_dir}/csv/linkage_a_b")
    assert csv.count() == 1
    stats = {r["comparison"]: r for r in spark.read.parquet(f"{out_dir}/run_stats").collect()}
    assert stats["a_b"]["candidates"] == 2 and stats["a_b"]["matches"] == 1


def test_write_result_replaces_and_keeps_empty_schema(spark, tmp_path):
    df = spark.createDataFrame([(1, 2.0)], "id long, total_score double")
    write_result(df, str(tmp_path), "x", table_prefix="t")
    write_result(df.union(df), str(tmp_path), "x", table_prefix="t")
    assert spark.read.parquet(str(tmp_path / "t_x")).count() == 2
    status = write_result(df.where(F.lit(False)), str(tmp_path), "empty", table_prefix="t", keep_empty=True)
    assert status["rows"] == 0
    assert spark.read.parquet(status["table_path"]).columns == ["id", "total_score"]


def test_source_limit_takes_smallest_ids(spark, tmp_path):
    path = str(tmp_path / "s.parquet")
    # Made-up rows with a repeated row that must count once.
    spark.createDataFrame([(5, "e"), (1, "a"), (3, "c"), (3, "c"), (2, "b")], "k long, v string").write.parquet(path)
    df = load_source(spark, SourceSpec("s", {"id": "k", "val": "v"}, path=path, limit=3))
    assert [tuple(r) for r in df.collect()] == [(1, "a"), (2, "b"), (3, "c")]
    assert load_source(spark, SourceSpec("s", {"id": "k", "val": "v"}, path=path, limit=0)).count() == 4


EMAIL_JOB = dict(index=IndexSpec("block", ("name",)), rules=(RuleSpec("email", "exact"), RuleSpec("name", "exact")),
                 classifier=ClassifierSpec("threshold", 0.5))
COLUMNS = {"id": "id", "name": "name", "email": "email"}


def test_unreadable_source_fails_alone(spark, tmp_path):
    _people(spark, [(1, "Ann", "a@x.test")]).write.parquet(str(tmp_path / "a"))
    _people(spark, [(2, "Ann", "a@x.test")]).write.parquet(str(tmp_path / "b"))
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_text("not parquet")
    sources = tuple(SourceSpec(n, COLUMNS, path=str(tmp_path / n)) for n in ("a", "b", "bad"))
    run = jobs.run_job(spark, JobSpec(sources=sources, **EMAIL_JOB), str(tmp_path / "out"))
    assert {s["comparison"]: s["status"] for s in run.statuses} == {"a_b": "OK", "a_bad": "FAILED", "b_bad": "FAILED"}
    assert run.stats.count() == 3
    with pytest.raises(Exception):
        jobs.run_job(spark, JobSpec(sources=sources[2:], **EMAIL_JOB), str(tmp_path / "single"))


def test_a_run_is_taken_up_where_it_ended(spark, tmp_path):
    """Only comparisons that are unfinished, or whose sources changed, run again."""
    rows = {"a": [(1, "k1", "Ada"), (2, "k2", "Bo")], "b": [(5, "k1", "Ada"), (6, "k3", "Cy")], "c": [(7, "k1", "Ada"), (8, "k2", "Bo")]}

    def store(name):
        spark.createDataFrame(rows[name], "id long, key string, name string").write.mode("overwrite").parquet(f"{tmp_path}/{name}")

    for name in rows:
        store(name)
    job = JobSpec(sources=tuple(SourceSpec(n, {"id": "id", "key": "key", "name": "name"}, path=f"{tmp_path}/{n}") for n in rows),
                  index=IndexSpec("sortedneighbourhood", ("key",), window=1), rules=(RuleSpec("key", "exact"), RuleSpec("name", "exact")),
                  classifier=ClassifierSpec("threshold", 1.0))

    def run(**kw):
        got = jobs.run_job(spark, job, f"{tmp_path}/results", resumable=True, **kw)
        written = {s["comparison"]: os.stat(s["table_path"]).st_mtime_ns for s in got.statuses}
        return {s["comparison"]: (s.get("reused", False), s["rows"]) for s in got.statuses}, written, got.stats.count()

    first, before, _ = run(only={"a_b"})
    assert first == {"a_b": (False, 1)}
    second, after, n = run()
    assert second == {"a_b": (True, 1), "a_c": (False, 2), "b_c": (False, 1)} and before["a_b"] == after["a_b"] and n == 3
    rows["c"] = rows["c"][::-1]
    store("c")  # the same rows in another order
    assert all(reused for reused, _ in run()[0].values())
    rows["c"].append((9, "k3", "Cy"))
    store("c")
    assert run()[0] == {"a_b": (True, 1), "a_c": (False, 2), "b_c": (False, 2)}
