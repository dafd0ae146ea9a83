"""Physical plan shapes: what must (not) appear in the executed plans."""

import os

import pytest

from linkwright.plans import email_link, suppliers


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.001")


def test_email_link_plan(spark, d):
    df = email_link.feature_matrix(spark, d)
    df.collect()
    plan = _plan(df)
    assert "BatchEvalPython" not in plan          # no row-at-a-time Python UDF
    assert "ArrowEvalPython" in plan              # Jaro-Winkler runs Arrow-batched
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    # The scans read only the mapped columns and skip NULL block keys early.
    assert "ReadSchema: struct<user_id:bigint,display_name:string,email:string,mobile_phone:string," \
           "shipping_address:string>" in formatted
    assert "IsNotNull(email)" in formatted


def test_full_comparison_has_no_cross_join(spark, d):
    df = suppliers.full_link_matches(spark, d)
    df.collect()
    plan = _plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
