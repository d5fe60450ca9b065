"""Checks on physical plans: work stays in the JVM, windows are partitioned, and the ledger
is read once for all giving categories."""

import os
import re

import pytest
from weightwise.plans import ce_giving, ce_ledger
from weightwise.sources.tables import read_table


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_test_statistics_udf_sees_only_aggregated_rows(spark, small_dir):
    plan = executed_plan(ce_giving.run_giving_tests(spark, small_dir))
    if "ArrowEvalPython" in plan:
        udf_at = plan.index("ArrowEvalPython")
        assert "HashAggregate" in plan[udf_at:], "the t-distribution UDF must run after the aggregation"


def _window_specs(plan):
    return re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)


def test_giving_categories_read_the_ledger_once(spark, small_dir):
    interviews = read_table(spark, small_dir, "ce_interviews")
    ledger = read_table(spark, small_dir, "ce_expenditures")
    plan = executed_plan(ce_giving.giving_features(interviews, ledger))
    assert plan.count("ce_expenditures.parquet") == 1
    assert re.search(r"PushedFilters: \[In\(ucc, \[800821,800831,800841\]\)", plan)


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = executed_plan(ce_ledger.run_monthly_spending_estimates(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    for s in schemas:
        assert "gift" not in s and "pubflag" not in s and "childage" not in s


def _final_plan(df):
    df.collect()
    return executed_plan(df).split("Initial Plan")[0]
