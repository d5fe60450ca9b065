"""Charitable giving queries against their reference SQL, on generated tables and on
tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from sql_compare import assert_same_rows, duck_query
from weightwise.plans import ce_giving as g

CASES = [
    ("giving_features", g.run_giving_features, g.GIVING_FEATURES_SQL, ["newid"]),
    ("giving_by_quintile", g.run_giving_by_quintile, g.GIVING_BY_QUINTILE_SQL, ["inc_quint", "measure"]),
    ("giving_by_decile", g.run_giving_by_decile, g.GIVING_BY_DECILE_SQL, ["inc_dec", "measure"]),
    ("giving_annualised", g.run_giving_annualised, g.GIVING_ANNUALISED_SQL, ["inc_quint"]),
    ("giving_incidence", g.run_giving_incidence, g.GIVING_INCIDENCE_SQL, ["grouping", "bucket_lo"]),
    ("giving_incidence_by_state", g.run_giving_incidence_by_state, g.GIVING_INCIDENCE_BY_STATE_SQL,
     ["state"]),
    ("giving_in_month", g.run_giving_in_month, g.GIVING_IN_MONTH_SQL, ["bucket_lo"]),
    ("giving_by_month", g.run_giving_by_month, g.GIVING_BY_MONTH_SQL, ["ref_mo"]),
    ("giving_by_state", g.run_giving_by_state, g.GIVING_BY_STATE_SQL, ["state"]),
    ("giving_by_family_type", g.run_giving_by_family_type, g.GIVING_BY_FAMILY_TYPE_SQL,
     ["fam_type"]),
    ("giving_income_share", g.run_giving_income_share, g.GIVING_INCOME_SHARE_SQL,
     ["result", "inc_quint", "category"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql, keys):
    d = os.path.join(data_root, folder)
    assert_same_rows(job(spark, d), duck_query(d, sql), keys, rel=1e-7)


def test_report_suite_matches_single_reports(spark, medium_dir):
    suite = g.run_giving_reports(spark, medium_dir)
    assert set(suite) >= {"giving_by_quintile", "giving_tests", "giving_by_state"}
    from sql_compare import assert_same_rows
    assert_same_rows(suite["giving_by_quintile"],
                     g.run_giving_by_quintile(spark, medium_dir).toPandas(), ["inc_quint", "measure"])


def test_food_report_suite_runs(spark, medium_dir):
    from weightwise.plans import ce_food
    suite = ce_food.run_food_reports(spark, medium_dir)
    assert suite["food_distribution"].count() > 0
    assert suite["income_hours_correlation"].first().n > 0


def test_december_of_giving_by_month_matches_giving_in_month(spark, medium_dir):
    months = {r.ref_mo: r for r in g.run_giving_by_month(spark, medium_dir).collect()}
    buckets = g.run_giving_in_month(spark, medium_dir).collect()
    assert months[12].weight_givers == pytest.approx(sum(r.weight_givers for r in buckets))
    everyone = sum(r.weight_givers + r.weight_nongivers for r in buckets)
    assert months[12].pct_giving == pytest.approx(100.0 * months[12].weight_givers / everyone)
