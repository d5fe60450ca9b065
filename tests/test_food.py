"""Food spending queries against their reference SQL, plus checks of the Welch tests."""

import os

import pytest
from pyspark.sql import functions as F

from sql_compare import assert_same_rows, duck_query
from weightwise.plans import ce_food

CASES = [
    ("food_features", ce_food.run_food_features, ce_food.FOOD_FEATURES_SQL, ["newid", "ref_mo"]),
    ("food_distribution", ce_food.run_food_distribution, ce_food.FOOD_DISTRIBUTION_SQL,
     ["grouping", "grp", "measure", "statistic"]),
    ("food_by_earner_status", ce_food.run_food_by_earner_status, ce_food.FOOD_BY_EARNER_STATUS_SQL,
     ["grouping", "sahp", "fam_size_grp"]),
    ("food_share_by_month", ce_food.run_food_share_by_month, ce_food.FOOD_SHARE_BY_MONTH_SQL,
     ["ref_mo", "measure"]),
    ("income_hours_correlation", ce_food.run_income_hours_correlation,
     ce_food.INCOME_HOURS_CORRELATION_SQL, ["n"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql, keys):
    d = os.path.join(data_root, folder)
    assert_same_rows(job(spark, d), duck_query(d, sql), keys, rel=1e-7)


def test_food_tests_moments_match_sql(spark, medium_dir):
    got = {(r.test, r.fam_size): r for r in ce_food.run_food_tests(spark, medium_dir).collect()}
    rows = duck_query(medium_dir, f"""WITH t AS (
        SELECT *, (inc_hrs1 IS NULL OR inc_hrs2 IS NULL) AS sahp FROM ({ce_food.FOOD_FEATURES_SQL})
        WHERE fam_type IN (2, 3))
      SELECT count(*) FILTER (WHERE sahp) AS n1, count(*) FILTER (WHERE NOT sahp) AS n2,
             avg(fincbtxm) FILTER (WHERE sahp) AS m1, avg(fincbtxm) FILTER (WHERE NOT sahp) AS m2
      FROM t""").iloc[0]
    r = got[("income", None)]
    assert (r.n1, r.n2) == (rows.n1, rows.n2)
    assert r.mean1 == pytest.approx(rows.m1) and r.mean2 == pytest.approx(rows.m2)
    assert 0 <= r.p_value <= 1 and r.ci_low < r.mean1 - r.mean2 < r.ci_high
    assert {k[1] for k in got if k[0] == "fah_share_of_food"} <= {3, 4, 5, 6, 7}
