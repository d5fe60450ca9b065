"""Ledger, income-supplement and heritage queries against their reference SQL."""

import os

import pytest

from sql_compare import assert_same_rows, duck_query
from weightwise.plans import ce_ledger, cps, heritage

CASES = [
    ("ledger_category_medians", ce_ledger.run_ledger_category_medians,
     ce_ledger.LEDGER_CATEGORY_MEDIANS_SQL, ["ucc"]),
    ("monthly_spending_estimates", ce_ledger.run_monthly_spending_estimates,
     ce_ledger.MONTHLY_SPENDING_ESTIMATES_SQL, ["ref_yr", "ref_mo", "ucc"]),
    ("weighted_quantile_curve", ce_ledger.run_weighted_quantile_curve,
     ce_ledger.WEIGHTED_QUANTILE_CURVE_SQL, ["q"]),
    ("income_rank_quintiles", ce_ledger.run_income_rank_quintiles,
     ce_ledger.INCOME_RANK_QUINTILES_SQL, ["newid"]),
    ("poverty_ratio_rank", cps.run_poverty_ratio_rank, cps.POVERTY_RATIO_RANK_SQL, ["cpsidp"]),
    ("cps_real_income", cps.run_cps_real_income, cps.CPS_REAL_INCOME_SQL, ["cpsidp"]),
    ("childcare_burden_curve", cps.run_childcare_burden_curve, cps.CHILDCARE_BURDEN_CURVE_SQL,
     ["ptile_grp"]),
    ("childcare_burden_crosstab", cps.run_childcare_burden_crosstab,
     cps.CHILDCARE_BURDEN_CROSSTAB_SQL, ["income_quint"]),
    ("childcare_burden_by_year", cps.run_childcare_burden_by_year, cps.CHILDCARE_BURDEN_BY_YEAR_SQL,
     ["year"]),
    ("work_hours_by_era", heritage.run_work_hours_by_era, heritage.WORK_HOURS_BY_ERA_SQL,
     ["era", "empstat"]),
    ("work_hours_by_wave", heritage.run_work_hours_by_wave, heritage.WORK_HOURS_BY_WAVE_SQL,
     ["country", "year"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql, keys):
    d = os.path.join(data_root, folder)
    assert_same_rows(job(spark, d), duck_query(d, sql), keys, rel=1e-7)
