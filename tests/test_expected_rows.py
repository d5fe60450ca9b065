"""Results on small hand-made tables, with nulls, ties and repeats, worked out by hand."""

import uuid

import pytest

from weightwise.plans import ce_food, ce_giving, ce_ledger, cps, heritage
from weightwise.plans.ce_ingest import ingest_quarters, read_ingested, run_ce_quarter_ingest
from weightwise.session import work_root
from weightwise.sources.tables import schema_of


def table(spark, name, rows):
    """A survey table with the given values; other columns are null."""
    schema = schema_of(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_groups_without_usable_values_keep_their_rows(spark):
    columns = ("finlwt21 double, fincbtxm double, groc_home double, groc_travel double, fah double, fam_size_grp int, "
               "inc_quint string, ppl_quint string")
    food = spark.createDataFrame([(1.0, 0.0, 0.0, 0.0, 1.0, 2, "q1", None), (1.0, 1200.0, 10.0, 0.0, 1.0, 2, "q2", "q1")], columns)
    found = {(r.grouping, r.grp, r.measure): r.value for r in ce_food.food_distribution(food).collect() if r.statistic == "median"}
    assert len(found) == 15 and found["inc_quint", "q1", "pct_groceries"] is None
    assert found["inc_quint", "q2", "pct_groceries"] == pytest.approx(0.1) and found["ppl_quint", None, "fah"] == 1.0


def test_tests_without_finite_shares_are_listed(spark):
    features = spark.createDataFrame([("q5", 1, None), ("q2", 2, float("inf"))], "inc_quint string, smsastat int, pct_of_income double")
    assert {(r.test, r.n1, r.n2, r.t) for r in ce_giving.giving_tests(features).collect()} == {("top_vs_middle", 0, 0, None), ("metro", 0, 0, None)}


def test_burden_of_the_only_family(spark):
    only = table(spark, "cps_asec", [{"cpsidp": 1, "year": 2022, "ftotval": 1000.0, "spmchxpns": 100.0, "famsize": 2, "nchlt5": 1, "asecwth": 2.0}])
    assert [tuple(r) for r in cps.childcare_burden_curve(only).collect()] == [(None, pytest.approx(10.0), 1)]


def deliveries(spark, folder, quarter):
    table(spark, "ce_interviews", [{"newid": 1, "file_qtr": quarter}] * 2).write.parquet(f"{folder}/ce_interviews.parquet")
    lines = table(spark, "ce_expenditures", [{"newid": 1, "cost": 1.0, "file_qtr": quarter}] * 2 + [{"newid": 2, "file_qtr": quarter}])
    lines.write.parquet(f"{folder}/ce_expenditures.parquet")
    return lines


def test_a_second_ingest_writes_nothing_and_a_broken_one_is_repeated(spark, tmp_path):
    lines = deliveries(spark, tmp_path / "in", "191")
    first = sorted(map(tuple, run_ce_quarter_ingest(spark, str(tmp_path / "in")).collect()))
    assert first == [("ce_expenditures", "191", 3, 3, 1), ("ce_interviews", "191", 2, 1, 0)]
    out = f"{work_root(spark)}/ingest-test-{uuid.uuid4().hex}"
    units = spark.read.parquet(str(tmp_path / "in" / "ce_interviews.parquet"))
    lines.write.partitionBy("file_qtr").parquet(f"{out}/ce_expenditures/batch=broken")  # written, but not recorded
    for _ in range(2):
        assert sorted(map(tuple, ingest_quarters(units, lines, out).collect())) == first
        assert read_ingested(spark, out, "ce_expenditures").count() == 3
        assert read_ingested(spark, out, "ce_expenditures").select("file_qtr").distinct().collect() == [("191",)]


def test_a_delivery_without_a_column_is_an_error(spark, tmp_path):
    deliveries(spark, tmp_path / "a", "191")
    spark.read.parquet(str(tmp_path / "a" / "ce_interviews.parquet")).drop("state").write.parquet(str(tmp_path / "b" / "ce_interviews.parquet"))
    with pytest.raises(ValueError, match="state"):
        run_ce_quarter_ingest(spark, str(tmp_path / "b"))


def folder(spark, path, **tables):
    """Write survey tables as the jobs read them."""
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def rows(df):
    """All rows, in an order that allows for nulls, with numbers compared roughly."""
    return [tuple(pytest.approx(v) if isinstance(v, float) else v for v in r)
            for r in sorted(map(tuple, df.collect()), key=lambda r: [(v is None, str(v)) for v in r])]


@pytest.fixture(scope="module")
def giving(spark, tmp_path_factory):
    """Four units: one delivered twice, one without income, one without gifts, one without weight."""
    units = [{"newid": 1, "finlwt21": 10.0, "fincbtxm": 4000.0, "inc_rank": 0.1, "state": "06"}] * 2 + [
        {"newid": 2, "finlwt21": 30.0, "fincbtxm": 0.0, "inc_rank": 0.2, "state": " 6"},
        {"newid": 3, "finlwt21": 20.0, "fincbtxm": 8000.0, "inc_rank": 1.0, "state": ""},
        {"newid": 4, "fincbtxm": 4000.0}]
    lines = [(1, 800821, 50.0, 12), (1, 800831, 30.0, 11), (1, 800831, 30.0, 11), (2, 800841, 20.0, 12), (2, 800821, None, 11),
             (2, 800821, 10.0, 11), (4, 800831, 5.0, 12), (99, 800831, 7.0, 12)]
    return folder(spark, tmp_path_factory.mktemp("giving"), ce_interviews=units,
                  ce_expenditures=[{"newid": n, "ucc": u, "cost": c, "ref_yr": 2022, "ref_mo": m} for n, u, c, m in lines],
                  state_names=[{"state": 6, "s_names": "A"}, {"state": 7, "s_names": "B"}])


def test_giving_of_four_units(spark, giving):
    found = ce_giving.run_giving_features(spark, giving).select(
        "newid", "total_other", "total_relig", "total_educ", "total", "inc_quint", "inc_dec", "pct_relig", "pct_of_income")
    assert rows(found) == [(1, 50, 60, 0, 110, "q1", "d2", 60 / 110, 0.11), (2, 0, 0, 20, 20, "q2", "d3", 0, float("inf")),
                           (3, 0, 0, 0, 0, None, None, None, 0), (4, 0, 5, 0, 5, None, None, 1, 0.005)]
    assert rows(ce_giving.run_giving_in_month(spark, giving)) == [(-50000, 1, 30, 0, 100), (1, 10000, 10, 20, 100 / 3)]
    assert rows(ce_giving.run_giving_incidence(spark, giving)) == [
        ("all", None, None, 40, 0, 100), ("bucket", -50000, 1, 30, 0, 100), ("bucket", 1, 10000, 10, 0, 100)]
    assert rows(ce_giving.run_giving_annualised(spark, giving)) == [
        ("q1", 440, 240, 0, 200, 4000), ("q2", 80, 0, 80, 0, 0), (None,) * 6]
    assert rows(ce_giving.run_giving_by_state(spark, giving)) == [(6, "A", 11, 5), (7, "B", None, None)]


def test_ledger_of_four_units(spark, giving):
    assert rows(ce_ledger.run_monthly_spending_estimates(spark, giving)) == [
        (2022, 11, 800821, 1, 1, 10, 300), (2022, 11, 800831, 2, 1, 60, 600),
        (2022, 12, 800821, 1, 1, 50, 500), (2022, 12, 800841, 1, 1, 20, 600)]
    assert rows(ce_ledger.run_ledger_category_medians(spark, giving)) == [
        (800821, 2, 40, 20, 10), (800831, 2, 20, 30, 30), (800841, 1, 30, 20, 20)]
    assert rows(ce_ledger.run_income_rank_quintiles(spark, giving)) == [
        (1, 4000, 1 / 3, "q2", "q1"), (2, 0, 0, "q1", "q2"), (3, 8000, 1, "q5", "q5"), (4, 4000, 1 / 3, "q2", None)]


def test_food_by_unit_and_month(spark, tmp_path):
    units = [{"newid": 1, "finlwt21": 10.0, "fincbtxm": 18310.0, "fam_size": 2, "inc_rank": 0.5}, {"newid": 2, "fincbtxm": 18310.0, "fam_size": 2},
             {"newid": 3, "finlwt21": 5.0, "fincbtxm": 0.0, "fam_size": 9, "inc_rank": 1.0}]
    lines = [(1, 790240, 10.0, 2022, 1), (1, 790240, 5.0, 2022, 1), (1, 190904, None, 2022, 1), (1, 790410, None, 2022, 1),
             (1, 790410, 4.0, 2022, 1), (1, 800821, 9.0, 2022, 2), (1, 790240, 9.0, 2021, 1), (1, 790240, 9.0, 2022, None),
             (2, 790240, 9.0, 2022, 1), (3, 790240, 7.0, 2022, 3), (3, 790240, None, 2022, 3)]
    path = folder(spark, tmp_path, ce_interviews=units, ce_expenditures=[
        dict(zip(("newid", "ucc", "cost", "ref_yr", "ref_mo"), line)) for line in lines])
    found = ce_food.run_food_features(spark, path).select(
        "newid", "ref_mo", "groc_travel", "groc_home", "fah", "fam_size_grp", "inc_quint", "ppl", "ppl_rank", "ppl_quint")
    assert rows(found) == [(1, 1, 0, 15, 4, 2, "q3", 1, 0.5, "q3"), (3, 3, 0, 0, 0, 7, "q5", 0, 0, "q1")]


def test_mothers_hours(spark, tmp_path):
    names = ("year", "recwght", "sex", "famstat", "wkhrs", "empstat")
    people = [(1975, 1.0, 2, 1, -4, 2), (1997, 5.0, 2, 2, 61, 1), (1998, 1.0, 2, 1, 20, -8), (1998, 0.0, 2, 1, 9, 1),
              (1998, None, 2, 1, 9, 1), (1998, 1.0, 2, 1, -7, 1), (1998, 1.0, 2, 3, 9, 1), (1998, 1.0, 1, 1, 9, 1)]
    path = folder(spark, tmp_path, heritage_respondents=[dict(zip(names, p)) for p in people])
    assert rows(heritage.run_work_hours_by_era(spark, path)) == [(1975, 1, 45, 2), (2000, -8, 20, 1)]


def test_childcare_burden_of_four_families(spark, tmp_path):
    families = [(1, 0.0, 5.0, 1.0), (2, 18310.0, 732.4, 1.0), (3, 36620.0, None, 3.0), (4, 36620.0, 10986.0, 1.0)]
    path = folder(spark, tmp_path, cps_asec=[
        {"cpsidp": i, "year": 2022, "famsize": 2, "nchlt5": 1, "ftotval": income, "spmchxpns": cost, "spmwt": w}
        for i, income, cost, w in families] + [{"cpsidp": 5, "year": 2021, "famsize": 2, "ftotval": 1.0}])
    assert rows(cps.run_poverty_ratio_rank(spark, path)) == [(1, 0, 0), (2, 1, 1 / 3), (3, 2, 2 / 3), (4, 2, 2 / 3)]
    assert rows(cps.run_childcare_burden_crosstab(spark, path)) == [
        ("Fourth quintile", 75, 0, 0, 0, 0, 25), ("Second quintile", 0, 100, 0, 0, 0, 0)]
