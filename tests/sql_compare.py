"""Comparing a Spark result with reference SQL run in DuckDB over the same tables."""

import os

SURVEY_TABLES = ["ce_interviews", "ce_expenditures", "ce_reference_persons", "time_use_records", "heritage_respondents",
                 "ecpp_children", "psid_families", "cps_asec", "state_names"]


def duck_query(data_dir, sql):
    """Run reference SQL in DuckDB over the folder's tables, registered as views."""
    import duckdb
    con = duckdb.connect()
    for t in SURVEY_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    import math
    if v is None:
        return None
    try:
        import pandas as pd
        if v is pd.NA or v is pd.NaT:
            return None
    except ImportError:
        pass
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float) and math.isnan(v):
            return None
    return v


def _same(a, b, rel, abs_tol):
    import math
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, expected, keys, rel=1e-9, abs_tol=1e-9):
    """Compare a Spark result with an expected pandas frame, ignoring row order."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns) or set(got.columns) == set(expected.columns), \
        (list(got.columns), list(expected.columns))
    expected = expected[list(got.columns)]
    assert len(got) == len(expected), (len(got), len(expected))

    def key_of(row):
        return tuple((v is None, str(v)) for v in (_norm(row[k]) for k in keys))

    g_rows = sorted((r for _, r in got.iterrows()), key=key_of)
    e_rows = sorted((r for _, r in expected.iterrows()), key=key_of)
    for g, e in zip(g_rows, e_rows):
        for c in got.columns:
            assert _same(g[c], e[c], rel, abs_tol), (c, dict(g), dict(e))
