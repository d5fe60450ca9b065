"""Hidden cells against what solving the table's equations gives away."""

import os
from collections import defaultdict

import numpy as np
import pytest

from weightwise.operators.disclosure import further_hidden, revealed
from weightwise.plans.ce_giving import run_giving_features
from weightwise.plans.ce_release import run_giving_release_table


def solvable(hidden):
    """The hidden cells that the sums along rows and columns determine."""
    hidden = sorted(hidden, key=str)
    lines = sorted({(i, c[i]) for c in hidden for i in (0, 1)}, key=str)
    equations = np.array([[float(c[i] == name) for c in hidden] for i, name in lines]).reshape(len(lines), len(hidden))
    # Totals have the other sign, which the rank does not see: turning a line's and a column's signs leaves a cell's equations alike.
    rank = np.linalg.matrix_rank(equations) if hidden else 0
    return {c for i, c in enumerate(hidden) if np.linalg.matrix_rank(np.vstack([equations, np.eye(len(hidden))[i]])) == rank}


@pytest.mark.parametrize("seed", range(30))
def test_random_tables(seed):
    draw = np.random.default_rng(seed)
    cells = [(r, c) for r in range(6) for c in "abcd"]
    kinds = draw.choice(["small", "other", "none"], len(cells), p=[0.2, 0.6, 0.2])
    small = {c for c, k in zip(cells, kinds) if k == "small"}
    others = [c for c, k in zip(cells, kinds) if k == "other"]
    assert revealed(small) == solvable(small)
    extra = further_hidden(small, others)
    lost = solvable(small | set(others)) & small
    assert solvable(small | extra) & small == lost
    assert all(solvable(small | extra - {c}) & small != lost for c in extra)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_whole_table(spark, data_root, name):
    d = os.path.join(data_root, name)
    states = {r.state for r in spark.read.parquet(f"{d}/state_names.parquet").collect()}
    n, total = defaultdict(int), defaultdict(float)
    for r in run_giving_features(spark, d).collect():
        state = int(r.state) if r.state and r.state.strip() else None
        if r.total > 0 and r.finlwt21 is not None and r.finlwt21 > 0 and r.inc_quint is not None and state in states:
            for cell in [(s, q) for s in (state, None) for q in (r.inc_quint, None)]:
                n[cell] += 1
                total[cell] += r.finlwt21
    found = {(r.state, r.inc_quint): r for r in run_giving_release_table(spark, d).collect()}
    assert found.keys() == {(s, q) for s in [None, *states] for q in [None, "q1", "q2", "q3", "q4", "q5"]}
    small = {c for c, r in found.items() if r.status == "small"}
    extra = {c for c, r in found.items() if r.status == "extra"}
    assert small == {c for c in found if 0 < n[c] < 10}
    for cell, r in found.items():
        assert r.households == (pytest.approx(total[cell]) if r.status == "shown" else None)
    assert all(n[c] >= 10 for c in extra)
    assert not solvable(small | extra) & small
    assert all(solvable(small | extra - {c}) & small for c in extra)
