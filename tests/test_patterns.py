"""Frequent sequences and sets against listing every one that rows hold."""

import os
from collections import defaultdict
from itertools import combinations
from math import prod

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from weightwise.operators.patterns import frequent_sequences
from weightwise.plans.common_patterns import run_shopping_sequences, run_spending_baskets


def every_sequence(rows, longest):
    """Rows and weight of each sequence, by taking any items out of every row."""
    found = defaultdict(lambda: [0, 0.0])
    for items, w in rows:
        for s in {s for n in range(1, longest + 1) for s in combinations(items, n)}:
            found[s][0] += 1
            found[s][1] += w
    return found


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.lists(st.integers(1, 4), max_size=7), st.integers(1, 5).map(float)), min_size=1, max_size=12),
       within=st.sampled_from([None, 2]))
def test_any_rows(spark, rows, within):
    least = 0.3 * sum(w for _, w in rows)
    found = frequent_sequences(spark.createDataFrame(rows, "items array<int>, w double"), "items", "w", least, within)
    want = {s: (n, pytest.approx(w)) for s, (n, w) in every_sequence(rows, 7).items() if w >= least and (within is None or within in s)}
    assert {s: tuple(f) for s, f in found.items()} == want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_shopping_sequences(spark, data_root, name):
    d = os.path.join(data_root, name)
    people, lines = {}, defaultdict(dict)
    for r in spark.read.parquet(f"{d}/time_use_records.parquet").collect():
        if r.rectype == 2 and r.wt06 is not None and r.wt06 > 0:
            people[r.caseid] = r.wt06
        elif r.rectype == 3 and r.actline is not None and r.activity is not None:
            lines[r.caseid][r.actline] = r.activity
    days = [([own[i] for i in sorted(own)], people[case]) for case, own in lines.items() if case in people and 70101 in own.values()]
    total = sum(w for _, w in days)
    found = {tuple(map(int, r.sequence.split(">"))): r for r in run_shopping_sequences(spark, d).collect()}
    assert found and all(r.length == len(s) and 70101 in s and r.support >= 0.1 for s, r in found.items())
    pairs = every_sequence(days, 2)
    assert {s for s in found if len(s) == 2} == {s for s, (_, w) in pairs.items() if len(s) == 2 and 70101 in s and w / total >= 0.1}

    def holds(items, s):
        rest = iter(items)
        return all(code in rest for code in s)
    for s, r in found.items():
        some = [w for items, w in days if holds(items, s)]
        assert (r.diaries, r.support) == (len(some), pytest.approx(sum(some) / total))
    codes = {c for s in found for c in s}
    for s in [s for s in found if len(s) == max(map(len, found))]:  # nothing longer is frequent
        for longer in {s[:i] + (c,) + s[i:] for c in codes for i in range(len(s) + 1)}:
            assert sum(w for items, w in days if holds(items, longer)) / total < 0.1


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_spending_baskets(spark, data_root, name):
    d = os.path.join(data_root, name)
    weights = {r.newid: r.finlwt21 for r in spark.read.parquet(f"{d}/ce_interviews.parquet").collect() if r.finlwt21 is not None and r.finlwt21 > 0}
    sets = defaultdict(set)
    for r in spark.read.parquet(f"{d}/ce_expenditures.parquet").collect():
        if r.cost is not None and r.cost > 0 and r.newid in weights:
            sets[r.newid].add(r.ucc)
    total = sum(weights.values())

    def support(s):
        some = [weights[u] for u, own in sets.items() if own.issuperset(s)]
        return len(some), sum(some) / total
    single = {c: support([c])[1] for c in set().union(*sets.values())}
    level, want = [(c,) for c in sorted(single) if single[c] >= 0.05], {}
    while level:
        longer = [s + (c,) for s in level for c in sorted(single) if c > s[-1] and single[c] >= 0.05]
        level = [s for s in longer if support(s)[1] >= 0.05]
        for s in level:
            n, share = support(s)
            if (lift := share / prod(single[c] for c in s)) > 1.001:
                want["+".join(map(str, s))] = (len(s), n, pytest.approx(share), pytest.approx(lift))
    assert {r.categories: tuple(r)[1:] for r in run_spending_baskets(spark, d).collect()} == want


def test_empty_tables(spark, small_dir, tmp_path):
    for name in ("time_use_records", "ce_interviews", "ce_expenditures"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert run_shopping_sequences(spark, str(tmp_path)).collect() == run_spending_baskets(spark, str(tmp_path)).collect() == []
