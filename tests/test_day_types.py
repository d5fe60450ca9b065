"""Kinds of day: every promise about the grouping, checked on all diaries."""

import os
from collections import defaultdict

import numpy as np
import pytest

from test_expected_rows import table
from weightwise.plans.day_types import day_types
from weightwise.sources.tables import read_table


def profiles(records):
    weights, minutes, seen = {}, defaultdict(lambda: defaultdict(int)), set()
    for r in records.collect():
        if r.rectype == 2 and r.wt06 is not None and r.wt06 > 0:
            weights[r.caseid] = r.wt06
        elif r.rectype == 3 and r.activity is not None and r.duration is not None and (r.caseid, r.actline) not in seen:
            seen.add((r.caseid, r.actline))
            minutes[r.caseid][r.activity // 10000] += r.duration
    groups = sorted({g for own in minutes.values() for g in own})
    return groups, {c: (weights[c], np.array([100 * own[g] / sum(own.values()) for g in groups]))
                    for c, own in minutes.items() if c in weights and sum(own.values()) > 0}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_types_are_means_of_their_nearest_days(spark, data_root, tmp_path, name):
    records = read_table(spark, os.path.join(data_root, name), "time_use_records")
    groups, days = profiles(records)
    found = {r.caseid: r for r in day_types(records, str(tmp_path / "types")).collect()}
    assert found.keys() == days.keys()
    members = defaultdict(list)
    for case, r in found.items():
        members[r.day_type].append(days[case])
    assert sorted(members) == [1, 2, 3, 4, 5, 6]
    weight = {t: sum(w for w, _ in own) for t, own in members.items()}
    assert sorted(weight.values(), reverse=True) == [weight[t] for t in sorted(weight)]
    centres = {t: sum(w * p for w, p in own) / weight[t] for t, own in members.items()}
    elsewhere = 0.0
    for case, r in found.items():
        far = {t: np.linalg.norm(days[case][1] - c) for t, c in centres.items()}
        assert r.distance == pytest.approx(far[r.day_type], abs=1e-9)
        elsewhere += days[case][0] * (min(far.values()) < far[r.day_type] - 1e-9)
    assert elsewhere <= 0.001 * sum(weight.values())
    for r in spark.read.parquet(str(tmp_path / "types")).collect():
        assert r.pct_of_days == pytest.approx(100 * weight[r.day_type] / sum(weight.values()))
        assert r.pct_of_minutes == pytest.approx(centres[r.day_type][groups.index(r.major_group)], abs=1e-9)


@pytest.mark.parametrize("kinds", [0, 1, 3])
def test_fewer_kinds_of_day_than_types(spark, tmp_path, kinds):
    rows = [row for case in range(3 * kinds) for row in
            ({"caseid": case, "rectype": 2, "wt06": 1.0 + case % 3}, {"caseid": case, "rectype": 3, "actline": 1, "activity": 10101, "duration": 60},
             {"caseid": case, "rectype": 3, "actline": 2, "activity": 50101, "duration": 60 * (case // 3)})]
    found = day_types(table(spark, "time_use_records", rows), str(tmp_path / "types")).collect()
    assert len(found) == 3 * kinds and {r.day_type for r in found} == set(range(1, kinds + 1)) and all(r.distance == pytest.approx(0) for r in found)
    assert len({(r.caseid // 3, r.day_type) for r in found}) == kinds
