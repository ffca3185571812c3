"""Similar callers and caller retention against plain-Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random
from itertools import combinations

import pytest

from linewise.operators.similar_sets import similar_sets
from linewise.plans import calls
from table_folders import data_root


@pytest.fixture(params=["odd", "sf0.001"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def _similar(sets, least_size, similarity):
    found = {}
    for a, b in combinations(sorted(name for name, s in sets.items() if len(s) >= least_size), 2):
        shared = len(sets[a] & sets[b])
        if shared and shared / len(sets[a] | sets[b]) >= similarity:
            found[a, b] = shared, shared / len(sets[a] | sets[b])
    return found


@pytest.mark.parametrize("least_size, similarity", [(1, 0.5), (3, 0.6), (1, 1.0), (2, 0.1)])
def test_similar_sets(spark, least_size, similarity):
    rng = random.Random(5)
    sets = {f"o{i}": {f"m{int(rng.paretovariate(0.7)) % 40}" for _ in range(rng.randrange(1, 12))} for i in range(90)}
    sets |= {f"copy{i}": sets[f"o{i}"] for i in range(9)} | {"": {"", "m1"}}
    rows = [(owner, member) for owner, members in sets.items() for member in members] * 2 + [(None, "m1"), ("o1", None)]
    found = similar_sets(spark.createDataFrame(rows, "o string, m string"), "o", "m", least_size, similarity).collect()
    assert len(found) == len({(r.a, r.b) for r in found})
    assert {(r.a, r.b): (r.shared, r.similarity) for r in found} == _similar(sets, least_size, similarity)


def test_similar_callers(spark, data_dir):
    contacts = collections.defaultdict(set)
    for r in calls.parse_calls(spark, data_dir).collect():
        if r.caller != r.callee:
            contacts[r.caller].add(r.callee)
    for least, similarity in ((5, 0.5), (2, 0.2)):
        found = calls.similar_callers(spark, data_dir, least, similarity).collect()
        assert {(r.caller_a, r.caller_b): (r.shared, r.similarity) for r in found} == _similar(contacts, least, similarity)


def test_retention(spark, data_dir):
    weeks = collections.defaultdict(set)
    for r in calls.caller_daily_activity(spark, data_dir).collect():
        if r.day is not None:
            weeks[r.caller].add(r.day - dt.timedelta(r.day.weekday()))
    counts = collections.Counter((min(w), (week - min(w)).days // 7) for w in weeks.values() for week in w)
    found = calls.caller_retention(spark, data_dir).collect()
    assert {(r.first_week, r.weeks_later): (r.callers, r.share) for r in found} == {
        (first, later): (n, n / counts[first, 0]) for (first, later), n in counts.items()}
    assert len(found) == len(counts)
