"""Property tests with generated inputs."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from evdemand.operators import incremental, spatial
from tests.conftest import rows
from tests.helpers import station, stations_df

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["a", "b", "c", None])
table = st.lists(st.tuples(keys, keys, st.integers(0, 9)), max_size=8)


@SETTINGS
@given(target=table, updates=table)
def test_upsert_is_idempotent_and_counts(spark, target, updates):
    schema = "k1 string, k2 string, v int"
    seen = {}
    for k1, k2, v in updates:
        seen[(k1, k2)] = v
    upd = [(k1, k2, v) for (k1, k2), v in seen.items()]
    t = spark.createDataFrame(target, schema)
    u = spark.createDataFrame(upd, schema)
    once = incremental.merge_upsert(t, u, ["k1", "k2"])
    twice = incremental.merge_upsert(once, u, ["k1", "k2"])
    assert rows(once) == rows(twice)
    kept = [r for r in target if (r[0], r[1]) not in seen]
    assert once.count() == len(kept) + len(upd)


points = st.lists(
    st.tuples(st.floats(-89.9, 89.9), st.floats(-179.9, 179.9)), min_size=2, max_size=12
)


def _brute(pts, radius):
    out = set()
    for i, (la, lo) in enumerate(pts):
        for j, (lb, lob) in enumerate(pts):
            if i == j:
                continue
            dlat, dlon = math.radians(lb - la), math.radians(lob - lo)
            h = math.sin(dlat / 2) ** 2 + math.cos(math.radians(la)) * math.cos(math.radians(lb)) * math.sin(
                dlon / 2) ** 2
            if 2 * 6371 * math.asin(min(1.0, math.sqrt(h))) <= radius:
                out.add((f"P{i}", f"P{j}"))
    return out


@SETTINGS
@given(base=points, jitter=st.lists(st.tuples(st.floats(-0.02, 0.02), st.floats(-0.02, 0.02)), min_size=12,
                                     max_size=12))
def test_grid_join_equals_brute_force(spark, base, jitter):
    # cluster half of the points around the first one so pairs exist
    pts = [base[0]] + [
        (max(-90.0, min(90.0, base[0][0] + dy)), base[0][1] + dx) if i % 2 else p
        for i, (p, (dy, dx)) in enumerate(zip(base[1:], jitter))
    ]
    df = stations_df(spark, [station(f"P{i}", lat=a, lon=b) for i, (a, b) in enumerate(pts)])
    got = set(rows(spatial.candidate_pairs(df, 3.0), "focal_station_id", "neighbor_station_id"))
    assert got == _brute(pts, 3.0)
