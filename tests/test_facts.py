import datetime as dt
import math
import random

from pyspark.sql import functions as F

from evdemand.functions.columns import haversine_km
from evdemand.operators import anomalies, features, sessions, spatial, utilization
from evdemand.operators.facts import utilization_facts
from tests.conftest import rows
from tests.helpers import staged_event, station, stations_df

T = dt.datetime


def test_utilization_worked_example(spark):
    ev = staged_event(spark, [
        ("SESSION_START", "A", "2026-07-01T10:00:00+00:00", "s1", 10.0, 0.0, 20),
        ("HEARTBEAT", "A", "2026-07-01T10:14:59+00:00", "s1", 20.0, 1.0, 25),
        ("SESSION_END", "A", "2026-07-01T10:15:00+00:00", "s1", 0.0, 2.0, 30),
        ("SESSION_START", "A", "2026-07-01T10:05:00+00:00", "s2", 30.0, 0.0, 20),
    ])
    st = stations_df(spark, [station("A", cap=100.0, conn=4)])
    out = utilization.station_utilization(ev, st).collect()
    assert len(out) == 1
    r = out[0]
    assert r.timestamp_15min == T(2026, 7, 1, 10, 0)
    assert (r.active_sessions, r.avg_power_kw, r.peak_power_kw, r.total_power_kw) == (2, 20.0, 30.0, 60.0)
    assert (r.available_connectors, r.utilization_pct) == (2, 60.0)
    assert (r.hour_of_day, r.day_of_week, r.is_weekend) == (10, 3, False)


def test_utilization_unknown_station_and_zero_capacity(spark):
    ev = staged_event(spark, [
        ("HEARTBEAT", "X", "2026-07-04T10:00:00+00:00", "s1", 500.0, 0.0, 20),
        ("HEARTBEAT", "Z", "2026-07-05T10:00:00+00:00", "s2", 5.0, 0.0, 20),
    ])
    st = stations_df(spark, [station("Z", cap=0.0, conn=4)])
    got = {r.station_id: r for r in utilization.station_utilization(ev, st).collect()}
    assert got["X"].utilization_pct is None and got["X"].available_connectors is None
    assert got["Z"].utilization_pct is None and got["Z"].available_connectors == 3
    assert got["X"].is_weekend and got["Z"].day_of_week == 0


def test_utilization_rounds_exact_decimals_half_away(spark):
    # 0.1 + 0.2 + 0.3 + 0.45 is 1.05 exactly; the mean 0.2625 rounds to 0.26,
    # and utilization 1.05 / 10 * 100 = 10.5 stays 10.5.
    ev = staged_event(spark, [
        ("HEARTBEAT", "A", "2026-07-01T10:00:00+00:00", "s1", 0.1, 0.0, 1),
        ("HEARTBEAT", "A", "2026-07-01T10:01:00+00:00", "s1", 0.2, 0.0, 1),
        ("HEARTBEAT", "A", "2026-07-01T10:02:00+00:00", "s1", 0.3, 0.0, 1),
        ("HEARTBEAT", "A", "2026-07-01T10:03:00+00:00", "s1", 0.45, 0.0, 1),
    ])
    st = stations_df(spark, [station("A", cap=10.0)])
    r = utilization.station_utilization(ev, st).collect()[0]
    assert r.total_power_kw == 1.05
    assert r.avg_power_kw == 0.26
    assert r.utilization_pct == 10.5


def test_station_pairs_worked_example(spark):
    st = stations_df(spark, [station(n, lat=42.0 + 0.01 * i, lon=-71.0) for i, n in enumerate("ABCD")])
    out = {(r.focal_station_id, r.neighbor_station_id): r for r in spatial.station_pairs(st).collect()}
    assert len(out) == 10
    assert out[("A", "B")].distance_km == 1.112 and out[("A", "C")].distance_km == 2.224
    assert ("A", "D") not in out
    assert out[("A", "B")].neighbor_rank == 1 and out[("A", "C")].neighbor_rank == 2
    assert out[("B", "A")].neighbor_capacity_kw == 100.0


def _brute_force_pairs(points, radius):
    out = set()
    for a, (la, lo) in points.items():
        for b, (lb, lob) in points.items():
            if a == b:
                continue
            dlat, dlon = math.radians(lb - la), math.radians(lob - lo)
            h = math.sin(dlat / 2) ** 2 + math.cos(math.radians(la)) * math.cos(math.radians(lb)) * math.sin(dlon / 2) ** 2
            if 2 * 6371 * math.asin(min(1.0, math.sqrt(h))) <= radius:
                out.add((a, b))
    return out


def test_grid_join_equals_brute_force_anywhere(spark):
    rnd = random.Random(7)
    points = {}
    centres = [(42.3, -71.0), (89.99, 10.0), (-89.99, 0.0), (0.0, 179.99), (0.0, -179.99), (60.0, 0.0)]
    k = 0
    for la, lo in centres:
        for _ in range(25):
            lat = max(-90.0, min(90.0, la + rnd.uniform(-0.05, 0.05)))
            lon = lo + rnd.uniform(-0.08, 0.08)
            lon = (lon + 180.0) % 360.0 - 180.0
            points[f"P{k:03d}"] = (lat, lon)
            k += 1
    points["DUP"] = points["P000"]  # identical coordinates are neighbours at 0
    st = stations_df(spark, [station(n, lat=a, lon=b) for n, (a, b) in points.items()])
    got = set(rows(spatial.candidate_pairs(st, 3.0), "focal_station_id", "neighbor_station_id"))
    assert got == _brute_force_pairs(points, 3.0)
    assert ("DUP", "P000") in got


def test_pairs_of_few_stations_are_found_by_several_tasks(spark):
    st = spark.range(60).select(
        F.concat(F.lit("S"), "id").alias("station_id"), (F.lit(40.0) + F.col("id") * 0.02).alias("latitude"), F.lit(-74.0).alias("longitude"),
        F.lit(100.0).alias("max_capacity_kw"), F.lit(4).alias("total_connectors")).coalesce(1)
    found = spatial.candidate_pairs(st, 3.0).withColumn("task", F.spark_partition_id())
    assert found.count() == 2 * 59
    assert found.select("task").distinct().count() > 1


def _util_row(spark, data):
    return spark.createDataFrame(
        data,
        "station_id string, timestamp_15min timestamp_ntz, utilization_pct double, available_connectors int, "
        "total_power_kw double",
    )


def test_neighbour_features_worked_example(spark):
    slot = T(2026, 7, 1, 10)
    st = stations_df(spark, [
        station("A", lat=42.00), station("B", lat=42.01, cap=100.0), station("C", lat=42.02, cap=50.0),
    ])
    pairs = spatial.station_pairs(st)
    util = _util_row(spark, [("A", slot, 50.0, 2, 50.0), ("B", slot, 90.0, 1, 90.0), ("C", slot, 30.0, 3, 15.0)])
    got = {r.station_id: r for r in spatial.spatial_demand_features(util, pairs).collect()}
    a = got["A"]
    assert a.nearby_avg_utilization == 60.0
    assert abs(a.nearby_weighted_avg_utilization - 69.4344) < 1e-4
    assert a.nearby_station_count == 2
    assert abs(a.nearby_available_capacity_kw - 115.0) < 1e-9
    assert a.nearby_max_utilization == 90.0 and a.cluster_saturation_pct == 0.5
    assert a.nearest_neighbor_km == 1.112
    assert abs(a.isolation_score - 0.357326) < 1e-6


def test_neighbours_found_by_place_equal_those_of_the_pairs(spark):
    """Slots of several days, loads and capacities that are unknown, stations in one spot, and one without neighbours."""
    st = stations_df(spark, [station(f"S{i}", lat=42 + i // 2 * 0.009, lon=-71 + i % 3 * 0.02, cap=None if i == 4 else 50.0 + i)
                             for i in range(12)] + [station("SAME", lat=42.0), station("FAR", lat=10.0)])
    slots = [T(2026, 7, 1, 10), T(2026, 7, 1, 11), T(2026, 7, 2, 0)]
    util = _util_row(spark, [
        (name, slot, None if (i + k) % 5 == 0 else (i * 37 + k * 11) % 101 * 1.0, i % 4, 5.0 * i)
        for i, name in enumerate([*(f"S{i}" for i in range(12)), "SAME", "FAR", "UNKNOWN"])
        for k, slot in enumerate(slots) if (i + k) % 4])

    def rounded(df):
        return rows(df.select(*[F.round(c, 9).alias(c) if t == "double" else c for c, t in df.dtypes]))

    by_place = spatial.spatial_demand_features(util, stations=st)
    got = rounded(by_place)
    assert len(got) > 20 and got == rounded(spatial.spatial_demand_features(util, spatial.station_pairs(st)))
    joins = by_place._jdf.queryExecution().optimizedPlan().toString()
    assert "neighbor_station_id" not in joins  # no row for each pair of stations and slot


def test_fact_defaults_when_neighbours_idle(spark):
    slot = T(2026, 7, 1, 10)
    st = stations_df(spark, [station("A", lat=42.00), station("B", lat=42.01)])
    util = _util_row(spark, [("A", slot, 50.0, 2, 50.0)]).select(
        "station_id", "timestamp_15min", F.lit(1).cast("long").alias("active_sessions"),
        F.lit(1.0).alias("avg_power_kw"), F.lit(1.0).alias("peak_power_kw"), "total_power_kw",
        "available_connectors", "utilization_pct", F.lit(10).alias("hour_of_day"),
        F.lit(3).alias("day_of_week"), F.lit(False).alias("is_weekend"))
    feats = spatial.spatial_demand_features(util, spatial.station_pairs(st))
    empty_w = spark.createDataFrame([], "region_id string, reading_timestamp timestamp_ntz, temperature_c double, "
                                        "precipitation_mm double, wind_speed_kmh double")
    empty_p = spark.createDataFrame([], "zone_id string, pricing_timestamp timestamp_ntz, price_per_kwh_usd double, "
                                        "is_peak_hour boolean")
    r = utilization_facts(util, feats, st, empty_w, empty_p).collect()[0]
    assert (r.nearby_station_count, r.nearby_avg_utilization, r.nearest_neighbor_km, r.isolation_score) == (
        0, 0.0, 999.9, 1.0)
    assert r.temperature_c is None and r.price_per_kwh_usd is None


def test_session_pairing_minute_boundaries(spark):
    ev = staged_event(spark, [
        ("SESSION_START", "A", "2026-07-01T10:00:59+00:00", "s1", 1.0, 0.0, 20),
        ("SESSION_END", "A", "2026-07-01T10:01:01+00:00", "s1", 0.0, 5.0, 80),
        ("SESSION_START", "A", "2026-07-01T10:00:01+00:00", "s2", 1.0, 0.0, 20),
        ("SESSION_END", "A", "2026-07-01T10:00:59+00:00", "s2", 0.0, 5.0, 80),
        ("SESSION_START", "A", "2026-07-01T10:00:00+00:00", "s3", 1.0, 0.0, 20),
        ("SESSION_END", "A", "2026-07-02T10:00:00+00:00", "s3", 0.0, 5.0, 80),
        ("SESSION_START", "A", "2026-07-01T10:00:00+00:00", "s4", 1.0, 0.0, 20),
    ])
    out = rows(sessions.pair_sessions(ev), "session_id", "duration_minutes", "energy_kwh", "start_soc_pct",
               "end_soc_pct")
    assert out == [("s1", 1, 5.0, 20, 80)]


def test_session_revenue_uses_exact_price_stamp(spark):
    ev = staged_event(spark, [
        ("SESSION_START", "A", "2026-07-01T17:03:00+00:00", "s1", 1.0, 0.0, 20),
        ("SESSION_END", "A", "2026-07-01T17:40:00+00:00", "s1", 0.0, 20.0, 80),
        ("SESSION_START", "B", "2026-07-01T17:03:00+00:00", "s2", 1.0, 0.0, 20),
        ("SESSION_END", "B", "2026-07-01T17:40:00+00:00", "s2", 0.0, 20.0, 80),
    ])
    st = stations_df(spark, [station("A", zone="Z1"), station("B", zone="Z2")])
    weather = spark.createDataFrame([], "region_id string, reading_timestamp timestamp_ntz, temperature_c double, "
                                        "precipitation_mm double, wind_speed_kmh double")
    prices = spark.createDataFrame(
        [("Z1", T(2026, 7, 1, 17, 0, 0), 0.18, True), ("Z2", T(2026, 7, 1, 17, 0, 2), 0.18, True)],
        "zone_id string, pricing_timestamp timestamp_ntz, price_per_kwh_usd double, is_peak_hour boolean")
    out = {r.station_id: r for r in sessions.session_facts(sessions.pair_sessions(ev), st, weather, prices).collect()}
    assert abs(out["A"].estimated_revenue - 3.6) < 1e-12
    assert out["B"].estimated_revenue == 0.0 and out["B"].price_per_kwh_usd is None


def _facts(spark, data):
    return spark.createDataFrame(
        data,
        "station_id string, timestamp_15min timestamp_ntz, active_sessions long, total_power_kw double, "
        "utilization_pct double, cluster_saturation_pct double, nearby_station_count long",
    )


def test_anomaly_rules(spark):
    st = stations_df(spark, [station("A", cap=100.0), station("B", cap=100.0)])
    f = _facts(spark, [
        ("A", T(2026, 7, 1, 10, 0), 1, 110.0, 10.0, 0.0, 0),
        ("A", T(2026, 7, 1, 10, 15), 1, 111.0, 50.0, 0.0, 0),
        ("A", T(2026, 7, 1, 13, 0), 2, 0.0, 90.5, 0.0, 0),
        ("B", T(2026, 7, 1, 10, 0), 1, 95.0, 95.0, 0.8, 3),
        ("B", T(2026, 7, 1, 10, 15), 1, 95.0, 95.0, 1.0, 3),
        ("C", T(2026, 7, 1, 10, 15), 1, 5000.0, 95.0, 1.0, 0),
    ])
    out = rows(anomalies.anomaly_flags(f, st), "station_id", "detected_at", "anomaly_type")
    assert out == [
        ("A", T(2026, 7, 1, 10, 15), "CAPACITY_BREACH"),
        ("A", T(2026, 7, 1, 13, 0), "DEMAND_SPIKE"),
        ("A", T(2026, 7, 1, 13, 0), "GHOST_SESSION"),
        ("B", T(2026, 7, 1, 10, 15), "CLUSTER_OVERLOAD"),
    ]


def test_training_features_example(spark):
    base = T(2026, 7, 1)
    data = [("A", base + dt.timedelta(minutes=15 * i), float(u)) for i, u in enumerate([10, 20, 30, 40, 50])]
    f = spark.createDataFrame(data, "station_id string, timestamp_15min timestamp_ntz, utilization_pct double")
    out = features.lag_and_rolling(f).filter(F.col("util_lag_1h").isNotNull()).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.util_lag_15min, r.util_lag_1h, r.util_lag_1d, r.util_lag_1w) == (40.0, 10.0, None, None)
    assert r.rolling_24h_avg_util == 25.0 and r.rolling_7d_avg_util == 25.0
    assert abs(r.rolling_24h_std_util - 12.909944) < 1e-6


def test_trailing_windows_match_sliding_frames(spark):
    from pyspark.sql import Window

    rnd = random.Random(3)
    base = T(2026, 7, 1)
    data = []
    for s in ("A", "B"):
        for i in range(900):
            u = None if rnd.random() < 0.05 else round(rnd.uniform(0, 100), 1)
            data.append((s, base + dt.timedelta(minutes=15 * i), u))
    f = spark.createDataFrame(data, "station_id string, timestamp_15min timestamp_ntz, utilization_pct double")
    ours = features.lag_and_rolling(f)
    w = Window.partitionBy("station_id").orderBy("timestamp_15min")
    ref = f.select(
        "station_id", "timestamp_15min",
        F.avg("utilization_pct").over(w.rowsBetween(-96, -1)).alias("a96"),
        F.avg("utilization_pct").over(w.rowsBetween(-672, -1)).alias("a672"),
        F.stddev_samp("utilization_pct").over(w.rowsBetween(-96, -1)).alias("s96"),
    )
    j = ours.join(ref, ["station_id", "timestamp_15min"]).collect()
    assert len(j) == 1800
    for r in j:
        for a, b in ((r.rolling_24h_avg_util, r.a96), (r.rolling_7d_avg_util, r.a672),
                     (r.rolling_24h_std_util, r.s96)):
            assert (a is None and b is None) or abs(a - b) < 1e-6


def test_haversine_clamped(spark):
    df = spark.range(1).select(haversine_km(F.lit(90.0), F.lit(0.0), F.lit(-90.0), F.lit(0.0)).alias("d"))
    assert abs(df.collect()[0].d - math.pi * 6371) < 1e-6
