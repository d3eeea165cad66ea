import datetime as dt

import pytest
from pyspark.sql import functions as F

from evdemand.operators import incremental, profiles, quality, reports
from evdemand.operators.dimensions import dim_date_time
from evdemand.sources.prices import tariff_prices
from tests.conftest import rows

T = dt.datetime


def test_bands_are_strict(spark):
    snap = spark.createDataFrame([("A", 80.0), ("B", 80.1), ("C", 60.0), ("D", 60.5), ("E", None)],
                                 "station_id string, utilization_pct double")
    assert dict(rows(reports.utilization_bands(snap), "station_id", "band")) == {
        "A": "yellow", "B": "red", "C": "green", "D": "yellow", "E": "green"}


def test_revenue_rollup_levels_and_null_tier(spark):
    s = spark.createDataFrame(
        [("economy", "A", 1.0), ("economy", "A", 2.0), ("economy", "B", 3.0), (None, "C", 4.0), (" economy", "D", 5.0)],
        "pricing_tier string, station_id string, estimated_revenue double")
    out = rows(reports.revenue_by_station_tier(s), "grouping_level", "pricing_tier", "station_id", "revenue", "sessions")
    assert ("total", None, None, 15.0, 5) in out
    assert ("tier", None, None, 4.0, 1) in out
    assert ("station", None, "C", 4.0, 1) in out
    assert ("tier", "economy", None, 6.0, 3) in out
    assert ("tier", " economy", None, 5.0, 1) in out
    assert len(out) == 4 + 3 + 1


def test_revenue_per_charger_day(spark):
    s = spark.createDataFrame([("A", "c1", 30.0), ("A", "c2", 30.0), ("B", None, 5.0)],
                              "station_id string, charger_id string, estimated_revenue double")
    out = {r.station_id: r for r in reports.revenue_per_charger_day(s, dim_date_time(spark)).collect()}
    assert out["A"].calendar_days == 30 and out["A"].chargers == 2
    assert out["A"].revenue_per_charger_day == 1.0
    assert out["B"].revenue_per_charger_day is None


def test_calendar_defaults(spark):
    cal = dim_date_time(spark)
    assert cal.count() == 2880
    last = cal.agg(F.max("date_time_15min")).collect()[0][0]
    assert last == T(2026, 7, 30, 23, 45)
    r = cal.filter(F.col("date_time_15min") == F.lit("2026-07-05 00:00:00").cast("timestamp_ntz")).collect()[0]
    assert (r.day_of_week, r.day_name, r.time_period) == (0, "Sun", "overnight")


def test_tariff_prices(spark):
    zones = spark.createDataFrame([("NATIONAL_GRID",), ("NSTAR",), (None,)], "zone_id string")
    out = tariff_prices(zones, T(2026, 7, 1), T(2026, 7, 2), {"NATIONAL_GRID": -0.005})
    assert out.count() == 2 * 288
    ng = dict(rows(out.filter("zone_id = 'NATIONAL_GRID' and minute(pricing_timestamp) = 0")
                   .select(F.hour("pricing_timestamp").alias("h"), "price_per_kwh_usd"), "h", "price_per_kwh_usd"))
    assert [ng[h] for h in (5, 6, 16, 20, 21, 22)] == [0.055, 0.095, 0.175, 0.175, 0.095, 0.055]


def test_checks_on_planted_faults(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), (None, 2.0), ("b", -1.0)], "k string, v double")
    assert rows(quality.check_not_null(df, "t", ["k", "v"]), "column_name", "violations") == [("k", 1), ("v", 1)]
    assert rows(quality.check_unique(df, "t", "k"), "key_value", "occurrences") == [("a", 2)]
    ev = spark.createDataFrame([("HEARTBEAT",), ("heartbeat",), (None,), ("heartbeat",)], "event_type string")
    assert rows(quality.check_accepted_values(ev, "t", "event_type", quality.ACCEPTED_EVENT_TYPES),
                "value", "occurrences") == [("heartbeat", 2)]
    child = spark.createDataFrame([("s1", "A"), ("s2", "Z"), ("s3", None)], "session_id string, station_id string")
    parent = spark.createDataFrame([("A",)], "station_id string")
    assert rows(quality.check_relationship(child, parent, "station_id"), "session_id") == [("s2",)]
    pairs = spark.createDataFrame([("A", "B", 1.0), ("B", "A", 1.02), ("A", "C", 2.0)],
                                  "focal_station_id string, neighbor_station_id string, distance_km double")
    assert rows(quality.check_pair_symmetry(pairs), "focal_station_id") == [("A",), ("B",)]


def test_symmetry_shuffles_pairs_once_and_compares_repeated_ones(spark):
    pairs = spark.createDataFrame(
        [("A", "B", 1.0), ("B", "A", 1.0), ("B", "A", 1.5), ("C", "A", 2.0), ("A", "C", 2.5), ("C", "D", 1.0), (None, "A", 1.0),
         ("A", None, 3.0), ("E", "F", None), ("F", "E", 1.0)],
        "focal_station_id string, neighbor_station_id string, distance_km double")
    out = quality.check_pair_symmetry(pairs)
    assert rows(out, *out.columns) == [("A", "B", 1.0, 1.5), ("A", "C", 2.5, 2.0), ("B", "A", 1.5, 1.0), ("C", "A", 2.0, 2.5)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1


def test_freshness_uses_given_clock(spark):
    raw = spark.createDataFrame([(T(2026, 7, 30, 20, 0),), (T(2026, 7, 31, 2, 0),), (T(2026, 7, 31, 2, 0, 1),)],
                                "create_time timestamp_ntz")
    r = quality.check_freshness(raw, T(2026, 7, 31, 2, 0), 6).collect()[0]
    assert (r.recent_rows, r.passed) == (2, True)
    r = quality.check_freshness(raw, T(2026, 8, 5), 6).collect()[0]
    assert (r.recent_rows, r.passed) == (0, False)


def test_merge_upsert_laws(spark):
    target = spark.createDataFrame([("a", None, 1), ("b", "x", 2), ("c", "y", 3)], "k1 string, k2 string, v int")
    updates = spark.createDataFrame([("a", None, 10), ("d", "z", 4)], "k1 string, k2 string, v int")
    once = incremental.merge_upsert(target, updates, ["k1", "k2"])
    twice = incremental.merge_upsert(once, updates, ["k1", "k2"])
    assert rows(once) == rows(twice) == [("a", None, 10), ("b", "x", 2), ("c", "y", 3), ("d", "z", 4)]
    dup = updates.unionByName(updates)
    with pytest.raises(incremental.DuplicateKeyError):
        incremental.merge_upsert(target, dup, ["k1", "k2"])


def test_high_water_selection(spark):
    src = spark.createDataFrame([(T(2026, 7, 1),), (T(2026, 7, 2),), (T(2026, 7, 3),)], "ts timestamp_ntz")
    empty = src.limit(0)
    assert incremental.incremental_select(src, empty, "ts").count() == 3
    tgt = src.filter("ts <= '2026-07-02'")
    assert rows(incremental.incremental_select(src, tgt, "ts")) == [(T(2026, 7, 3),)]
    assert rows(incremental.lookback_select(src, tgt, "ts", "ts", dt.timedelta(days=1))) == [
        (T(2026, 7, 2),), (T(2026, 7, 3),)]


def test_approximate_profiles(spark):
    data = [("A", T(2026, 7, 1, 0, 0) + dt.timedelta(seconds=i), f"s{i % 1000}") for i in range(5000)]
    ev = spark.createDataFrame(data, "station_id string, event_timestamp timestamp_ntz, session_id string")
    r = profiles.approx_daily_sessions(ev).collect()[0]
    assert r.events == 5000 and abs(r.sessions_estimate - 1000) <= 20
    f = spark.createDataFrame([("A", float(i)) for i in range(1, 1001)], "station_id string, utilization_pct double")
    q = profiles.approx_utilization_quantiles(f).collect()[0]
    assert q.n_values == 1000 and abs(q.p50 - 500) <= 10 and abs(q.p90 - 900) <= 10 and abs(q.p99 - 990) <= 10


def test_late_event_profile(spark):
    ev = spark.createDataFrame(
        [("A", T(2026, 7, 1, 10), T(2026, 7, 1, 10, 0, 1, 900000)), ("A", T(2026, 7, 1, 11), T(2026, 7, 3, 12)),
         ("A", T(2026, 7, 1, 12), T(2026, 7, 1, 11, 59, 58, 500000))],
        "station_id string, event_timestamp timestamp_ntz, _kafka_timestamp timestamp_ntz")
    r = profiles.late_event_profile(ev).collect()[0]
    assert (r.events, r.late_events, r.very_late_events) == (3, 1, 1)
    assert r.max_delay_seconds == 2 * 86400 + 3600


def test_merge_into_table_rewrites_touched_partitions(spark):
    import os
    import tempfile

    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    schema = "k string, d date, v int"
    d1, d2 = dt.date(2026, 7, 1), dt.date(2026, 7, 2)
    incremental.merge_into_table(spark, path, spark.createDataFrame([("a", d1, 1), ("b", d2, 2)], schema), ["k"], "d")
    updates = spark.createDataFrame([("a", d1, 10), ("c", d1, 3)], schema)
    incremental.merge_into_table(spark, path, updates, ["k"], "d")
    incremental.merge_into_table(spark, path, updates, ["k"], "d")
    got = rows(spark.read.parquet(path), "k", "v")
    assert got == [("a", 10), ("b", 2), ("c", 3)]
    with pytest.raises(incremental.DuplicateKeyError):
        incremental.merge_into_table(spark, path, updates.unionByName(updates), ["k"], "d")
    assert rows(spark.read.parquet(path), "k", "v") == got


def test_session_estimates_of_quiet_stations_are_close(spark):
    ev = spark.range(48000).selectExpr(
        "concat('S', id div 8) station_id", "timestamp_ntz'2026-07-01 10:00:00' event_timestamp", "concat('sess-', id) session_id")
    assert profiles.approx_daily_sessions(ev).where("abs(sessions_estimate - 8) > 0.8 or events <> 8").count() == 0
