"""Session audits and maintained tables on small tables, made up for the tests."""

import datetime as dt

import pytest

from evdemand.operators import audits, incremental, spatial
from evdemand.operators.sessions import pair_sessions
from evdemand.plans.warehouse import Warehouse
from tests.conftest import rows
from tests.helpers import staged_event, station, stations_df

START, BEAT, END = "SESSION_START", "HEARTBEAT", "SESSION_END"


def at(hour, minute=0):
    return dt.datetime(2026, 7, 1, hour, minute)


def events(spark, *readings):
    """Events of (type, time as hh:mm, session, power, energy) at station A."""
    return staged_event(spark, [(kind, "A", f"2026-07-01T{t}:00Z", session, power, energy, 20)
                                for kind, t, session, power, energy in readings])


def test_a_session_can_stall_twice_and_others_do_not_matter(spark):
    e = events(
        spark, (START, "08:00", "s", 0.0, 0.0), (BEAT, "08:10", "s", 0.0, 0.0), (BEAT, "08:20", "s", 7.0, 1.0),
        (BEAT, "08:30", "s", 0.0, 1.0), (BEAT, "08:35", "s", None, 1.0), (END, "08:45", "s", 0.0, 1.0),
        (BEAT, "08:05", "busy", 9.0, 1.0), (START, "09:00", "short", 0.0, 0.0), (END, "09:14", "short", 0.0, 0.0),
        (BEAT, "10:00", None, 0.0, 0.0), (BEAT, "11:00", None, 0.0, 0.0))
    got = rows(audits.stuck_connectors(e), "session_id", "stall_start", "stall_end", "stalled_minutes", "zero_readings")
    assert got == [("s", at(8), at(8, 20), 20.0, 2), ("s", at(8, 30), at(8, 45), 15.0, 1)]


def test_unbilled_sessions_name_the_first_reason(spark):
    e = events(
        spark, (START, "08:00", "paired", 5.0, 0.0), (END, "09:00", "paired", 0.0, 5.0),
        (BEAT, "08:07", "no start", 5.0, 2.0), (END, "08:30", "no start", 0.0, 4.0),
        (START, "08:00", "no end", 5.0, 3.0), (START, "08:00", "nothing", 5.0, 0.0),
        (START, "08:00", "backwards", 5.0, 1.0), (END, "07:00", "backwards", 5.0, 1.0))
    prices = spark.createDataFrame([("Z1", at(8, 5), 0.5)], "zone_id string, pricing_timestamp timestamp_ntz, price_per_kwh_usd double")
    got = audits.unbilled_sessions(e, pair_sessions(e), stations_df(spark, [station("A")]), prices)
    assert rows(got, "session_id", "reason", "estimated_revenue") == [
        ("backwards", "bad_duration", 0.0), ("no end", "no_end", 0.0), ("no start", "no_start", 2.0)]


def test_power_is_integrated_over_the_whole_session(spark):
    e = events(spark, (START, "08:00", "s", 10.0, 0.0), (BEAT, "08:30", "s", 10.0, 0.0), (END, "09:00", "s", 99.0, 12.0),
               (START, "10:00", "blind", None, 0.0), (END, "11:00", "blind", None, 50.0))
    got = rows(audits.meter_reconciliation(e, pair_sessions(e)))
    assert got == [("A", dt.date(2026, 7, 1), 1, 12.0, 10.0, 1.2)]


def test_spillover_counts_missing_slots_as_idle(spark):
    util = spark.createDataFrame(
        [("A", at(8), 90.0), ("B", at(8, 15), 10.0), ("A", at(8, 15), 20.0), ("A", at(8, 30), 85.0), ("B", at(8, 30), None),
         ("A", at(9), 95.0)], "station_id string, timestamp_15min timestamp_ntz, utilization_pct double")
    pairs = spark.createDataFrame([("A", "B", 50.0, 1.0), ("A", "C", 0.0, 1.0), ("B", "A", 50.0, 1.0)],
                                  "focal_station_id string, neighbor_station_id string, neighbor_capacity_kw double, distance_km double")
    got = rows(spatial.neighbor_spillover(util, pairs).drop("distance_km"))
    assert got == [("A", "B", 1, 1, 0, 0, 1.0, None)]


def test_spillover_found_by_place_equals_that_of_the_pairs(spark):
    """Stations in one spot, one listed twice, ones without capacity or reports, gaps and unknown loads."""
    register = [station(f"S{i}", lat=42 + i // 2 * 0.009, lon=-71 + i % 3 * 0.02, cap=None if i == 4 else 50.0 * (i != 5))
                for i in range(12)]
    st = stations_df(spark, [*register, register[3], station("SAME"), station("IDLE", lat=42.01), station("FAR", lat=10.0)])
    util = spark.createDataFrame(
        [(name, at(8 + k // 4, k % 4 * 15), None if (i + k) % 7 == 0 else (i * 37 + k * 29) % 101 * 1.0)
         for i, name in enumerate([*(f"S{i}" for i in range(12)), "SAME", "FAR", "UNKNOWN"]) for k in range(24) if (i * k) % 5 != 1],
        "station_id string, timestamp_15min timestamp_ntz, utilization_pct double")
    by_place, by_pair = spatial.neighbor_spillover(util, stations=st), spatial.neighbor_spillover(util, spatial.station_pairs(st))
    got = rows(by_place)
    assert len(got) > 20 and got == rows(by_pair)
    per_slot = ["Join LeftOuter, ((neighbor_station_id" in df._jdf.queryExecution().optimizedPlan().toString()
                for df in (by_place, by_pair)]
    assert per_slot == [False, True]  # only the latter has a row for each pair of stations and slot


def test_booked_price_is_the_one_known_at_the_end(spark):
    facts = spark.createDataFrame(
        [("s", "A", at(8, 1), at(9), 10.0, 0.3), ("late", "A", at(10), at(11), 10.0, 0.4), ("same", "A", at(12), at(13), 1.0, None)],
        "session_id string, station_id string, session_start timestamp_ntz, session_end timestamp_ntz, energy_kwh double, "
        "price_per_kwh_usd double")
    readings = spark.createDataFrame(
        [("Z1", at(8), at(8), 0.2), ("Z1", at(8), at(9), 0.25), ("Z1", at(8), at(10), 0.3), ("Z1", at(10), at(12), 0.4)],
        "zone_id string, pricing_timestamp timestamp_ntz, landed_at timestamp_ntz, price_per_kwh_usd double")
    booked = audits.with_booked_price(facts, stations_df(spark, [station("A")]), readings)
    got = rows(audits.revenue_restatements(booked), "session_id", "booked_price", "final_price", "revenue_change")
    assert got == [("late", None, 0.4, 4.0), ("s", 0.25, 0.3, 0.5)]


def _table(spark, *values):
    return spark.createDataFrame(list(values), "k string, t timestamp_ntz, v int")


def test_merged_table_is_kept_up_to_date(spark):
    store = Warehouse(spark)
    assert store.merge("x", _table(spark), ["k", "t"], "t").count() == 0
    store.merge("x", _table(spark, ("a", at(1), 1), ("b", at(2), 1)), ["k", "t"], "t")
    new = _table(spark, ("a", at(1), 2), ("c", at(1) + dt.timedelta(days=1), 3))
    for _ in range(2):  # the second run changes nothing
        assert rows(store.merge("x", new, ["k", "t"], "t"), "k", "v") == [("a", 2), ("b", 1), ("c", 3)]


def test_interrupted_swap_is_repeated(spark, monkeypatch):
    store = Warehouse(spark)
    store.merge("x", _table(spark, ("a", at(1), 1), ("b", at(2), 1)), ["k", "t"], "t")
    swap = incremental.overwrite_partitions

    def crash(*args):
        raise RuntimeError("made-up crash before the swap")

    monkeypatch.setattr(incremental, "overwrite_partitions", crash)
    with pytest.raises(RuntimeError):
        store.merge("x", _table(spark, ("a", at(1), 2)), ["k", "t"], "t")
    monkeypatch.setattr(incremental, "overwrite_partitions", swap)
    after = store.merge("x", _table(spark, ("b", at(2), 5)), ["k", "t"], "t")
    assert rows(after, "k", "v") == [("a", 2), ("b", 5)]
