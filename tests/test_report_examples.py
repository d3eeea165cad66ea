"""Reports, dimensions and data tests on rows whose results are worked out by hand."""

import datetime as dt

import pytest
from helpers import station, stations_df

from evdemand.operators import dimensions, quality, reports
from tests.conftest import rows

FACTS = ("station_id string, timestamp_15min timestamp_ntz, utilization_pct double, active_sessions long, total_power_kw double, "
         "nearby_avg_utilization double, nearby_weighted_avg_utilization double, cluster_saturation_pct double, "
         "isolation_score double, day_of_week int, hour_of_day int")


def at(day, hour, minute=0):
    return dt.datetime(2026, 7, day, hour, minute)


def fact(station_id, time, pct):
    return (station_id, time, pct, 2, 30.0, 10.0, 12.0, 50.0, 0.5, time.isoweekday() % 7, time.hour)


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame([
        fact("A", at(5, 16, 45), 10.0), fact("A", at(5, 17), 90.0), fact("A", at(6, 21, 45), 50.0), fact("A", at(6, 22), 85.0),
        fact("B", at(5, 17), None), fact("B", at(5, 17, 15), 30.0), fact("gone", at(6, 3), 100.0)], FACTS)


@pytest.fixture(scope="module")
def known(spark):
    return dimensions.dim_station(stations_df(spark, [station("A", 42.0, -71.0), station("B", 44.0, -73.0), station("idle")]))


@pytest.fixture(scope="module")
def flags(spark):
    return spark.createDataFrame(
        [("B", at(5, 1), "ghost_session", "high", "x", False), ("A", at(5, 1), "ghost_session", "high", "x", False),
         ("A", at(6, 1), "demand_spike", "low", "y", False), ("A", at(7, 1), "demand_spike", "low", "z", True)],
        "station_id string, detected_at timestamp_ntz, anomaly_type string, severity string, description string, is_resolved boolean")


def test_snapshot_and_headline_figures(facts, known, flags):
    snapshot = reports.station_snapshot(facts, known)
    assert rows(snapshot, "station_id", "station_name", "timestamp_15min", "utilization_pct") == [
        ("A", "Hub A", at(6, 22), 85.0), ("B", "Hub B", at(5, 17, 15), 30.0)]
    assert rows(reports.network_kpis(snapshot, flags)) == [(2, 57.5, 1, 3, 43.0, -72.0)]
    nothing = reports.network_kpis(snapshot.limit(0), flags.limit(0))
    assert rows(nothing) == [(0, None, 0, 0, None, None)]


def test_open_anomalies_come_newest_first(flags):
    found = [(r.station_id, r.detected_at) for r in reports.active_anomalies(flags).collect()]
    assert found == [("A", at(6, 1)), ("A", at(5, 1)), ("B", at(5, 1))]


def test_series_of_chosen_stations_in_time_order(spark, facts, known):
    chosen = reports.station_series(spark, facts, known, ["B", "B", "gone", "' OR 1=1"]).collect()
    assert [(r.station_id, r.timestamp_15min, r.nearby_weighted_avg_utilization) for r in chosen] == [
        ("B", at(5, 17), 12.0), ("B", at(5, 17, 15), 12.0), ("gone", at(6, 3), 12.0)]
    assert [r.utilization_pct for r in reports.station_series(spark, facts, known).collect()] == [10.0, 90.0, 50.0, 85.0, None, 30.0]


def test_means_leave_out_missing_values_but_count_their_slots(facts):
    assert rows(reports.utilization_trend(facts)) == [(dt.date(2026, 7, 5), 130 / 3, 4), (dt.date(2026, 7, 6), 235 / 3, 3)]
    assert rows(reports.peak_hour_utilization(facts)) == [("A", 70.0, 2), ("B", 30.0, 2)]
    assert rows(reports.utilization_heatmap(facts)) == [
        ("A", 0, 16, 10.0, 1), ("A", 0, 17, 90.0, 1), ("A", 1, 21, 50.0, 1), ("A", 1, 22, 85.0, 1), ("B", 0, 17, 30.0, 2),
        ("gone", 1, 3, 100.0, 1)]


def test_geography_has_one_row_per_exact_combination(spark):
    register = stations_df(spark, [station("A"), station("B"), station("C", region="r1"), station("D", zone=None), station("E", zone=None)])
    places = dimensions.dim_geography(register).collect()
    assert sorted((r.grid_region, r.utility_zone or "") for r in places) == [("R1", ""), ("R1", "Z1"), ("r1", "Z1")]
    assert len({r.geo_key for r in places}) == 3


def test_range_violations_name_their_row(spark, facts):
    sessions = spark.createDataFrame(
        [("s1", "A", -0.1, 5), ("s2", "A", 0.0, 0), ("s3", "A", None, 1440), ("s4", "B", 1.0, 1441), ("s5", "B", 1.0, None)],
        "session_id string, station_id string, energy_kwh double, duration_minutes int")
    above = facts.unionByName(spark.createDataFrame([fact("A", at(9, 1), 100.1), fact("A", at(9, 2), -1.0)], FACTS))
    found = rows(quality.value_range_violations(sessions, above), "check_name", "session_id", "value")
    assert found == [("duration_out_of_range", "s2", 0.0), ("duration_out_of_range", "s4", 1441.0), ("negative_energy", "s1", -0.1),
                     ("utilization_out_of_range", None, -1.0), ("utilization_out_of_range", None, 100.1)]
