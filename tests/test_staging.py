import datetime as dt

from pyspark.sql import functions as F

from evdemand.operators import staging
from tests.conftest import rows
from tests.helpers import message, messages_df


def test_latest_offset_wins(spark):
    msgs = [
        message(5, "HEARTBEAT", "S1", "2026-07-01T10:00:00.000000+00:00", power=10.0),
        message(9, "HEARTBEAT", "S1", "2026-07-01T10:00:00.000000+00:00", power=12.0),
    ]
    out = staging.stage_events(messages_df(spark, msgs))
    assert rows(out, "power_kw", "_kafka_offset") == [(12.0, 9)]


def test_timestamp_forms_are_utc_with_micros(spark):
    msgs = [
        message(1, "HEARTBEAT", "S1", "2026-07-01T10:00:00.123456+00:00"),
        message(2, "HEARTBEAT", "S2", "2026-07-01T10:00:00.123Z"),
        message(3, "HEARTBEAT", "S3", "2026-07-01T10:00:00.5"),
        message(4, "HEARTBEAT", "S4", "2026-07-01T12:00:00+02:00", create_time=dt.datetime(2026, 7, 1, 10)),
    ]
    out = dict(rows(staging.stage_events(messages_df(spark, msgs)), "station_id", "event_timestamp"))
    assert out["S1"] == dt.datetime(2026, 7, 1, 10, 0, 0, 123456)
    assert out["S2"] == dt.datetime(2026, 7, 1, 10, 0, 0, 123000)
    assert out["S3"] == dt.datetime(2026, 7, 1, 10, 0, 0, 500000)
    assert out["S4"] == dt.datetime(2026, 7, 1, 10, 0, 0)


def test_quarantine_reasons_and_partition_law(spark):
    ts = "2026-07-01T10:00:00+00:00"
    good = message(1, "HEARTBEAT", "S1", ts)
    data = [
        good,
        good,  # an exact repeat counts once
        (2, 0, "t", "S1", None, dt.datetime(2026, 7, 1)),
        (3, 0, "t", "S1", '{"event_type": "HEARTBEAT", "station', dt.datetime(2026, 7, 1)),
        (4, 0, "t", "S1", "[1, 2]", dt.datetime(2026, 7, 1)),
        message(5, "HEARTBEAT", ..., ts),
        message(6, "HEARTBEAT", 17, ts),
        message(7, "HEARTBEAT", "S1", None),
        message(8, "HEARTBEAT", "S1", "yesterday"),
        message(9, "HEARTBEAT", "S1", 12345),
        message(10, "heartbeat", "S1", ts, diag="x" * 2000),
    ]
    raw = messages_df(spark, data)
    q = dict(rows(staging.quarantine_messages(raw), "msg_offset", "reason"))
    assert q == {
        2: "null_value",
        3: "invalid_json",
        4: "invalid_json",
        5: "missing_field",
        6: "missing_field",
        7: "missing_field",
        8: "bad_timestamp",
        9: "bad_timestamp",
    }
    staged = staging.staged_rows(staging.parse_charger_messages(staging.distinct_messages(raw)))
    assert sorted(r[0] for r in staged.select("_kafka_offset").collect()) == [1, 10]
    # lower-case types are staged as given
    assert rows(staging.stage_events(raw), "event_type") == [("HEARTBEAT",), ("heartbeat",)]


def test_non_numbers_become_null_and_text_is_kept(spark):
    msgs = [message(1, "HEARTBEAT", " S1 ", "2026-07-01T10:00:00+00:00", power="n/a", soc=None,
                    user_id_hash=...)]
    out = staging.stage_events(messages_df(spark, msgs)).collect()[0]
    assert out.station_id == " S1 "
    assert out.power_kw is None and out.soc_pct is None and out.user_id_hash is None


def test_event_id_distinguishes_keys_and_null_session(spark):
    ts = "2026-07-01T10:00:00+00:00"
    msgs = [
        message(1, "HEARTBEAT", "S1", ts, session_id=None),
        message(2, "HEARTBEAT", "S1", ts, session_id=None, power=3.0),
        message(3, "HEARTBEAT", "S1", ts, session_id="a-b"),
        message(4, "HEARTBEAT", "S1-a", ts, session_id="b"),
    ]
    out = staging.stage_events(messages_df(spark, msgs))
    assert out.count() == 3
    assert out.select("event_id").distinct().count() == 3
    assert rows(out.filter(F.col("session_id").isNull()), "power_kw") == [(3.0,)]


def test_weather_normalization_and_staging(spark):
    # API bodies are made up for the test.
    bodies = [
        ("R1", dt.datetime(2026, 7, 1, 10, 0, 2), 200,
         '{"current": {"temperature_2m": 20.5, "precipitation": null, "wind_speed_10m": "n/a"}}'),
        ("R1", dt.datetime(2026, 7, 1, 10, 7, 0), 200,
         '{"current": {"temperature_2m": 21.0, "precipitation": 1.5, "wind_speed_10m": 3, "cloud_cover": 40}}'),
        ("R2", dt.datetime(2026, 7, 1, 10, 0, 1), 200, '{"latitude": 1}'),
        ("R3", dt.datetime(2026, 7, 1, 10, 0, 1), 500, '{"error": true}'),
        ("R4", dt.datetime(2026, 7, 1, 10, 0, 1), 200, '{"current": {"temp'),
    ]
    df = spark.createDataFrame(bodies, "region_id string, fetched_at timestamp_ntz, http_status int, body string")
    readings = staging.normalize_weather(df)
    got = {(r.region_id, r.fetched_at.minute): r for r in readings.collect()}
    assert len(got) == 3
    first = got[("R1", 0)]
    assert (first.temperature_c, first.precipitation_mm, first.wind_speed_kmh, first.cloud_cover_pct) == (
        20.5, None, None, 0)
    assert got[("R2", 0)].temperature_c == 0.0
    staged = {r.region_id: r for r in staging.stage_weather(readings).collect()}
    assert staged["R1"].temperature_c == 21.0 and staged["R1"].cloud_cover_pct == 40
    assert staged["R1"].reading_timestamp == dt.datetime(2026, 7, 1, 10, 0)
    assert staged["R1"]._kafka_timestamp == dt.datetime(2026, 7, 1, 10, 7, 0)


def test_price_staging(spark):
    files = [
        ("a", dt.datetime(2026, 7, 1, 10, 0, 5),
         '{"zone_id":"Z","timestamp":"2026-07-01T10:00:00.000000+00:00","price_per_kwh_usd":0.10,"is_peak_hour":null}'),
        ("b", dt.datetime(2026, 7, 1, 12, 0, 0),
         '{"zone_id":"Z","timestamp":"2026-07-01T10:00:00.000000+00:00","price_per_kwh_usd":"0.1200"}'),
        ("c", dt.datetime(2026, 7, 1, 10, 0, 5),
         '{"zone_id":"Z","timestamp":"2026-07-01T10:05:02.000000+00:00","price_per_kwh_usd":-0.01,"is_peak_hour":true}'),
        ("d", dt.datetime(2026, 7, 1, 10, 0, 5), '{"zone_id":"Z","timestamp":"bad","price_per_kwh_usd":0.1}'),
        ("e", dt.datetime(2026, 7, 1, 10, 0, 5), '{"zone_id":"Z","timestamp":"2026-07-01T10:10:00+00:00"}'),
    ]
    df = spark.createDataFrame(files, "source_file string, landed_at timestamp_ntz, content string")
    out = rows(staging.stage_grid_prices(df), "pricing_timestamp", "price_per_kwh_usd", "is_peak_hour")
    assert out == [
        (dt.datetime(2026, 7, 1, 10, 0), 0.12, False),
        (dt.datetime(2026, 7, 1, 10, 5, 2), -0.01, True),
    ]
