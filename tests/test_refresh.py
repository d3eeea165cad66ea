"""Incremental refresh over small made-up messages: the stored tables equal a rebuild."""

import datetime as dt
import os
import tempfile

from evdemand.operators import staging
from evdemand.plans import refresh
from evdemand.plans.inputs import Tables
from tests.helpers import message, messages_df, station, stations_df


def _folder(spark, messages):
    folder = tempfile.mkdtemp(prefix="run-")
    # Two stations far apart, so none has a neighbour.
    stations = stations_df(spark, [station("S1", cap=50.0), station("S2", lat=10.0)])
    weather = spark.createDataFrame([], "region_id string, fetched_at timestamp_ntz, http_status int, body string")
    prices = spark.createDataFrame([], "source_file string, landed_at timestamp_ntz, content string")
    for name, df in {"charger_messages": messages_df(spark, messages), "stations": stations, "weather_responses": weather,
                     "grid_price_files": prices}.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _assert_same(a, b):
    b = b.select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reused_session_vanished_flag_and_no_neighbours(spark):
    late = dt.datetime(2026, 7, 12)
    folder = _folder(spark, [
        message(1, "SESSION_START", "S1", "2026-07-01T10:00:00Z", "sess-a", power=90.0),
        message(2, "SESSION_END", "S1", "2026-07-01T11:00:00Z", "sess-a", power=0.0, energy=9.0),
        # Nine days later the id comes back.
        message(3, "SESSION_START", "S1", "2026-07-10T10:00:00Z", "sess-a"),
        message(4, "SESSION_END", "S1", "2026-07-10T12:00:00Z", "sess-a", power=0.0, energy=5.0),
        # A heartbeat without power is flagged until its re-measured copy arrives.
        message(5, "HEARTBEAT", "S2", "2026-07-02T09:00:00Z", "sess-b", power=0.0),
        message(6, "HEARTBEAT", "S2", "2026-07-02T09:00:00Z", "sess-b", power=8.0, create_time=late)])
    store = refresh.incremental_refresh(spark, folder, cutoffs=(dt.datetime(2026, 7, 5), dt.datetime(2026, 7, 11)))
    t = Tables(spark, folder)
    for path, whole in {store.sessions: t.session_facts, store.flags: t.anomaly_flags, store.facts: t.utilization_facts,
                        store.spatial: t.spatial_features}.items():
        _assert_same(refresh.read_stored(spark, path, refresh.PARTITION_COLUMNS), whole)


def test_text_beyond_a_json_object_is_quarantined(spark):
    good = message(1, "HEARTBEAT", "S1", "2026-07-01T10:00:00Z", note={"a": "}"})
    texts = [good[4], good[4] + " \n", good[4] + " x", good[4] + good[4], good[4].replace('"', "'"), "", "  ",
             good[4].replace("10.0", "NaN")]
    rows = messages_df(spark, [(k, *good[1:4], text, good[5]) for k, text in enumerate(texts)])
    reasons = {r.msg_offset: r.reason for r in staging.parse_charger_messages(rows).collect()}
    assert reasons == {0: None, 1: None, **{k: "invalid_json" for k in range(2, 8)}}
