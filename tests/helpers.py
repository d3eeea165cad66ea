"""Builders of small input tables for the tests."""

import datetime as dt
import json

STATION_FIELDS = [
    "station_id", "station_name", "latitude", "longitude", "city", "state", "zip_code", "grid_region",
    "utility_zone", "max_capacity_kw", "total_connectors", "pricing_tier", "station_type", "install_date",
]


def station(station_id, lat=42.0, lon=-71.0, cap=100.0, conn=4, region="R1", zone="Z1", tier="economy",
            stype="urban_garage"):
    return (station_id, f"Hub {station_id}", lat, lon, "City", "MA", "02108", region, zone, cap, conn, tier,
            stype, dt.date(2024, 1, 1))


def stations_df(spark, rows):
    from evdemand.sources.stations import STATION_SCHEMA

    return spark.createDataFrame(rows, STATION_SCHEMA)


def message(offset, event_type, station_id, ts, session_id="sess-1", power=10.0, energy=0.0, soc=20,
            partition=0, create_time=None, **extra):
    """One raw telemetry row; the payload is made up for the test."""
    payload = {
        "event_type": event_type,
        "station_id": station_id,
        "charger_id": f"{station_id}-CHG-01",
        "connector_type": "CCS2",
        "timestamp": ts,
        "session_id": session_id,
        "energy_kwh_cumulative": energy,
        "power_kw": power,
        "soc_pct": soc,
        "user_id_hash": "abc123abc123",
    }
    payload.update(extra)
    payload = {k: v for k, v in payload.items() if v is not ...}
    ct = create_time or _arrival(ts)
    return (offset, partition, "charger-telemetry", station_id, json.dumps(payload), ct)


def messages_df(spark, rows):
    from evdemand.sources.tables import CHARGER_MESSAGES_SCHEMA

    return spark.createDataFrame(rows, CHARGER_MESSAGES_SCHEMA)


def staged_event(spark, rows):
    """Staged events from (event_type, station_id, ts, session_id, power, energy, soc)."""
    from evdemand.operators.staging import stage_events

    msgs = [message(i, et, st, ts, sess, pw, en, soc) for i, (et, st, ts, sess, pw, en, soc) in enumerate(rows)]
    return stage_events(messages_df(spark, msgs))


def _arrival(ts):
    try:
        return dt.datetime.fromisoformat(ts.replace("Z", "").replace("+00:00", "")) + dt.timedelta(seconds=1)
    except (AttributeError, TypeError, ValueError):
        return dt.datetime(2026, 7, 1)
