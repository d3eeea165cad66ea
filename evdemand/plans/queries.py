"""Named jobs over a folder of raw inputs.

Each function takes a session and the folder holding ``charger_messages``,
``stations``, ``weather_responses``, ``grid_price_files`` and
``api_requests`` as Parquet, and returns the job's result as a DataFrame.
Jobs that maintain a table take its ``warehouse`` folder too, bring the table
there up to date and return it; without one they start a new warehouse.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evdemand.functions.columns import ntz_lit
from evdemand.operators import (
    audits,
    clusters,
    energy,
    history,
    incremental,
    profiles,
    quality,
    reports,
    sessions,
    spatial,
    staging,
    usage,
    utilization,
)
from evdemand.operators.enrichment import ENRICHED_EVENT_COLUMNS
from evdemand.operators.incremental import table_exists
from evdemand.plans import refresh
from evdemand.plans.inputs import Tables
from evdemand.plans.warehouse import Warehouse
from evdemand.session import ensure_utc, join_path, new_work_dir
from evdemand.sources import landing, prices
from evdemand.sources.stations import station_violations
from evdemand.sources.tables import table_path


def stage_charger_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed, typed, deduplicated charger events (one per event key), written
    as the staged table beside the quarantine of unstageable messages."""
    staged, _ = refresh.stage_telemetry(Tables(spark, data_dir), new_work_dir(spark, "stage_charger_events"))
    return staged


def quarantine_charger_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw charger messages that cannot be staged, with the first reason,
    written as the quarantine table."""
    t = Tables(spark, data_dir)
    path = join_path(new_work_dir(spark, "quarantine_charger_messages"), "quarantine_charger_messages")
    t.quarantine.withColumn("create_date", F.to_date("create_time")).write.mode("overwrite").partitionBy(
        "create_date"
    ).parquet(path)
    return spark.read.parquet(path).select(*staging.QUARANTINE_COLUMNS)


def load_stations(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The station register in its declared types, values as given. Rows that
    break its key or coordinate rules are listed in ``station_violations``."""
    register = Tables(spark, data_dir).stations
    Warehouse(spark, warehouse).overwrite("station_violations", station_violations(register))
    return register


def normalize_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weather reading per successful API call."""
    return Tables(spark, data_dir).weather_readings


def stage_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weather reading per region and 15-minute slot, latest fetch wins."""
    return Tables(spark, data_dir).staged_weather


def stage_grid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One grid price per zone and stamp, latest landing wins."""
    return Tables(spark, data_dir).staged_prices


def dim_station(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Station dimension with constant validity columns."""
    return Warehouse(spark, warehouse).overwrite("dim_station", Tables(spark, data_dir).dim_station)


def dim_geography(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Distinct geography combinations with a key."""
    return Warehouse(spark, warehouse).overwrite("dim_geography", Tables(spark, data_dir).dim_geography)


def enrich_events(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Staged events with station, weather and price context."""
    rows = Tables(spark, data_dir).enriched_events
    return Warehouse(spark, warehouse).merge("enrich_events", rows, staging.EVENT_KEY, "event_timestamp")


def pair_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start/end pairs of charging sessions as the raw join yields them."""
    return Tables(spark, data_dir).session_pairs


def fact_charging_sessions(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """One row per charging session with context and estimated revenue.

    An earlier start that arrives late moves a session to another date.
    """
    return Warehouse(spark, warehouse).merge_moving(
        "fact_charging_sessions", Tables(spark, data_dir).session_facts, ["session_id", "station_id"], "session_start")


def station_utilization_15min(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Station load per 15-minute slot."""
    rows = Tables(spark, data_dir).utilization
    return Warehouse(spark, warehouse).merge("station_utilization_15min", rows, ["station_id", "timestamp_15min"], "timestamp_15min")


def station_pairs(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Ordered station pairs within 3 km with distance rank."""
    return Warehouse(spark, warehouse).overwrite("station_pairs", Tables(spark, data_dir).pairs)


def spatial_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour load summaries per station slot."""
    return Tables(spark, data_dir).spatial_features


def fact_station_utilization(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Utilization fact with neighbour, weather and price context."""
    rows = Tables(spark, data_dir).utilization_facts
    return Warehouse(spark, warehouse).merge("fact_station_utilization", rows, ["station_id", "timestamp_15min"], "timestamp_15min")


def anomaly_flags(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """One row per station slot and anomaly rule that fires."""
    rows = Tables(spark, data_dir).anomaly_flags
    return Warehouse(spark, warehouse).merge("anomaly_flags", rows, ["anomaly_id"], "detected_at")


def ml_training_dataset(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Model training table with lags, trailing statistics and context."""
    return Warehouse(spark, warehouse).overwrite("ml_training_dataset", Tables(spark, data_dir).training_dataset)


# ------------------------------------------------------------ prices and calendar

def grid_tariff_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-of-use price and peak flag for every zone and 5-minute slot of July 2026."""
    t = Tables(spark, data_dir)
    return prices.tariff_prices(prices.zones_of_stations(t.stations))


# ------------------------------------------------------------ reports

def _snapshot(t: Tables) -> DataFrame:
    return reports.station_snapshot(t.utilization_facts, t.dim_station)


def station_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known station's latest slot for the network health view."""
    return _snapshot(Tables(spark, data_dir))


def active_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolved anomaly flags, newest first."""
    return reports.active_anomalies(Tables(spark, data_dir).anomaly_flags)


def network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network headline figures as one row."""
    t = Tables(spark, data_dir)
    return reports.network_kpis(_snapshot(t), t.anomaly_flags)


def utilization_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Red / yellow / green band of each station's latest utilization."""
    return reports.utilization_bands(_snapshot(Tables(spark, data_dir)))


def station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Utilization history of every station beside its neighbours', in time order."""
    t = Tables(spark, data_dir)
    return reports.station_series(spark, t.utilization_facts, t.dim_station)


def utilization_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean utilization per calendar day."""
    return reports.utilization_trend(Tables(spark, data_dir).utilization_facts)


def revenue_per_charger_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session revenue per charger per calendar day, per station."""
    t = Tables(spark, data_dir)
    return reports.revenue_per_charger_day(t.session_facts, t.dim_date_time())


def peak_hour_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean utilization per station over hours 17 to 21."""
    return reports.peak_hour_utilization(Tables(spark, data_dir).utilization_facts)


def revenue_by_station_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by tier and station with tier subtotals and a grand total."""
    return reports.revenue_by_station_tier(Tables(spark, data_dir).session_facts)


def utilization_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean utilization by station, weekday and hour."""
    return reports.utilization_heatmap(Tables(spark, data_dir).utilization_facts)


# ------------------------------------------------------------ profiles

def late_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay profile per station and event date."""
    return profiles.late_event_profile(Tables(spark, data_dir).staged_events)


def approx_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct sessions per station and day."""
    return profiles.approx_daily_sessions(Tables(spark, data_dir).staged_events)


def approx_utilization_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quantiles (p50, p90, p99) of slot utilization per station."""
    return profiles.approx_utilization_quantiles(Tables(spark, data_dir).utilization_facts)


# ------------------------------------------------------------ audits

def stuck_connectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that block a connector for 15 minutes or more without drawing power."""
    return audits.stuck_connectors(Tables(spark, data_dir).staged_events)


def unbilled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that delivered energy but never reached the session fact, with the revenue left out."""
    t = Tables(spark, data_dir)
    return audits.unbilled_sessions(t.staged_events, t.session_pairs, t.stations, t.staged_prices)


def session_utilization_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered energy against integrated power per station and day, to find meters that drift."""
    t = Tables(spark, data_dir)
    return audits.meter_reconciliation(t.staged_events, t.session_pairs)


def neighbor_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often neighbours of a saturated station get busier in the next slot, per station pair."""
    t = Tables(spark, data_dir)
    return spatial.neighbor_spillover(t.utilization, stations=t.stations, radius_km=t.radius_km)


def restate_session_revenue(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Sessions whose grid price changed after they ended, with revenue before and after.

    A new sessions table first holds revenue at the prices known when each session
    ended, as the nightly job had booked it; the restated rows are merged into it.
    """
    t = Tables(spark, data_dir)
    store = Warehouse(spark, warehouse)
    facts = store.overwrite("session_prices", audits.with_booked_price(
        t.session_facts, t.stations, staging.parse_price_files(t.grid_price_files)))
    changes = store.overwrite("revenue_restatements", audits.revenue_restatements(facts))
    keys = ["session_id", "station_id"]
    as_booked = facts.withColumns({
        "price_per_kwh_usd": F.col("booked_price"),
        "estimated_revenue": F.col("energy_kwh") * F.coalesce("booked_price", F.lit(0.0))}).drop("booked_price")
    if not table_exists(spark, join_path(store.root, "fact_charging_sessions")):
        store.overwrite("fact_charging_sessions", as_booked, "session_start")
    store.merge_moving("fact_charging_sessions", facts.drop("booked_price"), keys, "session_start")
    return changes


def session_energy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's energy at the grid price in force while it flowed."""
    t = Tables(spark, data_dir)
    sessions = Warehouse(spark).overwrite("fact_charging_sessions", t.session_facts)
    return energy.session_energy_cost(t.staged_events, sessions, t.stations, t.staged_prices)


# ------------------------------------------------------------ station usage


def station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense clusters of stations and the largest share of each that was saturated at once."""
    t, work = Tables(spark, data_dir), Warehouse(spark)
    members = work.overwrite("members", clusters.cluster_members(t.stations, work.overwrite))
    return clusters.cluster_saturation(members, t.utilization)


def apply_station_registers(spark: SparkSession, data_dir: str, registers: Callable[[DataFrame], dict[dt.date, DataFrame]],
                            warehouse: str | None = None) -> DataFrame:
    """Merge dated registers into the stored station history, oldest first; every version with its number of sessions.

    ``registers`` gives them by date, from the current register.
    """
    t, store, keys = Tables(spark, data_dir), Warehouse(spark, warehouse), ["station_id", "valid_from"]
    stored = None
    for day, register in sorted(registers(t.stations).items()):
        if stored is None and not table_exists(spark, join_path(store.root, "station_history")):
            stored = store.overwrite("station_history", history.first_versions(register, day), "valid_from")
            continue
        stored = store.read("station_history", history.first_versions(register, day), keys)
        stored = store.merge("station_history", history.register_changes(stored, register, "station_id", day), keys, "valid_from")
    return history.version_sessions(stored, t.session_facts)


def zone_usage_rollup(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Weekly usage per utility zone, answered from the stored daily summaries of its stations."""
    t = Tables(spark, data_dir)
    summaries = Warehouse(spark, warehouse).merge("station_usage_daily", usage.daily_usage(t.staged_events), ["station_id", "day"], "day")
    return usage.zone_weeks(summaries, t.stations)


# ------------------------------------------------------------ data quality

def quality_tables(t: Tables) -> dict[str, DataFrame]:
    """The tables the data tests run over, by table name. Those that several tests read are stored first."""
    stored = Warehouse(t.spark)
    return {
        "stage_charger_events": t.staged_events,
        "stage_weather": t.staged_weather,
        "stage_grid_prices": t.staged_prices,
        "dim_station": t.dim_station,
        "dim_date_time": t.dim_date_time(),
        "dim_geography": t.dim_geography,
        "fact_charging_sessions": stored.overwrite("fact_charging_sessions", t.session_facts),
        "fact_station_utilization": t.utilization_facts,
        "anomaly_flags": stored.overwrite("anomaly_flags", t.anomaly_flags),
        "station_pairs": t.pairs,
    }


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the 20 not-null tests."""
    return quality.not_null_report(quality_tables(Tables(spark, data_dir)))


def dq_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated key values of the 7 uniqueness tests."""
    return quality.unique_report(quality_tables(Tables(spark, data_dir)))


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event and anomaly types outside their accepted sets."""
    t = Tables(spark, data_dir)
    return quality.accepted_values_report(t.staged_events, t.anomaly_flags)


def dq_station_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose station is missing from the station dimension."""
    t = Tables(spark, data_dir)
    return quality.check_relationship(t.session_facts, t.dim_station, "station_id").select(
        "session_id", "station_id"
    )


def dq_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-range energy, duration and utilization values."""
    t = Tables(spark, data_dir)
    return quality.value_range_violations(t.session_facts, t.utilization_facts)


def dq_pair_symmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse pairs whose distances differ by more than 0.01 km."""
    return quality.check_pair_symmetry(Tables(spark, data_dir).pairs)


def raw_freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw telemetry rows that arrived in the 6 hours before 2026-07-31 02:00."""
    t = Tables(spark, data_dir)
    return quality.check_raw_freshness(t.charger_messages, dt.datetime(2026, 7, 31, 2, 0, 0), 6)


def quality_report(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """All 34 data tests with a violation count and pass flag each."""
    return Warehouse(spark, warehouse).overwrite("quality_report", quality.quality_report(quality_tables(Tables(spark, data_dir))))


# ------------------------------------------------------------ incremental

DEFAULT_CUTOFF = dt.datetime(2026, 7, 15)


def _arrived_before(t: Tables, cutoff: dt.datetime) -> DataFrame:
    return t.charger_messages.filter(F.col("create_time") < ntz_lit(cutoff))


def incremental_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events that arrived after the newest row loaded before the cutoff."""
    t = Tables(spark, data_dir)
    target = staging.stage_events(_arrived_before(t, DEFAULT_CUTOFF))
    return incremental.incremental_select(t.staged_events, target, "_kafka_timestamp")


def lookback_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events newer than the loaded utilization's latest slot minus 2 hours."""
    t = Tables(spark, data_dir)
    target = utilization.station_utilization(staging.stage_events(_arrived_before(t, DEFAULT_CUTOFF)), t.stations)
    return incremental.lookback_select(
        t.staged_events, target, "event_timestamp", "timestamp_15min", dt.timedelta(hours=2)
    )


def merge_upsert(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Staged events before the cutoff upserted with those staged from six
    hours before the cutoff on."""
    t = Tables(spark, data_dir)
    target = staging.stage_events(_arrived_before(t, DEFAULT_CUTOFF))
    since = ntz_lit(DEFAULT_CUTOFF - dt.timedelta(hours=6))
    updates = staging.stage_events(t.charger_messages.filter(F.col("create_time") >= since))
    store = Warehouse(spark, warehouse)
    store.merge("stage_charger_events", target, staging.EVENT_KEY, "event_timestamp")
    return store.merge("stage_charger_events", updates, staging.EVENT_KEY, "event_timestamp")


# ------------------------------------------------------------ model


# ------------------------------------------------------------ forecasts a day ahead

DEFAULT_ORIGIN = dt.datetime(2026, 7, 30)


# ------------------------------------------------------------ landing files

def land_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized weather readings landed as JSON by day, read back."""
    t = Tables(spark, data_dir)
    path = join_path(new_work_dir(spark, "land_weather_readings"), "weather")
    landing.land_weather_readings(t.weather_readings, path)
    return landing.read_landed_weather(spark, path)


def load_landed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed weather files loaded into the raw envelope with arrival times."""
    t = Tables(spark, data_dir)
    root = new_work_dir(spark, "load_landed_readings")
    landing.land_weather_readings(t.weather_readings, join_path(root, "weather"))
    rows, rejects = landing.load_landed_files(spark, join_path(root, "weather"))
    rejects.write.parquet(join_path(root, "rejects"))
    return rows


def land_price_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tariff prices landed as JSON by day, read back."""
    t = Tables(spark, data_dir)
    path = join_path(new_work_dir(spark, "land_price_readings"), "grid_prices")
    landing.land_price_readings(prices.tariff_prices(prices.zones_of_stations(t.stations)), path)
    return landing.read_landed_prices(spark, path)


# ------------------------------------------------------------ streams

def _source_glob(data_dir: str, name: str) -> str:
    """A glob naming one table's file or folder, usable as a file-stream source."""
    return table_path(data_dir, name) + "*"


# ------------------------------------------------------------ scheduled jobs

def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job (freshness gate, all tables, data tests as a gate,
    training and batch predictions); one row per step with its outcome."""
    return refresh.daily_refresh(spark, data_dir)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three incremental runs split by arrival time; returns the stored
    utilization fact, which equals a full rebuild."""
    store = refresh.incremental_refresh(spark, data_dir)
    return refresh.read_stored(spark, store.facts, ["slot_date"])
