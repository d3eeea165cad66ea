"""Attach station, weather and price context to events, sessions and slots.

Weather and price lookups are exact equality joins on (region, slot) and
(zone, slot): a reading stamped even a second off its slot does not match.
The lookup tables are small and fixed-size per day, so adaptive execution
turns these into broadcast hash joins at run time after checking their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evdemand.functions.columns import floor_minutes


def _weather(weather: DataFrame, *cols: str) -> DataFrame:
    return weather.select(
        F.col("region_id").alias("_region"), F.col("reading_timestamp").alias("_wslot"), *cols
    )


def _prices(prices: DataFrame, *cols: str) -> DataFrame:
    return prices.select(
        F.col("zone_id").alias("_zone"), F.col("pricing_timestamp").alias("_pslot"), *cols
    )


def with_context(
    df: DataFrame,
    ts_col: str,
    stations: DataFrame,
    weather: DataFrame,
    prices: DataFrame,
    station_cols: list[str],
    weather_cols: list[str],
    price_cols: list[str],
    weather_minutes: int = 15,
    price_minutes: int = 5,
) -> DataFrame:
    """Left-join station attributes, then weather at the ``weather_minutes``
    floor and price at the ``price_minutes`` floor of ``ts_col``."""
    st = stations.select(
        "station_id",
        F.col("grid_region").alias("_region"),
        F.col("utility_zone").alias("_zone"),
        *station_cols,
    )
    out = df.join(st, "station_id", "left")
    out = out.withColumn("_wslot", floor_minutes(ts_col, weather_minutes)).withColumn(
        "_pslot", floor_minutes(ts_col, price_minutes)
    )
    out = out.join(_weather(weather, *weather_cols), ["_region", "_wslot"], "left")
    out = out.join(_prices(prices, *price_cols), ["_zone", "_pslot"], "left")
    return out.drop("_region", "_zone", "_wslot", "_pslot")


ENRICHED_EVENT_COLUMNS = [
    "event_id",
    "event_type",
    "station_id",
    "charger_id",
    "connector_type",
    "event_timestamp",
    "session_id",
    "energy_kwh_cumulative",
    "power_kw",
    "soc_pct",
    "user_id_hash",
    "station_type",
    "pricing_tier",
    "max_capacity_kw",
    "total_connectors",
    "temperature_c",
    "precipitation_mm",
    "wind_speed_kmh",
    "price_per_kwh_usd",
    "is_peak_hour",
]


def enrich_events(events: DataFrame, stations: DataFrame, weather: DataFrame, prices: DataFrame) -> DataFrame:
    """Every staged event with station attributes, its 15-minute weather and
    its 5-minute grid price; unmatched lookups are null, no event is dropped."""
    out = with_context(
        events,
        "event_timestamp",
        stations,
        weather,
        prices,
        ["station_type", "pricing_tier", "max_capacity_kw", "total_connectors"],
        ["temperature_c", "precipitation_mm", "wind_speed_kmh"],
        ["price_per_kwh_usd", "is_peak_hour"],
    )
    return out.select(*ENRICHED_EVENT_COLUMNS)
