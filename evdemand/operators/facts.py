"""The station utilization fact: slots with neighbour, weather and price context."""

from __future__ import annotations

from pyspark.sql import DataFrame

from evdemand.operators.enrichment import with_context
from evdemand.operators.spatial import SPATIAL_FEATURES, fill_spatial_defaults
from evdemand.operators.utilization import UTILIZATION_COLUMNS

WEATHER_CONTEXT = ["temperature_c", "precipitation_mm", "wind_speed_kmh"]
PRICE_CONTEXT = ["price_per_kwh_usd", "is_peak_hour"]

UTILIZATION_FACT_COLUMNS = UTILIZATION_COLUMNS + SPATIAL_FEATURES + WEATHER_CONTEXT + PRICE_CONTEXT


def utilization_facts(
    util: DataFrame,
    spatial: DataFrame,
    stations: DataFrame,
    weather: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Every utilization row with neighbour features (defaults when absent) and
    the weather and grid price stamped exactly at the slot start."""
    feats = spatial.select("station_id", "timestamp_15min", *SPATIAL_FEATURES)
    out = fill_spatial_defaults(util.join(feats, ["station_id", "timestamp_15min"], "left"))
    out = with_context(
        out, "timestamp_15min", stations, weather, prices, [], WEATHER_CONTEXT, PRICE_CONTEXT
    )
    return out.select(*UTILIZATION_FACT_COLUMNS)
