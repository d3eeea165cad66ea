"""Time-of-use grid prices for every zone and 5-minute slot.

Each zone row generates its own slots with ``sequence`` + ``explode``, so the
work spreads over zones without pairing every zone with every slot in a join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evdemand.functions.columns import ntz_lit, round_half_away

# Tariff by UTC hour of the slot: 16-20 peak at 0.18 $/kWh; 22, 23 and 0-5
# off-peak at 0.06; all other hours 0.10. Only 16-20 count as peak hours.
PEAK_HOURS = (16, 20)
PEAK_PRICE = 0.18
OFF_PEAK_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)
OFF_PEAK_PRICE = 0.06
SHOULDER_PRICE = 0.10


def tariff_price(hour_col) -> tuple:
    """(price, is_peak) expressions for an hour-of-day column."""
    peak = hour_col.between(*PEAK_HOURS)
    price = (
        F.when(peak, F.lit(PEAK_PRICE))
        .when(hour_col.isin(*OFF_PEAK_HOURS), F.lit(OFF_PEAK_PRICE))
        .otherwise(F.lit(SHOULDER_PRICE))
    )
    return price, peak


def tariff_prices(
    zones: DataFrame,
    start: dt.datetime = dt.datetime(2026, 7, 1),
    end: dt.datetime = dt.datetime(2026, 7, 31),
    offsets: Mapping[str, float] | None = None,
    slot_minutes: int = 5,
) -> DataFrame:
    """Price and peak flag per (zone, slot) for slots in [start, end).

    ``zones`` has a ``zone_id`` column; ``offsets`` adds a per-zone amount
    (zones not in it add 0) before rounding to 4 places.
    """
    last = end - dt.timedelta(minutes=slot_minutes)
    z = zones.select("zone_id").filter(F.col("zone_id").isNotNull()).distinct()
    if last < start:
        return z.select("zone_id", F.lit(None).cast("timestamp_ntz").alias("pricing_timestamp"),
                        F.lit(None).cast("double").alias("price_per_kwh_usd"),
                        F.lit(None).cast("boolean").alias("is_peak_hour")).limit(0)
    slots = F.sequence(
        ntz_lit(start),
        ntz_lit(last),
        F.make_dt_interval(F.lit(0), F.lit(0), F.lit(slot_minutes)),
    )
    s = z.select("zone_id", F.explode(slots).alias("pricing_timestamp"))
    price, peak = tariff_price(F.hour("pricing_timestamp"))
    offsets = dict(offsets or {})
    if offsets:
        m = F.create_map(*[x for k, v in offsets.items() for x in (F.lit(k), F.lit(float(v)))])
        off = F.coalesce(m[F.col("zone_id")], F.lit(0.0))
    else:
        off = F.lit(0.0)
    total = price.cast("decimal(12,6)") + off.cast("decimal(12,6)")
    return s.select(
        "zone_id",
        "pricing_timestamp",
        round_half_away(total, 4).alias("price_per_kwh_usd"),
        peak.alias("is_peak_hour"),
    )


def zones_of_stations(stations: DataFrame) -> DataFrame:
    return stations.select(F.col("utility_zone").alias("zone_id"))
