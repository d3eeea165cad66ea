"""Column expressions: rounding, keys, time slots, JSON extraction, distance."""

from evdemand.functions.columns import (
    as_decimal,
    day_of_week_sunday0,
    floor_minutes,
    haversine_km,
    parse_iso_utc,
    round_half_away,
    surrogate_key,
)
