"""Staging: raw telemetry, weather and price feeds to typed, deduplicated rows.

Each feed arrives as text (a topic message, an API body, a landed file). The
text is parsed once into a variant, typed fields are extracted, and the
latest copy per natural key is kept with an aggregate over an ordering struct,
which combines copies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evdemand.functions.columns import (
    floor_minutes,
    has_key,
    is_json_object,
    json_number,
    json_number_or_text,
    json_string,
    parse_iso_utc,
    surrogate_key,
    ts_text,
)

EVENT_KEY = ["station_id", "session_id", "event_timestamp", "event_type"]

STAGED_EVENT_COLUMNS = [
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
    "_kafka_timestamp",
    "_kafka_offset",
    "_kafka_partition",
]

QUARANTINE_COLUMNS = ["msg_partition", "msg_offset", "create_time", "reason", "raw_value"]


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One row per (msg_partition, msg_offset); repeated deliveries are copies."""
    return raw.dropDuplicates(["msg_partition", "msg_offset"])


# Payload schema of a charger message. Fields whose JSON type matters (the
# three that must be strings, and the numbers, where text becomes null) are
# read as variants; text fields as strings (other scalars become their text).
_CORRUPT = "_corrupt_record"
PAYLOAD_SCHEMA = (
    "event_type variant, station_id variant, timestamp variant, "
    "charger_id string, connector_type string, session_id string, user_id_hash string, "
    "energy_kwh_cumulative variant, power_kw variant, soc_pct variant, "
    f"{_CORRUPT} string"
)


def parse_payload(value: Column) -> Column:
    """The payload as a struct, parsed once per message; text that is not a
    JSON object lands in ``_corrupt_record``."""
    return F.from_json(value, PAYLOAD_SCHEMA, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false"})


def beyond_one_object(value: Column) -> Column:
    """Whether text that starts with a JSON object is blank or goes on after the object.

    The parser stops at the end of the object. Most payloads are flat, so one
    closing brace at the very end settles it; only others are parsed as a list.
    """
    braces = F.length(value) - F.length(F.replace(value, F.lit("}"), F.lit("")))
    return (F.when(value.endswith("}") & (F.locate("}", value) == F.length(value)), False)
            .when(~F.regexp_replace(value, r"\s+$", "").endswith("}"), True)
            .when(braces > 1, F.coalesce(F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) != 1, F.lit(True)))
            .otherwise(False))


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy parsing.

    A source with fewer splits than the cluster has task slots (a few large
    row groups) would parse on a few cores only; it is redistributed round
    robin first. Sources with enough splits, as at scale, are left alone.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)


def parsed_once(expr: Column, name: str) -> Column:
    """Evaluate ``expr`` once per row as a generator output.

    Filters on fields derived from a projected expression are pushed below
    the projection with the expression inlined into every reference, which
    for a JSON parse means one full parse per reference. A generator's output
    is a new column that predicates cannot be pushed beneath, so the parse
    runs exactly once per message.
    """
    return F.inline(F.array(F.struct(expr.alias(name))))


def parse_charger_messages(raw: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Parse raw topic rows into typed event fields plus a quarantine reason.

    ``reason`` is null for a stageable message, otherwise the first failing
    rule: ``null_value``, ``invalid_json``, ``missing_field``, ``bad_timestamp``.
    Expects ``msg_partition``, ``msg_offset``, ``create_time`` and ``value_col``.
    """
    value = F.col(value_col)
    payloads = spread_for_parsing(raw).select(
        F.col("msg_partition").cast("int").alias("msg_partition"),
        F.col("msg_offset").cast("long").alias("msg_offset"),
        F.col("create_time").cast("timestamp_ntz").alias("create_time"),
        value.alias("raw_value"),
        parsed_once(parse_payload(value), "_p"),
    )
    p = F.col("_p")

    def field(name: str) -> Column:
        return p.getField(name)

    # The reason, filters and keys all read these fields, so they are typed once as well.
    parsed = payloads.select("*", parsed_once(F.struct(
        _string(field("event_type")).alias("event_type"),
        _string(field("station_id")).alias("station_id"),
        F.schema_of_variant(field("timestamp")).alias("ts_type"),
        parse_iso_utc(_string(field("timestamp"))).alias("event_timestamp"),
    ), "_k"))
    event_type, station_id, ts_type, event_ts = (
        F.col("_k").getField(name) for name in ("event_type", "station_id", "ts_type", "event_timestamp"))
    reason = (
        F.when(F.col("raw_value").isNull(), F.lit("null_value"))
        .when(field(_CORRUPT).isNotNull() | beyond_one_object(F.col("raw_value")), F.lit("invalid_json"))
        .when(
            event_type.isNull() | station_id.isNull() | ts_type.isNull() | (ts_type == "VOID"),
            F.lit("missing_field"),
        )
        .when(event_ts.isNull(), F.lit("bad_timestamp"))
    )
    return parsed.select(
        "msg_partition",
        "msg_offset",
        "create_time",
        "raw_value",
        reason.alias("reason"),
        event_type.alias("event_type"),
        station_id.alias("station_id"),
        field("charger_id").alias("charger_id"),
        field("connector_type").alias("connector_type"),
        event_ts.alias("event_timestamp"),
        field("session_id").alias("session_id"),
        _number(field("energy_kwh_cumulative"), "double").alias("energy_kwh_cumulative"),
        _number(field("power_kw"), "double").alias("power_kw"),
        _number(field("soc_pct"), "int").alias("soc_pct"),
        field("user_id_hash").alias("user_id_hash"),
    )


def _string(v: Column) -> Column:
    """A variant's value when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


# Leading letters of the variant type names of JSON numbers.
_NUMBER_TYPES = ("BIG", "INT", "SMA", "TIN", "DOU", "FLO", "DEC")


def _number(v: Column, spark_type: str) -> Column:
    """A variant's value when it is a JSON number, cast to ``spark_type``."""
    is_number = F.substring(F.schema_of_variant(v), 1, 3).isin(*_NUMBER_TYPES)
    return F.when(is_number, F.try_variant_get(v, "$", spark_type))


def event_id() -> Column:
    """The key of an event as one text."""
    return surrogate_key("station_id", "session_id", ts_text("event_timestamp"), "event_type")


def staged_rows(parsed: DataFrame) -> DataFrame:
    """Stageable parsed messages in the staged-event layout (before dedup)."""
    return parsed.filter(F.col("reason").isNull()).select(
        event_id().alias("event_id"),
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
        F.col("create_time").alias("_kafka_timestamp"),
        F.col("msg_offset").alias("_kafka_offset"),
        F.col("msg_partition").alias("_kafka_partition"),
    )


def latest_per_event(rows: DataFrame) -> DataFrame:
    """Keep one copy per event key: highest offset, then latest arrival, then
    highest partition. A null session_id is one value of the key."""
    order = ["_kafka_offset", "_kafka_timestamp", "_kafka_partition"]
    others = [c for c in STAGED_EVENT_COLUMNS if c not in ("event_id", *EVENT_KEY, *order)]
    # Times differ most, so they come first: sorted by them, few rows need a look at their texts.
    picked = rows.groupBy("event_timestamp", "session_id", "station_id", "event_type").agg(
        F.max(F.struct(*order, *others)).alias("_row"))
    return picked.select(*EVENT_KEY, "_row.*").withColumn("event_id", event_id()).select(*STAGED_EVENT_COLUMNS)


def stage_events(raw: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Staged charger events: parsed, typed and deduplicated by event key."""
    return latest_per_event(staged_rows(parse_charger_messages(raw, value_col)))


def quarantine_messages(raw: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Distinct raw messages that cannot be staged, with the first failing rule."""
    parsed = parse_charger_messages(raw, value_col)
    return parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS).distinct()


# ---------------------------------------------------------------- weather

WEATHER_FIELDS = [
    ("temperature_c", "temperature_2m", "double"),
    ("precipitation_mm", "precipitation", "double"),
    ("wind_speed_kmh", "wind_speed_10m", "double"),
    ("cloud_cover_pct", "cloud_cover", "int"),
]


def normalize_weather(responses: DataFrame) -> DataFrame:
    """One reading per successful API call (status 200 and a JSON object body).

    ``current`` values map to reading fields: an absent key (or no
    ``current``) gives 0, an explicit null or a non-number gives null.
    ``reading_timestamp`` is the 15-minute slot the call falls in.
    """
    ok = spread_for_parsing(responses).select(
        "region_id",
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        "http_status",
        parsed_once(F.try_parse_json(F.col("body")), "_j"),
    )
    ok = ok.filter((F.col("http_status") == 200) & is_json_object(F.col("_j")))
    v = F.col("_j")
    fields = []
    for out, key, typ in WEATHER_FIELDS:
        path = f"$.current.{key}"
        fields.append(
            F.when(~has_key(v, path), F.lit(0).cast(typ)).otherwise(json_number(v, path, typ)).alias(out)
        )
    return ok.select(
        "region_id",
        "fetched_at",
        floor_minutes("fetched_at", 15).alias("reading_timestamp"),
        *fields,
    )


def stage_weather(readings: DataFrame) -> DataFrame:
    """One reading per (region, slot): the latest fetch wins; null
    precipitation, wind and cloud cover become 0, temperature stays null."""
    payload = F.struct("fetched_at", "temperature_c", "precipitation_mm", "wind_speed_kmh",
                       "cloud_cover_pct")
    latest = readings.groupBy("region_id", "reading_timestamp").agg(
        F.max_by(payload, F.col("fetched_at")).alias("_r")
    )
    return latest.select(
        surrogate_key("region_id", ts_text("reading_timestamp")).alias("weather_reading_id"),
        "region_id",
        "reading_timestamp",
        F.col("_r.temperature_c").alias("temperature_c"),
        F.coalesce(F.col("_r.precipitation_mm"), F.lit(0.0)).alias("precipitation_mm"),
        F.coalesce(F.col("_r.wind_speed_kmh"), F.lit(0.0)).alias("wind_speed_kmh"),
        F.coalesce(F.col("_r.cloud_cover_pct"), F.lit(0)).alias("cloud_cover_pct"),
        F.col("_r.fetched_at").alias("_kafka_timestamp"),
    )


# ---------------------------------------------------------------- prices

def parse_price_files(files: DataFrame) -> DataFrame:
    """Usable price readings from landed files (zone, stamp, price, flag).

    A file is usable when its content is a JSON object with a string
    ``zone_id``, an ISO date-time ``timestamp`` and a price that is a number
    or numeric text. The stamp is kept to the microsecond, not slot-aligned.
    """
    df = spread_for_parsing(files).select(
        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
        parsed_once(F.try_parse_json(F.col("content")), "_j"),
    )
    v = F.col("_j")
    parsed = df.select(
        "landed_at",
        is_json_object(v).alias("_obj"),
        json_string(v, "$.zone_id").alias("zone_id"),
        parse_iso_utc(json_string(v, "$.timestamp")).alias("pricing_timestamp"),
        json_number_or_text(v, "$.price_per_kwh_usd", "double").alias("price_per_kwh_usd"),
        F.try_variant_get(v, "$.is_peak_hour", "boolean").alias("is_peak_hour"),
    )
    return parsed.filter(
        F.col("_obj")
        & F.col("zone_id").isNotNull()
        & F.col("pricing_timestamp").isNotNull()
        & F.col("price_per_kwh_usd").isNotNull()
    ).drop("_obj")


def stage_grid_prices(files: DataFrame) -> DataFrame:
    """One price per (zone, stamp): latest landing, then highest price."""
    readings = parse_price_files(files)
    payload = F.struct("landed_at", "price_per_kwh_usd", "is_peak_hour")
    latest = readings.groupBy("zone_id", "pricing_timestamp").agg(
        F.max_by(payload, F.struct("landed_at", "price_per_kwh_usd")).alias("_r")
    )
    return latest.select(
        surrogate_key("zone_id", ts_text("pricing_timestamp")).alias("pricing_id"),
        "zone_id",
        "pricing_timestamp",
        F.col("_r.price_per_kwh_usd").alias("price_per_kwh_usd"),
        F.coalesce(F.col("_r.is_peak_hour"), F.lit(False)).alias("is_peak_hour"),
        F.col("_r.landed_at").alias("_kafka_timestamp"),
    )
