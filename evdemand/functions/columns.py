"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# ISO-8601 date-time as producers write it: date, 'T' or blank, time with
# optional fraction, then 'Z', an offset, or nothing (meaning UTC).
ISO_DATETIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}(:?\d{2})?)?$"
)

_MICROS_PER_MINUTE = 60 * 1_000_000


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, scale: int) -> Column:
    """Round a decimal or double half away from zero and return a double.

    Decimal inputs round exactly; doubles round their shortest decimal form,
    which is what ``round`` does on doubles in Spark.
    """
    return F.round(col_(c), scale).cast("double")


def as_decimal(c: Column | str, precision: int = 28, scale: int = 6) -> Column:
    """Exact decimal view of a double (its shortest decimal form)."""
    return col_(c).cast(f"decimal({precision},{scale})")


def surrogate_key(*cols: Column | str) -> Column:
    """A string key equal for equal inputs and different otherwise.

    The parts are encoded as a JSON array before hashing, so separators inside
    values cannot make two different keys collide, and null is its own value.
    """
    parts = [col_(c).cast("string") for c in cols]
    return F.md5(F.to_json(F.array(*parts)))


def ts_text(c: Column | str) -> Column:
    """Timestamp as fixed-width text with microseconds, for keys."""
    return F.date_format(col_(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since the epoch of a zone-less UTC timestamp."""
    return F.unix_micros(col_(c).cast("timestamp"))


def from_epoch_micros(c: Column) -> Column:
    return F.timestamp_micros(c).cast("timestamp_ntz")


def floor_minutes(c: Column | str, minutes: int) -> Column:
    """Truncate a zone-less timestamp down to a multiple of ``minutes``."""
    width = minutes * _MICROS_PER_MINUTE
    micros = epoch_micros(c)
    return from_epoch_micros(micros - F.pmod(micros, F.lit(width)))


def minutes_between_boundaries(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (both truncated)."""
    s = F.floor(epoch_micros(start) / F.lit(_MICROS_PER_MINUTE))
    e = F.floor(epoch_micros(end) / F.lit(_MICROS_PER_MINUTE))
    return (e - s).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    diff = epoch_micros(end) - epoch_micros(start)
    return (diff / F.lit(1_000_000)).cast("long")


def parse_iso_utc(text: Column | str) -> Column:
    """Parse ISO-8601 text to a zone-less UTC timestamp; null when it is not one.

    Text with ``Z`` or an offset is converted to UTC; text without a zone is
    taken as UTC already. Microseconds are kept. Requires a UTC session.
    """
    t = col_(text)
    ok = t.rlike(ISO_DATETIME_PATTERN)
    return F.when(ok, F.try_to_timestamp(t).cast("timestamp_ntz"))


def day_of_week_sunday0(ts: Column | str) -> Column:
    """0 = Sunday .. 6 = Saturday."""
    return (F.dayofweek(col_(ts)) - 1).cast("int")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km; the asin argument is clamped to 1."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2), 2
    )
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def json_type(v: Column, path: str) -> Column:
    """Type name of the value at ``path`` of a variant (null when absent)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def json_string(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def json_number(v: Column, path: str, spark_type: str) -> Column:
    """The value at ``path`` when it is a JSON number, cast to ``spark_type``."""
    t = json_type(v, path)
    is_number = t.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)")
    return F.when(is_number, F.try_variant_get(v, path, spark_type))


def json_number_or_text(v: Column, path: str, spark_type: str) -> Column:
    """A JSON number, or a string holding one, cast to ``spark_type``."""
    t = json_type(v, path)
    num = json_number(v, path, spark_type)
    text = F.try_variant_get(v, path, "string")
    from_text = F.when(t == "STRING", F.trim(text).try_cast(spark_type))
    return F.coalesce(num, from_text)


def is_json_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def has_key(v: Column, path: str) -> Column:
    """True when the object has the key, even if its value is JSON null."""
    return F.try_variant_get(v, path, "variant").isNotNull()


def ntz_lit(value) -> Column:
    """A zone-less timestamp literal from a ``datetime`` (read as UTC wall clock).

    Going through text keeps the Python process's local zone out of it.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
