"""Data-quality checks. Each check returns its violating rows or counts; an
empty result (or zero violations) is a pass.

Null counts for many columns of one table come from a single aggregate pass
(one conditional count per column), not one scan per column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from evdemand.functions.columns import ntz_lit

# Accepted values of the two enumerated columns.
ACCEPTED_EVENT_TYPES = ["SESSION_START", "HEARTBEAT", "SESSION_END"]
ACCEPTED_ANOMALY_TYPES = ["GHOST_SESSION", "CAPACITY_BREACH", "DEMAND_SPIKE", "CLUSTER_OVERLOAD"]

# The not-null tests: table name -> tested columns (20 in all).
NOT_NULL_TESTS = {
    "stage_charger_events": ["event_id", "station_id", "event_type", "power_kw"],
    "stage_weather": ["weather_reading_id", "region_id", "temperature_c"],
    "stage_grid_prices": ["pricing_id", "zone_id", "price_per_kwh_usd"],
    "dim_station": ["station_id", "latitude", "longitude"],
    "dim_date_time": ["date_time_15min"],
    "dim_geography": ["geo_key"],
    "fact_charging_sessions": ["session_id", "station_id"],
    "fact_station_utilization": ["station_id", "utilization_pct"],
    "anomaly_flags": ["anomaly_id"],
}

# The uniqueness tests: (table name, key column), 7 in all.
UNIQUE_TESTS = [
    ("stage_charger_events", "event_id"),
    ("stage_weather", "weather_reading_id"),
    ("stage_grid_prices", "pricing_id"),
    ("dim_station", "station_id"),
    ("dim_date_time", "date_time_15min"),
    ("dim_geography", "geo_key"),
    ("anomaly_flags", "anomaly_id"),
]

# The tests of accepted values: table name -> tested column and its values. Both tables have a unique key made of it.
ACCEPTED_TESTS = {
    "stage_charger_events": ("event_type", ACCEPTED_EVENT_TYPES),
    "anomaly_flags": ("anomaly_type", ACCEPTED_ANOMALY_TYPES),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(df: DataFrame, table_name: str, cols: Iterable[str]) -> DataFrame:
    """One row per column: (table_name, column_name, violations = null rows)."""
    cols = list(cols)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("violations")) for c in cols])
        ).alias("_r")
    )
    return stacked.select(F.lit(table_name).alias("table_name"), "_r.column_name", "_r.violations")


def _key_text(df: DataFrame, col: str):
    dtype = df.schema[col].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.date_format(F.col(col), "yyyy-MM-dd HH:mm:ss")
    return F.col(col).cast("string")


def check_unique(df: DataFrame, table_name: str, col: str) -> DataFrame:
    """Every non-null key value that occurs more than once, with its count."""
    counted = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
    repeated = counted.filter(F.col("occurrences") > 1)
    return repeated.select(
        F.lit(table_name).alias("table_name"),
        F.lit(col).alias("column_name"),
        _key_text(repeated, col).alias("key_value"),
        F.col("occurrences").cast("long"),
    )


def check_accepted_values(df: DataFrame, table_name: str, col: str, values: list[str]) -> DataFrame:
    """Distinct non-null values outside ``values`` (exact match), with counts."""
    bad = df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))
    return bad.groupBy(col).agg(F.count(F.lit(1)).alias("occurrences")).select(
        F.lit(table_name).alias("table_name"),
        F.lit(col).alias("column_name"),
        F.col(col).cast("string").alias("value"),
        F.col("occurrences").cast("long"),
    )


def check_relationship(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null key matches no parent key."""
    parent_keys = parent.select(key).filter(F.col(key).isNotNull())
    return child.filter(F.col(key).isNotNull()).join(parent_keys, key, "left_anti")


def check_range(df: DataFrame, col: str, lo: float | None, hi: float | None,
                lo_inclusive: bool = True, hi_inclusive: bool = True):
    """Condition that flags non-null values outside [lo, hi] (bounds as given)."""
    c = F.col(col)
    cond = F.lit(False)
    if lo is not None:
        cond = cond | ((c < lo) if lo_inclusive else (c <= lo))
    if hi is not None:
        cond = cond | ((c > hi) if hi_inclusive else (c >= hi))
    return c.isNotNull() & cond


def value_range_violations(sessions: DataFrame, facts: DataFrame) -> DataFrame:
    """Negative energy, durations outside (0, 1440] minutes, utilization outside 0-100."""
    energy = sessions.filter(check_range(sessions, "energy_kwh", 0.0, None)).select(
        F.lit("negative_energy").alias("check_name"),
        "session_id",
        "station_id",
        F.lit(None).cast("timestamp_ntz").alias("timestamp_15min"),
        F.col("energy_kwh").cast("double").alias("value"),
    )
    duration = sessions.filter(
        check_range(sessions, "duration_minutes", 0.0, 1440.0, lo_inclusive=False)
    ).select(
        F.lit("duration_out_of_range").alias("check_name"),
        "session_id",
        "station_id",
        F.lit(None).cast("timestamp_ntz").alias("timestamp_15min"),
        F.col("duration_minutes").cast("double").alias("value"),
    )
    util = facts.filter(check_range(facts, "utilization_pct", 0.0, 100.0)).select(
        F.lit("utilization_out_of_range").alias("check_name"),
        F.lit(None).cast("string").alias("session_id"),
        "station_id",
        "timestamp_15min",
        F.col("utilization_pct").cast("double").alias("value"),
    )
    return _union([energy, duration, util])


def check_pair_symmetry(pairs: DataFrame, tol: float = 0.01) -> DataFrame:
    """Pairs whose reverse exists with a distance differing by more than ``tol``.

    Both directions of a pair meet in one group, named by its lesser id first, so
    the pairs are computed and shuffled once. A join with the reverse does both twice.
    """
    focal, neighbor, km = (F.col(c) for c in ("focal_station_id", "neighbor_station_id", "distance_km"))
    known = pairs.where(focal.isNotNull() & neighbor.isNotNull()).select(
        F.least(focal, neighbor).alias("_a"), F.greatest(focal, neighbor).alias("_b"),
        F.when(focal <= neighbor, km).alias("_ab"), F.when(focal >= neighbor, km).alias("_ba"))
    met = known.repartition("_a", "_b").groupBy("_a", "_b").agg(
        F.collect_list("_ab").alias("_there"), F.collect_list("_ba").alias("_back"))
    both = met.select("_a", "_b", F.explode("_there").alias("_ab"), "_back").select(
        "_a", "_b", "_ab", F.explode("_back").alias("_ba")).where(F.abs(F.col("_ab") - F.col("_ba")) > tol)

    def found(a: str, b: str, there: str, back: str) -> Column:
        return F.struct(F.col(a).alias("focal_station_id"), F.col(b).alias("neighbor_station_id"),
                        F.col(there).alias("distance_ab"), F.col(back).alias("distance_ba"))

    one, other = found("_a", "_b", "_ab", "_ba"), found("_b", "_a", "_ba", "_ab")
    return both.select(F.inline(F.when(F.col("_a") == F.col("_b"), F.array(one)).otherwise(F.array(one, other))))


def check_freshness(raw: DataFrame, as_of: dt.datetime, hours: int = 6, ts_col: str = "create_time") -> DataFrame:
    """One row: rows that arrived in the ``hours`` before ``as_of`` and whether
    there were any. The clock is the argument, never the current time."""
    end = ntz_lit(as_of)
    start = ntz_lit(as_of - dt.timedelta(hours=hours))
    t = F.col(ts_col)
    n = raw.agg(F.count_if((t >= start) & (t <= end)).cast("long").alias("recent_rows"))
    return n.select(end.alias("as_of"), "recent_rows", (F.col("recent_rows") > 0).alias("passed"))


def check_raw_freshness(messages: DataFrame, as_of: dt.datetime, hours: int = 6) -> DataFrame:
    """``check_freshness`` of raw telemetry, each message counted once. The time
    filter comes first, so it reaches the scan and only recent rows are compared."""
    recent = messages.where(F.col("create_time").between(ntz_lit(as_of - dt.timedelta(hours=hours)), ntz_lit(as_of)))
    return check_freshness(recent.select("msg_partition", "msg_offset", "create_time").dropDuplicates(
        ["msg_partition", "msg_offset"]), as_of, hours)


def not_null_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([check_not_null(tables[t], t, cols) for t, cols in NOT_NULL_TESTS.items()])


def unique_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([check_unique(tables[t], t, c) for t, c in UNIQUE_TESTS])


def accepted_values_report(events: DataFrame, flags: DataFrame) -> DataFrame:
    return check_accepted_values(events, "stage_charger_events", "event_type", ACCEPTED_EVENT_TYPES).unionByName(
        check_accepted_values(flags, "anomaly_flags", "anomaly_type", ACCEPTED_ANOMALY_TYPES)
    )


def range_tests(sessions: DataFrame, facts: DataFrame) -> dict[str, dict[str, Column]]:
    """The range tests: table name -> tested column and the condition that it breaks."""
    return {
        "fact_charging_sessions": {
            "energy_kwh": check_range(sessions, "energy_kwh", 0.0, None),
            "duration_minutes": check_range(sessions, "duration_minutes", 0.0, 1440.0, lo_inclusive=False)},
        "fact_station_utilization": {"utilization_pct": check_range(facts, "utilization_pct", 0.0, 100.0)}}


def table_tests(df: DataFrame, table_name: str, ranges: Mapping[str, Column]) -> DataFrame:
    """Violations of all row tests of one table, from one scan.

    A unique key is tested by grouping on it; the other tests are counted within
    the same groups, so repeated keys and bad rows come out of one aggregate.
    """
    tests = {("not_null", c): F.col(c).isNull() for c in NOT_NULL_TESTS[table_name]}
    tests |= {("range", c): bad for c, bad in ranges.items()}
    names = {test: f"_{k}" for k, test in enumerate(tests)}
    found: dict[tuple[str, str], Column] = {test: F.sum(name) for test, name in names.items()}
    key = dict(UNIQUE_TESTS).get(table_name)
    counts = [F.count_if(bad).alias(names[test]) for test, bad in tests.items()]
    accepted, values = ACCEPTED_TESTS.get(table_name, (None, []))
    if accepted:
        # A key stands for one event or flag, so all its copies have the same value here.
        counts.append(F.max(F.when(~F.col(accepted).isin(*values), F.col(accepted))).alias("_bad_value"))
        found["accepted_values", accepted] = F.count_distinct("_bad_value")
    if key:
        found["unique", key] = F.count_if((F.col("_rows") > 1) & F.col("_key").isNotNull())
    by = [F.col(key).alias("_key")] if key else []
    grouped = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"), *counts)
    totals = grouped.agg(*[F.coalesce(n, F.lit(0)).cast("long").alias(f"t{k}") for k, n in enumerate(found.values())])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(kind).alias("check_type"), F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(f"t{k}").alias("violations")) for k, (kind, c) in enumerate(found)])))


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All 34 tests with a violation count each and a pass flag.

    ``tables`` maps the table names of :data:`NOT_NULL_TESTS` plus
    ``station_pairs`` to DataFrames. Each table is read once for all tests of
    its own rows; tests with no violations still produce a row (count 0).
    """
    sessions = tables["fact_charging_sessions"]
    ranges = range_tests(sessions, tables["fact_station_utilization"])
    found = [table_tests(tables[name], name, ranges.get(name, {})) for name in NOT_NULL_TESTS]

    def count(rows: DataFrame, check_type: str, table_name: str, column_name: str) -> DataFrame:
        return rows.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(check_type).alias("check_type"), F.lit(table_name).alias("table_name"),
            F.lit(column_name).alias("column_name"), "violations")

    orphans = check_relationship(sessions, tables["dim_station"], "station_id")
    report = _union([
        *found, count(orphans, "relationship", "fact_charging_sessions", "station_id"),
        count(check_pair_symmetry(tables["station_pairs"]), "symmetry", "station_pairs", "distance_km")])
    return report.withColumn("passed", F.col("violations") == 0)


class QualityGateError(RuntimeError):
    """Raised when a data test fails and downstream training must not run."""


def enforce_quality_gate(report: DataFrame) -> None:
    """Raise :class:`QualityGateError` listing the failed tests, if any."""
    failed = report.filter(~F.col("passed")).select("check_type", "table_name", "column_name", "violations")
    rows = failed.limit(100).collect()
    if rows:
        raise QualityGateError("data tests failed: " + "; ".join(
            f"{r.check_type} {r.table_name}.{r.column_name}={r.violations}" for r in rows
        ))
