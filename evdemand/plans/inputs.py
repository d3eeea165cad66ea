"""Building blocks that derive every table from the raw inputs in one folder.

``Tables`` reads the raw Parquet inputs from a folder and exposes each
derived table (staged events, utilization, pairs, facts, ...) as a lazily
built DataFrame, so a job that needs several of them shares one lineage and
Catalyst sees the whole plan.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from evdemand.operators import anomalies, dimensions, facts, features, sessions, spatial, staging, utilization
from evdemand.operators.enrichment import enrich_events
from evdemand.session import ensure_utc, join_path, stable_dir
from evdemand.sources.stations import load_stations
from evdemand.sources.tables import RAW_TABLES, read_table, table_path


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


@functools.lru_cache(maxsize=1)
def library_version() -> str:
    """Hash of the library's source, so stored tables and models built by an
    older version of the code are never reused."""
    root = Path(__file__).resolve().parents[1]
    h = hashlib.sha1()
    for f in sorted(root.rglob("*.py")):
        h.update(f.read_bytes())
    return h.hexdigest()[:12]


def inputs_fingerprint(tables: Tables) -> str:
    """A key that changes when any raw input file or the library changes."""
    spark = tables.spark
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [tables.data_dir, library_version()]
    for name in RAW_TABLES:
        p = jvm.org.apache.hadoop.fs.Path(table_path(tables.data_dir, name))
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            s = fs.getContentSummary(p)
            parts.append(f"{name}:{s.getLength()}:{fs.getFileStatus(p).getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def stored_once(spark: SparkSession, key: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table stored under ``key`` and ``name`` in the shared folder; built and written if it isn't there yet."""
    path = stable_dir(spark, "tables", key, name)
    if not path_exists(spark, join_path(path, "_SUCCESS")):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


class Tables:
    """Raw inputs of one data folder and the tables derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str, radius_km: float = 3.0, reuse: bool = True):
        self.spark = ensure_utc(spark)
        self.data_dir = data_dir
        self.radius_km = radius_km
        self.reuse = reuse

    @cached_property
    def _key(self) -> str:
        return f"{inputs_fingerprint(self)}-{self.radius_km}"

    def _shared(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize a table that several branches of a job, or several jobs, read.

        Without this, every branch would recompute it from the raw inputs
        (Spark reuses a shuffle only between identical sub-plans). The table
        is written once as Parquet below the shared checkpoint folder and read
        back: the lineage is cut, a lost executor re-reads files instead of
        re-parsing raw messages, and later reads still prune columns and push
        filters down. Its folder is named after the inputs, so the next job
        over the same ones finds it there, and one copy serves them all.
        """
        return stored_once(self.spark, self._key, name, lambda: df) if self.reuse else df

    # raw inputs ---------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def charger_messages(self) -> DataFrame:
        return self.raw("charger_messages")

    @cached_property
    def stations(self) -> DataFrame:
        return load_stations(self.raw("stations"))

    @cached_property
    def weather_responses(self) -> DataFrame:
        return self.raw("weather_responses")

    @cached_property
    def grid_price_files(self) -> DataFrame:
        return self.raw("grid_price_files")

    @cached_property
    def api_requests(self) -> DataFrame:
        return self.raw("api_requests")

    # staging ------------------------------------------------------------
    @cached_property
    def staged_events(self) -> DataFrame:
        return self._shared("stage_charger_events", staging.stage_events(self.charger_messages))

    @cached_property
    def quarantine(self) -> DataFrame:
        return staging.quarantine_messages(self.charger_messages)

    @cached_property
    def weather_readings(self) -> DataFrame:
        return staging.normalize_weather(self.weather_responses)

    @cached_property
    def staged_weather(self) -> DataFrame:
        return self._shared("stage_weather", staging.stage_weather(self.weather_readings))

    @cached_property
    def staged_prices(self) -> DataFrame:
        return self._shared("stage_grid_prices", staging.stage_grid_prices(self.grid_price_files))

    # dimensions ---------------------------------------------------------
    @cached_property
    def dim_station(self) -> DataFrame:
        return dimensions.dim_station(self.stations)

    @cached_property
    def dim_geography(self) -> DataFrame:
        return dimensions.dim_geography(self.stations)

    def dim_date_time(self, start: dt.datetime = dt.datetime(2026, 7, 1), slots: int = 2880) -> DataFrame:
        return dimensions.dim_date_time(self.spark, start, slots)

    # facts --------------------------------------------------------------
    @cached_property
    def enriched_events(self) -> DataFrame:
        return enrich_events(self.staged_events, self.stations, self.staged_weather, self.staged_prices)

    @cached_property
    def session_pairs(self) -> DataFrame:
        return sessions.pair_sessions(self.staged_events)

    @cached_property
    def session_facts(self) -> DataFrame:
        return sessions.session_facts(
            self.session_pairs, self.stations, self.staged_weather, self.staged_prices
        )

    @cached_property
    def utilization(self) -> DataFrame:
        return self._shared(
            "station_utilization_15min", utilization.station_utilization(self.staged_events, self.stations)
        )

    @cached_property
    def pairs(self) -> DataFrame:
        return spatial.station_pairs(self.stations, self.radius_km)

    @cached_property
    def spatial_features(self) -> DataFrame:
        return spatial.spatial_demand_features(self.utilization, stations=self.stations, radius_km=self.radius_km)

    @cached_property
    def utilization_facts(self) -> DataFrame:
        return self._shared(
            "fact_station_utilization",
            facts.utilization_facts(
                self.utilization, self.spatial_features, self.stations, self.staged_weather, self.staged_prices
            )
        )

    @cached_property
    def anomaly_flags(self) -> DataFrame:
        return anomalies.anomaly_flags(self.utilization_facts, self.stations)

    @cached_property
    def training_dataset(self) -> DataFrame:
        return features.training_dataset(self.utilization_facts, self.stations)
