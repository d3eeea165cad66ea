"""The daily job and the incremental refresh.

Both store every table as Parquet below one warehouse folder and read the
stored tables back for the next step, so each step starts from files rather
than from the raw messages (short lineage, cheap recovery after a lost
executor). Facts are partitioned by date; the incremental refresh rewrites
only the date partitions that newly arrived messages can change.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evdemand.functions.columns import ntz_lit
from evdemand.operators import anomalies, dimensions, facts, quality, sessions, spatial, staging, utilization
from evdemand.operators.enrichment import enrich_events
from evdemand.operators.incremental import merge_by_key, overwrite_partitions
from evdemand.plans.inputs import Tables
from evdemand.plans.warehouse import Warehouse
from evdemand.session import join_path, new_work_dir

PARTITION_COLUMNS = ("event_date", "slot_date", "session_date", "detected_date")
EVENT_ORDER_LAST = ["_kafka_offset", "_kafka_timestamp", "_kafka_partition"]


class QualityGateFailed(RuntimeError):
    pass


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    if partition_by:  # one file or a few for each date, however many tasks there are
        df.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ------------------------------------------------------------------ staging job

def stage_telemetry(t: Tables, root: str) -> tuple[DataFrame, DataFrame]:
    """Stage the telemetry of ``t`` into ``root``: unstageable messages go to
    ``quarantine_charger_messages`` with their reason (by arrival date), staged
    events to ``stage_charger_events`` (by event date). Returns both tables
    read back, without the partition columns."""
    spark = t.spark
    parsed = staging.parse_charger_messages(t.charger_messages)
    # Parsed once for both tables; the text is only needed of messages that can't be staged.
    text = F.when(F.col("reason").isNotNull(), F.col("raw_value"))
    parsed = Warehouse(spark).overwrite("parsed_messages", parsed.withColumn("raw_value", text))
    quarantine = parsed.where("reason is not null").select(*staging.QUARANTINE_COLUMNS).distinct()
    _write(quarantine.withColumn("create_date", F.to_date("create_time")), join_path(root, "quarantine_charger_messages"),
           "create_date")
    events = staging.latest_per_event(staging.staged_rows(parsed)).withColumn("event_date", F.to_date("event_timestamp"))
    _write(events, join_path(root, "stage_charger_events"), "event_date")
    return (
        spark.read.parquet(join_path(root, "stage_charger_events")).select(*staging.STAGED_EVENT_COLUMNS),
        spark.read.parquet(join_path(root, "quarantine_charger_messages")).select(*staging.QUARANTINE_COLUMNS),
    )


# ------------------------------------------------------------------ daily job

def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    as_of: dt.datetime = dt.datetime(2026, 7, 31, 2, 0, 0),
    enforce_quality_gate: bool = True,
    train: bool = True,
    model_version: str = "gbt-daily",
) -> DataFrame:
    """Run the daily job and return one row per step with its outcome.

    Steps: freshness gate on the raw telemetry, staging, dimensions, facts,
    features and anomaly flags (all stored), the 34 data tests (stored, and
    a gate for training), model training and batch predictions.
    """
    from evdemand.plans.modeling import ModelRun, batch_predictions

    root = warehouse or new_work_dir(spark, "daily_refresh")
    t = Tables(spark, data_dir)
    steps: list[tuple[str, str, int]] = []

    fresh = quality.check_raw_freshness(t.charger_messages, as_of, 6).collect()[0]
    if not fresh["passed"]:
        raise QualityGateFailed(f"no raw telemetry in the 6 hours before {as_of}")
    steps.append(("freshness_check", "passed", int(fresh["recent_rows"])))

    def store(name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        out = _write(df, join_path(root, name), partition_by)
        steps.append((name, "written", out.count()))
        return out

    events, quarantined = stage_telemetry(t, root)
    steps.append(("stage_charger_events", "written", events.count()))
    steps.append(("quarantine_charger_messages", "written", quarantined.count()))
    weather = store("stage_weather", t.staged_weather)
    prices = store("stage_grid_prices", t.staged_prices)
    store(
        "enrich_events",
        enrich_events(events.drop("event_date"), t.stations, weather, prices).withColumn(
            "event_date", F.to_date("event_timestamp")
        ),
        "event_date",
    )
    stations = store("dim_station", dimensions.dim_station(t.stations))
    geography = store("dim_geography", dimensions.dim_geography(t.stations))
    calendar = store("dim_date_time", dimensions.dim_date_time(spark))
    pairs = store("station_pairs", spatial.station_pairs(stations, t.radius_km))
    session_fact = store(
        "fact_charging_sessions",
        sessions.session_facts(sessions.pair_sessions(events), stations, weather, prices).withColumn(
            "session_date", F.to_date("session_start")
        ),
        "session_date",
    )
    util = store("station_utilization_15min", utilization.station_utilization(events, stations))
    spatial_feats = store("spatial_demand_features", spatial.spatial_demand_features(util, stations=stations, radius_km=t.radius_km))
    fact = store(
        "fact_station_utilization",
        facts.utilization_facts(util, spatial_feats, stations, weather, prices).withColumn(
            "slot_date", F.to_date("timestamp_15min")
        ),
        "slot_date",
    )
    flags = store("anomaly_flags", anomalies.anomaly_flags(fact, stations))
    from evdemand.operators.features import training_dataset

    t.training_dataset = store("ml_training_dataset", training_dataset(fact, stations))  # the model reads the stored one

    tested = {
        "stage_charger_events": events,
        "stage_weather": weather,
        "stage_grid_prices": prices,
        "dim_station": stations,
        "dim_date_time": calendar,
        "dim_geography": geography,
        "fact_charging_sessions": session_fact,
        "fact_station_utilization": fact,
        "anomaly_flags": flags,
        "station_pairs": pairs,
    }
    report = _write(quality.quality_report(tested), join_path(root, "quality_report"))
    failed = report.filter(~F.col("passed")).count()
    steps.append(("quality_report", "passed" if failed == 0 else f"{failed} tests failed", 34))

    if not train:
        steps.append(("train_utilization_model", "skipped: disabled", 0))
    elif failed and enforce_quality_gate:
        steps.append(("train_utilization_model", "skipped: data tests failed", 0))
        steps.append(("batch_predictions", "skipped: data tests failed", 0))
    else:
        run = ModelRun(t)
        n_test = run.scored_test.count()
        steps.append(("train_utilization_model", f"model at {run.model_path}", n_test))
        preds = batch_predictions(run, model_version, as_of)
        preds.write.mode("append").parquet(join_path(root, "fact_predictions"))
        steps.append(("batch_predictions", "appended", preds.count()))
    return spark.createDataFrame(steps, "step string, status string, rows bigint")


# ------------------------------------------------------------------ incremental refresh

class IncrementalTables:
    """Folders of the incrementally maintained tables."""

    def __init__(self, root: str):
        self.root = root
        self.staged = join_path(root, "stage_charger_events")
        self.enriched = join_path(root, "enrich_events")
        self.quarantine = join_path(root, "quarantine_charger_messages")
        self.sessions = join_path(root, "fact_charging_sessions")
        self.utilization = join_path(root, "station_utilization_15min")
        self.spatial = join_path(root, "spatial_demand_features")
        self.facts = join_path(root, "fact_station_utilization")
        self.flags = join_path(root, "anomaly_flags")


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether any partition was written to the end; those of an interrupted first write are still hidden.

    Overwriting partitions leaves no _SUCCESS file to look for.
    """
    partitions = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + "/*=*")
    found = partitions.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(partitions)
    return found is not None and len(found) > 0


def _in_dates(col: str, dates: Sequence[dt.date]):
    return F.col(col).isin(*[F.lit(d) for d in dates])


def refresh_increment(spark: SparkSession, t: Tables, messages: DataFrame, store: IncrementalTables) -> list[dt.date]:
    """Fold one batch of newly arrived messages into the stored tables.

    Returns the event dates whose partitions were recomputed. Every table
    equals a full rebuild over all messages folded in so far:

    * staged events merge by event key, keeping the latest copy, and their
      enriched rows are rebuilt for every date that received an event;
    * utilization, neighbour features and the utilization fact are
      recomputed for every date that received an event (a slot lies in its
      event's date, and neighbours share the slot);
    * sessions named by a new event are recomputed from all their events, and
      replace their earlier rows on whatever date those were stored;
    * anomaly flags are recomputed from the earliest touched date on, with
      each station's last earlier row seeding the spike rule.
    """
    work = Warehouse(spark)
    parsed = staging.parse_charger_messages(staging.distinct_messages(messages)).persist()
    try:
        bad = parsed.filter(F.col("reason").isNotNull()).select(
            *staging.QUARANTINE_COLUMNS, F.to_date("create_time").alias("create_date")
        )
        merge_by_key(spark, store.quarantine, bad, ["msg_partition", "msg_offset"], "create_date",
                     keep="first", order=["create_time"])
        latest = staging.latest_per_event(staging.staged_rows(parsed)).withColumn(
            "event_date", F.to_date("event_timestamp")
        )
        named = work.overwrite("named_sessions", latest.where("session_id is not null").select("session_id").distinct())
        dates = sorted(r[0] for r in latest.select("event_date").distinct().collect() if r[0] is not None)
        merge_by_key(spark, store.staged, latest, staging.EVENT_KEY, "event_date", keep="last",
                     order=EVENT_ORDER_LAST)
    finally:
        parsed.unpersist()
    if not dates:
        return []

    stations, weather, prices = t.stations, t.staged_weather, t.staged_prices
    staged_all = spark.read.parquet(store.staged)

    # enriched events, utilization, neighbour features and the fact for the touched dates
    touched = staged_all.filter(_in_dates("event_date", dates))
    enriched = enrich_events(touched.drop("event_date"), stations, weather, prices).withColumn(
        "event_date", F.to_date("event_timestamp")
    )
    overwrite_partitions(enriched, store.enriched, "event_date")
    util = utilization.station_utilization(touched, stations).withColumn("slot_date", F.to_date("timestamp_15min"))
    overwrite_partitions(util, store.utilization, "slot_date")
    util_d = spark.read.parquet(store.utilization).filter(_in_dates("slot_date", dates))
    feats = spatial.spatial_demand_features(util_d, stations=stations, radius_km=t.radius_km).withColumn(
        "slot_date", F.to_date("timestamp_15min"))
    overwrite_partitions(feats, store.spatial, "slot_date", dates)
    feats_d = read_stored(spark, store.spatial).filter(_in_dates("slot_date", dates))
    fact = facts.utilization_facts(util_d.drop("slot_date"), feats_d.drop("slot_date"), stations, weather, prices)
    overwrite_partitions(fact.withColumn("slot_date", F.to_date("timestamp_15min")), store.facts, "slot_date")

    # sessions that the new events name, from all their events, beside the others of the dates they are or were on
    events = staged_all.drop("event_date").join(named, "session_id", "left_semi")
    rows = work.overwrite("sessions", sessions.session_facts(
        sessions.pair_sessions(events), stations, weather, prices).withColumn("session_date", F.to_date("session_start")))
    changed = rows.select("session_date")
    if _exists(spark, store.sessions):
        before = read_stored(spark, store.sessions)
        changed = changed.union(before.join(named, "session_id", "left_semi").select("session_date"))
    session_dates = [r[0] for r in changed.distinct().collect()]
    if _exists(spark, store.sessions):
        others = before.filter(_in_dates("session_date", session_dates)).join(named, "session_id", "left_anti")
        rows = work.overwrite("all_sessions", rows.unionByName(others))
    overwrite_partitions(rows, store.sessions, "session_date", session_dates or dates)

    # anomaly flags from the earliest touched date on
    start = dates[0]
    all_facts = read_stored(spark, store.facts)
    recent = all_facts.filter(F.col("slot_date") >= F.lit(start))
    older = all_facts.filter(F.col("slot_date") < F.lit(start))
    prior = anomalies.latest_slot_rows(older, recent.columns)
    flags = anomalies.anomaly_flags(recent.unionByName(prior), stations).filter(
        F.col("detected_at") >= ntz_lit(dt.datetime.combine(start, dt.time()))
    ).withColumn("detected_date", F.to_date("detected_at"))
    flag_dates = [r[0] for r in recent.select("slot_date").distinct().collect()]
    overwrite_partitions(flags, store.flags, "detected_date", flag_dates)
    return dates


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[dt.datetime] = (dt.datetime(2026, 7, 10), dt.datetime(2026, 7, 20)),
    warehouse: str | None = None,
) -> IncrementalTables:
    """Fold the telemetry in by arrival time: before the first cutoff, then
    between cutoffs, then the rest; weather, prices and stations are whole."""
    t = Tables(spark, data_dir)
    store = IncrementalTables(warehouse or new_work_dir(spark, "incremental_refresh"))
    bounds = [None, *cutoffs, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("create_time") >= ntz_lit(lo))
        if hi is not None:
            cond = cond & (F.col("create_time") < ntz_lit(hi))
        refresh_increment(spark, t, t.charger_messages.filter(cond), store)
    return store


def read_stored(spark: SparkSession, path: str, drop: Sequence[str] = ()) -> DataFrame:
    """A stored table without the blank rows that keep its emptied partitions."""
    df = spark.read.parquet(path)
    own = [c for c in df.columns if c not in PARTITION_COLUMNS]
    return df.dropna("all", subset=own).drop(*drop)
