"""Jobs over the smallest data folder: laws that must hold on real inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from evdemand.operators import staging
from evdemand.plans import queries, refresh
from evdemand.plans.inputs import Tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_every_message_is_staged_or_quarantined(spark, small_dir):
    t = Tables(spark, small_dir)
    distinct = staging.distinct_messages(t.charger_messages)
    parsed = staging.parse_charger_messages(distinct)
    staged = parsed.filter(F.col("reason").isNull()).count()
    quarantined = t.quarantine.count()
    assert staged + quarantined == distinct.count()
    assert t.staged_events.select("event_id").distinct().count() == t.staged_events.count()


def test_pairs_are_symmetric_and_unique(spark, small_dir):
    t = Tables(spark, small_dir)
    pairs = t.pairs
    rev = pairs.select(F.col("neighbor_station_id").alias("focal_station_id"),
                       F.col("focal_station_id").alias("neighbor_station_id"))
    assert _same(pairs.select("focal_station_id", "neighbor_station_id"), rev)
    assert pairs.count() == pairs.select("focal_station_id", "neighbor_station_id").distinct().count()


def test_fact_keeps_every_utilization_row(spark, small_dir):
    t = Tables(spark, small_dir)
    assert t.utilization_facts.count() == t.utilization.count()
    assert t.enriched_events.count() == t.staged_events.count()


def test_incremental_refresh_equals_full_rebuild(spark, small_dir):
    t = Tables(spark, small_dir)
    store = refresh.incremental_refresh(spark, small_dir)

    def read(path, *drop):
        return refresh.read_stored(spark, path, drop)

    assert _same(read(store.staged, "event_date"), t.staged_events)
    assert _same(read(store.enriched, "event_date"), t.enriched_events)
    assert _same(read(store.utilization, "slot_date"), t.utilization)
    assert _same(read(store.spatial, "slot_date"), t.spatial_features)
    assert _same(read(store.facts, "slot_date"), t.utilization_facts)
    assert _same(read(store.flags, "detected_date"), t.anomaly_flags)
    assert _same(read(store.sessions, "session_date"), t.session_facts)


def test_merge_upsert_query_row_count_law(spark, small_dir):
    t = Tables(spark, small_dir)
    cutoff = queries.DEFAULT_CUTOFF
    target = staging.stage_events(queries._arrived_before(t, cutoff))
    since = cutoff - dt.timedelta(hours=6)
    updates = staging.stage_events(t.charger_messages.filter(F.col("create_time") >= F.lit(since.isoformat()).cast("timestamp_ntz")))
    merged = queries.merge_upsert(spark, small_dir)
    new_keys = updates.join(target, staging.EVENT_KEY, "left_anti").count()
    assert merged.count() == target.count() + new_keys
