"""Physical-plan checks: the shapes that must hold at scale."""

from evdemand.plans.inputs import Tables


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_station_pairs_use_an_equi_join(spark, small_dir):
    plan = _plan(Tables(spark, small_dir).pairs)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_windows_are_partitioned_by_station(spark, small_dir):
    t = Tables(spark, small_dir)
    for df in (t.anomaly_flags, t.training_dataset):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for line in plan.splitlines():
            if "Window [" in line:
                assert "[station_id" in line.split("Window [", 1)[1].split("],", 1)[1], line


def test_scans_read_only_needed_columns(spark, small_dir):
    t = Tables(spark, small_dir, reuse=False)
    plan = t.utilization._jdf.queryExecution().executedPlan().toString()
    schemas = [line.split("ReadSchema: ", 1)[1] for line in plan.splitlines() if "ReadSchema: " in line]
    messages = [s for s in schemas if "msg_value" in s]
    assert messages and all("topic" not in s and "msg_key" not in s for s in messages)
    stations = [s for s in schemas if "max_capacity_kw" in s]
    assert stations and all("station_name" not in s and "install_date" not in s for s in stations)


def test_staging_parses_each_message_once(spark, small_dir):
    t = Tables(spark, small_dir, reuse=False)
    plan = t.staged_events._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_staging_makes_event_ids_after_the_copies_are_gone(spark, small_dir):
    t = Tables(spark, small_dir, reuse=False)
    plan = t.staged_events._jdf.queryExecution().optimizedPlan().toString()
    staged, _, shuffled = plan.partition("Aggregate")
    assert "md5" in staged and "md5" not in shuffled


def test_neighbour_loads_travel_as_one_row_a_day(spark, small_dir):
    t = Tables(spark, small_dir)
    plan = t.spatial_features._jdf.queryExecution().optimizedPlan().toString()
    _, _, sent = plan.partition("RepartitionByExpression")
    assert "collect_list" in sent and "inline" not in sent
