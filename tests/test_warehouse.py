"""Maintained tables after interrupted merges and with rows that change their date."""

import datetime as dt
import os
import tempfile

import pytest

from evdemand.operators import incremental
from evdemand.plans.refresh import _exists
from evdemand.plans.warehouse import Warehouse

DAY = dt.datetime(2026, 7, 1)
SCHEMA = "k string, at timestamp_ntz, v int"


def table(spark, rows):
    return spark.createDataFrame([(k, DAY + dt.timedelta(days=d), v) for k, d, v in rows], SCHEMA)


def content(df):
    return sorted((r.k, (r.at - DAY).days, r.v) for r in df.collect())


def test_an_interrupted_merge_never_comes_back_after_a_rewrite(spark, monkeypatch):
    store = Warehouse(spark)
    store.merge("t", table(spark, [("a", 0, 1), ("b", 1, 1)]), ["k"], "at")

    def crash(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(incremental, "overwrite_partitions", crash)
        with pytest.raises(KeyboardInterrupt):
            store.merge("t", table(spark, [("a", 0, 2)]), ["k"], "at")
    store.overwrite("t", table(spark, [("a", 0, 3), ("new", 0, 3), ("b", 1, 3)]), "at")
    assert content(store.merge("t", table(spark, [("b", 1, 4)]), ["k"], "at")) == [("a", 0, 3), ("b", 1, 4), ("new", 0, 3)]


def test_a_row_that_moves_leaves_its_old_date(spark):
    store, like = Warehouse(spark), table(spark, [])
    store.merge_moving("t", table(spark, [("a", 0, 1), ("b", 1, 1), ("c", 2, 1), ("d", 3, 1)]), ["k"], "at")
    folder = os.path.join(store.root.removeprefix("file:"), "t")
    untouched = set(os.listdir(os.path.join(folder, "partition_date=2026-07-04")))
    for _ in range(2):  # the second time nothing changes
        store.merge_moving("t", table(spark, [("a", 1, 1), ("b", 1, 1), ("c", 2, 5), ("d", 3, 1)]), ["k"], "at")
        assert content(store.read("t", like, ["k"])) == [("a", 1, 1), ("b", 1, 1), ("c", 2, 5), ("d", 3, 1)]
    assert set(os.listdir(os.path.join(folder, "partition_date=2026-07-04"))) == untouched
    # A later row may come to the emptied date.
    store.merge_moving("t", table(spark, [("e", 0, 1)]), ["k"], "at")
    assert content(store.read("t", like, ["k"])) == [("a", 1, 1), ("b", 1, 1), ("c", 2, 5), ("d", 3, 1), ("e", 0, 1)]


def test_an_unfinished_first_write_is_no_table(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    os.makedirs(os.path.join(folder, "t", ".spark-staging-1", "day=2026-07-01"))
    assert not _exists(spark, os.path.join(folder, "t")) and not _exists(spark, os.path.join(folder, "none"))
    incremental.overwrite_partitions(table(spark, [("a", 0, 1)]).withColumnRenamed("at", "day"), os.path.join(folder, "t"), "day")
    assert _exists(spark, os.path.join(folder, "t"))
