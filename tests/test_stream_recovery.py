"""Streams over tables stored as folders, and micro-batches that run again."""

import re

import pytest
from sample_data import data

from miseplace.functions.rules import DEFAULT_RULES
from miseplace.operators.reports import completed_orders
from miseplace.plans import lifecycle, streams
from miseplace.plans._run import tables
from miseplace.sources.schemas import ORDER_EVENTS
from miseplace.streaming import jobs, source
from miseplace.streaming.jobs import _LifecycleBatch, lifecycle_changes
from miseplace.streaming.source import latest_by_key, new_workspace, write_version


def test_table_stored_as_folder_streams_whole(spark, scratch):
    events = spark.read.parquet(f"{data('sf0.001')}/order_events.parquet")
    events.repartition(4).write.parquet(f"{scratch}/order_events.parquet")
    landed = streams.dedupe_event_stream(spark, scratch)
    assert landed.count() == events.select("seq").distinct().count() > 0


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_retried_batch_changes_nothing(spark, adaptive):
    events = spark.read.parquet(f"{data('sf0.001')}/order_events.parquet").dropDuplicates(["seq"])
    middle = events.approxQuantile("seq", [0.5], 0.0)[0]
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        space = new_workspace(spark, "retry")
        step = _LifecycleBatch(space, DEFAULT_RULES)
        step(events.where(events.seq <= middle), 0)
        # The clock passes deadlines of sittings that this batch has no event of.
        later = events.where(events.seq > middle)
        step(later, 1)
        first = sorted(map(str, lifecycle_changes(spark, space).collect()))
        step(later, 1)
        assert sorted(map(str, lifecycle_changes(spark, space).collect())) == first != []
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_first_batch_finds_its_sittings_once(spark, monkeypatch):
    events = spark.read.schema(ORDER_EVENTS).parquet(f"{data('sf0.001')}/order_events.parquet").dropDuplicates(["seq"])
    calls, keyed = [], jobs.keyed_events
    monkeypatch.setattr(jobs, "keyed_events", lambda *args: calls.append(1) or keyed(*args))
    space = new_workspace(spark, "backlog")
    _LifecycleBatch(space, DEFAULT_RULES)(events, 0)
    assert len(calls) == 1
    assert lifecycle_changes(spark, space).count() > 0


def test_rows_of_a_single_batch_are_read_as_they_are(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "key string, value int")
    write_version(rows, f"{scratch}/rows", 4)
    with monkeypatch.context() as m:
        m.setattr(source, "written", lambda df: pytest.fail("newest batches were looked up"))
        assert sorted(r.value for r in latest_by_key(spark, f"{scratch}/rows", rows.schema, ["key"]).collect()) == [1, 2, 3]
    write_version(rows.where("value = 1"), f"{scratch}/rows", 5)
    assert sorted(r.value for r in latest_by_key(spark, f"{scratch}/rows", rows.schema, ["key"]).collect()) == [1, 3]


def test_status_filter_reaches_the_scan(spark, scratch, capsys):
    lifecycle.apply_status_updates(spark, data("sf0.001"), target=f"{scratch}/next")
    completed_orders(tables(spark, f"{scratch}/next")).explain("formatted")
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(status", capsys.readouterr().out)
