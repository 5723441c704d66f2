"""Streams against batch answers: split the event log into files, stream them in
several micro-batches with a stop and restart in between, and compare."""

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sample_data import data
from miseplace.functions.rules import DEFAULT_RULES
from miseplace.sources.schemas import ORDER_EVENTS
from miseplace.sources.tables import load_tables
from miseplace.streaming import jobs
from miseplace.streaming.replay import changes_view, replay_log
from miseplace.streaming.source import Workspace, read_event_stream, run_until_caught_up

PARTS = 6


@pytest.fixture(scope="module")
def log_parts(tmp_path_factory):
    """The sf0.01 event log in arrival order, cut into files; every fifth file repeats rows of the one before."""
    table = pq.read_table(os.path.join(data("sf0.01"), "order_events.parquet"))
    folder = tmp_path_factory.mktemp("event-files")
    size = -(-table.num_rows // PARTS)
    for i in range(PARTS):
        part = table.slice(i * size, size)
        if i % 5 == 4:
            part = pa.concat_tables([table.slice((i - 1) * size, 50), part])
        pq.write_table(part, folder / f"order_events-{i:03d}.parquet")
    return str(folder), table.to_pandas()


def _stream_in_two_runs(spark, folder, start, scratch):
    """Run a stream over the first half of the files, stop, then over all files from the same checkpoint."""
    ws = Workspace(os.path.join(scratch, "ws"))
    staging = os.path.join(scratch, "incoming")
    os.makedirs(staging)
    names = sorted(os.listdir(folder))
    for name in names[: PARTS // 2]:
        os.link(os.path.join(folder, name), os.path.join(staging, name))
    run_until_caught_up(start(read_event_stream(spark, staging, files_per_batch=1), ws))
    for name in names[PARTS // 2 :]:
        os.link(os.path.join(folder, name), os.path.join(staging, name))
    run_until_caught_up(start(read_event_stream(spark, staging, files_per_batch=1), ws))
    return ws


def test_dedupe_lands_each_event_once_across_restarts(spark, log_parts, scratch):
    folder, events = log_parts
    ws = _stream_in_two_runs(spark, folder, jobs.start_dedupe, scratch)
    landed = jobs.landed_events(spark, ws)
    assert landed.count() == events.seq.nunique()
    assert landed.groupBy("seq").count().filter("count > 1").count() == 0


def test_session_counts_equal_batch_counts(spark, log_parts, scratch):
    folder, events = log_parts
    ws = _stream_in_two_runs(spark, folder, jobs.start_session_counts, scratch)
    got = {r.session_id: (r.table_number, r.order_count) for r in jobs.session_counts(spark, ws).collect()}
    ev = events.drop_duplicates("seq")
    started = ev[ev.kind == "session_started"].sort_values(["ts", "seq"]).drop_duplicates("session_id")
    placed = ev[(ev.kind == "order_placed") & ev.session_id.notna()]
    counts = placed.groupby("session_id").order_id.nunique()
    expected = {int(r.session_id): (int(r.table_number), int(counts.get(r.session_id, 0))) for r in started.itertuples()}
    assert got == expected


def test_lifecycle_stream_equals_batch_replay(spark, log_parts, scratch):
    folder, _ = log_parts
    ws = _stream_in_two_runs(spark, folder, jobs.start_lifecycle, scratch)
    streamed = jobs.lifecycle_changes(spark, ws)
    batch = changes_view(replay_log(load_tables(spark, data("sf0.01")).order_events))
    cols = ["seq", "ts", "session_id", "order_id", "old_status", "new_status", "cause"]
    assert streamed.select(cols).exceptAll(batch.select(cols)).count() == 0
    assert batch.select(cols).exceptAll(streamed.select(cols)).count() == 0


def test_events_of_a_date_land_in_few_files(spark, scratch):
    """Made-up events of one day, spread over many tasks."""
    folder = os.path.join(scratch, "landed", "batch_id=0")
    given = {"seq": "id", "ts": "timestamp_ntz'2024-02-15 10:00:00'", "kind": "'session_started'", "session_id": "id", "table_number": "4"}
    columns = [f"CAST({given.get(c.name, 'NULL')} AS {c.dataType.simpleString()}) AS {c.name}" for c in ORDER_EVENTS]
    events = spark.range(0, 400, 1, 16).selectExpr(*columns)
    jobs._LifecycleBatch(Workspace(scratch), DEFAULT_RULES)(events, 0)
    files = [name for _, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]
    assert 0 < len(files) <= jobs.FILES_A_DATE


def _notification_model(events):
    """Order-level rules, one event at a time in (ts, seq) order."""
    ev = events.drop_duplicates("seq").sort_values(["ts", "seq"])
    orders, out = {}, set()
    for e in ev.itertuples():
        ts = e.ts
        for o in orders.values():
            if o["status"] in ("pending", "preparing") and o["placed"] + pd.Timedelta(minutes=o["prep"]) <= ts:
                o["status"], o["prep"] = "ready", 0
        if e.kind == "order_placed" and pd.notna(e.order_id) and int(e.order_id) not in orders:
            prep = 0 if pd.isna(e.preparation_time) else int(e.preparation_time)
            orders[int(e.order_id)] = {"status": "pending", "prep": prep or 10, "placed": ts}
        elif e.kind == "status_update" and pd.notna(e.order_id) and int(e.order_id) in orders:
            o = orders[int(e.order_id)]
            req = None if e.status is None else e.status.strip().lower()
            if req not in ("pending", "preparing", "ready", "closed"):
                continue
            if o["status"] == "ready" and req not in ("ready", "closed"):
                continue
            o["status"] = req
            if req == "ready":
                o["prep"] = 0
            elif req == "pending" and o["prep"] == 0:
                o["prep"] = 10
            out |= {(int(e.seq), a, int(e.order_id), req) for a in ("customer", "staff")}
    return out


def test_notifications_follow_the_order_rules(spark, log_parts, scratch):
    folder, events = log_parts
    ws = _stream_in_two_runs(spark, folder, jobs.start_lifecycle, scratch)
    got = {(r.seq, r.audience, r.order_id, r.status) for r in jobs.notifications(jobs.lifecycle_changes(spark, ws)).collect()}
    assert got == _notification_model(events)


def test_board_counts_from_stream(spark, log_parts, scratch):
    folder, events = log_parts
    ws = _stream_in_two_runs(spark, folder, jobs.start_lifecycle, scratch)
    board = jobs.board(spark, ws)
    counts = jobs.board_counts(board).first()
    assert counts.active_orders == board.count()
    assert board.filter(F.col("remaining_minutes") < 0).count() == 0
    ev = events.drop_duplicates("seq").sort_values(["ts", "seq"])
    first_placed = ev[(ev.kind == "order_placed") & ev.order_id.notna()].drop_duplicates("order_id")
    per_session = first_placed[first_placed.session_id.notna()].groupby("session_id").order_id.nunique()
    started = set(ev[ev.kind == "session_started"].session_id.dropna().astype(int))
    expected = {s: int(per_session.get(s, 0)) for s in started}
    got = {r.session_id: r.order_count for r in jobs.session_list(spark, ws).collect()}
    assert got == expected


def test_dashboard_equals_a_full_recount(spark, scratch):
    """Counts moved by several batches, one of them run twice, and the closures behind the session list."""
    events = spark.read.parquet(f"{data('sf0.001')}/order_events.parquet").dropDuplicates(["seq"])
    ws = Workspace(f"{scratch}/ws")
    step = jobs._LifecycleBatch(ws, DEFAULT_RULES)
    cuts = [0, *events.approxQuantile("seq", [0.3, 0.7], 0.0), float("inf")]
    for batch, (low, high) in enumerate(zip(cuts, cuts[1:])):
        for _ in range(1 + (batch == 1)):
            step(events.where((events.seq > low) & (events.seq <= high)), batch)
    final = replay_log(events).collect()
    states = [r for r in final if r.record == "state"]
    orders = {r.order_id: r.new_status for r in states if r.order_id is not None}
    sessions = {r.session_id: r.new_status for r in states if r.order_id is None}
    many = lambda held, *statuses: sum(s in statuses for s in held.values())
    rows = jobs.dashboard(spark, ws).collect()
    assert {r.figure: r.value for r in rows if r.view == "counts"} == {
        "active_orders": many(orders, "pending", "preparing", "ready", "closed"),
        "pending_orders": many(orders, "pending"),
        "preparing_orders": many(orders, "preparing"),
        "ready_orders": many(orders, "ready"),
        "open_sessions": many(sessions, "active", "ordered"),
        "closed_sessions": many(sessions, "closed"),
    }
    assert {r.order_id: r.status for r in rows if r.view == "board"} == orders
    assert {r.session_id: r.status for r in rows if r.view == "sessions"} == sessions
    closures = {(r.session_id, r.reason) for r in jobs.session_closures(jobs.lifecycle_changes(spark, ws)).collect()}
    assert closures == {(r.session_id, r.cause) for r in final if r.record == "change" and r.order_id is None and r.new_status == "closed"}
    assert {i for i, _ in closures} == {i for i, status in sessions.items() if status == "closed"}


def test_kitchen_lateness_matches_model(spark, log_parts):
    from miseplace.streaming.replay import ready_times

    _, events = log_parts
    ev = events.drop_duplicates("seq").sort_values(["ts", "seq"])
    orders, ready, waiting = {}, {}, set()

    def run_deadlines(until):
        for oid in list(waiting):
            o = orders[oid]
            due = o["placed"] + pd.Timedelta(minutes=o["prep"])
            if due <= until:
                o["status"], o["prep"] = "ready", 0
                ready.setdefault(oid, due)
                waiting.discard(oid)

    for e in ev.itertuples():
        run_deadlines(e.ts)
        if e.kind == "order_placed" and pd.notna(e.order_id) and int(e.order_id) not in orders:
            prep = 0 if pd.isna(e.preparation_time) else int(e.preparation_time)
            orders[int(e.order_id)] = {"status": "pending", "prep": prep or 10, "placed": e.ts, "prep0": prep or 10}
            waiting.add(int(e.order_id))
        elif e.kind == "status_update" and pd.notna(e.order_id) and int(e.order_id) in orders:
            o = orders[int(e.order_id)]
            req = None if e.status is None else e.status.strip().lower()
            if req not in ("pending", "preparing", "ready", "closed") or (o["status"] == "ready" and req not in ("ready", "closed")):
                continue
            o["status"] = req
            if req == "ready":
                o["prep"] = 0
                ready.setdefault(int(e.order_id), e.ts)
            elif req == "pending" and o["prep"] == 0:
                o["prep"] = 10
            if req in ("pending", "preparing"):
                waiting.add(int(e.order_id))
            else:
                waiting.discard(int(e.order_id))
    run_deadlines(ev.ts.max())
    expected = {
        oid: (o["placed"].to_pydatetime(), ready[oid].to_pydatetime() if oid in ready else None, o["prep0"])
        for oid, o in orders.items()
    }
    got = {
        r.order_id: (r.placed_at, r.ready_at, r.prep)
        for r in ready_times(replay_log(load_tables(spark, data("sf0.01")).order_events)).collect()
    }
    assert got == expected


def test_ready_times_replay_the_log_once(spark, capsys):
    from miseplace.streaming.replay import ready_times

    ready_times(replay_log(load_tables(spark, data("sf0.01")).order_events)).explain()
    assert capsys.readouterr().out.count("MapInArrow ") == 1
