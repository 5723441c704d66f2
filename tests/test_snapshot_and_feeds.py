"""Snapshot load and publish round trips, and the JSON feeds."""

import json
import os

from pyspark.sql import functions as F

from sample_data import data
from miseplace.operators import lifecycle
from miseplace.sources import feeds, snapshot
from miseplace.sources.schemas import SNAPSHOT_SCHEMAS
from miseplace.sources.tables import load_tables


def test_load_snapshot_writes_normalised_tables(spark, scratch):
    source = data("odd")
    target = os.path.join(scratch, "snap")
    report = {r.table_name: (r.rows, r.changed_rows) for r in snapshot.load_snapshot(spark, source, target).collect()}
    assert set(report) == set(SNAPSHOT_SCHEMAS)
    loaded = load_tables(spark, source)
    opened = snapshot.open_snapshot(spark, target, logs=source)
    for name in SNAPSHOT_SCHEMAS:
        assert report[name][0] == loaded.table(name).count()
        assert opened.table(name).exceptAll(loaded.table(name)).count() == 0
        assert loaded.table(name).exceptAll(opened.table(name)).count() == 0
    raw = spark.read.parquet(os.path.join(source, "meal_orders.parquet"))
    changed = raw.filter(~F.col("status").eqNullSafe(F.lower(F.trim("status")))).count()
    assert report["meal_orders"][1] == changed > 0
    assert report["app_users"][1] == 0


def test_snapshot_without_manifest_is_not_opened(spark, scratch):
    target = os.path.join(scratch, "half")
    spark.range(1).write.parquet(os.path.join(target, "app_users.parquet"))
    try:
        snapshot.open_snapshot(spark, target)
    except Exception as e:
        assert "manifest" in str(e).lower() or "not exist" in str(e).lower() or "PATH_NOT_FOUND" in str(e)
    else:
        raise AssertionError("a folder without a manifest must not open")


def test_publish_references_unchanged_tables(spark, scratch):
    source = data("sf0.001")
    first = os.path.join(scratch, "first")
    snapshot.load_snapshot(spark, source, first)
    base = snapshot.open_snapshot(spark, first, logs=source)
    change = lifecycle.expire_idle_sessions(base)
    second = snapshot.publish(change, base, os.path.join(scratch, "second"))
    after = snapshot.open_snapshot(spark, second, logs=source)
    assert after.path("menu_items") == base.path("menu_items")
    expired = {r.session_id for r in change.result.collect()}
    statuses = {r.session_id: r.status for r in after.table_sessions.collect()}
    assert expired and all(statuses[s] == "closed" for s in expired)
    assert lifecycle.expire_idle_sessions(after).result.count() == 0


def test_json_feeds_keep_nulls(spark, scratch):
    t = load_tables(spark, data("odd"))
    folder = os.path.join(scratch, "feed")
    feeds.write_json_feed(feeds.customer_feed_json(t), folder)
    lines = [json.loads(x.value) for x in spark.read.text(folder).collect()]
    assert lines and all(set(o) == {"user_id", "username", "email", "phone_number", "loyalty_point"} for o in lines)
    assert any(o["email"] is None for o in lines)
    sessions = [json.loads(r.json) for r in feeds.session_feed_json(t).collect()]
    assert all(set(o) == {"session_id", "table_number", "status", "created_at", "order_count"} for o in sessions)
    assert any(o["created_at"] == "None" for o in sessions) or all(o["created_at"] for o in sessions)


def test_jobs_read_a_published_snapshot(spark, scratch, capsys):
    from miseplace.plans import reports

    source = data("sf0.001")
    target = os.path.join(scratch, "snap")
    snapshot.load_snapshot(spark, source, target)
    # The snapshot folder also serves the logs, so every job can run on it.
    for name in ("order_events", "customer_requests", "admin_requests"):
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).write.parquet(os.path.join(target, f"{name}.parquet"))
    assert reports.order_kpis(spark, target).collect() == reports.order_kpis(spark, source).collect()
    from miseplace.plans import service

    capsys.readouterr()
    service.board_status_filter(spark, target).explain()
    pushed = capsys.readouterr().out.split("PushedFilters: [")[1].split("], ReadSchema")[0]
    assert "IsNotNull(status)" in pushed and "EqualTo(status,preparing)" in pushed


def test_checkout_publishes_new_rows_beside_the_old(spark, scratch):
    from miseplace.plans import carts as carts_job

    source = data("sf0.01")
    target = os.path.join(scratch, "after-checkout")
    result = carts_job.checkout_orders(spark, source, target)
    accepted = result.filter("accepted").count()
    opened = snapshot.open_snapshot(spark, target, logs=source)
    before = load_tables(spark, source)
    assert len(opened.path("meal_orders")) == 2
    assert opened.meal_orders.count() == before.meal_orders.count() + accepted
    assert opened.payments.count() == before.payments.count() + accepted
    assert opened.meal_orders.groupBy("order_id").count().filter("count > 1").count() == 0
    new_orders = opened.meal_orders.join(before.meal_orders.select("order_id"), "order_id", "left_anti")
    assert new_orders.filter(F.col("status") != "pending").count() == 0
    closed_carts = opened.carts.join(new_orders.select("cart_id"), "cart_id").filter(F.col("status") != "closed").count()
    assert closed_carts == 0


def test_photo_files_are_attached_by_extension(spark, scratch):
    from miseplace.sources import photos

    folder = os.path.join(scratch, "uploads")
    os.makedirs(folder)
    # Made-up image bytes for the test; images are never decoded.
    for name, body in [("soup.PNG", b"\x89PNG-soup"), ("cake.png.exe", b"MZ"), ("tea.webp", b"RIFF-tea")]:
        with open(os.path.join(folder, name), "wb") as f:
            f.write(body)
    manifest = spark.createDataFrame(
        [(1, "soup.PNG", "image/png"), (2, "cake.png.exe", "image/png"), (3, "missing.jpg", "image/jpeg"), (4, "tea.webp", "image/webp")],
        "item_id long, path string, mimetype string",
    )
    change = photos.read_photo_files(spark, folder, manifest)
    got = {r.item_id: (r.accepted, r.reason) for r in change.result.collect()}
    assert got == {1: (True, None), 2: (False, "bad_extension"), 3: (False, "missing_file"), 4: (True, None)}
    stored = {r.item_id: bytes(r.photo) for r in change.extras["photos"].collect()}
    assert stored == {1: b"\x89PNG-soup", 4: b"RIFF-tea"}


def test_feed_jobs_write_what_they_return(spark, scratch):
    from miseplace.plans import accounts

    source = data("odd")
    for job, rows in ((accounts.session_feed_json, feeds.session_feed_json), (accounts.customer_feed_json, feeds.customer_feed_json)):
        folder = os.path.join(scratch, job.__name__)
        returned = job(spark, source, folder)
        expected = rows(load_tables(spark, source))
        assert returned.columns == expected.columns
        assert sorted(map(str, returned.collect())) == sorted(map(str, expected.collect()))
        assert sorted(r.value for r in spark.read.text(folder).collect()) == sorted(r.json for r in returned.collect())


def test_validated_requests_are_split_without_loss(spark, scratch):
    from miseplace.plans import quality

    source, folder = data("odd"), os.path.join(scratch, "validated")
    failing = quality.validate_requests(spark, source, folder)
    assert failing.count() == spark.read.parquet(f"{folder}/quarantine").count() > 0
    for log in ("customer_requests", "admin_requests"):
        passed = [r.seq for r in spark.read.parquet(f"{folder}/{log}.parquet").collect()]
        failed = [r.seq for r in failing.filter(F.col("source") == log).collect()]
        logged = {r.seq for r in spark.read.parquet(f"{source}/{log}.parquet").collect()}
        assert len(passed) == len({*passed}) and not {*passed} & {*failed}
        assert {*passed} | {*failed} == logged
