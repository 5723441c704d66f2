"""Streaming jobs over the order-event log.

* ``start_dedupe``: land every event exactly once per seq (append-only table).
* ``start_session_counts``: live order counts per table session.
* ``start_lifecycle``: the order and session lifecycle (status updates,
  auto-ready at prep deadlines, auto-close, idle expiry, manual close), from
  which notifications, session closures and the kitchen board are read.

Events can arrive more than a day late, and late events still count, so no
watermark drops anything.  Repeated deliveries are removed with a streaming
``dropDuplicates`` on seq.  The lifecycle stream lands each micro-batch's new
events, then replays only the sittings (sessions) the batch touched, plus
those whose next deadline the stream's clock has passed, from all their
landed events.  A late event therefore corrects its sitting exactly, and the
views equal a batch replay of the whole log once the stream has caught up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from miseplace.functions.expressions import floor_minutes
from miseplace.functions.rules import DEFAULT_RULES, ORDER_STATUSES, Rules
from miseplace.sources.schemas import ORDER_EVENTS
from miseplace.streaming.replay import (
    REPLAY_SCHEMA,
    changes_view,
    from_micros,
    keyed_events,
    replay_sittings,
    sitting_keys,
    to_micros,
)
from miseplace.streaming.source import Workspace, latest_by_key, read_event_stream, write_version

AUDIENCES = ("customer", "staff")


def _schema_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


# ---------------------------------------------------------------- landing


def start_dedupe(events: DataFrame, ws: Workspace, available_now: bool = True) -> StreamingQuery:
    """Append each event once per seq to ``ws.output('events')`` (a Parquet table)."""
    writer = (
        events.dropDuplicates(["seq"])
        .writeStream.format("parquet")
        .option("path", ws.output("events"))
        .option("checkpointLocation", ws.checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def landed_events(spark: SparkSession, ws: Workspace) -> DataFrame:
    return spark.read.schema(ORDER_EVENTS).parquet(ws.output("events"))


# ---------------------------------------------------------------- session counts

_COUNTS = "session_id bigint, table_number int, opened_at timestamp_ntz, order_count bigint"


def start_session_counts(events: DataFrame, ws: Workspace, available_now: bool = True) -> StreamingQuery:
    """Keep, per session, its table, opening time and number of distinct orders placed."""
    started = F.col("kind") == "session_started"
    placed = F.col("kind") == "order_placed"
    # A session start counts once per seq, an order once per (session, order).
    once = F.when(placed, F.concat(F.lit("o"), F.col("order_id").cast("string"))).otherwise(
        F.concat(F.lit("s"), F.col("seq").cast("string"))
    )
    counts = (
        events.filter((started | (placed & F.col("order_id").isNotNull())) & F.col("session_id").isNotNull())
        .withColumn("_once", once)
        .dropDuplicates(["session_id", "_once"])
        .groupBy("session_id")
        .agg(
            F.min(F.when(started, F.struct("ts", "seq", "table_number"))).alias("_first"),
            F.count(F.when(placed, 1)).alias("order_count"),
        )
        .select(
            "session_id",
            F.col("_first.table_number").alias("table_number"),
            F.col("_first.ts").alias("opened_at"),
            "order_count",
        )
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, ws.output("counts"), batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", ws.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def session_counts(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Current counts per session that has a start event."""
    rows = latest_by_key(spark, ws.output("counts"), _schema_of(_COUNTS), ["session_id"])
    return rows.filter(F.col("opened_at").isNotNull())


# ---------------------------------------------------------------- lifecycle

_LANDED = StructType(
    ORDER_EVENTS.fields + [StructField("event_date", DateType()), StructField("batch_id", LongType())]
)
_PLACED = "kind string, order_id bigint, ts timestamp_ntz, seq bigint, session_id bigint"
_CLOCK = "now_us bigint"
_EPOCH = dt.datetime(1970, 1, 1)
#: Tasks that write a micro-batch's events of one date.
FILES_A_DATE = 4


#: What the dashboard counts: orders on the board by status, and sessions.
_COUNTED = {
    "active_orders": "order_id IS NOT NULL AND new_status IN ('pending', 'preparing', 'ready', 'closed')",
    "pending_orders": "order_id IS NOT NULL AND new_status = 'pending'",
    "preparing_orders": "order_id IS NOT NULL AND new_status = 'preparing'",
    "ready_orders": "order_id IS NOT NULL AND new_status = 'ready'",
    "open_sessions": "order_id IS NULL AND new_status IN ('active', 'ordered')",
    "closed_sessions": "order_id IS NULL AND new_status = 'closed'",
}


def _moved_counts(before: DataFrame, now: DataFrame) -> DataFrame:
    """One row: each count over the sittings as they are ``now``, less what it was ``before``."""
    states = now.withColumn("side", F.lit(1)).unionByName(before.withColumn("side", F.lit(-1))).filter(F.col("record") == "state")
    moved = lambda rule: F.coalesce(F.sum(F.when(F.expr(rule), F.col("side"))), F.lit(0)).cast("bigint")
    return states.agg(*(moved(rule).alias(name) for name, rule in _COUNTED.items()))


class _LifecycleBatch:
    """The micro-batch step of the lifecycle stream.

    1. Land the batch's new events, partitioned by event date.
    2. Record the batch's order placements (order -> sitting map) and clock.
    3. Find the sittings to replay: those the batch's events belong to, and
       those whose next deadline the clock has now passed.
    4. Replay them from their landed events, reading only the event dates from
       the earliest first event among them (each sitting's first event time is
       kept with its replay), and write the result under the batch id.
    5. Write by how much this moved each of the dashboard's counts.
    """

    def __init__(self, ws: Workspace, rules: Rules):
        self.ws = ws
        self.rules = rules

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ws = self.ws
        batch = batch.withColumn("event_date", F.to_date("ts")).persist()
        touched = None
        try:
            # A few files a date, however many tasks the batch has.
            dealt = batch.repartition("event_date", F.pmod("seq", F.lit(FILES_A_DATE)))
            dealt.write.mode("overwrite").partitionBy("event_date").parquet(f"{ws.output('landed')}/batch_id={batch_id}")
            placed = batch.filter(F.col("kind") == "order_placed").select("kind", "order_id", "ts", "seq", "session_id")
            write_version(placed, ws.output("placements"), batch_id)
            write_version(batch.agg(F.max(to_micros("ts")).alias("now_us")), ws.output("clock"), batch_id)

            keys = sitting_keys(latest_all(spark, ws.output("placements"), _PLACED))
            clock = stream_clock(spark, ws)
            previous = replayed(spark, ws, before=batch_id)
            landed = spark.read.schema(_LANDED).parquet(ws.output("landed"))
            affected = None
            # The first micro-batch, often a long backlog, replays all it landed: there is nothing to choose from.
            if batch_id > 0:
                touched = keyed_events(batch.drop("event_date"), keys).select("key", "ts_us").persist()
                woken = (
                    previous.filter((F.col("record") == "state") & F.col("due_us").isNotNull())
                    .crossJoin(F.broadcast(clock))
                    .filter(F.col("due_us") <= F.col("now_us"))
                    .select("key")
                )
                affected = touched.select("key").unionByName(woken).distinct()
                spans = previous.filter(F.col("record") == "span").select("key", F.col("ts_us").alias("first_us"))
                starts = affected.join(spans, "key").select("first_us").unionByName(
                    touched.select(F.col("ts_us").alias("first_us"))
                )
                first = starts.agg(F.min("first_us")).first()[0]
                if first is None:
                    return
                since = (_EPOCH + dt.timedelta(microseconds=int(first))).date()
                landed = landed.filter(F.col("event_date") >= F.lit(since))
            events = keyed_events(landed.drop("event_date", "batch_id"), keys)
            if affected is not None:
                events = events.join(affected, "key", "left_semi")
            events = events.crossJoin(F.broadcast(clock))
            write_version(replay_sittings(events, self.rules), ws.output("replayed"), batch_id)
            now = spark.read.schema(_schema_of(REPLAY_SCHEMA)).parquet(f"{ws.output('replayed')}/batch_id={batch_id}")
            before = previous.join(now.select("key").distinct(), "key", "left_semi")
            write_version(_moved_counts(before, now), ws.output("moved_counts"), batch_id)
        finally:
            batch.unpersist()
            if touched is not None:
                touched.unpersist()


def latest_all(spark: SparkSession, folder: str, ddl: str) -> DataFrame:
    """Every row written under ``folder`` by any batch."""
    return spark.read.schema(_schema_of(ddl + ", batch_id bigint")).parquet(folder).drop("batch_id")


def stream_clock(spark: SparkSession, ws: Workspace) -> DataFrame:
    """One row: the latest event time the stream has seen, in microseconds."""
    return latest_all(spark, ws.output("clock"), _CLOCK).agg(F.max("now_us").alias("now_us"))


def start_lifecycle(
    events: DataFrame, ws: Workspace, rules: Rules = DEFAULT_RULES, available_now: bool = True
) -> StreamingQuery:
    """Run the lifecycle on the event stream; read results with the views below."""
    writer = (
        events.dropDuplicates(["seq"])
        .writeStream.foreachBatch(_LifecycleBatch(ws, rules))
        .option("checkpointLocation", ws.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def replayed(spark: SparkSession, ws: Workspace, before: int | None = None) -> DataFrame:
    """The current replay rows of every sitting, or those ``before`` a batch, which a retry of it must start from."""
    return latest_by_key(spark, ws.output("replayed"), _schema_of(REPLAY_SCHEMA), ["key"], before)


def lifecycle_changes(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Every change so far: seq (NULL for time-driven ones), ts, session, order, user, statuses, cause."""
    return changes_view(replayed(spark, ws))


def notifications(changes: DataFrame) -> DataFrame:
    """A customer and a staff record per accepted manual status update."""
    manual = changes.filter((F.col("cause") == "manual") & F.col("order_id").isNotNull())
    return manual.select(
        "seq", F.explode(F.array(*[F.lit(a) for a in AUDIENCES])).alias("audience"), "order_id", F.col("new_status").alias("status")
    )


def session_closures(changes: DataFrame) -> DataFrame:
    """Session closures with their time and reason (expired, manual or all_ready)."""
    return changes.filter(F.col("order_id").isNull() & (F.col("new_status") == "closed")).select(
        "session_id", F.col("ts").alias("closed_at"), F.col("cause").alias("reason")
    )


def board(spark: SparkSession, ws: Workspace, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The kitchen board as of the stream's clock: board orders with their timers."""
    rows = replayed(spark, ws)
    now = stream_clock(spark, ws).withColumnRenamed("now_us", "_board_now")
    orders = rows.filter((F.col("record") == "state") & F.col("order_id").isNotNull())
    placed = rows.filter((F.col("record") == "change") & (F.col("cause") == "created") & F.col("order_id").isNotNull())
    placed = placed.select("order_id", F.col("ts_us").alias("_placed"))
    prep = F.when(F.col("prep").isNull() | (F.col("prep") == 0), F.lit(rules.default_prep_minutes)).otherwise(F.col("prep"))
    wait = F.greatest(floor_minutes(from_micros("_placed"), from_micros("_board_now")), F.lit(0).cast("bigint"))
    return (
        orders.filter(F.col("new_status").isin(list(ORDER_STATUSES)))
        .join(placed, "order_id", "left")
        .crossJoin(F.broadcast(now))
        .select(
            "order_id",
            "session_id",
            "table_number",
            F.col("new_status").alias("status"),
            prep.cast("int").alias("prep"),
            wait.alias("wait_minutes"),
            F.greatest(prep - wait, F.lit(0).cast("bigint")).cast("bigint").alias("remaining_minutes"),
        )
    )


def board_counts(board_rows: DataFrame) -> DataFrame:
    s = F.col("status")
    return board_rows.agg(
        F.count(F.lit(1)).alias("active_orders"),
        F.count_if(s == "pending").cast("bigint").alias("pending_orders"),
        F.count_if(s == "preparing").cast("bigint").alias("preparing_orders"),
        F.count_if(s == "ready").cast("bigint").alias("ready_orders"),
    )


def live_counts(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The dashboard's counts, added up from what each micro-batch moved: a row a batch, whatever the log's size."""
    moved = latest_all(spark, ws.output("moved_counts"), ", ".join(f"{name} bigint" for name in _COUNTED))
    return moved.agg(*(F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in _COUNTED))


def dashboard(spark: SparkSession, ws: Workspace, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The staff dashboard as one table of three views.

    ``board`` has a row per order on the kitchen board with its timers, ``sessions`` a row per session with
    its status and orders, and ``counts`` a row per figure (``figure``, ``value``).
    """
    figures = F.array(*(F.struct(F.lit(name).alias("figure"), F.col(name).alias("value")) for name in _COUNTED))
    counts = live_counts(spark, ws).select(F.inline(figures))
    views = {"board": board(spark, ws, rules), "sessions": session_list(spark, ws), "counts": counts}
    named = [rows.select(F.lit(name).alias("view"), "*") for name, rows in views.items()]
    return named[0].unionByName(named[1], allowMissingColumns=True).unionByName(named[2], allowMissingColumns=True)


def open_event_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    return read_event_stream(spark, source, files_per_batch=files_per_batch)


def session_list(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The staff session list as the stream keeps it: each session's table, status and order count."""
    states = replayed(spark, ws).filter(F.col("record") == "state")
    sessions = states.filter(F.col("order_id").isNull()).select("session_id", "table_number", F.col("new_status").alias("status"))
    orders = states.filter(F.col("order_id").isNotNull() & F.col("session_id").isNotNull())
    counts = orders.groupBy("session_id").agg(F.count(F.lit(1)).alias("order_count"))
    bucket = F.when(F.col("status").isin("active", "ordered"), "open").when(F.col("status") == "closed", "closed")
    return sessions.join(counts, "session_id", "left").select(
        "session_id",
        "table_number",
        "status",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        bucket.alias("bucket"),
    )
