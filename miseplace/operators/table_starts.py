"""Which start requests open a session, when a table can hold only one active session at a time.

An accepted start blocks its table until the session ends; the next request after that end is
accepted, and so on.  So each request points to the first one after its own end, and the accepted
requests are those that a table's first request reaches over these pointers.  Pointers are found
within short stretches of time and followed by doubling them, so a busy table is never one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from miseplace.functions.checkpoints import materialize

_BEFORE_ALL = -(1 << 63)


def _stretch(at: Column, minutes: int) -> Column:
    return F.floor(F.unix_micros(at.cast("timestamp")) / (minutes * 60_000_000))


def _linked(starts: DataFrame, ends: DataFrame, minutes: int) -> DataFrame:
    """Per start its successor (``next``), and whether nothing before it can block it (``reached``)."""
    limit = F.timestamp_add("MINUTE", F.lit(minutes), "ts")
    own = ends.select("session_id", F.struct(F.col("ts").alias("t"), F.col("seq").alias("s")).alias("end"))
    later = (F.col("end") > F.struct(F.col("ts").alias("t"), F.col("seq").alias("s"))) & (F.col("end.t") < limit)
    first_end = starts.join(own, "session_id").filter(later).groupBy("seq").agg(F.min("end").alias("end"))
    timeout = F.struct(limit.alias("t"), F.lit(_BEFORE_ALL).alias("s"))
    ended = starts.join(first_end, "seq", "left").select("seq", "table_number", "ts", F.coalesce("end", timeout).alias("end"))
    marks = ended.select("table_number", F.struct(F.col("ts").alias("t"), F.col("seq").alias("s")).alias("at"), F.lit(None).cast("bigint").alias("of"))
    marks = marks.unionByName(ended.select("table_number", F.col("end").alias("at"), F.col("seq").alias("of")))
    marks = marks.withColumn("stretch", _stretch(F.col("at.t"), minutes))
    is_start = F.col("of").isNull()
    # No session outlasts a stretch, so a successor that could be blocked lies in the end's stretch or the next.
    within = Window.partitionBy("table_number", "stretch")
    back, forth = within.orderBy(F.col("at").desc()), within.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    marks = marks.withColumns(
        {
            "near": F.last(F.when(is_start, F.col("at.s")), ignorenulls=True).over(back),
            "earlier": F.count(F.when(is_start, 1)).over(forth),
        }
    )
    filled = marks.filter(is_start).groupBy("table_number", "stretch").agg(F.min("at")["s"].alias("head"))
    following = filled.select("table_number", (F.col("stretch") - 1).alias("stretch"), F.col("head").alias("after"))
    before = filled.select("table_number", (F.col("stretch") + 1).alias("stretch"), F.lit(True).alias("busy_before"))
    marks = marks.join(following, ["table_number", "stretch"], "left").join(before, ["table_number", "stretch"], "left")
    successor = marks.filter(~is_start).select(F.col("of").alias("seq"), F.coalesce("near", "after").alias("next"))
    free = marks.filter(is_start).select(
        F.col("at.s").alias("seq"), ((F.col("earlier") == 0) & F.col("busy_before").isNull()).alias("reached")
    )
    return successor.join(free, "seq")


def accepted_starts(starts: DataFrame, ends: DataFrame, minutes: int) -> DataFrame:
    """``seq`` of the starts that find their table free.

    ``starts`` has ``seq``, ``ts``, ``table_number`` and ``session_id``; a session lasts until the
    first of ``ends`` (``session_id``, ``ts``, ``seq``) after its start, or until ``minutes`` have passed.
    """
    nodes = materialize(_linked(starts, ends, minutes))
    found = nodes.filter("reached").count()
    while True:
        # Everything within 2**k steps of a table's first start is known after k rounds.
        hit = nodes.filter("reached AND next IS NOT NULL").select(F.col("next").alias("seq"), F.lit(True).alias("hit")).distinct()
        jump = nodes.select(F.col("seq").alias("next"), F.col("next").alias("beyond"))
        nodes = nodes.join(hit, "seq", "left").join(jump, "next", "left")
        nodes = materialize(nodes.select("seq", F.col("beyond").alias("next"), (F.col("reached") | F.col("hit").isNotNull()).alias("reached")))
        now = nodes.filter("reached").count()
        if now == found:
            return nodes.filter("reached").select("seq")
        found = now
