"""Writing snapshots: typed, normalised tables published all at once.

Parquet has no transaction across tables, so a snapshot folder becomes
visible through its manifest, written last: ``_manifest`` lists every table
with its path and row count.  ``open_snapshot`` reads only folders whose
manifest exists, so a job that dies half-way leaves nothing a reader would
pick up.  Tables a job did not change are referenced from the previous
snapshot instead of being copied.

Row counts come from ``DataFrame.observe`` during the write itself, so the
data is read once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from miseplace.operators.change import Change
from miseplace.sources.schemas import LOG_SCHEMAS, SNAPSHOT_SCHEMAS, STATUS_COLUMNS
from miseplace.sources.tables import Tables, normalise_statuses, read_raw, table_path

MANIFEST = "_manifest"


def new_folder(parent: str, prefix: str = "snapshot") -> str:
    """A fresh, unique folder name under ``parent`` (nothing is created yet)."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _write_observed(df: DataFrame, path: str, changed: F.Column | None = None) -> dict:
    obs = Observation()
    metrics = [F.count(F.lit(1)).alias("rows")]
    if changed is not None:
        metrics.append(F.count_if(changed).alias("changed_rows"))
    df.observe(obs, *metrics).write.mode("errorifexists").parquet(path)
    return obs.get


_MANIFEST_SCHEMA = "table_name string, path string, rows bigint, normalised boolean"


def _write_manifest(spark: SparkSession, folder: str, entries: list[tuple]) -> None:
    entries = [e if len(e) == 4 else (*e, True) for e in entries]
    manifest = spark.createDataFrame(entries, _MANIFEST_SCHEMA)
    # One small file: the manifest lists nine tables.
    manifest.coalesce(1).write.mode("errorifexists").json(f"{folder}/{MANIFEST}")


def load_snapshot(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Read the nine snapshot tables typed, normalise statuses once, write them to ``target``.

    Returns (table_name, rows, changed_rows): rows read and rows in which a
    normalised status column differs from its raw text.  Without a target the
    counts are computed and nothing is written.
    """
    report = []
    entries = []
    for name in SNAPSHOT_SCHEMAS:
        raw = read_raw(spark, source, name)
        cols = STATUS_COLUMNS.get(name, ())
        marks = {f"_raw_{c}": F.col(c) for c in cols}
        staged = raw.withColumns(marks)
        staged = normalise_statuses(name, staged)
        changed = F.lit(False)
        for c in cols:
            changed = changed | ~F.col(c).eqNullSafe(F.col(f"_raw_{c}"))
        if target is None:
            m = staged.agg(F.count(F.lit(1)).alias("rows"), F.count_if(changed).alias("changed_rows")).first()
            report.append((name, int(m["rows"]), int(m["changed_rows"])))
            continue
        path = table_path(target, name)
        # The raw copies are compared while writing and not stored.
        obs = Observation()
        staged.observe(obs, F.count(F.lit(1)).alias("rows"), F.count_if(changed).alias("changed_rows")).drop(
            *marks
        ).write.mode("errorifexists").parquet(path)
        m = obs.get
        report.append((name, int(m["rows"]), int(m["changed_rows"])))
        entries.append((name, path, int(m["rows"])))
    if target is not None:
        _write_manifest(spark, target, entries)
    return spark.createDataFrame(report, "table_name string, rows bigint, changed_rows bigint")


def has_manifest(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` is a published snapshot."""
    try:
        spark.read.schema(_MANIFEST_SCHEMA).json(f"{folder.rstrip('/')}/{MANIFEST}").limit(1).collect()
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return False
        raise
    return True


def open_snapshot(spark: SparkSession, folder: str, logs: str | None = None) -> Tables:
    """The tables of a published snapshot (statuses already normalised).

    Request logs are not part of a snapshot; they are read from ``logs``.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).json(f"{folder}/{MANIFEST}").collect()
    paths: dict[str, list[str]] = {}
    for r in sorted(manifest, key=lambda r: (r["table_name"], r["path"])):
        paths.setdefault(r["table_name"], []).append(r["path"])
    raw = frozenset(r["table_name"] for r in manifest if r["normalised"] is False)
    missing = set(SNAPSHOT_SCHEMAS) - set(paths)
    if missing:
        raise FileNotFoundError(f"snapshot {folder} lacks {sorted(missing)}")
    if logs is not None:
        paths.update({name: [table_path(logs, name)] for name in LOG_SCHEMAS})
    return Tables(spark, folder, normalised=True, paths=paths, raw_tables=raw)


def publish(change: Change, base: Tables, target: str) -> str:
    """Write a change job's outputs to ``target`` and publish the new snapshot.

    Changed tables are written in full; unchanged ones are referenced where
    they are (a raw table is flagged so that readers normalise it).  Rejects,
    the result and extra outputs go beside them.  The manifest comes last.
    """
    spark = base.spark
    entries = []
    stored = bool(base.source or base.paths)
    for name in SNAPSHOT_SCHEMAS:
        columns = SNAPSHOT_SCHEMAS[name].fieldNames()
        if name in change.tables:
            df = change.tables[name].select(*columns)
        elif stored:
            where = base.path(name)
            for p in [where] if isinstance(where, str) else where:
                entries.append((name, p, None, not base.is_raw(name)))
            if name in change.appends:
                path = table_path(target, name)
                m = _write_observed(change.appends[name].select(*columns), path)
                entries.append((name, path, int(m["rows"]), True))
            continue
        else:
            df = change.new_table(name, base.table(name)).select(*columns)
        path = table_path(target, name)
        m = _write_observed(df, path)
        entries.append((name, path, int(m["rows"])))
    if change.rejects is not None:
        change.rejects.write.mode("errorifexists").parquet(f"{target}/_rejects")
    for name, df in change.extras.items():
        df.write.mode("errorifexists").parquet(f"{target}/_{name}")
    change.result.write.mode("errorifexists").parquet(f"{target}/_result")
    _write_manifest(spark, target, entries)
    return target
