"""Typed access to the snapshot tables and request logs.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``.
``load_tables`` reads them with their declared schemas and strips and
lower-cases the status columns once, so that no operator has to.  A snapshot
written by ``sources.snapshot`` is already normalised; pass
``normalised=True`` to read it as it is, which keeps equality filters on
status pushed down to the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from miseplace.functions.expressions import norm
from miseplace.functions.scale import small_side
from miseplace.sources.schemas import ALL_SCHEMAS, SNAPSHOT_SCHEMAS, STATUS_COLUMNS


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One table exactly as stored, under its declared schema."""
    return spark.read.schema(ALL_SCHEMAS[name]).parquet(table_path(source, name))


def normalise_statuses(name: str, df: DataFrame) -> DataFrame:
    """Strip and lower-case the status columns of a snapshot table."""
    cols = STATUS_COLUMNS.get(name, ())
    if not cols:
        return df
    return df.withColumns({c: norm(c) for c in cols})


@dataclass
class Tables:
    """The snapshot tables and request logs of one source folder, read lazily."""

    spark: SparkSession
    source: str
    normalised: bool = False
    paths: dict = field(default_factory=dict)
    # Tables of a normalised bundle that still point at raw text (referenced, not copied).
    raw_tables: frozenset = frozenset()
    _cache: dict = field(default_factory=dict, repr=False)

    def is_raw(self, name: str) -> bool:
        return not self.normalised or name in self.raw_tables

    def path(self, name: str) -> str | list[str]:
        """Where a table is stored: one folder, or several whose rows together make the table."""
        return self.paths.get(name) or table_path(self.source, name)

    def _read(self, name: str) -> DataFrame:
        where = self.path(name)
        where = [where] if isinstance(where, str) else list(where)
        return self.spark.read.schema(ALL_SCHEMAS[name]).parquet(*where)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self._read(name)
            if name in SNAPSHOT_SCHEMAS and self.is_raw(name):
                df = normalise_statuses(name, df)
            self._cache[name] = df
        return self._cache[name]

    def raw(self, name: str) -> DataFrame:
        """A table with its text as stored (a published snapshot is already normalised)."""
        if not self.is_raw(name):
            return self.table(name)
        key = f"_raw_{name}"
        if key not in self._cache:
            self._cache[key] = self._read(name)
        return self._cache[key]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A bundle that reads the given frames instead of the stored tables."""
        other = Tables(self.spark, self.source, self.normalised, dict(self.paths), self.raw_tables)
        other._cache.update(self._cache)
        other._cache.pop("_menu_dim", None)
        for name in frames:
            other._cache.pop(f"_raw_{name}", None)
        other._cache.update(frames)
        return other

    @property
    def app_users(self) -> DataFrame:
        return self.table("app_users")

    @property
    def menu_items(self) -> DataFrame:
        return self.table("menu_items")

    @property
    def table_sessions(self) -> DataFrame:
        return self.table("table_sessions")

    @property
    def carts(self) -> DataFrame:
        return self.table("carts")

    @property
    def cart_lines(self) -> DataFrame:
        return self.table("cart_lines")

    @property
    def meal_orders(self) -> DataFrame:
        return self.table("meal_orders")

    @property
    def order_details(self) -> DataFrame:
        return self.table("order_details")

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    @property
    def order_events(self) -> DataFrame:
        return self.table("order_events")

    @property
    def customer_requests(self) -> DataFrame:
        return self.table("customer_requests")

    @property
    def admin_requests(self) -> DataFrame:
        return self.table("admin_requests")

    def menu(self) -> DataFrame:
        """Menu items without photo bytes, broadcast when the menu is small enough."""
        if "_menu_dim" not in self._cache:
            dim = self.menu_items.select(
                "item_id", "name", "description", "preparation_time", "price", "category"
            )
            self._cache["_menu_dim"] = small_side(dim)
        return self._cache["_menu_dim"]


def load_tables(spark: SparkSession, source: str, normalised: bool = False) -> Tables:
    """The tables of ``source``; statuses are normalised on read unless already done."""
    return Tables(spark, source, normalised)


def distinct_seq(requests: DataFrame) -> DataFrame:
    """One row per seq: a request logged twice is the same request."""
    return requests.dropDuplicates(["seq"])


def of_kind(requests: DataFrame, *kinds: str) -> DataFrame:
    return requests.filter(F.col("kind").isin(list(kinds)))


def tables_from_frames(spark: SparkSession, **frames: DataFrame) -> Tables:
    """A bundle over in-memory tables; tables not given are empty.  Statuses are normalised."""
    bundle = Tables(spark, source="", normalised=True)
    for name, schema in ALL_SCHEMAS.items():
        df = frames.get(name)
        if df is None:
            df = spark.createDataFrame([], schema)
        else:
            missing = [f for f in schema.fields if f.name not in df.columns]
            df = df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing})
            df = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
        if name in SNAPSHOT_SCHEMAS:
            df = normalise_statuses(name, df)
        bundle._cache[name] = df
    return bundle


def jdbc_tables(
    spark: SparkSession,
    url: str,
    properties: dict,
    partitions: int = 64,
    table_names: dict[str, str] | None = None,
) -> Tables:
    """A bundle read over JDBC from the app's relational store, one parallel read per table.

    Each table is split into ``partitions`` ranges of its primary key (bounds
    from one MIN/MAX query per table), read with the declared column types and
    normalised like Parquet tables.  ``table_names`` maps our table names to the
    store's (for example ``{"meal_orders": "orders"}``).  Needs the store's JDBC
    driver on the classpath.
    """
    names = table_names or {}
    bundle = Tables(spark, source="", normalised=True)
    for name, schema in ALL_SCHEMAS.items():
        remote = names.get(name, name)
        key = schema.fields[0].name
        bounds = (
            spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {remote}) b", properties=properties)
            .first()
        )
        if bounds is None or bounds["lo"] is None:
            df = spark.createDataFrame([], schema)
        else:
            df = spark.read.jdbc(
                url,
                remote,
                column=key,
                lowerBound=int(bounds["lo"]),
                upperBound=int(bounds["hi"]) + 1,
                numPartitions=partitions,
                properties=properties,
            )
            df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        if name in SNAPSHOT_SCHEMAS:
            df = normalise_statuses(name, df)
        bundle._cache[name] = df
    return bundle
