"""The result of a job that changes the snapshot."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass
class Change:
    """What a change job produced.

    ``result`` is the per-request (or per-entity) report the job returns;
    ``tables`` maps snapshot table names to their new contents; ``appends``
    maps append-only tables to their new rows only (the old rows stay where
    they are); ``rejects`` holds refused requests with a reason; ``extras``
    holds other outputs such as change logs or board counts.  Nothing is
    written until ``sources.snapshot.publish`` is called.
    """

    result: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    rejects: DataFrame | None = None
    extras: dict[str, DataFrame] = field(default_factory=dict)
    appends: dict[str, DataFrame] = field(default_factory=dict)

    def new_table(self, name: str, old: DataFrame) -> DataFrame:
        """The table after the change: replaced, or the old rows plus the appended ones."""
        if name in self.tables:
            return self.tables[name]
        if name in self.appends:
            return old.unionByName(self.appends[name].select(*old.columns))
        return old
