"""Result SQL (DuckDB dialect) for the queries whose result SQL can state.

The statements live beside the operators they describe; this module only
gathers them under the query names.
"""

from __future__ import annotations

from miseplace.operators import accounts, carts, lifecycle, quality, reports, service


def result_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over the tables registered as views under their names."""
    found = {}
    for module in (reports, service, carts, lifecycle, accounts, quality,):
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                found[attr[: -len("_SQL")].lower()] = getattr(module, attr)
    return found
