"""DuckDB reference SQL of the jobs that plain SQL can state.

The SQL lives beside the jobs it checks (``stored_sql``); each statement
computes what the job of the same name returns, over the input tables
registered as views under their own names.
"""

from __future__ import annotations

from shelfwatch.plans.stored_sql import REFERENCE_SQL


def reference_sql() -> dict[str, str]:
    """Job name to its DuckDB SQL."""
    return dict(REFERENCE_SQL)
