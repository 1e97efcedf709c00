"""Reference SQL (DuckDB dialect) for the start-up job of `dataset.py`."""

from __future__ import annotations

from .dashboard_sql import EXCLUDE_FLAGGED_ENGAGEMENTS_SQL

# The published clean engagements are the typed rows without any
# status-mismatch id.
LOAD_DATASET_SQL = EXCLUDE_FLAGGED_ENGAGEMENTS_SQL


def dataset_reference_sql() -> dict[str, str]:
    return {"load_dataset": LOAD_DATASET_SQL}
