"""Reference SQL (DuckDB dialect) for request validation in `report.py`,
over the `report_requests` view."""

from __future__ import annotations


def _slug(c: str) -> str:
    return f"replace(lower(CASE WHEN {c} IS NULL OR {c} = '' THEN 'all' ELSE {c} END), ' ', '-')"


_VALID = "coalesce(timeframe IN ('week', 'month', 'quarter', 'year'), false)"

REPORT_REQUEST_VALIDATION_SQL = f"""SELECT request_id, {_VALID} AS valid,
  CASE WHEN NOT {_VALID} THEN 'unknown timeframe' END AS reason,
  CASE WHEN {_VALID} THEN timeframe || '_' || {_slug('region')} || '_' || {_slug('practice')} END AS report_name
FROM report_requests"""


def report_reference_sql() -> dict[str, str]:
    return {"report_request_validation": REPORT_REQUEST_VALIDATION_SQL}
