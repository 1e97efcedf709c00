"""Reference SQL (DuckDB dialect) for the default parameters of the jobs in
`scorecards.py`, over the raw exports registered as views."""

from __future__ import annotations

from .dashboard_sql import KPI_SCORECARD_SQL, TYPED_EXPORTS, _kpi_values

# As of the anchor, the capped current period holds the same rows as the
# uncapped one (no clean row is dated after the anchor), so the cards are
# the scorecard's raw columns.
KPI_SCORECARD_AS_OF_SQL = f"SELECT position, title, cur_value, prev_value, delta FROM ({KPI_SCORECARD_SQL})"


def _all_slices() -> str:
    # The per-period sums of the one-slice scorecard, grouped per cell of the
    # grid of timeframes x region choices x practice choices.
    sums = _kpi_values().split("agg AS (SELECT", 1)[1].split("FROM rows)", 1)[0]
    values = _kpi_values().split("v AS (SELECT *,", 1)[1].split("FROM agg)", 1)[0]
    cards = [
        ("1", "Revenue", "revenue_cur", "revenue_prev"),
        ("2", "Engagements opened", "opened_cur", "opened_prev"),
        ("3", "Engagements closed", "closed_cur", "closed_prev"),
        ("4", "Engagements cancelled", "cancelled_cur", "cancelled_prev"),
        ("5", "Avg. time to close", "days_cur", "days_prev"),
        ("6", "Completion rate", "rate_cur", "rate_prev"),
    ]
    union = "\nUNION ALL ".join(
        f"SELECT timeframe, region, practice, {pos} AS position, '{title}' AS title, {c} AS cur_value, {p} AS prev_value, {c} - {p} AS delta FROM v"
        for pos, title, c, p in cards
    )
    return f"""WITH {TYPED_EXPORTS},
tfs(timeframe, m1, m2) AS (VALUES ('month', 1, 2), ('quarter', 3, 6), ('year', 12, 24)),
b AS (SELECT t.timeframe, (a.anchor_date - to_months(t.m1))::DATE AS cur_start,
             (a.anchor_date - to_months(t.m2))::DATE AS prev_start FROM anchor a, tfs t),
cr AS (SELECT DISTINCT region AS g_region FROM eng_clean WHERE region IS NOT NULL UNION SELECT 'all'),
cp AS (SELECT DISTINCT practice AS g_practice FROM eng_clean WHERE practice IS NOT NULL UNION SELECT 'all'),
grid AS (SELECT * FROM b, cr, cp),
rows AS (SELECT g.timeframe, g.g_region, g.g_practice, g.cur_start, g.prev_start,
                e.status, e.start_date, e.close_date, e.fee_kEUR
         FROM grid g LEFT JOIN eng_clean e
           ON (g.g_region = 'all' OR e.region = g.g_region) AND (g.g_practice = 'all' OR e.practice = g.g_practice)),
agg AS (SELECT timeframe, g_region AS region, g_practice AS practice, {sums}
        FROM rows GROUP BY timeframe, g_region, g_practice),
v AS (SELECT *, {values} FROM agg)
{union}"""


KPI_SCORECARD_ALL_SLICES_SQL = _all_slices()


def _history(key: str, calendar: str, until: str) -> str:
    # Brute force: every period of the calendar against every clean row, with
    # the current period ending as `until` says.
    sums = _kpi_values().split("agg AS (SELECT", 1)[1].split("FROM rows)", 1)[0]
    for day in ("close_date", "start_date"):
        sums = sums.replace(f"{day} >= cur_start", f"{day} >= cur_start AND {day} {until}")
    values = _kpi_values().split("v AS (SELECT *,", 1)[1].split("FROM agg)", 1)[0]
    cards = [
        ("1", "Revenue", "revenue_cur", "revenue_prev"),
        ("2", "Engagements opened", "opened_cur", "opened_prev"),
        ("3", "Engagements closed", "closed_cur", "closed_prev"),
        ("4", "Engagements cancelled", "cancelled_cur", "cancelled_prev"),
        ("5", "Avg. time to close", "days_cur", "days_prev"),
        ("6", "Completion rate", "rate_cur", "rate_prev"),
    ]
    union = "\nUNION ALL ".join(
        f"SELECT {key}, {pos} AS position, '{title}' AS title, {c} AS cur_value, {p} AS prev_value, {c} - {p} AS delta FROM v"
        for pos, title, c, p in cards
    )
    return f"""WITH {TYPED_EXPORTS},
span AS (SELECT min(start_date) AS first_start, (SELECT anchor_date FROM anchor) AS anchor_date FROM eng_clean),
cal AS ({calendar}),
rows AS (SELECT c.*, e.status, e.start_date, e.close_date, e.fee_kEUR FROM cal c CROSS JOIN eng_clean e),
agg AS (SELECT {key}, {sums} FROM rows GROUP BY {key}),
v AS (SELECT *, {values} FROM agg)
{union}"""


BUSINESS_QUARTER_SCORECARD_SQL = _history(
    "quarter_start",
    """SELECT q::DATE AS quarter_start, q::DATE AS cur_start, (q - INTERVAL 3 MONTH)::DATE AS prev_start FROM span,
    generate_series(date_trunc('quarter', first_start)::TIMESTAMP, date_trunc('quarter', anchor_date)::TIMESTAMP, INTERVAL 3 MONTH) AS g(q)""",
    "< cur_start + INTERVAL 3 MONTH",
)

MONTHLY_KPI_HISTORY_SQL = _history(
    "as_of",
    """SELECT as_of, (as_of - INTERVAL 1 MONTH)::DATE AS cur_start, (as_of - INTERVAL 2 MONTH)::DATE AS prev_start FROM (
    SELECT last_day(m::DATE) AS as_of FROM span,
      generate_series(date_trunc('month', first_start)::TIMESTAMP,
                      date_trunc('month', anchor_date - INTERVAL 1 MONTH)::TIMESTAMP, INTERVAL 1 MONTH) AS g(m)
    UNION SELECT anchor_date FROM span)""",
    "<= as_of",
)


def scorecards_reference_sql() -> dict[str, str]:
    return {
        "kpi_scorecard_as_of": KPI_SCORECARD_AS_OF_SQL,
        "kpi_scorecard_all_slices": KPI_SCORECARD_ALL_SLICES_SQL,
        "monthly_kpi_history": MONTHLY_KPI_HISTORY_SQL,
        "business_quarter_scorecard": BUSINESS_QUARTER_SCORECARD_SQL,
    }
