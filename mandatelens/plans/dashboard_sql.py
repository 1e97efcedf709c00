"""Reference SQL (DuckDB dialect) for the jobs of `dashboard.py`.

Each constant states, independently of the Spark code, what one job returns
for its default parameters, over the raw exports registered as views named
`engagements` and `milestones`. The tests run both and compare the rows.
The SQL is written for clarity, not speed.
"""

from __future__ import annotations

from ..schema import COUNTRIES, MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _date(c: str) -> str:
    t = _tok(c)
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({t}, '%Y-%m-%d')::DATE END"


TYPED_EXPORTS = f"""
eng_typed AS (
  SELECT {_tok('engagement_id')} AS engagement_id, {_tok('status')} AS status,
         {_date('start_date')} AS start_date, {_date('close_date')} AS close_date,
         TRY_CAST({_tok('fee_kEUR')} AS DECIMAL(18, 2)) AS fee_kEUR,
         {_tok('region')} AS region, {_tok('country')} AS country, {_tok('practice')} AS practice,
         {_tok('level')} AS level, {_tok('client_size')} AS client_size,
         {_tok('lead_partner')} AS lead_partner, row_seq
  FROM engagements),
ms_typed AS (
  SELECT {_tok('engagement_id')} AS engagement_id, {_tok('milestone')} AS milestone,
         {_date('milestone_date')} AS milestone_date,
         TRY_CAST({_tok('candidate_count')} AS BIGINT) AS candidate_count,
         {_tok('notes')} AS notes, row_seq
  FROM milestones),
flagged AS (
  SELECT DISTINCT engagement_id FROM eng_typed WHERE status = 'Open' AND close_date IS NOT NULL),
eng_clean AS (
  SELECT * FROM eng_typed e
  WHERE NOT EXISTS (SELECT 1 FROM flagged f WHERE f.engagement_id IS NOT DISTINCT FROM e.engagement_id)),
ms_clean AS (
  SELECT * FROM ms_typed m
  WHERE NOT EXISTS (SELECT 1 FROM flagged f WHERE f.engagement_id IS NOT DISTINCT FROM m.engagement_id)),
anchor AS (
  SELECT greatest(max(start_date), max(close_date)) AS anchor_date FROM eng_clean)"""


def _bounds(timeframe: str) -> str:
    if timeframe == "week":
        cur, prev = "anchor_date - 7", "anchor_date - 14"
    else:
        months = {"month": (1, 2), "quarter": (3, 6), "year": (12, 24)}[timeframe]
        cur = f"(anchor_date - INTERVAL {months[0]} MONTH)::DATE"
        prev = f"(anchor_date - INTERVAL {months[1]} MONTH)::DATE"
    return f"SELECT anchor_date, {cur} AS cur_start, {prev} AS prev_start FROM anchor"


def _with(timeframe: str = "month") -> str:
    """Typed, cleaned exports, bounds and the unsliced rows with bounds."""
    return f"""WITH {TYPED_EXPORTS},
bounds AS ({_bounds(timeframe)}),
rows AS (SELECT e.*, b.cur_start, b.prev_start FROM eng_clean e CROSS JOIN bounds b)
"""


CUR = "close_date >= cur_start"
PREV = "close_date >= prev_start AND close_date < cur_start"

PARSE_DATES_LENIENT_SQL = f"WITH {TYPED_EXPORTS} SELECT row_seq, start_date, close_date FROM eng_typed"

QUALITY_FINDINGS_SQL = f"""WITH {TYPED_EXPORTS}
SELECT 'status_mismatch' AS rule, engagement_id, row_seq FROM eng_typed WHERE status = 'Open' AND close_date IS NOT NULL
UNION ALL
SELECT 'missing_close_date', engagement_id, row_seq FROM eng_typed WHERE status = 'Closed' AND close_date IS NULL
UNION ALL
SELECT 'missing_lead', engagement_id, row_seq FROM eng_typed WHERE lead_partner IS NULL"""

DQ_STATUS_MISMATCH_SQL = f"WITH {TYPED_EXPORTS} SELECT engagement_id, row_seq FROM eng_typed WHERE status = 'Open' AND close_date IS NOT NULL"
DQ_MISSING_CLOSE_DATE_SQL = f"WITH {TYPED_EXPORTS} SELECT engagement_id, row_seq FROM eng_typed WHERE status = 'Closed' AND close_date IS NULL"
DQ_MISSING_LEAD_SQL = f"WITH {TYPED_EXPORTS} SELECT engagement_id, row_seq FROM eng_typed WHERE lead_partner IS NULL"
EXCLUDE_FLAGGED_ENGAGEMENTS_SQL = f"WITH {TYPED_EXPORTS} SELECT * FROM eng_clean"
EXCLUDE_FLAGGED_MILESTONES_SQL = f"WITH {TYPED_EXPORTS} SELECT * FROM ms_clean"

_RULES = """rules(position, rule, title, description, severity) AS (VALUES
  (1, 'status_mismatch', 'Status mismatch', 'Engagements marked Open with a close date have been excluded from analytics.', 'warning'),
  (2, 'missing_close_date', 'Missing close date', 'Engagements marked Closed but lacking a close date; metrics may understate volume.', 'warning'),
  (3, 'missing_lead', 'Lead partner not assigned', 'Engagements without an assigned lead partner; ownership review recommended.', 'info'))"""

_FINDINGS = f"""findings AS ({QUALITY_FINDINGS_SQL.split(TYPED_EXPORTS, 1)[1]}),
{_RULES},
summary AS (
  SELECT r.position, r.rule, r.title, r.description, r.severity,
         (SELECT count(*) FROM findings f WHERE f.rule = r.rule)::BIGINT AS findings
  FROM rules r)"""

DQ_RULE_SUMMARY_SQL = f"WITH {TYPED_EXPORTS}, {_FINDINGS} SELECT * FROM summary"

DQ_TOTALS_SQL = f"""WITH {TYPED_EXPORTS}, {_FINDINGS},
t AS (SELECT count(*) FILTER (WHERE findings > 0)::BIGINT AS rules_fired, sum(findings)::BIGINT AS total_findings FROM summary)
SELECT rules_fired, total_findings,
       CASE WHEN rules_fired = 0 THEN 'No warnings' WHEN rules_fired = 1 THEN '1 warning'
            ELSE rules_fired::VARCHAR || ' warnings' END AS label,
       total_findings::VARCHAR || ' items' AS items_label
FROM t"""

DQ_ID_PREVIEW_SQL = f"""WITH {TYPED_EXPORTS}, {_FINDINGS},
numbered AS (SELECT rule, coalesce(engagement_id, 'null') AS id,
                    row_number() OVER (PARTITION BY rule ORDER BY row_seq) AS n FROM findings),
firsts AS (SELECT rule, string_agg(id, ', ' ORDER BY n) AS ids FROM numbered WHERE n <= 12 GROUP BY rule)
SELECT s.rule,
       CASE WHEN s.findings = 0 THEN 'None'
            WHEN s.findings > 12 THEN f.ids || ' (+' || (s.findings - 12)::VARCHAR || ' more)'
            ELSE f.ids END AS preview
FROM summary s LEFT JOIN firsts f USING (rule)"""

ANCHOR_DATE_SQL = f"WITH {TYPED_EXPORTS} SELECT anchor_date FROM anchor"
ANCHOR_DATE_RAW_SQL = f"WITH {TYPED_EXPORTS} SELECT greatest(max(start_date), max(close_date)) AS anchor_date FROM eng_typed"

TIMEFRAME_BOUNDS_SQL = f"""WITH {TYPED_EXPORTS}
SELECT 'week' AS timeframe, * FROM ({_bounds('week')})
UNION ALL SELECT 'month', * FROM ({_bounds('month')})
UNION ALL SELECT 'quarter', * FROM ({_bounds('quarter')})
UNION ALL SELECT 'year', * FROM ({_bounds('year')})"""

DIMENSION_VALUES_SQL = f"""WITH {TYPED_EXPORTS},
vals AS (SELECT DISTINCT 'region' AS dimension, region AS value FROM eng_clean WHERE region IS NOT NULL
         UNION SELECT DISTINCT 'practice', practice FROM eng_clean WHERE practice IS NOT NULL)
SELECT 'region' AS dimension, 0 AS position, 'all' AS value
UNION ALL SELECT 'practice', 0, 'all'
UNION ALL SELECT dimension, (row_number() OVER (PARTITION BY dimension ORDER BY value COLLATE "binary"))::INT, value FROM vals"""

DIMENSION_VALUES_FIRST_SEEN_SQL = f"""WITH {TYPED_EXPORTS},
vals AS (SELECT 'region' AS dimension, region AS value, min(row_seq) AS first FROM eng_clean GROUP BY region
         UNION ALL SELECT 'practice', practice, min(row_seq) FROM eng_clean GROUP BY practice),
ranked AS (SELECT dimension, (row_number() OVER (PARTITION BY dimension ORDER BY first))::INT AS position, value FROM vals)
SELECT * FROM ranked
UNION ALL SELECT dimension, (max(position) + 1)::INT, 'all' FROM ranked GROUP BY dimension"""

SLICE_FILTER_SQL = f"WITH {TYPED_EXPORTS} SELECT engagement_id, region, practice, row_seq FROM eng_clean"

PERIOD_SPLIT_SQL = (
    _with()
    + """SELECT row_seq,
  CASE WHEN close_date >= cur_start THEN 'current' WHEN close_date >= prev_start AND close_date < cur_start THEN 'previous' END AS close_period,
  CASE WHEN start_date >= cur_start THEN 'current' WHEN start_date >= prev_start AND start_date < cur_start THEN 'previous' END AS start_period
FROM rows"""
)


def _kpi_values(timeframe: str = "month") -> str:
    return (
        _with(timeframe)
        + f""", agg AS (SELECT
  coalesce(sum(fee_kEUR) FILTER (WHERE {CUR}), 0)::DOUBLE AS revenue_cur,
  coalesce(sum(fee_kEUR) FILTER (WHERE {PREV}), 0)::DOUBLE AS revenue_prev,
  (count(*) FILTER (WHERE start_date >= cur_start))::DOUBLE AS opened_cur,
  (count(*) FILTER (WHERE start_date >= prev_start AND start_date < cur_start))::DOUBLE AS opened_prev,
  (count(*) FILTER (WHERE {CUR} AND status = 'Closed'))::DOUBLE AS closed_cur,
  (count(*) FILTER (WHERE ({PREV}) AND status = 'Closed'))::DOUBLE AS closed_prev,
  (count(*) FILTER (WHERE {CUR} AND status = 'Cancelled'))::DOUBLE AS cancelled_cur,
  (count(*) FILTER (WHERE ({PREV}) AND status = 'Cancelled'))::DOUBLE AS cancelled_prev,
  (sum(close_date - start_date) FILTER (WHERE {CUR} AND status = 'Closed'))::DOUBLE
     / (count(*) FILTER (WHERE {CUR} AND status = 'Closed' AND start_date IS NOT NULL))::DOUBLE AS mean_cur,
  (sum(close_date - start_date) FILTER (WHERE ({PREV}) AND status = 'Closed'))::DOUBLE
     / (count(*) FILTER (WHERE ({PREV}) AND status = 'Closed' AND start_date IS NOT NULL))::DOUBLE AS mean_prev
FROM rows),
v AS (SELECT *, coalesce(mean_cur, 0) AS days_cur, coalesce(mean_prev, 0) AS days_prev,
  CASE WHEN closed_cur + cancelled_cur = 0 THEN 0 ELSE closed_cur / (closed_cur + cancelled_cur) END AS rate_cur,
  CASE WHEN closed_prev + cancelled_prev = 0 THEN 0 ELSE closed_prev / (closed_prev + cancelled_prev) END AS rate_prev
FROM agg)
"""
    )


def _kpi_single(cur: str, prev: str) -> str:
    return _kpi_values() + f"SELECT {cur} AS cur_value, {prev} AS prev_value, {cur} - {prev} AS delta FROM v"


KPI_REVENUE_SQL = _kpi_single("revenue_cur", "revenue_prev")
KPI_OPENED_SQL = _kpi_single("opened_cur", "opened_prev")
KPI_CLOSED_SQL = _kpi_single("closed_cur", "closed_prev")
KPI_CANCELLED_SQL = _kpi_single("cancelled_cur", "cancelled_prev")
KPI_AVG_TIME_TO_CLOSE_SQL = _kpi_single("days_cur", "days_prev")
KPI_COMPLETION_RATE_SQL = _kpi_single("rate_cur", "rate_prev")


def _grouped(x: str) -> str:
    return f"replace(format('{{:,}}', round_even(({x})::DOUBLE, 0)::BIGINT), ',', ' ')"


def _sign(d: str) -> str:
    return f"CASE WHEN {d} >= 0 THEN '+' ELSE '-' END"


def _scorecard(timeframe: str) -> str:
    return (
        _kpi_values(timeframe)
        + """, cards AS (
  SELECT 1 AS position, 'Revenue' AS title, revenue_cur AS cur_value, revenue_prev AS prev_value, true AS positive_is_good, 'revenue' AS kind FROM v
  UNION ALL SELECT 2, 'Engagements opened', opened_cur, opened_prev, true, 'count' FROM v
  UNION ALL SELECT 3, 'Engagements closed', closed_cur, closed_prev, true, 'count' FROM v
  UNION ALL SELECT 4, 'Engagements cancelled', cancelled_cur, cancelled_prev, false, 'count' FROM v
  UNION ALL SELECT 5, 'Avg. time to close', days_cur, days_prev, false, 'days' FROM v
  UNION ALL SELECT 6, 'Completion rate', rate_cur, rate_prev, true, 'rate' FROM v),
d AS (SELECT *, cur_value - prev_value AS delta FROM cards)
"""
        + f"""SELECT position, title, cur_value, prev_value, delta, positive_is_good,
  CASE kind WHEN 'revenue' THEN {_grouped('cur_value')} || ' kEUR'
            WHEN 'days' THEN CASE WHEN cur_value = 0 THEN 'n/a' ELSE {_grouped('cur_value')} || ' d' END
            WHEN 'rate' THEN round_even(cur_value * 100, 0)::BIGINT::VARCHAR || '%'
            ELSE {_grouped('cur_value')} END AS value_label,
  {_sign('delta')} || CASE kind WHEN 'revenue' THEN {_grouped('abs(delta)')} || ' kEUR'
            WHEN 'days' THEN {_grouped('abs(delta)')} || ' d'
            WHEN 'rate' THEN {_grouped('abs(delta) * 100')} || ' pp'
            ELSE {_grouped('abs(delta)')} END AS delta_label
FROM d"""
    )


KPI_SCORECARD_SQL = _scorecard("month")
FLAGSHIP_QUARTER_SCORECARD_SQL = _scorecard("quarter")

KPI_TREND_SQL = f"""WITH sc AS ({KPI_SCORECARD_SQL})
SELECT position, title, CASE WHEN delta >= 0 THEN 'up' ELSE 'down' END AS direction,
  CASE WHEN delta = 0 THEN 'neutral' WHEN (delta >= 0) = positive_is_good THEN 'positive' ELSE 'negative' END AS sentiment
FROM sc"""

KPI_SCORECARD_COARSE_SQL = (
    _kpi_values()
    + """SELECT 1 AS position, 'Revenue' AS title, round_even(revenue_cur, 0)::DOUBLE AS value, revenue_cur - revenue_prev AS delta FROM v
UNION ALL SELECT 2, 'Opened engagements', opened_cur, opened_cur - opened_prev FROM v
UNION ALL SELECT 3, 'Closed engagements', closed_cur, closed_cur - closed_prev FROM v
UNION ALL SELECT 4, 'Cancelled engagements', cancelled_cur, cancelled_cur - cancelled_prev FROM v
UNION ALL SELECT 5, 'Average time (days)', floor(mean_cur)::DOUBLE, floor(mean_cur - mean_prev)::DOUBLE FROM v
UNION ALL SELECT 6, 'Completed rate', printf('%.2f', rate_cur)::DOUBLE, printf('%.2f', rate_cur - rate_prev)::DOUBLE FROM v"""
)


def _compare(dim: str, domain: tuple[str, ...] | None) -> str:
    base = (
        _with()
        + f""", counts AS (
  SELECT {dim} AS key, count(*) FILTER (WHERE {CUR})::BIGINT AS cur_count,
         count(*) FILTER (WHERE {PREV})::BIGINT AS prev_count
  FROM rows WHERE {dim} IS NOT NULL AND close_date >= prev_start GROUP BY {dim})
"""
    )
    labels = "'Last month' AS cur_label, 'Previous month' AS prev_label"
    if domain is None:
        return base + (
            f"SELECT key, (row_number() OVER (ORDER BY key COLLATE \"binary\"))::INT AS position, cur_count, prev_count, {labels} FROM counts"
        )
    values = ", ".join(f"('{v}', {i + 1})" for i, v in enumerate(domain))
    return base + (
        f"""SELECT d.key, d.position::INT AS position, coalesce(c.cur_count, 0)::BIGINT AS cur_count,
  coalesce(c.prev_count, 0)::BIGINT AS prev_count, {labels}
FROM (VALUES {values}) d(key, position) LEFT JOIN counts c USING (key)
WHERE EXISTS (SELECT 1 FROM counts)"""
    )


PERIOD_COMPARE_SQL = _compare("practice", None)
LEVEL_DISTRIBUTION_SQL = _compare("level", ("Board", "CxO", "VP"))
SIZE_DISTRIBUTION_SQL = _compare("client_size", ("Small", "Medium", "Large"))
LEAD_PARTNER_COUNTS_SQL = _compare("lead_partner", None)

_REVENUE_BY_COUNTRY_BODY = f"""sums AS (
  SELECT country, coalesce(sum(fee_kEUR) FILTER (WHERE {CUR}), 0)::DOUBLE AS cur_revenue,
         coalesce(sum(fee_kEUR) FILTER (WHERE {PREV}), 0)::DOUBLE AS prev_revenue
  FROM rows WHERE country IS NOT NULL AND close_date >= prev_start GROUP BY country),
rbc AS (SELECT country, (row_number() OVER (ORDER BY country COLLATE "binary"))::INT AS position,
               cur_revenue, prev_revenue, 'Last month' AS cur_label, 'Previous month' AS prev_label FROM sums)
"""

REVENUE_BY_COUNTRY_SQL = _with() + ", " + _REVENUE_BY_COUNTRY_BODY + "SELECT * FROM rbc"

_COUNTRY_VALUES = ", ".join(f"('{c}', '{i3}', '{n}')" for c, (i3, n) in COUNTRIES.items())

REVENUE_BY_COUNTRY_GEO_SQL = (
    _with()
    + ", "
    + _REVENUE_BY_COUNTRY_BODY
    + f""", lookup(code, iso3, name) AS (VALUES {_COUNTRY_VALUES})
SELECT country, position, coalesce(l.iso3, country) AS iso3, coalesce(l.name, country) AS country_name,
  round_even(cur_revenue, 0) AS cur_revenue, round_even(prev_revenue, 0) AS prev_revenue,
  round_even(cur_revenue, 0) - round_even(prev_revenue, 0) AS delta, cur_label, prev_label
FROM rbc LEFT JOIN lookup l ON l.code = rbc.country"""
)

COUNTRY_LOOKUP_SQL = f"""WITH {TYPED_EXPORTS}, lookup(code, iso3, name) AS (VALUES {_COUNTRY_VALUES})
SELECT country, coalesce(l.iso3, country) AS iso3, coalesce(l.name, country) AS country_name
FROM (SELECT DISTINCT country FROM eng_clean WHERE country IS NOT NULL) c LEFT JOIN lookup l ON l.code = c.country"""

_PERIOD = f"CASE WHEN {CUR} THEN 'current' WHEN {PREV} THEN 'previous' END"

REVENUE_BY_COUNTRY_SPARSE_SQL = (
    _with()
    + f"""SELECT period, country, coalesce(sum(fee_kEUR), 0)::DOUBLE AS revenue
FROM (SELECT {_PERIOD} AS period, country, fee_kEUR FROM rows) WHERE period IS NOT NULL AND country IS NOT NULL
GROUP BY period, country"""
)

PERIOD_FREQUENCY_SQL = (
    _with()
    + f""", p AS (SELECT {_PERIOD} AS period, level, client_size, lead_partner FROM rows),
u AS (SELECT 'level' AS dimension, period, level AS value FROM p
      UNION ALL SELECT 'client_size', period, client_size FROM p
      UNION ALL SELECT 'lead_partner', period, lead_partner FROM p),
c AS (SELECT dimension, period, value, count(*)::BIGINT AS n FROM u WHERE period IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
SELECT *, (row_number() OVER (PARTITION BY dimension, period ORDER BY n DESC, value COLLATE "binary"))::INT AS rank FROM c"""
)

ACTIVE_ENGAGEMENTS_SQL = f"""WITH {TYPED_EXPORTS}
SELECT engagement_id, status, row_seq FROM eng_clean WHERE close_date IS NULL AND status IS DISTINCT FROM 'Closed'"""

STATUS_BREAKDOWN_SQL = f"""WITH {TYPED_EXPORTS},
c AS (SELECT status, count(*)::BIGINT AS n FROM eng_clean
      WHERE close_date IS NULL AND status IS DISTINCT FROM 'Closed' AND status IS NOT NULL GROUP BY status)
SELECT status, n, n::DOUBLE / (sum(n) OVER ())::DOUBLE AS share,
       (row_number() OVER (ORDER BY n DESC, status COLLATE "binary"))::INT AS rank FROM c"""

_COHORT = """cohort AS (SELECT * FROM rows WHERE close_date >= cur_start),
cms AS (SELECT * FROM ms_clean m WHERE EXISTS (
  SELECT 1 FROM cohort c WHERE c.engagement_id IS NOT DISTINCT FROM m.engagement_id))"""

_STAGES = "stages(stage, position) AS (VALUES ('Kickoff', 1), ('Longlist', 2), ('Shortlist', 3), ('Offer', 4), ('Accepted', 5))"

COHORT_MILESTONES_SQL = _with() + f", {_COHORT} SELECT * FROM cms"

_MEANS = f"""{_STAGES},
means AS (SELECT m.milestone AS stage, s.position::INT AS position,
  printf('%.1f', sum(candidate_count)::DOUBLE / count(candidate_count)::DOUBLE)::DOUBLE AS mean_candidates
  FROM cms m JOIN stages s ON s.stage = m.milestone
  WHERE candidate_count IS NOT NULL GROUP BY m.milestone, s.position)"""

FUNNEL_STAGE_MEANS_SQL = _with() + f", {_COHORT}, {_MEANS} SELECT * FROM means"

FUNNEL_CONVERSION_SQL = (
    _with()
    + f""", {_COHORT}, {_MEANS},
base AS (SELECT arg_min(mean_candidates, position) AS b FROM means)
SELECT stage, position, mean_candidates,
  round_even(mean_candidates / (CASE WHEN b = 0 THEN 1 ELSE b END) * 100, 0)::BIGINT AS percent
FROM means, base"""
)

FUNNEL_TOTALS_SQL = (
    _with()
    + f""", {_COHORT},
t AS (SELECT milestone AS stage, coalesce(sum(candidate_count), 0)::BIGINT AS total FROM cms WHERE milestone IS NOT NULL GROUP BY milestone),
base AS (SELECT max(total) FILTER (WHERE stage = 'Kickoff') AS b FROM t)
SELECT stage, total,
  CASE WHEN b IS NULL OR b = 0 THEN NULL ELSE round_even(total::DOUBLE / b::DOUBLE * 100, 0)::BIGINT END AS percent,
  (row_number() OVER (ORDER BY total DESC, stage COLLATE "binary"))::INT AS rank
FROM t, base"""
)


def _first_date(stage: str) -> str:
    return f"arg_min(milestone_date, row_seq) FILTER (WHERE milestone = '{stage}') AS {stage.lower()}"


_PIVOT = f"""piv AS (
  SELECT engagement_id, {', '.join(_first_date(s) for s in ('Kickoff', 'Longlist', 'Shortlist', 'Offer', 'Accepted'))}
  FROM cms WHERE engagement_id IS NOT NULL AND milestone IS NOT NULL AND milestone_date IS NOT NULL
  GROUP BY engagement_id)"""

MILESTONE_PIVOT_SQL = _with() + f", {_COHORT}, {_PIVOT} SELECT * FROM piv"

_GAPS = """gaps AS (
  SELECT engagement_id, 'Kickoff -> Longlist' AS transition, 1 AS position, (longlist - kickoff)::BIGINT AS days FROM piv
  UNION ALL SELECT engagement_id, 'Longlist -> Shortlist', 2, (shortlist - longlist)::BIGINT FROM piv
  UNION ALL SELECT engagement_id, 'Shortlist -> Offer', 3, (offer - shortlist)::BIGINT FROM piv
  UNION ALL SELECT engagement_id, 'Offer -> Accepted', 4, (accepted - offer)::BIGINT FROM piv)"""

STAGE_GAPS_SQL = _with() + f", {_COHORT}, {_PIVOT}, {_GAPS} SELECT engagement_id, transition, position::INT AS position, days FROM gaps"

STAGE_AVG_DURATION_SQL = (
    _with()
    + f""", {_COHORT}, {_PIVOT}, {_GAPS}
SELECT transition, position::INT AS position, floor(sum(days)::DOUBLE / count(days)::DOUBLE)::BIGINT AS avg_days
FROM gaps WHERE days IS NOT NULL GROUP BY transition, position"""
)


def _trend(bucket: str, step: str, label: str, zero_check: bool, relabel: str | None = None) -> str:
    out = relabel or label
    check = "WHERE total <> 0" if zero_check else ""
    return (
        _with("month" if bucket == "week" else "quarter")
        + f""", cohort AS (SELECT * FROM rows WHERE close_date >= cur_start),
sums AS (SELECT {'close_date + ((7 - isodow(close_date)) % 7)::INTEGER' if bucket == 'week' else "date_trunc('month', close_date)::DATE"} AS b,
                sum(coalesce(fee_kEUR, 0)) AS rev FROM cohort GROUP BY ALL),
span AS (SELECT min(b) AS lo, max(b) AS hi, sum(rev) AS total FROM sums),
cal AS (SELECT unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL {step}))::DATE AS b FROM span {check})
SELECT {f'last_day(cal.b)' if relabel else 'cal.b'} AS {out}, coalesce(sums.rev, 0)::DOUBLE AS revenue FROM cal LEFT JOIN sums USING (b)"""
    )


REVENUE_TREND_WEEKLY_SQL = _trend("week", "7 DAY", "week_end", True)
REVENUE_TREND_MONTHLY_SQL = _trend("month", "1 MONTH", "month_start", True)
REVENUE_TREND_MONTH_END_SQL = _trend("month", "1 MONTH", "month_start", False, relabel="month_end")


OPEN_BACKLOG_HISTORY_SQL = f"""WITH {TYPED_EXPORTS},
span AS (SELECT min(start_date) AS first_start, (SELECT anchor_date FROM anchor) AS anchor_date FROM eng_clean),
cal AS (
  SELECT last_day(m::DATE) AS as_of FROM span,
    generate_series(date_trunc('month', first_start)::TIMESTAMP,
                    date_trunc('month', anchor_date - INTERVAL 1 MONTH)::TIMESTAMP, INTERVAL 1 MONTH) AS g(m)
  UNION SELECT anchor_date FROM span)
SELECT c.as_of, count(e.row_seq)::BIGINT AS open_engagements, coalesce(sum(e.fee_kEUR), 0)::DOUBLE AS waiting_revenue,
       avg(c.as_of - e.start_date)::DOUBLE AS avg_age_days
FROM cal c LEFT JOIN eng_clean e
  ON e.start_date <= c.as_of AND (e.close_date > c.as_of OR (e.close_date IS NULL AND e.status IS DISTINCT FROM 'Closed'))
GROUP BY c.as_of"""

REVENUE_TO_DATE_SQL = f"""WITH {TYPED_EXPORTS},
days AS (
  SELECT d::DATE AS day, date_trunc('month', d)::DATE AS period_start
  FROM (SELECT date_trunc('month', min(close_date)) AS first_day FROM eng_clean), anchor,
    generate_series(first_day::TIMESTAMP, anchor_date::TIMESTAMP, INTERVAL 1 DAY) AS g(d))
SELECT day, period_start,
  (SELECT coalesce(sum(fee_kEUR), 0)::DOUBLE FROM eng_clean WHERE close_date BETWEEN period_start AND day) AS revenue,
  (SELECT coalesce(sum(fee_kEUR), 0)::DOUBLE FROM eng_clean
   WHERE close_date >= period_start - INTERVAL 1 MONTH AND close_date < period_start
     AND day(close_date) <= day(days.day)) AS prev_revenue
FROM days"""

ACTIVE_ENGAGEMENT_PROGRESS_SQL = f"""WITH {TYPED_EXPORTS},
order_of(stage, place) AS (VALUES ('Kickoff', 1), ('Longlist', 2), ('Shortlist', 3), ('Offer', 4), ('Accepted', 5)),
found AS (
  SELECT e.row_seq, e.engagement_id, e.lead_partner, e.fee_kEUR,
         (SELECT arg_max(o.stage, o.place) FROM ms_clean m JOIN order_of o ON o.stage = m.milestone WHERE m.engagement_id = e.engagement_id) AS stage,
         coalesce((SELECT max(m.milestone_date) FROM ms_clean m WHERE m.engagement_id = e.engagement_id), e.start_date) AS last_activity
  FROM eng_clean e WHERE e.close_date IS NULL AND e.status IS DISTINCT FROM 'Closed')
SELECT *, ((SELECT anchor_date FROM anchor) - last_activity)::BIGINT AS idle_days FROM found"""


def _partner_split(name: str, level: str, client_size: str) -> str:
    keys = [c for c in (level, client_size) if c != "NULL"]
    return f"""SELECT period, lead_partner, '{name}' AS split, {level} AS level, {client_size} AS client_size,
  count(*) FILTER (WHERE status = 'Closed') AS closed, count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
  CASE WHEN closed + cancelled = 0 THEN 0 ELSE closed / (closed + cancelled) END AS completion_rate,
  coalesce(avg(close_date - start_date) FILTER (WHERE status = 'Closed'), 0) AS avg_days,
  coalesce(sum(fee_kEUR), 0)::DOUBLE AS revenue
FROM closing GROUP BY {', '.join(['period', 'lead_partner', *keys])}"""


_SPLITS = [("total", "NULL", "NULL"), ("level", "level", "NULL"), ("client_size", "NULL", "client_size"), ("level and client_size", "level", "client_size")]
PARTNER_EFFICIENCY_SQL = (
    _with()
    + f""", closing AS (
  SELECT *, CASE WHEN {CUR} THEN 'current' ELSE 'previous' END AS period
  FROM rows WHERE lead_partner IS NOT NULL AND close_date >= prev_start)
"""
    + "\nUNION ALL ".join(_partner_split(*x) for x in _SPLITS)
)


OPENING_COHORT_OUTCOMES_SQL = f"""WITH {TYPED_EXPORTS},
opened AS (SELECT *, date_trunc('quarter', start_date)::DATE AS quarter_start FROM eng_clean WHERE start_date IS NOT NULL),
grid AS (
  SELECT quarter_start, m::INT AS months FROM (SELECT DISTINCT quarter_start FROM opened), generate_series(1, 600) AS g(m)
  WHERE (quarter_start + INTERVAL 3 MONTH - INTERVAL 1 DAY)::DATE + to_months(m::INT) <= (SELECT anchor_date FROM anchor))
SELECT quarter_start, months, count(*) AS started,
  count(*) FILTER (WHERE status = 'Closed' AND close_date <= start_date + to_months(months)) AS completed,
  count(*) FILTER (WHERE status = 'Cancelled' AND close_date <= start_date + to_months(months)) AS cancelled,
  completed / started AS completed_share
FROM grid JOIN opened USING (quarter_start) GROUP BY quarter_start, months"""

MILESTONE_PROCESS_CHECK_SQL = f"""WITH {TYPED_EXPORTS}, {_STAGES},
found AS (
  SELECT engagement_id, stage, position, arg_min(milestone_date, row_seq) FILTER (WHERE milestone_date IS NOT NULL) AS day,
         max(candidate_count) AS most, count(*) FILTER (WHERE notes = 'manual review') AS by_hand
  FROM ms_typed JOIN stages ON milestone = stage WHERE engagement_id IS NOT NULL GROUP BY ALL),
reached AS (SELECT engagement_id, max(position) AS last FROM found GROUP BY engagement_id)
SELECT engagement_id, 'skipped' AS rule, stage FROM reached JOIN stages ON position < last
WHERE (engagement_id, stage) NOT IN (SELECT (engagement_id, stage) FROM found)
UNION ALL
SELECT engagement_id, 'backwards', stage FROM found f WHERE day < (
  SELECT arg_max(e.day, e.position) FROM found e WHERE e.engagement_id = f.engagement_id AND e.position < f.position AND e.day IS NOT NULL)
UNION ALL
SELECT engagement_id, 'more candidates', stage FROM found f WHERE by_hand = 0 AND most > (
  SELECT arg_max(e.most, e.position) FROM found e WHERE e.engagement_id = f.engagement_id AND e.position < f.position AND e.most IS NOT NULL)"""


def _duration_split(name: str, level: str, client_size: str) -> str:
    return f"""SELECT '{name}' AS split, level, client_size, transition, position::INT AS position,
  count(*) AS engagements, floor(avg(days))::BIGINT AS avg_days
FROM gaps JOIN (SELECT DISTINCT engagement_id, {level} AS level, {client_size} AS client_size FROM rows WHERE {CUR}) USING (engagement_id)
WHERE days IS NOT NULL GROUP BY ALL"""


STAGE_DURATIONS_BY_LEVEL_SQL = _with() + f", {_COHORT}, {_PIVOT}, {_GAPS} " + "\nUNION ALL ".join(_duration_split(*x) for x in _SPLITS[1:])


def dashboard_reference_sql() -> dict[str, str]:
    """Job name -> reference SQL, for the jobs' default parameters."""
    return {
        "open_backlog_history": OPEN_BACKLOG_HISTORY_SQL,
        "revenue_to_date": REVENUE_TO_DATE_SQL,
        "active_engagement_progress": ACTIVE_ENGAGEMENT_PROGRESS_SQL,
        "partner_efficiency": PARTNER_EFFICIENCY_SQL,
        "opening_cohort_outcomes": OPENING_COHORT_OUTCOMES_SQL,
        "milestone_process_check": MILESTONE_PROCESS_CHECK_SQL,
        "parse_dates_lenient": PARSE_DATES_LENIENT_SQL,
        "quality_findings": QUALITY_FINDINGS_SQL,
        "dq_status_mismatch": DQ_STATUS_MISMATCH_SQL,
        "dq_missing_close_date": DQ_MISSING_CLOSE_DATE_SQL,
        "dq_missing_lead": DQ_MISSING_LEAD_SQL,
        "exclude_flagged_engagements": EXCLUDE_FLAGGED_ENGAGEMENTS_SQL,
        "exclude_flagged_milestones": EXCLUDE_FLAGGED_MILESTONES_SQL,
        "dq_rule_summary": DQ_RULE_SUMMARY_SQL,
        "dq_totals": DQ_TOTALS_SQL,
        "dq_id_preview": DQ_ID_PREVIEW_SQL,
        "anchor_date": ANCHOR_DATE_SQL,
        "anchor_date_raw": ANCHOR_DATE_RAW_SQL,
        "timeframe_bounds": TIMEFRAME_BOUNDS_SQL,
        "dimension_values": DIMENSION_VALUES_SQL,
        "dimension_values_first_seen": DIMENSION_VALUES_FIRST_SEEN_SQL,
        "slice_filter": SLICE_FILTER_SQL,
        "period_split": PERIOD_SPLIT_SQL,
        "kpi_revenue": KPI_REVENUE_SQL,
        "kpi_opened": KPI_OPENED_SQL,
        "kpi_closed": KPI_CLOSED_SQL,
        "kpi_cancelled": KPI_CANCELLED_SQL,
        "kpi_avg_time_to_close": KPI_AVG_TIME_TO_CLOSE_SQL,
        "kpi_completion_rate": KPI_COMPLETION_RATE_SQL,
        "kpi_scorecard": KPI_SCORECARD_SQL,
        "kpi_trend": KPI_TREND_SQL,
        "kpi_scorecard_coarse": KPI_SCORECARD_COARSE_SQL,
        "flagship_quarter_scorecard": FLAGSHIP_QUARTER_SCORECARD_SQL,
        "period_compare": PERIOD_COMPARE_SQL,
        "revenue_by_country": REVENUE_BY_COUNTRY_SQL,
        "revenue_by_country_geo": REVENUE_BY_COUNTRY_GEO_SQL,
        "country_lookup": COUNTRY_LOOKUP_SQL,
        "revenue_by_country_sparse": REVENUE_BY_COUNTRY_SPARSE_SQL,
        "level_distribution": LEVEL_DISTRIBUTION_SQL,
        "size_distribution": SIZE_DISTRIBUTION_SQL,
        "lead_partner_counts": LEAD_PARTNER_COUNTS_SQL,
        "period_frequency": PERIOD_FREQUENCY_SQL,
        "active_engagements": ACTIVE_ENGAGEMENTS_SQL,
        "status_breakdown": STATUS_BREAKDOWN_SQL,
        "cohort_milestones": COHORT_MILESTONES_SQL,
        "funnel_stage_means": FUNNEL_STAGE_MEANS_SQL,
        "funnel_conversion": FUNNEL_CONVERSION_SQL,
        "funnel_totals": FUNNEL_TOTALS_SQL,
        "milestone_pivot": MILESTONE_PIVOT_SQL,
        "stage_gaps": STAGE_GAPS_SQL,
        "stage_avg_duration": STAGE_AVG_DURATION_SQL,
        "stage_durations_by_level": STAGE_DURATIONS_BY_LEVEL_SQL,
        "revenue_trend_weekly": REVENUE_TREND_WEEKLY_SQL,
        "revenue_trend_monthly": REVENUE_TREND_MONTHLY_SQL,
        "revenue_trend_month_end": REVENUE_TREND_MONTH_END_SQL,
    }
