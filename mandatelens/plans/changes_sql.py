"""Reference SQL (DuckDB dialect) for the change-feed jobs of `changes.py`,
over the raw exports registered as views `engagements` and
`engagement_updates`."""

from __future__ import annotations

from .dashboard_sql import TYPED_EXPORTS, _date, _scorecard, _tok

TYPED_UPDATES = f"""upd_typed AS (
  SELECT engagement_id, {_tok('status')} AS status, {_date('close_date')} AS close_date,
         TRY_CAST({_tok('fee_kEUR')} AS DECIMAL(18, 2)) AS fee_kEUR, {_tok('lead_partner')} AS lead_partner,
         change_type, extracted_at, row_seq
  FROM engagement_updates)"""

ENGAGEMENT_UPSERT_SQL = f"""WITH {TYPED_EXPORTS}, {TYPED_UPDATES},
base AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY engagement_id ORDER BY row_seq DESC) AS n
    FROM eng_typed WHERE engagement_id IS NOT NULL) WHERE n = 1),
last AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY engagement_id ORDER BY extracted_at DESC, row_seq DESC) AS n
    FROM upd_typed) WHERE n = 1)
SELECT coalesce(b.engagement_id, l.engagement_id) AS engagement_id,
       CASE WHEN l.engagement_id IS NULL THEN b.status ELSE l.status END AS status,
       b.start_date,
       CASE WHEN l.engagement_id IS NULL THEN b.close_date ELSE l.close_date END AS close_date,
       CASE WHEN l.engagement_id IS NULL THEN b.fee_kEUR ELSE l.fee_kEUR END AS fee_kEUR,
       b.region, b.country, b.practice, b.level, b.client_size,
       CASE WHEN l.engagement_id IS NULL THEN b.lead_partner ELSE l.lead_partner END AS lead_partner,
       b.row_seq, l.extracted_at AS updated_at
FROM base b FULL OUTER JOIN last l ON b.engagement_id = l.engagement_id
WHERE l.change_type IS DISTINCT FROM 'delete'"""


def _after_updates(timeframe: str = "month") -> str:
    """The month scorecard over the upserted rows, with the start-up
    exclusion and anchor applied to them."""
    head, select = ENGAGEMENT_UPSERT_SQL.split("SELECT coalesce(b.engagement_id", 1)
    chain = head.strip()[len("WITH "):].rstrip()
    cards = _scorecard(timeframe).split(TYPED_EXPORTS + ",", 1)[1]
    cards = cards.replace("FROM anchor", "FROM anchor2").replace("FROM eng_clean e", "FROM eng_clean2 e")
    return f"""WITH {chain},
upserted AS (SELECT coalesce(b.engagement_id{select}),
flagged2 AS (SELECT DISTINCT engagement_id FROM upserted WHERE status = 'Open' AND close_date IS NOT NULL),
eng_clean2 AS (SELECT * FROM upserted u WHERE NOT EXISTS (
  SELECT 1 FROM flagged2 f WHERE f.engagement_id IS NOT DISTINCT FROM u.engagement_id)),
anchor2 AS (SELECT greatest(max(start_date), max(close_date)) AS anchor_date FROM eng_clean2),{cards}"""


KPI_SCORECARD_AFTER_UPDATES_SQL = (
    "SELECT position, title, cur_value, prev_value, delta FROM (" + _after_updates() + ")"
)


_RULES_BROKEN = """SELECT DISTINCT 'status_mismatch' AS rule, engagement_id FROM {0} WHERE status = 'Open' AND close_date IS NOT NULL
  UNION ALL SELECT DISTINCT 'missing_close_date', engagement_id FROM {0} WHERE status = 'Closed' AND close_date IS NULL
  UNION ALL SELECT DISTINCT 'missing_lead', engagement_id FROM {0} WHERE lead_partner IS NULL"""

QUALITY_FINDINGS_FOLLOWUP_SQL = f"""WITH {TYPED_EXPORTS}, upserted AS ({ENGAGEMENT_UPSERT_SQL}),
was AS ({_RULES_BROKEN.format('eng_typed')}),
still AS ({_RULES_BROKEN.format('upserted')})
SELECT coalesce(w.rule, s.rule) AS rule, coalesce(w.engagement_id, s.engagement_id) AS engagement_id,
       CASE WHEN w.rule IS NULL THEN 'new' WHEN s.rule IS NULL AND w.engagement_id IS NOT NULL THEN 'resolved' ELSE 'open' END AS outcome,
       u.lead_partner
FROM was w FULL OUTER JOIN still s ON w.rule = s.rule AND w.engagement_id = s.engagement_id
LEFT JOIN upserted u ON u.engagement_id = coalesce(w.engagement_id, s.engagement_id)"""


def changes_reference_sql() -> dict[str, str]:
    return {
        "engagement_upsert": ENGAGEMENT_UPSERT_SQL,
        "kpi_scorecard_after_updates": KPI_SCORECARD_AFTER_UPDATES_SQL,
        "quality_findings_followup": QUALITY_FINDINGS_FOLLOWUP_SQL,
    }
