"""Column layouts, vocabularies and lookups of the engagement exports.

Everything here is data: the operators take these as default parameters, so a
caller with other column names or domains passes their own.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Cell texts that the exports use for "no value". A cell equal to one of these
# (exactly: case and spaces matter) is read as null. These are the default
# missing-value markers of the pandas CSV reader the exports were made for.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

ENGAGEMENT_TEXT_COLUMNS = (
    "engagement_id",
    "status",
    "start_date",
    "close_date",
    "fee_kEUR",
    "region",
    "country",
    "practice",
    "level",
    "client_size",
    "lead_partner",
)
MILESTONE_TEXT_COLUMNS = (
    "engagement_id",
    "milestone",
    "milestone_date",
    "candidate_count",
    "notes",
)
UPDATE_TEXT_COLUMNS = (
    "engagement_id",
    "status",
    "close_date",
    "fee_kEUR",
    "lead_partner",
    "change_type",
)

FEE_TYPE = T.DecimalType(18, 2)

ENGAGEMENTS_TYPED = T.StructType(
    [
        T.StructField("engagement_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("close_date", T.DateType()),
        T.StructField("fee_kEUR", FEE_TYPE),
        T.StructField("region", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("practice", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("client_size", T.StringType()),
        T.StructField("lead_partner", T.StringType()),
        T.StructField("row_seq", T.LongType()),
    ]
)

# Milestone stages in process order.
STAGES = ("Kickoff", "Longlist", "Shortlist", "Offer", "Accepted")

# Fixed category orders of two breakdown charts.
LEVELS = ("Board", "CxO", "VP")
CLIENT_SIZES = ("Small", "Medium", "Large")

# Engagement statuses with a meaning in the metrics.
OPEN = "Open"
CLOSED = "Closed"
CANCELLED = "Cancelled"
STATUSES = (OPEN, "On Hold", CANCELLED, CLOSED)

# Country code -> (three-letter map code, display name). The exports use UK
# for Great Britain. Codes outside this table pass through unchanged.
COUNTRIES = {
    "AU": ("AUS", "Australia"),
    "BR": ("BRA", "Brazil"),
    "CA": ("CAN", "Canada"),
    "DE": ("DEU", "Germany"),
    "ES": ("ESP", "Spain"),
    "FR": ("FRA", "France"),
    "JP": ("JPN", "Japan"),
    "NL": ("NLD", "Netherlands"),
    "SG": ("SGP", "Singapore"),
    "UK": ("GBR", "United Kingdom"),
    "US": ("USA", "United States"),
}

# Trailing periods: timeframe -> (unit, steps back to the current start,
# steps back to the previous start), both counted from the anchor.
TIMEFRAMES = {
    "week": ("day", 7, 14),
    "month": ("month", 1, 2),
    "quarter": ("month", 3, 6),
    "year": ("month", 12, 24),
}
REPORT_TIMEFRAMES = ("month", "quarter", "year")

# Chart legend labels (current, previous). Any other timeframe, "week"
# included, gets the month labels, as the report does.
PERIOD_LABELS = {
    "month": ("Last month", "Previous month"),
    "quarter": ("Last quarter", "Previous quarter"),
    "year": ("Last year", "Previous year"),
}


def period_labels(timeframe: str) -> tuple[str, str]:
    return PERIOD_LABELS.get(timeframe, PERIOD_LABELS["month"])
