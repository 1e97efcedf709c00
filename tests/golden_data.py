"""A small hand-made export whose rows each hit one documented edge case.

Every row is invented for the tests. Cells are text, as in the real exports;
`row_seq` is the line number.
"""

from __future__ import annotations

import os

ENGAGEMENT_COLUMNS = [
    "engagement_id", "status", "start_date", "close_date", "fee_kEUR", "region",
    "country", "practice", "level", "client_size", "lead_partner",
]
ENGAGEMENTS = [
    ("E01", "Closed", "2024-01-10", "2024-02-29", "100.5", "EMEA", "UK", "Technology", "CxO", "Large", "LP1"),
    ("E02", "Closed", "2024-03-04", "2024-03-31", "200", "Americas", "US", "Financial Services", "Board", "Small", "LP2"),
    ("E03", "Cancelled", "2024-02-01", "2024-03-03", "50", "EMEA", "DE", "Technology", "VP", "Medium", "LP2"),
    ("E04", "On Hold", "2024-02-10", "2024-03-04", "10", "APAC", "ZZ", "Industrial", "Director", "Small", ""),
    ("E05", "Closed", "2023-12-02", "2024-01-31", "80", "EMEA", "FR", "Technology", "CxO", "Large", "LP1"),
    ("E06", "Closed", "2024-01-29", "2024-02-28", "121.5", "EMEA", "UK", "Industrial", "VP", "Medium", "LP3"),
    ("E07", "Closed", "2023-11-01", "2024-01-30", "70", "Americas", "US", "Technology", "CxO", "Large", "LP2"),
    ("E08", "Open", "2024-03-01", "2024-04-15", "999", "EMEA", "DE", "Technology", "CxO", "Large", ""),
    ("E08", "Closed", "2024-02-01", "2024-03-10", "500", "EMEA", "DE", "Technology", "CxO", "Large", "LP1"),
    ("E09", "Closed", "2024-02-15", "not-a-date", "60", "APAC", "JP", "Industrial", "VP", "Small", "LP3"),
    ("E10", "Open", "2024-03-20", "", "90", "NA", "CA", "Technology", "Board", "Medium", "LP1"),
    ("E11", "Open", "2023-06-01", "", "40", "APAC", "SG", "Financial Services", "VP", "Small", "LP2"),
    ("E12", "On Hold", "2024-02-29", "", "30", "EMEA", "ES", "Industrial", "CxO", "Medium", "LP3"),
    ("E13", "Cancelled", "2023-10-01", "", "20", "EMEA", "NL", "Technology", "VP", "Small", "LP1"),
    ("E14", "", "2023-09-01", "", "15", "EMEA", "NL", "Technology", "VP", "Small", "LP1"),
]
MILESTONE_COLUMNS = ["engagement_id", "milestone", "milestone_date", "candidate_count", "notes"]
MILESTONES = [
    ("E01", "Kickoff", "2024-01-10", "40", ""),
    ("E01", "Longlist", "2024-01-20", "20", ""),
    ("E01", "Longlist", "2024-01-15", "10", "manual review"),
    ("E01", "Shortlist", "2024-02-01", "6", ""),
    ("E01", "Offer", "2024-02-20", "2", ""),
    ("E01", "Accepted", "2024-02-21", "1", ""),
    ("E02", "Kickoff", "", "30", ""),
    ("E02", "Kickoff", "2024-03-04", "31", ""),
    ("E02", "Shortlist", "2024-03-15", "5", ""),
    ("E02", "Offer", "2024-03-28", "1", ""),
    ("E02", "Accepted", "2024-03-26", "1", ""),
    ("E03", "Kickoff", "2024-02-01", "20", ""),
    ("E03", "Longlist", "2024-02-08", "", ""),
    ("E03", "Debrief", "2024-02-09", "3", ""),
    ("E05", "Kickoff", "2023-12-02", "99", ""),
    ("E08", "Kickoff", "2024-03-01", "77", ""),
    ("E99", "Kickoff", "2024-03-01", "55", ""),
]


def write_tables(spark, folder: str, engagements=ENGAGEMENTS, milestones=MILESTONES) -> str:
    """Write the rows as the parquet exports `engagements` and `milestones`."""
    eng = [(*r, i + 1) for i, r in enumerate(engagements)]
    ms = [(*r, i + 1) for i, r in enumerate(milestones)]
    e_schema = ", ".join(f"{c} string" for c in ENGAGEMENT_COLUMNS) + ", row_seq bigint"
    m_schema = ", ".join(f"{c} string" for c in MILESTONE_COLUMNS) + ", row_seq bigint"
    spark.createDataFrame(eng, e_schema).coalesce(1).write.parquet(os.path.join(folder, "engagements.parquet"))
    spark.createDataFrame(ms, m_schema).coalesce(1).write.parquet(os.path.join(folder, "milestones.parquet"))
    return folder
