"""Engagement analytics on Spark.

Reads the engagement and milestone exports of an executive-search practice
(text cells, dirty), flags and excludes inconsistent records, and computes
the performance report: KPI cards comparing a trailing period with the one
before it, breakdowns by country, level, client size and partner, the
conversion funnel, stage durations, revenue trends, report exports, the
change feed merge, and streaming versions of the start-up checks.
"""
