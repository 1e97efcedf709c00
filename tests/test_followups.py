"""Cohort outcomes, process breaks and followed-up findings on small made-up rows."""

from mandatelens.operators import quality


def test_process_breaks_look_at_the_nearest_earlier_stage(spark):
    lines = [
        ("A", "Kickoff", "2024-01-05", 9, None, 1),
        ("A", "Shortlist", "2024-01-04", 10, None, 2),
        ("A", "Shortlist", "2024-02-04", 3, None, 3),
        ("A", "Offer", None, 11, "manual review", 4),
        ("A", "Accepted", "2024-01-04", None, None, 5),
        ("B", "Kickoff", "2024-01-05", 9, None, 6),
        ("B", "offer", "2023-01-05", 99, None, 7),  # not a stage
        (None, "Offer", "2023-01-05", 99, None, 8),
    ]
    rows = spark.createDataFrame(lines, "engagement_id string, milestone string, day string, candidate_count bigint, notes string, row_seq bigint")
    rows = rows.selectExpr("*", "CAST(day AS date) AS milestone_date")
    expected = {("A", "skipped", "Longlist"), ("A", "backwards", "Shortlist"), ("A", "more candidates", "Shortlist")}
    for copies in (rows, rows.union(rows.selectExpr("engagement_id", "milestone", "day", "candidate_count", "notes", "row_seq + 100", "milestone_date"))):
        found = quality.process_breaks(copies).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_findings_are_followed_by_engagement(spark):
    schema = "engagement_id string, status string, day string, lead_partner string"
    typed = lambda rows: spark.createDataFrame(rows, schema).selectExpr("*", "CAST(day AS date) AS close_date")
    before = typed([("A", "Open", "2024-01-01", "P"), ("A", "Closed", "2024-01-01", None), ("B", "Closed", None, "P"), ("C", "Closed", None, "P"), (None, "Open", None, None), (None, "Open", None, None)])
    after = typed([("A", "Closed", "2024-01-01", "Q"), ("B", "Closed", None, "R"), ("D", "Open", "2024-01-01", "S")])
    found = quality.follow_up(before, after).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        [
            ("status_mismatch", "A", "resolved", "Q"),
            ("missing_lead", "A", "resolved", "Q"),
            ("missing_close_date", "B", "open", "R"),
            ("missing_close_date", "C", "resolved", None),
            ("missing_lead", None, "open", None),
            ("status_mismatch", "D", "new", "S"),
        ],
        key=repr,
    )
