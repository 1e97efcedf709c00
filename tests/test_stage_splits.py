"""Stage durations split by level and client size count engagements, not lines."""

from mandatelens.operators import stages


def test_each_engagement_counts_once_under_every_value_it_has(spark):
    gaps = spark.createDataFrame(
        [("A", "x", 1, 3), ("B", "x", 1, -4), ("C", "x", 1, None), ("D", "x", 1, 7)],
        "engagement_id string, transition string, position int, days bigint",
    )
    lines = [("A", "VP", "Small"), ("A", "VP", "Small"), ("A", "VP", "large"), ("B", "VP", None), ("C", "CxO", "Small"), ("E", "CxO", "Small"), ("D", None, None)]
    members = spark.createDataFrame(lines, "engagement_id string, level string, client_size string")
    rows = stages.stage_durations_by_level(gaps, members).collect()
    found = {(r.split, r.level, r.client_size): (r.engagements, r.avg_days) for r in rows}
    assert len(found) == len(rows)
    assert found == {
        ("level", "VP", None): (2, -1),  # the mean of -0.5 is rounded down
        ("level", None, None): (1, 7),
        ("client_size", None, "Small"): (1, 3),
        ("client_size", None, "large"): (1, 3),
        ("client_size", None, None): (2, 1),
        ("level and client_size", "VP", "Small"): (1, 3),
        ("level and client_size", "VP", "large"): (1, 3),
        ("level and client_size", "VP", None): (1, -4),
        ("level and client_size", None, None): (1, 7),
    }
