"""Expected results on the hand-made export, worked out by hand."""

import datetime as dt

import pytest

from golden_data import write_tables
from mandatelens.plans import dashboard as D
from mandatelens.plans import report as R


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def ids(df, col="engagement_id"):
    return sorted(r[col] for r in df.collect())


def test_quality_rules(spark, golden):
    assert ids(D.dq_status_mismatch(spark, golden)) == ["E08"]
    assert ids(D.dq_missing_close_date(spark, golden)) == ["E09"]
    assert ids(D.dq_missing_lead(spark, golden)) == ["E04", "E08"]
    t = D.dq_totals(spark, golden).first()
    assert (t.rules_fired, t.total_findings, t.label, t.items_label) == (3, 4, "3 warnings", "4 items")
    prev = {r.rule: r.preview for r in D.dq_id_preview(spark, golden).collect()}
    assert prev == {"status_mismatch": "E08", "missing_close_date": "E09", "missing_lead": "E04, E08"}


def test_exclusion_and_anchor(spark, golden):
    assert D.exclude_flagged_engagements(spark, golden).count() == 13
    assert D.exclude_flagged_milestones(spark, golden).count() == 16
    assert D.cohort_milestones(spark, golden).count() == 14
    assert D.anchor_date(spark, golden).first()[0] == dt.date(2024, 3, 31)
    assert D.anchor_date_raw(spark, golden).first()[0] == dt.date(2024, 4, 15)
    b = {r.timeframe: (r.cur_start, r.prev_start) for r in D.timeframe_bounds(spark, golden).collect()}
    assert b["month"] == (dt.date(2024, 2, 29), dt.date(2024, 1, 31))


def test_selectors_and_slices(spark, golden):
    regions = [r.value for r in D.dimension_values(spark, golden).where("dimension = 'region'").orderBy("position").collect()]
    assert regions == ["all", "APAC", "Americas", "EMEA"]
    assert ids(D.slice_filter(spark, golden, region="EMEA", practice="Technology")) == ["E01", "E03", "E05", "E13", "E14"]
    assert ids(D.active_engagements(spark, golden)) == ["E10", "E11", "E12", "E13", "E14"]
    sb = {r.status: (r.n, r.share) for r in D.status_breakdown(spark, golden).collect()}
    assert sb == {"Open": (2, 0.5), "Cancelled": (1, 0.25), "On Hold": (1, 0.25)}


def test_breakdowns(spark, golden):
    c2 = {r.country: (r.cur_revenue, r.prev_revenue) for r in D.revenue_by_country(spark, golden).collect()}
    assert c2 == {"DE": (50, 0), "FR": (0, 80), "UK": (100.5, 121.5), "US": (200, 0), "ZZ": (10, 0)}
    c3 = {r.country: r for r in D.revenue_by_country_geo(spark, golden).collect()}
    assert (c3["UK"].iso3, c3["UK"].cur_revenue, c3["UK"].prev_revenue, c3["UK"].delta) == ("GBR", 100, 122, -22)
    assert (c3["ZZ"].iso3, c3["ZZ"].country_name) == ("ZZ", "ZZ")
    lv = [(r.key, r.cur_count, r.prev_count) for r in D.level_distribution(spark, golden).orderBy("position").collect()]
    assert lv == [("Board", 1, 0), ("CxO", 1, 1), ("VP", 1, 1)]
    sz = [(r.key, r.cur_count, r.prev_count) for r in D.size_distribution(spark, golden).orderBy("position").collect()]
    assert sz == [("Small", 2, 0), ("Medium", 1, 1), ("Large", 1, 1)]
    lp = [(r.key, r.cur_count, r.prev_count) for r in D.lead_partner_counts(spark, golden).orderBy("position").collect()]
    assert lp == [("LP1", 1, 1), ("LP2", 2, 0), ("LP3", 0, 1)]


def test_funnel_and_stages(spark, golden):
    fc = [(r.stage, r.mean_candidates, r.percent) for r in D.funnel_conversion(spark, golden).orderBy("position").collect()]
    assert fc == [("Kickoff", 30.2, 100), ("Longlist", 15.0, 50), ("Shortlist", 5.5, 18), ("Offer", 1.5, 5), ("Accepted", 1.0, 3)]
    sd = [r.avg_days for r in D.stage_avg_duration(spark, golden).orderBy("position").collect()]
    assert sd == [8, 12, 16, -1]
    ft = {r.stage: (r.total, r.percent) for r in D.funnel_totals(spark, golden).collect()}
    assert ft == {"Kickoff": (121, 100), "Longlist": (30, 25), "Shortlist": (11, 9), "Debrief": (3, 2), "Offer": (3, 2), "Accepted": (2, 2)}
    piv = {r.engagement_id: r for r in D.milestone_pivot(spark, golden).collect()}
    assert piv["E01"].longlist == dt.date(2024, 1, 20)  # first in export order, not earliest
    assert piv["E02"].kickoff == dt.date(2024, 3, 4)  # undated first row skipped


def test_strict_variants_fail(spark, golden):
    with pytest.raises(Exception, match="no milestone row"):
        D.stage_avg_duration_strict(spark, golden).collect()
    with pytest.raises(Exception, match="not-a-date"):
        D.parse_dates_strict(spark, golden).collect()


def test_trends(spark, golden):
    w = [(r.week_end.isoformat(), r.revenue) for r in D.revenue_trend_weekly(spark, golden).orderBy("week_end").collect()]
    assert w == [("2024-03-03", 150.5), ("2024-03-10", 10.0), ("2024-03-17", 0.0), ("2024-03-24", 0.0), ("2024-03-31", 200.0)]
    m = [(r.month_start.isoformat(), r.revenue) for r in D.revenue_trend_monthly(spark, golden, "quarter").orderBy("month_start").collect()]
    assert m == [("2024-01-01", 150.0), ("2024-02-01", 222.0), ("2024-03-01", 260.0)]


def test_kpi_cards(spark, golden):
    cards = D.kpi_scorecard(spark, golden).orderBy("position").collect()
    got = [(c.title, c.cur_value, c.prev_value, c.value_label, c.delta_label) for c in cards]
    assert got[:5] == [
        ("Revenue", 360.5, 201.5, "360 kEUR", "+159 kEUR"),
        ("Engagements opened", 3, 3, "3", "+0"),
        ("Engagements closed", 2, 2, "2", "+0"),
        ("Engagements cancelled", 1, 0, "1", "+1"),
        ("Avg. time to close", 38.5, 45, "38 d", "-6 d"),
    ]
    rate = cards[5]
    assert rate.cur_value == pytest.approx(2 / 3) and rate.prev_value == 1.0
    assert (rate.value_label, rate.delta_label) == ("67%", "-33 pp")
    trend = [r.sentiment for r in D.kpi_trend(spark, golden).orderBy("position").collect()]
    assert trend == ["positive", "neutral", "neutral", "negative", "positive", "negative"]


def test_bundle_holds_every_section(spark, golden):
    b = R.report_bundle(spark, golden)
    sections = {r.section for r in b.select("section").distinct().collect()}
    assert sections == set(R.SECTION_NAMES)
    kpis = {(r.key, r.metric): (r.value, r.label) for r in b.where("section = 'kpis'").collect()}
    assert kpis[("1", "value_label")] == (None, "360 kEUR")
    assert kpis[("1", "cur_value")] == (360.5, None)


def test_jobs_read_the_published_startup_output(spark, golden, tmp_path):
    from mandatelens.plans import dataset

    out = str(tmp_path / "startup")
    dataset.startup_job(spark, golden, out)
    for job in (D.kpi_scorecard, D.dq_missing_lead, D.anchor_date_raw, D.funnel_conversion, D.revenue_trend_weekly):
        assert sorted(map(repr, job(spark, out).collect())) == sorted(map(repr, job(spark, golden).collect())), job.__name__
