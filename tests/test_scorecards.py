"""Scorecards for many parameters equal the one-parameter scorecard."""

import datetime as dt
import os

import pytest

from compare import rows_of
from data_folder import data_root
from mandatelens.plans import dashboard as D
from mandatelens.plans import scorecards as S


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "sf0.01")


def test_as_of_anchor_equals_scorecard(spark, d):
    got = rows_of(S.kpi_scorecard_as_of(spark, d).collect())
    want = rows_of(D.kpi_scorecard(spark, d).select(*S.RAW_CARD_COLUMNS).collect())
    assert got == want


def test_monthly_history_equals_as_of(spark, d):
    hist = S.monthly_kpi_history(spark, d).collect()
    dates = sorted({r.as_of for r in hist})
    assert dates[0] == dt.date(2018, 1, 31) and dates[-1] == dt.date(2024, 12, 31)
    assert all(sum(1 for r in hist if r.as_of == x) == 6 for x in dates)
    for x in (dates[0], dates[13], dt.date(2020, 2, 29), dates[-2], dates[-1]):
        want = rows_of(S.kpi_scorecard_as_of(spark, d, as_of=x).collect())
        assert rows_of([r[1:] for r in hist if r.as_of == x]) == want, x


def test_as_of_caps_the_current_period(spark, d):
    x = dt.date(2021, 6, 30)
    cards = {r.title: r for r in S.kpi_scorecard_as_of(spark, d, as_of=x, timeframe="quarter").collect()}
    assert cards["Revenue"].cur_value >= 0 and cards["Engagements opened"].cur_value >= 0


def test_all_slices_equal_single_slices(spark, d):
    rows = S.kpi_scorecard_all_slices(spark, d).collect()
    combos = {(r.timeframe, r.region, r.practice) for r in rows}
    assert all(sum(1 for r in rows if (r.timeframe, r.region, r.practice) == c) == 6 for c in list(combos)[:5])
    for tf, region, practice in [("month", "all", "all"), ("quarter", "EMEA", "all"), ("year", "APAC", "Technology"), ("month", "emea", "Consumer")]:
        assert (tf, region, practice) in combos
        want = rows_of(D.kpi_scorecard(spark, d, tf, region, practice).select(*S.RAW_CARD_COLUMNS).collect())
        got = rows_of([r[3:] for r in rows if (r.timeframe, r.region, r.practice) == (tf, region, practice)])
        assert got == want


def test_business_quarters_chain_and_keep_their_calendar_when_sliced(spark, d):
    whole = {(r.quarter_start, r.position): r for r in S.business_quarter_scorecard(spark, d).collect()}
    starts = sorted({q for q, _ in whole})
    assert starts[0] == dt.date(2018, 1, 1) and starts[-1] == dt.date(2024, 10, 1) and len(starts) == 28
    for before, after in zip(starts, starts[1:]):
        assert all(whole[before, p].cur_value == whole[after, p].prev_value for p in range(1, 7))
    nobody = S.business_quarter_scorecard(spark, d, region="no such region").collect()
    assert {(r.quarter_start, r.position) for r in nobody} == set(whole)
    assert all(r.cur_value == r.prev_value == r.delta == 0 for r in nobody)
