"""CSV columns go by name, strict dates can't be skipped, and reports that share
a name are kept apart."""

import pytest

from mandatelens.operators import breakdowns, quality
from mandatelens.plans.report import specs_from_requests
from mandatelens.schema import ENGAGEMENT_TEXT_COLUMNS
from mandatelens.sources import exports


def test_csv_files_with_other_column_orders(spark, tmp_path):
    names = [*ENGAGEMENT_TEXT_COLUMNS, "row_seq"]
    folder = tmp_path / "exports of May, 100%"
    folder.mkdir()
    for k, order in enumerate((names, names[::-1])):
        cells = {n: f"{n}{k}" for n in names} | {"row_seq": str(k)}
        (folder / f"part {k}.csv").write_text(",".join(order) + "\n" + ",".join(cells[n] for n in order) + "\n")
    rows = exports.read_csv_export(spark, str(folder)).orderBy("row_seq").collect()
    assert [(r.row_seq, r.status, r.country) for r in rows] == [(0, "status0", "country0"), (1, "status1", "country1")]


def test_strict_dates_fail_a_count_and_pass_good_rows(spark):
    good = spark.createDataFrame([("E1", "Offer", "2024-1-5", "1", None, 1)], "engagement_id string, milestone string, milestone_date string, candidate_count string, notes string, row_seq long")
    assert exports.type_milestones(good, strict_dates=True).count() == 1
    bad = good.replace("2024-1-5", "2024/01/05")
    with pytest.raises(Exception, match="invalid milestone_date"):
        exports.type_milestones(bad, strict_dates=True).count()


def test_requests_that_share_a_name_keep_their_own_reports(spark):
    rows = [(1, "month", "emea", None), (2, "month", "EMEA", ""), (3, "month", "EMEA", "all"), (4, "never", "EMEA", None)]
    specs = specs_from_requests(spark.createDataFrame(rows, "request_id long, timeframe string, region string, practice string")).collect()
    assert {r.region for r in specs} == {"EMEA", "emea"} and len({r.report_id for r in specs}) == 2
    assert {r.report_name for r in specs} == {"month_emea_all"}


def test_revenue_by_status_and_undated_milestones(spark):
    rows = spark.sql("""SELECT s AS status, date(c) AS close_date, cast(f AS decimal(18,2)) AS fee_kEUR, date'2024-02-01' AS cur_start, date'2024-01-01' AS prev_start
        FROM VALUES ('Closed', '2024-02-10', 5), ('Closed', '2024-01-10', 3), (NULL, NULL, 2), ('Open', NULL, NULL), ('Closed', NULL, 9), ('Old', '2020-01-01', 1) t(s, c, f)""")
    assert {tuple(r) for r in breakdowns.revenue_by_status(rows).collect()} == {("Closed", 5.0, 3.0, 0.0), (None, 0.0, 0.0, 2.0), ("Open", 0.0, 0.0, 0.0)}
    stages = spark.sql("SELECT m AS milestone, date(d) AS milestone_date FROM VALUES ('Offer', NULL), ('Offer', '2024-01-01'), (NULL, NULL), ('kickoff', NULL) t(m, d)")
    found = {r.stage: (r.findings, r.milestones) for r in quality.undated_milestones(stages).collect()}
    assert found == {"Kickoff": (0, 0), "Longlist": (0, 0), "Shortlist": (0, 0), "Accepted": (0, 0), "Offer": (1, 2), None: (1, 1), "kickoff": (1, 1)}
