"""Change-feed merge on a made-up feed with late, repeated and deleted records."""

import datetime as dt
import random

from mandatelens.operators import changes
from mandatelens.plans import changes as jobs
from mandatelens.sources import commits, exports
from mandatelens.sources.buckets import BucketedTable
from mandatelens.streaming import jobs as streams

T = dt.datetime


def _eng(spark, more=()):
    rows = [
        ("A", "Open", "2024-01-01", None, "10", "EMEA", "UK", "Tech", "VP", "Small", "P1", 1),
        ("A", "Open", "2024-01-01", None, "11", "EMEA", "UK", "Tech", "VP", "Small", "P1", 2),
        ("B", "Open", "2024-02-01", None, "20", "APAC", "JP", "Tech", "VP", "Small", "P2", 3),
        ("C", "Closed", "2024-02-01", "2024-03-01", "30", "APAC", "JP", "Tech", "VP", "Small", "P3", 4),
        (None, "Open", "2024-02-01", None, "5", "APAC", "JP", "Tech", "VP", "Small", "P3", 5),
        *more,
    ]
    schema = ("engagement_id string, status string, start_date string, close_date string, fee_kEUR string, region string, "
              "country string, practice string, level string, client_size string, lead_partner string, row_seq bigint")
    return exports.type_engagements(spark.createDataFrame(rows, schema))


def _upd(spark, rows):
    schema = ("engagement_id string, status string, close_date string, fee_kEUR string, lead_partner string, "
              "change_type string, extracted_at timestamp, row_seq bigint")
    return exports.type_updates(spark.createDataFrame(rows, schema))


FEED = [
    ("A", "Closed", "2024-05-01", "12", "P1", "upsert", T(2024, 5, 2), 1),
    ("B", None, None, None, None, "delete", T(2024, 5, 3), 2),
    ("A", "Open", None, "12", "P1", "upsert", T(2024, 4, 1), 3),  # late: older than row 1
    ("B", "Open", None, "20", "P2", "upsert", T(2024, 4, 2), 4),  # late upsert after the delete
    ("A", "Closed", "2024-05-01", "12", "P1", "upsert", T(2024, 5, 2), 1),  # repeated record
    ("D", "Open", None, "7", "P4", "upsert", T(2024, 5, 4), 5),  # only in the feed
    ("C", "Closed", "2024-03-01", "30", "P9", "upsert", T(2024, 5, 5), 6),
    ("C", "Closed", "2024-03-01", "31", "P9", "upsert", T(2024, 5, 5), 7),  # same time, larger row_seq wins
]


def test_upsert_rules(spark):
    out = {r.engagement_id: r for r in changes.upsert(_eng(spark), _upd(spark, FEED)).collect()}
    assert set(out) == {"A", "C", "D"}
    assert (out["A"].status, str(out["A"].fee_kEUR), out["A"].start_date) == ("Closed", "12.00", dt.date(2024, 1, 1))
    assert out["A"].row_seq == 2  # base is the last export line of the id
    assert (str(out["C"].fee_kEUR), out["C"].lead_partner) == ("31.00", "P9")
    assert out["D"].region is None and out["D"].row_seq is None and out["D"].status == "Open"


def test_incremental_equals_whole_and_rerun_is_stable(spark, tmp_path):
    eng, full = _eng(spark), _upd(spark, FEED)
    out = str(tmp_path / "state")
    first = _upd(spark, [r for r in FEED if r[7] <= 2])
    jobs.update_state(spark, eng, first, out)
    state = jobs.update_state(spark, eng, full, out)
    whole = changes.upsert(eng, full)
    assert sorted(map(tuple, changes.current_rows(state).collect())) == sorted(map(tuple, whole.collect()))
    again = jobs.update_state(spark, eng, full, out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, state.collect()))


def test_a_small_change_rewrites_few_buckets(spark, tmp_path):
    out, ids = str(tmp_path / "state"), [f"E{i}" for i in range(500)]
    upserts = lambda ids, n: _upd(spark, [(i, "Open", None, str(n), "P", "upsert", T(2024, 1, n), 1000 * n + k) for k, i in enumerate(ids)])
    jobs.update_state(spark, _eng(spark), upserts(ids, 1), out)
    before = {r.item: r.path for r in commits.latest(spark, out).collect()}
    both = upserts(ids, 1).union(upserts(ids[:2], 2))
    state = jobs.update_state(spark, _eng(spark), both, out)
    assert sorted(map(tuple, changes.current_rows(state).collect()), key=repr) == sorted(map(tuple, changes.upsert(_eng(spark), both).collect()), key=repr)
    after = {r.item: r.path for r in commits.latest(spark, out).collect()}
    assert len(after) > 64 and after.keys() == before.keys()
    assert sum(after[k] != before[k] for k in after) <= 3  # two buckets, and the table's own record


def test_empty_exports_are_stored(spark, tmp_path):
    none = _eng(spark).limit(0), _upd(spark, FEED).limit(0)
    assert jobs.update_state(spark, *none, str(tmp_path / "out")).count() == 0
    assert jobs.update_state(spark, _eng(spark), none[1], str(tmp_path / "out")).count() == 3


# Made-up lines of a later export: of a changed, a deleted, a feed-only, an unchanged and a new id.
LATER = [(i, "Open", "2024-03-01", None, "50", "EMEA", "FR", "Tech", "VP", "Large", "P7", 10 + n) for n, i in enumerate("ABDCE")]


def test_stored_tables_take_lines_of_a_later_export(spark, tmp_path):
    feed = _upd(spark, [r for r in FEED if r[0] != "C"])
    some, full = _upd(spark, [r for r in FEED if r[0] != "C" and r[7] <= 2]), _eng(spark, LATER)
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    for seen in (feed, some):  # the feed stays as it is, or grows too
        out = str(tmp_path / f"out{seen is feed}")
        jobs.update_state(spark, _eng(spark), seen, out)
        jobs.update_history(spark, _eng(spark), seen, out)
        assert rows(changes.current_rows(jobs.update_state(spark, full, feed, out))) == rows(changes.upsert(full, feed))
        assert rows(jobs.update_history(spark, full, feed, out)) == rows(changes.status_history(full, feed))


def test_history_versions(spark):
    hist = changes.status_history(_eng(spark), _upd(spark, FEED))
    by = {}
    for r in hist.collect():
        by.setdefault(r.engagement_id, []).append(r)
    a = sorted(by["A"], key=lambda r: r.version)
    # the late record sorts before the later one and changes the fee: 3 versions
    assert [(r.status, str(r.fee_kEUR)) for r in a] == [("Open", "11.00"), ("Open", "12.00"), ("Closed", "12.00")]
    assert [r.valid_from for r in a] == [None, T(2024, 4, 1), T(2024, 5, 2)]
    assert a[0].valid_to == T(2024, 4, 1) and a[2].is_current
    b = sorted(by["B"], key=lambda r: r.version)
    assert [r.valid_from for r in b] == [None] and b[0].valid_to == T(2024, 5, 3)  # upsert equal to base, then delete
    assert not any(r.is_current for r in b)
    current = {(r.engagement_id, r.status, str(r.fee_kEUR)) for r in hist.where("is_current").collect()}
    up = {(r.engagement_id, r.status, str(r.fee_kEUR)) for r in changes.upsert(_eng(spark), _upd(spark, FEED)).collect()}
    assert current == up


def test_history_is_the_same_for_any_bucket_width(spark):
    eng, upd = _eng(spark), _upd(spark, FEED)
    wide = sorted(map(tuple, changes.status_history(eng, upd, bucket_seconds=10**9).collect()), key=repr)
    for width in (1, 3600, 86400):
        assert sorted(map(tuple, changes.status_history(eng, upd, bucket_seconds=width).collect()), key=repr) == wide


def _versions(engagements, updates):
    """The history by its rules, one event after the other."""
    found = []
    for i in sorted({r.engagement_id for r in (*engagements, *updates)} - {None}):
        values = lambda r: (r.status, r.close_date, r.fee_kEUR, r.lead_partner)
        lines = sorted((r for r in engagements if r.engagement_id == i), key=lambda r: r.row_seq)
        versions = [[i, 0, *values(lines[-1]), None, None]] if lines else []
        for r in sorted({r for r in updates if r.engagement_id == i}, key=lambda r: (r.extracted_at, r.row_seq)):
            current = versions[-1] if versions and versions[-1][7] is None else None
            if r.change_type == "upsert" and current and tuple(current[2:6]) == values(r):
                continue
            if current:
                current[7] = r.extracted_at
            if r.change_type == "upsert":
                versions.append([i, len(versions), *values(r), r.extracted_at, None])
        found += [(*v, v[7] is None) for v in versions]
    return sorted(found, key=repr)


def test_history_of_a_long_feed_follows_the_rules(spark):
    # Made-up records: many for few ids, at equal times, repeated, deleted twice, with cells missing.
    pick = random.Random(3)
    feed = [(f"E{pick.randrange(9)}", pick.choice(["Open", "Closed", None]), None, pick.choice(["1", None]), "P", pick.choice(["upsert", "upsert", "delete"]), T(2024, 5, 1, pick.randrange(9), 30 * pick.randrange(2)), n) for n in range(200)]
    lines = [(i, "Open", None, None, "1", "EMEA", "UK", "Tech", "VP", "Small", "P", 10 + n) for n, i in enumerate(["E1", "E1", "E2", None, "E99"])]
    eng, upd = _eng(spark, lines), _upd(spark, feed + feed[:50])
    assert sorted(map(tuple, changes.status_history(eng, upd).collect()), key=repr) == _versions(eng.collect(), upd.collect())


def test_history_needs_few_shuffles(spark):
    plan = changes.status_history(_eng(spark), _upd(spark, FEED))._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # Lines and records three times each, though they run once, summaries twice, and what they tell the records.
    assert 0 < len(moved) <= 9


def test_a_new_table_is_computed_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(300).selectExpr("CAST(id AS string) AS engagement_id").mapInArrow(seen, "engagement_id string")
    table = BucketedTable(spark, str(tmp_path), "ids")
    table.replace(rows)
    assert table.read().distinct().count() == 300 and computed.value == 300


def test_changes_merged_in_stored_buckets(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "state")
    early, late = ([r for r in FEED if (r[7] in (2, 5, 7)) == first] for first in (True, False))
    bare = [("F", None, None, None, None, "upsert", T(2024, 5, 1), 8), ("D", "Open", None, "7", "P4", "upsert", T(2024, 5, 4), 5)]
    table.replace(changes.merge_changes(changes.initial_state(changes.base_rows(_eng(spark))), changes.latest_changes(_upd(spark, early))))
    state, latest = table.read(), changes.latest_changes(_upd(spark, late + bare))  # late, repeated, deleted and empty ones
    merged = changes.merge_changes(state, latest, table.gathered)
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    expected = rows(changes.merge_changes(state, latest))
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(_bucket") == 1
    assert rows(merged.drop("_bucket")) == expected
    table.replace(merged)
    assert rows(table.read().select(*state.columns)) == expected


def test_streamed_state_moves_once_a_batch(spark, tmp_path, monkeypatch):
    plans, replace = [], BucketedTable.replace

    def watched(table, rows, buckets=None, batch_id=None, detail=None):
        plans.append((batch_id, rows._jdf.queryExecution().executedPlan().toString()))
        replace(table, rows, buckets, batch_id, detail)

    monkeypatch.setattr(BucketedTable, "replace", watched)
    schema = "engagement_id string, status string, close_date string, fee_kEUR string, lead_partner string, change_type string, extracted_at timestamp, row_seq bigint"
    spark.createDataFrame(FEED, schema).coalesce(1).write.parquet(f"{tmp_path}/in/night=1")
    arrivals = streams.read_arrivals(spark, f"{tmp_path}/in", spark.createDataFrame([], schema))
    streams.run_to_end(streams.start_engagement_state(arrivals, _eng(spark), f"{tmp_path}/out", f"{tmp_path}/chk"))
    (batch,) = (plan for name, plan in plans if name != "base")
    assert batch.count("Exchange ") == 1 and "Join" not in batch
