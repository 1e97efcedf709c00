"""Harmonised spellings against plain Python, and written tables that stay as they are."""

import os
import re
import unicodedata
from collections import Counter

import pytest

from data_folder import data_root
from mandatelens.operators import spelling
from mandatelens.plans import dashboard
from mandatelens.plans.dataset import harmonised_dataset, load_exports

WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def plain_key(text):
    return re.sub("[\u0300-\u036f]", "", unicodedata.normalize("NFD", text)).lower().strip(WHITE)


def plain_spellings(rows, column):
    counts = Counter(r[column] for r in rows if r[column] is not None)
    known = {k.lower(): k for k in spelling.KNOWN.get(column, ())}
    best = {}
    for text in sorted(counts, key=lambda t: (-counts[t], t)):
        best.setdefault(plain_key(text), text)
    return {(column, t, known.get(plain_key(t), best[plain_key(t)]), n) for t, n in counts.items()}


def test_spellings_of_odd_texts(spark):
    # Made-up texts: accents in both forms, odd spaces, letters with special lower case.
    texts = ["\u00c9va", "E\u0301va", "eva\u3000", "\x85EVA", "\u0130", "i", "", " ", "a\nb", "a b", "a\nb\n", None, "\u200beva", "\U0001d400", "\uffff", "closed", "\u2003ON HOLD"]
    rows = spark.createDataFrame([(t, t, i) for i, t in enumerate(texts)], "status string, lead_partner string, row_seq bigint")
    found = spelling.spellings(rows, ["status", "lead_partner"]).collect()
    assert len(found) == 2 * (len(texts) - 1)
    assert {tuple(r) for r in found} == plain_spellings(rows.collect(), "status") | plain_spellings(rows.collect(), "lead_partner")
    assert spelling.spellings(rows.limit(0), ["status"]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_written_tables_keep_every_line_and_settle(spark, tmp_path, folder):
    data_dir, out = os.path.join(data_root(), folder), str(tmp_path / "out")
    found = {tuple(r) for r in harmonised_dataset(spark, data_dir, out).collect()}
    before, after = load_exports(spark, data_dir), load_exports(spark, out)
    tables = [(before.raw_engagements, after.raw_engagements, spelling.ENGAGEMENT_NAMES), (before.raw_milestones, after.raw_milestones, spelling.MILESTONE_NAMES)]
    expected = set()
    for old, new, columns in tables:
        rows = old.collect()
        texts = {c: {t: h for _, t, h, _ in plain_spellings(rows, c)} for c in columns}
        expected |= set().union(*(plain_spellings(rows, c) for c in columns))
        respelled = [tuple(texts[c].get(r[c]) if c in texts else r[c] for c in old.columns) for r in rows]
        assert Counter(respelled) == Counter(map(tuple, new.collect()))
    assert found == expected
    again = harmonised_dataset(spark, out).collect()
    assert again and all(r.value == r.harmonised for r in again)
    assert dashboard.kpi_scorecard(spark, out).count() == 6
