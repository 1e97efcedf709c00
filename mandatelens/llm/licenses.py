"""Licence statements in texts: identifier tags and notice phrases.

One Aho-Corasick pass over the words of a text finds every notice phrase and
every tag that announces a licence expression. The expression behind a tag,
such as

    SPDX-License-Identifier: (MIT OR GPL-3.0-only WITH GCC-exception-3.1) AND BSD-3-Clause

is read by a shunting-yard parser and evaluated on the way: parts joined by
`and` bind together, `or` leaves the choice of the freest part, and `with`
lifts duties.
"""

from __future__ import annotations

import re
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import each_text, plain_words

# Label, restriction, licence identifiers without version endings, and the words
# of notices. Restriction runs from 0 (free for any use) to 1 (no use in products).
LICENSES = [
    ("public-domain", 0.0, ["CC0-1.0", "Unlicense"], ["released into the public domain", "cc0 1 0 universal"]),
    ("mit", 0.1, ["MIT", "MIT-0"], ["under the mit license", "permission is hereby granted free of charge to any person"]),
    ("isc", 0.1, ["ISC"], ["permission to use copy modify and or distribute this software"]),
    ("bsd", 0.1, ["BSD-2-Clause", "BSD-3-Clause", "0BSD"], ["redistribution and use in source and binary forms"]),
    ("apache-2", 0.1, ["Apache-2.0"], ["apache license version 2"]),
    ("cc-by", 0.1, ["CC-BY-3.0", "CC-BY-4.0"], ["creative commons attribution 4 0", "cc by 4 0"]),
    ("mpl-2", 0.4, ["MPL-2.0"], ["mozilla public license"]),
    ("lgpl", 0.5, ["LGPL-2.1", "LGPL-3.0"], ["gnu lesser general public license"]),
    ("cc-by-sa", 0.6, ["CC-BY-SA-3.0", "CC-BY-SA-4.0"], ["cc by sa", "creative commons attribution sharealike"]),
    ("gpl", 0.7, ["GPL-2.0", "GPL-3.0"], ["gnu general public license"]),
    ("agpl", 0.8, ["AGPL-3.0"], ["gnu affero general public license"]),
    ("cc-by-nd", 0.9, ["CC-BY-ND-4.0"], ["cc by nd", "creative commons attribution noderivatives"]),
    ("cc-by-nc", 1.0, ["CC-BY-NC-3.0", "CC-BY-NC-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0"], ["cc by nc", "creative commons attribution noncommercial"]),
    ("all-rights-reserved", 1.0, [], ["all rights reserved"]),
]
TAGS = ["spdx license identifier", "license expression"]

WITH_EXCEPTION = 0.5  # the most that a licence with an exception restricts
BINDS = {"or": 1, "and": 2, "with": 3}  # a higher number binds closer

_LABEL = {name.lower(): (label, restriction) for label, restriction, names, _ in LICENSES for name in names}
_NOTICE = {phrase: (label, restriction) for label, restriction, _, phrases in LICENSES for phrase in phrases}
_TOKEN = re.compile(r"[()]|[\w.+-]+", re.ASCII)
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

SCAN = (
    "struct<n_words:long, notices:array<struct<word:long,phrase:string,label:string>>,"
    " expressions:array<struct<word:long,expression:string,labels:array<string>,restriction:double>>,"
    " labels:array<string>, restriction:double>"
)


class Terms(NamedTuple):
    """What a licence expression, or a part of it, comes to."""

    labels: frozenset[str]
    restriction: float


def license_terms(identifier: str) -> Terms | None:
    """The terms of one licence identifier, with or without an ending such as
    `-or-later` or `+`; None if it isn't known."""
    found = _LABEL.get(re.sub(r"(-only|-or-later|\+)$", "", identifier.lower().rstrip(".")))
    return Terms(frozenset([found[0]]), found[1]) if found else None


def _apply(operator: str, values: list[Terms]) -> None:
    right, left = values.pop(), values.pop()
    if operator == "with":
        values.append(Terms(left.labels, min(left.restriction, WITH_EXCEPTION)))
    else:
        choose = max if operator == "and" else min
        values.append(Terms(left.labels | right.labels, choose(left.restriction, right.restriction)))


def evaluate(text: str) -> tuple[str, Terms] | None:
    """The licence expression that `text` begins with, and its terms.

    The expression ends where the text stops to be one, so prose may follow it.
    Operators may be written in upper or lower case, and brackets left open
    close at the end. None if the text doesn't begin with a known licence.
    """
    values: list[Terms] = []
    waiting: list[str] = []  # operators and open brackets
    operand_next, end = True, 0
    for match in _TOKEN.finditer(text):
        token = match[0].lower()
        if operand_next:
            if token == "(" and waiting[-1:] != ["with"]:
                waiting.append(token)
                continue
            exception = waiting[-1:] == ["with"] and "exception" in token
            value = Terms(frozenset(), 0.0) if exception else license_terms(token)
            if value is None or (waiting[-1:] == ["with"]) != exception:
                break
            values.append(value)
            operand_next = False
        elif token == ")" and "(" in waiting:
            while (operator := waiting.pop()) != "(":
                _apply(operator, values)
        elif token in BINDS:
            while waiting and BINDS.get(waiting[-1], 0) >= BINDS[token]:
                _apply(waiting.pop(), values)
            waiting.append(token)
            operand_next = True
            continue
        else:
            break
        end = match.end()
    while operand_next and waiting and waiting.pop() == "(":  # an operator without a right side goes
        pass
    for operator in reversed(waiting):
        if operator != "(":
            _apply(operator, values)
    return (text[:end].strip(" \t:=\"'"), values[0]) if values else None


@cache
def _automaton() -> ahocorasick.Automaton:
    """Phrases with a space on either side, so that only whole words match."""
    automaton = ahocorasick.Automaton()
    for phrase in [*_NOTICE, *TAGS]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan_text(text: bytes | None) -> dict:
    """Every licence statement of one whole text; see `scan`."""
    words = plain_words(text)
    notices, tags, place, seen = [], [], 0, 0
    joined = f" {b' '.join(words).decode()} "
    for end, phrase in _automaton().iter(joined):
        place, seen = place + joined.count(" ", seen, end), end
        word = place - 1 - phrase.count(" ")
        if phrase in _NOTICE:
            notices.append({"word": word, "phrase": phrase, "label": _NOTICE[phrase][0]})
        else:
            tags.append((word, place - 1))
    expressions = []
    if tags:
        ends, last = [], tags[-1][1]
        for k, match in enumerate(_WORD.finditer(text)):
            ends.append(match.end())
            if k == last:
                break
        for word, last_word in tags:
            line = text[ends[last_word] :].split(b"\n", 1)[0].decode()
            if found := evaluate(line):
                expressions.append({"word": word, "expression": found[0], "labels": sorted(found[1].labels), "restriction": found[1].restriction})
    restrictions = [_NOTICE[n["phrase"]][1] for n in notices] + [e["restriction"] for e in expressions]
    labels = {n["label"] for n in notices}.union(*(e["labels"] for e in expressions))
    return {"n_words": len(words), "notices": notices, "expressions": expressions, "labels": sorted(labels), "restriction": max(restrictions, default=0.0)}


def scan(docs: DataFrame, text: str = "text", into: str = "licenses") -> DataFrame:
    """`docs` with a column `into` that holds, for each whole text:

    * `n_words`: its number of words,
    * `notices`: every place where a notice's words stand one after the other,
      by the number of the first word, from 0,
    * `expressions`: every tagged licence expression with its labels,
    * `labels`: the distinct labels of both, sorted,
    * `restriction`: of the strictest statement, from 0 (none, or any use is
      free) to 1 (no use in products).

    Null and empty texts hold no statements. Repeated rows are scanned alike.
    A column named `into` is replaced, all others stay.
    """

    @F.arrow_udf(SCAN)
    def scanned(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(t) for t in each_text(texts)], _SCAN_TYPE)

    return docs.withColumn(into, scanned(text))


_SCAN_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(pa.struct({"word": pa.int64(), "phrase": pa.string(), "label": pa.string()})),
        "expressions": pa.list_(pa.struct({"word": pa.int64(), "expression": pa.string(), "labels": pa.list_(pa.string()), "restriction": pa.float64()})),
        "labels": pa.list_(pa.string()),
        "restriction": pa.float64(),
    }
)
