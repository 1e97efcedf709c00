"""Whole texts as words, for tasks that read Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

# A-Z become lower case; every other ASCII character that is no letter or digit
# becomes a space. Bytes of other scripts stay.
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def each_text(texts: pa.Array, at_once: int = 256) -> Iterator[bytes | None]:
    """The texts of a batch one after the other, as UTF-8. Only a few at a time
    are Python objects, so a large batch is not held twice."""
    for start in range(0, len(texts), at_once):
        yield from texts.slice(start, at_once).cast(pa.binary()).to_pylist()


def few_at_a_time(function: Callable[..., pa.Array], rows: int = 256) -> Callable[..., pa.Array]:
    """`function`, which turns columns into one of the same length, applied to a
    few rows at a time. What it holds besides its result stays small."""

    def whole(*columns: pa.Array) -> pa.Array:
        starts = range(0, max(1, len(columns[0])), rows)
        return pa.concat_arrays([function(*(c.slice(start, rows) for c in columns)) for start in starts])

    return whole


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of letters and digits, with A-Z in lower case; every character
    beyond ASCII counts as a letter. A null text has no words."""
    return text.translate(_PLAIN).split() if text else []
