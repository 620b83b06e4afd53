"""Secrets in texts: a keyword search first, then anchored patterns, then checksums.

One Aho-Corasick automaton finds the keywords of all kinds in a single pass over a text. A pattern is
only tried where one of its keywords stands, from that place on. Tokens that carry a checksum count
only if it is right, so that mentions of their form are no finds. Long hexadecimal strings have no
keyword and are searched for directly.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def checksum_is_right(token: str) -> bool:
    """Whether a token's last six digits are the CRC-32 of the thirty before, in base 62."""
    value = zlib.crc32(token[-36:-6].encode())
    digits = ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return token[-6:] == digits


@dataclass(frozen=True)
class Kind:
    """A kind of secret: where to look, what must stand there and what makes it count."""

    name: str
    keywords: tuple[str, ...]   # in lower case; the pattern begins with one of them
    pattern: str
    counts: Callable[[re.Match], bool]


KINDS = (
    Kind("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
         r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
         r"([A-Za-z0-9+/_.=-]+)", lambda m: len(m[1]) >= 8),
    Kind("access", ("akia",), r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    Kind("hex", (), r"[0-9a-f]{32,}", lambda m: True),
    Kind("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
         r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])", lambda m: checksum_is_right(m[0])),
    Kind("npm", ("npm_",), r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])",
         lambda m: checksum_is_right(m[0])),
)


@cache
def _scanner():
    """The automaton, with the kind's place as value, and the compiled patterns."""
    from ahocorasick import Automaton

    automaton = Automaton()
    for k, kind in enumerate(KINDS):
        for word in kind.keywords:
            automaton.add_word(word, (k, len(word)))
    automaton.make_automaton()
    return automaton, [re.compile(kind.pattern, re.ASCII) for kind in KINDS]


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all secrets, in code points, by start and then as kinds are listed.

    Matches of one kind don't overlap: the leftmost stands, and one that doesn't count still covers
    its characters. Matches of different kinds may overlap. A null text has none.
    """
    if not text:
        return []
    automaton, patterns = _scanner()
    lowered = text.encode().lower().decode()   # ASCII letters only, so that places stay the same
    found, covered = [], [0] * len(KINDS)
    for last, (k, length) in automaton.iter(lowered):
        start = last - length + 1
        if start >= covered[k] and (match := patterns[k].match(text, start)):
            covered[k] = match.end()
            if KINDS[k].counts(match):
                found.append((start, k, match.end()))
    for k, kind in enumerate(KINDS):
        if not kind.keywords:
            found += [(m.start(), k, m.end()) for m in patterns[k].finditer(text) if kind.counts(m)]
    return [(KINDS[k].name, start, end) for start, k, end in sorted(found)]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row, as :func:`find_secrets` gives them.

    Rows with null, empty or harmless texts have an empty list. Repeated rows are scanned each.
    Other columns are ignored.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t.as_py())]
                     for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)],
                                             ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long>>")
