"""Secret scans: plain credential patterns, and weak parts that count once they stand together."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Reported wherever they stand: kind, pattern, group whose length counts, least length.
STRONG = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)

# Parts of one credential that say little alone: pattern, group that holds the part.
IDENTIFIER = re.compile(r"""\b(user(?:name)?|login|account|client_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?([\w.@+-]{3,})""", re.I | re.A), 2
KEY = re.compile(r"""\b(password|passwd|pwd|pass|secret(?:_?key)?|token|api_?key)["']?\x20*[:=]\x20*["']?([^\s"']{4,})""", re.I | re.A), 2
BARE_KEY = re.compile(r"(?<![\w+/-])[A-Za-z0-9+/_-]{20,}(?![\w+/-])", re.A), 0
ENDPOINT = re.compile(r"""\b(?:(?:host|server|endpoint|region)["']?\x20*[:=]\x20*["']?[\w.:-]{3,}|[a-z][a-z0-9+]{1,15}://[^\s"'<>]+)""", re.I | re.A), 0
KINDS = ("assign", "access", "hex", "identifier", "key", "endpoint")
SPANS = "array<struct<kind:string, start:int, end:int>>"
Span = tuple[str, int, int]


def strong_spans(text: str) -> list[Span]:
    """Leftmost matches of each strong pattern that don't overlap; too short ones are dropped after matching."""
    return [(kind, *m.span()) for kind, pattern, group, least in STRONG for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def _random_looking(part: str) -> bool:
    return any(c.isdigit() for c in part) and part.lower() != part and part.upper() != part


def _near(spans: list[Span], others: list[Span], reach: int) -> np.ndarray:
    """Which spans have one of the others at most `reach` characters before or after them, without overlapping it."""
    starts = np.sort(np.array([s for _, s, _ in others], np.int64))
    ends = np.sort(np.array([e for _, _, e in others], np.int64))
    from_, to = (np.array([x[i] for x in spans], np.int64) for i in (1, 2))
    # All others but those that start too late or end too early, and of these all but the overlapping ones.
    in_reach = np.searchsorted(starts, to + reach, "right") - np.searchsorted(ends, from_ - reach, "left")
    overlapping = np.searchsorted(starts, to, "left") - np.searchsorted(ends, from_, "right")
    return in_reach > overlapping


def linked_spans(text: str, strong: list[Span], reach: int) -> list[Span]:
    """Weak parts whose complement stands beside them, within `reach` characters.

    A key needs an identifier (or an access id), an identifier needs a key, and an
    endpoint needs a key that has its identifier. No part vouches for itself: a
    complement is another stretch of the text.
    """
    spans = lambda kind, part: [(kind, *m.span(part[1])) for m in part[0].finditer(text)]
    identifiers = spans("identifier", IDENTIFIER)
    names = identifiers + [s for s in strong if s[0] == "access"]
    if not names:
        return []
    weak_keys = spans("key", KEY) + [s for s in spans("key", BARE_KEY) if _random_looking(text[s[1] : s[2]])]
    keys = weak_keys + [s for s in strong if s[0] == "assign"]
    linked = lambda found, others: [s for s, ok in zip(found, _near(found, others, reach), strict=True) if ok] if found and others else []
    paired = linked(keys, names)
    return linked(identifiers, keys) + [s for s in paired if s[0] == "key"] + linked(spans("endpoint", ENDPOINT), paired)


def spans_of(text: str | None, reach: int = 200) -> list[Span]:
    """All strong and linked spans of one text, by start, then kind in the order of KINDS, then end."""
    text = text if isinstance(text, str) else ""
    strong = strong_spans(text)
    return sorted({*strong, *linked_spans(text, strong, reach)}, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column | str, reach: int = 200) -> Column:
    """The credentials of each whole text as kind, start and end (code points, end exclusive).

    Kinds assign, access and hex are reported wherever they stand. Kinds
    identifier, key and endpoint are weak: they are reported only where
    complementary parts lie within `reach` characters of each other. Null and
    empty texts give an empty list.
    """

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "start": s, "end": e} for k, s, e in spans_of(t, reach)])

    return scan(text)


def redacted(text: Column | str, mark: str = "[SECRET]", reach: int = 200) -> Column:
    """The text with each run of overlapping credential spans replaced by `mark`; null stays null."""

    def clean(t: str | None) -> str | None:
        if not isinstance(t, str):
            return None
        out, at = [], 0
        for _, start, end in spans_of(t, reach):
            if start >= at:
                out += [t[at:start], mark]
            at = max(at, end)
        return "".join(out) + t[at:]

    @F.pandas_udf("string")
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(clean)

    return scan(text)


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
