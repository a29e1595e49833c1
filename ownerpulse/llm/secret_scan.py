"""Find credentials in texts.

Patterns catch the usual forms: assignments to names like ``password``, access
key ids and long hexadecimal strings.  Random strings without such a form are
exposed by a tokenizer: a vocabulary learned from text needs few tokens for
words and many for random characters.  Strings with few characters per token
are reported, except digests and identifiers that are public by nature.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownerpulse.llm.batches import map_texts
from ownerpulse.llm.bpe import SPLIT, parse_ranks

KINDS = ("assign", "access", "hex", "random")
REDACTED = "[redacted]"

_ASSIGN = re.compile(rb"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGN_NAMES = (b"passw", b"secret", b"token", b"api")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(rb"[0-9a-f]{32,}")
_RANDOM = re.compile(rb"[A-Za-z0-9+/_=-]{20,}")
#: Public by nature: digests in hexadecimal, UUIDs and plain numbers.
_KNOWN = re.compile(
    rb"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128})"
    rb"|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    rb"|[0-9+/_=-]+"
)

_RUN = 16  # no span but an assignment is shorter
_IN_RUN = np.zeros(256, bool)
_IN_RUN[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")] = True


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=parse_ranks(ranks), special_tokens={})


def long_runs(text: bytes) -> list[tuple[int, int]]:
    """Where at least 16 characters of keys and digests stand together."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = _IN_RUN[np.frombuffer(text, np.uint8)]
    turns = np.flatnonzero(np.diff(inside))
    starts, ends = turns[::2], turns[1::2]
    long = ends - starts >= _RUN
    return list(zip(starts[long].tolist(), ends[long].tolist()))


def find_spans(text: bytes, vocabulary: tiktoken.Encoding, most_chars_per_token: float) -> list[tuple[str, int, int]]:
    """(kind, start, end) in bytes, by start and then kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _ASSIGN_NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    for start, end in long_runs(text):
        base = [("access", *m.span()) for m in _ACCESS.finditer(text, start, end)]
        base += [("hex", *m.span()) for m in _HEX.finditer(text, start, end)]
        found += base
        for m in _RANDOM.finditer(text, start, end):
            if any(s < m.end() and m.start() < e for _, s, e in base) or _KNOWN.fullmatch(m[0]):
                continue
            if len(m[0]) < most_chars_per_token * len(vocabulary.encode_ordinary(m[0].decode())):
                found.append(("random", *m.span()))
    starts, ends = [-1, *(s for kind, s, _ in found if kind == "assign")], [-1, *(e for kind, _, e in found if kind == "assign")]
    found = [x for x in found if x[0] != "random" or x[1] >= ends[bisect_right(starts, x[1]) - 1]]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def in_code_points(text: bytes, spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The same spans counted in code points."""
    if not spans or text.isascii():
        return spans
    before = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [(kind, int(before[s]), int(before[e])) for kind, s, e in spans]


def redact(text: bytes, spans: list[tuple[str, int, int]]) -> bytes:
    """The text with every span, and spans that overlap as one, replaced by a mark."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], REDACTED.encode()]
        at = max(at, end)
    return b"".join(out) + text[at:]


def scan(df: DataFrame, ranks: bytes, text_col: str = "text", most_chars_per_token: float = 1.9) -> DataFrame:
    """Replace ``text_col`` by ``secrets`` (kind, start, end in code points) and ``clean_text``.

    ``clean_text`` is the redacted text, or null when nothing was found.  A null
    or empty text has no secrets.  Repeated rows stay.  In a redacted text, bytes that
    aren't valid UTF-8 are replaced by the replacement character.
    """

    def scanner():
        vocabulary = _vocabulary(ranks)

        def of_text(text: bytes | None) -> tuple:
            spans = find_spans(text, vocabulary, most_chars_per_token) if text else []
            found = [{"kind": k, "start": s, "end": e} for k, s, e in in_code_points(text or b"", spans)]
            return found, redact(text, spans).decode("utf-8", "replace") if spans else None

        return of_text

    return map_texts(df, text_col, scanner, "secrets array<struct<kind:string,start:bigint,end:bigint>>, clean_text string")


def spans_text(spans):
    """Spans of a ``secrets`` column as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
