"""Secrets in texts: a keyword automaton, anchored patterns at its hits, then checksums.

One Aho-Corasick pass finds the keywords of all kinds at once. Only where a
keyword stands is that kind's pattern tried, anchored to the hit. Hexadecimal
keys have no keyword: a text mapped to character classes is searched for a run
that is long enough. Tokens that embed a checksum count only if it is right.
"""

from __future__ import annotations

import hashlib
import re
import zlib

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.words import blocks

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Tokens of code hosts and package registries: a prefix, 30 random characters and 6 of checksum.
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
KINDS = ("assign", "access", "hex", "checked")
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
LEAST_HEX = 24
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_HEX_CLASS = bytes(104 if chr(b) in "0123456789abcdef" else 32 for b in range(256))


def checksum(payload: str) -> str:
    """CRC-32 in base 62, six digits."""
    n, out = zlib.crc32(payload.encode()), ""
    for _ in range(6):
        n, digit = divmod(n, 62)
        out = _DIGITS[digit] + out
    return out


_ACCEPTED = {
    "assign": (ASSIGN, lambda m: len(m[2]) >= 6),
    "access": (ACCESS, lambda m: len(m[0]) >= 20),
    "checked": (CHECKED, lambda m: checksum(m[1]) == m[2]),
}


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """The start, end and kind of each secret, by start, then kind as listed in KINDS.

    Matches of a kind are leftmost and do not overlap; one that fails its test
    is dropped but still takes its place. Offsets are code points.
    """
    low = text.lower()
    if len(low) != len(text):  # a few capitals become two characters
        low = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
    hits: dict[str, list[int]] = {}
    for last, (kind, size) in automaton.iter(low):
        hits.setdefault(kind, []).append(last - size + 1)
    found = []
    for kind, starts in hits.items():
        pattern, accepted = _ACCEPTED[kind]
        free = 0
        for start in sorted(starts):
            if start >= free and (m := pattern.match(text, start)):
                free = m.end()
                if accepted(m):
                    found.append((start, KINDS.index(kind), free))
    classes = text.encode("latin-1", "replace").translate(_HEX_CLASS)
    start = classes.find(b"h" * LEAST_HEX)
    while start >= 0:
        end = HEX.match(text, start).end()
        found.append((start, KINDS.index("hex"), end))
        start = classes.find(b"h" * LEAST_HEX, end)
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Find the secrets of each text.

    Returns doc_id and: n_assign, n_access, n_hex and n_checked count by kind; `spans` lists all as
    kind:start:end, and base_sha256 digests those without a checksum the same
    way. Null text is empty. One row for each input row.
    """
    def scan(batches):
        automaton = keyword_automaton()
        for batch in blocks(batches):
            found = [find_secrets(x or "", automaton) for x in batch["text"].to_pylist()]
            listed = [[f"{kind}:{start}:{end}" for start, end, kind in x] for x in found]
            base = [",".join(s for s in x if not s.startswith("checked")) for x in listed]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"],
                *(pa.array([sum(s[2] == kind for s in x) for x in found], pa.int64()) for kind in KINDS),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in base]),
                pa.array([",".join(x) for x in listed], pa.string())],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, n_checked long, base_sha256 string, spans string")
