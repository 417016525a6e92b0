"""Detect and redact personal data (PII) by parsing around anchor matches.

A single Aho-Corasick pass over each text finds anchors: at-signs, digits, URL schemes and keywords.
A small parser expands each anchor to the entity's boundaries and validates the match. Parsers never
rescan consumed input, so the running time is linear even on adversarial text. No shuffle is
required.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Callable, Container
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from grantbook.llm.frames import select_texts
from grantbook.llm.tasks import Columns, map_chunks

_DIGITS = frozenset(string.digits)
_LETTERS = frozenset(string.ascii_lowercase)
_ALPHANUMERIC = _DIGITS | _LETTERS
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_MAILBOX_CHARS = _ALPHANUMERIC | set("._%+-")
_PHONE_CHARS = _DIGITS | set(" ().-")
_URL_CHARS = _ALPHANUMERIC | set("-._~:/?#@!$&*+,;=%")
_SECRET_CHARS = _ALPHANUMERIC | set("-_+/=")
_CUE_SEPARATORS = frozenset(" \t:=#.\"'")

# Substrings that mark a URL as user-specific.
_PERSONAL_URL_PARTS = (
    "/~",
    "/user/",
    "/users/",
    "/profile/",
    "user=",
    "email=",
    "token=",
)
_STREET_TYPES = (" street", " avenue", " road", " boulevard", " lane")


class Span(NamedTuple):
    """A PII entity, from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row, including duplicates and rows with a null id.

    ``spans`` lists ``(kind, start, end)`` sorted by start, then in ``DETECTORS`` order; it is empty
    for an empty text. Spans of the same kind never overlap, but spans of different kinds may.
    """

    def scan_chunk(chunk: pa.RecordBatch) -> Columns:
        return [chunk["doc_id"], _find_spans(chunk["text"])]

    schema = "doc_id long, spans array<struct<kind string, start long, end long>>"
    return map_chunks(select_texts(docs), scan_chunk, schema)


def redact(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` with each PII span replaced by a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and labelled with the first span's kind.
    """

    def redact_text(text: str, spans: list[Span]) -> str:
        parts, cursor = [], 0
        for kind, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def redact_chunk(chunk: pa.RecordBatch) -> Columns:
        texts = chunk["text"]
        return [
            chunk["doc_id"],
            list(map(redact_text, texts.to_pylist(), _find_spans(texts))),
        ]

    return map_chunks(select_texts(docs), redact_chunk, "doc_id long, text string")


def _find_spans(texts: pa.Array) -> list[list[Span]]:
    # Lowercase ASCII only, to preserve character offsets.
    return [_scan(text) for text in pc.ascii_lower(texts).to_pylist()]


def _scan(text: str) -> list[Span]:
    spans = []
    consumed = dict.fromkeys(DETECTORS, 0)
    for last_idx, (length, kinds) in _build_automaton().iter(text):
        anchor_start = last_idx + 1 - length
        for kind in kinds:
            if anchor_start >= consumed[kind]:
                parse = DETECTORS[kind].parse
                start, consumed[kind], is_valid = parse(
                    _Anchor(text, anchor_start, last_idx + 1, consumed[kind])
                )
                if is_valid:
                    spans.append(Span(kind, start, consumed[kind]))
    kind_order = list(DETECTORS)
    return sorted(spans, key=lambda span: (span.start, kind_order.index(span.kind)))


@cache
def _build_automaton() -> ahocorasick.Automaton:
    kinds_by_anchor = defaultdict(list)
    for kind, detector in DETECTORS.items():
        for anchor in detector.anchors:
            kinds_by_anchor[anchor].append(kind)
    automaton = ahocorasick.Automaton()
    for anchor, kinds in kinds_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), kinds))
    automaton.make_automaton()
    return automaton


# ``(start, end, is_valid)`` for the text a parser consumed. Scanning for the same kind resumes at
# ``end``, whether or not the match is valid.
_ParseResult = tuple[int, int, bool]


class _Anchor(NamedTuple):
    """An anchor match at ``text[start:end]``. Its entity cannot start before ``floor``."""

    text: str
    start: int
    end: int
    floor: int

    def ahead(
        self, position: int, allowed: Container[str], max_chars: int | None = None
    ) -> int:
        """Scan up to ``max_chars`` ``allowed`` characters from ``position`` and return the end."""
        stop = (
            len(self.text)
            if max_chars is None
            else min(len(self.text), position + max_chars)
        )
        while position < stop and self.text[position] in allowed:
            position += 1
        return position

    def back(self, position: int, allowed: Container[str]) -> int:
        """Scan backwards over ``allowed`` characters from ``position`` and return the start."""
        while position > self.floor and self.text[position - 1] in allowed:
            position -= 1
        return position

    def groups(
        self,
        position: int,
        allowed: Container[str],
        separators: str,
        max_groups: int | None = None,
    ) -> tuple[list[str], int]:
        """Return up to ``max_groups`` groups of ``allowed`` characters and their end offset.

        Consecutive groups are delimited by exactly one separator.
        """
        tokens, end = [], position
        while (
            len(tokens) != max_groups
            and (stop := self.ahead(position, allowed)) > position
        ):
            tokens.append(self.text[position:stop])
            end = stop
            position = self.ahead(stop, separators, 1)
        return tokens, end

    def value_start(self) -> int | None:
        """Return the offset of a keyword's value, or None if the keyword is not a whole word."""
        start = self.ahead(self.end, _CUE_SEPARATORS, 6)
        is_whole_word = (
            start > self.end
            and self.text[self.start - 1 : self.start] not in _ALPHANUMERIC
        )
        return start if is_whole_word else None

    def nothing(self) -> _ParseResult:
        return self.floor, self.floor, False


def _parse_email(at: _Anchor) -> _ParseResult:
    start = at.back(at.start, _MAILBOX_CHARS)
    labels, end = at.groups(at.end, _DOMAIN_LABEL_CHARS, ".")
    return (start, end, True) if start < at.start and len(labels) >= 2 else at.nothing()


def _parse_ip(at: _Anchor) -> _ParseResult:
    start = at.back(at.start, _DIGITS)
    octets, end = at.groups(start, _DIGITS, ".", 4)
    if len(octets) < 4:
        return at.nothing()
    return start, end, all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets)


def _parse_card(at: _Anchor) -> _ParseResult:
    groups, end = at.groups(at.start, _DIGITS, " -")
    digits = "".join(groups)
    return at.start, end, 14 <= len(digits) <= 19 and _passes_luhn(digits)


def _parse_phone(at: _Anchor) -> _ParseResult:
    number = at.text[at.start : at.ahead(at.end, _PHONE_CHARS)].rstrip(" ().-")
    return (
        at.start,
        at.start + len(number),
        10 <= sum(c in _DIGITS for c in number) <= 15,
    )


def _parse_url(at: _Anchor) -> _ParseResult:
    """Parse a URL, treating it as PII if it contains credentials or identifies a user."""
    after_scheme = at.text[at.end : at.ahead(at.end, _URL_CHARS)].rstrip(".,;:!?")
    is_personal = "@" in after_scheme.partition("/")[0] or any(
        p in after_scheme for p in _PERSONAL_URL_PARTS
    )
    return at.start, at.end + len(after_scheme), is_personal


def _parse_street(at: _Anchor) -> _ParseResult:
    """Parse an address: a house number, a street name of up to three words and a street type."""
    if at.text[at.end : at.end + 1].isalnum():
        return at.nothing()
    space_idx = at.start
    for _ in range(3):
        word_start = at.back(space_idx, _LETTERS)
        if word_start == space_idx or at.text[word_start - 1 : word_start] != " ":
            break
        space_idx = word_start - 1
        if 1 <= space_idx - (start := at.back(space_idx, _DIGITS)) <= 5:
            return start, at.end, True
    return at.nothing()


def _parse_iban(at: _Anchor) -> _ParseResult:
    """Parse an optionally space-separated IBAN, ending at the group where its checksum passes."""
    if (start := at.value_start()) is None:
        return at.nothing()
    groups, _ = at.groups(start, _ALPHANUMERIC, " ", 9)
    for n_groups in range(1, len(groups) + 1):
        iban = "".join(groups[:n_groups])
        if 15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit():
            if int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1:
                return start, start + len(iban) + n_groups - 1, True
    return at.nothing()


def _parse_ssn(at: _Anchor) -> _ParseResult:
    if (start := at.value_start()) is None:
        return at.nothing()
    parts, end = at.groups(start, _DIGITS, " -", 3)
    has_ssn_format = [len(part) for part in parts] == [3, 2, 4]
    return (
        start,
        end,
        has_ssn_format
        and all(map(int, parts))
        and parts[0] != "666"
        and parts[0] < "9",
    )


def _parse_account(at: _Anchor) -> _ParseResult:
    if (start := at.value_start()) is None:
        return at.nothing()
    groups, end = at.groups(start, _DIGITS, "-")
    return (start, end, 6 <= sum(map(len, groups)) <= 20) if groups else at.nothing()


def _parse_secret(at: _Anchor) -> _ParseResult:
    """Parse a secret assigned to a keyword: at least eight characters, not all of them letters."""
    start = at.value_start()
    if start is None or not {":", "="} & set(at.text[at.end : start]):
        return at.nothing()
    end = at.ahead(start, _SECRET_CHARS)
    return start, end, end - start >= 8 and not at.text[start:end].isalpha()


def _passes_luhn(digits: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


class _Detector(NamedTuple):
    anchors: tuple[str, ...]
    parse: Callable[[_Anchor], _ParseResult]


DETECTORS = {
    "email": _Detector(("@",), _parse_email),
    "ip": _Detector(tuple(f"{digit}." for digit in string.digits), _parse_ip),
    "card": _Detector(tuple(string.digits), _parse_card),
    "phone": _Detector(tuple(f"+{digit}" for digit in string.digits), _parse_phone),
    "url": _Detector(("http://", "https://", "ftp://", "ssh://"), _parse_url),
    "street": _Detector(_STREET_TYPES, _parse_street),
    "iban": _Detector(("iban",), _parse_iban),
    "ssn": _Detector(("ssn", "social security number"), _parse_ssn),
    "account": _Detector(
        ("account", "account no", "account number", "acct"), _parse_account
    ),
    "secret": _Detector(
        ("password", "passwd", "secret", "token", "api_key", "apikey"), _parse_secret
    ),
}
