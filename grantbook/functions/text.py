"""SQL string expressions for names, message templates, media types and search patterns."""

from __future__ import annotations

from string import Formatter

FULL_NAME = "concat(first_name, ' ', last_name)"

# Normalize media types, since clients send inconsistent casing and surrounding spaces.
MEDIA_TYPE = "coalesce(nullif(lower(trim(file_type)), ''), 'unknown')"


def quoted(text: str) -> str:
    """Quote a trusted constant as a SQL string literal. Use ``lit`` for external input."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def format_template(template: str) -> str:
    """Build an expression that fills in ``{column}`` placeholders, treating nulls as empty."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts.append(quoted(literal))
        if column:
            parts.append(f"CAST({column} AS string)")
    return f"concat_ws('', {', '.join(parts)})"


def words(text: str) -> str:
    """Build an expression that tokenizes ``text`` into distinct lowercase Unicode words."""
    word_regex = quoted(r"[\p{L}\p{M}\p{N}]+")
    return f"array_distinct(regexp_extract_all(lower({text}), {word_regex}, 0))"


def longest_literal(pattern: str) -> str:
    """Build an expression for the longest wildcard-free substring of a search pattern.

    Every match of the pattern contains this substring.
    """
    parts = f"transform(split({pattern}, '[%_]'), piece -> struct(length(piece), piece AS piece))"
    return f"array_max({parts}).piece"


def wildcard_regex(pattern: str) -> str:
    """Build an expression converting a search pattern to a regex, or null if it has no wildcards.

    ``%`` matches any sequence of characters and ``_`` a single character; all else is literal. Each
    ``%``-delimited segment becomes an atomic group that matches only its first occurrence. ``LIKE``
    would try every combination of occurrences, causing catastrophic backtracking on long strings.
    """
    metacharacters = quoted(r"[\\^$.|?*+()\[\]{}]")
    replacement = quoted(r"\\$0")
    escaped = f"regexp_replace({pattern}, {metacharacters}, {replacement})"
    segments = f"replace(replace({escaped}, '_', '.'), '%', ')(?>.*?')"
    prefix = quoted(r"(?s)\A(?>.*?")
    return f"IF({pattern} RLIKE '[%_]', concat({prefix}, {segments}, ')'), NULL)"


def matches_pattern(text: str, literal: str, regex: str) -> str:
    """Build a predicate matching ``text`` against a pattern's :func:`longest_literal` and regex.

    The cheap substring check runs first, so the regex is only evaluated on likely matches.
    """
    return f"(contains({text}, {literal}) AND ({regex} IS NULL OR regexp_like({text}, {regex})))"
