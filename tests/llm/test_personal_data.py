"""Tests for anchor-based PII detection against reference regexes. All names, numbers and keys are synthetic."""

import hashlib
import random
import re

from grantbook.llm import queries
from grantbook.llm.personal_data import find_personal_data, redact
from tests.llm.corpus import by_id, make_documents_df, with_edge_case_rows
from tests.support.tables import to_multiset, tuples


def extract_digits(text):
    return [int(c) for c in text if c.isdigit()]


def is_card(text):
    reversed_digits = extract_digits(text)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}
NUMBERS = ["1", "0255", "256", "1.2", "4111 1111", "11111111", "+49"]
FRAGMENTS = [*"@@..+ -()éA\n", "b.c", "😀", *NUMBERS]


def expected_spans(text):
    spans = [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_common_pii_types_match_reference_regexes(spark):
    rng = random.Random(1)
    rows = with_edge_case_rows(
        ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(3000)]
    )
    actual = [
        (i, [tuple(span) for span in spans if span.kind in PATTERNS])
        for i, spans in tuples(find_personal_data(make_documents_df(spark, rows)))
    ]
    assert to_multiset(actual) == to_multiset(
        (i, expected_spans(text)) for i, text in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == set(PATTERNS)


def test_redacts_only_valid_keyword_and_url_scheme_matches(spark):
    cases = {
        "IBAN: DE89 3704 0044 0532 0130 00 please": "IBAN: [IBAN] please",
        "SSN 078-05-1120.": "SSN [SSN].",
        "Account no. 12-345678, é": "Account no. [ACCOUNT], é",
        'my_token = "0a1b2c3d4e5f"': 'my_token = "[SECRET]"',
        "see https://ann:pw@example.com/a.": "see [URL].",
        "at 221 Old Baker Street, now": "at [STREET], now",
    }
    non_pii_texts = [
        "IBAN DE89 3704 0044 0532 0130 01, SSN 000-05-1120, account 12, password: forgotten",
        "https://example.com/licence, a token 0a1b2c3d4e5f, the main road, 3 broad streets",
    ]
    cases |= dict(zip(non_pii_texts, non_pii_texts)) | {None: ""}
    redacted = by_id(redact(make_documents_df(spark, enumerate(cases))), "text")
    assert [redacted[i][0] for i in range(len(cases))] == list(cases.values())


def test_scans_long_adversarial_texts_in_linear_time(spark):
    texts = [
        "a" * 300_000 + "@",
        "@a" * 100_000,
        "1" * 300_000 + ".1.1.1",
        "token=" * 50_000,
    ]
    spans_by_id = by_id(
        find_personal_data(make_documents_df(spark, enumerate(texts))), "spans"
    )
    assert [len(spans_by_id[i][0]) for i in range(4)] == [0, 0, 0, 1]
    assert tuples(find_personal_data(make_documents_df(spark, []))) == []


def test_personal_data_query_returns_spans_and_digest(spark, tmp_path):
    rows = [(1, "😀 1.2.3.4@a.bc acct 123456")]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    common_pii_spans = "email:2:14,ip:2:9"
    assert tuples(queries.personal_data_spans(spark, str(tmp_path))) == [
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(common_pii_spans.encode()).hexdigest(),
            f"{common_pii_spans},account:20:26",
        )
    ]
