"""All addresses, numbers and credentials in this module are synthetic test data."""

import re
from random import Random

import pytest

from freshtable.llm import queries
from freshtable.llm.pii import find_pii, find_spans, mask_pii
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    make_edge_case_documents,
)


def is_card(value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    checksum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def find_spans_by_regex(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_parsers_match_regex_reference():
    rng, seen_kinds = Random(1), set()
    fragments = [
        *"a@.-+ ()é😀٣0",
        "@b.c",
        "1.",
        ".25",
        "256",
        "007",
        "4111",
        "1111 ",
        "+4",
        "55-",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(rng.sample(fragments, 6), k=rng.randrange(25)))
        expected = find_spans_by_regex(text)
        assert find_spans(text) == expected, text
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(PATTERNS)


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("see FTP://ann:pa55@localhost/x", [("login", "ann:pa55")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 OK",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("SSN 123-45-6789.", [("ssn", "123-45-6789")]),
        ("Account no. AB-1234567, thanks", [("account", "AB-1234567")]),
        ("Tel: (555) 010-0199.", [("local_phone", "(555) 010-0199")]),
        ("telephone +1 555 010 0199", [("phone", "+1 555 010 0199")]),
        ("at https://[2001:db8::1]:80/", [("ipv6", "2001:db8::1")]),
        ("IBAN GB82 WEST 1234 5698 7654 33, SSN 666-45-6789, account 12", []),
        (
            "hotel 5550100199, accounts 1234567, https://example.com/@ann, IPv6: none, tel",
            [],
        ),
    ],
)
def test_context_keywords_detect_only_valid_identifiers(text, found):
    assert [(kind, text[start:end]) for kind, start, end in find_spans(text)] == found


@pytest.mark.parametrize("unit", "a|9|9.|a@|+1|account-|tel.|ssh://|iban ".split("|"))
def test_scans_pathological_text_in_linear_time(unit):
    assert find_spans(unit * 50_000 + " ; ann@example.com")[-1].kind == "email"


def test_returns_spans_for_edge_case_rows(spark):
    rows = [*make_edge_case_documents(), (9, "😀" * 1_000_000 + " 192.0.2.1")]
    actual = collect_rows(
        find_pii(make_documents_df(spark, rows)).select("doc_id", "spans")
    )
    assert actual[:-1] == [(doc_id, []) for doc_id, _ in make_edge_case_documents()]
    assert actual[-1] == (9, [{"kind": "ip", "start": 1_000_001, "end": 1_000_010}])
    assert find_pii(make_documents_df(spark, [])).isEmpty()


def test_masking_changes_only_rows_with_pii(spark):
    clean_rows = [(*row, -1) for row in make_edge_case_documents()]
    pii_row = (9, "é 192.0.2.1@example.com, 4111 1111 1111 1111.", -1)
    docs_df = make_documents_df(
        spark, [*clean_rows, pii_row], f"{DOCUMENT_SCHEMA}, n_chars BIGINT"
    )
    masked_df = mask_pii(docs_df, length="n_chars")
    assert masked_df.dtypes == docs_df.dtypes
    expected = [*clean_rows, (9, "é [EMAIL], [CARD].", 18)]
    assert_rows_equal(masked_df.select("doc_id", "text", "n_chars"), expected)
