"""Personal data against plain regular expressions; all addresses, numbers and logins are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import pytest

from bioflow.llm.personal_data import (PLAIN_KINDS, find_personal_data, mask_personal_data, passes_luhn, personal_spans)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_pattern(text: str) -> list[tuple[str, int, int]]:
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and passes_luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((m.start(), rank, m.end()))
    return [(PLAIN_KINDS[rank], start, end) for start, rank, end in sorted(found)]


@pytest.mark.parametrize("alphabet", ["1234567890.@+- ()ab", "12.", "12.a@", "1 -2", "+1 ()2-.", "ab.@-é1🙂"])
def test_plain_kinds_equal_patterns(alphabet):
    rng = random.Random(alphabet)
    for _ in range(5000):
        text = "".join(rng.choices(alphabet, k=rng.randint(0, 40)))
        assert [s for s in personal_spans(text) if s[0] in PLAIN_KINDS] == by_pattern(text), text


def test_card_check_digit():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


@pytest.mark.parametrize("text, kind, item", [
    ("Pay to IBAN: DE89 3704 0044 0532 0130 00.", "iban", "DE89 3704 0044 0532 0130 00"),
    ("Pay to IBAN: DE89 3704 0044 0532 0130 01.", "iban", None),
    ("SSN 123-45-6789", "ssn", "123-45-6789"),
    ("SSN 000-45-6789", "ssn", None),
    ("my Account number is 1234 5678.", "account", "1234 5678"),
    ("the account number is long", "account", None),
    ("subaccount number 12345678", "account", None),
    ("see sftp://ann:word@host.example/x", "login", "sftp://ann:word@host.example"),
    ("see https://host.example/@ann", "login", None),
])
def test_announced_kinds(text, kind, item):
    assert [text[a:b] for k, a, b in personal_spans(text) if k == kind] == ([item] if item else [])


def test_time_grows_with_length():
    for piece in ("1 ", "@", "1.", "a@b.", "iban ", "://", "+1", "ssn no "):
        began = time.perf_counter()
        personal_spans(piece * (600_000 // len(piece)))
        assert time.perf_counter() - began < 20, piece


def test_rows_keep_their_order_and_columns(spark):
    text = "Ann🙂 ann@mail.example, +1 (555) 010-9999, from 10.0.0.1"
    rows = [("x", 1, text, "y"), ("x", 1, text, "y"), ("x", None, None, "y"), ("x", 2, "", "y"), (None, 3, "plain text", None)]
    docs = spark.createDataFrame(rows, "spans string, doc_id long, text string, kind string")
    found = [(r["doc_id"], [tuple(s) for s in r["spans"]]) for r in find_personal_data(docs).collect()]
    assert sorted(found, key=str) == sorted(((r[1], personal_spans(r[2])) for r in rows), key=str)
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert sorted((tuple(r) for r in masked.collect()), key=str) == sorted(
        ((a, i, "Ann🙂 [email], [phone], from [ip]" if t == text else t, b) for a, i, t, b in rows), key=str)
    assert find_personal_data(docs.limit(0)).collect() == mask_personal_data(docs.limit(0)).collect() == []
