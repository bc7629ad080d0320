"""Personal data in texts: e-mail, network and account addresses, cards and phones.

One Aho-Corasick pass over a text stops at signs that such data cannot do
without: an at-sign, a digit after a plus, two digits side by side, ``://``
and words that announce an account.  From each, a parser of its own finds where
the item begins and ends and checks it, so the text between is never parsed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
PLAIN_KINDS = ("email", "ip", "card", "phone")
ANNOUNCED_KINDS = ("login", "iban", "ssn", "account")
KINDS = (*PLAIN_KINDS, *ANNOUNCED_KINDS)
SPANS = "array<struct<kind: string, start: int, end: int>>"

#: Words that announce an identifier, found in small letters, capitals and with a capital first.
CUES = {
    "iban": ("iban",),
    "ssn": ("ssn", "social security"),
    "account": ("account number", "account no", "acct", "kontonummer", "numéro de compte", "número de cuenta"),
}

_DIGITS = "0123456789"
_LOCAL = "".join(map(chr, (*range(48, 58), *range(65, 91), *range(97, 123)))) + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_FOUR_PARTS = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/@:?#]++(?::[^\s/@?#]*+)?@[A-Za-z0-9.-]++")
#: What may stand between a cue and its identifier: ``IBAN: DE…``, ``account number is 123…``.
_BETWEEN = re.compile(r"(?:[ \t]*+(?:numbers?|nos?|is|[.:#=])(?![A-Za-z]))*+[ \t]*+", re.IGNORECASE)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SSN = re.compile(r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}(?![0-9])")
_ACCOUNT = re.compile(r"[0-9](?:[ -]?[0-9]){5,19}(?![ -]?[0-9])")


def _digit_count(text: str) -> int:
    return len(text) - len(text.translate(_NO_DIGITS))


_NO_DIGITS = dict.fromkeys(map(ord, _DIGITS))


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


class _Scan:
    """The items of one text.  ``done`` holds, per kind, how far the text is used up: items of a kind never overlap."""

    def __init__(self, text: str):
        self.text = text
        self.done = dict.fromkeys(KINDS, 0)
        self.found: list[tuple[int, int, int]] = []

    def keep(self, kind: str, start: int, end: int) -> None:
        self.found.append((start, KINDS.index(kind), end))

    def at_sign(self, start: int, end: int) -> None:
        """Grow to the left over a mailbox name and to the right over a domain of two labels or more."""
        before = self.text[self.done["email"]:start]
        mailbox = len(before) - len(before.rstrip(_LOCAL))
        self.done["email"] = end
        if mailbox and (domain := _DOMAIN.match(self.text, end)):
            self.done["email"] = domain.end()
            self.keep("email", start - mailbox, domain.end())

    def dotted_digits(self, start: int, end: int) -> None:
        if start < self.done["ip"]:
            return
        before = self.text[self.done["ip"]:start]
        start -= len(before) - len(before.rstrip(_DIGITS))
        self.done["ip"] = end - 1
        if parts := _FOUR_PARTS.match(self.text, start):
            self.done["ip"] = parts.end()
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in parts[0].split("."))):
                self.keep("ip", start, parts.end())

    def digit_pair(self, start: int, end: int) -> None:
        if start < self.done["card"]:
            return
        run = _CARD.match(self.text, start)
        self.done["card"] = run.end()
        if 12 <= len(run[0]) <= 37:
            digits = run[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                self.keep("card", start, run.end())

    def plus_digit(self, start: int, end: int) -> None:
        if (number := _PHONE.match(self.text, start)) and 9 <= _digit_count(number[0]) <= 15:
            self.keep("phone", start, number.end())

    def scheme(self, start: int, end: int) -> None:
        """An address that carries a login, as in ``ftp://name:word@host``, from its scheme to its host."""
        before = self.text[self.done["login"]:start]
        name = len(before) - len(before.rstrip(_LOCAL))
        self.done["login"] = end
        if name and (login := _LOGIN.match(self.text, start)):
            self.done["login"] = login.end()
            self.keep("login", start - name, login.end())

    def cue(self, kind: str, form: re.Pattern, valid: Callable[[str], bool], start: int, end: int) -> None:
        """The identifier that an announcing word is followed by, if it has the right form."""
        if self.text[max(0, start - 1):start].isalnum() or start < self.done[kind]:
            return
        begin = _BETWEEN.match(self.text, end).end()
        if (number := form.match(self.text, begin)) and valid(number[0]):
            self.done[kind] = number.end()
            self.keep(kind, begin, number.end())


@lru_cache
def _anchors() -> ahocorasick.Automaton:
    """The automaton; each of its words carries its length and the parser that begins there."""
    anchors = ahocorasick.Automaton()

    def add(word: str, parser: Callable[[_Scan, int, int], None]) -> None:
        anchors.add_word(word, (len(word), parser))

    add("@", _Scan.at_sign)
    add("://", _Scan.scheme)
    for a in _DIGITS:
        add(f"+{a}", _Scan.plus_digit)
    for a, b in product(_DIGITS, repeat=2):
        add(f"{a}.{b}", _Scan.dotted_digits)
        for gap in ("", " ", "-"):
            add(a + gap + b, _Scan.digit_pair)
    forms = {"iban": (_IBAN, _passes_mod_97), "ssn": (_SSN, bool), "account": (_ACCOUNT, bool)}
    for kind, words in CUES.items():
        for word in {form for w in words for form in (w, w.upper(), w.capitalize(), w.title())}:
            add(word, lambda scan, start, end, k=kind: scan.cue(k, *forms[k], start, end))
    anchors.make_automaton()
    return anchors


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each item in ``text`` by start, then kind; in characters, the end not included."""
    scan = _Scan(text or "")
    for last, (length, parser) in _anchors().iter(scan.text):
        parser(scan, last + 1 - length, last + 1)
    return [(KINDS[kind], start, end) for start, kind, end in sorted(scan.found)]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Where each row of ``docs`` (doc_id, text) holds personal data: doc_id and ``spans``.

    Kinds: email, ip (four parts of at most 255), card (12 to 19 digits with a
    right check digit), phone (plus sign, 9 to 15 digits), login (address with
    user name), and iban, ssn and account after words that announce them.
    Spans of one kind never overlap, those of different kinds may.

    Rows are searched one by one and whole, in time that grows with their
    length, so ids may be null or repeated and other columns have any name.  A
    null or empty text has no spans; an empty table gives an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), span)) for span in personal_spans(text.as_py())]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(kind))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each item in ``text`` replaced by its kind in brackets, all other columns as they are.

    Of overlapping items the first gives its name to all they cover.  Null
    texts stay null.
    """
    at = docs.columns.index("text")

    def masked(text: str | None) -> str | None:
        parts, done = [], 0
        for kind, start, end in personal_spans(text):
            if start >= done:
                parts += [text[done:start], f"[{kind}]"]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([masked(text.as_py()) for text in batch.column(at)], batch.column(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(run, docs.schema)


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of the plain kinds, a digest of their places, and all places."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    plain = F.filter("spans", lambda s: s["kind"].isin(*PLAIN_KINDS))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PLAIN_KINDS), F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
