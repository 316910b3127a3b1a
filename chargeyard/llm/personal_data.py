"""Personal data found from anchors: an automaton finds cues, and local parsers expand each to its exact bounds.

The automaton looks for at-signs, digits, URL schemes and words that announce an account. Text without a cue is
passed over in one scan, and each parser sees only the characters around its cue, so long texts cost linear time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")
ACCOUNT_CUES = ("IBAN", "Iban", "iban", "account", "Account", "acct", "Acct", "SSN", "ssn", "passport", "Passport")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC = re.compile(r"\+?[0-9][0-9 .()+-]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ADDRESS = re.compile(r"://[^\s<>\"']+")
_ACCOUNT = re.compile(r"(?ai)(?: (?:number|no\.?|nr\.?))?[ :#=]{1,3}(?:([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){10,30})|([0-9](?:[ -]?[0-9]){6,17})(?![A-Z0-9]))")
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for cue in ("@", "://", *"0123456789", *ACCOUNT_CUES):
        found.add_word(cue, "number" if cue.isdigit() else cue)
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = sum(d // 5 + d * 2 % 10 for d in map(int, digits[-2::-2]))
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _iban(text: str) -> bool:
    moved = text[4:] + text[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _iban_end(text: str, start: int, last: int) -> int | None:
    """Where the IBAN from ``start`` ends, at ``last`` or before: at its country's length, or else at the first word end that fits."""
    ends, whole = [], ""
    for end in range(start + 1, last + 1):
        if text[end - 1] != " ":
            whole += text[end - 1]
            after = text[end: end + 1]
            if len(whole) >= 14 and not (after.isascii() and after.isalnum()):
                ends.append((len(whole) != _IBAN_LENGTHS.get(whole[:2].upper()), end, whole))
    return next((end for _, end, whole in sorted(ends) if _iban(whole)), None)


def _numbers(text: str, start: int, end: int) -> Iterator[tuple[int, int, int]]:
    for found in _IP.finditer(text, start, end):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in found[0].split(".")):
            yield found.start(), 1, found.end()
    for found in _CARD.finditer(text, start, end):
        digits = found[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            yield found.start(), 2, found.end()
    for found in _PHONE.finditer(text, start, end):
        if 9 <= sum(map(str.isdigit, found[0])) <= 15:
            yield found.start(), 3, found.end()


def find_personal_data(text: str) -> list[tuple[int, int, int]]:
    """Spans as (start, place in ``KINDS``, end), in that order; positions are code points and ends are exclusive.

    Within a kind, spans are the leftmost ones and never overlap. Spans of different kinds may.
    """
    spans, mail_end, number_end, url_end = [], 0, 0, 0
    for at, cue in _automaton().iter(text):
        if cue == "number":
            if at >= number_end:
                start = at - (at > number_end and text[at - 1] == "+")
                number_end = _NUMERIC.match(text, start).end()
                spans += _numbers(text, start, number_end)
        elif cue == "@":
            domain = _DOMAIN.match(text, at + 1)
            if domain:
                start = at
                while start > mail_end and text[start - 1] in _LOCAL:
                    start -= 1
                if start < at:
                    mail_end = domain.end()
                    spans.append((start, 0, mail_end))
        elif cue == "://":
            start = at - 2
            while start > url_end and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            address = _ADDRESS.match(text, at - 2)
            if address and start < at - 2 and "." in address[0]:
                url_end = address.end()
                spans.append((start, 4, url_end))
        else:
            number = _ACCOUNT.match(text, at + 1)
            if number:
                start = number.start(number.lastindex)
                end = number.end(2) if number[2] else _iban_end(text, start, number.end(1))
                if end:
                    spans.append((start, 5, end))
    return sorted(set(spans))


def personal_data(documents: DataFrame) -> DataFrame:
    """Each document's ``doc_id`` and its ``spans`` as structs of kind, start and end; NULL and empty texts have none."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_personal_data(text or "")]
                for text in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(found, "doc_id long, spans array<struct<kind string, start long, end long>>")


def written_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
