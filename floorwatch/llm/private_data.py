"""Personal data in texts, found from anchors.

An Aho-Corasick automaton finds what such data can't do without: at-signs, schemes, cues such
as ``account``, and digits next to digits, dots or a plus sign.  Around each anchor a small
parser expands to the whole address or number and checks it.  Text without anchors is read
only by the automaton.

The parsers find exactly the leftmost matches, none overlapping another of its kind, of

* email ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``
* ip    four runs of digits joined by dots, each at most 255
* card  digits with at most one space or hyphen between two of them; 16 to 19 that pass the Luhn check
* phone ``\\+[0-9][\\x20().0-9-]+[0-9]`` with 8 to 15 digits

and also

* url     ``scheme://`` and what follows up to a blank or quote, without closing punctuation
* account what a cue and one of ``: = #`` introduce, if it has 6 or more characters and a digit
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans are listed; the first four have a fixed form everywhere.
KINDS = ("email", "ip", "card", "phone", "url", "account")

#: Words that introduce an identifier, found as written here, capitalised and in capitals.
CUES = ("account", "iban", "login", "passport", "passwd", "password", "secret", "ssn", "token", "user", "username", "api_key", "apikey")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = "0123456789"
_domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
_dotted = re.compile(r"[0-9]+(?:\.[0-9]+)*").match
_number = re.compile(r"[0-9](?:[\x20-]?[0-9])+").match
_phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]").match
_url = re.compile(r"://[^\x00-\x20\"'<>`{|}]+").match
_account = re.compile(r"(?:[\x20_-](?:number|no|id))?\.?\x20?[:=#]\x20?[\"']?(?=[A-Za-z._/+-]{0,99}[0-9])([A-Za-z0-9][A-Za-z0-9._/+-]{5,})", re.I | re.A).match


@cache
def _anchors() -> ahocorasick.Automaton:
    """Pattern -> (kind, its length), one automaton per Python worker."""
    found = {"@": "email", "://": "url"}
    found |= {f"+{d}": "phone" for d in _DIGITS}
    found |= {f"{a}.{b}": "ip" for a in _DIGITS for b in _DIGITS}
    found |= {f"{a}{gap}{b}": "card" for a in _DIGITS for b in _DIGITS for gap in ("", " ", "-")}
    found |= {form: "account" for cue in CUES for form in (cue, cue.capitalize(), cue.upper())}
    automaton = ahocorasick.Automaton()
    for pattern, kind in found.items():
        automaton.add_word(pattern, (kind, len(pattern)))
    automaton.make_automaton()
    return automaton


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _only_digits(text: str) -> str:
    return "".join(c for c in text if c in _DIGITS)


def _email(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    start = at
    while start > free and text[start - 1] in _LOCAL:
        start -= 1
    domain = _domain(text, at + 1)
    return (start, domain.end(), True) if start < at and domain else None


def _ips(text: str, start: int, free: int) -> Iterator[tuple[int, int, bool]]:
    """Groups of four numbers of a dotted chain; the chain is used up as a whole."""
    while start > free and text[start - 1] in _DIGITS:
        start -= 1
    end = _dotted(text, start).end()
    parts = text[start:end].split(".")
    for i in range(0, len(parts), 4):
        group = parts[i:i + 4]
        size = len(".".join(group))
        yield start, start + size, len(group) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in group)
        start += size + 1


def _card(text: str, start: int) -> tuple[int, int, bool]:
    end = _number(text, start).end()
    digits = _only_digits(text[start:end])
    return start, end, 16 <= len(digits) <= 19 and _luhn(digits)


def _phones(text: str, start: int) -> tuple[int, int, bool] | None:
    found = _phone(text, start)
    return found and (start, found.end(), 8 <= len(_only_digits(found[0])) <= 15)


def _address(text: str, colon: int, free: int) -> tuple[int, int, bool] | None:
    start = colon
    while start > free and text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "+.-"):
        start -= 1
    while start < colon and not text[start].isalpha():
        start += 1
    found = _url(text, colon)
    end = found and colon + len(found[0].rstrip(".,;:!?*)]"))
    return (start, end, True) if found and start < colon and end > colon + 3 else None


def _identifier(text: str, start: int, end: int) -> tuple[int, int, bool] | None:
    found = (not start or not text[start - 1].isalnum()) and _account(text, end)
    return (*found.span(1), True) if found else None


def private_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of a text's personal data in code points, by kind and then start."""
    free = dict.fromkeys(KINDS, 0)
    spans: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    for last, (kind, size) in _anchors().iter(text):
        start = last + 1 - size
        if start < free[kind]:
            continue  # inside what an earlier anchor of this kind has led to
        if kind == "email":
            found = [_email(text, start, free[kind])]
        elif kind == "ip":
            found = _ips(text, start, free[kind])
        elif kind == "card":
            found = [_card(text, start)]
        elif kind == "phone":
            found = [_phones(text, start)]
        elif kind == "url":
            found = [_address(text, start, free[kind])]
        else:
            found = [_identifier(text, start, last + 1)]
        for span in filter(None, found):
            free[kind] = span[1]
            if span[2]:
                spans[kind].append((kind, span[0], span[1]))
    return [span for kind in KINDS for span in spans[kind]]


def with_private_spans(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Adds the personal data of a text column: an array of (kind, start, end), end exclusive.

    Positions count code points.  A null or empty text has none.  Rows stay as they are, repeated
    ones and those without an id too; a column of the added name is replaced.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in private_spans(t)])

    return docs.withColumn(spans, found(F.coalesce(F.col(text), F.lit(""))))
