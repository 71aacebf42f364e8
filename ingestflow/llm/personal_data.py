"""Find personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind string, start long, end long, score double>>"
#: Found wherever their pattern and check agree; the other kinds also need a word that tells what they are.
CERTAIN = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: Lengths of international bank account numbers by country.
IBAN_LENGTHS = {"AT": 20, "BE": 16, "CH": 21, "CZ": 24, "DE": 22, "DK": 18, "ES": 24, "FI": 18, "FR": 27, "GB": 22,
                "GR": 27, "HU": 28, "IE": 22, "IT": 27, "LU": 20, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "SE": 24}


def passes_luhn(digits: str) -> bool:
    """Whether the last digit fits the others, as on payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Whether an account number without spaces has its country's length and the right check digits."""
    return (IBAN_LENGTHS.get(iban[:2]) == len(iban)
            and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every address, found from its @, so that long runs of letters are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, DOMAIN.match(text, at + 1)
        while domain and start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _matches(pattern: str, valid: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text) if valid(m[0]))


def _digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def _is_ip(text: str) -> bool:
    return all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in text.split(".")))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ssn(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


class Kind(NamedTuple):
    """What a kind looks like, its score without context, and words that make it likelier."""

    find: Callable[[str], Iterator[tuple[int, int]]]
    score: float
    words: str


KINDS = {
    "email": Kind(_emails, 0.9, "mail|e-mail|email|contact|write"),
    "ip": Kind(_matches(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip), 0.7, "ip|address|host|server|login"),
    "card": Kind(_matches(r"[0-9](?:[ -]?[0-9])++", _is_card), 0.8, "card|credit|visa|mastercard|karte|carte|tarjeta"),
    "phone": Kind(_matches(r"\+[0-9][ ().0-9-]+[0-9]", lambda x: 8 <= len(_digits(x)) <= 15), 0.8,
                  "phone|tel|call|mobile|fax|telefon|téléphone|teléfono"),
    "iban": Kind(_matches(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,24}| [A-Z0-9]{4}(?: [A-Z0-9]{4}){1,5}"
                          r"(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])", lambda x: passes_mod_97(x.replace(" ", ""))),
                 0.8, "iban|account|bank|konto|compte|cuenta"),
    "ssn": Kind(_matches(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _is_ssn), 0.4, "ssn|social|security"),
    "local_phone": Kind(_matches(r"(?<![0-9+.(-])\(?[0-9]{3,5}\)?[ /.-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9.-])",
                                 lambda x: 9 <= len(_digits(x)) <= 12), 0.3,
                        "phone|tel|call|mobile|fax|telefon|téléphone|teléfono"),
}
CONTEXT = {name: re.compile(rf"\b(?:{kind.words})\b", re.IGNORECASE) for name, kind in KINDS.items()}
#: Numbers near these words are often something else.
DOUBT = re.compile(r"\b(?:version|release|build|isbn|order|invoice|ticket)\b", re.IGNORECASE)


def find_spans(text: str, reach: int = 40, min_score: float = 0.5) -> list[dict]:
    """The personal data of one text, by kind in the order of ``KINDS`` and then by start."""
    found: list[dict] = []
    has_digit = re.search("[0-9]", text)
    taken = bytearray(len(text) if has_digit else 0)
    for name, kind in KINDS.items():
        for start, end in kind.find(text) if has_digit or name == "email" else ():
            if name not in CERTAIN and any(taken[start:end]):
                continue
            around = f"{text[max(0, start - reach):start]} {text[end:end + reach]}"
            score = kind.score + 0.3 * bool(CONTEXT[name].search(around)) - 0.2 * bool(DOUBT.search(around))
            if score >= min_score - 1e-9:
                found.append({"kind": name, "start": start, "end": end, "score": round(min(score, 1.0), 2)})
                taken[start:end] = b"\1" * len(taken[start:end])
    return found


def find_personal_data(docs: DataFrame, text_col: str = "text", reach: int = 40, min_score: float = 0.5) -> DataFrame:
    """``docs`` with ``personal_data``: kind, start, end (code points, end exclusive) and score of each span.

    E-mail addresses, IP addresses, payment cards and international phone numbers count whenever their
    pattern and check agree. Bank accounts need the right check digits. Social security numbers and
    local phone numbers look like many other numbers, so they need a telling word within ``reach``
    characters; and they never overlap another span. Words such as "version" lower a score. Spans
    below ``min_score`` are left out; at 0.5 no certain kind is.

    A NULL or empty text has no spans. Texts are searched whole, in time proportional to their length.
    Repeated rows give repeated results, and an existing column ``personal_data`` is replaced.
    """
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: find_spans(text or "", reach, min_score))

    return docs.withColumn("personal_data", spans(F.coalesce(F.col(text_col), F.lit(""))))
