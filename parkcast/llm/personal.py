"""Finding personal data in texts.

Regular expressions propose spans.  Validators confirm them: the Luhn checksum
of card numbers, the remainder 1 modulo 97 of bank accounts, the parts of an
address.  Words nearby that belong to a kind raise a span's score, words that
speak of examples or versions lower it.  Kinds without a checksum count only if
their score is high enough.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkcast.llm.batches import map_texts
from parkcast.llm.spans import FOUND

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_DIGIT = re.compile(r"[^0-9]")
_ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: Characters before and after a span in which context words are looked for.
NEARBY = 48
#: Words that make any kind less likely.
DOUBT = re.compile(r"\b(?:example|sample|dummy|placeholder|version)\b", re.I)


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of those before it."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number with country code and check digits has remainder 1."""
    rest = 0
    for char in account[4:] + account[:4]:
        rest = (rest * (10 if char.isdigit() else 100) + int(char, 36)) % 97
    return rest == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses; going from one @ to the next keeps long runs without one cheap."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def matches(pattern: str, valid: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Leftmost matches of ``pattern`` that don't overlap, without those that aren't valid."""
    search = re.compile(pattern).finditer
    return lambda text: ((m.start(), m.end()) for m in search(text) if valid(m[0]))


def _parts_fit(address: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in address.split("."))


def _card(number: str) -> bool:
    digits = _NOT_DIGIT.sub("", number)
    return 12 <= len(digits) <= 19 and luhn(digits)


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """International bank account numbers, with or without spaces; a capital word that follows is left out.

    A match may reach into the next number, so the search goes on where the
    account ends, or at the next word if there is none."""
    found = _ACCOUNT.search(text)
    while found:
        start, end = found.span()
        done = start + 1
        while end > start:
            account = text[start:end].replace(" ", "")
            if 15 <= len(account) <= 34 and mod97(account):
                yield start, end
                done = end
                break
            end = text.rfind(" ", start, end)
        found = _ACCOUNT.search(text, done)


@dataclass(frozen=True)
class Kind:
    """``base`` is the score of a confirmed span; context words add 0.3, doubtful ones take 0.3."""

    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    base: float
    context: str
    always: bool = False


#: Kinds in the order in which equal starts are listed.  Those marked ``always`` are reported whatever their score.
KINDS = (
    Kind("email", emails, 0.9, r"e-?mail|mail|contact|write", True),
    Kind("ip", matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _parts_fit), 0.6, r"ip|address|server|host|login", True),
    Kind("card", matches(r"[0-9](?:[\x20-]?[0-9])+", _card), 0.7, r"card|visa|mastercard|credit|payment", True),
    Kind("phone", matches(r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(_NOT_DIGIT.sub("", s)) <= 15), 0.6, r"phone|call|tel|mobile|fax", True),
    Kind("iban", accounts, 0.9, r"iban|account|bank|transfer"),
    Kind("ssn", matches(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda s: True), 0.3, r"ssn|social security"),
)


def find_personal_data(docs: DataFrame, kinds: tuple[str, ...] = tuple(k.name for k in KINDS), least: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans`` of each text, ordered by start, then by kind as in :data:`KINDS`.

    Spans of kinds that need context are left out below the score ``least``.
    A null or empty text has no spans; rows with a null or repeated ``doc_id``
    are searched each; further columns are ignored."""
    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        chosen = [(i, k, re.compile(rf"\b(?:{k.context})\b", re.I)) for i, k in enumerate(KINDS) if k.name in kinds]
        for part in parts:
            out = []
            for text in part.column("text").to_pylist():
                spans = []
                for order, kind, context in chosen:
                    for start, end in kind.find(text):
                        near = text[max(0, start - NEARBY):start] + " " + text[end:end + NEARBY]
                        score = kind.base + 0.3 * bool(context.search(near)) - 0.3 * bool(DOUBT.search(near))
                        if kind.always or score >= least:
                            spans.append((start, order, end, min(max(score, 0.0), 1.0)))
                out.append([{"kind": KINDS[k].name, "start": a, "end": b, "score": s} for a, k, b, s in sorted(spans)])
            yield {"doc_id": part.column("doc_id"), "spans": out}

    return map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), scan, FOUND)


def redact(text: str, spans: list[dict]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    out, done = [], 0
    for span in spans:
        if span["start"] >= done:
            out += [text[done:span["start"]], f"<{span['kind']}>"]
            done = span["end"]
    return "".join([*out, text[done:]])
