"""Finding personal data in texts.

Patterns propose spans; validators confirm them: value ranges for IP addresses,
the Luhn checksum for payment cards, digit counts for phone numbers, the mod-97
checksum for bank account numbers (IBAN). Words before a span adjust its score;
weak kinds, such as social security numbers, are reported only with such a word.
Every pattern runs in time linear in the text.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenery.llm.words import chunks

#: Kinds that patterns and validators settle alone.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds, their scores without context, and words that raise them.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.2}
CONTEXT = {kind: re.compile(words, re.IGNORECASE) for kind, words in {
    "email": r"\b(e-?mail|contact|write to)\b", "ip": r"\b(ip|address|host|server)\b",
    "card": r"\b(card|visa|credit|debit|payment)\b", "phone": r"\b(phone|tel|call|mobile|fax)\b",
    "iban": r"\b(iban|account|bank)\b", "ssn": r"\b(ssn|social security)\b"}.items()}
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.4
REPORT_SCORE = 0.5
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether the check digits of an IBAN fit: with the first four characters
    moved to the end and letters as 10 to 35, the rest by 97 is 1."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str):
    """The local part reaches back from the ``@`` to the last character that
    cannot belong to it, but not into the match before."""
    done = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            done = m.end()
            yield start, done


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` of the personal data in one text, by kind and
    start, in code points."""
    found = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    found += [("iban", *m.span()) for m in _IBAN.finditer(text) if mod97(m[0].replace(" ", ""))]
    found += [("ssn", *m.span()) for m in _SSN.finditer(text)]
    out = []
    for kind, start, end in found:
        near = CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start)
        score = min(1.0, SCORES[kind] + CONTEXT_GAIN * bool(near))
        if kind in BASE_KINDS or score >= REPORT_SCORE:
            out.append((kind, start, end, score))
    return out


def _scan(batches):
    names = ("kind", "start", "end", "score")
    for batch in batches:
        for row, texts in chunks(batch.column("text")):
            spans = [[dict(zip(names, s)) for s in find_spans(t)] for t in texts.to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(texts)), pa.array(spans, kind)], ["doc_id", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per row of ``docs``: ``doc_id`` and ``spans``, sorted by kind (email, ip,
    card, phone, iban, ssn) and start, in code points with exclusive ends. Null
    and empty texts have none.
    """
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(_scan, f"doc_id long, spans {SPANS}")
