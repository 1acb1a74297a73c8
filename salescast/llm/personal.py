"""Find personal data: patterns propose spans, checksums confirm them, nearby words set the score."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.scratch import table

KINDS = ("email", "ip", "card", "phone", "iban")
BASE = KINDS[:4]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}))")
#: Characters of an IBAN by country.
IBAN_LENGTHS = {
    country[:2]: int(country[2:])
    for country in """AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28
    EE20 EG29 ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20
    LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25
    QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30""".split()
}
#: How sure a span is without any context, by kind: checksums weigh more than a bare pattern.
ALONE = {"email": 0.8, "ip": 0.5, "card": 0.7, "phone": 0.5, "iban": 0.8}
#: Words that make a kind likelier when they stand near the span.
CONTEXT = {
    "email": re.compile(r"mail|contact|write to", re.I),
    "ip": re.compile(r"\bip\b|address|server|host|login", re.I),
    "card": re.compile(r"card|visa|master|amex|credit|debit|payment", re.I),
    "phone": re.compile(r"phone|call|tel\b|mobile|fax|whatsapp", re.I),
    "iban": re.compile(r"iban|account|bank|transfer", re.I),
}


class Span(NamedTuple):
    start: int
    kind: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN leaves 1 modulo 97, with its first four characters moved to the end and letters as 10 to 35."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # From each @ outwards: trying every start of long unbroken text would take quadratic time.
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    # The country tells where an account number ends, whatever capitals or digits follow.
    free = 0
    for found in IBAN.finditer(text):
        places = [i for i, c in enumerate(found[1]) if c != " "][: IBAN_LENGTHS.get(found[1][:2], 0)]
        end = found.start() + places[-1] + 1 if places else 0
        if found.start() < free or len(places) < IBAN_LENGTHS.get(found[1][:2], 99) or text[end : end + 1].isalnum():
            continue
        if mod97("".join(found[1][i] for i in places)):
            free = end
            yield found.start(), end


def _confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for found in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            yield "ip", *found.span()
    for found in CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield "card", *found.span()
    for found in PHONE.finditer(text):
        if 10 <= sum("0" <= c <= "9" for c in found[0]) <= 15:
            yield "phone", *found.span()
    for start, end in _ibans(text):
        yield "iban", start, end


def personal_spans(text: str | None, reach: int = 40) -> list[Span]:
    """Confirmed spans of a text by start, in code points; null has none. Spans of different kinds may overlap.

    Words of the kind's context within `reach` characters raise the score.
    """
    spans = []
    for kind, start, end in _confirmed(text or ""):
        near = CONTEXT[kind].search(text, max(0, start - reach), start) or CONTEXT[kind].search(text, end, end + reach)
        spans.append(Span(start, KINDS.index(kind), end, min(1.0, ALONE[kind] + (0.3 if near else 0.0))))
    return sorted(spans)


def find_personal(docs: DataFrame) -> DataFrame:
    """`doc_id, found` for every row of `docs`: an array of `kind, start, end, score`, empty if nothing is found.

    Null and empty texts have none; ids may be null or repeat.
    """

    def of(texts: pa.Array) -> pa.Array:
        found = (personal_spans(text.as_py()) for text in texts)
        as_rows = [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "score": s.score} for s in spans] for spans in found]
        fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]
        return pa.array(as_rows, pa.list_(pa.struct(fields)))

    kind = "array<struct<kind: string, start: int, end: int, score: double>>"
    return docs.select("doc_id", F.arrow_udf(of, kind)(F.col("text").cast("string")).alias("found"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in all `documents`; `base_sha256` covers the four kinds counted."""
    found = find_personal(table(spark, root, "documents"))
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    scores = F.array_join(F.transform("found", lambda s: F.format_number(s["score"], 2)), ",")
    return found.select(
        "doc_id", *map(count, BASE), F.sha2(shown(base), 256).alias("base_sha256"), shown(F.col("found")).alias("spans"), scores.alias("scores")
    )
