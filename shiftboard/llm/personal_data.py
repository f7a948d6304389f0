"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust a score.

Addresses, IP numbers, payment cards (Luhn) and international phone numbers are
reported wherever their pattern and check hold. Two weaker kinds need more: account
numbers (IBAN) must pass mod 97, and phone numbers without a country code must have a
word such as "phone" just before them. Every span has a score from its kind's base
confidence and the words before it.

A null text counts as empty and has no spans. Rows are judged one by one, so repeated
rows give repeated results, and other columns pass through unread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftboard.llm import spans as sp
from shiftboard.llm.common import documents

# Each pattern starts at the start of a run (or where the last match ended) and never gives
# characters back, so that long runs take linear time.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b"
LOCAL_PHONE = r"(?<![\w+.-])\(?0[0-9]{1,4}\)?[\x20/-]?[0-9]{3,4}[\x20-]?[0-9]{3,5}(?![\w-])"

#: Words just before a span that make its kind likelier.
CONTEXT = {
    "email": r"(?i)\b(e-?mail|mail|contact|write)\b",
    "ip": r"(?i)\b(ip|address|host|server)\b",
    "card": r"(?i)\b(card|credit|visa|mastercard|payment)\b",
    "phone": r"(?i)\b(phone|tel|call|mobile|fax|telefon)\b",
    "iban": r"(?i)\b(iban|account|bank|konto)\b",
    "local_phone": r"(?i)\b(phone|tel|call|mobile|fax|telefon)\b",
}
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.2}
CONTEXT_SCORE = 0.3
CONTEXT_CHARS = 40
MIN_SCORE = 0.5


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """True if the digits of ``number`` satisfy the Luhn check: every second one from the right is doubled."""
    doubled = F.split(F.lit("0,2,4,6,8,1,3,5,7,9"), ",").cast("array<int>")
    places = F.transform(
        F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.get(doubled, d.cast("int")))
    )
    return F.aggregate(places, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """True if an IBAN, its first four characters moved to the end and letters read as 10 to 35, is 1 mod 97."""
    compact = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.substring(compact, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        letter = F.ascii(char) - 55
        return F.when(char.rlike("[0-9]"), (rest * 10 + char.try_cast("int")) % 97).otherwise((rest * 100 + letter) % 97)

    chars = F.filter(F.split(moved, ""), lambda c: c != "")
    return F.aggregate(chars, F.lit(0), lambda rest, char: step(rest, char).cast("int")) == 1


def valid_ip(value: Column) -> Column:
    """True if no part is over 255; parts may have leading zeros and any length."""

    def small(part: Column) -> Column:
        number = F.regexp_replace(part, "^0+", "")
        return (F.length(number) <= 3) & (F.coalesce(number.try_cast("int"), F.lit(0)) <= 255)

    return F.forall(F.split(value, r"\."), small)


def certain_spans(text: Column) -> Column:
    card = sp.matches(text, CARD, "card", 2, gate=r"[0-9](?:[\x20-]?[0-9]){13}")
    return F.concat(
        sp.matches(text, EMAIL, "email", 0),
        F.filter(sp.matches(text, IP, "ip", 1), lambda s: valid_ip(s["found"])),
        F.filter(card, lambda s: F.length(digits(s["found"])).between(14, 19) & passes_luhn(digits(s["found"]))),
        F.filter(sp.matches(text, PHONE, "phone", 3), lambda s: F.length(digits(s["found"])).between(10, 15)),
    )


def with_score(span: Column, text: Column) -> Column:
    """The span with its score: the kind's base confidence, more if a fitting word stands just before it."""
    start = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
    before = F.substring(text, start + 1, span["start"] - start)
    score = F.lit(0.0)
    for kind, base in BASE_SCORE.items():
        near = F.when(before.rlike(CONTEXT[kind]), CONTEXT_SCORE).otherwise(0.0)
        score = F.when(span["kind"] == kind, F.least(F.lit(1.0), base + near)).otherwise(score)
    return span.withField("score", score)


def scanned(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc`` (the input row as a struct), ``certain`` (spans by pattern and check) and ``spans`` (all, with scores)."""
    text = F.col("text")
    weaker = F.concat(
        F.filter(sp.matches(text, IBAN, "iban", 4), lambda s: passes_mod97(s["found"])),
        sp.matches(text, LOCAL_PHONE, "local_phone", 5),
    )
    added = F.filter(
        F.transform(F.col("weaker"), lambda s: with_score(s, text)),
        lambda s: (s["score"] >= min_score) & sp.overlaps_none(s, F.col("certain")),
    )
    return (
        docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
        .select("doc", "text", certain_spans(text).alias("certain"), weaker.alias("weaker"))
        .select("doc", "certain", F.concat(F.transform("certain", lambda s: with_score(s, text)), added).alias("spans"))
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every row of ``documents``: counts by kind, all spans, and a digest of the certain ones."""
    found = scanned(documents(spark, folder).select("doc_id", "text"))
    return found.select(
        "doc.doc_id",
        *[sp.count_of(F.col("certain"), kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        sp.digest(F.col("certain")).alias("base_sha256"),
        sp.as_text(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"),
    )
