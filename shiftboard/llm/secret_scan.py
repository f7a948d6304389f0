"""Secret scan: assignments, access keys and long hex runs, plus strings that look random.

Three patterns give the certain spans. Further runs of key characters are judged by
two character Markov models, one of random strings and one of ordinary identifiers:
a run is reported as ``random`` when its mean log-likelihood ratio per transition
passes a threshold. The models are fitted from labelled samples and reach the scan as
one constant table of transition weights, so that scanning uses built-in functions only.

A null text counts as empty and has no spans. Rows are judged one by one, so repeated
rows give repeated results, and other columns pass through unread.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftboard.llm import spans as sp
from shiftboard.llm.common import WHITE, bounded_sample, documents

ASSIGN = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: Longer matches only: a shorter run holds no longer one, so nothing is skipped.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KEY_RUN = r"[A-Za-z0-9+/_-]{20,}"

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"
SAMPLE_DOCUMENTS = 500
SAMPLE_RANDOM = 3000
MIN_RATIO = 0.5


def labelled_strings(docs: DataFrame, size: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Training samples: ``value`` and ``is_random``.

    Random strings are digests in the alphabets that keys use (hexadecimal, base 64,
    upper case with digits). Ordinary ones are words of about ``size`` documents, joined
    to identifiers: as they stand, capitalised, as names of constants in upper case, and as paths; words with digits in them are left out, because
    they may be secrets.
    """
    digest = F.unhex(F.sha2(F.col("id").cast("string"), 256))
    encoded = F.regexp_replace(F.base64(digest), "=", "")
    random = docs.sparkSession.range(SAMPLE_RANDOM).select(
        F.when(F.col("id") % 3 == 0, F.lower(F.hex(digest)))
        .when(F.col("id") % 3 == 1, encoded)
        .otherwise(F.upper(F.regexp_replace(encoded, "[+/]", "")))
        .alias("value"),
        F.lit(True).alias("is_random"),
    )
    words = F.filter(F.split("text", WHITE + r"+|[.,;:!?]+"), lambda w: w.rlike("^[A-Za-z]{2,}$"))
    joined = F.array_join("words", "_")
    identifiers = F.array(joined, F.array_join(F.transform("words", F.initcap), ""), F.upper(joined), F.array_join("words", "/"))
    ordinary = (
        bounded_sample(docs.select("doc_id", "text"), "doc_id", size)
        .select(words.alias("words"))
        .select(F.explode(identifiers).alias("value"))
        .select("value", F.lit(False).alias("is_random"))
    )
    return random.unionAll(ordinary)


def transition_weights(samples: DataFrame) -> list[float]:
    """log P(next | char, random) - log P(next | char, ordinary), for each pair of ``ALPHABET``.

    The counts are at most two per pair of characters, whatever the number of samples.
    """
    value = F.regexp_replace("value", r"[^A-Za-z0-9+/_-]", "")
    chars = samples.select("is_random", F.split(value, "").alias("chars"))
    pairs = F.transform("chars", lambda c, i: F.concat(c, F.get("chars", i + 1)))
    counted = chars.select("is_random", F.explode(pairs).alias("pair")).where(F.length("pair") == 2)
    counts = {(r["is_random"], r["pair"]): r["count"] for r in counted.groupBy("is_random", "pair").count().collect()}

    def log_share(is_random: bool, a: str, b: str, total: int) -> float:
        return math.log((counts.get((is_random, a + b), 0) + 0.5) / (total + 0.5 * len(ALPHABET)))

    weights = []
    for a in ALPHABET:
        totals = {kind: sum(counts.get((kind, a + b), 0) for b in ALPHABET) for kind in (True, False)}
        weights += [log_share(True, a, b, totals[True]) - log_share(False, a, b, totals[False]) for b in ALPHABET]
    return weights


def randomness(value: Column, weights: list[float]) -> Column:
    """Mean log-likelihood ratio per transition of ``value``; above zero: more like a random string."""
    table = F.split(F.lit(",".join(f"{w:.5f}" for w in weights)), ",").cast("array<double>")

    def index(at: Column) -> Column:
        return F.instr(F.lit(ALPHABET), F.substring(value, at, F.lit(1))) - 1

    steps = F.sequence(F.lit(1), F.length(value) - 1)
    total = F.aggregate(
        steps, F.lit(0.0), lambda sum_, i: sum_ + F.coalesce(F.get(table, index(i) * len(ALPHABET) + index(i + 1)), F.lit(0.0))
    )
    return total / (F.length(value) - 1)


def scanned(docs: DataFrame, weights: list[float], min_ratio: float = MIN_RATIO) -> DataFrame:
    """``doc`` (the input row as a struct), ``certain`` (spans of the patterns) and ``spans`` (all spans)."""
    text = F.col("text")
    assign = F.filter(
        sp.matches(text, ASSIGN, "assign", 0), lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 6
    )
    certain = F.concat(assign, sp.matches(text, ACCESS, "access", 1), sp.matches(text, HEX, "hex", 2))
    random = F.filter(
        F.col("runs"), lambda s: sp.overlaps_none(s, F.col("certain")) & (randomness(s["found"], weights) >= min_ratio)
    )
    return (
        docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
        .select("doc", certain.alias("certain"), sp.matches(text, KEY_RUN, "random", 3).alias("runs"))
        .select("doc", "certain", F.concat("certain", random).alias("spans"))
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every row of ``documents``: counts by kind, all spans, and a digest of the certain ones."""
    docs = documents(spark, folder)
    found = scanned(docs.select("doc_id", "text"), transition_weights(labelled_strings(docs)))
    return found.select(
        "doc.doc_id",
        sp.count_of(F.col("certain"), "assign").alias("n_assign"),
        sp.count_of(F.col("certain"), "access").alias("n_access"),
        sp.count_of(F.col("certain"), "hex").alias("n_hex"),
        sp.digest(F.col("certain")).alias("base_sha256"),
        sp.as_text(F.col("spans")).alias("spans"),
    )
