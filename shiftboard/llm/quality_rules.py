"""Quality rules: a table of thresholds over text statistics, compiled into one projection.

``text_statistics`` measures each text with built-in functions only;
``rule_verdict`` turns a table of limits into one boolean expression. Texts that
repeat themselves, hold too few words or break a limit are rejected.

Nulls and empty texts have zero words and are rejected; a ratio over zero words is
zero. Repeated rows are judged alike, texts of any length are read whole, and other columns are never
looked at. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftboard.llm.common import WHITE, documents

WINDOW = 5

#: Frequent function words of English, German, French and Spanish. For texts in further languages of
#: Latin script, pass their words to ``judged`` too.
STOP_WORDS = (
    "the of and to in a is that for it as was with be by on not he his but at are this have from or had an "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es "
    "le la les et des en un une du que est pour qui dans par sur au il ne se "
    "el los las y que del una por con no su para al lo como"
).split()


STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words", "n_repeat_words",
    "word_bytes",
)


class Limit(NamedTuple):
    """A text of ``from_words`` or more breaks the limit if ``measure`` is below ``least`` or above ``most``.

    A limit that is ``latin`` only binds texts in Latin script.
    """

    measure: str
    least: float | None
    most: float | None
    from_words: int = 0
    latin: bool = False


LIMITS = (
    Limit("mean_word_chars", 1.5, 25.0),
    Limit("symbols_per_word", None, 0.1),
    Limit("stop_word_ratio", 0.02, None, from_words=100, latin=True),
    Limit("dup_line_ratio", None, 0.5),
)


def text_statistics(docs: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """``doc`` (the input row as a struct) and the statistics of its ``text``.

    n_words, word_chars (code points in words), n_symbols (characters of
    ``#*$%&|<>``), n_lines (lines with a word), n_dup_lines (such lines equal to
    an earlier one), n_stop_words, n_repeat_words (words inside five-word
    windows that occur at least twice in the text) and word_bytes (UTF-8).
    """
    words, windows, ordered, repeats = (F.col(c) for c in ("words", "windows", "ordered", "repeats"))
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    starts = F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))

    def twice(window: Column, i: Column) -> Column:
        same = (F.get(ordered, i - 1)["hash"] == window["hash"]) | (F.get(ordered, i + 1)["hash"] == window["hash"])
        return F.when(same, window["at"])

    return (
        docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
        .select(
            "doc",
            F.array_remove(F.split("text", WHITE + "+", -1), "").alias("words"),
            lines.alias("lines"),
            F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        )
        .select(
            "doc",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.octet_length(F.array_join("words", "")).cast("long").alias("word_bytes"),
            "n_symbols",
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.size(F.filter("words", lambda w: F.lower(w).isin(*stop_words))).cast("long").alias("n_stop_words"),
            F.transform(
                starts, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)])
            ).alias("windows"),
        )
        # Only a text with a repeated window needs the positions of its windows.
        .withColumn(
            "ordered",
            F.when(
                F.size(F.array_distinct("windows")) < F.size("windows"),
                F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
            ),
        )
        .withColumn("repeats", F.sort_array(F.array_compact(F.transform(ordered, twice))))
        .withColumn(
            "n_repeat_words",
            F.coalesce(
                F.aggregate(
                    F.transform(repeats, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(repeats, i + 1) - at, F.lit(WINDOW)))),
                    F.lit(0).cast("long"),
                    lambda total, step: total + step,
                ),
                F.lit(0),
            ),
        )
        # Out of a generator, so that a filter on the statistics is not moved below it and computed anew.
        .select("doc", F.inline(F.array(F.struct(*STATISTICS))))
    )


def measures() -> dict[str, Column]:
    """The ratios that limits may name, over the columns of ``text_statistics``."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "n_words": F.col("n_words"),
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_ratio": F.col("n_stop_words") / words,
        "dup_line_ratio": F.col("n_dup_lines") / lines,
        "words_per_line": F.col("n_words") / lines,
    }


def rule_verdict(limits: Sequence[Limit] = LIMITS) -> Column:
    """True where a row of ``text_statistics`` breaks none of ``limits``."""
    known, verdict = measures(), F.lit(True)
    other_script = 2 * F.col("word_bytes") >= 3 * F.col("word_chars")
    for limit in limits:
        value, short = known[limit.measure], F.col("n_words") < limit.from_words
        if limit.latin:
            short = short | other_script
        if limit.least is not None:
            verdict = verdict & (short | (value >= limit.least))
        if limit.most is not None:
            verdict = verdict & (short | (value <= limit.most))
    return verdict


def judged(docs: DataFrame, limits: Sequence[Limit] = LIMITS, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """``text_statistics`` with ``base_failed`` (too short or repeating itself) and ``kept``."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        text_statistics(docs, stop_words)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & rule_verdict(limits))
    )


def good_documents(docs: DataFrame, limits: Sequence[Limit] = LIMITS) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns unchanged."""
    return judged(docs, limits).where("kept").select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every row of the ``documents`` table."""
    return judged(documents(spark, folder)).select("doc.doc_id", *STATISTICS, "base_failed", "kept")
