"""Toxicity scores from a counterfactually regularised linear classifier.

A text's features are which words and word beginnings it holds, hashed to buckets. The
classifier is logistic regression with one extra penalty: identity terms in labelled
texts are swapped for others of their group, and any change of score that the swap
causes costs. A neutral mention of a group then does not raise a score.

Fitting uses a bounded sample of labelled rows (``MOST_PER_CLASS``) and keeps a bounded
number of features. Scoring reads only the text: a null or empty text gets the score of
no features. Repeated rows get equal scores, and other columns are not read. Without
labelled rows of both classes every score is the share of toxic rows (0.5 if none).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftboard.llm.common import documents, saved
from shiftboard.llm.words import prefix_hashes, word_hashes
from shiftboard.sources.tables import read_table

MOST_PER_CLASS = 4000
BUCKETS = 1 << 18
FEATURES = 1500
PREFIXES = (5, 6, 7)
TOXIC_SCORE = 0.7

#: Groups of identity terms that may stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "natives", "refugees"),
)


class Model(NamedTuple):
    """Bucket numbers, their weights, and the score of a text without any of them."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def features(text: str) -> np.ndarray:
    """The distinct feature buckets of ``text``."""
    hashes = np.concatenate([word_hashes(text), prefix_hashes(text, PREFIXES)])
    seen = np.zeros(BUCKETS, dtype=bool)
    seen[hashes % np.uint64(BUCKETS)] = True
    return np.flatnonzero(seen)


def swapped(text: str, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """``text`` with every identity term replaced by the next one of its group."""
    following = {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}
    return re.sub(r"[A-Za-z]+", lambda word: following.get(word[0].lower(), word[0]), text)


def training_rows(docs: DataFrame, labels: DataFrame, most: int = MOST_PER_CLASS) -> DataFrame:
    """Up to ``most`` labelled texts of each class, chosen by a hash of their ids."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    order = F.xxhash64(F.col("doc_id").cast("string"))
    chosen = [known.where(F.col("toxic") == kind).orderBy(order, "doc_id").limit(most) for kind in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id").select("toxic", "text")


def telling_buckets(rows: DataFrame, most: int = FEATURES) -> np.ndarray:
    """The buckets whose document frequencies differ most between the classes."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for toxic, text in zip(batch["toxic"], batch["text"]):
                counts[int(toxic), features(text or "")] += 1
        at = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame({"bucket": at, "clean": counts[0, at], "toxic": counts[1, at]})

    sums = (
        rows.mapInPandas(count, "bucket long, clean long, toxic long")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    total = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    shares = [(F.col(name) + 0.5) / (total.get(kind, 0) + 1) for name, kind in (("clean", 0), ("toxic", 1))]
    spread = F.sqrt(1 / (F.col("clean") + 0.5) + 1 / (F.col("toxic") + 0.5))
    score = F.abs(F.log(shares[1] / shares[0])) / spread
    return np.array([row["bucket"] for row in sums.orderBy(score.desc(), "bucket").limit(most).collect()], dtype=np.int64)


def training_matrix(rows: DataFrame, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of ``buckets`` each text has, the same after swapping identity terms, and the labels."""

    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("")
            yield pd.DataFrame(
                {
                    "toxic": batch["toxic"],
                    "bits": [np.packbits(np.isin(buckets, features(t))).tobytes() for t in texts],
                    "swapped": [np.packbits(np.isin(buckets, features(swapped(t)))).tobytes() for t in texts],
                }
            )

    table = rows.mapInPandas(select, "toxic long, bits binary, swapped binary").toPandas()

    def unpack(column: pd.Series) -> np.ndarray:
        packed = np.frombuffer(b"".join(column), dtype=np.uint8).reshape(len(column), -1)
        return np.unpackbits(packed, axis=1, count=len(buckets)).astype(np.float32)

    return unpack(table["bits"]), unpack(table["swapped"]), table["toxic"].to_numpy(dtype=np.float32)


def fit(docs: DataFrame, labels: DataFrame, fairness: float = 1.0, ridge: float = 1e-3, steps: int = 300) -> Model:
    """Fit the classifier to the labelled rows of ``docs``; ``fairness`` weighs the counterfactual penalty."""
    rows = saved(training_rows(docs, labels), "toxicity-sample")
    buckets = telling_buckets(rows)
    if not len(buckets):
        return Model(buckets, np.zeros(0), 0.0)
    have, swaps, toxic = training_matrix(rows, buckets)
    changed = np.flatnonzero((have != swaps).any(axis=1))
    change = have[changed] - swaps[changed]
    share = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
    each = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share)) / len(toxic)
    weights, bias = np.zeros(len(buckets), dtype=np.float32), 0.0
    if share in (1e-3, 1 - 1e-3):
        return Model(buckets, weights, float(np.log(share / (1 - share))))
    mean, square = np.zeros(len(buckets) + 1), np.zeros(len(buckets) + 1)
    for step in range(1, steps + 1):
        error = ((1 / (1 + np.exp(-(have @ weights + bias))) - toxic) * each).astype(np.float32)
        slope = have.T @ error + ridge * weights
        if len(changed):
            slope += fairness * 2 * change.T @ (change @ weights) / len(changed)
        slope = np.append(slope, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1].astype(np.float32), bias - move[-1]
    return Model(buckets, weights, float(bias))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher: likelier toxic) of each row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets, known, bias = shared.value
        weights = np.zeros(BUCKETS)
        weights[buckets] = known
        for batch in batches:
            sums = np.array([weights[features(text or "")].sum() for text in batch.pop("text")], dtype=float)
            batch["score"] = 1 / (1 + np.exp(-(sums + bias)))
            yield batch

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(score, "doc_id long, score double")


def is_held_out(doc_id: Column) -> Column:
    """True for the third of ids that no model is fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every row of ``documents``, from a model fitted on the labelled rows that are not held out."""
    docs, labels = documents(spark, folder), read_table(spark, folder, "labels")
    model = fit(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return scored(docs, model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )
