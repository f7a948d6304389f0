"""Token counts per document from the lengths of its pre-tokens.

A tokenizer with a regular-expression pre-tokenizer encodes each pre-token by itself,
so a text's token count is the sum over its pre-tokens. The lengths of frequent
pre-tokens, measured on a bounded sample, form a compact table that is broadcast to
every task; the others are encoded once per worker and kept in a bounded cache. No
pre-token is ever shuffled.

A null text counts as empty: zero bytes, zero tokens. Rows are counted one by one, so
repeated rows give repeated results, and other columns are not read.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiftboard.llm.common import bounded_sample, documents

VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
SAMPLE_DOCUMENTS = 2000
FREQUENT = 50_000
CACHED = 500_000

#: The pre-tokens of the vocabulary for lower-case text in ``PLAIN`` characters.
PRE_TOKEN = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
#: Texts with any other character (marks, other scripts, control characters, superscripts) or a
#: special token go through the library whole: there its rules for Unicode decide.
PLAIN = re.compile(r"[\t\n\r -~\xa1-\xa7\xa9\xab\xac\xae\xb0\xb1\xb4\xb6\xb7\xbb\xbf-\xff–—‘-„…€]*")


class PreTokenLengths:
    """Number of tokens of each pre-token: frequent ones from the start, others as they come."""

    def __init__(self, path: str, frequent: dict[str, int]):
        self.frequent = frequent
        self.known = dict(frequent)
        self.tokenizer = Tokenizer.from_file(path)

    def learn(self, words: list[str]) -> None:
        """Encode ``words`` as one text and keep the number of tokens of each."""
        lengths = Counter(self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False).word_ids)
        self.known.update((word, lengths[i]) for i, word in enumerate(words))

    def count(self, text: str) -> int:
        if not PLAIN.fullmatch(text) or "<|" in text:
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self.known) > CACHED:
            self.known = dict(self.frequent)
        found = Counter(PRE_TOKEN.findall(text.lower()))
        self.learn([word for word in found if word not in self.known])
        return sum(n * self.known[word] for word, n in found.items())


def frequent_lengths(docs: DataFrame, path: str, size: int = SAMPLE_DOCUMENTS, most: int = FREQUENT) -> dict[str, int]:
    """Lengths of up to ``most`` pre-tokens that are frequent in about ``size`` documents."""

    def pre_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter()
            for text in batch["text"]:
                if text and PLAIN.fullmatch(text):
                    counts.update(PRE_TOKEN.findall(text.lower()))
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())}).astype({"word": "str", "n": "int64"})

    counted = bounded_sample(docs.select("doc_id", "text"), "doc_id", size).mapInPandas(pre_tokens, "word string, n long")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "word").limit(most)
    lengths = PreTokenLengths(path, {})
    lengths.learn([row["word"] for row in top.collect()])
    return lengths.known


def token_counts(docs: DataFrame, path: str, token_limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit for each row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, path))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lengths = PreTokenLengths(path, shared.value)
        for batch in batches:
            batch["n_tokens"] = [lengths.count(text) for text in batch.pop("text")]
            yield batch

    text = F.coalesce("text", F.lit(""))
    return (
        docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
        .mapInPandas(count, "doc_id long, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > token_limit)
    )


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every row of ``documents``; ``tokenizers`` is the folder of vocabularies (TOKENIZER_DIR)."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return token_counts(documents(spark, folder), path)
