"""Packing of tokenized documents into training sequences of a fixed length, with little padding.

Documents are cut into full-length pieces and one shorter rest. The histogram of piece
lengths goes into a cutting-stock program (``cutting_stock``), whose patterns say which
lengths share a sequence. The n-th piece of a length then takes the n-th place that the
patterns hold for it, so that only counts and a bounded table of places leave the tasks.

Every row of the input gets its pieces, also repeated ones and those without a doc_id; a null or empty
text is the end token alone, and texts of any length are tokenized whole. Other columns are not read. An
empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiftboard.llm.common import documents, saved, small_enough
from shiftboard.llm.cutting_stock import fill_bins
from shiftboard.llm.tokens import PLAIN

VOCABULARY = "byte_bpe_50k"
END = 0
LENGTH = 1024
#: Lengths are rounded up to a multiple of this for the program; at most one less is padded per piece.
GRAIN = 8
#: Pieces of one length are ranked in shards of about this many.
SHARD = 20_000

SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def encoder(folder: str) -> Callable[[str], list[int]]:
    """Token ids of a text, as the vocabulary's own library gives them.

    The rank file of the same vocabulary encodes several times faster; texts with
    unusual characters or special tokens go through the library.
    """
    with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding(VOCABULARY, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    exact = Tokenizer.from_file(os.path.join(folder, f"{VOCABULARY}.json"))

    def ids(text: str) -> list[int]:
        if "<|" in text or not PLAIN.fullmatch(text):
            return exact.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return ids


def pieces(docs: DataFrame, folder: str, length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """Tokenize each text, end it with ``END`` and cut it every ``length`` tokens; ``with_ids`` adds the ids."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(folder)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encode(text), END], dtype="<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), piece)[: 5 + with_ids])
            columns = [field.split()[0] for field in schema.split(", ")]
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    schema = PIECES + ", ids array<int>" * with_ids
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, schema)


def places(spark: SparkSession, histogram: dict[int, int], capacity: int) -> DataFrame:
    """Places for the pieces of each size: ranks from ``first`` to before ``last`` go to sequences from ``sequence`` on.

    Its rows are bounded by the number of patterns and sizes.
    """
    rows, taken, sequence = [], dict.fromkeys(histogram, 0), 0
    for pattern, times in fill_bins(histogram, capacity):
        for size, count in pattern:
            for _ in range(count):
                rows.append((size, taken[size], taken[size] + times, sequence))
                taken[size] += times
        sequence += times
    return spark.createDataFrame(rows, "size int, first long, last long, sequence long")


def packed(docs: DataFrame, folder: str, length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """The pieces of all ``docs`` with their ``sequence_id`` and ``offset`` in it."""
    grain = GRAIN if length % GRAIN == 0 else 1
    numbered = pieces(docs, folder, length, with_ids).withColumn("piece", F.monotonically_increasing_id())
    cut = saved(numbered, "pieces")
    narrow = cut.drop("ids").withColumn("size", F.ceil(F.col("length") / grain).cast("int"))
    shards = max(1, narrow.count() // SHARD)
    narrow = narrow.withColumn("shard", F.pmod(F.xxhash64("piece"), F.lit(shards)))
    counts = saved(narrow.groupBy("size", "shard").agg(F.count("*").alias("n")), "piece-counts")
    histogram = {row["size"]: row["n"] for row in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}

    in_order = Window.partitionBy("size").orderBy("shard")
    before = counts.select("size", "shard", (F.sum("n").over(in_order) - F.col("n")).alias("before"))
    in_shard = Window.partitionBy("size", "shard").orderBy("piece")
    ranked = (
        narrow.withColumn("rank", F.row_number().over(in_shard))
        .join(before, ["size", "shard"])
        .withColumn("rank", F.col("rank") + F.col("before") - 1)
    )
    at = F.broadcast(places(docs.sparkSession, histogram, length // grain))
    placed = ranked.join(at, (ranked["size"] == at["size"]) & F.col("rank").between(F.col("first"), F.col("last") - 1))
    up_to = Window.partitionBy("sequence_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("sequence_id", F.col("sequence") + F.col("rank") - F.col("first")).withColumn(
        "offset", F.sum("length").over(up_to) - F.col("length")
    )
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    if not with_ids:
        return placed.select(*columns)
    placed = small_enough(saved(placed.select("piece", "sequence_id", "offset"), "piece-places"))
    return cut.join(placed, "piece").select(*columns, "ids")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences; ``tokenizers`` is the folder of vocabularies (TOKENIZER_DIR)."""
    return packed(documents(spark, folder), tokenizers or os.environ["TOKENIZER_DIR"])
