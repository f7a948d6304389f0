"""Near-duplicate documents: banded MinHash for candidates, odd sketches to verify them cheaply.

A document is its set of distinct five-word shingles. Two documents are linked when the
sets' Jaccard similarity is at least 0.75, and linked documents form groups.

1. Documents with equal sets form one class, whose smallest id stands for it.
2. MinHash values in 32 bands of 4 give buckets. A pair at the threshold shares no bucket
   once in 200,000 times.
3. Each member of a bucket is compared with the bucket's smallest id, by odd sketches:
   parity bitmaps of a min-wise sample, whose differing bits estimate high similarities
   closely. Its best candidate is confirmed on the full sets. Large groups of copies
   come together here with one link per document.
4. Documents whose buckets still hold different groups are bucketed anew, by the rarest
   quarter of their shingles: two similar sets always share one of those, while documents
   that only share a common passage do not meet. Comparisons between groups are again
   filtered by the sketches and confirmed on the full sets.

No candidate is capped.

A text without words (null, empty) has an empty set and is linked with nothing. Rows
without a doc_id cannot be named as members: they are left out of the groups and kept.
Rows that share a doc_id are one document, all of whose links count. Other columns are
not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftboard.llm.common import documents, saved, small_enough
from shiftboard.llm.components import components, tree_roots
from shiftboard.llm.words import mixed, shingle_hashes, word_hashes

SIMILAR = 75  # per cent
BANDS, ROWS = 32, 4
PARITY_BITS = 1024
#: Sets with more shingles than this are sampled by their hashes for the odd sketch.
SAMPLE = 1024
#: Over six standard errors of a similarity of 0.75 that is estimated from some 500 sampled shingles.
SAMPLED_MARGIN = 0.11
#: Shingles are counted in 2**SLOT_BITS slots to tell rare from common ones.
SLOT_BITS = 20

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1)
_FLIPS = _RANDOM.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32)

SIGNATURE = "doc_id long, n_shingles long, set_sum long, set_mix long, level int, sampled int, parity array<long>, bands array<long>"


def shingle_set(text: str) -> np.ndarray:
    return np.unique(shingle_hashes(word_hashes(text)))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band from the set's MinHash values."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(BANDS * ROWS, 2**32 - 1, dtype=np.uint32)
    for start in range(0, len(high), 2048):
        lowest = np.minimum(lowest, ((high[start : start + 2048] ^ _FLIPS) * _FACTORS).min(axis=1))
    rows = lowest.reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        keys = mixed(keys * np.uint64(2**33 + 1) + rows[:, row] + np.uint64(1))
    return keys.view(np.int64)


def odd_sketch(shingles: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Sampling level, sample size, and the parity of the number of sampled shingles at each of ``PARITY_BITS`` places."""
    level = max(0, int(np.ceil(np.log2(len(shingles) / SAMPLE)))) if len(shingles) else 0
    sample = shingles[(shingles & np.uint64((1 << level) - 1)) == 0]
    places = (sample >> np.uint64(40)) % np.uint64(PARITY_BITS)
    odd = np.bincount(places.astype(np.int64), minlength=PARITY_BITS) & 1
    return level, len(sample), np.packbits(odd.astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """Set size, a fingerprint of the set, odd sketch and band keys of each row with a doc_id."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(text)
                total = [int(v.sum(dtype=np.uint64).view(np.int64)) for v in (shingles, mixed(shingles + np.uint64(1)))]
                bands = band_keys(shingles) if len(shingles) else []
                rows.append((doc_id, len(shingles), *total, *odd_sketch(shingles), bands))
            yield pd.DataFrame(rows, columns=[field.split()[0] for field in SIGNATURE.split(", ")])

    texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(sign, SIGNATURE)


def similarity(a: str, b: str) -> Column:
    """Estimated Jaccard similarity plus its margin of error, from the sketches in columns ``a`` and ``b``.

    Sketches of different sampling levels cannot be compared and count as similar.
    """
    one, two = F.col(a), F.col(b)
    bits = sum((F.bit_count(one["parity"][i].bitwiseXOR(two["parity"][i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    share = F.least(2 * bits / PARITY_BITS, F.lit(0.999))
    differing = -PARITY_BITS / 2 * F.log(1 - share)
    sizes = one["sampled"] + two["sampled"]
    whole = 0.04 + 0.06 * F.least(one["sampled"], two["sampled"]) / SAMPLE
    margin = F.when(one["level"] == 0, whole).otherwise(SAMPLED_MARGIN)
    return F.when(one["level"] != two["level"], 1.0).otherwise((sizes - differing) / (sizes + differing) + margin)


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, known = None, np.zeros(0, dtype=np.uint64)
        for batch in batches:
            keep = []
            for one, two in zip(batch.pop("text_a"), batch.pop("text_b")):
                if one != last:
                    last, known = one, shingle_set(one)
                other = shingle_set(two)
                common = len(np.intersect1d(known, other, assume_unique=True))
                keep.append(100 * common >= SIMILAR * (len(known) + len(other) - common))
            yield batch[np.array(keep, dtype=bool)]

    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(two, "b").join(one, "a").select("a", "b", "text_a", "text_b").mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id of its group) of each row with a doc_id."""
    signed = saved(signatures(docs), "signatures")
    sketch = F.struct("level", "sampled", "parity")
    classes = saved(
        signed.where("n_shingles > 0")
        .groupBy("n_shingles", "set_sum", "set_mix")
        .agg(F.min(F.struct("doc_id", sketch.alias("sketch"), "bands")).alias("first"))
        .select("n_shingles", "set_sum", "set_mix", "first.*"),
        "classes",
    )
    sketches = classes.select("doc_id", "sketch")
    banded = classes.select("doc_id", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("doc_id").alias("lead"), F.count("*").alias("n")).where("n > 1")
    members = saved(banded.join(shared.drop("n"), "bucket"), "buckets")

    ids = saved(members.select("doc_id").distinct(), "candidates")
    texts = saved(docs.select("doc_id", "text").join(small_enough(ids), "doc_id", "left_semi"), "candidate-texts")
    texts = texts.dropDuplicates(["doc_id"])
    with_lead = members.where("doc_id <> lead").select("doc_id", "lead").distinct()
    best = (
        with_lead.join(sketches, "doc_id")
        .join(sketches.select(F.col("doc_id").alias("lead"), F.col("sketch").alias("lead_sketch")), "lead")
        .select("doc_id", "lead", similarity("sketch", "lead_sketch").alias("score"))
        .where(F.col("score") >= SIMILAR / 100)
        .groupBy("doc_id")
        .agg(F.max(F.struct("score", -F.col("lead"))).alias("best"))
        .select(F.col("doc_id").alias("a"), (-F.col("best")["col2"]).alias("b"))
    )
    roots = tree_roots(confirmed(best, texts))
    placed = saved(
        members.join(small_enough(roots).withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
            "bucket", "doc_id", F.coalesce("root", "doc_id").alias("component")
        ),
        "placed",
    )
    open_ids = open_buckets(placed).select("doc_id", "component").distinct()
    unsettled = saved(texts.join(open_ids, "doc_id"), "unsettled-texts")
    links = confirmed(between_groups(rarest_shingles(unsettled), sketches), texts)
    for end in ("a", "b"):
        root = roots.select(F.col("id").alias(end), F.col("root").alias(f"root_{end}"))
        links = links.join(root, end, "left").withColumn(f"root_{end}", F.coalesce(f"root_{end}", end))
    merged = components(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))

    groups = (
        classes.select("doc_id")
        .join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", F.coalesce("root", "doc_id").alias("id"))
        .join(merged, "id", "left")
        .select("doc_id", F.coalesce("component", "id").alias("component"))
    )
    grouped = classes.join(groups, "doc_id").select("n_shingles", "set_sum", "set_mix", "component")
    return signed.join(grouped, ["n_shingles", "set_sum", "set_mix"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def open_buckets(placed: DataFrame) -> DataFrame:
    """The rows of ``placed`` (bucket, doc_id, component) in buckets with several groups, and the commonest group (``main``)."""
    members = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    split = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("groups"), F.max_by("component", F.struct("n", -F.col("component"))).alias("main"))
        .where("groups > 1")
        .select("bucket", "main")
    )
    return placed.join(split, "bucket")


def slot_counts(texts: DataFrame) -> np.ndarray:
    """How many sets hold a shingle of each slot. The table has 2**SLOT_BITS numbers for any input."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, slots(shingle_set(text)), 1)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"slot": found, "n": total[found]})

    found = texts.select("text").mapInPandas(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << SLOT_BITS, dtype=np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def rarest_shingles(texts: DataFrame) -> DataFrame:
    """``bucket``, doc_id and component: one row for each shingle that a similar set may share first.

    In one order of all shingles, rare ones first, two sets that share three quarters of
    their union also share a shingle among the first quarter of each. ``size`` is the
    number of shingles of the set, ``rest`` of those from this one on.
    """
    shared = texts.sparkSession.sparkContext.broadcast(slot_counts(texts))

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, component, text in zip(batch["doc_id"], batch["component"], batch["text"]):
                shingles = shingle_set(text)
                order = np.lexsort((shingles, shared.value[slots(shingles)]))
                first = shingles[order[: len(shingles) - -(-SIMILAR * len(shingles) // 100) + 1]]
                rest = len(shingles) - np.arange(len(first))
                yield pd.DataFrame(
                    {"bucket": first.view(np.int64), "doc_id": doc_id, "component": component, "size": len(shingles), "rest": rest}
                )

    return texts.select("doc_id", "component", "text").mapInPandas(
        pick, "bucket long, doc_id long, component long, size int, rest int"
    )


def between_groups(placed: DataFrame, sketches: DataFrame) -> DataFrame:
    """Candidate pairs ``a``, ``b`` of one bucket that are not yet in one group.

    ``placed`` holds the rows of ``rarest_shingles``. The members outside a bucket's
    commonest group are compared with all others, so a bucket that has come together costs
    nothing. Two sets cannot share more than the smaller ``rest`` at their first common
    shingle; pairs for which that is too little are left out.
    """
    open_members = saved(open_buckets(saved(placed, "rare-buckets")), "open-buckets")
    outside = open_members.where("component <> main").select(
        "bucket",
        F.col("doc_id").alias("a"),
        F.col("component").alias("group_a"),
        F.col("size").alias("size_a"),
        F.col("rest").alias("rest_a"),
    )
    enough = (100 + SIMILAR) * F.least("rest", "rest_a") >= SIMILAR * (F.col("size") + F.col("size_a"))
    pairs = (
        outside.join(open_members, "bucket")
        .where("group_a <> component AND (component = main OR a < doc_id)")
        .where(enough)
        .select("a", F.col("doc_id").alias("b"))
        .distinct()
    )
    one = sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("sketch_a"))
    two = sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("sketch_b"))
    return pairs.join(one, "a").join(two, "b").where(similarity("sketch_a", "sketch_b") >= SIMILAR / 100).select("a", "b")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of their group, columns unchanged."""
    copies = saved(near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(small_enough(copies), "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every row of ``documents``; ``kept`` marks one document of each."""
    docs = documents(spark, folder)
    return near_duplicates(docs).withColumn("kept", F.col("doc_id") == F.col("component_id"))
