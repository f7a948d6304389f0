"""Benchmark decontamination: find benchmark items in documents, also slightly edited ones.

Edit distance is hard to index, so short windows of words are embedded first: a random
walk reads a window, repeating or passing each word by a random bit that depends on the
word (the CGK embedding). Windows within few edits then agree in most places of the
embedding, and keys made of a few sampled places (bit sampling) find them. Several walks
and samples per window, and several windows per item, bring recall close to 1 for the
edits that count as a leak. A candidate is confirmed by the exact edit distance between
the item and the best matching part of the text around it.

Windows are sized by item: every item long enough for a size has all its windows of that
size indexed, while documents are read at every few words only, so that each copy of an
item holds at least one window that is read.

Documents never leave their task. The items are a stated query set; they go to the
tasks in blocks of bounded size. Items with fewer than ``SHORTEST`` words are too short to
tell an edited copy from a common phrase: only exact copies of their words are found, by a
hash of the whole item read at every word. Null or empty texts hold no items. Repeated rows give repeated results, and other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftboard.llm.common import documents, saved, small_enough
from shiftboard.llm.words import mixed, shingle_hashes, word_hashes, word_positions
from shiftboard.sources.tables import read_table

#: Words per window, and the distance between two windows read in a document.
SIZES = ((16, 8), (8, 4))
SHORTEST = 11
#: Random walks, keys per walk, and sampled places per key: one from each sixth of the embedding.
WALKS, KEYS, PLACES = 2, 3, 6
#: An item counts as leaked up to this many edits per character.
MAX_EDITS = 0.15
#: Keys of items that hold fewer distinct places of the window match too much and are left out.
LEAST_READ = 5
BLOCK_ITEMS = 10_000
BATCH_WORDS = 1 << 16

LEAKS = "doc_id long, item_id long, edits long, at_word long"


def size_of(n_words: int) -> tuple[int, int]:
    """The largest window of which one read in any document lies wholly inside an item of ``n_words``."""
    return next((size, step) for size, step in SIZES if size + step - 1 <= n_words)


def window_keys(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``WALKS`` * ``KEYS`` keys, one row each, of the windows of ``size`` words at ``starts``.

    Also the number of different places of the window that each key has read.
    """
    steps = 2 * size
    random = np.random.default_rng(size)
    keys, read = [], []
    for walk in range(WALKS):
        bits = mixed(words + np.uint64(walk + 1))
        sampled = ((np.arange(PLACES) + random.random((KEYS, PLACES))) * steps / PLACES).astype(int)
        own = np.full((KEYS, len(starts)), len(keys) * 64 + size, dtype=np.uint64)
        own += np.arange(KEYS, dtype=np.uint64)[:, None]
        places, last = np.zeros(own.shape, dtype=np.int8), np.full(own.shape, -1)
        at, end = starts.copy(), starts + size
        for step in range(sampled.max() + 1):
            inside = at < end
            here = np.minimum(at, end - 1)
            for key in np.flatnonzero((sampled == step).any(axis=1)):
                own[key] = mixed(own[key] + np.where(inside, words[here], np.uint64(0)))
                places[key] += inside & (here != last[key])
                last[key] = here
            at += ((bits[here] >> np.uint64(step)) & np.uint64(1)).astype(at.dtype)
        keys.extend(own)
        read.extend(places)
    return np.array(keys), np.array(read)


class ItemIndex:
    """Window keys of a block of benchmark items, for one window size."""

    def __init__(self, items: list[tuple[int, str]], size: int):
        keys, owners, offsets = [], [], []
        for number, (_, text) in enumerate(items):
            words = word_hashes(text)
            if len(words) >= SHORTEST and size_of(len(words))[0] == size:
                starts = np.arange(len(words) - size + 1)
                found, read = window_keys(words, starts, size)
                row, column = np.nonzero(read >= LEAST_READ)
                keys.append(found[row, column])
                owners.append(np.full(len(row), number))
                offsets.append(starts[column])
        keys, owners, offsets = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (keys, owners, offsets))
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners, self.offsets = keys[order].astype(np.uint64), owners[order], offsets[order]
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.keys >> np.uint64(44)] = True

    def candidates(self, words: np.ndarray, starts: np.ndarray, size: int) -> set[tuple[int, int]]:
        """Item number and the word at which the item would start, for each window that shares a key."""
        if not len(self.keys) or not len(starts):
            return set()
        keys, _ = window_keys(words, starts, size)
        row, column = np.nonzero(self.maybe[keys >> np.uint64(44)])
        wanted = keys[row, column]
        first, last = (np.searchsorted(self.keys, wanted, side=side) for side in ("left", "right"))
        found = set()
        for i in np.flatnonzero(last > first):
            for entry in range(first[i], last[i]):
                found.add((int(self.owners[entry]), int(starts[column[i]] - self.offsets[entry])))
        return found


class ShortItems:
    """Hashes of all words of the items with fewer than ``SHORTEST``, by number of words."""

    def __init__(self, items: list[tuple[int, str]]):
        self.numbers: dict[int, dict[int, list[int]]] = {}
        for number, (_, text) in enumerate(items):
            words = word_hashes(text)
            if 0 < len(words) < SHORTEST:
                whole = int(shingle_hashes(words, len(words))[0])
                self.numbers.setdefault(len(words), {}).setdefault(whole, []).append(number)
        self.hashes = {size: np.array(list(known), dtype=np.uint64) for size, known in self.numbers.items()}

    def found(self, words: np.ndarray) -> dict[int, int]:
        """Number of each item in a text of these ``words``, and the word at which it first starts."""
        first: dict[int, int] = {}
        for size, known in self.hashes.items():
            if len(words) >= size:
                runs = shingle_hashes(words, size)
                for at in np.flatnonzero(np.isin(runs, known)):
                    for number in self.numbers[size][int(runs[at])]:
                        first.setdefault(number, int(at))
        return first


def fewest_edits(item: bytes, text: bytes) -> int:
    """Edit distance between ``item`` and the part of ``text`` nearest to it.

    All rows of a column of the distance table are kept as bits of two numbers: where
    the distance rises and where it falls.
    """
    last = 1 << (len(item) - 1)
    places: dict[int, int] = {}
    for i, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << i
    rises, falls, distance = 2 * last - 1, 0, len(item)
    best = distance
    for char in text:
        equal = places.get(char, 0)
        across = equal | falls
        down = (((equal & rises) + rises) ^ rises) | equal
        up = falls | ~(down | rises)
        less = rises & down
        distance += bool(up & last) - bool(less & last)
        best = min(best, distance)
        up, less = up << 1, less << 1
        rises, falls = (less | ~(across | up)) & (2 * last - 1), up & across & (2 * last - 1)
    return best


def plain_words(text: str, first: int = 0, count: int | None = None) -> bytes:
    """``count`` words of ``text`` from number ``first`` on, in lower case with single spaces."""
    data, starts, ends = word_positions(text)
    last = len(starts) if count is None else min(len(starts), first + count)
    first = max(0, first)
    return b" ".join(data[starts[first] : ends[last - 1]].tobytes().split()) if last > first else b""


def leaks(docs: DataFrame, items: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """doc_id, item_id, edits and at_word for each item of ``items`` (item_id, text) found in a row of ``docs``."""
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    blocks = -(-items.count() // BLOCK_ITEMS) or 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        part = block_leaks(docs, [tuple(row) for row in rows], max_edits)
        found = part if found is None else found.unionAll(part)
    return found


def block_leaks(docs: DataFrame, items: list[tuple[int, str]], max_edits: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = shared.value
        indexes = {size: ItemIndex(items, size) for size, _ in SIZES}
        short = ShortItems(items)
        plain = [plain_words(text) for _, text in items]

        def confirmed(texts: list[tuple[int, str]], words: list[np.ndarray]) -> Iterator[tuple]:
            """Leaks in a run of texts whose words are looked up together."""
            ends = np.cumsum([len(w) for w in words])
            begins = ends - [len(w) for w in words]
            together = np.concatenate(words)
            for size, step in SIZES:
                starts = [np.arange(b, e - size + 1, step) for b, e in zip(begins, ends) if e - b >= size]
                near = indexes[size].candidates(together, np.concatenate(starts) if starts else np.zeros(0, int), size)
                best: dict[tuple[int, int], tuple[int, int]] = {}
                for number, at in sorted(near):
                    n_words = plain[number].count(b" ") + 1
                    middle = min(max(at + n_words // 2, 0), len(together) - 1)
                    place = int(np.searchsorted(ends, middle, side="right"))
                    if best.get((place, number), (1,))[0] == 0:
                        continue
                    slack = 2 + n_words // 5
                    first = int(at - begins[place])
                    part = plain_words(texts[place][1], first - slack, n_words + 2 * slack)
                    edits = fewest_edits(plain[number], part)
                    if edits <= max_edits * len(plain[number]):
                        best[place, number] = min(best.get((place, number), (edits, first)), (edits, first))
                for (place, number), (edits, first) in best.items():
                    yield texts[place][0], items[number][0], edits, max(first, 0)

        for batch in batches:
            texts, words, size, rows = [], [], 0, []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                texts.append((doc_id, text))
                words.append(word_hashes(text))
                rows.extend((doc_id, items[number][0], 0, at) for number, at in short.found(words[-1]).items())
                size += len(words[-1])
                if size >= BATCH_WORDS:
                    rows.extend(confirmed(texts, words))
                    texts, words, size = [], [], 0
            if size:
                rows.extend(confirmed(texts, words))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits", "at_word"]).astype({"doc_id": "Int64"})

    return docs.where("text IS NOT NULL").select("doc_id", "text").mapInPandas(search, LEAKS)


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, columns unchanged."""
    text_key = F.xxhash64("text")
    leaked = leaks(docs.select(text_key.alias("doc_id"), "text"), items).select(F.col("doc_id").alias("leaked")).distinct()
    leaked = saved(leaked, "leaked-texts")
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.join(small_enough(leaked), F.xxhash64("doc.text") == F.col("leaked"), "left_anti").select("doc.*")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of ``benchmark`` found in every row of ``documents``."""
    return leaks(documents(spark, folder), read_table(spark, folder, "benchmark"))
