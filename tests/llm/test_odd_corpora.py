"""Corpus jobs on null and repeated ids, clashing columns and other scripts. All texts are made up."""

import os
import random
import re
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from shiftboard.llm import decontamination, near_duplicates, packing, quality_rules

WORDS = ["kasa", "lovi", "miren", "tordal", "the", "and", "sumi", "bera", "nolt", "pirva", "gesto", "halim"]


def prose(seed, n_words):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) if i % 6 else "the" for i in range(n_words))


def test_sequences_have_no_gaps_with_repeated_and_missing_ids(spark, scratch):
    texts = [prose(i, 30 * (i % 9) + 1) for i in range(60)]
    rows = [(i if i % 3 else None, t) for i, t in enumerate(texts)] + [(1, t) for t in texts[:9]] + [(5, "same")] * 20 + [(6, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    folder = os.environ["TOKENIZER_DIR"]
    found = packing.packed_documents(spark, scratch).toPandas()
    with_ids = packing.packed(spark.read.parquet(f"{scratch}/documents.parquet"), folder, 128, with_ids=True).toPandas()
    for table, length in ((found, 1024), (with_ids, 128)):
        for _, sequence in table.groupby("sequence_id"):
            sequence = sequence.sort_values("offset")
            assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= length

    library = Tokenizer.from_file(os.path.join(folder, f"{packing.VOCABULARY}.json"))
    ids = [[*library.encode(t or "", add_special_tokens=False).ids, 0] for _, t in rows]
    whole = sorted((len(i), zlib.crc32(np.array(i, dtype="<u4").tobytes())) for i in ids if len(i) <= 1024)
    assert sorted(zip(found.length, found.ids_crc32)) == whole
    pieces = sorted(tuple(i[at : at + 128]) for i in ids for at in range(0, len(i), 128))
    assert sorted(map(tuple, with_ids.ids)) == pieces


def test_words_with_nul_characters_are_words_of_their_own(spark):
    text = prose(3, 60)
    table = spark.createDataFrame([(0, text), (1, re.sub(r"\b(\w+)", "\\1\0", text))], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(table).collect()} == {0, 1}


def test_columns_of_the_documents_do_not_clash(spark):
    schema = "doc_id long, text string, leaked long, doc string, item_id long"
    item = prose(77, 30)
    table = spark.createDataFrame([(1, f"a {item}", 5, "x", 1), (2, "clean", None, None, None)], schema)
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = decontamination.without_leaks(table, items)
    assert left.columns == table.columns and [r.doc_id for r in left.collect()] == [2]


def test_other_scripts_need_no_latin_stop_words(spark):
    rng = random.Random(1)
    russian = " ".join("".join(rng.choice("абвгдежзиклмн") for _ in range(6)) for _ in range(200))
    latin = " ".join("".join(rng.choice("bcdfgaeiou") for _ in range(6)) for _ in range(200))
    table = spark.createDataFrame([(1, russian), (2, latin), (3, latin + " oraz" * 3)], "doc_id long, text string")
    assert {r.doc_id for r in quality_rules.good_documents(table).collect()} == {1}
    own = quality_rules.judged(table, stop_words=[*quality_rules.STOP_WORDS, "oraz", *latin.split()[::9]]).where("kept")
    assert {r.doc["doc_id"] for r in own.collect()} == {1, 2, 3}


def test_pipeline_from_documents_to_sequences(spark, scratch):
    rows = [(i, f"{prose(i, 150)} and the", "en", f"s{i % 4}", None) for i in range(40)]
    rows += [(100, rows[3][1], "en", "s1", None), (101, None, None, None, None), (102, "short", "en", "s1", None)]
    item = prose(5, 150)[:300].rsplit(" ", 1)[0]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for name, docs in (("full", rows), ("empty", [])):
        spark.createDataFrame(docs, schema).write.parquet(f"{scratch}/{name}/documents.parquet")
        spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/{name}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, f"{scratch}/full")
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(range(40)) - {5}
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0
