"""From raw documents to packed training sequences: the corpus jobs in order, each on what the one before kept.

    python corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER

Each stage takes (spark, docs, tables_folder) and returns a DataFrame, which is written and
read back as the next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession

from shiftboard.llm.boilerplate_lines import without_boilerplate
from shiftboard.llm.common import documents, saved
from shiftboard.llm.decontamination import without_leaks
from shiftboard.llm.near_duplicates import one_of_each_group
from shiftboard.llm.packing import packed
from shiftboard.llm.quality_rules import good_documents
from shiftboard.session import build_session
from shiftboard.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many sources share."""
    return without_boilerplate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of all remaining documents into training sequences, token ids included."""
    return packed(docs, os.environ["TOKENIZER_DIR"], with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", remove_boilerplate),
    ("near-duplicate dedup", drop_near_copies),
    ("benchmark decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
