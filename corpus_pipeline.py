"""Preparing a training corpus from the documents table, stage by stage.

Each stage takes (spark, docs, tables_dir), works on all rows that the stage
before it kept, and returns a DataFrame; all but the last return documents.
`run` stores every stage's rows in the shared folder before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from civicflow.llm.languages import learn, with_known_language
from civicflow.llm.mixing import mixed
from civicflow.llm.near_copies import without_near_copies
from civicflow.llm.packing import pack_documents
from civicflow.llm.personal_data import without_personal_data
from civicflow.llm.storage import read_documents, stored


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are in no language learned from the labelled ones."""
    return with_known_language(docs, *learn(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, which share four
    fifths of their word runs or more."""
    return without_near_copies(docs, percent=80)


def anonymous(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return without_personal_data(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or thins each source's documents to meet its weight."""
    return mixed(docs, weights=[5, 2, 1])


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' token ids into sequences of 4096."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=2)


STAGES = [
    ("languages", known_languages),
    ("near copies", one_of_each),
    ("personal data", anonymous),
    ("source weights", weighted_sources),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
