"""Prepare a training corpus: identify languages, drop near duplicates, mix sources, encode.

Each stage takes (spark, docs, data_dir) and works on all that the stage before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import encode_documents
from quarry.llm.languages import fit_languages, identify_languages, with_letters
from quarry.llm.mixing import mix_sources, mixed_documents
from quarry.llm.near_duplicates import without_near_duplicates
from quarry.llm.scratch import stored
from quarry.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give documents without a language label the language of their text, and drop those without any letter.

    Without a labelled document there is no language to learn, and all documents with a letter stay as they are.
    """
    model = fit_languages(docs)
    if not model[0]:
        return with_letters(docs)
    found = identify_languages(docs, model).where("score > 0")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return without_near_duplicates(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return mixed_documents(docs, mix_sources(docs))


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add BPE token ids and their decoded text."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("languages", known_language), ("near duplicates", distinct_documents), ("mix", weighted_sources), ("encode", encoded_documents)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each stored before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
