"""From crawled documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and reads what the one before it kept, which is a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.common import number_by_file, read_table, stored, tokenizer_text
from huddle.llm.exact_duplicates import drop_exact_duplicates
from huddle.llm.language_id import UNKNOWN, fit_language_model, identify_language
from huddle.llm.mixing import take_mix
from huddle.llm.near_duplicates import drop_near_duplicates
from huddle.llm.packing import pack_documents


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a language; what has no words of any goes.

    If no document is labelled, there is no language to choose from, and all texts with a letter stay.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = identify_language(docs, model)
    return told.where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_exact_duplicates(number_by_file(docs))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return drop_near_duplicates(number_by_file(docs))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(number_by_file(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of training sequences."""
    return pack_documents(docs, tokenizer_text("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_near_copy),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each result is stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
