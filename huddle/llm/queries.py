"""Jobs of this package over the tables in a folder, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm import (exact_duplicates, language_id, license_scan, lm_scoring, mixing, near_duplicates, neighbours,
                        packing, phrases, quality, token_counts, toxicity, vector_codes)
from huddle.llm.common import read_table, tokenizer_text


def _remainder(of: int) -> F.Column:
    """A document's fold from its id; documents without one are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of, F.lit(0))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", _remainder(4) == 2)
    model = language_id.fit_language_model(docs.where("not held_out"))
    return language_id.identify_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.mix_sources(read_table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_text("word_bpe_49k.json"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of every document: 0 for poor text, 1 for good but toxic text, 2 for good text."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    rated = labels.withColumn("grade", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
                              .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2))
    model = quality.fit_quality_model(docs, rated, "grade")
    return quality.grade_texts(docs.select("doc_id", "text"), model, reach=1).drop("text")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 512 tokens."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_text("byte_bpe_50k.json")).drop("text")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(_remainder(3) != 1))
    scored = docs.select("doc_id", (_remainder(3) == 1).alias("held_out"), "text")
    return toxicity.score_toxicity(scored, model).drop("text")


def document_fluency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on the corpus."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    vocabulary = lm_scoring.build_vocabulary(lm_scoring.count_words(docs))
    return lm_scoring.score_fluency(docs, vocabulary, lm_scoring.fit_network(docs, vocabulary)).drop("text")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which one of each group stays."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return exact_duplicates.exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near copies of every document and its number of links."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs).select("doc_id", "class_id", "class_size", "links", "kept")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses that every document names, and where."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return license_scan.summarise_licenses(docs).drop("text")


def language_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return phrases.collocations(read_table(spark, sf_dir, "documents"))


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A code of eight bytes for every embedding, with its error."""
    return vector_codes.compress_vectors(read_table(spark, sf_dir, "embeddings"))
