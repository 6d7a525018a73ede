"""Prepares the documents of a training corpus in stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one
before it kept: toxic documents go, one document of each group of near
duplicates stays, documents that repeat benchmark passages go, personal data
gets surrogates, and the rest is encoded to token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, decontamination, near_duplicates, personal_data, toxicity
from tidemark.llm.jobs import read_table
from tidemark.llm.scratch import stored

PASSAGE_WORDS = 10
# Runs of ASCII letters and digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score under one half for toxicity; the classifier learns from the labelled documents."""
    model = toxicity.fit_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    toxic = toxicity.score_toxicity(docs, model).where("score >= 0.5").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group that shares four fifths of its five-word shingles."""
    groups = near_duplicates.near_duplicate_groups(docs, n=5, share=80)
    repeated = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without ten-word passages of the benchmark. Items of fewer words say too little to tell a document by."""
    items = read_table(spark, tables_dir, "benchmark").where(F.regexp_count("text", F.lit(WORD)) >= PASSAGE_WORDS)
    leaked = decontamination.find_contamination(docs, items, window=PASSAGE_WORDS).where("n_hit > 0").select("doc_id")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and their new lengths."""
    replaced = personal_data.replace_personal_data(docs, key="corpus")
    return replaced.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    encoder = spark.sparkContext.broadcast(bpe.Encoder(bpe.read_ranks(bpe.default_rank_file())))
    return bpe.encode_texts(docs, encoder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing what each keeps."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
