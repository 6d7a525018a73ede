"""The operators applied to whole tables: each job takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the Parquet tables ``documents`` (doc_id, text), ``benchmark``
(item_id, text), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id,
embedding), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn,
role, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    bpe, decontamination, filter_audit, learned_partitions, lexical_search, licences, near_duplicates, pages, personal_data, quality, toxicity, vector_search,
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to token ids and back; digests of both show that nothing was lost."""
    encoder = spark.sparkContext.broadcast(bpe.Encoder(bpe.read_ranks(bpe.default_rank_file())))
    decoded = bpe.decode_ids(bpe.encode_texts(read_table(spark, tables_dir, "documents"), encoder), encoder)
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats ten-word passages of the benchmark, and of which items."""
    found = decontamination.find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"), n=3, share=90)


def documents_without_personal_data(spark: SparkSession, tables_dir: str, key: str = "corpus") -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return personal_data.replace_personal_data(read_table(spark, tables_dir, "documents"), key)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a score of one half or more means toxic."""
    documents = read_table(spark, tables_dir, "documents")
    scored = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, read_table(spark, tables_dir, "labels")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; documents below 0.3 are poor."""
    documents = read_table(spark, tables_dir, "documents")
    scored = quality.score_quality(documents, quality.fit_quality(documents, read_table(spark, tables_dir, "labels")))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences that documents are or name in a line."""
    return licences.scan_licences(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others, on components in steps of 1/256."""
    parts = F.transform("embedding", lambda x: F.floor(F.col("scale") * x.cast("double")))
    vectors = read_table(spark, tables_dir, "embeddings").withColumn("scale", F.lit(256.0))
    usable = vectors.where(F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    return vector_search.top_products(usable.select(F.col("vec_id").alias("id"), parts.alias("vector")), F.col("id") % 50 == 0, k=5).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_texts(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source at every step of all their 120 orders."""
    return filter_audit.audit_text_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def approximate_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors by cosine found for every fiftieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return learned_partitions.nearest_neighbours(vectors, F.col("id") % 50 == 0, k=5).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return lexical_search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=50)
