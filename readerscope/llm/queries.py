"""The operators applied to whole tables of a folder, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerscope.llm import contamination, html_text, language, near_duplicates, near_vectors, packing, personal_data, token_files, toxicity
from readerscope.llm.tokens import read_vocabulary
from readerscope.sources import new_workspace


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document with the smallest doc_id of its group of near-duplicates."""
    return near_duplicates.link_near_duplicates(_table(spark, folder, "documents")).drop("text_hash")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each (document, benchmark item) where the document contains the item."""
    found = contamination.find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "n_shared", "n_item",
                        (F.col("n_shared") / F.col("n_item")).alias("containment"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in each document."""
    kinds = ("email", "ip", "card", "phone")
    found = F.col("spans")
    return personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", *[personal_data.count_kind(found, k).alias(f"n_{k}") for k in kinds],
        F.sha2(personal_data.list_spans(found, kinds), 256).alias("base_sha256"),
        personal_data.list_spans(found).alias("spans"),
        F.transform(found, lambda s: s["score"]).alias("scores"))


def is_held_out(doc_id: str = "doc_id"):
    """A fifth of all ids, by a checksum; labels of these documents are kept for measuring."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document; a fifth of the labels stays out of training."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, _table(spark, folder, "labels"), ~is_held_out())
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each piece of each document in sequences of at most 2,048 tokens."""
    pieces = packing.tokenize_pieces(_table(spark, folder, "documents"), read_vocabulary("byte_bpe_50k.json"))
    return packing.pack(pieces)


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page and its length in characters."""
    return html_text.extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to a token file and read back: where each lies in it and what it holds."""
    path = f"{new_workspace(spark, 'tokens')}/documents"
    token_files.write_tokens(_table(spark, folder, "documents"), path, read_vocabulary("word_bpe_49k.json"), end_id=2)
    return token_files.read_tokens(spark, path)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One row per vector with its number of near-duplicates and the smallest vec_id of its group."""
    return near_vectors.link_near_vectors(_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a fifth of the documents stays out of training."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs, ~is_held_out())
    return language.identify(docs.select("doc_id", "text"), model).select(
        "row.doc_id", F.coalesce(is_held_out("row.doc_id"), F.lit(False)).alias("held_out"), "lang_pred", "score")
