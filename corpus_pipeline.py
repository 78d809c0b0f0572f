"""From raw documents to packed training sequences.

Five stages, each written as Parquet and read again by the next: toxic documents go, one document of each
group of near-duplicates stays, documents with benchmark items go, personal data is masked, and what is left is
packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readerscope.llm import contamination, near_duplicates, packing, personal_data, toxicity
from readerscope.llm.queries import is_held_out
from readerscope.llm.tokens import read_vocabulary
from readerscope.sources import checkpointed, new_workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under one half."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~is_held_out())
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return toxicity.score(rows, model).filter("toxicity < 0.5").select("row.*")


#: Jaccard similarity, in a hundred, from which two documents of the corpus count as near-duplicates.
NEAR_PERCENT = 80


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; repeated rows stay once."""
    found = checkpointed(near_duplicates.link_near_duplicates(docs, NEAR_PERCENT).select("doc_id", "text_hash", "kept"))
    # Only rows that occur more than once are compared as a whole.
    repeated = checkpointed(found.filter("kept").groupBy("doc_id", "text_hash").count().filter("count > 1").drop("count"))
    dropped = found.filter("not kept").select("doc_id", "text_hash").distinct()
    docs = docs.alias("doc")

    def same(rows: str) -> Column:
        return F.col("doc.doc_id").eqNullSafe(F.col(f"{rows}.doc_id")) & F.xxhash64("doc.text").eqNullSafe(F.col(f"{rows}.text_hash"))

    if repeated.isEmpty():
        return docs.join(dropped.alias("gone"), same("gone"), "left_anti")
    once = docs.join(repeated.alias("twice"), same("twice"), "left_semi").distinct()
    return docs.join(dropped.unionByName(repeated).alias("gone"), same("gone"), "left_anti").unionByName(once)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return contamination.without_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return packing.pack(packing.tokenize_pieces(docs, read_vocabulary("byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_items", drop_benchmark_items),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; what each stage returns is kept in a new shared folder."""
    folder = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
