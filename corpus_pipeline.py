"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run``
writes it as Parquet in the shared checkpoint folder and hands what it reads
back to the next stage. All stages but the last return the columns of
``documents``; the last returns the sequences to train on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm import decontamination, near_duplicates, packing, quality, queries, repeats
from wayfarer.llm.skew import spread_join
from wayfarer.session import new_work_dir, table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, fitted on ``labels``, rejects."""
    weights = quality.fit_evidence(docs, queries.good_documents(table(spark, tables_dir, "labels")))
    return quality.quality_scores(docs, weights).where("accepted").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates, and one row of each id.

    Documents without an id are kept as they are.
    """
    classes = near_duplicates.near_duplicate_classes(docs)
    kept = classes.groupBy("doc_id").agg(F.min("class_id").alias("class_id")).where("doc_id = class_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def remove_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that repeat earlier text out of the documents; a document of which nothing is left goes."""
    cut = repeats.without_repeats(docs).where("n_removed = 0 or n_removed < n_bytes")
    text = F.when(F.col("n_removed") > 0, repeats.readable("kept")).otherwise(F.col("kept").cast("string"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    leaks = decontamination.contaminated_documents(docs, table(spark, tables_dir, "benchmark"))
    return spread_join(docs, leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated passage removal", remove_repeats),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("sequence packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs, folder = table(spark, tables_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
