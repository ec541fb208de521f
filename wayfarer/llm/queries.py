"""The operators applied to a folder of tables, each function taking (spark, tables_dir).

The folder holds documents(doc_id, text, lang, source, n_chars),
labels(doc_id, quality, toxic), benchmark(item_id, text),
embeddings(vec_id, embedding) and pages(page_id, url, html), each as
``<name>.parquet``. Every function reads its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm import (
    decontamination, exact_copies, lexical_search, licenses, main_text, maxent, near_duplicates, nearest, packing,
    quality, repeats, token_counts, word_runs,
)
from wayfarer.session import table


def good_documents(labels: DataFrame) -> DataFrame:
    """(doc_id, accepted) from labels: good quality and not toxic; a missing label does not speak against a document."""
    good = (F.coalesce("quality", F.lit(1)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return labels.where("quality is not null or toxic is not null").select("doc_id", good.alias("accepted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: (doc_id, evidence, host_rate, path_rate, score, accepted)."""
    docs = table(spark, tables_dir, "documents")
    weights = quality.fit_evidence(docs, good_documents(table(spark, tables_dir, "labels")))
    scores = quality.quality_scores(docs, weights)
    return scores.select("doc_id", "evidence", "host_rate", "path_rate", "score", "accepted")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document: (doc_id, class_id, n_links)."""
    return near_duplicates.near_duplicate_classes(table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences, measured in words and one end token each."""
    return packing.pack_texts(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items: (doc_id, item_id, containment)."""
    return decontamination.contaminated_documents(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    )


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without repeats, as a digest: (doc_id, n_bytes, n_removed, n_spans, kept_sha256)."""
    kept = repeats.without_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents: (doc_id, sentence, notice, license, saving, differences)."""
    return licenses.license_notices(table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram tokens of every document: (doc_id, n_tokens)."""
    return token_counts.token_counts(table(spark, tables_dir, "documents"), token_counts.read_vocabulary())


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every id divisible by 50: (query_id, rank, vec_id, score)."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest.top_matches(vectors, vectors.where("vec_id % 50 = 0"))


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents, learnt from nine tenths of them.

    Held out are the documents whose id, as text, has a CRC-32 divisible by ten.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return maxent.language_scores(docs.withColumn("held_out", held_out), "held_out")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page: (page_id, url, text, n_chars)."""
    return main_text.main_texts(table(spark, tables_dir, "pages"), main_text.fit_page_model())


def document_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of equal documents stays: (doc_id, keep_id, group_size, kept, text_sha256)."""
    return exact_copies.exact_copies(table(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best: (item_id, rank, doc_id, score)."""
    return lexical_search.ranked_matches(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest run of words of every document, and digests of all runs and of the text without repeats.

    (doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256): of the longest runs the
    first counts, then the one with the shortest period. ``runs_sha256`` covers a line ``start,length,period`` a run.
    """
    longest = F.expr(
        "array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))"
    )
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    found = word_runs.repeating_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
