"""The corpus operators applied to the tables of a folder, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.byte_bpe import encode_texts
from changelake.llm.clustering import cluster_vectors
from changelake.llm.common import documents
from changelake.llm.fingerprints import as_text, compare_with_edits
from changelake.llm.html_text import extract_text
from changelake.llm.line_dedup import drop_shared_lines
from changelake.llm.near_dedup import shingle_components
from changelake.llm.packing import pack_documents, with_checksums
from changelake.llm.passage_dedup import drop_repeated_passages
from changelake.llm.quality import judge_quality
from changelake.llm.set_join import join_similar
from changelake.llm.token_files import read_token_files, token_digests, write_token_files
from changelake.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from changelake.session import new_run_dir
from changelake.sources.tables import read_table


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per document, what the removal of lines found in three documents or more leaves."""
    kept = drop_shared_lines(documents(spark, root))
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def packing(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return with_checksums(pack_documents(documents(spark, root))).withColumnRenamed("id", "doc_id")


def token_output(spark: SparkSession, root: str) -> DataFrame:
    """Entropy-coded token files of all documents, written, read back and summed up per document."""
    path = new_run_dir(spark, "token_files")
    write_token_files(documents(spark, root), path)
    return token_digests(read_token_files(spark, path)).withColumnRenamed("id", "doc_id")


def byte_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    coded = encode_texts(documents(spark, root))
    return coded.select(F.col("id").alias("doc_id"), (F.octet_length("ids") / 2).cast("long").alias("n_tokens"),
                        F.sha2("decimal", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = judge_quality(documents(spark, root), measures=counts)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(F.col("id").alias("doc_id"), *counts, base_failed.alias("base_failed"), "kept")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with how near they are to each other and to the next document."""
    compared = compare_with_edits(documents(spark, root))
    return compared.select(F.col("id").alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                           as_text(F.col("fingerprint")).alias("fingerprint"),
                           as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next")


def near_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles; the first of each group is kept."""
    grouped = shingle_components(documents(spark, root), size=4)
    return grouped.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                          (F.col("id") == F.col("component")).alias("kept"))


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per document, what the removal of every 200-byte string that occurs twice leaves."""
    cut = drop_repeated_passages(documents(spark, root))
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def held_out() -> F.Column:
    """Whether a document belongs to the fifth that the toxicity model never learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> ToxicityModel:
    return train_toxicity(docs, read_table(spark, root, "labels").where(~held_out()))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs = documents(spark, root)
    scored = score_toxicity(docs, toxicity_model(spark, docs, root)).select(F.col("id").alias("doc_id"), "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def html_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page, without what surrounds it."""
    found = extract_text(read_table(spark, root, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def shingle_join(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share four fifths of their five-word shingles, by an exact join."""
    joined = join_similar(documents(spark, root))
    return joined.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding after five rounds of moving centroids."""
    found = cluster_vectors(read_table(spark, root, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2("centroid", 256).alias("centroid_sha256"))
