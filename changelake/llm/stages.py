"""Pipeline stages over a documents table: each takes (spark, docs, root) and returns a DataFrame.

All but packing return the columns of ``docs``, with changed texts and their lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.common import join_small, staged, unpacked_rows
from changelake.llm.line_dedup import drop_shared_lines
from changelake.llm.near_dedup import shingle_components
from changelake.llm.packing import pack_documents, with_checksums
from changelake.llm.passage_dedup import drop_repeated_passages
from changelake.llm.queries import toxicity_model
from changelake.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score under one half for toxicity."""
    scored = score_toxicity(docs, toxicity_model(spark, docs, root))
    return unpacked_rows(scored.where("score < 0.5"), docs.columns, "text", "text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document without the lines that three or more documents share, save in the last of these."""
    return unpacked_rows(drop_shared_lines(docs), docs.columns, "text", "kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near copies; texts without words and rows without an id stay."""
    copies = staged(shingle_components(docs).where("id <> component").select(F.col("id").alias("doc_id")).distinct(), "near_copies")
    return join_small(docs, copies, "doc_id", [], "left_anti").select(docs.columns)


def drop_repeated_passages_of(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document without passages of 200 bytes or more that occur elsewhere; divided characters go too."""
    return unpacked_rows(drop_repeated_passages(docs), docs.columns, "text", "kept_text")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return with_checksums(pack_documents(docs)).withColumnRenamed("id", "doc_id")
