"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake.llm import stages
from changelake.llm.common import documents, staged

# Each stage takes (spark, docs, root) and works on all that the stage before it kept.
STAGES = [
    ("toxicity", stages.drop_toxic),
    ("line_dedup", stages.drop_repeated_lines),
    ("near_dedup", stages.drop_near_copies),
    ("passage_dedup", stages.drop_repeated_passages_of),
    ("packing", stages.pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``, each written to the shared folder and read back."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name)
    return docs
