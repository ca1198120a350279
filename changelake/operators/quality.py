"""Declared column checks on models; a check passes when it returns no rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str, count_name: str = "n_records") -> DataFrame:
    """Every non-null value of ``column`` seen on more than one row, with its count."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null."""
    return df.where(F.col(column).isNull())


def run_checks(models: Mapping[str, DataFrame], spec: Mapping[str, Mapping[str, Sequence[str]]]) -> DataFrame:
    """Run declared checks and report one row per (model, column, check).

    ``spec`` maps model -> column -> check names (``unique``, ``not_null``).
    Each check is its own aggregate query; the reports are unioned so all
    checks appear even when some fail.
    """
    reports = []
    for model, columns in spec.items():
        df = models[model]
        for column, checks in columns.items():
            for check in checks:
                if check == "unique":
                    failures = check_unique(df, column).agg(F.count(F.lit(1)).alias("failures"))
                elif check == "not_null":
                    failures = df.agg(F.count_if(F.col(column).isNull()).alias("failures"))
                else:
                    raise ValueError(f"unknown check {check!r}")
                reports.append(failures.select(
                    F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    F.lit(check).alias("check_name"), F.col("failures").cast("long").alias("failures"),
                    (F.col("failures") == 0).alias("passed")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def key_report(df: DataFrame, key: str) -> DataFrame:
    """One row: ``model_rows``, ``unique_failures`` (distinct keys on several rows) and ``not_null_failures`` (rows without a key)."""
    per_key = df.groupBy(key).agg(F.count("*").alias("n"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return per_key.agg(total(F.col("n")).alias("model_rows"),
                       F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("unique_failures"),
                       total(F.when(F.col(key).isNull(), F.col("n"))).alias("not_null_failures"))


def broken_references(df: DataFrame, references: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row: ``relationship_failures``, the rows whose column names no existing key, summed over columns.

    ``references`` maps a column to the table and key that it refers to.  Equal
    references are counted before the join, so a frequent one is one row of it.
    """
    missing = [df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("key")).agg(F.count("*").alias("n"))
               .join(table.select(F.col(key).alias("key")), "key", "left_anti") for c, (table, key) in references.items()]
    return reduce(DataFrame.unionByName, missing).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("relationship_failures"))
