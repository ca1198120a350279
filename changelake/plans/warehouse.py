"""The whole warehouse run: all models of the shop, then checks of their keys and references."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.operators.quality import broken_references, key_report
from changelake.operators.state import current_state
from changelake.operators.transforms import stage_changes
from changelake.plans.common import MODEL_TZ, SHOP_TABLES, landed
from changelake.session import new_run_dir
from changelake.sinks.tables import materialize_table

# Columns of the orders model and the models whose keys they name.
ORDER_REFERENCES = {"customer_id": "customers", "product_id": "products"}


def build_shop_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Write the staging and current tables of customers, products and orders, and report the checks on each.

    No model needs another, so all are built side by side.  Checks read the
    written tables, and a check that fails stops nothing.
    """
    target, models = new_run_dir(spark, "warehouse"), {}
    for table, (key, columns) in SHOP_TABLES.items():
        log = landed(spark, root, table)
        models[f"{table}_raw"] = key, stage_changes(log, [key, *columns], MODEL_TZ)
        models[table] = key, current_state(log, key, columns)
    with ThreadPoolExecutor(len(models)) as pool:
        written = dict(zip(models, pool.map(lambda name: materialize_table(models[name][1], f"{target}/{name}"), models)))
    keys = reduce(DataFrame.unionByName, [
        key_report(written[name], key).select(F.lit(name).alias("model"), "*") for name, (key, _) in models.items()])
    references = broken_references(written["orders"], {c: (written[t], SHOP_TABLES[t][0]) for c, t in ORDER_REFERENCES.items()})
    reports = keys.join(references.withColumn("model", F.lit("orders")), "model", "left")
    failures = ["unique_failures", "not_null_failures", "relationship_failures"]
    passed = reduce(lambda a, b: a & b, [F.coalesce(F.col(f), F.lit(0)) == 0 for f in failures])
    return reports.select("model", "model_rows", *failures, passed.alias("passed"))
