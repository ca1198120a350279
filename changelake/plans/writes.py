"""Jobs that keep stored tables: writes by key, and full refreshes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.cells import cell_value
from changelake.operators.history import write_effects
from changelake.operators.state import TS, apply_writes, state_summary
from changelake.plans.common import SHOP_TABLES, landed
from changelake.plans.inventory import CUSTOMER_COLUMNS
from changelake.session import new_run_dir
from changelake.sinks.stored import StoredTable
from changelake.sinks.tables import materialize_table
from changelake.sources.tables import read_table


def replay_log(log: DataFrame, key: str, columns: Sequence[str], target: str, batches: int = 4) -> StoredTable:
    """Write a change log's events by key to the stored table below ``target``, in ``batches`` of equal time.

    Each batch reads its own part of the log and rewrites only the buckets
    whose keys it touches.
    """
    spark = log.sparkSession
    schema = log.limit(0).select(*[cell_value(c).alias(c) for c in [key, *columns]]).schema
    table = StoredTable.create(spark, target, schema, [key])
    first, last = log.agg(F.min(TS), F.max(TS)).first()
    if first is None:
        return table
    borders = [first + (last + 1 - first) * k // batches for k in range(batches + 1)]
    for start, end in pairwise(borders):
        part = log.where((F.col(TS) >= start) & (F.col(TS) < end))
        writes = materialize_table(state_summary(part, key, columns), new_run_dir(spark, "writes"))
        table.write_keys(writes, lambda rows: apply_writes(rows, writes, key, columns))
    return table


def replay_shop_writes(spark: SparkSession, root: str) -> DataFrame:
    """Replay the shop's inserts, updates and deletes into three stored tables; events by operation and effect."""
    target = new_run_dir(spark, "shop_tables")
    report = None
    for name, (key, columns) in SHOP_TABLES.items():
        log = landed(spark, root, name)
        replay_log(log, key, columns, f"{target}/{name}")
        effects = write_effects(log, key, columns).groupBy("op", "effect").agg(F.count("*").alias("events")) \
            .select(F.lit(name).alias("target_table"), "op", "effect", "events")
        report = report.unionByName(effects) if report else effects
    return report


def refresh_inventory_tables(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the stored inventory tables from each day's export; rows before and after each run.

    Readers see a table's old rows until all new ones are written.
    """
    target = new_run_dir(spark, "inventory_tables")
    extracts = read_table(spark, root, "inv_customer_extracts")
    customers = extracts.select("extract_day", "id", *CUSTOMER_COLUMNS).distinct()
    exports = {"products": read_table(spark, root, "inv_products"), "products_on_hand": read_table(spark, root, "inv_on_hand")}
    report = []
    for day, in extracts.select("extract_day").distinct().orderBy("extract_day").collect():
        of_day = {"customers": customers.where(F.col("extract_day") == F.lit(day)).drop("extract_day"), **exports}
        for name, rows in of_day.items():
            table = StoredTable.create(spark, f"{target}/{name}", rows.schema)
            before = table.read().count()
            table.replace(rows)
            report.append((day, name, before, table.read().count()))
    return spark.createDataFrame(report, "run_day date, table_name string, rows_before long, rows_after long")
