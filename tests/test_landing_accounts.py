"""Exact dedup over restarts, accounts of landed messages, registered tables."""

import bisect
import os
import shutil

import pytest

from changelake.plans import legacy
from helpers import rows_of

MESSAGE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def test_registered_tables(spark, sf001, tmp_path):
    made = legacy.sync_registered_tables(spark, sf001, "registry_a", str(tmp_path / "a"))
    again = legacy.sync_registered_tables(spark, sf001, "registry_a", str(tmp_path / "a"))
    assert rows_of(again) == rows_of(made)
    columns = {(r.subject.split(".")[-1], r.column_name): (r.column_type, r.added_in_version) for r in made.collect()}
    assert columns["orders-value", "order_quantity"][0] == "bigint"
    assert columns["customers-value", "customer_email"][1] > columns["customers-value", "customer_name"][1] == 1


def test_tables_widen_without_rewriting_rows(spark, tmp_path):
    from changelake.sinks.tables import auto_create_table, sync_table
    from pyspark.sql.types import StructType

    declare = lambda ddl: sync_table(spark, "registry_b.items", StructType.fromDDL(ddl), str(tmp_path / "items"))
    assert declare("id int, name string")
    auto_create_table(spark.createDataFrame([(1, "a")], "id int, name string"), "registry_b.items")
    files = sorted(f for f in os.listdir(tmp_path / "items") if f.endswith(".parquet"))
    assert declare("id bigint, extra double, name int") and not declare("id bigint, extra double") and not declare("id int")
    assert spark.table("registry_b.items").dtypes == [("id", "bigint"), ("name", "string"), ("extra", "double")]
    assert sorted(f for f in os.listdir(tmp_path / "items") if f.endswith(".parquet")) == files
    auto_create_table(spark.createDataFrame([(1 << 40, "b", 0.5)], "id long, name string, extra double"), "registry_b.items")
    assert sorted(map(tuple, spark.table("registry_b.items").collect())) == [(1, "a", None), (1 << 40, "b", 0.5)]
