"""Unit tests of the smaller operators: transforms, keyed mutations, sinks and column functions."""

import tempfile

import pytest
from pyspark.sql import functions as F

from changelake.functions import binary, time
from changelake.functions.cells import unwrap_cells
from changelake.operators import envelopes, state, transforms
from changelake.sinks import tables as sinks
from changelake.sources.tables import lookup_keys, seed_table

CELL = "struct<value:string,deletion_ts:bigint,set:boolean>"


def test_envelope_unwrap_and_metadata(spark):
    # A made-up envelope row for the test.
    df = spark.createDataFrame(
        [("i", 5, ("customers", 7), (("A", None, True), None))],
        f"op string, ts_ms long, source struct<table:string, ts_ms:long>, "
        f"after struct<customer_id:{CELL}, customer_name:{CELL}>")
    tagged = transforms.add_change_metadata(df)
    rows = transforms.unwrap_envelope(tagged).collect()
    assert rows[0].asDict(recursive=True) == {
        "customer_id": {"value": "A", "deletion_ts": None, "set": True}, "customer_name": None,
        "__op": "i", "__table": "customers", "__source_ts_ms": 7}
    deleted = transforms.add_change_metadata(df.withColumn("op", F.lit("d")))
    assert transforms.unwrap_envelope(deleted, deletes="drop").count() == 0
    assert transforms.unwrap_envelope(tagged, deletes="drop").count() == 1
    flat = unwrap_cells(transforms.unwrap_envelope(tagged)).collect()[0]
    assert (flat.customer_id, flat.customer_name) == ("A", None)


def test_projection_helpers(spark):
    df = spark.createDataFrame([(1, (2, "x")), (None, (3, "y"))], "id int, data struct<a:int, b:string>")
    assert transforms.expand_struct(df, "data").columns == ["a", "b"]
    assert transforms.extract_field(df, "data").columns == ["data"]
    assert transforms.filter_equals(df, "id", 1).count() == 1
    assert transforms.filter_not_null(df, ["id"]).count() == 1
    assert transforms.rename_columns(df, {"id": "key"}).columns == ["key", "data"]
    assert transforms.flatten_structs(df).columns == ["id", "data_a", "data_b"]


def test_route_by_field_fans_out(spark):
    df = spark.createDataFrame([("orders",), ("orders_old",), (None,)], "t string")
    routes = {"orders": "a", "orders.*": "b"}
    got = sorted((r["t"], r["__target"]) for r in envelopes.route_by_field(df, "t", routes).collect()
                 if r["t"] is not None)
    assert got == [("orders", "a"), ("orders", "b"), ("orders_old", "b")]
    assert envelopes.route_by_field(df, "t", routes).where("t is null").first()["__target"] is None


def test_keyed_mutations(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    rows = spark.createDataFrame([(2, "B"), (3, "c")], "id int, v string")
    assert sorted(state.insert_rows(table, rows, ["id"]).collect()) == [(1, "a"), (2, "B"), (3, "c")]
    patch = spark.createDataFrame([(1, "z"), (9, "q")], "id int, v string")
    assert sorted(state.update_columns(table, patch, ["id"]).collect()) == [(1, "z"), (2, "b")]
    gone = spark.createDataFrame([(2,)], "id int")
    assert state.delete_keys(table, gone, ["id"]).collect() == [(1, "a")]
    assert lookup_keys(table, gone, ["id"]).collect() == [(2, "b")]


def test_apply_changes_onto_existing_table(spark):
    target = spark.createDataFrame([("A", "Ann"), ("B", "Bo")], "customer_id string, customer_name string")
    log = spark.createDataFrame(
        [(("A", None, True), ("Anna", None, True), "u", 5, 1), (("B", None, True), None, "d", 5, 2),
         (("C", None, True), ("Cy", None, True), "i", 5, 3)],
        f"customer_id {CELL}, customer_name {CELL}, __op string, __source_ts_ms long, __seq long")
    got = sorted(state.apply_changes(log, "customer_id", ["customer_name"], target=target).collect())
    assert got == [("A", "Anna"), ("C", "Cy")]


def test_convert_time_fields(spark):
    from datetime import datetime

    df = spark.createDataFrame([(datetime(2024, 1, 1, 0, 0, 0), 5)], "ts timestamp_ntz, n long")
    r = time.convert_time_fields(df, "+02:00").collect()[0]
    assert r.ts == "2024-01-01T02:00:00.000+02:00" and r.n == 5


def test_sinks_and_models(spark):
    root = tempfile.mkdtemp(prefix="sinks-")
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    first = sinks.materialize_model(df, "model_x", root)
    second = sinks.materialize_model(df.withColumn("v", F.lit("b")), "model_x", root)
    assert spark.table("model_x").collect() == [(1, "b")] and first.collect() == [(1, "a")]
    assert second.collect() == [(1, "b")]
    sinks.materialize_table(df, f"{root}/fixed")
    with pytest.raises(Exception):
        sinks.materialize_table(df, f"{root}/fixed")  # existing data is never replaced
    chained = sinks.chain_models(df, lambda d: d.withColumn("w", F.lit(1)), lambda d: d.where("w = 1"))
    assert chained.columns == ["id", "v", "w"]
    sinks.append_evolving(df, f"{root}/evolving")
    sinks.append_evolving(df.withColumn("extra", F.lit(2)), f"{root}/evolving")
    got = sorted((tuple(r) for r in sinks.read_evolving(spark, f"{root}/evolving").collect()),
                 key=lambda r: (r[2] is not None, r))
    assert got == [(1, "a", None), (1, "a", 2)]


def test_catalog_tables(spark):
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    schema = StructType([StructField("id", IntegerType()), StructField("v", StringType())])
    sinks.sync_table(spark, "shop_db.items", schema)
    sinks.auto_create_table(spark.createDataFrame([(1, "a")], schema), "shop_db.items")
    wider = StructType(schema.fields + [StructField("w", StringType())])
    sinks.sync_table(spark, "shop_db.items", wider)
    assert spark.table("shop_db.items").columns == ["id", "v", "w"]
    sinks.auto_create_table(spark.createDataFrame([(True, 2)], "x boolean, id int"), "shop_db.items")
    assert sorted(spark.table("shop_db.items").collect()) == [(1, "a", None, None), (2, None, None, True)]
    assert seed_table(spark, [(1, "x")], "id int, v string").count() == 1


def test_avro_reader_types(spark):
    import avro_bytes
    from changelake.operators.frames import decode_avro

    schema = ('{"type":"record","name":"R","fields":['
              '{"name":"mixed","type":["null","string","long"]},'
              '{"name":"color","type":{"type":"enum","name":"C","symbols":["RED","BLUE"]}},'
              '{"name":"tags","type":{"type":"array","items":"string"}},'
              '{"name":"at","type":{"type":"long","logicalType":"timestamp-millis"}}]}')
    parsed = avro_bytes.parse_schema(schema)
    recs = [{"mixed": 7, "color": "BLUE", "tags": ["a", "b"], "at": 1_700_000_000_000},
            {"mixed": "x", "color": "RED", "tags": [], "at": 0}]
    df = spark.createDataFrame([(avro_bytes.encode(r, parsed),) for r in recs], "value binary")
    got = [r.data for r in decode_avro(df, schema, strip_header=False).collect()]
    assert [(g.mixed, g.color, g.tags) for g in got] == [("7", "BLUE", ["a", "b"]), ("x", "RED", [])]
    assert got[1].at is not None


def test_convert_time_fields_instants(spark):
    from datetime import datetime, timezone

    df = spark.createDataFrame([(datetime(2024, 1, 1, tzinfo=timezone.utc),)], "ts timestamp")
    assert time.convert_time_fields(df, "+02:00").collect()[0].ts == "2024-01-01T02:00:00.000+02:00"


def test_source_resolution(spark, sf001):
    from changelake.plans.models import shop_sources
    from changelake.sources.tables import read_source, scan_table

    by_path = read_source(spark, "the_shop", "customers", shop_sources(sf001))
    assert by_path.count() == spark.read.parquet(f"{sf001}/landed_customers.parquet").count()
    spark.createDataFrame([(1,)], "id int").createOrReplaceTempView("resolved_here")
    assert scan_table(spark, "resolved_here").count() == 1
    assert scan_table(spark, f"{sf001}/inv_on_hand.parquet", "parquet").count() > 0
