"""Property checks: state ignores row order and repeats, capture/merge round
trips, and Avro columns reverse each other."""

import json
import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import avro_bytes
from bruteforce import current
from changelake.functions import avro
from changelake.operators.capture import capture_changes, merge_changes
from changelake.operators.frames import Registered, decode_records
from changelake.operators.state import current_state
from helpers import rows_of

CELL = "struct<value:string,deletion_ts:bigint,set:boolean>"
SCHEMA = (f"customer_id {CELL}, customer_name {CELL}, customer_address {CELL}, "
          "__op string, __source_ts_ms long, __seq long")

cells = st.one_of(st.none(), st.tuples(st.one_of(st.none(), st.sampled_from(["a", "B", " c ", "é"])),
                                       st.none(), st.sampled_from([True, None, False])))
events = st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.sampled_from(["i", "u", "d"]),
                            st.integers(0, 5), cells, cells), min_size=1, max_size=25)


def as_rows(evs):
    return [((k, None, True), n, a, op, ts, seq) for seq, (k, op, ts, n, a) in enumerate(evs)]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(evs=events, seed=st.integers(0, 1000))
def test_state_ignores_order_and_repeats(spark, evs, seed):
    rows = as_rows(evs)
    shuffled = rows + rows[: len(rows) // 2]
    random.Random(seed).shuffle(shuffled)
    cols = ["customer_name", "customer_address"]
    a = rows_of(current_state(spark.createDataFrame(rows, SCHEMA), "customer_id", cols))
    b = rows_of(current_state(spark.createDataFrame(shuffled, SCHEMA).repartition(3), "customer_id", cols))
    assert a == b
    dict_rows = [{"customer_id": {"value": r[0][0]},
                  "customer_name": None if r[1] is None else {"value": r[1][0], "set": r[1][2]},
                  "customer_address": None if r[2] is None else {"value": r[2][0], "set": r[2][2]},
                  "__op": r[3], "__source_ts_ms": r[4], "__seq": r[5]} for r in rows]
    want = {k: (v["customer_name"], v["customer_address"]) for k, v in current(dict_rows, "customer_id", cols).items()}
    assert {r[0]: (r[1], r[2]) for r in a} == want


tables = st.dictionaries(st.integers(0, 8), st.tuples(st.one_of(st.none(), st.sampled_from(["x", "X", "x "])),
                                                      st.one_of(st.none(), st.sampled_from(["p", "q"]))),
                         max_size=8)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(old=tables, new=tables)
def test_capture_then_merge_round_trip(spark, old, new):
    schema = "id long, a string, b string"
    o = spark.createDataFrame([(k, *v) for k, v in old.items()], schema)
    n = spark.createDataFrame([(k, *v) for k, v in new.items()], schema)
    ev = capture_changes(o, n, ["id"], ["a", "b"])
    assert rows_of(merge_changes(o, ev, ["id"], ["a", "b"])) == rows_of(n)
    unchanged = {k for k in old.keys() & new.keys() if old[k] == new[k]}
    assert not unchanged & {r.id for r in ev.collect()}


record = st.fixed_dictionaries({"id": st.integers(-(2**63), 2**63 - 1), "text": st.text(),
                                "lang": st.one_of(st.none(), st.text(max_size=5)),
                                "sent_ms": st.one_of(st.none(), st.integers(0, 2**45))})
V3 = ('{"type":"record","name":"Message","fields":[{"name":"id","type":"long"},{"name":"text","type":"string"},'
      '{"name":"lang","type":["null","string"],"default":null},'
      '{"name":"sent_ms","type":["null",{"type":"long","logicalType":"timestamp-millis"}],"default":null}]}')


damage = st.tuples(st.integers(0, 12), st.booleans())


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(recs=st.lists(st.tuples(record, damage), min_size=20, max_size=80))
def test_avro_columns_read_and_write_as_plain_code(spark, recs):
    schema = avro_bytes.parse_schema(V3)
    whole = [avro_bytes.encode(rec, schema) for rec, _ in recs]
    bufs = whole + [buf[: max(0, len(buf) - cut)] + (b"\x00" if pad else b"") for buf, (_, (cut, pad)) in zip(whole, recs)]
    parsed = avro.parse_schema(V3)
    df = decode_records(spark.createDataFrame(list(enumerate(bufs)), "n int, buf binary"), F.col("buf"), F.lit(7), [Registered(1, 7, V3)], "rec")
    for r in df.withColumn("again", avro.write_value(parsed, F.col("rec"))).collect():
        want = avro_bytes.try_decode(bufs[r.n], schema)
        assert (r.rec and r.rec.asDict()) == want
        if want:
            assert bytes(r.again) == avro_bytes.encode(want, schema)


def test_avro_columns_of_every_type(spark):
    text = json.dumps({"type": "record", "name": "All", "fields": [
        {"name": "f", "type": "float"}, {"name": "d", "type": "double"}, {"name": "ok", "type": "boolean"}, {"name": "n", "type": "int"},
        {"name": "raw", "type": "bytes"}, {"name": "id", "type": {"type": "fixed", "name": "Id", "size": 2}}, {"name": "other", "type": "Id"},
        {"name": "color", "type": {"type": "enum", "name": "Color", "symbols": ["RED", "BLUE"]}},
        {"name": "counts", "type": {"type": "map", "values": "long"}},
        {"name": "points", "type": {"type": "array", "items": {"type": "record", "name": "P", "fields": [{"name": "x", "type": ["null", "long"]}]}}}]})
    numbers = [0.0, -0.0, 1.5, -2.0**-1074, 5e-324, 2.2250738585072014e-308, 1.7976931348623157e308, math.inf, -math.inf, 0.1, -1e300]
    small = [0.0, 1.5, -2.0**-149, 2.0**-126, 3.4028234663852886e38, math.inf]
    recs = [{"f": small[k % len(small)], "d": d, "ok": k % 2 == 0, "n": -k, "raw": b"\xff" * k, "id": b"ab", "other": b"\x00\x01", "color": ["RED", "BLUE"][k % 2],
             "counts": {str(j): j - 3 for j in range(k)}, "points": [{"x": j if j % 3 else None} for j in range(k)]} for k, d in enumerate(numbers)]
    schema, parsed = avro_bytes.parse_schema(text), avro.parse_schema(text)
    df = spark.createDataFrame([(avro_bytes.encode(r, schema),) for r in recs], "buf binary").coalesce(1)
    rows = decode_records(df, F.col("buf"), F.lit(7), [Registered(1, 7, text)], "rec")
    assert [r.rec.asDict(True) for r in rows.collect()] == recs
    written = {"type": "record", "fields": parsed["fields"][2:]}
    same = rows.select((avro.write_value(written, F.col("rec")) == F.expr("substring(buf, 13)")).alias("same"))
    assert all(r.same for r in same.collect())
    with pytest.raises(ValueError, match="double"):
        avro.write_value({"type": "double"}, F.col("x"))


def test_avro_array_in_sized_blocks(spark):
    text = '{"type": "record", "name": "R", "fields": [{"name": "a", "type": {"type": "array", "items": "long"}}]}'
    # Two blocks, the first with its size in bytes; then a count without items; then a huge count.
    bufs = [bytes.fromhex("03040204020600"), bytes.fromhex("04"), bytes.fromhex("FFFFFFFFFFFFFFFFFF01")]
    df = spark.createDataFrame([(b,) for b in bufs], "buf binary").coalesce(1)
    rows = decode_records(df, F.col("buf"), F.lit(7), [Registered(1, 7, text)], "rec").collect()
    assert [r.rec and r.rec.a for r in rows] == [[1, 2, 3], None, None]
