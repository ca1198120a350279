"""Framed Avro: codec vectors, decode by schema id, quarantine reasons and round trips."""

from collections import Counter

import pytest

import avro_bytes
from changelake.plans import legacy
from helpers import read_rows, rows_of

V1 = '{"type":"record","name":"M","fields":[{"name":"id","type":"long"},{"name":"text","type":"string"}]}'


def test_codec_vectors():
    s = avro_bytes.parse_schema(V1)
    assert avro_bytes.decode(bytes.fromhex("D80404C3A5"), s) == {"id": 300, "text": "å"}
    assert avro_bytes.decode(bytes.fromhex("02046869"), s) == {"id": 1, "text": "hi"}
    assert avro_bytes.try_decode(bytes.fromhex("0204686900"), s) is None  # trailing byte
    assert avro_bytes.try_decode(bytes.fromhex("020468"), s) is None  # truncated
    for rec in [{"id": -1, "text": ""}, {"id": 2**62, "text": "tab\there \"q\" 日本 💡"}]:
        assert avro_bytes.decode(avro_bytes.encode(rec, s), s) == rec


def test_frame_header_parsing(spark):
    from pyspark.sql import functions as F

    from changelake.operators.frames import parse_frames

    rows = [("t", 0, 1, bytes.fromhex("000000002A02046869")), ("t", 0, 2, bytes.fromhex("0000")),
            ("t", 0, 3, b""), ("t", 0, 4, bytes.fromhex("FF0000002A"))]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    got = {r.offset: (r.magic_byte, r.schema_id, r.payload_length, r.too_short)
           for r in parse_frames(df.withColumn("key", F.lit(None))).collect()}
    assert got == {1: (0, 42, 4, False), 2: (0, None, None, True), 3: (None, None, None, True),
                   4: (255, 42, 0, False)}


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def expected(root):
    versions = {}
    for r in read_rows(root, "schema_versions"):
        if r["subject"] == legacy.AVRO_SUBJECT:
            versions[r["schema_id"]] = (r["version"], avro_bytes.parse_schema(r["schema"]))
    msgs = {}
    for r in read_rows(root, "avro_messages"):
        msgs[(r["topic"], r["partition"], r["offset"])] = r
    ok, bad = {}, {}
    for ident, r in msgs.items():
        v = r["value"]
        if v is None:
            continue
        if len(v) < 5:
            bad[ident] = "too_short"
        elif v[0] != 0:
            bad[ident] = "bad_magic"
        elif int.from_bytes(v[1:5], "big") not in versions:
            bad[ident] = "unknown_schema"
        else:
            version, schema = versions[int.from_bytes(v[1:5], "big")]
            rec = avro_bytes.try_decode(v[5:], schema)
            if rec is None:
                bad[ident] = "undecodable"
            else:
                ok[ident] = (version, rec, v)
    return ok, bad, msgs


def test_decode_and_quarantine(spark, root):
    ok, bad, msgs = expected(root)
    got = {(r.topic, r.partition, r.offset): (r.schema_version, r.id, r.text, r.lang)
           for r in legacy.decode_avro_by_schema_id(spark, root).collect()}
    assert got == {k: (v, rec["id"], rec["text"], rec.get("lang")) for k, (v, rec, _) in ok.items()}
    q = Counter((r.topic, r.partition, r.offset, r.reason, bytes(r.raw))
                for r in legacy.quarantine_bad_frames(spark, root).collect())
    assert q == Counter((*k, reason, msgs[k]["value"]) for k, reason in bad.items())


def test_encode_reproduces_bytes(spark, root):
    ok, _, _ = expected(root)
    got = {(r.topic, r.partition, r.offset): bytes(r.value_out) for r in legacy.encode_framed_avro(spark, root).collect()}
    assert got == {k: v for k, (_, _, v) in ok.items()}


def test_top_senders(spark, root):
    _, _, msgs = expected(root)
    counts = Counter(r["key"] for r in msgs.values() if r["key"] is not None)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    want = Counter((i + 1, k.decode("utf-8"), n) for i, (k, n) in enumerate(top))
    assert rows_of(legacy.top_senders(spark, root)) == want
