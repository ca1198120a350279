"""Framed Avro messages: ``0x00``, a 4-byte big-endian schema id, one record.

Headers and records are read and written by column expressions.  The registered
writer schemas are a small metadata table, read once at plan time; each gives the
expression for its own records.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from changelake.functions import avro
from changelake.functions.binary import HEADER_BYTES, frame_header, frame_magic, frame_schema_id, payload_length, strip_frame
from changelake.operators.envelopes import project_once

IDENTITY = ("topic", "partition", "offset")


def parse_frames(messages: DataFrame) -> DataFrame:
    """Header fields of every distinct message with a non-null value."""
    v = F.col("value")
    return messages.where(v.isNotNull()).select(
        *IDENTITY,
        frame_magic(v).alias("magic_byte"),
        frame_schema_id(v).alias("schema_id"),
        payload_length(v).alias("payload_length"),
        (F.octet_length(v) < HEADER_BYTES).alias("too_short"),
    ).distinct()


def latest_schema(schemas: DataFrame, subject: str | None = None) -> DataFrame:
    """The newest version of every subject (or of one subject)."""
    s = schemas if subject is None else schemas.where(F.col("subject") == F.lit(subject))
    newest = F.max(F.struct("version", "schema_id", "schema")).alias("__n")
    return s.groupBy("subject").agg(newest).select("subject", "__n.version", "__n.schema_id", "__n.schema")


@dataclass(frozen=True)
class Registered:
    version: int
    schema_id: int
    schema: str


def registered_versions(schemas: DataFrame, subject: str) -> list[Registered]:
    """The subject's registered versions, read once (a bounded metadata table)."""
    rows = (schemas.where(F.col("subject") == F.lit(subject))
            .select("version", "schema_id", "schema").distinct().collect())
    return sorted((Registered(r.version, r.schema_id, r.schema) for r in rows), key=lambda r: r.version)


def epoch_unit(t: dict | list) -> str | None:
    """The logical type of a field that holds epoch times."""
    branches = t if isinstance(t, list) else [t]
    return next((b["logicalType"] for b in branches if b.get("logicalType") in ("timestamp-millis", "timestamp-micros")), None)


def record_fields(versions: Sequence[Registered]) -> dict[str, dict | list]:
    """Fields of all versions with their newest types; the newest version's order first."""
    fields: dict[str, dict | list] = {}
    for r in sorted(versions, key=lambda r: -r.version):
        for f in avro.parse_schema(r.schema)["fields"]:
            fields.setdefault(f["name"], f["type"])
    return fields


def reader_struct(versions: Sequence[Registered]) -> StructType:
    """The columns that records of any version are read into."""
    return StructType([StructField(name, TimestampType() if epoch_unit(t) else avro.spark_type(t))
                       for name, t in record_fields(versions).items()])


def decode_records(df: DataFrame, payload: Column, schema_id: Column, versions: Sequence[Registered], alias: str = "__rec") -> DataFrame:
    """Add the record in ``payload``, read with the writer schema registered under ``schema_id``.

    It has the fields of all versions (epoch times as numbers), and is null when the id is
    not registered or the bytes are not exactly one record.  Fields are read one after the
    other, each in a projection of its own, as each starts where the one before it ends.
    Versions that begin with the same types share these reads.
    """
    schemas = {r.schema_id: avro.parse_schema(r.schema)["fields"] for r in versions}
    starts = {k: [json.dumps([f["type"] for f in fields[:n]], sort_keys=True) for n in range(len(fields) + 1)] for k, fields in schemas.items()}
    read = {"[]": "__read_0"}
    steps = df.select("*", payload.alias("__data"), F.when(schema_id.isin(*schemas), F.struct(F.lit(1).alias("next"))).alias("__read_0"))
    data = F.col("__data")
    for n in range(1, max(map(len, starts.values()), default=0)):
        new = {starts[k][n]: (starts[k][n - 1], fields[n - 1]["type"]) for k, fields in schemas.items() if n <= len(fields)}
        columns = []
        for start, (before, kind) in new.items():
            columns.append(avro.read_value(kind, data, F.col(f"{read[before]}.next")).alias(f"__read_{len(read)}"))
            read[start] = f"__read_{len(read)}"
        steps = steps.select("*", *columns)
    wanted = {name: avro.spark_type(t) for name, t in record_fields(versions).items()}
    record = F.lit(None).cast(StructType([StructField(name, t) for name, t in wanted.items()]))
    for k, fields in schemas.items():
        at = {f["name"]: read[starts[k][n]] for n, f in enumerate(fields, 1)}
        values = [(F.col(f"{at[name]}.value") if name in at else F.lit(None)).cast(t).alias(name) for name, t in wanted.items()]
        whole = F.col(f"{read[starts[k][-1]]}.next") == F.octet_length(data) + 1
        record = F.when((schema_id == F.lit(k)) & whole, F.struct(*values)).otherwise(record)
    return project_once(steps, [*[F.col(f"`{c}`") for c in df.columns], record.alias(alias)])


def decode_framed(messages: DataFrame, versions: Sequence[Registered]) -> DataFrame:
    """Distinct messages with a value, decoded as in :func:`decode_each`."""
    return decode_each(messages.where(F.col("value").isNotNull()).select(*IDENTITY, "key", "value", "timestamp").distinct(), versions)


def decode_each(messages: DataFrame, versions: Sequence[Registered]) -> DataFrame:
    """Messages with their schema id and version, the decoded record (``__rec``) and the first failure ``reason``, if any."""
    by_id = F.create_map(*[x for r in versions for x in (F.lit(r.schema_id).cast("long"), F.lit(r.version))]) \
        if versions else F.create_map().cast("map<bigint,int>")
    v = F.col("value")
    sid = frame_schema_id(v)
    version = F.try_element_at(by_id, sid)
    out = decode_records(messages.select("*", sid.alias("schema_id"), version.alias("schema_version")), strip_frame(v), F.col("schema_id"), versions)
    reason = (F.when(F.octet_length(v) < HEADER_BYTES, F.lit("too_short"))
              .when(frame_magic(v) != F.lit(0), F.lit("bad_magic"))
              .when(F.col("schema_version").isNull(), F.lit("unknown_schema"))
              .when(F.col("__rec").isNull(), F.lit("undecodable")))
    return out.withColumn("reason", reason)


def record_columns(versions: Sequence[Registered], rec: str = "__rec") -> list[Column]:
    """Fields of ``rec`` as columns; epoch times become timestamps."""
    to_time = {"timestamp-millis": F.timestamp_millis, "timestamp-micros": F.timestamp_micros}
    return [to_time.get(epoch_unit(t), lambda c: c)(F.col(f"{rec}.`{name}`")).alias(name) for name, t in record_fields(versions).items()]


def encode_records(record: Column, schema_id: Column, versions: Sequence[Registered]) -> Column:
    """Frame and encode decoded records with the schema registered as ``schema_id``."""
    out = F.lit(None).cast("binary")
    for r in versions:
        out = F.when(schema_id == F.lit(r.schema_id), avro.write_value(avro.parse_schema(r.schema), record)).otherwise(out)
    return F.concat(frame_header(schema_id), out)


def schema_fields(schema_text: Column) -> Column:
    """Comparable fields of a registered schema as ``array<struct<name, type, has_default>>``.

    Avro records give their top-level fields (a union keeps its branches);
    connector schemas with an ``after`` struct give the after cells with the
    type of their value; other connector schemas give their top-level fields.
    """
    top = F.from_json(schema_text, "struct<type:string, fields:array<map<string,string>>>")
    fields = top.getField("fields")
    after = F.try_element_at(F.filter(fields, lambda f: f["field"] == F.lit("after")), F.lit(1))
    cells = F.from_json(after["fields"], "array<map<string,string>>")

    def cell_value_type(c):
        inner = F.from_json(c["fields"], "array<map<string,string>>")
        return F.try_element_at(F.filter(inner, lambda x: x["field"] == F.lit("value")), F.lit(1))["type"]

    avro = F.transform(fields, lambda f: F.struct(f["name"].alias("name"), f["type"].alias("type"),
                                                  F.map_contains_key(f, F.lit("default")).alias("has_default")))
    conn_after = F.transform(cells, lambda c: F.struct(c["field"].alias("name"), cell_value_type(c).alias("type"),
                                                       F.lit(False).alias("has_default")))
    conn_top = F.transform(fields, lambda f: F.struct(f["field"].alias("name"), f["type"].alias("type"),
                                                      F.lit(False).alias("has_default")))
    is_avro = top.getField("type") == F.lit("record")
    return F.when(is_avro, avro).when(after.isNotNull(), conn_after).otherwise(conn_top)


# Registered types and the column types of the tables made from them.
COLUMN_TYPES = {"string": StringType(), "int": IntegerType(), "int32": IntegerType(), "long": LongType(), "int64": LongType(),
                "float": FloatType(), "float32": FloatType(), "double": DoubleType(), "float64": DoubleType(),
                "boolean": BooleanType(), "bytes": BinaryType(), "timestamp-millis": TimestampType()}


def column_type(declared: str) -> DataType:
    """The column type of a registered field type; a union with null takes its other branch."""
    kind = json.loads(declared) if declared[:1] in ("[", "{") else declared
    if isinstance(kind, list):
        kind = next(k for k in kind if k != "null")
    if isinstance(kind, dict):
        kind = kind.get("logicalType", kind["type"])
    if kind not in COLUMN_TYPES:
        raise ValueError(f"no column type for the registered type {declared}")
    return COLUMN_TYPES[kind]


# Retypings that old readers still accept: integer widening in both vocabularies.
WIDENINGS = [("int32", "int64"), ("int", "long")]


def decode_avro(df: DataFrame, schema_json: str, col: str = "value", alias: str = "data",
                strip_header: bool = True) -> DataFrame:
    """Decode Avro records in ``col`` with one writer schema, permissively:
    records that do not decode become null structs and are kept."""
    version = Registered(1, 0, schema_json)
    payload = strip_frame(F.col(col)) if strip_header else F.col(col)
    out = decode_records(df, payload, F.lit(0), [version])
    data = F.when(F.col("__rec").isNotNull(), F.struct(*record_columns([version])))
    return out.withColumn(alias, data).drop("__rec")


def encode_avro(df: DataFrame, schema_json: str, schema_id: int, col: str = "data",
                alias: str = "value") -> DataFrame:
    """Encode the struct ``col`` as framed Avro (zero byte, big-endian schema id, record)."""
    version = Registered(1, schema_id, schema_json)
    return df.withColumn(alias, encode_records(F.col(col), F.lit(schema_id), [version]))


def frame_flags(messages: DataFrame, versions: Sequence[Registered]) -> DataFrame:
    """Per message (repeats kept, so usable in streams): identity, arrival
    time, whether the value is null and whether it is valid as in
    :func:`decode_framed` (a registered schema id whose record decodes exactly)."""
    v = F.col("value")
    framed = F.coalesce(F.octet_length(v) >= HEADER_BYTES, F.lit(False)) & (frame_magic(v) == F.lit(0))
    decoded = decode_records(messages.select(*IDENTITY, "timestamp", "value"), strip_frame(v), frame_schema_id(v), versions)
    return decoded.select(*IDENTITY, "timestamp", v.isNull().alias("value_is_null"),
                          F.coalesce(framed & F.col("__rec").isNotNull(), F.lit(False)).alias("decodable"))
