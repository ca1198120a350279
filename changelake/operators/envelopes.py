"""Change messages carrying JSON ``{"schema": ..., "payload": envelope}``.

The envelope holds ``op``, ``ts_ms``, ``source`` (``ts_ms``, ``snapshot``,
``keyspace``, ``table``, ...) and ``after``: one cell per column, or null when
the event did not write that column.  Every function here is a column-level
projection, so it serves batch and streaming plans alike and parses each
message once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from changelake.functions.cells import cell_type
from changelake.functions.naming import matches_route

IDENTITY = ("topic", "partition", "offset")
SHOP_ROUTES = {"customers": "customers", "products": "products", "orders": "orders"}

_SOURCE = StructType([
    StructField("ts_ms", LongType()),
    StructField("snapshot", StringType()),
    StructField("keyspace", StringType()),
    StructField("table", StringType()),
])

# Connector field types and the Spark type a landed cell value gets.  Integer
# widths all land as 64-bit, so a producer moving from int32 to int64 never
# forces a rewrite of older files.
CONNECTOR_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "int8": LongType(),
    "int16": LongType(),
    "int32": LongType(),
    "int64": LongType(),
    "float": FloatType(),
    "float32": FloatType(),
    "double": DoubleType(),
    "float64": DoubleType(),
    "boolean": BooleanType(),
    "bytes": BinaryType(),
}

_FIELD = StructType([StructField("field", StringType()), StructField("type", StringType())])
_EMBEDDED = StructType([
    StructField("fields", ArrayType(StructType([
        StructField("field", StringType()),
        StructField("type", StringType()),
        StructField("fields", ArrayType(StructType([
            StructField("field", StringType()),
            StructField("type", StringType()),
            StructField("fields", ArrayType(_FIELD)),
        ]))),
    ]))),
])


def envelope_schema(after: DataType = StringType(), with_schema: bool = False) -> StructType:
    payload = StructType([
        StructField("op", StringType()),
        StructField("ts_ms", LongType()),
        StructField("source", _SOURCE),
        StructField("after", after),
    ])
    fields = [StructField("payload", payload)]
    if with_schema:
        fields.insert(0, StructField("schema", _EMBEDDED))
    return StructType(fields)


def as_text(c: Column) -> Column:
    return c.cast("string")


def parse_object(text: Column, schema: DataType) -> Column:
    """The one JSON object that makes up a whole text, else null.

    A plain parse stops at the object's end and accepts whatever follows.  As
    the only element of an array, the object has to be followed by its end.
    """
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema))
    return F.get(F.transform(F.array(found), lambda a: F.when(F.size(a) == 1, F.get(a, F.lit(0)))), F.lit(0))


def project_once(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """``df.select(*columns)``, emitted through a one-row generator.

    Catalyst pushes a filter through a projection by substituting the
    projected expressions, so a later filter on a parsed field would parse
    every message a second time.  Filters cannot be pushed below a generator
    onto its output, so expensive parses projected here run exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def decode_json_envelope(df: DataFrame, schema: StructType | None = None, col: str = "value",
                         alias: str = "__env") -> DataFrame:
    """Add ``__env``: the message's payload decoded with ``schema`` (parsed once).

    Malformed JSON gives a null or all-null payload (permissive decoding); the
    raw bytes stay in ``col`` for quarantine.
    """
    schema = schema or envelope_schema()
    parsed = parse_object(as_text(F.col(col)), schema).getField("payload")
    return project_once(df, [*[F.col(c) for c in df.columns], parsed.alias(alias)])


def decode_json_plain(df: DataFrame, schema: StructType | str, col: str = "value",
                      alias: str = "data") -> DataFrame:
    """Decode JSON that carries no embedded schema."""
    return df.withColumn(alias, F.from_json(as_text(F.col(col)), schema))


def record_key(key: Column) -> Column:
    """The single string field of a JSON key's payload (``{"payload": {"id": "..."}}``)."""
    # get_json_object writes a payload without spaces, so its text shows whether the value is a string
    payload = F.get_json_object(as_text(key), "$.payload")
    text = payload.rlike(r'^\{"(?:[^"\\]|\\.)*":"')
    return F.when(text & (F.size(F.json_object_keys(payload)) == 1),
                  F.try_element_at(F.map_values(F.from_json(payload, "map<string,string>")), F.lit(1)))


def valid_utf8(c: Column) -> Column:
    return F.is_valid_utf8(as_text(c))


def is_envelope(env: Column, value: Column) -> Column:
    """Decodable envelope: valid UTF-8 JSON with ``op``, ``source.ts_ms`` and ``source.table``."""
    return (valid_utf8(value) & env.isNotNull() & env.getField("op").isNotNull()
            & env.getField("source").getField("ts_ms").isNotNull()
            & env.getField("source").getField("table").isNotNull())


def decode_change_envelopes(messages: DataFrame) -> DataFrame:
    """Flat envelope fields per message, with ``corrupt`` marking values that
    are not envelopes (their fields null).  Null values (tombstones) give no
    row; repeated deliveries of one (topic, partition, offset) appear once."""
    m = decode_json_envelope(messages.where(F.col("value").isNotNull()))
    env = F.col("__env")
    ok = F.coalesce(is_envelope(env, F.col("value")), F.lit(False))
    out = m.select(
        *IDENTITY,
        F.when(ok, env.getField("op")).alias("op"),
        F.when(ok, env.getField("source").getField("ts_ms")).alias("source_ts_ms"),
        F.when(ok, env.getField("source").getField("table")).alias("source_table"),
        F.when(ok, F.coalesce(env.getField("source").getField("snapshot") == F.lit("true"), F.lit(False))
               ).alias("snapshot"),
        F.when(ok, record_key(F.col("key"))).alias("record_key"),
        F.when(ok, env.getField("ts_ms")).alias("connector_ts_ms"),
        (~ok).alias("corrupt"),
        F.octet_length("value").alias("raw_length"),
        "timestamp",
    )
    return out.distinct()


def envelope_fields(messages: DataFrame) -> DataFrame:
    """Flat fields of every decodable envelope (repeats kept), plus the
    arrival ``timestamp``; usable in streams, where a distinct would need state."""
    m = decode_json_envelope(messages.where(F.col("value").isNotNull()))
    env = F.col("__env")
    ok = F.coalesce(is_envelope(env, F.col("value")), F.lit(False))
    return m.where(ok).select(
        *IDENTITY,
        env.getField("op").alias("op"),
        env.getField("source").getField("ts_ms").alias("source_ts_ms"),
        env.getField("source").getField("table").alias("source_table"),
        F.coalesce(env.getField("source").getField("snapshot") == F.lit("true"), F.lit(False)).alias("snapshot"),
        record_key(F.col("key")).alias("record_key"),
        env.getField("ts_ms").alias("connector_ts_ms"),
        F.octet_length("value").alias("raw_length"),
        "timestamp")


def valid_envelopes(messages: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Decodable envelopes only (``decode_change_envelopes`` rows with
    ``corrupt`` false), each message once, plus the arrival ``timestamp``.

    ``columns`` keeps only those fields besides the message identity, so the
    de-duplication shuffle carries just what the caller needs.
    """
    fields = envelope_fields(messages)
    if columns is not None:
        fields = fields.select(*IDENTITY, *[c for c in columns if c not in IDENTITY])
    return fields.distinct()


def bad_message_reason(value: Column, env: Column) -> Column:
    """``not_json`` / ``missing_field`` for a value that is not an envelope, else null.

    The strict JSON check only runs for rows that already failed decoding.
    """
    ok = F.coalesce(is_envelope(env, value), F.lit(False))
    not_json = ~valid_utf8(value) | ~F.coalesce(F.json_array_length(F.concat(F.lit("["), as_text(value), F.lit("]"))) == 1, F.lit(False))
    return F.when(ok, F.lit(None).cast("string")).when(not_json, F.lit("not_json")).otherwise(F.lit("missing_field"))


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Messages with a non-null value that is not an envelope, raw bytes kept."""
    m = decode_json_envelope(messages.where(F.col("value").isNotNull()))
    out = m.select(*IDENTITY, F.col("value").alias("raw"),
                   bad_message_reason(F.col("value"), F.col("__env")).alias("reason"))
    return out.where(F.col("reason").isNotNull()).distinct()


def route_for(table: Column, routes: Mapping[str, str]) -> Column:
    """Target of the first route whose regex matches the whole table name."""
    expr = F.lit(None).cast("string")
    for regex, target in reversed(list(routes.items())):
        expr = F.when(matches_route(table, regex), F.lit(target)).otherwise(expr)
    return expr


def route_by_field(df: DataFrame, field: str, routes: Mapping[str, str]) -> DataFrame:
    """Tag each row with every route target whose regex matches ``field``.

    A row matching several routes is emitted once per target; rows matching
    none keep a null ``__target`` so they can be counted or quarantined.
    """
    targets = F.array_compact(F.array(*[F.when(matches_route(F.col(field), r), F.lit(t))
                                        for r, t in routes.items()]))
    return df.withColumn("__target", F.explode_outer(targets))


def route_counts(messages: DataFrame, routes: Mapping[str, str] = SHOP_ROUTES) -> DataFrame:
    """Distinct messages per (source table, matched route) for every message
    that decodes with a ``source.table`` field, null included; unmatched tables get a null route."""
    m = decode_json_envelope(messages.where(F.col("value").isNotNull()))
    keys = F.json_object_keys(F.get_json_object(as_text(F.col("value")), "$.payload.source"))
    has_source = valid_utf8(F.col("value")) & F.col("__env.source").isNotNull() & (
        F.col("__env.source.table").isNotNull() | F.coalesce(F.array_contains(keys, "table"), F.lit(False)))
    ids = m.where(has_source).select(*IDENTITY, F.col("__env.source.table").alias("source_table")).distinct()
    return (route_by_field(ids, "source_table", routes)
            .groupBy("source_table", F.col("__target").alias("target_table"))
            .agg(F.count(F.lit(1)).alias("messages")))


def signature_of(schema: Column) -> Column:
    """The ``after`` cells of a parsed embedded schema as ``name:type`` strings, in order."""
    after = F.try_element_at(F.filter(schema.getField("fields"), lambda f: f.getField("field") == F.lit("after")),
                             F.lit(1))
    cells = after.getField("fields")
    return F.transform(cells, lambda c: F.concat(
        c.getField("field"), F.lit(":"),
        F.coalesce(F.try_element_at(F.filter(c.getField("fields"), lambda x: x.getField("field") == F.lit("value")),
                                    F.lit(1)).getField("type"), c.getField("type"))))


def discover_schemas(messages: DataFrame) -> DataFrame:
    """Distinct embedded ``after`` schemas per topic with message counts and
    the write-time range each was used.  Each message is parsed once; only
    this summary is small enough to bring to the driver when planning a decode."""
    parsed = parse_object(as_text(F.col("value")), StructType([
        StructField("schema", _EMBEDDED),
        StructField("payload", StructType([StructField("source", _SOURCE)]))]))
    m = project_once(messages.where(F.col("value").isNotNull()), [*map(F.col, IDENTITY), parsed.alias("__p")])
    ids = m.where(F.col("__p.schema").isNotNull()).select(
        *IDENTITY, signature_of(F.col("__p.schema")).alias("after_fields"),
        F.col("__p.payload.source.ts_ms").alias("ts")).distinct()
    return ids.groupBy("topic", "after_fields").agg(
        F.count(F.lit(1)).alias("messages"), F.min("ts").alias("first_ts_ms"), F.max("ts").alias("last_ts_ms"))


def cell_struct_from_signatures(signatures: Iterable[Sequence[str]]) -> StructType:
    """Union of ``after`` cells over schema signatures, in first-seen order.

    Integer widths widen to bigint; any other change of a column's type is an
    error rather than a silent cast.
    """
    order: list[str] = []
    types: dict[str, DataType] = {}
    for sig in signatures:
        for item in sig or []:
            name, _, ctype = item.partition(":")
            t = CONNECTOR_TYPES.get(ctype)
            if t is None:
                raise ValueError(f"unsupported cell type {ctype!r} for {name!r}")
            if name not in types:
                order.append(name)
                types[name] = t
            elif types[name] != t:
                raise ValueError(f"column {name!r} changes type from {types[name]} to {t}")
    return StructType([StructField(n, cell_type(types[n])) for n in order])


def plain_json_schema(messages: DataFrame, path: str = "$.payload") -> DataFrame:
    """Infer the payload schema per topic from the JSON values alone, ignoring
    embedded schemas: a distributed ``schema_of_variant_agg`` over parsed
    payloads, plus how many payloads parsed."""
    v = F.try_parse_json(F.get_json_object(as_text(F.col("value")), path))
    m = messages.where(F.col("value").isNotNull()).select("topic", v.alias("__v")).where(F.col("__v").isNotNull())
    return m.groupBy("topic").agg(F.schema_of_variant_agg("__v").alias("payload_schema"),
                                  F.count(F.lit(1)).alias("messages"))
