"""Avro binary records read and written by column expressions made from their schema.

Reading gives a struct of ``value`` and ``next``, the 1-based position after the value,
or null where the bytes don't hold such a value.  Everything runs in the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

PRIMITIVES = {"null": StringType(), "boolean": BooleanType(), "int": IntegerType(), "long": LongType(), "float": FloatType(),
              "double": DoubleType(), "bytes": BinaryType(), "string": StringType()}
NESTED = {"record", "array", "map", "enum", "fixed"}
NULL = {"type": "null"}


def parse_schema(text: str) -> dict | list:
    """The schema with every type as an object, every union as a list, and names replaced by what they stand for."""
    named: dict[str, dict] = {}

    def full(name: str, space: str | None) -> str:
        return name if "." in name or not space else f"{space}.{name}"

    def walk(t, space=None):
        if isinstance(t, list):
            return [walk(branch, space) for branch in t]
        if isinstance(t, str):
            return {"type": t} if t in PRIMITIVES else named.get(full(t, space)) or named[t]
        if not isinstance(t["type"], str) or t["type"] not in PRIMITIVES.keys() | NESTED:
            inner = walk(t["type"], space)
            return inner if isinstance(inner, list) else t | inner
        out = dict(t)
        if "name" in t:
            space = t.get("namespace", space)
            name = full(t["name"], space)
            space = name.rpartition(".")[0] or None
        if t["type"] == "record":
            out["fields"] = [f | {"type": walk(f["type"], space)} for f in t["fields"]]
        for part in {"items", "values"} & set(t):
            out[part] = walk(t[part], space)
        if "name" in t:
            named[name] = out
        return out

    return walk(json.loads(text))


def spark_type(t: dict | list) -> DataType:
    """The type that values are read as: epoch times as numbers, unions of several types as text."""
    if isinstance(t, list):
        others = [branch for branch in t if branch != NULL]
        return spark_type(others[0]) if len(others) == 1 else StringType()
    kind = t["type"]
    if kind == "record":
        return StructType([StructField(f["name"], spark_type(f["type"])) for f in t["fields"]])
    if kind == "array":
        return ArrayType(spark_type(t["items"]))
    if kind == "map":
        return MapType(StringType(), spark_type(t["values"]))
    return {"enum": StringType(), "fixed": BinaryType()}.get(kind) or PRIMITIVES[kind]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used there."""
    return F.transform(F.array(value), body).getItem(0)


def found(value: Column, after: Column) -> Column:
    return F.struct(value.alias("value"), after.cast("int").alias("next"))


def read_long(data: Column, at: Column) -> Column:
    """A zig-zag number in groups of seven bits, lowest first; all bytes but the last have their top bit set."""
    def number(digits: Column) -> Column:
        groups = F.sequence(F.greatest(F.length(digits) - 1, F.lit(1)), F.lit(1), F.lit(-2))
        value = F.aggregate(
            groups, F.lit(0).cast("long"),
            lambda high, k: F.shiftleft(high, 7).bitwiseOR(F.conv(F.substring(digits, k, F.lit(2)), 16, 10).cast("long").bitwiseAND(F.lit(127))),
            lambda bits: F.shiftrightunsigned(bits, 1).bitwiseXOR(-bits.bitwiseAND(F.lit(1))))
        return F.when(F.length(digits) > 0, found(value, at + F.shiftright(F.length(digits), 1)))

    return let(F.regexp_extract(F.hex(F.substring(data, at, F.lit(10))), "^(?:[89A-F].){0,9}[0-7].", 0), number)


def read_bytes(data: Column, at: Column, n: Column) -> Column:
    fits = (n >= 0) & (n <= F.octet_length(data) + 1 - at)
    return F.when(fits, found(F.substring(data, at, n.cast("int")), at + n))


def read_float(data: Column, at: Column, size: int) -> Column:
    """A little-endian IEEE number, put together from its sign, exponent and fraction."""
    fraction, top = (52, 2047) if size == 8 else (23, 255)
    most, least = top // 2, top // 2 + fraction - 1

    def number(bits: Column) -> Column:
        exponent = F.shiftrightunsigned(bits, fraction).bitwiseAND(F.lit(top))
        rest = bits.bitwiseAND(F.lit((1 << fraction) - 1))
        sign = F.when(F.shiftrightunsigned(bits, 8 * size - 1).bitwiseAND(F.lit(1)) == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
        special = F.when(rest == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan")))
        return sign * (F.when(exponent == 0, rest * F.lit(2.0 ** -least)).when(exponent == top, special)
                       .otherwise((rest + F.lit(1 << fraction)) * F.pow(F.lit(2.0), exponent - F.lit(most + fraction))))

    def reversed_bits(raw: Column) -> Column:
        digits = F.concat(*[F.hex(F.substring(raw["value"], k, 1)) for k in range(size, 0, -1)])
        value = let(F.conv(digits, 16, -10).cast("long"), number)
        return F.when(raw.isNotNull(), found(value.cast("double" if size == 8 else "float"), raw["next"]))

    return let(read_bytes(data, at, F.lit(size)), reversed_bits)


def read_blocks(t: dict, data: Column, at: Column) -> Column:
    """An array or a map: blocks of counted items up to an empty block.

    Each step reads one count or one item.  Both take a byte or more, so the bytes left bound the steps.
    """
    if t["type"] == "array":
        item, add = t["items"], lambda items, new: F.concat(items, F.array(new))
    else:
        item = {"type": "record", "fields": [{"name": "key", "type": {"type": "string"}}, {"name": "value", "type": t["values"]}]}
        add = lambda items, new: F.map_concat(F.map_filter(items, lambda k, _: k != new["key"]), F.create_map(new["key"], new["value"]))
    empty = (F.array() if t["type"] == "array" else F.create_map()).cast(spark_type(t))

    def state(items: Column, left: Column, done: Column, after: Column) -> Column:
        return F.struct(items.alias("items"), left.cast("long").alias("left"), done.alias("done"), after.alias("next"))

    def start_block(s: Column, n: Column) -> Column:
        # A negative count is followed by the size of the block in bytes.
        sized = let(read_long(data, n["next"]), lambda size: F.when(size.isNotNull(), state(s["items"], -n["value"], F.lit(False), size["next"])))
        bound = F.octet_length(data)
        return F.when(n["value"].between(-bound, F.lit(-1)), sized) \
            .when(n["value"].between(F.lit(0), bound), state(s["items"], n["value"], n["value"] == 0, n["next"]))

    def step(s: Column, _: Column) -> Column:
        return F.when(s["done"], s).when(s["left"] == 0, let(read_long(data, s["next"]), lambda n: start_block(s, n))) \
            .when(s["left"] > 0, let(read_value(item, data, s["next"]), lambda r: F.when(
                r.isNotNull(), state(add(s["items"], r["value"]), s["left"] - 1, F.lit(False), r["next"]))))

    return F.aggregate(F.sequence(at, F.octet_length(data) + 1), state(empty, F.lit(0), F.lit(False), at), step,
                       lambda s: F.when(s["done"], found(s["items"], s["next"])))


def read_union(branches: list, data: Column, at: Column) -> Column:
    wanted = spark_type(branches)

    def branch(t: dict, after: Column) -> Column:
        if t == NULL:
            return found(F.lit(None).cast(wanted), after)
        kind = spark_type(t)
        if kind == wanted:
            return read_value(t, data, after)
        nested = isinstance(kind, (StructType, ArrayType, MapType))
        return let(read_value(t, data, after), lambda r: F.when(
            r.isNotNull(), found(F.to_json(r["value"]) if nested else r["value"].cast("string"), r["next"])))

    def chosen(n: Column) -> Column:
        out = F.when(n["value"] == 0, branch(branches[0], n["next"]))
        for k, t in enumerate(branches[1:], 1):
            out = out.when(n["value"] == k, branch(t, n["next"]))
        return out

    return let(read_long(data, at), chosen)


def read_record(fields: list[dict], data: Column, at: Column, values: tuple[Column, ...] = ()) -> Column:
    """A record within a value.  Each field nests in the one before it, so this suits records of a few fields."""
    if len(values) == len(fields):
        return found(F.struct(*values), at)
    field = fields[len(values)]
    return let(read_value(field["type"], data, at), lambda r: F.when(
        r.isNotNull(), read_record(fields, data, r["next"], (*values, r["value"].alias(field["name"])))))


def read_value(t: dict | list, data: Column, at: Column) -> Column:
    """The value of type ``t`` that starts at position ``at`` of the bytes ``data``."""
    if isinstance(t, list):
        return read_union(t, data, at)
    kind = t["type"]
    if kind == "record":
        return read_record(t["fields"], data, at)
    if kind in ("array", "map"):
        return read_blocks(t, data, at)
    if kind == "null":
        return found(F.lit(None).cast("string"), at)
    if kind == "long":
        return read_long(data, at)
    if kind == "int":
        return let(read_long(data, at), lambda n: F.when(n["value"].between(-(1 << 31), (1 << 31) - 1), found(n["value"].cast("int"), n["next"])))
    if kind == "boolean":
        return let(F.hex(F.substring(data, at, F.lit(1))), lambda b: F.when(b.isin("00", "01"), found(b == "01", at + 1)))
    if kind in ("float", "double"):
        return read_float(data, at, 4 if kind == "float" else 8)
    if kind == "fixed":
        return read_bytes(data, at, F.lit(t["size"]))
    if kind == "enum":
        symbols = F.array(*map(F.lit, t["symbols"]))
        return let(read_long(data, at), lambda n: F.when(
            n["value"].between(0, len(t["symbols"]) - 1), found(F.get(symbols, n["value"].cast("int")), n["next"])))
    raw = let(read_long(data, at), lambda n: read_bytes(data, n["next"], n["value"]))
    if kind == "bytes":
        return raw
    return let(raw, lambda r: F.when(F.is_valid_utf8(r["value"].cast("string")), found(r["value"].cast("string"), r["next"])))


def write_long(value: Column) -> Column:
    def groups(bits: Column) -> Column:
        last = F.ceil(F.length(F.bin(bits)) / 7).cast("int") - 1
        return F.unhex(F.array_join(F.transform(F.sequence(F.lit(0), last), lambda k: F.lpad(F.hex(
            F.call_function("shiftrightunsigned", bits, k * 7).bitwiseAND(F.lit(127)) + F.when(k < last, 128).otherwise(0)), 2, "0")), ""))

    value = value.cast("long")
    return let(F.shiftleft(value, 1).bitwiseXOR(F.shiftright(value, 63)), groups)


def write_value(t: dict | list, value: Column) -> Column:
    """The bytes of a value; types without one are floating-point numbers and unions that are read as text."""
    if isinstance(t, list):
        others = [branch for branch in t if branch != NULL]
        if len(others) != 1:
            raise ValueError(f"a union of several types can't be written: {t}")
        written = F.concat(write_long(F.lit(t.index(others[0]))), write_value(others[0], value))
        return F.when(value.isNull(), write_long(F.lit(t.index(NULL)))).otherwise(written) if NULL in t else written
    kind = t["type"]
    if kind == "record":
        return F.concat(F.lit(b""), *[write_value(f["type"], value[f["name"]]) for f in t["fields"]])
    if kind in ("array", "map"):
        if kind == "array":
            items = F.transform(value, lambda v: write_value(t["items"], v))
        else:
            items = F.transform(F.map_entries(value), lambda e: F.concat(write_value({"type": "string"}, e["key"]), write_value(t["values"], e["value"])))
        end = write_long(F.lit(0))
        return F.when(F.size(value) == 0, end).otherwise(F.concat(write_long(F.size(value)), F.aggregate(items, F.lit(b""), lambda all_, item: F.concat(all_, item)), end))
    if kind == "null":
        return F.lit(b"")
    if kind in ("int", "long"):
        return write_long(value)
    if kind == "boolean":
        return F.when(value, F.lit(b"\x01")).when(~value, F.lit(b"\x00"))
    if kind == "fixed":
        return value
    if kind == "enum":
        return write_long(F.array_position(F.array(*map(F.lit, t["symbols"])), value) - 1)
    if kind in ("bytes", "string"):
        return F.concat(write_long(F.octet_length(value)), value.cast("binary"))
    raise ValueError(f"values of type {kind} can't be written")
