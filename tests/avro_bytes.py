"""Plain Avro binary reader and writer, used for the expected answers and for test input."""

from __future__ import annotations

import json
import struct
from typing import Any

_PRIMITIVES = {"null", "boolean", "int", "long", "float", "double", "bytes", "string"}


class AvroDecodeError(ValueError):
    pass


def parse_schema(text: str | dict | list) -> Any:
    """Parse schema JSON and resolve named-type references."""
    raw = json.loads(text) if isinstance(text, str) else text
    names: dict[str, Any] = {}

    def walk(s: Any, namespace: str | None) -> Any:
        if isinstance(s, str):
            if s in _PRIMITIVES:
                return s
            key = s if "." in s or namespace is None else f"{namespace}.{s}"
            return names.get(key) or names[s]
        if isinstance(s, list):
            return [walk(b, namespace) for b in s]
        t = s["type"]
        if t in ("record", "error", "enum", "fixed"):
            ns = s.get("namespace", namespace)
            full = s["name"] if "." in s["name"] or ns is None else f"{ns}.{s['name']}"
            node = dict(s)
            names[full] = node
            names[s["name"]] = node
            if t in ("record", "error"):
                node["fields"] = [dict(f, type=walk(f["type"], ns)) for f in s["fields"]]
            return node
        if t == "array":
            return dict(s, items=walk(s["items"], namespace))
        if t == "map":
            return dict(s, values=walk(s["values"], namespace))
        if isinstance(t, (dict, list)) or t in _PRIMITIVES:
            # {"type": "long", "logicalType": ...} keeps its annotation.
            inner = walk(t, namespace)
            return inner if not s.get("logicalType") else {"type": inner, "logicalType": s["logicalType"]}
        return walk(t, namespace)

    return walk(raw, None)


def _type_of(s: Any) -> str:
    if isinstance(s, str):
        return s
    if isinstance(s, list):
        return "union"
    t = s["type"]
    if isinstance(t, str) and t not in _PRIMITIVES:
        return t
    # A logical type ({"type": "long", "logicalType": ...}) reads as its base type.
    return _type_of(t)


class _Reader:
    __slots__ = ("buf", "pos")

    def __init__(self, buf: bytes):
        self.buf = buf
        self.pos = 0

    def take(self, n: int) -> bytes:
        if n < 0 or self.pos + n > len(self.buf):
            raise AvroDecodeError("read past end")
        out = self.buf[self.pos:self.pos + n]
        self.pos += n
        return out

    def long(self) -> int:
        shift = 0
        acc = 0
        while True:
            if self.pos >= len(self.buf):
                raise AvroDecodeError("truncated varint")
            b = self.buf[self.pos]
            self.pos += 1
            acc |= (b & 0x7F) << shift
            if not b & 0x80:
                break
            shift += 7
            if shift > 63:
                raise AvroDecodeError("varint too long")
        return (acc >> 1) ^ -(acc & 1)


def _read(r: _Reader, s: Any) -> Any:
    t = _type_of(s)
    if t == "null":
        return None
    if t == "boolean":
        b = r.take(1)[0]
        if b > 1:
            raise AvroDecodeError("bad boolean")
        return b == 1
    if t in ("int", "long"):
        v = r.long()
        if t == "int" and not -(1 << 31) <= v < (1 << 31):
            raise AvroDecodeError("int out of range")
        return v
    if t == "float":
        return struct.unpack("<f", r.take(4))[0]
    if t == "double":
        return struct.unpack("<d", r.take(8))[0]
    if t == "bytes":
        return r.take(r.long())
    if t == "string":
        try:
            return r.take(r.long()).decode("utf-8")
        except UnicodeDecodeError as e:
            raise AvroDecodeError("invalid UTF-8") from e
    if t == "union":
        i = r.long()
        if not 0 <= i < len(s):
            raise AvroDecodeError("union branch out of range")
        return _read(r, s[i])
    if t in ("record", "error"):
        return {f["name"]: _read(r, f["type"]) for f in s["fields"]}
    if t == "enum":
        i = r.long()
        if not 0 <= i < len(s["symbols"]):
            raise AvroDecodeError("enum index out of range")
        return s["symbols"][i]
    if t == "fixed":
        return r.take(s["size"])
    if t in ("array", "map"):
        out: Any = [] if t == "array" else {}
        while True:
            n = r.long()
            if n == 0:
                return out
            if n < 0:
                r.long()
                n = -n
            for _ in range(n):
                if t == "array":
                    out.append(_read(r, s["items"]))
                else:
                    k = _read(r, "string")
                    out[k] = _read(r, s["values"])
    raise AvroDecodeError(f"unsupported type {t}")


def decode(buf: bytes, schema: Any) -> Any:
    """Decode one record; raise AvroDecodeError unless it uses exactly ``buf``."""
    r = _Reader(buf)
    value = _read(r, schema)
    if r.pos != len(buf):
        raise AvroDecodeError("trailing bytes")
    return value


def try_decode(buf: bytes | None, schema: Any) -> Any:
    if buf is None:
        return None
    try:
        return decode(buf, schema)
    except (AvroDecodeError, struct.error):
        return None


def _zigzag(v: int) -> bytes:
    n = (v << 1) ^ (v >> 63)
    out = bytearray()
    while n & ~0x7F:
        out.append((n & 0x7F) | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def _matches(s: Any, v: Any) -> bool:
    """Whether value ``v`` can be written with (non-union) schema ``s``."""
    t = _type_of(s)
    if t == "null":
        return v is None
    if t == "boolean":
        return isinstance(v, bool)
    if t in ("int", "long"):
        return isinstance(v, int) and not isinstance(v, bool)
    if t in ("float", "double"):
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    if t in ("string", "enum"):
        return isinstance(v, str)
    if t in ("bytes", "fixed"):
        return isinstance(v, (bytes, bytearray))
    if t in ("record", "error", "map"):
        return isinstance(v, dict)
    if t == "array":
        return isinstance(v, list)
    return False


def _branch(s: list, v: Any) -> int:
    for i, b in enumerate(s):
        if _matches(b, v):
            return i
    raise ValueError("no union branch for value")


def _write(out: bytearray, s: Any, v: Any) -> None:
    t = _type_of(s)
    if t == "null":
        return
    if t == "boolean":
        out.append(1 if v else 0)
    elif t in ("int", "long"):
        out += _zigzag(int(v))
    elif t == "float":
        out += struct.pack("<f", v)
    elif t == "double":
        out += struct.pack("<d", v)
    elif t in ("bytes", "string"):
        b = v.encode("utf-8") if t == "string" else bytes(v)
        out += _zigzag(len(b)) + b
    elif t == "union":
        i = _branch(s, v)
        out += _zigzag(i)
        _write(out, s[i], v)
    elif t in ("record", "error"):
        for f in s["fields"]:
            _write(out, f["type"], v.get(f["name"]))
    elif t == "enum":
        out += _zigzag(s["symbols"].index(v))
    elif t == "fixed":
        out += bytes(v)
    elif t == "array":
        if v:
            out += _zigzag(len(v))
            for item in v:
                _write(out, s["items"], item)
        out += _zigzag(0)
    elif t == "map":
        if v:
            out += _zigzag(len(v))
            for k, item in v.items():
                _write(out, "string", k)
                _write(out, s["values"], item)
        out += _zigzag(0)
    else:
        raise ValueError(f"unsupported type {t}")


def encode(value: Any, schema: Any) -> bytes:
    out = bytearray()
    _write(out, schema, value)
    return bytes(out)
