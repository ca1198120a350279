"""Framed binary messages: a magic byte, a 4-byte big-endian schema id, then a record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 5


def binary_substring(c: Column, pos: int, n: int | None = None) -> Column:
    """Bytes of ``c`` from 1-based ``pos``; to the end when ``n`` is None."""
    if n is None:
        return F.substring(c, pos, 2_147_483_647)
    return F.substring(c, pos, n)


def payload_length(c: Column) -> Column:
    """Byte length of the record after the header; null when the frame is short."""
    return F.when(F.octet_length(c) >= HEADER_BYTES, F.octet_length(c) - HEADER_BYTES)


def frame_magic(c: Column) -> Column:
    """First byte as 0 to 255; null for an empty value."""
    return F.when(F.octet_length(c) >= 1, F.conv(F.hex(F.substring(c, 1, 1)), 16, 10).cast("int"))


def frame_schema_id(c: Column) -> Column:
    """Bytes 2 to 5 as an unsigned big-endian integer; null when the frame is short."""
    return F.when(F.octet_length(c) >= HEADER_BYTES,
                  F.conv(F.hex(F.substring(c, 2, 4)), 16, 10).cast("long"))


def strip_frame(c: Column) -> Column:
    """The record bytes after the five header bytes, not inspected."""
    return binary_substring(c, HEADER_BYTES + 1)


def frame_header(schema_id: Column) -> Column:
    """Zero magic byte followed by the big-endian schema id."""
    return F.unhex(F.concat(F.lit("00"), F.lpad(F.hex(schema_id.cast("long")), 8, "0")))
