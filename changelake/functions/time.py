"""Epoch-millisecond time helpers that do not depend on the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType


def _epoch_ntz() -> Column:
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'")


def millis_to_seconds(ms: Column) -> Column:
    """Whole seconds of an epoch-millisecond value, fraction dropped."""
    return F.call_function("div", ms, F.lit(1000))


def format_epoch(ms: Column, tz: str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format epoch milliseconds as wall-clock time in zone ``tz``.

    Seconds are truncated first; the conversion uses explicit zones, so the
    result is the same under any session time zone (daylight saving applied).
    """
    utc_wall = F.timestamp_add("SECOND", millis_to_seconds(ms), _epoch_ntz())
    return F.date_format(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall), fmt)


def epoch_day_start_ms(day: Column) -> Column:
    """Epoch milliseconds of 00:00 UTC on a DATE."""
    return F.unix_date(day).cast("long") * F.lit(86_400_000)


def convert_time_fields(df: DataFrame, tz: str, cols: Sequence[str] | None = None, as_text: bool = True) -> DataFrame:
    """Show time-typed fields as wall-clock time in zone ``tz`` (e.g. ``+02:00``): ISO text, or else TIMESTAMP_NTZ.

    Only TIMESTAMP and TIMESTAMP_NTZ columns change (NTZ values are read as
    UTC); epoch-number metadata such as ``__source_ts_ms`` is never shifted.
    """
    suffix = tz if tz.startswith(("+", "-")) else ""
    out = []
    for f in df.schema.fields:
        timed = isinstance(f.dataType, (TimestampType, TimestampNTZType))
        if not timed or (cols is not None and f.name not in cols):
            out.append(F.col(f.name))
            continue
        if isinstance(f.dataType, TimestampType):
            micros = F.unix_micros(F.col(f.name))
        else:
            micros = F.timestamp_diff("MICROSECOND", _epoch_ntz(), F.col(f.name))
        wall = F.timestamp_add("MICROSECOND", micros, _epoch_ntz())
        local = F.convert_timezone(F.lit("UTC"), F.lit(tz), wall)
        text = F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit(suffix))
        out.append((text if as_text else local).alias(f.name))
    return df.select(*out)
